"""How many tokens each text has, without building its ids.

A byte-level BPE tokenizer cuts a text into pre-tokens (a word with the space
before it, a run of digits, ...) and merges each by itself. Many strings of its
vocabulary come out of that as one token. Which ones is proved beforehand, by
encoding the whole vocabulary once; such pre-tokens then count one each by a
lookup, and only the others are merged.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.bpe import load_tokenizer, read_definition
from kirana.llm.common import read_table

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
#: The cut into pre-tokens that byte-level tokenizers share.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters whose class (letter, digit, space, other) is the same in all Unicode versions in use.
#: A text with others is merged as a whole, because the tokenizer may cut it elsewhere.
SETTLED = r"\x00-՗؀-ۿऀ-ॿḀ-⁯₠-⯿　-鿿가-힣︀-￿\U0001f300-\U0001f6ff"
UNSETTLED = regex.compile(f"[^{SETTLED}]")
#: Merged pre-tokens that a worker remembers; beyond that it starts anew.
REMEMBERED = 1_000_000


def whole_tokens(definition: str) -> frozenset[str]:
    """The vocabulary's strings that are one pre-token and encode, alone, as one token."""
    tokenizer = load_tokenizer(definition)
    strings = [tokenizer.decode([i], skip_special_tokens=False)
               for i in tokenizer.get_vocab(with_added_tokens=False).values()]
    encoded = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    return frozenset(s for s, e in zip(strings, encoded) if len(e) == 1 and PRE_TOKENS.findall(s) == [s])


class TokenCounter:
    """Counts the tokens of texts exactly as the tokenizer of ``definition`` would make them.

    whole: what ``whole_tokens`` found.
    """

    def __init__(self, definition: str, whole: frozenset[str]):
        spec = json.loads(definition)
        cut = spec["pre_tokenizer"] or {}
        added = spec["added_tokens"]
        if spec["normalizer"] or cut.get("type") != "ByteLevel" or not cut["use_regex"] or cut["add_prefix_space"] \
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("only plain byte-level tokenizers are supported")
        self.tokenizer = load_tokenizer(definition)
        self.whole = whole
        strings = sorted((t["content"] for t in added), key=len, reverse=True)
        #: Special tokens written out in a text are cut out first and count one each.
        self.special = regex.compile("|".join(map(regex.escape, strings)) or r"(?!)")
        self.merged: dict[str, int] = {}

    def _merge(self, strings: list[str]) -> dict[str, int]:
        return dict(zip(strings, map(len, self.tokenizer.encode_batch_fast(strings, add_special_tokens=False))))

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; none for NULL."""
        counts, rests, new = [], [], set()
        for text in texts:
            text = text or ""
            if UNSETTLED.search(text):
                counts.append(self._merge([text])[text])
                rests.append([])
                continue
            pieces = self.special.split(text)
            found = [t for piece in pieces for t in PRE_TOKENS.findall(piece)]
            rest = [t for t in found if t not in self.whole]
            counts.append(len(pieces) - 1 + len(found) - len(rest))
            rests.append(rest)
            new.update(rest)
        if len(self.merged) + len(new) > REMEMBERED:
            self.merged = {}
        self.merged.update(self._merge([t for t in new if t not in self.merged]))
        return [n + sum(map(self.merged.__getitem__, rest)) for n, rest in zip(counts, rests)]


@lru_cache(maxsize=1)
def _counter(definition: str, whole: frozenset[str]) -> TokenCounter:
    """This worker's counter; what it has merged serves its later tasks too."""
    return TokenCounter(definition, whole)


def with_token_counts(docs: DataFrame, definition: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs(doc_id, text)``.

    NULL texts count as empty, with no bytes and no tokens; repeated rows and
    rows without a doc_id each get their row; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(definition)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(*sent.value)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                n_bytes = pc.fill_null(pc.binary_length(part.column(1)), 0).cast("int64")
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), n_bytes, pa.array(counter.count(part.column(1).to_pylist()), pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context of a small model."""
    return with_token_counts(read_table(spark, source_dir, "documents"), read_definition(TOKENIZER))
