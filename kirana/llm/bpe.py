"""BPE encoding and decoding of whole texts with a public tokenizer's vocabulary.

Both tokenizers used here never merge across a space between two other
characters, so a text is encoded space by space: its parts are looked up, and
only new ones are merged. The corpus' most frequent parts are compiled with
their ids into a transducer (see ``lexicon``) that every worker maps into
memory; a part it doesn't hold is merged exactly by the tokenizer's own rules
and remembered. The lexicon saves time and never changes a result.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from kirana.llm.common import read_table, staged
from kirana.llm.lexicon import Lexicon, compile_lexicon
from kirana.llm.merges import Merger
from kirana.session import work_dir

WORD_TOKENIZER = "word_bpe_49k.json"
#: Least share of the corpus that a part of the lexicon has: at most half a million parts do.
LEXICON_SHARE = 2e-6
#: Parts that each worker remembers.
REMEMBERED = 700_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PartEncoder:
    """Encodes texts part by part; equal to the tokenizer on the whole text.

    lexicon: ids of frequent parts that follow a space, or None.
    """

    def __init__(self, definition: str, lexicon=None):
        self.tokenizer = load_tokenizer(definition)
        self.merger = Merger(definition)
        self.lexicon = lexicon
        self.ids: dict[str, bytes | None] = {}

    def merged(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, parts: list[str]) -> None:
        """Remember the ids of new parts; None for those that white space at an end ties to their neighbours."""
        if self.lexicon is not None:
            found = self.lexicon.find([p.encode() for p in parts])
            self.ids.update((p, ids.astype("<u4").tobytes()) for p, ids in zip(parts, found) if ids is not None)
            parts = [p for p, ids in zip(parts, found) if ids is None]
        simple = [*filter(self.merger.simple, parts)]
        self.ids.update(zip(simple, self.merger.merge(simple)))
        if len(simple) < len(parts):
            others = set(parts).difference(simple)
            self.ids.update(dict.fromkeys(others))
            loose = [p for p in others if p and not p[0].isspace() and not p[-1].isspace()]
            self.ids.update((p, np.array(ids, "<u4").tobytes()) for p, ids in zip(loose, self.merged([" " + p for p in loose])))

    def encode(self, texts: list[str | None] | pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for NULL."""
        texts = pc.fill_null(pa.array(texts, pa.string()), "")
        for k in range(0, len(texts), 500):
            part = texts.slice(k, 500)
            split = pc.split_pattern(part, " ")
            coded = split.flatten().dictionary_encode()
            parts, code = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().astype(np.int64)
            starts = np.append(0, np.cumsum(pc.list_value_length(split).to_numpy()))
            new = [p for p in parts if p not in self.ids]
            if len(self.ids) + len(new) > REMEMBERED:
                self.ids, new = {}, parts
            self.learn(new)
            known = [*map(self.ids.__getitem__, parts)]
            # Texts where white space ties parts together are merged whole, in place of their first part.
            tied = np.fromiter((ids is None for ids in known), bool, len(known))[code]
            whole = np.logical_or.reduceat(tied, starts[:-1]) & (np.diff(starts) > 1)
            # The first part follows no space, so it is merged on its own.
            firsts = [parts[c] for c in code[starts[:-1]].tolist()]
            for i in np.flatnonzero(whole).tolist():
                firsts[i] = part[i].as_py()
            firsts = self.merged(firsts)
            code[np.repeat(whole, np.diff(starts))] = len(known)
            code[starts[:-1]] = len(known) + 1 + np.arange(len(part))
            flat = [ids or b"" for ids in known] + [b""] + [np.array(ids, "<u4").tobytes() for ids in firsts]
            yield from gathered(flat, code, starts)


def gathered(values: list[bytes], code: np.ndarray, starts: np.ndarray) -> Iterator[bytes]:
    """For each of the runs of ``code`` that begin at ``starts``: its values' 32-bit integers, one after the other."""
    sizes = np.fromiter(map(len, values), np.int64, len(values)) // 4
    begins = np.cumsum(sizes) - sizes
    ends = np.append(0, np.cumsum(sizes[code]))
    at = np.repeat(begins[code] - ends[:-1], sizes[code]) + np.arange(ends[-1])
    flat, cuts = np.frombuffer(b"".join(values), "<u4")[at].tobytes(), (4 * ends[starts]).tolist()
    return (flat[a:b] for a, b in zip(cuts, cuts[1:]))


@lru_cache(maxsize=1)
def encoder_for(definition: str, lexicon_file: str | None = None) -> PartEncoder:
    """This worker's encoder; what it has merged serves its later tasks too."""
    return PartEncoder(definition, lexicon_file and Lexicon(np.load(lexicon_file, mmap_mode="r")))


def frequent_parts(docs: DataFrame, least_share: float = LEXICON_SHARE) -> list[str]:
    """The parts between spaces that make up at least ``least_share`` of all parts of ``docs``; so there are few."""
    counts = staged(docs.select(F.explode(F.split("text", " ")).alias("part")).groupBy("part").count(), "part-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    rows = counts.where((F.col("count") >= least_share * total) & F.length("part").between(1, 40)).select("part").collect()
    return [r.part for r in rows if not r.part[0].isspace() and not r.part[-1].isspace()]


def share_lexicon(spark: SparkSession, definition: str, parts: list[str]) -> str:
    """Compile the lexicon of ``parts``, hand the file to all executors, and return its name there."""
    encoder = PartEncoder(definition)
    flat = compile_lexicon({p.encode(): ids for p, ids in zip(parts, encoder.merged([" " + p for p in parts]))})
    path = work_dir(spark, "lexicon") + ".npy"
    target, inner = fs.FileSystem.from_uri(path)
    target.create_dir(os.path.dirname(inner))
    with target.open_output_stream(inner) as out:
        np.save(sink := pa.BufferOutputStream(), flat)
        out.write(sink.getvalue())
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_texts(docs: DataFrame, definition: str, digest: bool = False) -> DataFrame:
    """Token ids of every row of ``docs(doc_id, text)``, and the text they decode to.

    Columns: doc_id, n_tokens, ids (array of int), decoded. With ``digest`` the
    last two are SHA-256 digests instead: of the ids as little-endian 32-bit
    integers, and of the decoded text in UTF-8. NULL texts count as empty;
    special tokens written out in a text are those tokens, as in the tokenizer.
    """
    spark = docs.sparkSession
    name = share_lexicon(spark, definition, frequent_parts(docs))
    sent = spark.sparkContext.broadcast(definition)
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_tokens", T.LongType()), *(
        [T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())] if digest else
        [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(sent.value, SparkFiles.get(name))
        decode = decoder_of(encoder.tokenizer)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                columns = [[], [], []]
                for ids in encoder.encode(part.column(1)):
                    columns[0].append(len(ids) // 4)
                    text = decode(np.frombuffer(ids, "<u4"))
                    columns[1].append(hashlib.sha256(ids).hexdigest() if digest else np.frombuffer(ids, "<i4"))
                    columns[2].append(hashlib.sha256(text.encode()).hexdigest() if digest else text)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, t) for c, t in zip(
                        columns, [pa.int64(), pa.string() if digest else pa.list_(pa.int32()), pa.string()]))], schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def decoder_of(tokenizer: Tokenizer):
    """A function from ids to the text that ``tokenizer.decode(ids, skip_special_tokens=False)`` gives."""
    if tokenizer.decoder is not None:
        return lambda ids: tokenizer.decode(ids.tolist(), skip_special_tokens=False)
    # Without a decoder of its own the tokenizer joins its tokens by spaces.
    tokens = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size(with_added_tokens=True))]
    return lambda ids: " ".join(map(tokens.__getitem__, ids.tolist()))


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    return encode_texts(read_table(spark, source_dir, "documents"), read_definition(WORD_TOKENIZER), digest=True)


def read_definition(name: str, folder: str | None = None) -> str:
    with open(tokenizer_path(name, folder), encoding="utf-8") as f:
        return f.read()
