"""Benchmark decontamination: find test items inside documents, however long.

An item is in a document if the document holds at least ``CONTAINMENT`` of the
item's distinct five-word shingles. Similarity of the two sets says little
when one is a paragraph and the other a book, so the search is for containment
and its sketches follow the item: items are partitioned by size, and each keeps
the smallest hashes of its shingles (a bottom-k MinHash), one more than an
item of its partition may miss. Every document that contains the item then
holds at least one of them. Candidates are verified on the shingles themselves.

Items are taken in blocks of bounded size, each sent to all tasks once and held
against every document; documents never move.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from kirana.llm.common import SPACE_BYTES, WordHasher, read_table, slices, utf8

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Bytes of item texts that are sent to the tasks at once.
BLOCK_BYTES = 4 << 20

#: Case and ASCII punctuation don't make an item another.
_BREAKS = SPACE_BYTES + string.punctuation.encode()
_PLAIN = bytes.maketrans(_BREAKS, b" " * len(_BREAKS))


def shingles_of(text: bytes, length: int = SHINGLE_WORDS) -> set[tuple[bytes, ...]]:
    words = text.translate(_PLAIN).lower().split()
    return set(zip(*(words[i:] for i in range(length))))


class ItemBlock:
    """Sketches and shingles of some items; built in each task from their texts."""

    def __init__(self, items: list[tuple]):
        self.hasher = WordHasher(_BREAKS, fold_case=True)
        self.items, self.by_hash, self.lengths = [], defaultdict(list), {SHINGLE_WORDS}
        for item_id, text in items:
            # An item of few words is one shingle of its own length.
            length = min(SHINGLE_WORDS, len(text.translate(_PLAIN).split()))
            if not length:
                continue
            shingles = shingles_of(text, length)
            self.lengths.add(length)
            partition = len(shingles).bit_length()
            may_miss = int(round((1 - CONTAINMENT) * (2**partition - 1), 6))
            hashes = np.unique(self.hasher.runs(self.hasher([text])[0], length))
            for h in hashes[: may_miss + 1].tolist():
                self.by_hash[h].append(len(self.items))
            self.items.append((item_id, length, shingles))
        self.sketches = np.array(sorted(self.by_hash), np.uint64)
        self.bits = np.uint64(64 - max(16, (16 * len(self.sketches)).bit_length()))
        self.seen = np.zeros(1 << (64 - int(self.bits)), bool)
        self.seen[self.sketches >> self.bits] = True

    def find(self, texts: list[bytes]) -> Iterator[tuple[int, int | None, float]]:
        """``(index of the text, item_id, containment)`` of every item in every text."""
        for first, part in slices(texts):
            hashes, counts = self.hasher(part)
            candidates = defaultdict(set)
            for length in self.lengths:
                runs = self.hasher.runs(hashes, length)
                at = np.flatnonzero(self.seen[runs >> self.bits])
                at = at[np.isin(runs[at], self.sketches)]
                for k, h in zip(np.searchsorted(np.cumsum(counts), at, "right").tolist(), runs[at].tolist()):
                    candidates[k].update(self.by_hash[h])
            for k, found in candidates.items():
                shingles = {length: shingles_of(part[k], length) for length in {self.items[i][1] for i in found}}
                for i in sorted(found):
                    item_id, length, wanted = self.items[i]
                    share = len(wanted & shingles[length]) / len(wanted)
                    if share >= CONTAINMENT:
                        yield first + k, item_id, share


def item_blocks(items: DataFrame, most: int = BLOCK_BYTES) -> Iterator[list[tuple]]:
    """The items in blocks of about ``most`` bytes; the driver holds one at a time."""
    block, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        text = (row.text or "").encode()
        if block and size + len(text) > most:
            yield block
            block, size = [], 0
        block.append((row.item_id, text))
        size += len(text)
    if block:
        yield block


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, item_id, containment)`` for every item found in a row of ``docs(doc_id, text)``.

    Items of under five words are found where all of them stand in a row; items
    without a word never are, nor is anything in NULL or empty texts. Repeated rows and items each report. An
    empty table on either side gives no rows.
    """
    schema = T.StructType([docs.schema["doc_id"], items.schema["item_id"], T.StructField("containment", T.DoubleType())])
    id_type = to_arrow_type(items.schema["item_id"].dataType)
    found = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items):
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterable[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            search = ItemBlock(sent.value)
            for batch in batches:
                if hits := list(search.find(utf8(batch.column(1)))):
                    at, ids, shares = zip(*hits)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(at)), pa.array(ids, id_type), pa.array(shares, pa.float64())],
                        schema.names)

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(run, schema))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` holds none of the items, with all their columns."""
    at = docs.columns.index("text")
    for block in item_blocks(items):
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterable[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            search = ItemBlock(sent.value)
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[k for k, _, _ in search.find(utf8(batch.column(at)))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_decontamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of it that is there."""
    return find_items(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
