"""Substring dedup: remove passages that a document with a smaller doc_id already has.

A passage counts from ``WINDOW`` consecutive words. Every document has as many
suffixes as words, and most begin like no other, so suffixes are split by
prefixes of growing length, as in a suffix tree built part by part:

1. Each window is filed under its lowest-hashed run of ``PREFIX`` words, which
   equal windows share at the same place. Neighbouring windows mostly share it
   too and travel as one group; groups whose prefix only one document has are
   leaves and drop out, which is nearly all of a clean corpus.
2. Groups that agree over their whole length are one node: its first document
   keeps the words, the others lose them.
3. Only where different groups share a prefix (at a passage's edges) are single
   windows compared, again by the first document of each node.

Nodes are formed by aggregates that combine before the shuffle. Rows get their
node's first document by joins, where adaptive execution splits the partition of
a passage that very many documents share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.llm.common import WordHasher, read_table, staged, utf8

WINDOW, PREFIX = 50, 16
#: A row is known by its doc_id and, should that repeat, a hash of its text.
ROW = ["doc_id", "version"]


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.hash("text").alias("version"), "text")


class Prefixes:
    """Files the windows of a text under their lowest-hashed prefix."""

    def __init__(self, window: int, prefix: int):
        self.window, self.prefix = window, prefix
        self.hasher = WordHasher()

    def groups(self, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """``prefix, content, first, n``: windows ``first`` to ``first + n - 1`` share a prefix; content is their words' hash."""
        width = self.window - self.prefix + 1
        prefixes = self.hasher.runs(hashes, self.prefix)
        n_windows = len(hashes) - self.window + 1
        lowest = np.empty(n_windows, np.int64)
        for k in range(0, n_windows, 50_000):
            part = np.lib.stride_tricks.sliding_window_view(prefixes[k: k + 50_000 + width - 1], width)[: n_windows - k]
            lowest[k: k + len(part)] = part.argmin(1) + np.arange(k, k + len(part))
        first = np.flatnonzero(np.diff(lowest, prepend=-1))
        n = np.diff(np.append(first, n_windows))
        content = np.zeros(len(first), np.uint64)
        for length in np.unique(n):
            same = n == length
            content[same] = self.hasher.runs(hashes, int(length) + self.window - 1)[first[same]]
        return prefixes[lowest[first]], content, first, n


def _signed(h: np.ndarray) -> pa.Array:
    return pa.array(h.view(np.int64))


def window_groups(docs: DataFrame, window: int, prefix: int) -> DataFrame:
    """``(doc_id, version, prefix, content, first, n)`` for all windows of all texts."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("version", T.IntegerType()), *(T.StructField(c, T.LongType()) for c in ("prefix", "content")),
                           *(T.StructField(c, T.IntegerType()) for c in ("first", "n"))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = Prefixes(window, prefix)
        for batch in batches:
            rows, parts = [], []
            for i, text in enumerate(utf8(batch.column(2))):
                hashes, _ = make.hasher([text])
                if len(hashes) >= window:
                    parts.append(make.groups(hashes))
                    rows.append(np.full(len(parts[-1][0]), i))
            if parts:
                key, content, first, n = (np.concatenate(c) for c in zip(*parts))
                at = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), _signed(key), _signed(content),
                     pa.array(first, pa.int32()), pa.array(n, pa.int32())], schema.names)

    return _rows(docs.where("doc_id is not null")).mapInArrow(run, schema)


def single_windows(docs: DataFrame, groups: DataFrame, window: int) -> DataFrame:
    """``(doc_id, version, prefix, content, first)`` of every window in ``groups``, hashed from the texts."""
    wanted = groups.groupBy(ROW).agg(F.collect_list(F.struct("prefix", "first", "n")).alias("groups"))
    schema = T.StructType([docs.schema["doc_id"], T.StructField("version", T.IntegerType()), T.StructField("prefix", T.LongType()), T.StructField("content", T.LongType()),
                           T.StructField("first", T.IntegerType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for i, (text, found) in enumerate(zip(utf8(batch.column(2)), batch.column(3))):
                runs = hasher.runs(hasher([text])[0], window)
                key, first, n = (found.values.field(c).to_numpy() for c in ("prefix", "first", "n"))
                at = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
                row = pa.array(np.full(len(at), i))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), batch.column(1).take(row), pa.array(np.repeat(key, n)), _signed(runs[at]),
                     pa.array(at, pa.int32())], schema.names)

    return _rows(docs).join(wanted, ROW).select(*ROW, "text", "groups").mapInArrow(run, schema)


def _with_first(rows: DataFrame) -> DataFrame:
    nodes = rows.groupBy("prefix", "content").agg(F.min("doc_id").alias("first_doc"))
    return rows.join(nodes, ["prefix", "content"])


def repeated_passages(docs: DataFrame, window: int = WINDOW, prefix: int = PREFIX) -> DataFrame:
    """``(doc_id, version, first, past)``: word ranges whose windows all start in a document with a smaller doc_id too.

    Ranges may overlap. Texts under ``window`` words, NULL texts and rows
    without a doc_id have none; rows with the same doc_id don't repeat each other.
    """
    groups = staged(window_groups(docs, window, prefix), "window-groups")
    shared = groups.groupBy("prefix").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"),
                                          (F.min("content") < F.max("content")).alias("differ")).where("a < b")
    found = staged(_with_first(groups.join(shared.select("prefix", "differ"), "prefix")), "shared-prefixes")
    whole = found.where("first_doc < doc_id").select(*ROW, "first", (F.col("first") + F.col("n") + (window - 1)).alias("past"))
    edges = single_windows(docs, found.where("first_doc = doc_id and differ"), window)
    single = _with_first(staged(edges, "single-windows")).where("first_doc < doc_id") \
        .select(*ROW, "first", (F.col("first") + window).alias("past"))
    return whole.unionByName(single)


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW, prefix: int = PREFIX, digest: bool = False) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)`` of every row of ``docs(doc_id, text)``.

    ``text`` has the words that stay, joined by single spaces; with ``digest``
    there is their SHA-256 in ``kept_sha256`` instead.
    """
    ranges = repeated_passages(docs, window, prefix).groupBy(ROW) \
        .agg(F.collect_list(F.struct("first", "past")).alias("ranges"))
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                           T.StructField("kept_sha256" if digest else "text", T.StringType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, out = [], [], []
            for text, found in zip(utf8(batch.column(1)), batch.column(2)):
                words = text.split()
                counts.append(len(words))
                if found.is_valid:
                    steps = np.zeros(len(words) + 1, np.int64)
                    np.add.at(steps, found.values.field("first").to_numpy(), 1)
                    np.add.at(steps, found.values.field("past").to_numpy(), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()]
                removed.append(counts[-1] - len(words))
                kept = b" ".join(words)
                out.append(hashlib.sha256(kept).hexdigest() if digest else kept.decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(out, pa.string())],
                schema.names)

    return _rows(docs).join(ranges, ROW, "left").select("doc_id", "text", "ranges").mapInArrow(run, schema)


def substring_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """What stays of every document without the passages that earlier documents have."""
    return drop_repeated_passages(read_table(spark, source_dir, "documents"), digest=True)
