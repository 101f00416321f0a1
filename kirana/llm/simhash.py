"""SimHash near-dedup: group documents whose 64-bit fingerprints nearly agree.

Fingerprints are eight bytes. Two that differ in at most ``max_bits`` bits
share at least ``8 - max_bits`` of them, position by position. The inverted
index therefore posts every distinct fingerprint under each choice of that many
positions and their bytes: a pair that meets in a posting list has the
guaranteed number of matches, one that meets nowhere cannot be near, and the
pairs that meet are verified bit by bit. Equal fingerprints are one entry of
the index, so copies are never paired with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.llm.common import read_table, staged, utf8
from kirana.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2


def fingerprints_of(texts: list[bytes], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text: bit ``b`` is set if it is in over half the shingles' hashes."""
    out = np.zeros(len(texts), np.int64)
    for k, text in enumerate(texts):
        words = text.lower().split()
        if not words:
            continue
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) \
            if len(words) >= shingle_words else [b" ".join(words)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
        ones = np.zeros(64, np.int64)
        for part in np.array_split(hashes, len(hashes) // 65536 + 1):
            ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        out[k] = np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0]
    return out


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, simhash)`` of every row; NULL, empty and blank texts have fingerprint zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(fingerprints_of(utf8(batch.column(1)), shingle_words))], ["doc_id", "simhash"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("simhash", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)`` for all distinct values ``a < b`` of ``prints(simhash)`` within ``max_bits`` bits.

    The index has many entries for each value, which Spark's size estimate leaves out.
    So the join is told to shuffle; else all entries might be gathered for a broadcast.
    """
    postings = []
    for k, free in enumerate(combinations(range(8), max_bits)):
        mask = sum(255 << (8 * i) for i in range(8) if i not in free)
        mask -= (mask >> 63) << 64
        postings.append(F.struct(F.lit(k).alias("positions"), F.col("simhash").bitwiseAND(F.lit(mask)).alias("bytes")))
    index = prints.select("simhash", F.explode(F.array(*postings)).alias("p")).select("simhash", "p.*")
    a, b = index.withColumnRenamed("simhash", "a"), index.withColumnRenamed("simhash", "b")
    return (a.join(b.hint("merge"), ["positions", "bytes"])
            .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .select("a", "b"))


def near_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(simhash, component_id)``: the smallest doc_id reachable over links of ``max_bits`` bits.

    ``prints(doc_id, simhash)`` may repeat rows. Rows without a doc_id count for
    links but name no group unless nothing else does (component_id is then NULL).
    """
    classes = prints.groupBy("simhash").agg(F.min("doc_id").alias("first_doc"))
    groups = connected_components(near_pairs(classes.select("simhash"), max_bits))
    joined = (classes.join(groups.withColumnRenamed("node", "simhash").hint("merge"), "simhash", "left")
              .withColumn("component", F.coalesce("component", "simhash")))
    least = joined.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    return joined.join(least, "component").select("simhash", "component_id")


def group_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: fingerprint in hexadecimal and its group's smallest doc_id."""
    prints = staged(with_fingerprint(docs, shingle_words), "fingerprints")
    return (prints.join(near_groups(prints, max_bits).hint("merge"), "simhash")
            .select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` that stay: one of each group of near duplicates, the one with the smallest doc_id.

    Of repeated rows with that doc_id one stays. Rows without a doc_id stay.
    """
    kept = group_near_duplicates(docs, shingle_words, max_bits).where("doc_id = component_id").select("doc_id").distinct()
    missing = docs.where("doc_id is null")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(missing)


def simhash_near_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return group_near_duplicates(read_table(spark, source_dir, "documents"))
