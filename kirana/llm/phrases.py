"""Collocations: phrases whose words stand together more often than chance would have it.

All lengths are counted by dynamic itemset counting. The documents are dealt
into shards, which are scanned in turn, over and over. Words are counted from
the start. A longer phrase is counted from the scan after both phrases one word
shorter have reached the threshold, and for one full cycle, so it has been looked
for in every shard. Later scans thus count only phrases that can still become
frequent, and lengths overlap instead of waiting for each other.

Which phrases have reached the threshold, and in which scan, is kept as one byte
per slot of a table of fixed size, found by a hash. Phrases that share a slot
may be counted for nothing; no phrase is missed, and counts go by the phrase
itself. So a fuller table costs time but changes no result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.llm.common import WordHasher, distinct, mixed, read_table, slices, staged, utf8

LEAST_COUNT, MOST_WORDS, TOP = 10, 3, 2000
SHARDS = 2
SLOT_BITS = 25
NEVER = np.uint8(255)
#: Bits per row of the packed table that tasks return.
BLOCK = 1 << 16
BREAKS = b".,;:!?\n\v\f\r"
COUNTS = "lang string, since int, phrase string, n long"
#: Bytes of text that are counted together, and that are hashed at a time: hashing takes some 50 bytes a byte.
COUNTED, HASHED = 1 << 22, 1 << 19
#: Phrases that a task hands on at a time.
HANDED_ON = 1 << 16


class PhraseScanner:
    """Finds the phrases of texts that are to be counted in one scan.

    reached: for every slot the scan in which a phrase of the slot reached the threshold.
    """

    def __init__(self, reached: np.ndarray, scan: int = 0, shards: int = SHARDS, most_words: int = MOST_WORDS):
        self.hasher = WordHasher(b" \t" + BREAKS, fold_case=True)
        self.is_break = np.zeros(256, bool)
        self.is_break[list(BREAKS)] = True
        self.reached, self.scan, self.shards, self.most_words = reached, scan, shards, most_words

    def slots(self, hashes: np.ndarray, length: int, lang: str) -> np.ndarray:
        """The slot of every run of ``length`` words."""
        salt = self.hasher([lang.encode() + b" "])[0]
        runs = self.hasher.runs(hashes, length)
        return mixed(runs ^ (salt[0] if len(salt) else np.uint64(0))) >> np.uint64(64 - SLOT_BITS)

    def counts(self, texts: list[bytes], lang: str) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
        """``(since, phrases, counts)`` for each length; ``since`` is the scan that first counted the phrase."""
        starts, ends, _, joined = self.hasher.spans(texts)
        if not len(starts):
            return
        hashes = np.concatenate([self.hasher(part)[0] for _, part in slices(texts, HASHED)])
        first, word = distinct(hashes)
        joined = joined.lower()
        vocabulary = pa.array([joined[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())], pa.binary()).cast("string")
        if self.scan < self.shards:
            yield np.zeros(len(first), np.int32), vocabulary, np.bincount(word)
        broken = np.cumsum(self.is_break[np.frombuffer(joined, np.uint8)], dtype=np.int32)
        tied = broken[ends[:-1] - 1] == broken[starts[1:]]
        whole = np.ones(len(word), bool)
        for length in range(2, self.most_words + 1):
            whole = whole[:-1] & tied[length - 2:]
            shorter = self.reached[self.slots(hashes, length - 1, lang)]
            latest = np.maximum(shorter[:-1], shorter[1:])
            # Counted from the scan after both parts reached the threshold, for one full cycle.
            at = np.flatnonzero(whole & (latest != NEVER) & (latest + np.int32(self.shards) >= self.scan))
            if not len(at):
                continue
            key = word[at]
            for k in range(1, length):
                if len(first) ** (k + 1) >= 1 << 63:
                    key = distinct(key)[1]
                key = key * len(first) + word[at + k]
            one, codes = distinct(key)
            at, n = at[one], np.bincount(codes)
            phrases = pc.binary_join_element_wise(*[vocabulary.take(pa.array(word[at + k])) for k in range(length)], " ")
            yield latest[at].astype(np.int32) + 1, phrases, n


def _scanned(docs: DataFrame, reached: np.ndarray, scan: int, shards: int, most_words: int) -> DataFrame:
    """Phrase counts of one shard, still split by task."""
    # Most slots are empty, so little is sent.
    sent = docs.sparkSession.sparkContext.broadcast(zlib.compress(reached, 1))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = PhraseScanner(np.frombuffer(zlib.decompress(sent.value), np.uint8), scan, shards, most_words)
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                own = batch.column(1).filter(pc.equal(batch.column(0), lang))
                texts = (t for k in range(0, len(own), 500) for t in utf8(own.slice(k, 500)))
                for _, part in slices(texts, COUNTED):
                    for since, phrases, n in scanner.counts(part, lang):
                        found = pa.RecordBatch.from_arrays([pa.repeat(lang, len(n)), pa.array(since), phrases, pa.array(n, pa.int64())],
                                                           ["lang", "since", "phrase", "n"])
                        yield from (found.slice(k, HANDED_ON) for k in range(0, len(n), HANDED_ON))

    shard = docs.where(F.pmod(F.xxhash64("lang", "text"), F.lit(shards)) == scan % shards)
    return shard.select("lang", "text").mapInArrow(run, COUNTS)


def _slots_of(phrases: DataFrame) -> np.ndarray:
    """The slots of ``phrases(lang, words, phrase)``, as a packed table of bits built block by block."""

    def slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = PhraseScanner(np.zeros(0, np.uint8))
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for lang, length in {*zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())}:
                own = table.filter(pc.and_(pc.equal(table["lang"], lang), pc.equal(table["words"], length)))
                hashes, counts = scanner.hasher(utf8(own["phrase"]))
                found = scanner.slots(hashes, length, lang)[np.cumsum(counts) - counts].astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found // BLOCK), pa.array(found % BLOCK)], ["block", "bit"])

    def packed(key: tuple, block: pa.Table) -> pa.Table:
        bits = np.zeros(BLOCK, bool)
        bits[block["bit"].to_numpy()] = True
        return pa.table({"block": [key[0].as_py()], "bits": [np.packbits(bits).tobytes()]})

    rows = (phrases.select("lang", "words", "phrase").mapInArrow(slots, "block long, bit long").distinct()
            .groupBy("block").applyInArrow(packed, "block long, bits binary").collect())
    table = np.zeros((1 << SLOT_BITS) // BLOCK * BLOCK, bool)
    for r in rows:
        table[r.block * BLOCK:(r.block + 1) * BLOCK] = np.unpackbits(np.frombuffer(r.bits, np.uint8)).astype(bool)
    return table


def frequent_phrases(docs: DataFrame, least_count: int = LEAST_COUNT, most_words: int = MOST_WORDS,
                     shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """All phrases of ``docs(lang, text)`` with at least ``least_count`` occurrences, and each language's words.

    Returns ``(lang, words, phrase, n)``, with single words among the phrases, and ``(lang, n)``.
    A-Z are lower-cased; phrases don't reach across ``.,;:!?`` and line ends.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    reached = np.full(1 << SLOT_BITS, NEVER)
    pending, complete, totals, latest = None, [], None, 0
    for scan in range(shards * most_words):
        rows = _scanned(docs, reached, scan, shards, most_words)
        if pending is not None:
            rows = rows.unionByName(pending)
        full_cycle, is_frequent, one_word = F.col("since") == scan - shards + 1, F.col("n") >= least_count, ~F.contains("phrase", F.lit(" "))
        counted = rows.groupBy("lang", "since", "phrase").agg(F.sum("n").alias("n"))
        # Rare words stay for their language's total; longer phrases that turned out rare go.
        counted = staged(counted.where(~full_cycle | is_frequent | one_word), f"phrases-{scan}")
        frequent = counted.where(is_frequent).withColumn("words", F.size(F.split("phrase", " ")))
        complete.append(frequent.where(full_cycle))
        if scan == shards - 1:
            totals = counted.where(one_word).groupBy("lang").agg(F.sum("n").alias("n"))
        pending = counted.where(~full_cycle)
        fresh = _slots_of(frequent.where(F.col("words") < most_words)) & (reached == NEVER)
        reached[fresh] = scan
        latest = scan if fresh.any() else latest
        # Whatever the latest phrases set off has been looked for in all shards.
        if scan >= latest + shards:
            break
    found = complete[0]
    for more in complete[1:]:
        found = found.unionByName(more)
    return staged(found.select("lang", "words", "phrase", "n"), "frequent-phrases"), totals


def rank_collocations(phrases: DataFrame, totals: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much their parts attract each other.

    A phrase is cut in two where its score ``1000000 * a² / (l * r)`` is lowest (a, l,
    r: occurrences of the phrase and of both parts). It is left out if a longer
    phrase holds it and has at least half as many occurrences.
    """
    whole = lambda c: F.col(c).cast("decimal(16,0)")
    known = phrases.select("lang", "phrase", "n")
    longer = phrases.where("words > 1").withColumnRenamed("n", "a").withColumn("w", F.split("phrase", " ", -1))
    part = lambda start, length: F.array_join(F.slice("w", start, length), " ")
    cuts = (longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .select("lang", "phrase", "words", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words")).alias("right"))
            .join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    score = F.call_function("div", whole("a") * whole("a") * F.lit(1_000_000).cast("decimal(7,0)"), whole("l") * whole("r"))
    best = (cuts.withColumn("score", score).groupBy("lang", "phrase", "words", "a")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*"))
    inner = F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda m: F.transform(
        F.sequence(F.lit(1), F.col("words") - m + 1), lambda i: F.array_join(F.slice("w", i, m), " ")))
    held = (longer.where("words > 2").select("lang", "a", F.explode(F.array_distinct(F.flatten(inner))).alias("phrase"))
            .groupBy("lang", "phrase").agg(F.max("a").alias("held")))
    kept = best.join(held, ["lang", "phrase"], "left").where("held is null or 100 * held < 50 * a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    return (kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def mine_collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """``rank_collocations`` of all phrases of two and three words in ``docs(lang, text)``.

    NULL texts are empty, a NULL lang is ``und``, repeated rows count each time
    and other columns are ignored; a language without frequent phrases has no rows.
    """
    return rank_collocations(*frequent_phrases(docs), top)


def collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest collocations in each language of the documents."""
    return mine_collocations(read_table(spark, source_dir, "documents"))
