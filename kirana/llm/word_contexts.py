"""What the words before a word say about it: weights of word runs for a back-off model.

A context is up to ``DEPTH`` preceding words, or a text's beginning and the words
since. It is kept if what follows it diverges from what its suffix (the context
less its first word) predicts. Of the n times a word follows a context, all but
``DISCOUNT`` count for it; what the words of a context give up, and followers seen
once, go to the suffix's distribution. So every context's probabilities sum to one.

The log probability of a text under the longest kept contexts is the sum of its
words' own plus one weight for every run of words in it: what a kept context leaves
to its suffix, and what a known follower has beyond that. Scoring is thus one
look-up a run, and contexts need not be gathered anywhere.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm.common import WordHasher, in_slices, mixed, ordered, staged, staged_for_now, tallied, utf8

DEPTH = 2
DISCOUNT = 0.5
#: Evidence (in nats over all occurrences) that a context differs from its suffix.
LEAST_DIVERGENCE = 20.0
#: The key of a text's beginning and end.
EDGE = np.uint64(0x5851F42D4C957F2D)
#: Bits of a filter. With more keys it lets more runs through to the join; results stay the same.
FILTER_BITS = 1 << 27
#: Runs that a task counts before it hands its counts on.
REMEMBERED = 4_000_000
#: Runs that are counted together, about; more text makes more such groups, not larger ones.
GROUPED = 200_000


def joined(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Key of a run from the keys of the run less its last and less its first word."""
    with np.errstate(over="ignore"):
        return mixed(context * np.uint64(0x9E3779B97F4A7C15) + suffix)


def word_keys(hasher: WordHasher, words: list[bytes]) -> np.ndarray:
    """Keys of single words; the empty word is a text's edge."""
    hashes, counts = hasher(words)
    keys = np.full(len(words), EDGE)
    keys[counts > 0] = hashes
    return keys


def runs(hasher: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each depth: context and suffix of every run of ``depth + 1`` words, and the index of its text."""
    words, counts = hasher(texts)
    ends = np.cumsum(counts + 1)
    inside = np.ones(len(words) + len(texts) + 1, bool)
    inside[0] = inside[ends] = False
    keys = np.full(len(inside), EDGE)
    keys[inside] = words
    text = np.repeat(np.arange(len(texts)), counts + 1)
    whole = np.ones(len(keys) - 1, bool)
    for depth in range(1, DEPTH + 1):
        if depth > 1:
            whole = whole[:-1] & inside[depth - 1:-1]
        context, suffix = keys[:-1], keys[1:]
        yield context[whole], suffix[whole], text[depth - 1:][whole]
        keys = joined(context, suffix)


def key_filter(keys: DataFrame) -> np.ndarray:
    """Bits of which two in one number are set for every ``key``, and for few others."""
    place = F.col("key").bitwiseAND(FILTER_BITS - 1)
    bits = (keys.select(F.shiftright(place, 6).alias("at"),
                         F.expr("shiftleft(1L, cast(key & 63 as int)) | shiftleft(1L, cast(shiftright(key, 40) & 63 as int))").alias("bit"))
            .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return out.view(np.uint64)


def may_have(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(FILTER_BITS - 1)
    found = bits[(at >> np.uint64(6)).astype(np.int64)]
    return (found >> (keys & np.uint64(63)) & found >> (keys >> np.uint64(40) & np.uint64(63)) & np.uint64(1)).astype(bool)


def count_runs(docs: DataFrame, depth: int, shorter: np.ndarray, groups: int = 1) -> DataFrame:
    """``(key, context, suffix, n)`` of all runs of ``depth + 1`` words that occur twice or more.

    shorter: a filter of the runs one word shorter that do; no other run can. Runs are
    dealt to ``groups`` groups by their keys, and travel packed: most occur only once.
    """
    # Few bits are set unless the corpus is large, so little is sent.
    sent = docs.sparkSession.sparkContext.broadcast(zlib.compress(shorter, 1))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, parts, size = WordHasher(fold_case=True), [], 0
        bits = np.frombuffer(zlib.decompress(sent.value), np.uint64)

        def told() -> pa.RecordBatch:
            context, suffix = (np.concatenate(x) for x in zip(*parts))
            parts.clear()
            key = joined(context, suffix)
            first, n = tallied(key)
            group, context, suffix = key[first] % np.uint64(groups), context[first], suffix[first]
            bits = np.uint64(groups.bit_length())
            order = ordered(group << np.uint64(64) - bits | context >> bits)  # equal contexts side by side compress well
            group = group[order].astype(np.int64)
            cuts = np.flatnonzero(np.diff(group, prepend=-1))
            packed = [[x.tobytes() for x in np.split(column[order], cuts[1:])] for column in (context, suffix, n.astype(np.uint32))]
            return pa.RecordBatch.from_arrays([pa.array(group[cuts]), *(pa.array(x, pa.binary()) for x in packed)],
                                              ["group", "context", "suffix", "n"])

        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                context, suffix, _ = next(islice(runs(hasher, utf8(batch.column(0).slice(k, 500))), depth - 1, None))
                known = may_have(bits, context) & may_have(bits, suffix)
                parts.append((context[known], suffix[known]))
                size += int(known.sum())
                if size > REMEMBERED:
                    yield told()
                    size = 0
        if size:
            yield told()

    def summed(packed: pa.Table) -> pa.Table:
        context, suffix, n = (np.frombuffer(b"".join(packed[c].to_pylist()), t)
                              for c, t in (("context", np.uint64), ("suffix", np.uint64), ("n", np.uint32)))
        key = joined(context, suffix)
        first, n = tallied(key, n.astype(np.int64))
        first, n = first[n > 1], n[n > 1]
        return pa.table({"key": key[first].view(np.int64), "context": context[first].view(np.int64), "suffix": suffix[first].view(np.int64), "n": n})

    return (docs.select("text").mapInArrow(run, "group long, context binary, suffix binary, n binary")
            .groupBy("group").applyInArrow(summed, "key long, context long, suffix long, n long"))


def run_chances(found: DataFrame, contexts: DataFrame, suffixes: DataFrame) -> DataFrame:
    """``found`` with what each context leaves to its suffix (left), and the last word's chance by the suffix (less) and in full."""
    left = (found.groupBy("context").agg(F.sum("n").alias("followed"), F.count("*").alias("kinds"))
            .join(contexts.select(F.col("key").alias("context"), F.col("n").alias("all")), "context")
            .select("context", "all", F.log((F.col("all") - F.col("followed") + DISCOUNT * F.col("kinds")) / F.col("all")).alias("left")))
    return (found.join(left, "context").join(suffixes.select(F.col("key").alias("suffix"), F.col("p").alias("less")), "suffix")
            .withColumn("full", F.log((F.col("n") - DISCOUNT) / F.col("all") + F.exp(F.col("left") + F.col("less"))))
            .select("key", "context", "n", "all", "left", "less", "full"))


def run_weights(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``(key, n, weight)``: log10 weights of word runs, learned from ``docs(text)``.

    words: ``(key, n, p)`` of every word in ``docs``, p the natural logarithm of its own probability.
    """
    shorter, earlier, weights, drops = words, None, None, []
    groups = 1 + int(words.agg(F.sum("n")).first()[0] or 0) // GROUPED
    for depth in range(1, DEPTH + 1):
        shorter = shorter.where("n > 1")  # what a repeated run begins and ends with is repeated too
        found, drop_found = staged_for_now(count_runs(docs, depth, key_filter(shorter), groups), "word-runs")
        rows, drop_rows = in_slices(lambda part: run_chances(part(found, "context"), part(shorter, "key"), shorter), "word-run-chances")
        drop_found()
        kept, drop_kept = staged_for_now(
            rows.groupBy("context").agg(F.sum(F.expr("n * (full - less)")).alias("gain"), F.sum("n").alias("followed"),
                                        F.max("all").alias("n"), F.max("left").alias("left"))
            .where(F.expr("gain + (n - followed) * left") >= LEAST_DIVERGENCE).select("context", "n", "left"), "word-contexts")
        shorter = (rows.join(kept.select("context", F.lit(True).alias("kept")), "context", "left")
                   .select("key", "n", F.expr("if(kept, full, less)").alias("p"), F.expr("if(kept, full - less - left, 0D)").alias("weight")))
        # No longer run reads the longest ones, only their weights count.
        shorter, drop_shorter = staged_for_now(shorter if depth < DEPTH else shorter.where("weight <> 0"), "word-run-weights")
        drop_rows()
        drops += [drop_kept, drop_shorter]
        # A context of this depth is a run of the depth before; no other key comes twice.
        contexts = kept.select(F.col("context").alias("key"), "n", F.col("left").alias("weight"))
        weights = contexts if weights is None else weights.union(
            earlier.union(contexts).groupBy("key").agg(F.max("n").alias("n"), F.sum("weight").alias("weight")))
        earlier = shorter.where("weight <> 0").select("key", "n", "weight")
    weights = staged(weights.union(earlier).select("key", "n", (F.col("weight") / log(10)).alias("weight")), "run-weights")
    for drop in drops:
        drop()
    return weights
