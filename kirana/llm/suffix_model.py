"""Language-model scores from a probabilistic suffix tree, beside a unigram baseline.

A text is its words in lower case and one end; the tree spells them: symbols are
the bytes of a word and the space after it, and a context is what the word has
shown so far, from the space before it. A context of up to ``DEPTH`` symbols is
kept if it makes up at least ``LEAST_SHARE`` of the training corpus (so there are
at most ``DEPTH / LEAST_SHARE``, however large that is) and if what follows it
diverges from what follows its suffix. Next-symbol distributions are smoothed by
the suffix's own. Scoring walks from one longest kept suffix to the next.

A word seen in training is also a symbol of its own: of its occurrences all but
``DISCOUNT`` count for it, and what all words give up is shared by the tree, as in
absolute discounting. Like the baseline, the model takes all words that training
never saw for one token, "unseen"; its probability is what the tree leaves for
spellings that no known word has.

That is a word's own probability. In a text, each word is predicted from the longest
kept context of words before it, which backs off to the word's own (``word_contexts``).

All counts come from all training documents. The most frequent words' counts and
runs' weights go to every task; the others, of which there is no bound, are joined.
Words are told apart by their 64-bit hashes.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.llm import word_contexts
from kirana.llm.common import WordHasher, in_slices, mixed, read_table, slices, staged, staged_for_now, tallied, utf8

DEPTH, LEAST_SHARE = 5, 1e-4
#: Evidence (in nats over all occurrences) that a context differs from its suffix.
LEAST_DIVERGENCE = 20.0
#: Weight of the suffix's distribution, in occurrences.
SMOOTHING = 4.0
DISCOUNT = 0.5
#: The most words whose counts, and runs whose weights, all tasks get.
FREQUENT_WORDS, FREQUENT_RUNS = 1_000_000, 3_000_000
#: Words that a task counts before it hands its counts on.
REMEMBERED = 2_000_000
#: Weights that the other runs are looked up in together, about, and the fewest such groups.
GROUPED, LEAST_GROUPS = 1_000_000, 32
#: Followers of contexts that a task holds before it adds them up.
ADDED_UP = 4_000_000


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def cut_out(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The given pieces of ``data``, one after the other."""
    return data[np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over all texts, with the number of texts under the empty word."""
    lower = np.frombuffer(bytes(range(256)).lower(), np.uint8)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, parts, size = WordHasher(fold_case=True), [], 0

        def told() -> pa.RecordBatch:
            keys, n, lengths, data = (np.concatenate(x) for x in zip(*parts))
            parts.clear()
            first, n = tallied(keys, n)
            data = cut_out(data, (np.cumsum(lengths) - lengths)[first], lengths[first])
            offsets = np.append(0, np.cumsum(lengths[first])).astype(np.int32)
            words = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            return pa.RecordBatch.from_arrays([words, pa.array(n)], ["word", "n"])

        for batch in batches:
            for _, texts in slices(utf8(batch.column(0)), 1 << 21):
                starts, ends, _, joined = hasher.spans(texts)
                keys = hasher.hashes(starts, ends, joined)
                first, n = tallied(keys)
                lengths = (ends - starts)[first]
                parts.append((np.append(keys[first], word_contexts.EDGE), np.append(n, len(texts)), np.append(lengths, 0),
                              lower[cut_out(np.frombuffer(joined, np.uint8), starts[first], lengths)]))
                size += len(first)
                if size > REMEMBERED:
                    yield told()
                    size = 0
        if parts:
            yield told()

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all words, each with a space before and after, and where each begins."""
    data = np.frombuffer(b"".join(b" %b " % (w or b"\n") for w in words), np.uint8)
    lengths = np.fromiter((max(len(w), 1) + 2 for w in words), np.int64, len(words))
    return np.maximum(data, 1), np.cumsum(lengths) - lengths


def count_contexts(words: DataFrame) -> DataFrame:
    """``(key, n)``: how often a symbol follows a context. The key's last byte is the symbol, the ones before the context."""

    def summed(made: list[np.ndarray], weights: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate(made)
        first, n = tallied(mixed(keys.view(np.uint64)), np.concatenate(weights))
        return keys[first], n

    def told(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts.astype(np.int64))], ["key", "n"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, weights = [], []
        for batch in batches:
            data, starts = spelled(batch.column(0).to_pylist())
            place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
            weight = np.repeat(batch.column(1).to_numpy().astype(float), np.diff(np.append(starts, len(data))))
            key = data.astype(np.int64)
            for depth in range(DEPTH + 1):
                if depth:
                    key[depth:] |= data[:-depth].astype(np.int64) << (8 * depth)
                follows = place > max(depth - 1, 0)
                made.append(key[follows])
                weights.append(weight[follows])
            if sum(map(len, made)) > ADDED_UP:
                keys, counts = summed(made, weights)
                made, weights = [keys], [counts]
                if len(keys) > ADDED_UP // 2:
                    yield told(keys, counts)
                    made, weights = [], []
        if made:
            yield told(*summed(made, weights))

    return words.select("word", "n").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


class Tree(NamedTuple):
    """follow[state, symbol]: the next longest suffix; log10[state, symbol]: the symbol's probability."""

    follow: np.ndarray
    log10: np.ndarray
    start: int

    def score(self, words: list[bytes]) -> np.ndarray:
        """log10 probability of each word."""
        data, starts = spelled(words)
        lengths = np.diff(np.append(starts, len(data)))
        total, state = np.zeros(len(words)), np.full(len(words), self.start)
        order = np.argsort(-lengths, kind="stable")
        many = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0)), "left")
        for k, n in enumerate(many.tolist(), 1):
            live = order[:n]
            symbol = data[starts[live] + k]
            total[live] += self.log10[state[live], symbol]
            state[live] = self.follow[state[live], symbol]
        return total


def grow(contexts: DataFrame) -> Tree:
    """Choose contexts by share and divergence, smooth their distributions, and link them by longest suffix."""
    contexts = contexts.withColumn("context", F.shiftright("key", 8))
    total = contexts.where("context = 0").agg(F.sum("n")).first()[0] or 0
    common = contexts.groupBy("context").agg(F.sum("n").alias("all")).where(F.col("all") >= max(1.0, LEAST_SHARE * total))
    rows = contexts.join(common.select("context"), "context").select("key", "n").toPandas()
    counts: dict[int, np.ndarray] = {0: np.zeros(256)}
    for key, n in zip(rows["key"].tolist(), rows["n"].tolist()):
        counts.setdefault(key >> 8, np.zeros(256, np.float32))[key & 255] = n
    shorter = lambda c: c & ((1 << 8 * ((c.bit_length() + 7) // 8 - 1)) - 1)
    smooth = {0: (counts[0] + 1) / (counts[0].sum() + 256)}
    kept = {0}
    for c in sorted(counts)[1:]:
        suffix, n = smooth[shorter(c)], counts[c].sum()
        smooth[c] = (counts[c] + SMOOTHING * suffix) / (n + SMOOTHING)
        seen = counts[c] > 0
        if (counts[c][seen] * np.log(counts[c][seen] / n / suffix[seen])).sum() >= LEAST_DIVERGENCE or c == 32:
            while c and c not in kept:  # with its suffixes and beginnings, so that every state can be reached
                kept.add(c)
                rest = c
                while rest := shorter(rest):
                    kept.add(rest)
                c >>= 8
    kept = sorted(c for c in kept if c in smooth)
    state = {c: i for i, c in enumerate(kept)}
    longer = defaultdict(list)
    for c in kept[1:]:
        longer[c >> 8].append(c)
    follow = np.zeros((len(kept), 256), np.int32)
    for c in kept:  # ascending, so a context's suffix is linked before it
        if c:
            follow[state[c]] = follow[state[shorter(c)]]
        for x in longer[c]:
            follow[state[c], x & 255] = state[x]
    return Tree(follow, np.log10(np.stack([smooth[c] for c in kept])).astype(np.float32), state.get(32, 0))


def spell_words(words: DataFrame, tree: Tree) -> DataFrame:
    """``(word, key, n, share)`` of all ``words(word, n)``: the word's key in runs, and the tree's probability of it."""
    sent = words.sparkSession.sparkContext.broadcast(tree)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=True)
        for batch in batches:
            spellings = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(word_contexts.word_keys(hasher, spellings).view(np.int64)), batch.column(1),
                                              pa.array(10.0 ** sent.value.score(spellings), pa.float64())], ["word", "key", "n", "share"])

    return words.select("word", "n").mapInArrow(run, "word binary, key long, n long, share double")


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows of ``counts`` with the highest ``n``, not more than ``most``; equal ones are all in or all out."""
    sizes = counts.groupBy("n").agg(F.count("*").alias("rows")).toPandas().sort_values("n", ascending=False)
    fits = sizes["rows"].cumsum() <= most
    return counts if fits.all() else counts.where(F.col("n") > int(sizes["n"][~fits].max()))


def beginnings(keys: np.ndarray) -> np.ndarray:
    """Where each range of hashes begins in the sorted ``keys``. There are about as many ranges as keys, and a power of two."""
    bits = max(len(keys).bit_length(), 1)
    return np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)).astype(np.int32)


def look_up(keys: np.ndarray, begin: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each wanted key its place in the sorted ``keys``, and whether it is there; ``begin`` are their beginnings."""
    if not len(keys):
        return np.zeros(len(wanted), np.int32), np.zeros(len(wanted), bool)
    last = len(keys) - 1
    at = np.minimum(begin[(wanted >> np.uint64(65 - len(begin).bit_length())).astype(np.int64)], last)
    behind = np.flatnonzero(keys[at] < wanted)
    while len(behind):  # a few steps, because hashes are evenly spread
        at[behind] += 1
        behind = behind[at[behind] <= last]
        behind = behind[keys[at[behind]] < wanted[behind]]
    at = np.minimum(at, last)
    return at, keys[at] == wanted


def by_owner(keys: np.ndarray, owner: np.ndarray, owners: int) -> pa.ListArray:
    offsets = np.append(0, np.cumsum(np.bincount(owner, minlength=owners)))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys[np.argsort(owner, kind="stable")].view(np.int64)))


def weigh_runs(hasher: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], texts: list[bytes],
               bits: np.ndarray, keys: np.ndarray, weights: np.ndarray, begin: np.ndarray | None = None) -> tuple[np.ndarray, pa.Array]:
    """Each text's sum of the given runs' weights, and the keys of its other runs that may have one."""
    begin = beginnings(keys) if begin is None else begin
    total, others, owners = np.zeros(len(texts)), [], []
    for depth, (context, suffix, text) in enumerate(word_contexts.runs(hasher, texts), 1):
        # A single word weighs as a context of the next; a longer run also as what follows one.
        for found, owner in [(context, text)] * (depth == 1) + [(word_contexts.joined(context, suffix), text)]:
            maybe = word_contexts.may_have(bits, found)
            found, owner = found[maybe], owner[maybe]
            at, given = look_up(keys, begin, found)
            total += np.bincount(owner[given], weights[at[given]], len(texts))
            others.append(found[~given])
            owners.append(owner[~given])
    return total, by_owner(np.concatenate(others), np.concatenate(owners), len(texts))


def sum_weights(texts: DataFrame, weights: DataFrame) -> DataFrame:
    """``(row, run_score)``: the sum of ``weights(key, weight)`` over the ``runs`` of each of ``texts(row, runs)``.

    There are many times more runs than weights. So they travel packed, in groups by
    their keys, and each group is looked up at once.
    """
    groups = max(LEAST_GROUPS, weights.count() // GROUPED)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column(1)
            keys = runs.flatten().to_numpy()
            row = np.repeat(batch.column(0).to_numpy(), runs.value_lengths().to_numpy())
            group = (keys % groups).astype(np.int32 if groups >> 16 else np.uint16)
            order = np.argsort(group, kind="stable")
            cuts = np.searchsorted(group[order], np.arange(groups + 1))
            keys, row = keys[order], row[order]
            made = np.flatnonzero(np.diff(cuts))
            packed = [pa.array([x[cuts[g]:cuts[g + 1]].tobytes() for g in made], pa.binary()) for x in (row, keys)]
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.int64()), *packed], ["group", "row", "key"])

    def add_up(asked: pa.Table, given: pa.Table) -> pa.Table:
        row, wanted = (np.frombuffer(b"".join(asked[c].to_pylist()), t) for c, t in (("row", np.int64), ("key", np.uint64)))
        keys = given["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        keys = keys[order]
        at, found = look_up(keys, beginnings(keys), wanted)
        row, weight = row[found], given["weight"].to_numpy()[order][at[found]]
        starts = np.flatnonzero(np.append(True, row[1:] != row[:-1])[:len(row)])  # a text's runs are side by side
        return pa.table({"row": row[starts], "run_score": np.add.reduceat(weight, starts) if len(row) else weight})

    asked = texts.select("row", "runs").mapInArrow(deal, "group long, row binary, key binary")
    given = weights.select(F.pmod("key", F.lit(groups)).cast("long").alias("group"), "key", "weight")
    sums, _ = in_slices(lambda part: part(asked, "group").groupBy("group").cogroup(part(given, "group").groupBy("group"))
                        .applyInArrow(add_up, "row long, run_score double").groupBy("row").agg(F.sum("run_score").alias("run_score")), "rare-runs")
    return sums.groupBy("row").agg(F.sum("run_score").alias("run_score"))


@contextmanager
def freed_shuffles(spark: SparkSession):
    """Let Spark delete each job's shuffle files when it ends; for jobs that store what later ones read."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``; the model learns from those where ``train`` holds.

    base_score is the add-one unigram score, n_known the number of tokens that
    the training texts have, train_tokens their number of tokens. NULL and empty
    texts are an end alone. Without any training text all tokens are unseen.
    """
    with freed_shuffles(docs.sparkSession):
        return _score_texts(docs, train)


def _score_texts(docs: DataFrame, train: Column) -> DataFrame:
    counted, drop_counted = staged_for_now(count_words(docs.where(train)), "word-counts")
    contexts, drop_contexts = staged_for_now(count_contexts(counted), "context-counts")
    words = staged(spell_words(counted, grow(contexts)), "words")
    drop_contexts()
    drop_counted()
    n_tokens, n_words, spelled = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum("share"), F.lit(0.0))).first()
    given_up = DISCOUNT * n_words / n_tokens if n_words else 1.0
    unseen = float(np.log10(given_up * max(1 - spelled, 1e-12)))
    chance = (F.col("n") - DISCOUNT) / max(n_tokens, 1) + given_up * F.col("share")
    weights = word_contexts.run_weights(docs.where(train), words.select("key", "n", F.log(chance).alias("p")))

    def sorted_table(table: DataFrame) -> list[np.ndarray]:
        keys, *columns = (c.to_numpy() for c in table.toArrow().columns)
        order = np.argsort(keys.view(np.uint64))
        return [keys.view(np.uint64)[order], *(c[order] for c in columns)]

    word_table = sorted_table(most_frequent(words, FREQUENT_WORDS).select("key", F.log10(F.col("n") + 1), F.log10(chance)))
    run_table = sorted_table(most_frequent(weights, FREQUENT_RUNS).select("key", "weight"))
    sent = docs.sparkSession.sparkContext.broadcast((word_table, zlib.compress(word_contexts.key_filter(weights), 1), run_table))
    complete = len(word_table[0]) == n_words
    schema = T.StructType([T.StructField("row", T.LongType()), docs.schema["doc_id"], *(
        T.StructField(c, t) for c, t in (("n_tokens", T.LongType()), ("n_known", T.LongType()), ("logs", T.DoubleType()),
                                         ("score", T.DoubleType()), ("rare", T.ArrayType(T.LongType())),
                                         ("runs", T.ArrayType(T.LongType()))))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (word_keys, word_logs, word_scores), bits, run_table = sent.value
        bits = np.frombuffer(zlib.decompress(bits), np.uint64)
        hasher = WordHasher(fold_case=True)
        word_begin, run_begin = beginnings(word_keys), beginnings(run_table[0])
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                texts = utf8(part.column(1))
                hashed = hasher(texts)
                in_runs, rare_runs = weigh_runs(lambda _: hashed, texts, bits, *run_table, run_begin)
                _, tokens, text = next(word_contexts.runs(lambda _: hashed, texts))
                at, found = look_up(word_keys, word_begin, tokens)
                at, known, others, other_text = at[found], text[found], tokens[~found], text[~found]
                score = in_runs + np.bincount(known, word_scores[at], len(texts))
                if complete:
                    score += unseen * np.bincount(other_text, minlength=len(texts))
                    others, other_text = others[:0], other_text[:0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(row, row + len(texts)), pa.int64()), part.column(0), pa.array(hashed[1] + 1, pa.int64()),
                     pa.array(np.bincount(known, minlength=len(texts)), pa.int64()), pa.array(np.bincount(known, word_logs[at], len(texts))),
                     pa.array(score), by_owner(others, other_text, len(texts)), rare_runs], schema.names)
                row += len(texts)

    scored = staged(docs.select("doc_id", "text").mapInArrow(run, schema), "scored-texts")
    rare_words = scored.select("row", F.explode("rare").alias("key"))
    rare, _ = in_slices(lambda part: part(rare_words, "key").join(part(words.drop("word"), "key"), "key", "left").groupBy("row").agg(
        F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("more_logs"),
        F.sum(F.coalesce(F.log10(chance), F.lit(unseen))).alias("more_score")), "rare-words")
    rare = rare.groupBy("row").agg(*(F.sum(c).alias(c) for c in ("more", "more_logs", "more_score")))
    rare_runs = sum_weights(scored, weights)
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    return (scored.drop("rare", "runs").join(rare, "row", "left").join(rare_runs, "row", "left")
            .select("doc_id", (~train).alias("held_out"), "n_tokens", (F.col("n_known") + zero("more")).alias("n_known"),
                    F.lit(n_tokens).cast("long").alias("train_tokens"),
                    (F.col("logs") + zero("more_logs") - F.col("n_tokens") * F.log10(F.lit(float(n_tokens + n_words + 1)))).alias("base_score"),
                    (F.col("score") + zero("more_score") + zero("run_score")).alias("score")))


def lm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of every document, learned from six sevenths of them."""
    return score_texts(read_table(spark, source_dir, "documents"), ~held_out(F.col("doc_id")))
