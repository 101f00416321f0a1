"""Word order in language-model scores, against a plain back-off model over small made-up texts."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log, log10
from pathlib import Path

import numpy as np
import pytest

from kirana.llm import common, suffix_model, word_contexts
from kirana.llm.common import WordHasher, ordered, tallied
from kirana.session import ensure_checkpoint_dir

TEXTS = ["red box opens", "blue box closes"] * 30 + ["the cat sat down"] * 30 + ["a dog ran off"] * 30 + ["the dog sat", "a cat ran", "dog the off", ""] * 9 + ["once", "cat cat cat"]


def test_known_word_order_scores_higher(spark):
    docs = spark.createDataFrame(list(enumerate([*TEXTS, "The cat sat down", "down sat cat the"])), "doc_id long, text string")
    got = {r.doc_id: r for r in suffix_model.score_texts(docs, suffix_model.F.col("doc_id") < len(TEXTS)).collect()}
    right, wrong = got[len(TEXTS)], got[len(TEXTS) + 1]
    assert right.base_score == pytest.approx(wrong.base_score) and right.score > wrong.score + 2


def test_scoring_keeps_only_tables_that_its_result_reads(spark):
    folder = Path(ensure_checkpoint_dir(spark).removeprefix("file:")) / "kirana-work"
    before = set(folder.glob("*"))
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    assert suffix_model.score_texts(docs, suffix_model.F.col("doc_id") >= 0).count() == len(TEXTS)
    assert {p.name.rpartition("-")[0] for p in set(folder.glob("*")) - before} == {"words", "run-weights", "scored-texts", "rare-words", "rare-runs"}


def test_rare_words_and_runs_are_looked_up_elsewhere(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate([*TEXTS, "The cat sat down", "a zebra ran off"])), "doc_id long, text string")
    scores = lambda: {r.doc_id: (r.n_tokens, r.n_known, r.base_score, r.score) for r in
                      suffix_model.score_texts(docs, suffix_model.F.col("doc_id") < len(TEXTS)).collect()}
    everywhere = scores()
    monkeypatch.setattr(suffix_model, "FREQUENT_WORDS", 4)
    monkeypatch.setattr(suffix_model, "FREQUENT_RUNS", 4)
    joined = scores()
    assert joined.keys() == everywhere.keys() and all(joined[i] == pytest.approx(everywhere[i]) for i in joined)


def test_runs_are_looked_up_without_a_row_for_each(spark, monkeypatch):
    plans, write = {}, common.staged_for_now
    monkeypatch.setattr(common, "staged_for_now", lambda df, name: (plans.setdefault(name, df._jdf.queryExecution().toString()), write(df, name))[1])
    monkeypatch.setattr(suffix_model, "FREQUENT_RUNS", 4)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    assert suffix_model.score_texts(docs, suffix_model.F.col("doc_id") >= 0).count() == len(TEXTS)
    assert "rare-runs" in plans and "Generate" not in plans["rare-runs"]


def test_weights_are_summed_over_all_runs_of_a_text(spark, monkeypatch):
    monkeypatch.setattr(suffix_model, "GROUPED", 20)
    rng = np.random.default_rng(2)
    keys = rng.integers(-2**63, 2**63, 1500)
    known = dict(zip(keys[:1000].tolist(), rng.random(1000).tolist()))
    texts = [(i << 40, rng.choice(keys, i % 7 * 5).tolist()) for i in range(300)]
    got = suffix_model.sum_weights(spark.createDataFrame(texts, "row long, runs array<long>").repartition(3),
                                   spark.createDataFrame(list(known.items()), "key long, weight double")).collect()
    expected = {row: sum(known[k] for k in runs if k in known) for row, runs in texts if any(k in known for k in runs)}
    assert len(got) == len(expected) and {r.row: r.run_score for r in got} == pytest.approx(expected)


def test_words_are_counted_in_lower_case(spark, monkeypatch):
    monkeypatch.setattr(suffix_model, "REMEMBERED", 3)
    texts = ["Été ete ÉTÉ the THE", "\tthe\x0bcat\x0c sat\r\n", "", None, " ", "a\u00a0b a\x1cb cat"] * 5
    counts = Counter(w for t in texts for w in [*(t or "").encode().lower().split(), b""])
    got = suffix_model.count_words(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert len(got) == len(counts) and {bytes(r.word): r.n for r in got} == counts


def test_filter_lets_few_other_keys_through(spark, monkeypatch):
    monkeypatch.setattr(word_contexts, "FILTER_BITS", 1 << 16)
    keys = np.random.default_rng(1).integers(0, 2**64, 60_000, dtype=np.uint64)
    bits = word_contexts.key_filter(spark.createDataFrame([(k,) for k in keys[:8000].view(np.int64).tolist()], "key long"))
    assert word_contexts.may_have(bits, keys[:8000]).all()
    assert word_contexts.may_have(bits, keys[8000:]).mean() < 0.08


def test_keys_are_sorted_and_counted():
    # The last keys differ only in bits that sorting leaves for the end.
    keys = np.array([5 << 60, 1 << 60, 5 << 60, 3, 1, 2, 1, 3], np.uint64)
    assert keys[ordered(keys)].tolist() == sorted(keys.tolist())
    for n in (None, np.arange(8)):
        first, sums = tallied(keys, n)
        counts = Counter()
        for k, x in zip(keys.tolist(), [1] * 8 if n is None else n.tolist()):
            counts[k] += x
        assert dict(zip(keys[first].tolist(), sums.tolist())) == counts and len(first) == len(counts)
    assert [len(x) for x in tallied(keys[:0])] == [len(x) for x in tallied(keys[:0], np.arange(0))] == [0, 0]


def test_run_weights_match_a_plain_model(spark):
    sentences = [["", *t.split(), ""] for t in TEXTS]
    own = Counter(w for s in sentences for w in s[1:])
    follow = defaultdict(Counter)
    for s in sentences:
        for i in range(1, len(s)):
            for depth in range(1, min(i, word_contexts.DEPTH) + 1):
                follow[tuple(s[i - depth:i])][s[i]] += 1

    def smoothed(word, context):
        n, total = follow[context], sum(follow[context].values())
        known = {w: c - word_contexts.DISCOUNT for w, c in n.items() if c > 1}
        return (known.get(word, 0) + (total - sum(known.values())) * chance(word, context[1:])) / total

    def is_kept(context):
        n = follow[context]
        left = 1 - sum(c - word_contexts.DISCOUNT for c in n.values() if c > 1) / max(sum(n.values()), 1)
        return max(n.values(), default=0) > 1 and sum(
            c * log(smoothed(w, context) / chance(w, context[1:]) if c > 1 else left) for w, c in n.items()) >= word_contexts.LEAST_DIVERGENCE

    def chance(word, context):
        if not context:
            return own[word] / own.total()
        return smoothed(word, context) if is_kept(context) else chance(word, context[1:])

    kept = [c for c in list(follow) if is_kept(c)]
    assert {len(c) for c in kept} == {1, 2} and len(kept) < len(follow)
    assert all(sum(chance(w, c) for w in own) == pytest.approx(1) for c in kept)
    expected = [sum(log10(chance(s[i], tuple(s[max(0, i - word_contexts.DEPTH):i])) / chance(s[i], ())) for i in range(1, len(s)))
                for s in sentences]

    hasher, words = WordHasher(fold_case=True), list(own)
    keys = word_contexts.word_keys(hasher, [w.encode() for w in words]).view(np.int64).tolist()
    table = spark.createDataFrame([(k, own[w], log(own[w] / own.total())) for k, w in zip(keys, words)], "key long, n long, p double")
    docs = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    weights = word_contexts.run_weights(docs, table)
    bits = word_contexts.key_filter(weights)
    found = sorted((r.key % 2**64, r.weight) for r in weights.collect())
    raw = [t.encode() for t in TEXTS]
    given = np.array([k for k, _ in found], np.uint64), np.array([w for _, w in found])
    total, others = suffix_model.weigh_runs(hasher, raw, bits, *given)
    assert total == pytest.approx(expected)
    # Without any weights at hand, all runs that have one are left to be looked up.
    total, others = suffix_model.weigh_runs(hasher, raw, bits, given[0][:0], given[1][:0])
    by_key = dict(found)
    assert not total.any() and [sum(by_key.get(k % 2**64, 0) for k in x) for x in others.to_pylist()] == pytest.approx(expected)
