"""How filters of a corpus depend on each other: what each removes in every order of applying them.

The sets of filters already applied form a lattice, and every order is a path
from the empty set to the full one. A step of an order removes what its filter
rejects and no filter before it does, so that number belongs to the edge and
not to the order. The orders through an edge are those that reach its lower end
times those that leave its upper end. One small table of edge sums therefore
answers for all orders at once, and no document is looked at per order.

Sets of filters are bit masks; the first filter is bit 0.
"""

from __future__ import annotations

from itertools import permutations
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.llm.common import bind, read_table, staged, words_of
from kirana.operators.joins import left_join_nullable

FILTERS = "ABCDE"


class Edge(NamedTuple):
    """Applying ``filter`` after the set ``before``, and the number of orders that do so."""

    before: int
    filter: int
    orders: int


def lattice_edges(n_filters: int) -> list[Edge]:
    """All edges of the lattice of subsets, with the orders counted forwards and backwards."""
    full = (1 << n_filters) - 1
    steps = [(s, 1 << i) for s in range(full) for i in range(n_filters) if not s >> i & 1]
    reaching, leaving = [1, *[0] * full], [*[0] * full, 1]
    for before, added in steps:  # a subset's number is smaller than those of the sets around it
        reaching[before | added] += reaching[before]
    for before, added in reversed(steps):
        leaving[before] += leaving[before | added]
    return [Edge(s, f, reaching[s] * leaving[s | f]) for s, f in steps]


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, part, failed`` for every row of ``docs(doc_id, text, source)``.

    ``failed`` is the set of filters that reject the row:

    A: fewer than 200 words; B: under half of the words differ; C: over 2% of
    the characters are capitals A-Z; D: holds symbols of markup and code; E: the
    text also stands in a row with a smaller doc_id.

    So rows that share text and doc_id are no copies of each other, and rows
    without a doc_id come last.
    """
    body = F.coalesce("text", F.lit(""))
    counts = bind(words_of(body), lambda w: F.struct(F.size(w).alias("words"), F.size(F.array_distinct(w)).alias("different")))
    measured = staged(docs.select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), F.sha2(body, 256).alias("digest"),
        counts.alias("of"), F.length(F.regexp_replace(body, "[^A-Z]+", "")).alias("capitals"), F.length(body).alias("characters"),
        body.rlike("[#$%&*|]").alias("symbols")), "filter-measures")
    # Only a text's first row is looked for, by its doc_id: a text with very many copies meets in no task.
    firsts = measured.groupBy(F.col("digest").alias("of_text")).agg(F.min("doc_id").alias("first"))
    is_first = (F.col("digest") == F.col("of_text")) & F.col("doc_id").eqNullSafe(F.col("first"))
    rules = [F.col("of.words") < 200, F.col("of.different") * 100 < F.col("of.words") * 50,
             F.col("capitals") * 100 > F.col("characters") * 2, F.col("symbols"), F.col("of_text").isNull()]
    failed = sum((F.when(rule, 1 << i).otherwise(0) for i, rule in enumerate(rules)), F.lit(0))
    return measured.join(firsts, is_first, "left").select("doc_id", "digest", "part", failed.alias("failed"))


def audit_orders(rejected: DataFrame, filters: str) -> DataFrame:
    """Every step of every order of ``filters`` (one letter each), per part.

    ``rejected``: part, failed (the set of filters that reject a row), good, toxic.
    Of the columns, ``redundant`` counts rows that the step's filter rejects but an
    earlier one removed, ``unique_fails`` those that no other filter rejects, and
    ``shapley`` the filter's removals summed over all orders.
    """
    # A row for each part and set of filters: few, however many documents there are.
    groups = rejected.groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    edges = F.array(*[F.struct(*[F.lit(v).cast("long").alias(k) for k, v in e._asdict().items()])
                      for e in lattice_edges(len(filters))])
    failed, before, own = F.col("failed").cast("long"), F.col("before"), F.col("filter")
    rejects, gone = failed.bitwiseAND(own) != 0, failed.bitwiseAND(before) != 0
    total = lambda which, n="n": F.sum(F.when(which, F.col(n)).otherwise(0))
    sums = groups.select("*", F.inline(edges)).groupBy("part", "before", "filter", "orders").agg(
        total(~rejects & ~gone).alias("kept"), total(rejects & ~gone).alias("removed"), total(rejects & gone).alias("redundant"),
        total(failed == own).alias("unique_fails"),
        total(rejects & ~gone, "good").alias("good_lost"), total(rejects & ~gone, "toxic").alias("toxic_lost"))
    sums = sums.withColumn("shapley", F.sum(F.col("orders") * F.col("removed")).over(Window.partitionBy("part", "filter")))
    bit = {f: 1 << i for i, f in enumerate(filters)}
    steps = rejected.sparkSession.createDataFrame(
        [("".join(order), k + 1, sum(bit[f] for f in order[:k]), bit[order[k]]) for order in permutations(filters) for k in range(len(filters))],
        "filter_order string, step int, before long, filter long")
    return sums.join(F.broadcast(steps), ["before", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``audit_orders`` of the five filters over ``docs(doc_id, text, source)``.

    NULL texts are empty, a NULL source is the empty string, and other columns
    are ignored. A document counts as good or toxic if any of its rows in
    ``labels(doc_id, quality, toxic)`` says so; without one it is neither. No
    documents give no rows.
    """
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit_orders(left_join_nullable(failed_filters(docs), known, "doc_id", ["digest"]), FILTERS)


def filter_order_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five filters remove from each source's documents, in all orders of applying them."""
    return filter_interactions(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
