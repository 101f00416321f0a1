"""Line dedup: delete later copies of runs of lines that occur more than once.

Every text is a sequence of line ids. Its suffixes (the sequences that start at
each line) are ranked by prefix doubling: ranks by the first ``h`` lines, looked
up ``h`` lines further on, give ranks by the first ``2h``. Suffixes whose rank
is already theirs alone drop out, so each round only handles lines that still
repeat. Doubling stops once ranks tell suffixes apart by ``min_lines`` lines:
suffixes of one rank are then an interval of the suffix array whose longest
common prefix has at least that length, and neighbouring intervals join to the
maximal repeated runs. Which copy is first is settled by an aggregate, so a
line that a third of all documents share is never gathered anywhere.

A line of more than a few words is a run by itself: its later copies go whatever
surrounds them. Only short stock phrases need a repeated neighbour.

Everything is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.llm.common import bind, read_table, staged

#: Least run of short lines: single stock phrases are common in clean prose.
MIN_LINES = 2
#: A line with so many words, or so many characters where words aren't spaced, is no stock phrase.
LONG_WORDS, LONG_CHARS = 5, 40
#: A row is known by its doc_id and, should that repeat, a hash of its text.
ROW = ["doc_id", "version"]

#: Line feeds that end a line: those before a line with a word. Blank lines belong to the line above.
_LINE_END = r"\n(?=[^\n]*[^ \t-\r])"


def _is_long(line: Column) -> Column:
    return (F.length(line) >= LONG_CHARS) | line.rlike(rf"^[ \t-\r]*+(?:[^ \t-\r]++[ \t-\r]++){{{LONG_WORDS - 1}}}[^ \t-\r]")


def _rank(*of: str | Column) -> Column:
    """A number of 96 bits for what a suffix begins with, so that different lines don't meet by chance."""
    return F.struct(F.xxhash64(*of).alias("a"), F.hash(*of).alias("b"))


def _ranked(suffixes: DataFrame) -> DataFrame:
    """Keep the suffixes whose ``rank`` occurs twice or more, with the first place it occurs."""
    groups = (suffixes.groupBy("rank").agg(F.count("*").alias("n"), F.min("place").alias("first_place"))
              .where("n > 1").drop("n"))
    return suffixes.drop("first_place").join(groups, "rank")


def repeated_runs(docs: DataFrame, min_lines: int | None = None) -> DataFrame:
    """``(doc_id, version, lines)``: the indexes of a row's lines that are in a later copy of a run.

    A run is one long line or at least ``MIN_LINES`` consecutive lines of any
    length; with ``min_lines``, it is at least that many lines, long or not. Blank
    lines belong to the line above them, and white space at a line's end does not
    count. The first copy is the one in the smallest doc_id, there the earliest.
    Rows without a doc_id are left out.
    """
    long_alone, min_lines = min_lines is None, min_lines or MIN_LINES
    line = F.regexp_replace("body", r"[ \t-\r]+$", "")
    lines = (docs.where("doc_id is not null").select("doc_id", F.hash("text").alias("version"), F.posexplode(F.split("text", _LINE_END)).alias("i", "body"))
             .where(F.col("body").rlike(r"[^ \t-\r]"))
             .select(*ROW, "i", _rank(line).alias("rank"), F.struct(*ROW, "i").alias("place"),
                     (_is_long(line) if long_alone else F.lit(False)).alias("alone")))
    found = staged(_ranked(lines), "repeated-lines")
    alone = found.where("alone and first_place < place").select(*ROW, "i")
    depth = 1
    while depth < min_lines:
        step = min(depth, min_lines - depth)
        ahead = Window.partitionBy(*ROW).orderBy("i").rangeBetween(step, step)
        deeper = (found.withColumn("next", F.max("rank").over(ahead)).where("next is not null")
                  .withColumn("rank", _rank("rank", "next")).drop("next"))
        found = staged(_ranked(deeper), "repeated-runs")
        depth += step
    starts = found.where("first_place < place").select(*ROW, "i")
    covered = starts.select(*ROW, F.explode(F.sequence("i", F.col("i") + min_lines - 1)).alias("i"))
    return covered.union(alone).groupBy(*ROW).agg(F.collect_set("i").alias("lines"))


def _without(text: Column, lines: Column) -> Column:
    def kept(parts: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), lines)
        return F.array_join(F.transform(left, lambda i: F.get(parts, i)), "\n")

    return bind(F.split(text, _LINE_END), kept)


def drop_repeated_lines(docs: DataFrame, min_lines: int | None = None) -> DataFrame:
    """``docs`` with later copies of repeated runs (see ``repeated_runs``) cut from ``text``, plus ``n_removed_lines``.

    All rows and columns stay; a text that consists of copies becomes empty.
    NULL and empty texts are unchanged, as are rows without a doc_id. Rows that
    share a doc_id but not the text are documents of their own. An existing
    column ``n_removed_lines`` is replaced.
    """
    runs = repeated_runs(docs, min_lines).select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.col("lines").alias("_lines"))
    joined = docs.drop("n_removed_lines").join(runs, (F.col("doc_id") == F.col("_id")) & (F.hash("text") == F.col("_version")), "left")
    return joined.withColumns({
        "text": F.when(F.col("_lines").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("_lines"))),
        "n_removed_lines": F.coalesce(F.size("_lines"), F.lit(0))}).drop("_id", "_version", "_lines")


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without its later copies of repeated line runs."""
    return drop_repeated_lines(read_table(spark, source_dir, "documents").select("doc_id", "text"))
