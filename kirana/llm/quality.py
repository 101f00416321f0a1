"""Quality rules: which documents are prose worth training on.

Every measure of a text and every threshold is an expression of one
projection; no Python runs on the executors and no row moves between them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.common import bind, read_table, words_of

WINDOW = 5
SYMBOLS = "#*$%&|<>"
#: The commonest function words of English, German, French and Spanish.
STOP_WORDS = ["the", "of", "and", "to", "in", "is", "that", "der", "die", "das", "und", "von", "mit",
              "le", "la", "les", "de", "des", "et", "en", "el", "los", "que", "y"]
STOP_FORMS = sorted({form for w in STOP_WORDS for form in (w, w.capitalize(), w.upper())})


class Rule(NamedTuple):
    """A document breaks the rule if ``measure`` lies outside ``least`` to ``most``."""

    measure: str
    least: float | None
    most: float | None


#: Limits on a text's length and on its shares of symbols, stop words and lines.
RULES = [
    Rule("n_words", 10, None),
    Rule("mean_word_chars", 2, 15),
    Rule("symbols_per_word", None, 0.3),
    Rule("stop_word_share", 0.01, None),
    Rule("dup_line_share", None, 0.5),
    Rule("shouted_share", None, 0.5),
]


def _repeated_words(words: Column) -> Column:
    """Words inside a window of ``WINDOW`` words that occurs twice or more in the text."""

    def of_keys(keys: Column) -> Column:
        keyed = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))

        def covered(s: Column) -> Column:
            same = F.filter(
                F.transform(s, lambda x, j: F.when(
                    (F.get(s, j - 1)["k"] == x["k"]) | (F.get(s, j + 1)["k"] == x["k"]), x["i"])),
                lambda i: i.isNotNull())
            return bind(F.sort_array(same), lambda at: F.aggregate(
                F.transform(at, lambda i, j: F.least(F.lit(WINDOW), F.coalesce(F.get(at, j + 1) - i, F.lit(WINDOW)))),
                F.lit(0).cast("long"), lambda total, x: total + x))

        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0).cast("long")) \
            .otherwise(bind(keyed, covered))

    keys = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                       lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    return F.when(F.size(words) < WINDOW, F.lit(0).cast("long")).otherwise(bind(keys, of_keys))


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """Append the measures that the rules name to ``df``. NULL texts have no words."""
    body = F.coalesce(F.col(text), F.lit(""))
    written_lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    chars_in = lambda kind: F.length(F.regexp_replace(body, f"[^{kind}]+", "")).cast("long")
    per_text = bind(words_of(body), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words"),
        F.size(F.filter(w, lambda x: x.isin(STOP_FORMS))).alias("stop_words")))
    per_line = bind(written_lines, lambda lines: F.struct(
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines")))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return (df.withColumns({"_w": per_text, "_l": per_line,
                            "n_symbols": chars_in(SYMBOLS), "upper": chars_in("A-Z")})
            .select("*", "_w.*", "_l.*").drop("_w", "_l")
            .withColumns({"mean_word_chars": share("word_chars", "n_words"),
                          "symbols_per_word": share("n_symbols", "n_words"),
                          # One more than found: a short text may do without.
                          "stop_word_share": F.coalesce(F.try_divide(F.col("stop_words") + 1, F.col("n_words")), F.lit(0.0)),
                          "dup_line_share": share("n_dup_lines", "n_lines"),
                          "shouted_share": share("upper", "word_chars")}))


def broken_rules(rules: list[Rule] = RULES) -> Column:
    """Names of the measures that lie outside their limits."""
    outside = [F.when(F.coalesce((F.col(r.measure) < r.least) if r.least is not None else F.lit(False), F.lit(False))
                      | F.coalesce((F.col(r.measure) > r.most) if r.most is not None else F.lit(False), F.lit(False)),
                      F.lit(r.measure)) for r in rules]
    return F.array_compact(F.array(*outside))


def judge_texts(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """One row per row of ``docs(doc_id, text)`` with its measures and verdict.

    ``base_failed``: under 10 words, or over a fifth of them in repeated
    5-word windows. ``kept``: passed that and every rule. NULL and empty texts
    have zero measures and fail; repeated rows are judged alike; further
    columns are ignored.
    """
    return (measure(docs.select("doc_id", "text"))
            .withColumn("broken", broken_rules(rules))
            .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "broken"))


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdicts of the quality rules on every document."""
    return judge_texts(read_table(spark, source_dir, "documents"))
