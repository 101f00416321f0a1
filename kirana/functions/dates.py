"""Parsing of mixed-format order dates and Indian fiscal calendar attributes.

Extracts changed their date format over the decade. Each raw value is trimmed
and read by the first of these patterns that matches all of it (day and month
may have one or two digits; slashed and dashed numeric dates are day first):

    yyyy-MM-dd HH:mm:ss, yyyy-MM-dd, dd/MM/yyyy, dd-MM-yyyy, dd MMM yyyy

Impossible dates (31/02/2019, 0000-00-00) and anything else give NULL. Parsing
is regular expressions plus ``try_make_timestamp_ntz``, so it runs inside
Spark's generated code with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted patterns, in the order they are tried.
PATTERNS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "dd/MM/yyyy", "dd-MM-yyyy", "dd MMM yyyy"]

# English three-letter month names, January first.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]

_DATETIME_RE = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{2}):(\d{2}):(\d{2})$"
_ISO_RE = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"
_SLASH_RE = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_DASH_RE = r"^(\d{1,2})-(\d{1,2})-(\d{4})$"
_NAMED_RE = r"^(\d{1,2}) ([A-Za-z]{3}) (\d{4})$"


def _timestamp(y: Column, m: Column, d: Column, hh=None, mm=None, ss=None) -> Column:
    zero = F.lit(0)
    hh = zero if hh is None else hh
    mm = zero if mm is None else mm
    ss = zero if ss is None else ss
    valid_clock = (hh < 24) & (mm < 60) & (ss < 60)
    return F.when(valid_clock, F.try_make_timestamp_ntz(y, m, d, hh, mm, ss))


def _candidates(parts: Column) -> list[tuple[str, str, Column]]:
    def part(i: int) -> Column:
        return F.try_element_at(parts, F.lit(i + 1)).try_cast("int")

    month_name = F.array_position(
        F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
        F.lower(F.try_element_at(parts, F.lit(2)))).cast("int")
    return [
        (PATTERNS[0], _DATETIME_RE, _timestamp(part(0), part(1), part(2), part(3), part(4), part(5))),
        (PATTERNS[1], _ISO_RE, _timestamp(part(0), part(1), part(2))),
        (PATTERNS[2], _SLASH_RE, _timestamp(part(2), part(1), part(0))),
        (PATTERNS[3], _DASH_RE, _timestamp(part(2), part(1), part(0))),
        (PATTERNS[4], _NAMED_RE, F.when(month_name > 0, _timestamp(part(2), month_name, part(0)))),
    ]


def _kind(text: Column) -> Column:
    """Index (1-based) of the first pattern whose regular expression matches, else NULL."""
    kind = None
    for i, (_, regex, _) in enumerate(_candidates(F.lit(None)), start=1):
        kind = F.when(text.rlike(regex), F.lit(i)) if kind is None else kind.when(text.rlike(regex), F.lit(i))
    return kind


def _value(kind: Column, parts: Column) -> Column:
    value = None
    for i, (_, _, v) in enumerate(_candidates(parts), start=1):
        value = F.when(kind == i, v) if value is None else value.when(kind == i, v)
    return value


def with_order_timestamp(df, raw: str, ts_col: str = "order_ts", pattern_col: str = "date_pattern"):
    """Add the parsed timestamp and the matching pattern of text column ``raw`` to ``df``.

    The parse runs as three projections (text and parts, pattern index,
    value). Spark keeps projections apart when an expensive column is reused,
    so the split and the regular expressions run once per row.
    """
    staged = df.withColumn("_d_text", F.trim(F.col(raw)))
    staged = staged.withColumns({"_d_parts": F.split(F.col("_d_text"), "[-/: ]"),
                                 "_d_kind": _kind(F.col("_d_text"))})
    staged = staged.withColumn(ts_col, _value(F.col("_d_kind"), F.col("_d_parts")))
    names = F.array(*[F.lit(p) for p in PATTERNS])
    staged = staged.withColumn(
        pattern_col, F.when(F.col(ts_col).isNotNull(), F.element_at(names, F.col("_d_kind"))))
    return staged.drop("_d_text", "_d_parts", "_d_kind")


def parse_order_timestamp(raw: Column) -> Column:
    """Struct ``(ts TIMESTAMP_NTZ, pattern STRING)`` for a raw order-date text, as one expression.

    For whole tables prefer ``with_order_timestamp``, which stages the work.
    """
    text = F.trim(raw)
    parts = F.split(text, "[-/: ]")
    kind = _kind(text)
    value = _value(kind, parts)
    names = F.array(*[F.lit(p) for p in PATTERNS])
    return F.struct(value.alias("ts"),
                    F.when(value.isNotNull(), F.element_at(names, kind)).alias("pattern"))


def parse_order_date(raw: Column) -> Column:
    """The calendar date of a raw order-date text (time of day dropped), or NULL."""
    return F.to_date(parse_order_timestamp(raw)["ts"])


def fiscal_year(date: Column, start_month: int = 4) -> Column:
    """Fiscal year named by the calendar year it starts in (April start by default)."""
    return (F.year(date) - F.when(F.month(date) < start_month, 1).otherwise(0)).cast("int")


def fiscal_quarter(date: Column, start_month: int = 4) -> Column:
    """Quarter of the fiscal year, 1 for the first three months after the start."""
    shifted = F.pmod(F.month(date) - start_month, F.lit(12))
    return (F.floor(shifted / 3) + 1).cast("int")


def iso_weekday(date: Column) -> Column:
    """ISO weekday: 1 Monday to 7 Sunday."""
    return (F.weekday(date) + 1).cast("int")
