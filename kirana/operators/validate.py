"""Row validation: named rules and foreign keys, listed per row for quarantine and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.operators.joins import left_join_nullable


def validate_rows(df: DataFrame, rules: dict[str, Column],
                  foreign_keys: dict[str, DataFrame] | None = None,
                  row_id: list[str] | None = None) -> DataFrame:
    """Add ``failed`` (names of broken rules, in the given order) to every row.

    ``rules`` maps a name to a predicate that valid rows satisfy; a NULL
    predicate fails. ``foreign_keys`` maps a column to a parent table holding
    that column: a non-NULL value absent from the parent fails the rule
    ``unknown_<column>``. Parent keys are reduced to distinct values before a
    left join (NULL keys spread over tasks, using ``row_id`` columns as salt).
    """
    out = df
    names = list(rules)
    checks = {name: ~F.coalesce(pred, F.lit(False)) for name, pred in rules.items()}
    salt = row_id or df.columns[:1]
    for col, parent in (foreign_keys or {}).items():
        flag = f"_known_{col}"
        keys = parent.select(col).where(F.col(col).isNotNull()).distinct().withColumn(flag, F.lit(True))
        out = left_join_nullable(out, keys, col, salt)
        name = f"unknown_{col}"
        names.append(name)
        checks[name] = F.col(col).isNotNull() & F.col(flag).isNull()
    failed = F.array_compact(F.array(*[F.when(checks[n], F.lit(n)) for n in names]))
    return out.withColumn("failed", failed).drop(*[f"_known_{c}" for c in (foreign_keys or {})])
