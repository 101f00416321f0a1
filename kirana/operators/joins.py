"""Left joins on nullable keys that do not pile NULL keys into one task.

In a shuffled join every row whose key is NULL hashes to the same partition.
Guest orders have no customer, and they can be a large share of all lines,
so a plain left join to the customer dimension would hand them all to one
task. Here the join key is a struct ``(is_null, value)``: NULL keys get a
deterministic salt as value, which spreads them across partitions and can
never equal a dimension key (whose flag is false). When Spark broadcasts the
dimension instead, the salt costs nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT_BUCKETS = 1024


def left_join_nullable(df: DataFrame, dim: DataFrame, key: str, salt_from: list[str]) -> DataFrame:
    """``df`` left-joined to ``dim`` on ``key``; rows with a NULL key get NULL dimension columns.

    ``salt_from`` names columns of ``df`` that vary between rows (a row id), used
    to spread the NULL-key rows. ``dim`` must not hold NULL keys.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_from]), F.lit(SALT_BUCKETS))
    left_key = F.when(F.col(key).isNull(), F.struct(F.lit(True).alias("n"), salt.alias("v"))) \
        .otherwise(F.struct(F.lit(False).alias("n"), F.col(key).cast("long").alias("v")))
    right = dim.withColumn("_jk", F.struct(F.lit(False).alias("n"), F.col(key).cast("long").alias("v"))) \
        .drop(key)
    return df.withColumn("_jk", left_key).join(right, "_jk", "left").drop("_jk")


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (NULL labels form a group of their own).

    The right side's key columns are dropped, so the result has ``left``'s keys once.
    """
    if not keys:
        raise ValueError("join_on_keys needs at least one key")
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_rk_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])
