"""Writers that never leave a reader looking at half a table.

``write_partitioned`` replaces only the partitions present in its input
(Spark's dynamic partition overwrite: files go to a staging folder and whole
partitions are swapped at job commit, so a failed job leaves the previous
partitions in place). ``replace_table`` publishes a whole new version of a
small or medium table: it writes a fresh folder and then flips a pointer file,
so readers see either the old or the new version, never a mix.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _jvm_fs(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that does not exist yet: write a sibling, then rename it in.

    Nothing is ever overwritten or deleted; files that change over time are
    kept as a series of records (see ``append_record``).
    """
    fs, hpath, jvm = _jvm_fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, hpath):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath, jvm = _jvm_fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def append_record(spark: SparkSession, folder: str, payload: dict) -> None:
    """Add a JSON record to ``folder``; the latest record is the current value."""
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}.json"
    write_text(spark, f"{folder.rstrip('/')}/{name}", json.dumps(payload, default=str))


def latest_record(spark: SparkSession, folder: str) -> dict | None:
    """The most recent record written by ``append_record``, or None."""
    fs, hpath, _ = _jvm_fs(spark, folder)
    if not fs.exists(hpath):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(hpath)
                   if st.getPath().getName().endswith(".json"))
    if not names:
        return None
    return json.loads(read_text(spark, f"{folder.rstrip('/')}/{names[-1]}"))


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str],
                      fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    The ``rebalance`` hint clusters rows by the partition columns, so each task
    writes few files per partition, and lets adaptive execution split a large
    partition value over several tasks (a plain repartition by year would send
    a whole year to one task) and merge small ones.
    """
    (df.hint("rebalance", *partition_cols)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols)
       .format(fmt)
       .save(path))


def replace_table(df: DataFrame, path: str, partition_cols: list[str] | None = None) -> str:
    """Publish ``df`` as the new version of the table at ``path``; returns the version folder.

    The data lands in ``path/v-<id>`` and only then is a record naming it added
    to ``path/_versions``, so a job that dies midway leaves the previous
    version current. Old versions are left in place for readers still on them.
    """
    spark = df.sparkSession
    version = f"v-{uuid.uuid4().hex[:16]}"
    target = f"{path.rstrip('/')}/{version}"
    if partition_cols:
        df = df.hint("rebalance", *partition_cols)
    df.write.mode("errorifexists").partitionBy(*partition_cols or []).parquet(target)
    append_record(spark, f"{path.rstrip('/')}/_versions", {"version": version})
    return target


def publish(df: DataFrame, path: str, partition_cols: list[str] | None = None) -> DataFrame:
    """``replace_table``, then the rows as they were written."""
    return df.sparkSession.read.schema(df.schema).parquet(replace_table(df, path, partition_cols)).select(*df.columns)


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the current version published by ``replace_table``, or None."""
    record = latest_record(spark, f"{path.rstrip('/')}/_versions")
    if not record:
        return None
    return f"{path.rstrip('/')}/{record['version']}"


def read_current(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    folder = current_version(spark, path)
    if folder is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(folder)
