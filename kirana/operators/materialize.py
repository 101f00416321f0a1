"""Cut a DataFrame's lineage by writing it to the cluster's checkpoint folder.

Jobs that reuse a small derived table many times (a monthly series feeding
several models, customer measures feeding quantiles and scores) would
otherwise re-plan and re-run the whole pipeline from the raw extracts for
each use. A reliable checkpoint stores the rows on shared storage, so the
plan stays small and a lost executor does not force a recompute from source.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from kirana.session import ensure_checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` (computed once, then written) and return the checkpointed frame."""
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
