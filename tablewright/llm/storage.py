"""Intermediate tables that outlive the stage which computed them, and names for their columns."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame

from tablewright.session import new_run_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_ROWS = ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize")


def materialise(df: DataFrame, purpose: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Later steps start from the stored rows, so a lost executor costs no more
    than the tasks it was running.  Shuffle files of the finished write are
    deleted at once instead of staying until the driver collects its garbage.
    ``batch_rows`` limits the rows that a task reads from Parquet or sends to
    Python at once, for inputs whose single rows take megabytes.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    settings = {_CLEANUP: "true"} | ({key: str(batch_rows) for key in _BATCH_ROWS} if batch_rows else {})
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the first of ``name_1``, ``name_2``, ... that no column of ``df`` has in any case."""
    taken = {c.lower() for c in df.columns}
    names = itertools.chain([name], (f"{name}_{i}" for i in itertools.count(1)))
    return next(n for n in names if n.lower() not in taken)
