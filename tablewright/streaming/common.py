"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def batch_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir}/batch_id={batch_id}"


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows as the partition of its batch id.

    A retried batch overwrites its own partition only, so the table holds
    each batch exactly once however often the batch ran.
    """
    df.write.mode("overwrite").parquet(batch_path(table_dir, batch_id))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _merge_path(table_dir: str) -> str:
    return f"{table_dir}_merged"


def _last_merge(spark: SparkSession, table_dir: str, before: int | None) -> int | None:
    """The last batch id (below ``before``) up to which all batches are also stored as one."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{_merge_path(table_dir)}/batch_id=*/_SUCCESS")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    ids = [int(f.getPath().getParent().getName().split("=")[1]) for f in files or ()]
    return max((i for i in ids if before is None or i < before), default=None)


def merge_batches(spark: SparkSession, table_dir: str, schema: str, batch_id: int,
                  merge: Callable[[DataFrame], DataFrame], every: int) -> None:
    """At each ``every``-th batch, store what ``merge`` makes of all earlier ones as one.

    Readers then start from there, so they read at most ``every`` batches
    besides.  Earlier batches are no longer read and may be expired.
    """
    if batch_id and batch_id % every == 0:
        earlier = read_batches(spark, table_dir, schema, before=batch_id).drop("batch_id")
        write_batch(merge(earlier), _merge_path(table_dir), batch_id)


def read_batches(spark: SparkSession, table_dir: str, schema: str,
                 before: int | None = None) -> DataFrame:
    """All committed batches of a batch-partitioned table (optionally only
    those before a batch id); an empty frame when nothing was written yet.
    Merged batches are read in their merged form."""
    full = f"{schema}, batch_id bigint"
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(table_dir)
    if before is not None:
        df = df.where(F.col("batch_id") < F.lit(before))
    merged_to = _last_merge(spark, table_dir, before)
    if merged_to is None:
        return df
    merged = spark.read.schema(full).parquet(_merge_path(table_dir)).where(F.col("batch_id") == merged_to)
    return merged.unionByName(df.where(F.col("batch_id") >= merged_to))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
