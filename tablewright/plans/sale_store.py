"""A store of sale records in hash buckets, so that a batch rewrites only what it touches.

The store is a folder of three tables, each in one folder per bucket:

* ``records`` and ``clean``: the sale records, and the cleaned sales made from
  them, in buckets by parcel.  Addresses are filled and duplicates removed within
  a parcel, so each clean bucket depends on one record bucket alone.
* ``ids``: the parcel bucket of each record id, in buckets by id.  It finds the
  earlier version of a record even if that stood under another parcel.

Every bucket of ``records`` and ``clean`` holds one row without ``stored``.  A
bucket that loses its last record is therefore still written, which replaces
its old files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.property_cleaning import CLEAN_COLUMNS, RAW_COLUMNS, clean_property_sales
from tablewright.plans.property_load import merge_records
from tablewright.session import new_run_dir

BUCKETS = 64


def _bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _parcel_bucket(buckets: int) -> Column:
    return _bucket(F.coalesce(F.lower("parcelid"), F.lit("")), buckets)


def _replace(df: DataFrame, path: str, work: str) -> None:
    """Replace the buckets that ``df`` holds, and no others.

    The rows are computed into ``work`` first, as they come from files that the
    second write replaces.
    """
    df.write.parquet(work)
    (df.sparkSession.read.parquet(work).hint("rebalance", F.col("bucket")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path))


def _with_markers(df: DataFrame, touched: list[int]) -> DataFrame:
    """``df`` with ``stored`` set, and one row without it for each touched bucket."""
    markers = df.sparkSession.createDataFrame([(b,) for b in touched], "bucket int")
    return df.withColumn("stored", F.lit(True)).unionByName(markers, allowMissingColumns=True)


def _read(spark: SparkSession, path: str, touched: list[int] | None = None) -> DataFrame:
    table = spark.read.parquet(path)
    if touched is not None:
        table = table.where(F.col("bucket").isin(touched))
    return table.where("stored") if "stored" in table.columns else table


def _write_parcels(records: DataFrame, store: str, touched: list[int], buckets: int, work: str) -> None:
    """Write the touched record buckets and the clean buckets that follow from them."""
    spark = records.sparkSession
    placed = records.select(*RAW_COLUMNS, _parcel_bucket(buckets).alias("bucket"))
    _replace(_with_markers(placed, touched), f"{store}/records", f"{work}/records")
    held = _read(spark, f"{store}/records", touched).select(*RAW_COLUMNS)
    clean = clean_property_sales(held).select(*CLEAN_COLUMNS, _parcel_bucket(buckets).alias("bucket"))
    _replace(_with_markers(clean, touched), f"{store}/clean", f"{work}/clean")


def create_store(records: DataFrame, store: str, buckets: int = BUCKETS) -> None:
    """Write a new store of ``records``, one row per ``uniqueid``, to the folder ``store``.

    A batch rewrites whole buckets, so choose their number such that one holds
    no more than a batch may cost.  The store remembers it.
    """
    spark, work = records.sparkSession, new_run_dir(records.sparkSession, "create-store")
    spark.createDataFrame([(buckets,)], "buckets int").write.mode("overwrite").parquet(f"{store}/layout")
    _write_parcels(records, store, list(range(buckets)), buckets, work)
    ids = records.select("uniqueid", _parcel_bucket(buckets).alias("parcel_bucket"),
                         _bucket(F.col("uniqueid"), buckets).alias("bucket"))
    _replace(ids, f"{store}/ids", f"{work}/ids")


def merge_into_store(spark: SparkSession, store: str, batch: DataFrame) -> list[int]:
    """Upsert ``batch``, one row per ``uniqueid``, and return the parcel buckets rewritten.

    Reads and writes only the buckets of the batch's parcels and of the parcels
    under which its ids stood before.  ``ids`` changes last: a merge that was
    stopped finds the same buckets again, and repeating it mends them.
    """
    work = new_run_dir(spark, "merge-into-store")
    buckets = spark.read.parquet(f"{store}/layout").first().buckets
    batch.select(*RAW_COLUMNS, _parcel_bucket(buckets).alias("parcel_bucket"),
                 _bucket(F.col("uniqueid"), buckets).alias("bucket")).write.parquet(f"{work}/batch")
    batch = spark.read.parquet(f"{work}/batch")

    touched_ids = [r.bucket for r in batch.select("bucket").distinct().collect()]
    known = _read(spark, f"{store}/ids", touched_ids)
    earlier = known.join(batch.select("uniqueid"), "uniqueid", "left_semi").select("parcel_bucket")
    touched = sorted(r.parcel_bucket for r in batch.select("parcel_bucket").union(earlier).distinct().collect())
    if not touched:
        return []
    merged = merge_records(_read(spark, f"{store}/records", touched), batch)
    _write_parcels(merged, store, touched, buckets, work)
    new_ids = batch.select("uniqueid", "parcel_bucket", "bucket")
    kept = known.join(new_ids.select("uniqueid"), "uniqueid", "left_anti").select(*new_ids.columns)
    _replace(kept.unionByName(new_ids), f"{store}/ids", f"{work}/ids")
    return touched


def stored_records(spark: SparkSession, store: str) -> DataFrame:
    """All sale records of the store."""
    return _read(spark, f"{store}/records").select(*RAW_COLUMNS)


def stored_clean_sales(spark: SparkSession, store: str) -> DataFrame:
    """The cleaned sales of the store."""
    return _read(spark, f"{store}/clean").select(*CLEAN_COLUMNS)
