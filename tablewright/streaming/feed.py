"""Streaming ingestion of the at-least-once till feed.

Two streaming queries read the feed:

* **current lines** - a built-in streaming aggregation keyed by
  ``order_details_id`` keeps, in the state store, each line's current
  version (``max`` over a struct that starts with ``arrived_at`` and
  ``feed_seq``) and its delivery count.  In update mode each micro-batch
  emits the new current version of every line it touched; the sink writes
  them under the batch id, and the current order-line table is the latest
  version of each line.

* **rollups** - each micro-batch looks up the versions that its lines held
  before in the table of earlier changes, and writes for every line the
  version before and the one now.  Rollups (lines and units per order date and
  hour, per month and order, per product) add what a line says now and take
  off what it said before, so redeliveries cancel out, amendments replace old
  values, and late deliveries apply whenever they arrive.  The running sums of
  these small tables are the current counts.

Everything stays on the JVM.  Sinks write each micro-batch under its batch id
and read only earlier batches, so a batch replayed after a restart replaces its
own output and nothing is counted twice.  Every so many batches the earlier
ones are merged, which bounds what a batch or a reader has to go through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import month_name
from tablewright.operators.aggregates import top_k
from tablewright.plans.feed import CURRENT_COLUMNS, PAYLOAD, current_lines, late_deliveries
from tablewright.streaming.common import batch_path, merge_batches, read_batches, run_to_end, write_batch

# Batches after which earlier ones are merged.
MERGE_EVERY = 32

VERSION_FIELDS = ["arrived_at", "feed_seq", *PAYLOAD]

_VERSION = ("struct<arrived_at: timestamp, feed_seq: bigint, order_id: bigint, pizza_id: string, "
            "quantity: int, order_ts: timestamp, total_price: decimal(12,2)>")
CHANGE_SCHEMA = f"order_details_id bigint, now {_VERSION}, before {_VERSION}"

HOURLY_SCHEMA = "order_date date, order_hour int, d_lines bigint, d_units bigint"
MONTHLY_SCHEMA = "month string, order_id bigint, d_lines bigint, d_units bigint, d_revenue decimal(22,2)"
PRODUCT_SCHEMA = "pizza_id string, d_lines bigint, d_units bigint"


def held_versions(earlier: DataFrame, lines: DataFrame) -> DataFrame:
    """The latest version in ``earlier`` changes of each of the given ``lines``.

    New and amended lines have neighbouring ids.  Only that range of ids is
    read, which the sorted files of merged batches can skip to.
    """
    span = lines.agg(F.min("order_details_id").alias("low"), F.max("order_details_id").alias("high")).first()
    line = F.col("order_details_id")
    near = earlier.where(line.isNull() | line.between(span.low, span.high))
    ids = lines.select(line.alias("touched"))
    return latest_versions(near.join(ids, line.eqNullSafe(F.col("touched")), "left_semi"))


def latest_versions(changes: DataFrame) -> DataFrame:
    """One row per line with its latest version, as a change from nothing."""
    return (changes.groupBy("order_details_id").agg(F.max("now").alias("now"))
            .select("order_details_id", "now", F.lit(None).cast(_VERSION).alias("before")))


def line_changes(deliveries: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Per delivered line: its version ``now`` and, if it had one, ``before``.

    ``deliveries`` has one row per line, the latest of the new ones.  If an
    ``earlier`` version arrived later than that, it stays current.
    """
    new = deliveries.select("order_details_id", F.struct(*VERSION_FIELDS).alias("now"), F.lit(None).cast(_VERSION).alias("before"))
    if earlier is None:
        return new
    held = held_versions(earlier, deliveries).withColumn("before", F.col("now"))
    return (new.unionByName(held).groupBy("order_details_id")
            .agg(F.max("now").alias("now"), F.max("before").alias("before")))


def signed_versions(changes: DataFrame) -> DataFrame:
    """What to add to a rollup (``sign`` 1) and what to take off it (-1)."""
    both = F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("version")),
                   F.struct(F.lit(-1).alias("sign"), F.col("before").alias("version")))
    return (changes.where(~F.col("now").eqNullSafe(F.col("before"))).select(F.explode(both).alias("side"))
            .where("side.version IS NOT NULL").select("side.sign", "side.version.*"))


def _signed(col: str):
    return F.col("sign").cast("bigint") * F.col(col)


def hourly_deltas(changes: DataFrame) -> DataFrame:
    return changes.groupBy(F.to_date("order_ts").alias("order_date"),
                           F.hour("order_ts").alias("order_hour")).agg(
        F.sum(F.col("sign").cast("bigint")).alias("d_lines"),
        F.coalesce(F.sum(_signed("quantity")), F.lit(0)).alias("d_units"))


def monthly_deltas(changes: DataFrame) -> DataFrame:
    return changes.groupBy(month_name("order_ts").alias("month"), "order_id").agg(
        F.sum(F.col("sign").cast("bigint")).alias("d_lines"),
        F.coalesce(F.sum(_signed("quantity")), F.lit(0)).alias("d_units"),
        F.coalesce(F.sum(F.col("sign") * F.col("total_price")), F.lit(0))
        .cast("decimal(22,2)").alias("d_revenue"))


def product_deltas(changes: DataFrame) -> DataFrame:
    return changes.where(F.col("pizza_id").isNotNull()).groupBy("pizza_id").agg(
        F.sum(F.col("sign").cast("bigint")).alias("d_lines"),
        F.coalesce(F.sum(_signed("quantity")), F.lit(0)).alias("d_units"))


ROLLUPS = {"hourly": (hourly_deltas, HOURLY_SCHEMA), "monthly": (monthly_deltas, MONTHLY_SCHEMA),
           "products": (product_deltas, PRODUCT_SCHEMA)}


def summed_deltas(deltas: DataFrame) -> DataFrame:
    """Add up the ``d_`` columns over rows that agree in all others."""
    sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in deltas.schema.fields if f.name.startswith("d_")]
    return deltas.groupBy(*[c for c in deltas.columns if not c.startswith("d_")]).agg(*sums)


VERSION_SCHEMA = ("order_details_id bigint, order_id bigint, pizza_id string, quantity int, "
                  "order_ts timestamp, total_price decimal(12,2), arrived_at timestamp, "
                  "feed_seq bigint, deliveries bigint")


def start_current_lines(feed_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                        available_now: bool = True, merge_every: int = MERGE_EVERY):
    """Start the current-lines query; it writes ``out_dir/versions`` batch by batch."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_batches(feed_stream.sparkSession, f"{out_dir}/versions", VERSION_SCHEMA, batch_id, _latest_lines, merge_every)
        write_batch(batch, f"{out_dir}/versions", batch_id)

    writer = (current_lines(feed_stream).writeStream.foreachBatch(sink)
              .option("checkpointLocation", checkpoint_dir).outputMode("update"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_current_lines(feed_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                      merge_every: int = MERGE_EVERY) -> None:
    """Process everything available, then stop; resumes from the checkpoint."""
    run_to_end(start_current_lines(feed_stream, out_dir, checkpoint_dir, merge_every=merge_every))


def _latest_lines(versions: DataFrame) -> DataFrame:
    """The latest version of every line.

    A line's versions only ever move forward, so the latest is the ``max``
    over its written versions, reduced map-side.
    """
    latest = F.max(F.struct("arrived_at", "feed_seq", "deliveries", *PAYLOAD)).alias("_v")
    return versions.groupBy("order_details_id").agg(latest).select("order_details_id", "_v.*").select(*CURRENT_COLUMNS)


def current_order_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current order-line table: the latest version of every line."""
    return _latest_lines(read_batches(spark, f"{out_dir}/versions", VERSION_SCHEMA))


def start_feed_rollups(feed_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                       available_now: bool = True, rollups: Sequence[str] = tuple(ROLLUPS),
                       merge_every: int = MERGE_EVERY):
    """Start the rollup query; it writes ``out_dir/changes`` and, for the named
    ``rollups``, the delta tables ``out_dir/<rollup>`` batch by batch."""
    spark = feed_stream.sparkSession
    changes_dir = f"{out_dir}/changes"

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_batches(spark, changes_dir, CHANGE_SCHEMA, batch_id,
                      lambda changes: latest_versions(changes).sort("order_details_id"), merge_every)
        deliveries = current_lines(batch).persist()
        try:
            earlier = read_batches(spark, changes_dir, CHANGE_SCHEMA, before=batch_id) if batch_id else None
            write_batch(line_changes(deliveries, earlier), changes_dir, batch_id)
        finally:
            deliveries.unpersist()
        changes = signed_versions(spark.read.schema(CHANGE_SCHEMA).parquet(batch_path(changes_dir, batch_id)))
        for name in rollups:
            deltas, schema = ROLLUPS[name]
            merge_batches(spark, f"{out_dir}/{name}", schema, batch_id, summed_deltas, merge_every)
            write_batch(deltas(changes), f"{out_dir}/{name}", batch_id)

    writer = (feed_stream.select("order_details_id", *VERSION_FIELDS).writeStream.foreachBatch(sink)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_feed_rollups(feed_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                     rollups: Sequence[str] = tuple(ROLLUPS), merge_every: int = MERGE_EVERY) -> None:
    """Process everything available, then stop; resumes from the checkpoint."""
    run_to_end(start_feed_rollups(feed_stream, out_dir, checkpoint_dir, rollups=rollups, merge_every=merge_every))


def units_by_hour(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current lines and units per order date and hour (UTC)."""
    d = read_batches(spark, f"{out_dir}/hourly", HOURLY_SCHEMA)
    return (d.groupBy("order_date", "order_hour")
            .agg(F.sum("d_lines").alias("n_lines"), F.sum("d_units").alias("units"))
            .where(F.col("n_lines") != 0))


def monthly_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current orders, units, revenue and revenue per order per month name."""
    d = read_batches(spark, f"{out_dir}/monthly", MONTHLY_SCHEMA)
    per_order = (d.groupBy("month", "order_id")
                 .agg(F.sum("d_lines").alias("lines"), F.sum("d_units").alias("units"),
                      F.sum("d_revenue").alias("revenue"))
                 .where(F.col("lines") > 0))
    out = per_order.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
    return out.withColumn("avg_order_value", F.try_divide(
        F.col("revenue").cast("double"), F.col("orders").cast("double")))


def top_sellers(spark: SparkSession, out_dir: str, k: int = 3) -> DataFrame:
    """Current ``k`` best-selling product ids by units, ties by id."""
    d = read_batches(spark, f"{out_dir}/products", PRODUCT_SCHEMA)
    agg = (d.groupBy("pizza_id").agg(F.sum("d_lines").alias("lines"),
                                      F.sum("d_units").cast("bigint").alias("units"))
           .where(F.col("lines") > 0))
    return top_k(agg, "units", "pizza_id", k).select("rank", "pizza_id", "units")


def start_late_quarantine(feed_stream: DataFrame, quarantine_dir: str, checkpoint_dir: str,
                          max_delay_seconds: int = 3600, available_now: bool = True):
    """Append deliveries arriving more than ``max_delay_seconds`` after their
    order to a quarantine table as they arrive (exactly once, file sink)."""
    writer = (late_deliveries(feed_stream, max_delay_seconds).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(quarantine_dir)
