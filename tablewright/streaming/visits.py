"""Matching seated parties to their till orders while both are still arriving.

One streaming query reads the visits and the till feed together.  Per order and
order time, it adds what a line says now and takes off what it said before, so
redeliveries cancel out and an amendment may change any value.  Each micro-batch
then writes new rows for the visits that it touched: those seated in it, and
those whose order got or changed a line.  A visit's latest row is the valid one.

Either side may come first, and as late as it likes.  Every batch writes under
its id and reads only up to itself, so a batch repeated after a stop replaces its
own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.feed import current_lines
from tablewright.streaming.common import merge_batches, read_batches, run_to_end, write_batch
from tablewright.streaming.feed import (CHANGE_SCHEMA, MERGE_EVERY, VERSION_FIELDS, latest_versions, line_changes,
                                        signed_versions, summed_deltas)

VISIT_COLUMNS = ["visit_id", "shop_id", "order_id", "guests", "seated_at"]
VISIT_SCHEMA = "visit_id bigint, shop_id bigint, order_id bigint, guests int, seated_at timestamp"
ORDER_SCHEMA = "order_id bigint, order_ts timestamp, d_lines bigint, d_units bigint, d_spend decimal(22,2)"
ORDER_COLUMNS = ["ordered_at", "wait_seconds", "n_lines", "units", "spend"]
ROW_SCHEMA = (f"{VISIT_SCHEMA}, ordered_at timestamp, wait_seconds bigint, n_lines bigint, units bigint, "
              "spend decimal(22,2), version bigint")


def order_deltas(changes: DataFrame) -> DataFrame:
    """What line changes add to, or take off, each order and order time."""
    sign = F.col("sign").cast("bigint")
    return signed_versions(changes).where("order_id IS NOT NULL").groupBy("order_id", "order_ts").agg(
        F.sum(sign).alias("d_lines"), F.coalesce(F.sum(sign * F.col("quantity")), F.lit(0)).alias("d_units"),
        F.coalesce(F.sum(F.col("sign") * F.col("total_price")), F.lit(0)).cast("decimal(22,2)").alias("d_spend"))


def match_visits(visits: DataFrame, deltas: DataFrame) -> DataFrame:
    """Each visit with its whole order; one without lines has NULL times and zeros."""
    times = summed_deltas(deltas).where("d_lines > 0")
    orders = times.groupBy(F.col("order_id").alias("ordered")).agg(
        F.min("order_ts").alias("ordered_at"), F.sum("d_lines").alias("n_lines"), F.sum("d_units").alias("units"),
        F.sum("d_spend").cast("decimal(22,2)").alias("spend"))
    wait = F.floor((F.unix_micros("ordered_at") - F.unix_micros("seated_at")) / F.lit(1_000_000))
    return visits.join(orders, F.col("order_id") == F.col("ordered"), "left").select(
        *VISIT_COLUMNS, "ordered_at", wait.alias("wait_seconds"),
        *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in
          (("n_lines", "bigint"), ("units", "bigint"), ("spend", "decimal(22,2)"))])


def _of_orders(rows: DataFrame, touched: DataFrame) -> DataFrame:
    """The rows of the touched orders; files of other order ids are skipped."""
    span = touched.agg(F.min("touched"), F.max("touched")).first()
    return rows.where(F.col("order_id").between(*span)).join(touched, F.col("order_id") == F.col("touched"), "left_semi")


def _latest_rows(rows: DataFrame) -> DataFrame:
    latest = F.max(F.struct("version", *ORDER_COLUMNS)).alias("latest")
    return rows.groupBy(*VISIT_COLUMNS).agg(latest).select(*VISIT_COLUMNS, *[f"latest.{c}" for c in [*ORDER_COLUMNS, "version"]])


def start_visit_orders(visits: DataFrame, deliveries: DataFrame, out_dir: str, checkpoint_dir: str,
                       available_now: bool = True, merge_every: int = MERGE_EVERY):
    """Start matching the two streams; results go under ``out_dir``."""
    spark = visits.sparkSession
    tables = {"changes": (CHANGE_SCHEMA, lambda rows: latest_versions(rows).sort("order_details_id")),
              "orders": (ORDER_SCHEMA, lambda rows: summed_deltas(rows).sort("order_id")),
              "visits": (VISIT_SCHEMA, lambda rows: rows.distinct().sort("order_id")),
              "rows": (ROW_SCHEMA, _latest_rows)}

    def stored(name: str, before: int) -> DataFrame:
        return read_batches(spark, f"{out_dir}/{name}", tables[name][0], before=before)

    def match(batch: DataFrame, batch_id: int) -> None:
        for name, (schema, merge) in tables.items():
            merge_batches(spark, f"{out_dir}/{name}", schema, batch_id, merge, merge_every)
        write_batch(batch.where("visit IS NOT NULL").select("visit.*"), f"{out_dir}/visits", batch_id)
        lines = current_lines(batch.where("delivery IS NOT NULL").select("delivery.*")).persist()
        try:
            write_batch(line_changes(lines, stored("changes", batch_id) if batch_id else None), f"{out_dir}/changes", batch_id)
        finally:
            lines.unpersist()
        own = F.col("batch_id") == batch_id
        changes = spark.read.schema(f"{CHANGE_SCHEMA}, batch_id bigint").parquet(f"{out_dir}/changes").where(own)
        write_batch(order_deltas(changes), f"{out_dir}/orders", batch_id)
        touched = [spark.read.schema(f"{tables[name][0]}, batch_id bigint").parquet(f"{out_dir}/{name}").where(own)
                   .select(F.col("order_id").alias("touched")) for name in ("orders", "visits")]
        touched = touched[0].unionByName(touched[1]).distinct()
        seated = _of_orders(stored("visits", batch_id + 1).select(*VISIT_COLUMNS).distinct(), touched)
        unordered = batch.where("visit.order_id IS NULL AND visit IS NOT NULL").select("visit.*").distinct()
        rows = match_visits(seated.unionByName(unordered), _of_orders(stored("orders", batch_id + 1).drop("batch_id"), touched))
        write_batch(rows.withColumn("version", F.lit(batch_id).cast("bigint")), f"{out_dir}/rows", batch_id)

    visit, delivery = F.struct(*VISIT_COLUMNS), F.struct("order_details_id", *VERSION_FIELDS)
    events = visits.select(visit.alias("visit")).unionByName(
        deliveries.select(delivery.alias("delivery")), allowMissingColumns=True)
    writer = events.writeStream.foreachBatch(match).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_visit_orders(visits: DataFrame, deliveries: DataFrame, out_dir: str, checkpoint_dir: str,
                     merge_every: int = MERGE_EVERY) -> None:
    """Process everything available, then stop; resumes from the checkpoint."""
    run_to_end(start_visit_orders(visits, deliveries, out_dir, checkpoint_dir, merge_every=merge_every))


def visit_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per visit with its order as it stands."""
    return _latest_rows(read_batches(spark, f"{out_dir}/rows", ROW_SCHEMA)).drop("version")


STREAM_VISIT_ORDERS_SQL = """
WITH lines AS (
  SELECT * FROM order_line_feed
  QUALIFY row_number() OVER (PARTITION BY order_details_id ORDER BY arrived_at DESC, feed_seq DESC) = 1),
orders AS (
  SELECT order_id, min(order_ts) AS ordered_at, count(*) AS n_lines, sum(quantity) AS units, sum(total_price) AS spend
  FROM lines GROUP BY order_id)
SELECT visit_id, shop_id, v.order_id, guests, seated_at, ordered_at,
       CAST(floor((epoch_us(ordered_at) - epoch_us(seated_at)) / 1000000) AS BIGINT) AS wait_seconds,
       coalesce(n_lines, 0) AS n_lines, CAST(coalesce(units, 0) AS BIGINT) AS units,
       CAST(coalesce(spend, 0) AS DECIMAL(22,2)) AS spend
FROM table_visits v LEFT JOIN orders o ON v.order_id = o.order_id
"""
