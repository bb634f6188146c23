"""Closing the till's books day by day from the endless feed.

The day of an order is closed at 00:00 UTC three dates later, two days after its
end.  Its row is written once, when a delivery arrives after that moment.
Deliveries for closed days change no row; they go to a table of late postings.

Spark keeps one entry for each order line of the days that are still open and
drops those of a day when it closes.  Files must land in the order of arrival;
the deliveries within a file may have any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.streaming.common import path_exists, read_batches, run_to_end, write_batch

# Dates from an order to the close of its day.
CLOSE_DAYS = 3

DAY_SCHEMA = "order_date date, orders bigint, units bigint, revenue decimal(22,2)"

DELIVERY_COLUMNS = ["feed_seq", "arrived_at", "order_details_id", "order_id", "order_ts", "quantity", "total_price"]


def _day(instant: str) -> Column:
    """The start of the UTC day that holds ``instant``."""
    return F.timestamp_seconds(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("bigint") * 86_400)


def _is_late() -> Column:
    """Whether a delivery arrived after its order's day was closed."""
    return F.col("arrived_at") >= F.timestamp_add("DAY", F.lit(CLOSE_DAYS), _day("order_ts"))


def open_lines(deliveries: DataFrame) -> DataFrame:
    """The last counted version of each line, per day, once the day is closed.

    A delivery moves the clock to the day of its arrival, and a day is closed
    ``CLOSE_DAYS`` behind the clock.  Each delivery therefore also gives a row
    for the day of its arrival, which holds no line.
    """
    version = F.struct("arrived_at", "feed_seq", "order_id", "quantity", "total_price")
    line = F.struct(_day("order_ts").alias("day"), "order_details_id", version.alias("version"))
    clock = F.struct(_day("arrived_at").alias("day"), F.lit(None).alias("order_details_id"), F.lit(None).alias("version"))
    rows = deliveries.select(F.inline(F.when(_is_late(), F.array(clock)).otherwise(F.array(line, clock))))
    return (rows.withWatermark("day", f"{CLOSE_DAYS} days").groupBy("day", "order_details_id")
            .agg(F.max("version").alias("version")))


def day_totals(lines: DataFrame) -> DataFrame:
    """Orders, units and revenue per day."""
    return (lines.where("order_details_id IS NOT NULL")
            .groupBy(F.date_from_unix_date(F.floor(F.unix_seconds("day") / 86_400).cast("int")).alias("order_date"))
            .agg(F.count_distinct("version.order_id").alias("orders"),
                 F.sum("version.quantity").cast("bigint").alias("units"),
                 F.sum("version.total_price").cast("decimal(22,2)").alias("revenue")))


def start_daily_closing(deliveries: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> list:
    """Start writing ``closed_days`` and ``late_postings`` under ``out_dir``.

    All lines of a day leave the state in the same batch, so a day's row is
    final.  A batch repeated after a stop replaces its own rows.  Returns both
    queries.
    """
    def close(batch: DataFrame, batch_id: int) -> None:
        write_batch(day_totals(batch), f"{out_dir}/closed_days", batch_id)

    closing = (open_lines(deliveries).writeStream.outputMode("append").foreachBatch(close)
               .option("checkpointLocation", f"{checkpoint_dir}/closing"))
    late = (deliveries.where(_is_late()).select(*DELIVERY_COLUMNS).writeStream.format("parquet")
            .option("checkpointLocation", f"{checkpoint_dir}/late").outputMode("append"))
    if available_now:
        closing, late = closing.trigger(availableNow=True), late.trigger(availableNow=True)
    return [closing.start(), late.start(f"{out_dir}/late_postings")]


def run_daily_closing(deliveries: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    for query in start_daily_closing(deliveries, out_dir, checkpoint_dir):
        run_to_end(query)


def closed_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row for each day closed so far."""
    return read_batches(spark, f"{out_dir}/closed_days", DAY_SCHEMA).drop("batch_id")


def late_postings(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Deliveries that came after the close; None before the first run."""
    path = f"{out_dir}/late_postings"
    return spark.read.parquet(path) if path_exists(spark, path) else None


STREAM_DAILY_CLOSING_SQL = """
WITH counted AS (
  SELECT *, CAST(order_ts AS DATE) AS order_date FROM order_line_feed
  WHERE arrived_at < CAST(CAST(order_ts AS DATE) + INTERVAL 3 DAY AS TIMESTAMP)),
last AS (
  SELECT * FROM counted
  QUALIFY row_number() OVER (PARTITION BY order_date, order_details_id ORDER BY arrived_at DESC, feed_seq DESC) = 1)
SELECT order_date, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(total_price) AS DECIMAL(22,2)) AS revenue
FROM last WHERE CAST(order_date + INTERVAL 3 DAY AS TIMESTAMP) <= (SELECT max(arrived_at) FROM order_line_feed)
GROUP BY order_date
"""
