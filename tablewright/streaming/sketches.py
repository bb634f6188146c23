"""Distinct orders and best sellers from small sketches, kept while order lines arrive.

Each micro-batch adds a row per order date: a sketch of its order ids and one of
its products.  Sketches of any days and batches merge, so months, years and
all-time rankings come from these rows alone, however many lines there were.

The number of orders is within about 2 % (two standard errors of 0.8 %).  Units
per product are exact while there are at most ``PRODUCTS`` of them; beyond that,
they are off by at most 3.5 / ``PRODUCTS`` of all units, and rare products may
be missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.streaming.common import read_batches, run_to_end, write_batch

# The order sketch has 2^14 counters.
ORDER_SKETCH_BITS = 14
PRODUCTS = 10_000

SKETCH_SCHEMA = ("order_date date, orders binary, products struct<sketch: binary, maxItemsTracked: int, "
                 "itemDataType: string, itemDataTypeDDL: string>")


def daily_sketches(lines: DataFrame) -> DataFrame:
    """One row per order date with sketches of its orders and its products.

    A product counts once for each pizza sold; lines without a product or a
    quantity count for the orders only.  Lines without a date form a row of
    their own.
    """
    sold = F.explode_outer(F.when(F.col("quantity") > 0, F.array_repeat("pizza_id", F.col("quantity"))))
    return lines.select("order_date", "order_id", sold.alias("product")).groupBy("order_date").agg(
        F.hll_sketch_agg("order_id", ORDER_SKETCH_BITS).alias("orders"),
        F.expr(f"approx_top_k_accumulate(product, {PRODUCTS}) FILTER (WHERE product IS NOT NULL)").alias("products"))


def start_sketching(lines: DataFrame, store: str, checkpoint: str, available_now: bool = True):
    """Start adding sketches of the streamed order lines to ``store``.

    A batch repeated after a stop replaces its own rows.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        write_batch(daily_sketches(batch), store, batch_id)

    writer = lines.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_sketching(lines: DataFrame, store: str, checkpoint: str) -> None:
    run_to_end(start_sketching(lines, store, checkpoint))


def orders_by_month(spark: SparkSession, store: str) -> DataFrame:
    """The estimated number of distinct orders per year and month."""
    days = read_batches(spark, store, SKETCH_SCHEMA).where("order_date IS NOT NULL")
    return days.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month_number")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"))


def top_products(spark: SparkSession, store: str, k: int = 3) -> DataFrame:
    """The ``k`` products sold most, with their estimated units."""
    merged = read_batches(spark, store, SKETCH_SCHEMA).agg(F.expr(f"approx_top_k_combine(products, {PRODUCTS})").alias("all"))
    return merged.select(F.posexplode(F.expr(f"approx_top_k_estimate(all, {k})")).alias("place", "found")).select(
        (F.col("place") + 1).alias("rank"), F.col("found.item").alias("pizza_id"), F.col("found.count").alias("approx_units"))
