"""The shop's daily sales table from all three sources of order lines.

A line may be known from a workbook, from the order-line table and from the
till feed.  It counts once: as the feed has it, else as the table has it, else
as the most recent workbook has it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.workbook_load import run_load_order_workbooks
from tablewright.sources.tables import write_table

# What decides between versions of a line, most important first.
VERSION_ORDER = ["source_rank", "changed_at", "source_path", "member", "sequence"]
SALE_COLUMNS = ["order_id", "pizza_id", "quantity", "order_date", "total_price"]


def _versions(lines: DataFrame, rank: int, **order: str) -> DataFrame:
    types = {"changed_at": "timestamp", "source_path": "string", "member": "string", "sequence": "bigint"}
    return lines.select(
        "order_details_id", F.lit(rank).alias("source_rank"),
        *[(F.col(order[c]) if c in order else F.lit(None)).cast(t).alias(c) for c, t in types.items()],
        *SALE_COLUMNS)


def daily_product_sales(workbook_lines: DataFrame, files: DataFrame, lines: DataFrame,
                        feed: DataFrame) -> DataFrame:
    """Orders, units and revenue per date and product id.

    ``workbook_lines`` are the typed lines of the workbooks in ``files``.
    Lines without an id, a date or a product are left out.
    """
    landed = files.select(F.col("path").alias("source_path"), "modification_time")
    versions = (
        _versions(workbook_lines.join(landed, "source_path", "left"), 1, changed_at="modification_time",
                  source_path="source_path", member="member", sequence="sheet_row")
        .unionByName(_versions(lines, 2))
        .unionByName(_versions(feed.withColumn("order_date", F.to_date("order_ts")), 3,
                               changed_at="arrived_at", sequence="feed_seq")))
    current = (versions.where("order_details_id IS NOT NULL").groupBy("order_details_id")
               .agg(F.max(F.struct(*VERSION_ORDER, *SALE_COLUMNS)).alias("line")).select("line.*"))
    return (current.where("order_date IS NOT NULL AND pizza_id IS NOT NULL")
            .groupBy("order_date", "pizza_id")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
                 F.coalesce(F.sum("total_price"), F.lit(0)).cast("decimal(22,2)").alias("revenue")))


def run_daily_product_sales(spark: SparkSession, files_path: str, lines_path: str, feed_path: str,
                            output_path: str, quarantine_path: str, work_dir: str,
                            partitions: int | None = None) -> DataFrame:
    """Batch job: decode the workbooks, set unreadable files aside with the
    reason, and write the daily sales table.  A rerun replaces the outputs
    with the same rows."""
    loaded = run_load_order_workbooks(spark, files_path, f"{work_dir}/workbook_lines", quarantine_path,
                                      work_dir, partitions)
    sales = daily_product_sales(loaded, spark.read.parquet(files_path), spark.read.parquet(lines_path),
                                spark.read.parquet(feed_path))
    return write_table(sales, output_path)


# Over the two tables and ``workbook_lines``, the typed lines with their file's modification_time.
DAILY_PRODUCT_SALES_SQL = """
WITH versions AS (
  SELECT order_details_id, order_id, pizza_id, quantity, CAST(order_ts AT TIME ZONE 'UTC' AS DATE) AS order_date,
         total_price, row_number() OVER (PARTITION BY order_details_id ORDER BY arrived_at DESC, feed_seq DESC) AS rn,
         1 AS choice
  FROM order_line_feed
  UNION ALL BY NAME
  SELECT DISTINCT order_details_id, order_id, pizza_id, quantity, order_date, total_price, 1 AS rn, 2 AS choice
  FROM pizza_order_lines
  UNION ALL BY NAME
  SELECT order_details_id, order_id, pizza_id, quantity, order_date, total_price,
         row_number() OVER (PARTITION BY order_details_id
                            ORDER BY modification_time DESC, source_path DESC, member DESC, sheet_row DESC) AS rn,
         3 AS choice
  FROM workbook_lines),
current AS (
  SELECT * FROM versions WHERE rn = 1 AND order_details_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_details_id ORDER BY choice) = 1)
SELECT order_date, pizza_id, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(coalesce(sum(total_price), 0) AS DECIMAL(22,2)) AS revenue
FROM current WHERE order_date IS NOT NULL AND pizza_id IS NOT NULL GROUP BY 1, 2
"""
