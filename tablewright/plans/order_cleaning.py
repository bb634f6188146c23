"""Cleaning the order-line table: copies removed, missing values restored where they can be known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.repair import fill_from_peers
from tablewright.plans.sales_analysis import ORDER_LINE_COLUMNS
from tablewright.sources.tables import write_table

# Details that the menu states for each product.
MENU_DETAILS = ["pizza_size", "pizza_category", "pizza_ingredients", "pizza_name"]


def _name_key(column: str) -> Column:
    return F.lower(F.trim(column))


def clean_order_lines(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """One row per ``order_details_id``, with what the order and the menu tell about it.

    A missing date or time comes from another line of the order, a missing
    product id from its name and size, product details from the menu, and
    quantity and total from each other and the unit price.  Values that are
    there stay, discounts and old prices included.  Cleaning twice changes
    nothing.
    """
    lines = lines.select(*ORDER_LINE_COLUMNS).dropDuplicates(["order_details_id"])
    for column in ("order_date", "order_time"):
        lines = fill_from_peers(lines, "order_id", "order_details_id", column)

    named = (menu.groupBy(_name_key("pizza_name").alias("menu_name"), F.col("pizza_size").alias("menu_size"))
             .agg(F.max("pizza_id").alias("menu_id"), F.count(F.lit(1)).alias("products")).where("products = 1"))
    lines = lines.join(named, (_name_key("pizza_name") == F.col("menu_name")) & (F.col("pizza_size") == F.col("menu_size")), "left")
    lines = lines.withColumn("pizza_id", F.coalesce("pizza_id", "menu_id")).select(*ORDER_LINE_COLUMNS)

    listed = menu.select("pizza_id", F.struct("unit_price", *MENU_DETAILS).alias("menu"))
    known = F.col("menu").isNotNull()
    lines = lines.join(listed, "pizza_id", "left").withColumns(
        {c: F.when(known, F.col(f"menu.{c}")).otherwise(F.col(c)) for c in MENU_DETAILS}
        | {"unit_price": F.coalesce("unit_price", "menu.unit_price")})
    times = F.try_divide("total_price", "unit_price")
    whole = F.when((F.try_mod("total_price", "unit_price") == 0) & (times > 0), times.try_cast("int"))
    lines = lines.withColumn("quantity", F.coalesce("quantity", whole))
    total = (F.col("unit_price") * F.col("quantity")).try_cast("decimal(12,2)")
    return lines.withColumn("total_price", F.coalesce("total_price", total)).select(*ORDER_LINE_COLUMNS)


def incomplete_lines(clean: DataFrame) -> DataFrame:
    """The lines that still lack a value, with the names of the columns."""
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in clean.columns]), lambda c: c.isNotNull())
    return clean.select("order_details_id", missing.alias("missing")).where(F.size("missing") > 0)


def run_clean_order_lines(spark: SparkSession, lines_path: str, menu_path: str, output: str, incomplete: str) -> DataFrame:
    """Batch job: write the clean table to ``output`` and the list of incomplete lines.

    The raw table is only read.
    """
    clean = write_table(clean_order_lines(spark.read.parquet(lines_path), spark.read.parquet(menu_path)), output)
    write_table(incomplete_lines(clean), incomplete)
    return clean


CLEAN_ORDER_LINES_SQL = """
WITH held AS (SELECT * FROM pizza_order_lines QUALIFY row_number() OVER (PARTITION BY order_details_id) = 1),
dated AS (
  SELECT * REPLACE (
    coalesce(order_date, arg_min(order_date, order_details_id) OVER o) AS order_date,
    coalesce(order_time, arg_min(order_time, order_details_id) OVER o) AS order_time)
  FROM held WINDOW o AS (PARTITION BY order_id)),
named AS (
  SELECT lower(trim(pizza_name)) AS n, pizza_size AS s, max(pizza_id) AS id FROM pizza_menu GROUP BY ALL HAVING count(*) = 1),
known AS (
  SELECT d.* REPLACE (coalesce(d.pizza_id, n.id) AS pizza_id)
  FROM dated d LEFT JOIN named n ON lower(trim(d.pizza_name)) = n.n AND d.pizza_size = n.s),
priced AS (
  SELECT k.* REPLACE (
    CASE WHEN m.pizza_id IS NULL THEN k.pizza_size ELSE m.pizza_size END AS pizza_size,
    CASE WHEN m.pizza_id IS NULL THEN k.pizza_category ELSE m.pizza_category END AS pizza_category,
    CASE WHEN m.pizza_id IS NULL THEN k.pizza_ingredients ELSE m.pizza_ingredients END AS pizza_ingredients,
    CASE WHEN m.pizza_id IS NULL THEN k.pizza_name ELSE m.pizza_name END AS pizza_name,
    coalesce(k.unit_price, m.unit_price) AS unit_price)
  FROM known k LEFT JOIN pizza_menu m ON k.pizza_id = m.pizza_id),
counted AS (
  SELECT * REPLACE (CASE WHEN quantity IS NOT NULL THEN quantity
                         WHEN unit_price > 0 AND total_price > 0 AND total_price % unit_price = 0
                         THEN CAST(round(total_price / unit_price) AS INTEGER) END AS quantity) FROM priced)
SELECT order_details_id, order_id, pizza_id, quantity, order_date, order_time, unit_price,
       coalesce(total_price, CAST(unit_price * quantity AS DECIMAL(12,2))) AS total_price,
       pizza_size, pizza_category, pizza_ingredients, pizza_name
FROM counted
"""
