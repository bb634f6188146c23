"""The pizza-sales analysis over order lines.

The questions: which months, weekdays and hours are busiest; how many
pizzas are made in the peak hours; which products sell best and worst; what
an order is worth on average; and how party sizes (line quantities) are
distributed.  Every answer is an aggregate over the order-line table with
the calendar parts from ``add_calendar_parts``.

Counting conventions, shared by all answers: the busy-time counts count
order lines, not orders; months are merged across years unless the year is
kept; units are sums of non-NULL quantity (0 for a group without any);
repeated rows count each time.  The ``*_SQL`` constants state each answer in
plain SQL over a table ``pizza_order_lines`` for cross-checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions import calendar_parts, month_name
from tablewright.operators.aggregates import (
    period_summary,
    rank_band_totals,
    rank_groups,
    sum_by,
    top_k,
    totals_by_spelling,
    value_counts,
)
from tablewright.operators.profile import (
    approx_quartiles,
    describe_instants,
    describe_numeric,
    duplicate_count,
    null_counts,
    schema_profile,
)

ORDER_LINE_COLUMNS = [
    "order_details_id", "order_id", "pizza_id", "quantity", "order_date", "order_time",
    "unit_price", "total_price", "pizza_size", "pizza_category", "pizza_ingredients",
    "pizza_name",
]

ORDER_LINE_NUMERIC = ["order_details_id", "order_id", "quantity", "unit_price", "total_price"]

# Hours ranked by units: the two busiest and the next two.
PEAK_BANDS = [("1-2", 1, 2), ("3-4", 3, 4)]


def add_calendar_parts(lines: DataFrame) -> DataFrame:
    """Add year, month name, weekday name and hour of the order."""
    return lines.withColumns(calendar_parts("order_date", "order_time"))


def busiest_months(lines: DataFrame) -> DataFrame:
    return value_counts(add_calendar_parts(lines), "month")


def busiest_weekdays(lines: DataFrame) -> DataFrame:
    return value_counts(add_calendar_parts(lines), "weekday")


def busiest_hours(lines: DataFrame) -> DataFrame:
    return value_counts(add_calendar_parts(lines), "order_hour")


def hourly_units(lines: DataFrame) -> DataFrame:
    return sum_by(add_calendar_parts(lines), "order_hour", "quantity", "units")


def units_by_hour(lines: DataFrame) -> DataFrame:
    return rank_groups(hourly_units(lines), "units", "order_hour")


def peak_period_units(lines: DataFrame) -> DataFrame:
    """Units in the hours ranked 1-2 and 3-4 by units (by rank, not clock)."""
    return rank_band_totals(hourly_units(lines), "units", "order_hour", PEAK_BANDS)


def weekday_hour_units(lines: DataFrame) -> DataFrame:
    return sum_by(add_calendar_parts(lines), ["weekday", "order_hour"], "quantity", "units")


def day_hour_units(lines: DataFrame, weekday: str = "Friday") -> DataFrame:
    """Units per hour on one weekday, ranked; the filter reaches the scan's
    projection before the aggregation."""
    df = add_calendar_parts(lines).where(F.col("weekday") == F.lit(weekday))
    agg = sum_by(df, ["weekday", "order_hour"], "quantity", "units")
    return rank_groups(agg, "units", "order_hour").select("weekday", "order_hour", "units", "rank")


def quantity_distribution(lines: DataFrame) -> DataFrame:
    return value_counts(lines, "quantity")


def units_by_category(lines: DataFrame) -> DataFrame:
    agg = sum_by(lines, "pizza_category", "quantity", "units")
    return rank_groups(agg, "units", "pizza_category")


def sellers(lines: DataFrame, key: str, best: bool = True, k: int = 3) -> DataFrame:
    """Top (or bottom) ``k`` values of ``key`` by units, ties by key ascending."""
    agg = sum_by(lines, key, "quantity", "units")
    return top_k(agg, "units", key, k, descending=best).select("rank", key, "units")


def overall_order_value(lines: DataFrame) -> DataFrame:
    """Revenue over the largest order id and over the number of distinct orders."""
    agg = lines.agg(
        F.coalesce(F.sum("total_price"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)")
        .alias("revenue"),
        F.max("order_id").alias("max_order_id"),
        F.count_distinct("order_id").alias("distinct_orders"))
    revenue = F.col("revenue").cast("double")
    return agg.select(
        "revenue", "max_order_id", "distinct_orders",
        F.try_divide(revenue, F.nullif(F.col("max_order_id"), F.lit(0)).cast("double")).alias("aov_max_id"),
        F.try_divide(revenue, F.nullif(F.col("distinct_orders"), F.lit(0)).cast("double")).alias("aov_distinct"))


def _dated(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("order_date").isNotNull())


def monthly_sales(lines: DataFrame) -> DataFrame:
    df = _dated(lines).withColumn("month", month_name("order_date"))
    return period_summary(df, ["month"], "order_id", "quantity", "total_price")


def monthly_sales_by_year(lines: DataFrame) -> DataFrame:
    df = _dated(lines).withColumns({
        "year": F.year("order_date"), "month_number": F.month("order_date"),
        "month": month_name("order_date")})
    return period_summary(df, ["year", "month_number", "month"], "order_id", "quantity", "total_price")


def order_value_by_year(lines: DataFrame) -> DataFrame:
    df = _dated(lines).withColumn("year", F.year("order_date"))
    return period_summary(df, ["year"], "order_id", "quantity", "total_price")


def approx_distinct_orders_by_month(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct orders per month name.

    Each task keeps a fixed-size sketch per month, so memory does not grow
    with the number of orders; ``rsd`` is the relative standard deviation.
    """
    df = _dated(lines).withColumn("month", month_name("order_date"))
    return df.groupBy("month").agg(
        F.approx_count_distinct("order_id", rsd).cast("double").alias("approx_orders"))


def approx_order_line_quartiles(lines: DataFrame) -> DataFrame:
    return approx_quartiles(lines, ["quantity", "unit_price", "total_price"])


def order_lines_schema_profile(lines: DataFrame) -> DataFrame:
    return schema_profile(lines.select(*ORDER_LINE_COLUMNS))


def order_lines_null_counts(lines: DataFrame) -> DataFrame:
    return null_counts(lines.select(*ORDER_LINE_COLUMNS))


def order_lines_duplicate_count(lines: DataFrame) -> DataFrame:
    return duplicate_count(lines.select(*ORDER_LINE_COLUMNS))


def order_lines_describe(lines: DataFrame) -> DataFrame:
    return describe_numeric(lines, ORDER_LINE_NUMERIC)


def order_lines_preview(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` lines with the smallest line id (a per-task top-n, then one merge)."""
    return lines.select(*ORDER_LINE_COLUMNS).orderBy("order_details_id").limit(n)


def discounted_order_lines(lines: DataFrame) -> DataFrame:
    """Lines whose total differs from unit price times quantity, with the
    difference (positive for a discount).  Lines missing any of the three
    values are left out."""
    expected = (F.col("unit_price") * F.col("quantity")).cast("decimal(22,2)")
    return (lines.where(F.col("unit_price").isNotNull() & F.col("quantity").isNotNull()
                        & F.col("total_price").isNotNull() & (F.col("total_price") != expected))
            .select("order_details_id", "order_id", "pizza_id", "quantity", "unit_price",
                    "total_price", (expected - F.col("total_price")).cast("decimal(22,2)")
                    .alias("discount")))


def best_sellers_any_spelling(lines: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` product names by units, whatever their case, accents and trailing spaces."""
    agg = totals_by_spelling(lines.where(F.col("pizza_name").isNotNull()), "pizza_name", "quantity", "units")
    return top_k(agg, "units", "pizza_name", k).select("rank", "pizza_name", "units", "n_spellings")


def pizza_name_variants(lines: DataFrame) -> DataFrame:
    """Product ids whose name is written more than one way (case, spaces),
    with the lines per spelling; each spelling forms its own group in the
    seller rankings, which compare names exactly."""
    counts = (lines.where(F.col("pizza_id").isNotNull() & F.col("pizza_name").isNotNull())
              .groupBy("pizza_id", "pizza_name").agg(F.count(F.lit(1)).alias("n_lines")))
    spread = counts.groupBy("pizza_id").agg(F.count(F.lit(1)).alias("_spellings")) \
        .where(F.col("_spellings") > 1)
    return counts.join(spread, "pizza_id", "left_semi")


# ------------------------------------------------ SQL statements of the results

_CAL_SQL = """
cal AS (
  SELECT *, CAST(year(order_date) AS INTEGER) AS year, strftime(order_date, '%B') AS month,
         strftime(order_date, '%A') AS weekday,
         CASE WHEN regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN CAST(substr(order_time, 1, 2) AS INTEGER) END AS order_hour
  FROM pizza_order_lines)"""


def _value_counts_sql(column: str) -> str:
    return (f"WITH {_CAL_SQL} SELECT {column}, count(*) AS n_lines FROM cal "
            f"WHERE {column} IS NOT NULL GROUP BY 1")


ADD_CALENDAR_PARTS_SQL = f"WITH {_CAL_SQL} SELECT * FROM cal"
BUSIEST_MONTHS_SQL = _value_counts_sql("month")
BUSIEST_WEEKDAYS_SQL = _value_counts_sql("weekday")
BUSIEST_HOURS_SQL = _value_counts_sql("order_hour")
QUANTITY_DISTRIBUTION_SQL = _value_counts_sql("quantity")

UNITS_BY_HOUR_SQL = f"""
WITH {_CAL_SQL},
h AS (SELECT order_hour, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
      FROM cal WHERE order_hour IS NOT NULL GROUP BY 1)
SELECT order_hour, units, CAST(row_number() OVER (ORDER BY units DESC, order_hour) AS INTEGER) AS rank
FROM h
"""

PEAK_PERIOD_UNITS_SQL = f"""
WITH {_CAL_SQL},
h AS (SELECT order_hour, coalesce(sum(quantity), 0) AS units
      FROM cal WHERE order_hour IS NOT NULL GROUP BY 1),
r AS (SELECT units, row_number() OVER (ORDER BY units DESC, order_hour) AS rk FROM h)
SELECT '1-2' AS band, CAST(coalesce(sum(units) FILTER (WHERE rk BETWEEN 1 AND 2), 0) AS BIGINT) AS units FROM r
UNION ALL
SELECT '3-4', CAST(coalesce(sum(units) FILTER (WHERE rk BETWEEN 3 AND 4), 0) AS BIGINT) FROM r
"""

FRIDAY_HOUR_UNITS_SQL = f"""
WITH {_CAL_SQL},
h AS (SELECT weekday, order_hour, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
      FROM cal WHERE weekday = 'Friday' AND order_hour IS NOT NULL GROUP BY 1, 2)
SELECT weekday, order_hour, units,
       CAST(row_number() OVER (ORDER BY units DESC, order_hour) AS INTEGER) AS rank
FROM h
"""

WEEKDAY_HOUR_UNITS_SQL = f"""
WITH {_CAL_SQL}
SELECT weekday, order_hour, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
FROM cal WHERE weekday IS NOT NULL AND order_hour IS NOT NULL GROUP BY 1, 2
"""

UNITS_BY_CATEGORY_SQL = """
WITH c AS (SELECT pizza_category, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
           FROM pizza_order_lines WHERE pizza_category IS NOT NULL GROUP BY 1)
SELECT pizza_category, units,
       CAST(row_number() OVER (ORDER BY units DESC, pizza_category) AS INTEGER) AS rank
FROM c
"""


def sellers_sql(key: str, best: bool, table: str = "pizza_order_lines", k: int = 3) -> str:
    direction = "DESC" if best else "ASC"
    return f"""
WITH g AS (SELECT {key}, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
           FROM {table} WHERE {key} IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY units {direction}, {key}) AS INTEGER) AS rank,
             {key}, units FROM g)
SELECT rank, {key}, units FROM r WHERE rank <= {k}
"""


BEST_SELLERS_BY_NAME_SQL = sellers_sql("pizza_name", True)
WORST_SELLERS_BY_NAME_SQL = sellers_sql("pizza_name", False)
BEST_SELLERS_BY_ID_SQL = sellers_sql("pizza_id", True)
WORST_SELLERS_BY_ID_SQL = sellers_sql("pizza_id", False)

OVERALL_ORDER_VALUE_SQL = """
SELECT revenue, max_order_id, distinct_orders,
       CAST(revenue AS DOUBLE) / nullif(max_order_id, 0) AS aov_max_id,
       CAST(revenue AS DOUBLE) / nullif(distinct_orders, 0) AS aov_distinct
FROM (SELECT coalesce(sum(total_price), 0) AS revenue, max(order_id) AS max_order_id,
             count(DISTINCT order_id) AS distinct_orders FROM pizza_order_lines)
"""


def _period_sql(select_keys: str, group_keys: str) -> str:
    return f"""
SELECT {select_keys}, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       coalesce(sum(total_price), 0) AS revenue,
       CAST(coalesce(sum(total_price), 0) AS DOUBLE) / nullif(count(DISTINCT order_id), 0)
         AS avg_order_value
FROM pizza_order_lines WHERE order_date IS NOT NULL GROUP BY {group_keys}
"""


MONTHLY_SALES_SQL = _period_sql("strftime(order_date, '%B') AS month", "1")
MONTHLY_SALES_BY_YEAR_SQL = _period_sql(
    "CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month_number, "
    "strftime(order_date, '%B') AS month", "1, 2, 3")
ORDER_VALUE_BY_YEAR_SQL = _period_sql("CAST(year(order_date) AS INTEGER) AS year", "1")

ORDER_LINES_SCHEMA_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"count({c}) AS non_null, count(*) AS total_rows FROM pizza_order_lines"
    for i, (c, t) in enumerate(zip(ORDER_LINE_COLUMNS, [
        "bigint", "bigint", "string", "int", "date", "string", "decimal(12,2)",
        "decimal(12,2)", "string", "string", "string", "string"])))

ORDER_LINES_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls "
    f"FROM pizza_order_lines" for c in ORDER_LINE_COLUMNS)

ORDER_LINES_DUPLICATE_COUNT_SQL = """
SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT count(*) AS n FROM pizza_order_lines GROUP BY ALL_COLUMNS)
""".replace("ALL_COLUMNS", ", ".join(ORDER_LINE_COLUMNS))

ORDER_LINES_PREVIEW_SQL = f"""
SELECT {', '.join(ORDER_LINE_COLUMNS)} FROM pizza_order_lines ORDER BY order_details_id LIMIT 5
"""


def _describe_sql(table: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, "
        f"min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, "
        f"quantile_cont(v, 0.75) AS p75, max(v) AS max "
        f"FROM (SELECT CAST({c} AS DOUBLE) AS v FROM {table})"
        for c in columns)


ORDER_LINES_DESCRIBE_SQL = _describe_sql("pizza_order_lines", ORDER_LINE_NUMERIC)

DISCOUNTED_ORDER_LINES_SQL = """
SELECT order_details_id, order_id, pizza_id, quantity, unit_price, total_price,
       CAST(unit_price * quantity AS DECIMAL(22,2)) - total_price AS discount
FROM pizza_order_lines
WHERE unit_price IS NOT NULL AND quantity IS NOT NULL AND total_price IS NOT NULL
  AND total_price <> CAST(unit_price * quantity AS DECIMAL(22,2))
"""

BEST_SELLERS_ANY_SPELLING_SQL = """
WITH spellings AS (
  SELECT pizza_name, lower(strip_accents(rtrim(pizza_name, ' '))) AS alike, count(*) AS n, coalesce(sum(quantity), 0) AS units
  FROM pizza_order_lines WHERE pizza_name IS NOT NULL GROUP BY 1, 2),
names AS (
  SELECT first(pizza_name ORDER BY n DESC, pizza_name) AS pizza_name, CAST(sum(units) AS BIGINT) AS units,
         count(*) AS n_spellings FROM spellings GROUP BY alike)
SELECT CAST(row_number() OVER (ORDER BY units DESC, pizza_name) AS INTEGER) AS rank, pizza_name, units, n_spellings
FROM names QUALIFY rank <= 3
"""

PIZZA_NAME_VARIANTS_SQL = """
WITH c AS (SELECT pizza_id, pizza_name, count(*) AS n_lines FROM pizza_order_lines
           WHERE pizza_id IS NOT NULL AND pizza_name IS NOT NULL GROUP BY 1, 2)
SELECT * FROM c WHERE pizza_id IN (SELECT pizza_id FROM c GROUP BY 1 HAVING count(*) > 1)
"""


def order_dates_describe(lines: DataFrame, feed: DataFrame, visits: DataFrame) -> DataFrame:
    """Summary statistics of every date and time column of the shop's tables."""
    return (describe_instants(lines, "pizza_order_lines", ["order_date"])
            .unionByName(describe_instants(feed, "order_line_feed", ["order_ts", "arrived_at"]))
            .unionByName(describe_instants(visits, "table_visits", ["seated_at", "left_at"])))


def _instants_sql(table: str, column: str) -> str:
    quartiles = ", ".join(f"make_timestamp(CAST(floor(quantile_cont(t, {q}) / 1000000) AS BIGINT) * 1000000) AS p{int(100 * q)}"
                          for q in (0.25, 0.5, 0.75))
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(t) AS count,
       make_timestamp(CAST(sum(t) // count(t) // 1000000 AS BIGINT) * 1000000) AS mean, make_timestamp(min(t)) AS min,
       {quartiles}, make_timestamp(max(t)) AS max
FROM (SELECT epoch_us(CAST({column} AS TIMESTAMP)) AS t FROM {table})"""


ORDER_DATES_DESCRIBE_SQL = " UNION ALL ".join(_instants_sql(*c) for c in [
    ("pizza_order_lines", "order_date"), ("order_line_feed", "order_ts"), ("order_line_feed", "arrived_at"),
    ("table_visits", "seated_at"), ("table_visits", "left_at")])
