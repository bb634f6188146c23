"""Each shop's month in one row: busy times, best and worst pizza, order value, seating."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.plans.feed import current_lines
from tablewright.plans.seating import SEAT_UTILIZATION_BY_HOUR_SQL, seat_utilization_by_hour

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

MONTH = ["shop_id", "month_start"]


def shop_lines(feed: DataFrame, visits: DataFrame) -> DataFrame:
    """The current order lines of each shop's parties; a line counts once per shop."""
    orders = visits.select("shop_id", "order_id").distinct()
    return current_lines(feed).join(orders, "order_id").select(
        "shop_id", F.to_date(F.trunc("order_ts", "month")).alias("month_start"), F.weekday("order_ts").alias("weekday"),
        F.hour("order_ts").alias("order_hour"), "pizza_id", "order_id", "quantity", "total_price")


def _first(*order: Column) -> Column:
    """The last of ``order`` in the row where all of them are smallest, among rows that have it."""
    names = [f"_{i}" for i in range(len(order))]
    return F.min(F.when(order[-1].isNotNull(), F.struct(*[c.alias(n) for c, n in zip(order, names)])))[names[-1]]


def shop_report(feed: DataFrame, visits: DataFrame) -> DataFrame:
    """One row per shop and month with order lines or seated parties.

    Grouping sets count lines and pizzas by weekday, hour, pizza and order in
    one pass; the second grouping only reads those counts.  Ties go to the
    earlier weekday or hour and to the smaller pizza id.
    """
    lines = shop_lines(feed, visits)
    columns = ["weekday", "order_hour", "pizza_id", "order_id"]
    counts = lines.groupingSets([[*MONTH, c] for c in columns], *MONTH, *columns).agg(
        F.grouping_id().alias("kept"), F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.sum("total_price").alias("revenue"))

    def by(column: str) -> Column:
        # The grouping id has a bit for each column that a set leaves out, the last column's lowest.
        return F.col("kept") == F.lit(sum(1 << i for i, c in enumerate(reversed(columns)) if c != column))

    def only(column: str, value: str) -> Column:
        return F.when(by(column), F.col(value))

    hours = F.slice(F.sort_array(F.collect_list(only("order_hour", "units")), False), 1, 2)
    found = counts.groupBy(*MONTH).agg(
        _first(-F.col("lines"), only("weekday", "weekday")).alias("weekday"),
        _first(-F.col("lines"), only("order_hour", "order_hour")).alias("busiest_hour"),
        F.aggregate(hours, F.lit(0).cast("bigint"), lambda total, units: total + units).alias("peak_units"),
        _first(-F.col("units"), only("pizza_id", "pizza_id")).alias("best_pizza_id"),
        _first(F.col("units"), only("pizza_id", "pizza_id")).alias("worst_pizza_id"),
        F.count_if(by("order_id")).alias("orders"),
        F.sum(only("order_id", "revenue")).cast("double").alias("revenue"))
    seats = (seat_utilization_by_hour(visits).groupBy("shop_id", F.to_date(F.trunc("visit_date", "month")).alias("month_start"))
             .agg(F.avg("table_utilization").alias("table_utilization"), F.avg("seat_utilization").alias("seat_utilization")))
    return found.join(seats, MONTH, "full").select(
        *MONTH, F.get(F.array(*map(F.lit, WEEKDAYS)), F.col("weekday")).alias("busiest_weekday"), "busiest_hour",
        "peak_units", "best_pizza_id", "worst_pizza_id", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.try_divide("revenue", "orders").alias("avg_order_value"), "table_utilization", "seat_utilization")


SHOP_REPORT_SQL = f"""
WITH current AS (
  SELECT * FROM order_line_feed
  QUALIFY row_number() OVER (PARTITION BY order_details_id ORDER BY arrived_at DESC, feed_seq DESC) = 1),
lines AS (
  SELECT v.shop_id, CAST(date_trunc('month', order_ts) AS DATE) AS month_start, isodow(order_ts) AS day,
         CAST(hour(order_ts) AS INTEGER) AS h, c.*
  FROM current c JOIN (SELECT DISTINCT shop_id, order_id FROM table_visits) v USING (order_id)),
days AS (SELECT shop_id, month_start, arg_min(name, (-n, day)) AS busiest_weekday FROM (
  SELECT shop_id, month_start, day, dayname(min(order_ts)) AS name, count(*) AS n FROM lines GROUP BY ALL) GROUP BY ALL),
hours AS (SELECT shop_id, month_start, arg_min(h, (-n, h)) AS busiest_hour,
                 CAST(list_sum(list_reverse_sort(list(units))[1:2]) AS BIGINT) AS peak_units FROM (
  SELECT shop_id, month_start, h, count(*) AS n, sum(quantity) AS units FROM lines GROUP BY ALL) GROUP BY ALL),
pizzas AS (SELECT shop_id, month_start, arg_min(pizza_id, (-units, pizza_id)) AS best_pizza_id,
                  arg_min(pizza_id, (units, pizza_id)) AS worst_pizza_id FROM (
  SELECT shop_id, month_start, pizza_id, sum(quantity) AS units FROM lines WHERE pizza_id IS NOT NULL GROUP BY ALL) GROUP BY ALL),
totals AS (SELECT shop_id, month_start, count(DISTINCT order_id) AS orders,
                  CAST(sum(total_price) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value FROM lines GROUP BY ALL),
seats AS (SELECT shop_id, CAST(date_trunc('month', visit_date) AS DATE) AS month_start,
                 avg(table_utilization) AS table_utilization, avg(seat_utilization) AS seat_utilization
          FROM ({SEAT_UTILIZATION_BY_HOUR_SQL}) GROUP BY ALL)
SELECT shop_id, month_start, busiest_weekday, busiest_hour, peak_units, best_pizza_id, worst_pizza_id,
       coalesce(orders, 0) AS orders, avg_order_value, table_utilization, seat_utilization
FROM totals LEFT JOIN days USING (shop_id, month_start) LEFT JOIN hours USING (shop_id, month_start)
LEFT JOIN pizzas USING (shop_id, month_start) FULL JOIN seats USING (shop_id, month_start)
"""
