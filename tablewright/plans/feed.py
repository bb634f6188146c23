"""Batch views over the at-least-once till feed of order lines.

A line (``order_details_id``) may be delivered several times: exact
redeliveries repeat the payload, amendments change it.  A line's deliveries
are ordered by ``arrived_at`` and then ``feed_seq``; its current version is
the last one.  Choosing the current version is a ``max`` over a struct
that starts with the ordering columns, reduced map-side, so a line with
very many deliveries costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.repair import rank_in_groups
from tablewright.plans.sales_analysis import ORDER_LINE_COLUMNS

PAYLOAD = ["order_id", "pizza_id", "quantity", "order_ts", "total_price"]

CURRENT_COLUMNS = ["order_details_id", "order_id", "pizza_id", "quantity", "order_ts",
                   "total_price", "arrived_at", "feed_seq", "deliveries"]

MENU_COLUMNS = ["unit_price", "pizza_size", "pizza_category", "pizza_ingredients", "pizza_name"]


def current_lines(feed: DataFrame) -> DataFrame:
    """One row per line: its current version and the number of deliveries."""
    latest = F.max(F.struct("arrived_at", "feed_seq", *PAYLOAD)).alias("_v")
    agg = feed.groupBy("order_details_id").agg(latest, F.count(F.lit(1)).alias("deliveries"))
    return agg.select("order_details_id", *[F.col(f"_v.{c}").alias(c) for c in PAYLOAD],
                      F.col("_v.arrived_at").alias("arrived_at"),
                      F.col("_v.feed_seq").alias("feed_seq"), "deliveries")


def number_deliveries(feed: DataFrame) -> DataFrame:
    """Each delivery with its number within its line (``delivery_no``, from 1),
    in ``arrived_at``, ``feed_seq`` order.

    Lines are numbered in cells of one millisecond of arrival time within an
    hour, so a line with very many deliveries is still spread over many tasks.
    """
    arrived = F.unix_micros("arrived_at")
    return rank_in_groups(
        feed, "order_details_id", name="delivery_no", order_by=["arrived_at", "feed_seq"],
        cells=[F.floor(arrived / F.lit(3_600_000_000)), F.floor(arrived / F.lit(1000))])


def delivery_audit(feed: DataFrame) -> DataFrame:
    """deliveries, distinct lines, exact redeliveries and amendments.

    Each delivery after a line's first is compared with the one before it,
    found by an equi-join on (line, delivery number), whose keys are unique;
    payload columns compare with NULLs equal.
    """
    payload = F.struct(*PAYLOAD).alias("_p")
    numbered = number_deliveries(feed.select("order_details_id", "arrived_at", "feed_seq", payload))
    previous = numbered.select("order_details_id", (F.col("delivery_no") + 1).alias("delivery_no"),
                               F.col("_p").alias("_prev"))
    df = numbered.join(previous, ["order_details_id", "delivery_no"], "left")
    later = F.col("delivery_no") > 1
    same = F.col("_p").eqNullSafe(F.col("_prev"))
    return df.agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(~later).alias("distinct_lines"),
        F.count_if(later & same).alias("redeliveries"),
        F.count_if(later & ~same).alias("amendments"))


def delay_seconds(arrived_at: Column, order_ts: Column) -> Column:
    """Whole seconds from order to arrival, rounded down."""
    micros = F.unix_micros(arrived_at) - F.unix_micros(order_ts)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def late_deliveries(feed: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Deliveries that arrived more than ``max_delay_seconds`` after the order."""
    micros = F.unix_micros(F.col("arrived_at")) - F.unix_micros(F.col("order_ts"))
    return (feed.where(micros > F.lit(max_delay_seconds * 1_000_000))
            .select("feed_seq", "order_details_id", "order_ts", "arrived_at",
                    delay_seconds(F.col("arrived_at"), F.col("order_ts")).alias("delay_seconds")))


# Delay bands for late deliveries, as (label, lower bound in seconds); a
# delivery falls in the last band whose lower bound its delay exceeds.
DELAY_BANDS = [("1h-6h", 3600), ("6h-24h", 21600), ("1d-3d", 86400), ("3d+", 259200)]


def late_lines_by_hour(feed: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Late deliveries per UTC order hour and delay band."""
    micros = F.unix_micros("arrived_at") - F.unix_micros("order_ts")
    late = feed.where(micros > F.lit(max_delay_seconds * 1_000_000))
    band = None
    for label, lower in reversed(DELAY_BANDS):
        hit = micros > F.lit(lower * 1_000_000)
        band = F.when(hit, F.lit(label)) if band is None else band.when(hit, F.lit(label))
    return (late.select(F.hour("order_ts").alias("order_hour"),
                        band.otherwise(F.lit(DELAY_BANDS[0][0])).alias("delay_band"))
            .groupBy("order_hour", "delay_band").agg(F.count(F.lit(1)).alias("late_deliveries")))


def feed_as_order_lines(current: DataFrame, menu: DataFrame) -> DataFrame:
    """Current feed lines in the 12-column order-line shape, with product
    details from the menu (NULL when the product is not on it)."""
    menu = menu.select("pizza_id", *MENU_COLUMNS)
    lines = current.select(
        "order_details_id", "order_id", "pizza_id", "quantity",
        F.to_date("order_ts").alias("order_date"),
        F.date_format("order_ts", "HH:mm:ss").alias("order_time"), "total_price")
    return lines.join(menu, "pizza_id", "left").select(*ORDER_LINE_COLUMNS)


def merge_feed_into_order_lines(workbook_lines: DataFrame, feed: DataFrame,
                                menu: DataFrame) -> DataFrame:
    """Workbook lines (repeated copies kept once) upserted with current feed lines.

    A feed line replaces a held line with the same ``order_details_id``.  The
    held lines may be the result of an earlier merge; they then keep their
    ``source``, and merging the same feed again changes nothing.
    """
    if "source" not in workbook_lines.columns:
        workbook_lines = workbook_lines.withColumn("source", F.lit("workbook"))
    held = workbook_lines.select(*ORDER_LINE_COLUMNS, "source").distinct()
    fed = feed_as_order_lines(current_lines(feed), menu)
    kept = held.join(feed.select("order_details_id").distinct(), "order_details_id", "left_anti")
    return (kept.select(*ORDER_LINE_COLUMNS, "source")
            .unionByName(fed.withColumn("source", F.lit("feed"))))


# ------------------------------------------------ SQL statements of the results

_CURRENT_SQL = """
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_details_id
                                 ORDER BY arrived_at DESC, feed_seq DESC) AS rn,
              count(*) OVER (PARTITION BY order_details_id) AS deliveries
    FROM order_line_feed)
  WHERE rn = 1)"""

INGEST_ORDER_FEED_STREAM_SQL = f"""
WITH {_CURRENT_SQL}
SELECT order_details_id, order_id, pizza_id, quantity, order_ts, total_price, arrived_at,
       feed_seq, deliveries FROM current
"""

STREAM_UNITS_BY_HOUR_SQL = f"""
WITH {_CURRENT_SQL}
SELECT CAST(order_ts AT TIME ZONE 'UTC' AS DATE) AS order_date,
       CAST(hour(order_ts AT TIME ZONE 'UTC') AS INTEGER) AS order_hour,
       count(*) AS n_lines, CAST(sum(quantity) AS BIGINT) AS units
FROM current GROUP BY 1, 2
"""

STREAM_MONTHLY_SALES_SQL = f"""
WITH {_CURRENT_SQL}
SELECT strftime(order_ts AT TIME ZONE 'UTC', '%B') AS month, count(DISTINCT order_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units, sum(total_price) AS revenue,
       CAST(sum(total_price) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value
FROM current GROUP BY 1
"""

STREAM_TOP_SELLERS_SQL = f"""
WITH {_CURRENT_SQL},
g AS (SELECT pizza_id, CAST(sum(quantity) AS BIGINT) AS units FROM current
      WHERE pizza_id IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY units DESC, pizza_id) AS INTEGER) AS rank,
             pizza_id, units FROM g)
SELECT rank, pizza_id, units FROM r WHERE rank <= 3
"""

LATE_FEED_LINES_SQL = """
SELECT feed_seq, order_details_id, order_ts, arrived_at,
       CAST(floor((epoch_us(arrived_at) - epoch_us(order_ts)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM order_line_feed
WHERE epoch_us(arrived_at) - epoch_us(order_ts) > CAST(3600 AS BIGINT) * 1000000
"""

FEED_DELIVERY_AUDIT_SQL = """
WITH d AS (
  SELECT order_details_id,
         lag(struct_pack(order_id, pizza_id, quantity, order_ts, total_price)) OVER w AS prev,
         struct_pack(order_id, pizza_id, quantity, order_ts, total_price) AS cur,
         row_number() OVER w AS rn
  FROM order_line_feed
  WINDOW w AS (PARTITION BY order_details_id ORDER BY arrived_at, feed_seq))
SELECT count(*) AS deliveries, count(DISTINCT order_details_id) AS distinct_lines,
       count(*) FILTER (WHERE rn > 1 AND cur IS NOT DISTINCT FROM prev) AS redeliveries,
       count(*) FILTER (WHERE rn > 1 AND cur IS DISTINCT FROM prev) AS amendments
FROM d
"""

MERGE_FEED_INTO_ORDER_LINES_SQL = f"""
WITH {_CURRENT_SQL},
fed AS (
  SELECT c.order_details_id, c.order_id, c.pizza_id, c.quantity,
         CAST(c.order_ts AT TIME ZONE 'UTC' AS DATE) AS order_date,
         strftime(c.order_ts AT TIME ZONE 'UTC', '%H:%M:%S') AS order_time,
         m.unit_price, c.total_price, m.pizza_size, m.pizza_category, m.pizza_ingredients,
         m.pizza_name, 'feed' AS source
  FROM current c LEFT JOIN pizza_menu m ON c.pizza_id = m.pizza_id),
wb AS (SELECT DISTINCT * FROM pizza_order_lines)
SELECT *, 'workbook' AS source FROM wb
WHERE order_details_id NOT IN (SELECT order_details_id FROM fed)
UNION ALL SELECT * FROM fed
"""

LATE_LINES_BY_HOUR_SQL = """
WITH late AS (
  SELECT order_ts, epoch_us(arrived_at) - epoch_us(order_ts) AS delay_us FROM order_line_feed
  WHERE epoch_us(arrived_at) - epoch_us(order_ts) > 3600000000)
SELECT CAST(hour(order_ts AT TIME ZONE 'UTC') AS INTEGER) AS order_hour,
       CASE WHEN delay_us > 259200000000 THEN '3d+' WHEN delay_us > 86400000000 THEN '1d-3d'
            WHEN delay_us > 21600000000 THEN '6h-24h' ELSE '1h-6h' END AS delay_band,
       count(*) AS late_deliveries
FROM late GROUP BY 1, 2
"""
