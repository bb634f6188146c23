"""How full the shops are: parties seated per hour against tables and seats.

A party takes one table, and one seat per guest, from ``seated_at`` up to,
not including, ``left_at``.  Every visit is cut at the UTC clock hours it
spans, so each hour gets only the time spent in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TABLES_PER_SHOP = 15
SEATS_PER_SHOP = 60

HOUR_MICROS = 3_600_000_000


def seat_utilization_by_hour(visits: DataFrame, tables: int = TABLES_PER_SHOP,
                             seats: int = SEATS_PER_SHOP) -> DataFrame:
    """Parties, most parties at one moment, and shares of table and seat time
    used, per shop and hour.  Visits without a later ``left_at`` are left out.

    Arrivals and departures at one moment are added up before the running
    count, so the window holds one row per moment, not per visit.
    """
    sat = visits.select("shop_id", "guests", F.unix_micros("seated_at").alias("start"),
                        F.unix_micros("left_at").alias("end")).where("end > start")
    hours = F.sequence(F.floor(F.col("start") / F.lit(HOUR_MICROS)),
                       F.floor((F.col("end") - 1) / F.lit(HOUR_MICROS)))
    parts = sat.withColumn("hour", F.explode(hours)).select(
        "shop_id", "guests", "hour",
        F.greatest("start", F.col("hour") * HOUR_MICROS).alias("start"),
        F.least("end", (F.col("hour") + 1) * HOUR_MICROS).alias("end"))
    stay = F.col("end") - F.col("start")
    moves = parts.select("shop_id", "hour", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("party"),
                 stay.alias("table_time"), (stay * F.col("guests")).alias("seat_time")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("party"),
                 F.lit(0).cast("bigint").alias("table_time"), F.lit(0).cast("bigint").alias("seat_time")))))
    moments = moves.groupBy("shop_id", "hour", "at").agg(
        *[F.sum(c).alias(c) for c in ["change", "party", "table_time", "seat_time"]])
    so_far = Window.partitionBy("shop_id", "hour").orderBy("at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (moments.withColumn("sitting", F.sum("change").over(so_far))
            .groupBy("shop_id", "hour")
            .agg(F.sum("party").alias("parties"), F.max("sitting").alias("peak_parties"),
                 (F.sum("table_time") / F.lit(float(tables * HOUR_MICROS))).alias("table_utilization"),
                 (F.sum("seat_time") / F.lit(float(seats * HOUR_MICROS))).alias("seat_utilization"))
            .select("shop_id",
                    F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")).alias("visit_date"),
                    F.pmod("hour", F.lit(24)).cast("int").alias("visit_hour"),
                    "parties", "peak_parties", "table_utilization", "seat_utilization"))


SEAT_UTILIZATION_BY_HOUR_SQL = """
WITH sat AS (
  SELECT visit_id, shop_id, guests, epoch_us(seated_at) AS s, epoch_us(left_at) AS e
  FROM table_visits WHERE left_at > seated_at),
hours AS (
  SELECT *, unnest(generate_series(s // 3600000000, (e - 1) // 3600000000)) AS h FROM sat),
parts AS (
  SELECT visit_id, shop_id, guests, h, greatest(s, h * 3600000000) AS s,
         least(e, (h + 1) * 3600000000) AS e FROM hours),
sitting AS (
  SELECT a.shop_id, a.h, a.visit_id, count(*) AS n
  FROM parts a JOIN parts b ON a.shop_id = b.shop_id AND a.h = b.h AND b.s <= a.s AND a.s < b.e
  GROUP BY ALL),
peak AS (SELECT shop_id, h, max(n) AS peak_parties FROM sitting GROUP BY ALL)
SELECT p.shop_id, CAST(DATE '1970-01-01' + CAST(h // 24 AS INTEGER) AS DATE) AS visit_date,
       CAST(h % 24 AS INTEGER) AS visit_hour, count(*) AS parties, any_value(peak_parties) AS peak_parties,
       CAST(sum(e - s) AS DOUBLE) / (15 * 3600000000.0) AS table_utilization,
       CAST(sum((e - s) * guests) AS DOUBLE) / (60 * 3600000000.0) AS seat_utilization
FROM parts p JOIN peak USING (shop_id, h) GROUP BY p.shop_id, h
"""
