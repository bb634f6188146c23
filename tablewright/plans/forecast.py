"""Forecast of pizzas per hour, for staffing the next four weeks.

The forecast for an hour is its average over all dates, scaled by how busy the
weekday usually is.  The last four weeks are forecast too, from earlier lines
only, so that forecast and actual units can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import hour_of_clock_text

HORIZON_DAYS = 28


def _hourly_grid(lines: DataFrame) -> DataFrame:
    """Units for every date and hour from the first date to the end of the
    forecast; hours without lines have 0.  ``last`` is the latest date."""
    timed = (lines.select("order_date", hour_of_clock_text("order_time").alias("order_hour"), "quantity")
             .where("order_date IS NOT NULL AND order_hour IS NOT NULL"))
    units = timed.groupBy("order_date", "order_hour").agg(F.sum("quantity").alias("units"))
    calendar = (timed.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
                .select("last", F.explode(F.sequence("first", F.date_add("last", HORIZON_DAYS))).alias("order_date"))
                .select("last", "order_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("order_hour")))
    return (calendar.join(units, ["order_date", "order_hour"], "left")
            .select("order_date", "order_hour", "last", F.dayofweek("order_date").alias("weekday"),
                    F.coalesce("units", F.lit(0)).alias("units")))


def _expected(units: str, days: str) -> Column:
    """Average of the hour times the weekday's share of the overall average."""
    def average(*keys: str) -> Column:
        over = Window.partitionBy(*keys)
        return F.try_divide(F.sum(units).over(over), F.sum(days).over(over))
    weekday_factor = F.coalesce(F.try_divide(average("weekday"), average()), F.lit(1.0))
    return F.greatest(F.coalesce(average("order_hour") * weekday_factor, F.lit(0.0)), F.lit(0.0))


def forecast_hourly_units(lines: DataFrame) -> DataFrame:
    """Actual and forecast units per date and hour, from four weeks before the
    latest date to four weeks after it.  ``units`` is NULL for dates to come.
    """
    grid = _hourly_grid(lines)
    earlier = F.col("order_date") <= F.date_sub("last", HORIZON_DAYS)
    by_weekday_hour = grid.where("order_date <= last").groupBy("weekday", "order_hour").agg(
        F.sum("units").alias("units"), F.count(F.lit(1)).alias("days"),
        F.sum(F.when(earlier, F.col("units"))).alias("earlier_units"), F.count_if(earlier).alias("earlier_days"))
    expected = by_weekday_hour.select(
        "weekday", "order_hour", _expected("earlier_units", "earlier_days").alias("tested"),
        _expected("units", "days").alias("coming"))
    held = F.col("order_date") <= F.col("last")
    return (grid.where(~earlier).join(expected, ["weekday", "order_hour"], "left")
            .select("order_date", "order_hour", F.when(held, F.col("units")).alias("units"),
                    F.coalesce(F.when(held, F.col("tested")).otherwise(F.col("coming")), F.lit(0.0))
                    .alias("forecast_units")))
