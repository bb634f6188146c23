"""The whole order-line analysis as one report table.

The job ingests the landed workbooks, adds the order lines already held,
profiles the combined table, derives the calendar parts and answers the
questions on busy times, peak volume, best and worst sellers, order value
and party size.  The combined table is written once.  One pass over it counts
and sums by everything that the questions group by, and they are then answered
from those small results.

The report is long-format: ``section``, ``item`` (the group or measure
name), ``rank`` (where the section is a ranking), ``value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.aggregates import period_summary, rank_band_totals, rank_groups, top_k
from tablewright.plans import sales_analysis as sa
from tablewright.plans.workbook_load import load_order_workbooks
from tablewright.session import new_run_dir
from tablewright.sources.tables import write_table

REPORT_SCHEMA = "section string, item string, rank int, value double"


def _rows(section: str, df: DataFrame, item: str, value: str, rank: str | None = None) -> DataFrame:
    return df.select(F.lit(section).alias("section"), F.col(item).cast("string").alias("item"),
                     (F.col(rank) if rank else F.lit(None)).cast("int").alias("rank"),
                     F.col(value).cast("double").alias("value"))


def _wide(section: str, df: DataFrame) -> DataFrame:
    """A one-row frame of measures as (measure name, value) report rows."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(section).alias("section"), F.lit(c).alias("item"),
                 F.lit(None).cast("int").alias("rank"), F.col(c).cast("double").alias("value"))
        for c in df.columns])).alias("r")).select("r.*")


def _measures(prefix: str, df: DataFrame, item: str, measures: list[str]) -> DataFrame:
    """Several measures of one aggregate, one section per measure, computed once."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(f"{prefix}_{m}").alias("section"), F.col(item).cast("string").alias("item"),
                 F.lit(None).cast("int").alias("rank"), F.col(m).cast("double").alias("value"))
        for m in measures])).alias("r")).select("r.*")


# Columns by which the lines are counted and summed, all in one pass.
GROUPINGS = [["month"], ["weekday"], ["order_hour"], ["weekday", "order_hour"], ["pizza_name"], ["pizza_id"],
             ["pizza_category"], ["quantity"], ["month", "order_id"]]


def grouped_lines(lines: DataFrame) -> DataFrame:
    """``n_lines``, ``units`` and ``revenue`` for each of ``GROUPINGS``.

    ``grouping`` names the columns by which a row is grouped; the others are
    NULL.
    """
    keys = list(dict.fromkeys(c for columns in GROUPINGS for c in columns))
    # A set's id has a bit for each key that it leaves out, the last key's lowest.
    names = [(sum(1 << i for i, c in enumerate(reversed(keys)) if c not in columns), " ".join(columns)) for columns in GROUPINGS]
    name = F.element_at(F.create_map(*[F.lit(v) for pair in names for v in pair]), F.col("set_id").cast("int"))
    counts = sa.add_calendar_parts(lines).groupingSets(GROUPINGS, *keys).agg(
        F.grouping_id().alias("set_id"), F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("total_price"), F.lit(0)).cast("decimal(22,2)").alias("revenue"))
    return counts.withColumn("grouping", name).drop("set_id")


def _profile(base: DataFrame) -> DataFrame:
    """Rows, and each column's type, filled and missing values, from one pass."""
    wide = base.agg(F.count(F.lit(1)).alias("rows"), *[F.count(F.col(f.name)).alias(f"_{i}") for i, f in enumerate(base.schema)])

    def row(section: str, item: str, rank: int | None, value: Column) -> Column:
        return F.struct(F.lit(section).alias("section"), F.lit(item).alias("item"),
                        F.lit(rank).cast("int").alias("rank"), value.cast("double").alias("value"))

    rows = [row("profile", "rows", None, F.col("rows"))]
    for i, f in enumerate(base.schema):
        rows += [row("schema", f"{f.name} {f.dataType.simpleString()}", i + 1, F.col(f"_{i}")),
                 row("null_counts", f.name, None, F.col("rows") - F.col(f"_{i}"))]
    return wide.select(F.inline(F.array(*rows)))


def report_sections(lines: DataFrame) -> DataFrame:
    """Every answer of the analysis over order lines (12 columns).

    The lines are read once for all counts and sums, once for the profile, once
    for repeated rows, and four times for the quartiles.
    """
    base = lines.select(*sa.ORDER_LINE_COLUMNS)
    grouped = write_table(grouped_lines(base), new_run_dir(lines.sparkSession, "grouped-lines"))

    def by(*columns: str) -> DataFrame:
        found = grouped.where(F.col("grouping") == " ".join(columns))
        return found.where(" AND ".join(f"{c} IS NOT NULL" for c in columns))

    orders = grouped.where("grouping = 'month order_id'")
    hours, friday = by("order_hour"), by("weekday", "order_hour").where("weekday = 'Friday'")
    monthly = by("month", "order_id").unionByName(orders.where("month IS NOT NULL AND order_id IS NULL"))
    parts = [
        _profile(base),
        _wide("profile", sa.order_lines_duplicate_count(base)),
        _measures("describe", sa.order_lines_describe(base), "column_name",
                  ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]),
        _rows("busiest_months", by("month"), "month", "n_lines"),
        _rows("busiest_weekdays", by("weekday"), "weekday", "n_lines"),
        _rows("busiest_hours", hours, "order_hour", "n_lines"),
        _rows("units_by_hour", rank_groups(hours, "units", "order_hour"), "order_hour", "units", "rank"),
        _rows("peak_period_units", rank_band_totals(hours, "units", "order_hour", sa.PEAK_BANDS), "band", "units"),
        _rows("friday_hour_units", rank_groups(friday, "units", "order_hour"), "order_hour", "units", "rank"),
        *[_rows(f"{'best' if best else 'worst'}_sellers_by_{short}", top_k(by(key), "units", key, 3, descending=best), key, "units", "rank")
          for key, short in (("pizza_name", "name"), ("pizza_id", "id")) for best in (True, False)],
        _rows("units_by_category", rank_groups(by("pizza_category"), "units", "pizza_category"), "pizza_category", "units", "rank"),
        _wide("order_value", sa.overall_order_value(orders.withColumnRenamed("revenue", "total_price"))),
        _measures("monthly", period_summary(monthly, ["month"], "order_id", "units", "revenue"), "month",
                  ["orders", "units", "revenue", "avg_order_value"]),
        _rows("quantity_distribution", by("quantity"), "quantity", "n_lines"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_eda_report(spark: SparkSession, files_path: str, lines_path: str, work_dir: str,
                   report_path: str, partitions: int | None = None) -> DataFrame:
    """Batch job: ingest workbooks, combine with held lines, write the report."""
    loaded = load_order_workbooks(spark.read.parquet(files_path), partitions)
    held = spark.read.parquet(lines_path).select(*sa.ORDER_LINE_COLUMNS)
    combined = held.unionByName(loaded.select(*sa.ORDER_LINE_COLUMNS))
    combined_path = f"{work_dir}/order_lines"
    combined.write.mode("overwrite").parquet(combined_path)
    report_sections(spark.read.parquet(combined_path)).write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path)
