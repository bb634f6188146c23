"""Data-quality profiles: schema, missing values, duplicates, statistics.

Each profile is one aggregation pass that produces a single wide row, which
is then turned into one row per column with ``explode`` over an array of
structs.  Nothing is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.quantiles import exact_quantiles

# Parts in which whole rows are compared.  Up to 200, Spark writes a shuffle's rows
# straight to files (spark.shuffle.sort.bypassMergeThreshold); beyond, each task first
# gathers and sorts them in memory.
COMPARED_PARTS = 200


def _rows(wide: DataFrame, structs: list) -> DataFrame:
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column: position, name, Spark SQL type, non-NULL count, row count."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("_total"),
                  *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}")
                    for i, f in enumerate(fields)])
    return _rows(wide, [
        F.struct(F.lit(i + 1).cast("int").alias("position"),
                 F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_nn{i}").alias("non_null"),
                 F.col("_total").alias("total_rows"))
        for i, f in enumerate(fields)])


def _is_missing(field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: rows where the value is NULL."""
    fields = df.schema.fields
    wide = df.agg(*[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}")
                    for i, f in enumerate(fields)])
    return _rows(wide, [F.struct(F.lit(f.name).alias("column_name"),
                                 F.col(f"_n{i}").alias("nulls"))
                        for i, f in enumerate(fields)])


def missing_counts(df: DataFrame) -> DataFrame:
    """Per column: position, NULLs (NaN counted as NULL), exact '' blanks, rows."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(_is_missing(f)).alias(f"_n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(F.col(f"`{f.name}`") == F.lit("")).alias(f"_b{i}"))
    wide = df.agg(*aggs)
    return _rows(wide, [
        F.struct(F.lit(f.name).alias("column_name"),
                 F.lit(i + 1).cast("int").alias("position"),
                 F.col(f"_n{i}").alias("nulls"),
                 (F.col(f"_b{i}") if isinstance(f.dataType, T.StringType)
                  else F.lit(0).cast("bigint")).alias("blanks"),
                 F.col("_total").alias("total_rows"))
        for i, f in enumerate(fields)])


def duplicate_count(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows that repeat an earlier row: rows minus distinct rows.

    Grouping on all compared columns treats NULLs as equal.  Equal rows are
    brought together first, so a task holds the distinct rows of one part of
    the table, not those of its whole input split.  Copies of one row add to a
    count and take no memory.
    """
    cols = [F.col(f"`{c}`") for c in (subset or df.columns)]
    groups = df.repartition(COMPARED_PARTS, *cols).groupBy(*cols).count()
    return groups.agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def describe_numeric(df: DataFrame, columns: Sequence[str], band_limit: int = 1_000_000) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max.

    Quartile q is the value at position q*(count-1) of the sorted values,
    interpolated linearly.  Count, mean, std, min and max come from one
    aggregation; the quartiles come from ``order_statistics``, which narrows
    in on the needed ranks with bounded memory per task rather than keeping
    every distinct value.  The result (one row per column) is small and is
    built on the driver from those aggregates.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(f"`{c}`").cast("double")
        aggs += [F.count(v).alias(f"_c{i}"), F.avg(v).alias(f"_m{i}"),
                 F.stddev_samp(v).alias(f"_s{i}"), F.min(v).alias(f"_lo{i}"),
                 F.max(v).alias(f"_hi{i}")]
    stats = df.agg(*aggs).first()
    counts = {c: stats[f"_c{i}"] for i, c in enumerate(columns)}
    probs = (0.25, 0.5, 0.75)
    quart = exact_quantiles(df, columns, probs, counts, band_limit=band_limit)
    rows = [(c, counts[c], stats[f"_m{i}"], stats[f"_s{i}"], stats[f"_lo{i}"],
             quart[(c, 0.25)], quart[(c, 0.5)], quart[(c, 0.75)], stats[f"_hi{i}"])
            for i, c in enumerate(columns)]
    return df.sparkSession.createDataFrame(rows, DESCRIBE_SCHEMA)


DESCRIBE_SCHEMA = ("column_name string, count bigint, mean double, std double, min double, "
                   "p25 double, p50 double, p75 double, max double")


def describe_instants(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """count, mean, min, exact interpolated quartiles and max of dates and timestamps.

    A date stands for 00:00 UTC.  Mean and quartiles are rounded down to the
    second.  Everything is computed on whole microseconds since 1970, so the
    session's time zone plays no part.
    """
    def micros(column: str) -> Column:
        is_date = isinstance(df.schema[column].dataType, T.DateType)
        return F.unix_date(column).cast("bigint") * 86_400_000_000 if is_date else F.unix_micros(F.col(column).cast("timestamp"))

    instants = df.select(*[micros(c).alias(c) for c in columns])
    stats = instants.agg(*[F.struct(F.count(c).alias("n"), F.sum(F.col(c).cast("decimal(38,0)")).alias("total"),
                                    F.min(c).alias("low"), F.max(c).alias("high")).alias(c) for c in columns]).first()
    quartiles = exact_quantiles(instants, columns, (0.25, 0.5, 0.75), {c: stats[c].n for c in columns})

    def second(value) -> int | None:
        return None if value is None else math.floor(value) // 1_000_000 * 1_000_000

    rows = []
    for c in columns:
        n, total, low, high = stats[c]
        mean = int(total) // n if n else None
        rows.append((table_name, c, n, second(mean), low, *(second(quartiles[c, q]) for q in (0.25, 0.5, 0.75)), high))
    names = ["mean", "min", "p25", "p50", "p75", "max"]
    table = df.sparkSession.createDataFrame(
        rows, "table_name string, column_name string, count bigint, " + ", ".join(f"{c} bigint" for c in names))
    return table.withColumns({c: F.timestamp_micros(c) for c in names})


def approx_quartiles(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate 25th, 50th and 75th percentiles per column.

    ``percentile_approx`` keeps a bounded quantile sketch per task, so memory
    does not grow with the table.  Each result is one of the column's values
    and its rank is within ``1/accuracy`` of the requested one.
    """
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    wide = df.agg(*[F.percentile_approx(F.col(f"`{c}`").cast("double"), probs, accuracy).alias(f"_q{i}")
                    for i, c in enumerate(columns)])
    return _rows(wide, [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_q{i}")[0].alias("p25"),
                 F.col(f"_q{i}")[1].alias("p50"), F.col(f"_q{i}")[2].alias("p75"))
        for i, c in enumerate(columns)])
