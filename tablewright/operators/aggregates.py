"""Grouped counts and sums, and rankings over their (small) results.

Grouping always aggregates map-side first, so a key holding a large share of
the rows is reduced inside each task before anything is shuffled.  Rankings
are taken over aggregated rows only: ``top_k`` keeps ``k`` rows per task
before merging, and ``rank_groups`` is meant for results whose group count
is bounded by the domain (hours, weekdays, months, categories).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import ANY_SPELLING, compared_by


def _names(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by(df: DataFrame, key: str | Column, counted: str | None = None,
             name: str = "n", dropna: bool = False) -> DataFrame:
    """Rows (or non-NULL ``counted`` values) per key value.

    With ``dropna=False`` a NULL key is a group of its own, as in SQL.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    if dropna:
        df = df.where(key_col.isNotNull())
    measure = F.count(F.col(counted)) if counted else F.count(F.lit(1))
    return df.groupBy(key_col).agg(measure.alias(name))


def value_counts(df: DataFrame, column: str, name: str = "n_lines") -> DataFrame:
    """Rows per non-NULL value of ``column``."""
    return count_by(df, column, name=name, dropna=True)


def sum_by(df: DataFrame, keys: str | Sequence[str], measure: str,
           name: str, dropna: bool = True) -> DataFrame:
    """Sum of non-NULL ``measure`` per key; a group of only NULLs sums to 0."""
    keys = _names(keys)
    if dropna:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    return df.groupBy(*keys).agg(
        F.coalesce(F.sum(measure), F.lit(0)).cast("bigint").alias(name))


def totals_by_spelling(df: DataFrame, key: str, measure: str | None = None, name: str = "n",
                       collation: str = ANY_SPELLING) -> DataFrame:
    """Rows, or the sum of ``measure``, per text that ``collation`` tells apart.

    Returns ``key`` in its most frequent spelling (the first of several in binary
    order), the total as ``name`` and ``n_spellings``.  NULL is a group of its own.
    Rows are first added up per exact spelling by hash; only the spellings are
    then sorted and merged, since Spark can't hash collated keys.
    """
    rows = F.count(F.lit(1))
    exact = df.groupBy(F.col(key).alias("spelling")).agg(
        rows.alias("rows"), (F.coalesce(F.sum(measure), F.lit(0)) if measure else rows).alias("total"))
    return exact.groupBy(compared_by("spelling", collation).alias("alike")).agg(
        F.min(F.struct(-F.col("rows"), "spelling")).getField("spelling").alias(key),
        F.sum("total").cast("bigint").alias(name), F.count(F.lit(1)).alias("n_spellings")).drop("alike")


def _order(measure: str, keys: Sequence[str], descending: bool) -> list[Column]:
    first = F.col(measure).desc() if descending else F.col(measure).asc()
    return [first] + [F.col(k).asc() for k in keys]


def rank_groups(agg: DataFrame, measure: str, keys: str | Sequence[str],
                descending: bool = True, name: str = "rank") -> DataFrame:
    """Add a 1-based rank by ``measure``, ties broken by the keys ascending.

    The window has no partition, so use it on aggregated rows whose count is
    bounded by the domain.
    """
    keys = _names(keys)
    w = Window.orderBy(*_order(measure, keys, descending))
    return agg.withColumn(name, F.row_number().over(w).cast("int"))


def top_k(agg: DataFrame, measure: str, keys: str | Sequence[str], k: int,
          descending: bool = True, name: str = "rank") -> DataFrame:
    """The ``k`` groups with the largest (or smallest) measure, ranked.

    ``orderBy(...).limit(k)`` is planned as a per-task top-k followed by one
    merge of at most ``k`` rows per task, so only ``k`` rows are ranked.
    """
    keys = _names(keys)
    best = agg.orderBy(*_order(measure, keys, descending)).limit(k)
    return rank_groups(best, measure, keys, descending, name)


def rank_band_totals(agg: DataFrame, measure: str, keys: str | Sequence[str],
                     bands: Sequence[tuple[str, int, int]],
                     name: str = "units") -> DataFrame:
    """Totals of ``measure`` over slices of the ranking.

    Each band is ``(label, first_rank, last_rank)`` with 1-based inclusive
    ranks.  Every band gives a row; ranks that do not exist add 0.
    """
    keys = _names(keys)
    deepest = max(b[2] for b in bands)
    ranked = top_k(agg, measure, keys, deepest, True, "_rank")
    label = None
    for band, lo, hi in bands:
        hit = F.col("_rank").between(lo, hi)
        label = F.when(hit, F.lit(band)) if label is None else label.when(hit, F.lit(band))
    sums = (ranked.withColumn("band", label).where(F.col("band").isNotNull())
            .groupBy("band").agg(F.sum(measure).alias("_sum")))
    band_df = agg.sparkSession.createDataFrame(
        [(band, i) for i, (band, _, _) in enumerate(bands)], "band string, band_order int")
    return (band_df.join(sums, "band", "left")
            .select("band", F.coalesce(F.col("_sum"), F.lit(0)).cast("bigint").alias(name),
                    "band_order")
            .orderBy("band_order").drop("band_order"))


def period_summary(df: DataFrame, periods: Sequence[str | Column], order_id: str,
                   quantity: str, amount: str) -> DataFrame:
    """Per period: distinct orders, units, revenue and revenue per order.

    The distinct count is planned as a two-level aggregation (period and
    order id first), so no single task sees all of a period's rows.
    Revenue stays decimal; only the ratio is a double.
    """
    revenue = F.coalesce(F.sum(amount), F.lit(0).cast("decimal(22,2)"))
    out = df.groupBy(*periods).agg(
        F.count_distinct(order_id).alias("orders"),
        F.coalesce(F.sum(quantity), F.lit(0)).cast("bigint").alias("units"),
        revenue.cast("decimal(22,2)").alias("revenue"))
    return out.withColumn(
        "avg_order_value",
        F.try_divide(F.col("revenue").cast("double"), F.col("orders").cast("double")))
