"""Cleaned sales under review: copies that slipped through, and valuations against prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.quantiles import group_medians
from tablewright.plans.property_cleaning import (
    CLEAN_PROPERTY_SALES_SQL,
    DUPLICATE_KEY,
    KEPT_SALES_SQL,
    RAW_COLUMNS,
    blank_text_to_null,
    duplicate_key,
    fill_addresses,
)
from tablewright.session import new_run_dir
from tablewright.sources.tables import write_table


def near_duplicate_sales(raw: DataFrame) -> DataFrame:
    """Sales kept by the cleaning that equal an earlier kept one in all but one compared value.

    Each sale is listed once, with the lowest such ``uniqueid`` and the column
    in which the two differ.  Every sale gives one hash for each value left out;
    kept sales that share it differ in just that value, so the lowest id of a
    group is the match of all others, and no pairs are formed.
    """
    filled = fill_addresses(blank_text_to_null(raw.select(*RAW_COLUMNS)), ignore_case=True)
    kept = duplicate_key(filled).groupBy("_dup_key").agg(F.min("uniqueid").alias("uniqueid"))
    # A sign before each value keeps NULL apart from the empty text.
    values = [F.coalesce(F.concat(F.lit("="), F.col(f"_dup_key.{c}").cast("string")), F.lit("")) for c in DUPLICATE_KEY]

    def others(i: int):
        rest = F.array(*values[:i], *values[i + 1:])
        return F.struct(F.lit(i).alias("left_out"), F.xxhash64(rest).alias("h1"), F.xxhash64(F.lit(1), rest).alias("h2"))

    hashed = write_table(kept.select("uniqueid", F.inline(F.array(*map(others, range(len(values)))))),
                         new_run_dir(raw.sparkSession, "sale-hashes"))
    key = ["left_out", "h1", "h2"]
    groups = hashed.groupBy(*key).agg(F.min("uniqueid").alias("match_uniqueid"), F.count(F.lit(1)).alias("n")).where("n > 1")
    matches = hashed.join(groups, key).where("uniqueid > match_uniqueid")
    names = F.array(*map(F.lit, DUPLICATE_KEY))
    return (matches.groupBy("uniqueid").agg(F.min(F.struct("match_uniqueid", "left_out")).alias("match"))
            .select("uniqueid", "match.match_uniqueid", F.get(names, F.col("match.left_out")).alias("differs_in")))


def assessment_ratios(clean: DataFrame) -> DataFrame:
    """How near the valuations come to prices, per year and land use.

    ``dispersion`` is the mean distance of the ratios from their median, in
    percent of it.  ``price_differential`` is above 1 if dear properties are
    valued lower.
    """
    group = ["sale_year", "landuse"]
    sales = clean.where("landuse IS NOT NULL AND newsaledate IS NOT NULL AND saleprice > 0 AND totalvalue > 0").select(
        F.year("newsaledate").alias("sale_year"), "landuse", "saleprice", "totalvalue",
        (F.col("totalvalue") / F.col("saleprice")).alias("ratio"))
    sales = write_table(sales, new_run_dir(clean.sparkSession, "sale-ratios"))
    medians = group_medians(sales, group, "ratio")
    return (sales.join(medians, group).groupBy(*group, F.col("median").alias("median_ratio"))
            .agg(F.count(F.lit(1)).alias("n_sales"), F.avg(F.abs(F.col("ratio") - F.col("median"))).alias("distance"),
                 (F.avg("ratio") / (F.sum("totalvalue") / F.sum("saleprice"))).alias("price_differential"))
            .select(*group, "n_sales", "median_ratio", (100 * F.col("distance") / F.col("median_ratio")).alias("dispersion"),
                    "price_differential"))


_DIFFERENT = " + ".join(f"(a.{c} IS DISTINCT FROM b.{c})::INT" for c in DUPLICATE_KEY)

NEAR_DUPLICATE_SALES_SQL = f"""
WITH kept AS ({KEPT_SALES_SQL}),
pairs AS (
  SELECT a.uniqueid, b.uniqueid AS match_uniqueid,
         CASE {' '.join(f"WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}'" for c in DUPLICATE_KEY)} END AS differs_in
  FROM kept a JOIN kept b ON b.uniqueid < a.uniqueid AND {_DIFFERENT} = 1)
SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY uniqueid ORDER BY match_uniqueid) = 1
"""

ASSESSMENT_RATIOS_SQL = f"""
WITH sales AS (
  SELECT CAST(year(newsaledate) AS INTEGER) AS sale_year, landuse, saleprice, totalvalue, totalvalue / saleprice AS ratio,
         median(totalvalue / saleprice) OVER (PARTITION BY year(newsaledate), landuse) AS mid
  FROM ({CLEAN_PROPERTY_SALES_SQL})
  WHERE landuse IS NOT NULL AND newsaledate IS NOT NULL AND saleprice > 0 AND totalvalue > 0)
SELECT sale_year, landuse, count(*) AS n_sales, any_value(mid) AS median_ratio,
       100 * avg(abs(ratio - mid)) / any_value(mid) AS dispersion,
       avg(ratio) / (sum(totalvalue) / sum(saleprice)) AS price_differential
FROM sales GROUP BY sale_year, landuse
"""
