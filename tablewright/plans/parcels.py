"""What the cleaned sales say about parcels and about prices over time."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.plans.property_cleaning import CLEAN_PROPERTY_SALES_SQL

# Details that may be missing from a parcel's last sale and come from an earlier one.
DETAIL_COLUMNS = [
    "landuse", "ownername", "newpropertyaddress", "newpropertycity", "acreage", "landvalue",
    "buildingvalue", "totalvalue", "yearbuilt", "bedrooms", "fullbath", "halfbath",
]


def parcel_register(clean: DataFrame) -> DataFrame:
    """One row per parcel: its last sale and the latest known value of each detail.

    Sales without a date come before all dated ones, and the higher record id
    decides between equal dates.  Parcel ids compare case-insensitively.
    """
    when = F.struct("newsaledate", "uniqueid")
    last = F.max(F.struct("newsaledate", "uniqueid", "parcelid", "saleprice")).alias("last")
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), when)).alias(c) for c in DETAIL_COLUMNS]
    return (clean.groupBy(F.lower("parcelid").alias("parcel"))
            .agg(last, F.count(F.lit(1)).alias("n_sales"), *latest)
            .select(F.col("last.parcelid").alias("parcelid"), F.col("last.uniqueid").alias("last_sale_id"),
                    F.col("last.newsaledate").alias("last_sale_date"),
                    F.col("last.saleprice").alias("last_sale_price"), "n_sales", *DETAIL_COLUMNS))


def resale_pairs(clean: DataFrame) -> DataFrame:
    """Each home's consecutive sales in different quarters: both quarters (as
    their first days) and ``log_change``, the logarithm of the price ratio.

    Only a quarter's first and last sale can border another quarter, so a home
    is reduced to those two per quarter before its sales are put in order.
    """
    sale = F.struct("newsaledate", "uniqueid", "saleprice")
    home = [F.lower(c).alias(c) for c in ["parcelid", "newpropertyaddress", "newpropertycity"]]
    quarters = (clean.where("newpropertyaddress IS NOT NULL AND newsaledate IS NOT NULL AND saleprice > 0")
                .groupBy(*home, F.trunc("newsaledate", "quarter").alias("quarter"))
                .agg(F.min(sale).alias("first"), F.max(sale).alias("last")))
    following = "OVER (PARTITION BY parcelid, newpropertyaddress, newpropertycity ORDER BY quarter)"
    return (quarters.select(
        F.col("quarter").alias("earlier"), F.expr(f"lead(quarter) {following}").alias("later"),
        (F.ln(F.expr(f"lead(first.saleprice) {following}")) - F.ln("last.saleprice")).alias("log_change"))
        .where("later IS NOT NULL"))


def _fit_index(pairs: pd.DataFrame) -> pd.DataFrame:
    """Least-squares index per quarter from sums over each pair of quarters."""
    quarters = sorted(set(pairs["earlier"]) | set(pairs["later"]))
    place = {quarter: i for i, quarter in enumerate(quarters)}
    a, b = pairs["earlier"].map(place).to_numpy(), pairs["later"].map(place).to_numpy()
    n, change = pairs["n"].to_numpy(float), pairs["log_change"].to_numpy(float)
    linked = {0}
    while True:
        reached = linked | {j for i, j in zip(a, b) if i in linked} | {i for i, j in zip(a, b) if j in linked}
        if reached == linked:
            break
        linked = reached
    normal, right = np.zeros((len(quarters), len(quarters))), np.zeros(len(quarters))
    for i, j, sign in [(a, b, -1.0), (b, a, 1.0)]:
        np.add.at(normal, (i, i), n)
        np.add.at(normal, (i, j), -n)
        np.add.at(right, i, sign * change)
    solved = sorted(linked - {0})
    level = np.full(len(quarters), np.nan)
    level[0] = 0.0
    level[solved] = np.linalg.solve(normal[np.ix_(solved, solved)], right[solved])
    resales = np.bincount(b, weights=n, minlength=len(quarters)).astype("int64")
    index = [None if np.isnan(x) else float(100 * np.exp(x)) for x in level]
    return pd.DataFrame({"quarter_start": quarters, "resales": resales,
                         "price_index": pd.Series(index, dtype="object")})


def repeat_sale_price_index(clean: DataFrame) -> DataFrame:
    """Quarterly price index from homes sold more than once; the earliest quarter is 100.

    The fit needs only counts and sums per pair of quarters, so the one task
    that solves it reads a table bounded by the calendar, not by the sales.
    ``price_index`` is NULL for quarters that no chain of resales links to the
    earliest one.
    """
    sums = (resale_pairs(clean).groupBy("earlier", "later")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("log_change").alias("log_change")))
    return sums.groupBy().applyInPandas(
        _fit_index, "quarter_start date, resales bigint, price_index double")


def _latest_sql(column: str) -> str:
    return f"first({column} ORDER BY newsaledate DESC NULLS LAST, uniqueid DESC) FILTER ({column} IS NOT NULL) AS {column}"


PARCEL_REGISTER_SQL = f"""
WITH clean AS ({CLEAN_PROPERTY_SALES_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lower(parcelid)
                               ORDER BY newsaledate DESC NULLS LAST, uniqueid DESC) AS rn FROM clean)
SELECT max(parcelid) FILTER (rn = 1) AS parcelid, max(uniqueid) FILTER (rn = 1) AS last_sale_id,
       max(newsaledate) FILTER (rn = 1) AS last_sale_date, max(saleprice) FILTER (rn = 1) AS last_sale_price,
       count(*) AS n_sales, {", ".join(_latest_sql(c) for c in DETAIL_COLUMNS)}
FROM ranked GROUP BY lower(parcelid)
"""
