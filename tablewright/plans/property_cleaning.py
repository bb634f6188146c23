"""The property-sale cleaning job, step by step and as one job.

The raw table has 19 columns (``RAW_COLUMNS``).  Cleaning turns blank text
into NULL, parses the long sale date, fills missing property addresses from
other sales of the same parcel, splits both addresses into parts, recodes
the vacancy flag and removes duplicate sales, keeping the lowest record id.
The clean table has 21 columns (``CLEAN_COLUMNS``).

Every step is also exposed on its own, as the checks the cleaning relies on.
The ``*_SQL`` constants state the same results in plain SQL over a table
named ``property_sales`` and serve as independent test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions import (
    blank_to_null,
    first_part,
    last_part,
    nth_field,
    parse_long_date,
    recode,
)
from tablewright.operators.aggregates import count_by
from tablewright.operators.profile import describe_numeric, missing_counts
from tablewright.operators.repair import (
    fill_candidates,
    fill_from_peers,
    group_key,
    keep_first,
    keep_first_non_null_key,
    peer_value_pairs,
    rank_in_groups,
)
from tablewright.session import new_run_dir
from tablewright.sources.tables import write_table

RAW_COLUMNS = [
    "uniqueid", "parcelid", "landuse", "propertyaddress", "saledate", "saleprice",
    "legalreference", "soldasvacant", "ownername", "owneraddress", "acreage",
    "taxdistrict", "landvalue", "buildingvalue", "totalvalue", "yearbuilt",
    "bedrooms", "fullbath", "halfbath",
]

RAW_SCHEMA = T.StructType([
    T.StructField("uniqueid", T.LongType()),
    T.StructField("parcelid", T.StringType()),
    T.StructField("landuse", T.StringType()),
    T.StructField("propertyaddress", T.StringType()),
    T.StructField("saledate", T.StringType()),
    T.StructField("saleprice", T.IntegerType()),
    T.StructField("legalreference", T.StringType()),
    T.StructField("soldasvacant", T.StringType()),
    T.StructField("ownername", T.StringType()),
    T.StructField("owneraddress", T.StringType()),
    T.StructField("acreage", T.FloatType()),
    T.StructField("taxdistrict", T.StringType()),
    T.StructField("landvalue", T.IntegerType()),
    T.StructField("buildingvalue", T.IntegerType()),
    T.StructField("totalvalue", T.IntegerType()),
    T.StructField("yearbuilt", T.IntegerType()),
    T.StructField("bedrooms", T.IntegerType()),
    T.StructField("fullbath", T.IntegerType()),
    T.StructField("halfbath", T.IntegerType()),
])

# Columns that identify a record and are never blanked.
KEY_COLUMNS = ("uniqueid", "parcelid")

# Two sales are the same sale when they agree on these columns.
DUPLICATE_KEY = [
    "parcelid", "propertyaddress", "saleprice", "saledate", "legalreference",
    "acreage", "yearbuilt", "bedrooms", "fullbath", "halfbath",
]
DUPLICATE_TEXT = ["parcelid", "propertyaddress", "saledate", "legalreference"]

# Raw columns superseded by parsed ones and dropped from the clean table.
DROPPED_COLUMNS = ["propertyaddress", "saledate", "owneraddress", "taxdistrict"]

CLEAN_COLUMNS = [c for c in RAW_COLUMNS if c not in DROPPED_COLUMNS] + [
    "newsaledate", "newpropertyaddress", "newpropertycity",
    "newowneraddress", "newownercity", "newownerstate",
]

# The vacancy flag's short forms and their standard spelling.
VACANCY_RECODE = {"Y": "Yes", "y": "Yes", "N": "No", "n": "No"}

NUMERIC_COLUMNS = [
    "uniqueid", "saleprice", "acreage", "landvalue", "buildingvalue",
    "totalvalue", "yearbuilt", "bedrooms", "fullbath", "halfbath",
]


# ---------------------------------------------------------------- steps

def blank_text_to_null(df: DataFrame, exclude=KEY_COLUMNS,
                       zero_as_null: bool = False) -> DataFrame:
    """'' becomes NULL in every text column not in ``exclude``.

    Number columns are left alone unless ``zero_as_null``, which also turns
    zeros into NULL, as a loose text comparison of ``0 = ''`` would.
    """
    out = {}
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        if isinstance(f.dataType, T.StringType):
            out[f.name] = blank_to_null(f.name)
        elif zero_as_null and isinstance(f.dataType, T.NumericType):
            out[f.name] = F.nullif(F.col(f.name), F.lit(0).cast(f.dataType))
    return df.withColumns(out) if out else df


def with_sale_date(df: DataFrame) -> DataFrame:
    return df.withColumn("newsaledate", parse_long_date("saledate"))


def with_owner_parts(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "newowneraddress": nth_field("owneraddress", ",", 1),
        "newownercity": nth_field("owneraddress", ",", 2),
        "newownerstate": nth_field("owneraddress", ",", 3),
    })


def with_property_parts(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "newpropertyaddress": first_part("propertyaddress"),
        "newpropertycity": last_part("propertyaddress"),
    })


def recode_vacancy(df: DataFrame) -> DataFrame:
    return df.withColumn("soldasvacant", recode("soldasvacant", VACANCY_RECODE))


def fill_addresses(df: DataFrame, ignore_case: bool, donor_name: str | None = None) -> DataFrame:
    return fill_from_peers(df, "parcelid", "uniqueid", "propertyaddress",
                           ignore_case=ignore_case, donor_name=donor_name)


def duplicate_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_dup_key", group_key(DUPLICATE_KEY, DUPLICATE_TEXT))


def prepared_sales(raw: DataFrame) -> DataFrame:
    """All cleaning steps before duplicate removal, on every raw row."""
    df = blank_text_to_null(raw.select(*RAW_COLUMNS))
    df = recode_vacancy(with_owner_parts(with_sale_date(df)))
    return with_property_parts(fill_addresses(df, ignore_case=True))


def clean_property_sales(raw: DataFrame) -> DataFrame:
    """The 21-column clean table: one row per distinct sale."""
    df = prepared_sales(raw)
    kept = keep_first(df, group_key(DUPLICATE_KEY, DUPLICATE_TEXT), "uniqueid")
    return kept.select(*CLEAN_COLUMNS)


def run_clean_property_sales(spark: SparkSession, input_path: str, output_path: str,
                             work_dir: str | None = None) -> DataFrame:
    """Batch job: read the raw table, clean a copy of it, write the clean table.

    The raw table is never written.  It is first copied into ``work_dir``
    (by default a fresh folder under the session's checkpoint root), so the
    job reads a stable snapshot even if the source is replaced while it
    runs, and cleaning starts from that copy.  The clean table replaces
    whatever is at ``output_path``; rerunning after a stop writes the same
    rows again.
    """
    work_dir = work_dir or new_run_dir(spark, "clean-property-sales")
    copy_path = f"{work_dir}/raw_copy"
    spark.read.parquet(input_path).write.mode("overwrite").parquet(copy_path)
    clean = clean_property_sales(spark.read.parquet(copy_path))
    clean.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


# ---------------------------------------------------------- single steps

def blank_to_null_property_sales(raw: DataFrame) -> DataFrame:
    return blank_text_to_null(raw.select(*RAW_COLUMNS))


def parse_sale_dates(raw: DataFrame) -> DataFrame:
    return raw.select("uniqueid", "saledate", parse_long_date("saledate").alias("newsaledate"))


def _address_blank_to_null(raw: DataFrame) -> DataFrame:
    return raw.withColumn("propertyaddress", blank_to_null("propertyaddress"))


def fill_property_addresses(raw: DataFrame) -> DataFrame:
    """uniqueid, parcelid, filled propertyaddress and the donor's uniqueid."""
    df = _address_blank_to_null(raw.select("uniqueid", "parcelid", "propertyaddress"))
    filled = fill_addresses(df, ignore_case=False, donor_name="donor_uniqueid")
    return filled.select("uniqueid", "parcelid", "propertyaddress", "donor_uniqueid")


def property_fill_candidates(raw: DataFrame) -> DataFrame:
    df = _address_blank_to_null(raw.select("uniqueid", "parcelid", "propertyaddress"))
    return fill_candidates(df, "parcelid", "uniqueid", "propertyaddress")


def _filled_exact(raw: DataFrame) -> DataFrame:
    df = blank_text_to_null(raw.select(*RAW_COLUMNS))
    return fill_addresses(df, ignore_case=False)


def unfilled_addresses(raw: DataFrame) -> DataFrame:
    return (_filled_exact(raw).where(F.col("propertyaddress").isNull())
            .select("uniqueid", "parcelid"))


def conflicting_parcel_addresses(df: DataFrame) -> DataFrame:
    """Each address of the parcels whose sales state more than one.

    Ids and addresses compare case-insensitively; blank addresses are left
    out.  Both are spelt as in the lowest record id that has them.  ``n_sales``
    counts the parcel's sales with that address.
    """
    first = F.min(F.struct("uniqueid", "parcelid", "propertyaddress")).alias("first")
    addresses = (df.where(F.col("propertyaddress") != "").groupBy(
        F.lower("parcelid").alias("parcel"), F.lower("propertyaddress").alias("address"))
        .agg(first, F.count(F.lit(1)).alias("n_sales")))
    parcels = (addresses.groupBy(F.col("parcel").alias("of_parcel"))
               .agg(F.min("first").alias("spelling"), F.count(F.lit(1)).alias("n_addresses"))
               .where("n_addresses > 1"))
    return addresses.join(parcels, F.col("parcel").eqNullSafe(F.col("of_parcel"))).select(
        F.col("spelling.parcelid").alias("parcelid"), F.col("first.propertyaddress").alias("propertyaddress"), "n_sales")


def parcel_address_pairs(raw: DataFrame) -> DataFrame:
    df = _filled_exact(raw).select("uniqueid", "parcelid", "propertyaddress")
    return peer_value_pairs(df, "parcelid", "propertyaddress").select(
        "parcelid", "a_propertyaddress", "b_propertyaddress")


def split_property_address(raw: DataFrame) -> DataFrame:
    return raw.select("uniqueid", "propertyaddress",
                      first_part("propertyaddress").alias("newpropertyaddress"),
                      last_part("propertyaddress").alias("newpropertycity"))


def split_owner_address(raw: DataFrame) -> DataFrame:
    return with_owner_parts(raw.select("uniqueid", "owneraddress"))


def soldasvacant_counts(raw: DataFrame) -> DataFrame:
    df = raw.select(blank_to_null("soldasvacant").alias("soldasvacant"))
    return count_by(df, "soldasvacant", name="n_sales").orderBy("n_sales", "soldasvacant")


def soldasvacant_recode_preview(raw: DataFrame) -> DataFrame:
    df = raw.select(recode(blank_to_null("soldasvacant"), VACANCY_RECODE).alias("standardized"))
    return count_by(df, "standardized", name="n_sales").orderBy("n_sales", "standardized")


def recode_sold_as_vacant(raw: DataFrame) -> DataFrame:
    return raw.select("uniqueid", F.col("soldasvacant").alias("soldasvacant_raw"),
                      recode(blank_to_null("soldasvacant"), VACANCY_RECODE).alias("soldasvacant"))


def find_duplicate_sales(raw: DataFrame) -> DataFrame:
    """The records duplicate removal drops, with the record each one repeats.

    Only groups holding two or more rows are numbered, and the numbering is
    the cell-wise ``rank_in_groups``, so one sale copied many times is still
    spread over many tasks.  The keys are written once and read by each step.
    """
    df = blank_text_to_null(raw.select(*RAW_COLUMNS))
    df = duplicate_key(fill_addresses(df, ignore_case=True)).select("uniqueid", "parcelid", "_dup_key")
    df = write_table(df, new_run_dir(raw.sparkSession, "duplicate-keys"))
    groups = (df.groupBy("_dup_key")
              .agg(F.min("uniqueid").alias("kept_uniqueid"), F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).drop("_n"))
    members = df.join(groups, "_dup_key", "inner")
    ranked = rank_in_groups(members, "_dup_key", "uniqueid", name="dup_rank")
    return ranked.where(F.col("dup_rank") > 1).select("uniqueid", "parcelid", "kept_uniqueid", "dup_rank")


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """The four checks the cleaning relies on, as (check_name, violations).

    The filled sales are written once, and each check reads its columns.
    """
    df = blank_text_to_null(raw.select(*RAW_COLUMNS))
    df = recode_vacancy(fill_addresses(df, ignore_case=True)).select(
        "uniqueid", "soldasvacant", *DUPLICATE_KEY)
    df = write_table(df, new_run_dir(raw.sparkSession, "filled-sales"))
    unfilled = df.agg(F.count_if(F.col("propertyaddress").isNull()).alias("v")) \
        .select(F.lit("unfilled_address").alias("check_name"), "v")
    conflicting = (df.where(F.col("propertyaddress").isNotNull())
                   .select(F.lower("parcelid").alias("_parcel"), F.lower("propertyaddress").alias("_addr")).distinct()
                   .groupBy("_parcel").count().where(F.col("count") > 1)
                   .agg(F.count(F.lit(1)).alias("v"))
                   .select(F.lit("conflicting_address_parcels").alias("check_name"), "v"))
    unrecoded = df.agg(F.count_if(~F.coalesce(F.col("soldasvacant").isin("Yes", "No"),
                                              F.lit(False))).alias("v")) \
        .select(F.lit("unrecoded_soldasvacant").alias("check_name"), "v")
    dups = (duplicate_key(df).groupBy("_dup_key").count()
            .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("v"))
            .select(F.lit("duplicate_rows").alias("check_name"), "v"))
    out = unfilled.unionByName(conflicting).unionByName(unrecoded).unionByName(dups)
    return out.select("check_name", F.col("v").cast("bigint").alias("violations"))


def check_property_constraints(raw: DataFrame) -> DataFrame:
    """Violations of the declared constraints, as (rule, column_name, violations)."""
    basic = raw.agg(
        F.count_if(F.col("uniqueid").isNull()).alias("nn_id"),
        F.count_if(F.col("parcelid").isNull()).alias("nn_parcel"),
        F.count_if(F.char_length("parcelid") > 20).alias("len_parcel"))
    basic_rows = basic.select(F.explode(F.array(
        F.struct(F.lit("not_null").alias("rule"), F.lit("uniqueid").alias("column_name"),
                 F.col("nn_id").alias("violations")),
        F.struct(F.lit("not_null").alias("rule"), F.lit("parcelid").alias("column_name"),
                 F.col("nn_parcel").alias("violations")),
        F.struct(F.lit("max_length").alias("rule"), F.lit("parcelid").alias("column_name"),
                 F.col("len_parcel").alias("violations")),
    )).alias("r")).select("r.*")

    def repeated(column: str) -> DataFrame:
        return (raw.where(F.col(column).isNotNull()).groupBy(column).count()
                .where(F.col("count") > 1)
                .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("violations"))
                .select(F.lit("unique").alias("rule"), F.lit(column).alias("column_name"),
                        "violations"))

    out = basic_rows.unionByName(repeated("uniqueid")).unionByName(repeated("legalreference"))
    return out.select("rule", "column_name", F.col("violations").cast("bigint"))


def enforce_unique_legalreference(raw: DataFrame) -> DataFrame:
    return keep_first_non_null_key(raw.select(*RAW_COLUMNS), "legalreference", "uniqueid")


def property_missing_counts(raw: DataFrame) -> DataFrame:
    return missing_counts(raw.select(*RAW_COLUMNS))


def property_describe_numeric(raw: DataFrame) -> DataFrame:
    return describe_numeric(raw, NUMERIC_COLUMNS)


def approx_median_saleprice_by_year(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median sale price per sale year with a bounded sketch."""
    df = raw.select(F.year(parse_long_date("saledate")).alias("sale_year"), "saleprice") \
        .where(F.col("sale_year").isNotNull() & F.col("saleprice").isNotNull())
    return df.groupBy("sale_year").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.percentile_approx(F.col("saleprice").cast("double"), 0.5, accuracy)
        .alias("approx_median_price"))


def parcel_sale_history(raw: DataFrame) -> DataFrame:
    """Each cleaned sale with a parsed date, numbered within its parcel in date
    order (ties by uniqueid), with the previous sale's price and the change.
    Parcel ids compare case-insensitively.

    Sales are numbered in cells of one sale date and 65,536 record ids, so a
    parcel with a very large share of the sales is still spread over many
    tasks; the previous sale is found by an equi-join on (parcel, sale number).
    """
    sales = clean_property_sales(raw).where(F.col("newsaledate").isNotNull()).select(
        "uniqueid", "parcelid", F.lower("parcelid").alias("_parcel"), "newsaledate", "saleprice")
    numbered = rank_in_groups(sales, "_parcel", name="sale_no",
                              order_by=["newsaledate", "uniqueid"],
                              cells=[F.unix_date("newsaledate"), F.floor(F.col("uniqueid") / F.lit(1 << 16))])
    previous = numbered.select("_parcel", (F.col("sale_no") + 1).alias("sale_no"),
                               F.col("saleprice").alias("previous_saleprice"))
    return (numbered.join(previous, ["_parcel", "sale_no"], "left")
            .select("uniqueid", "parcelid", "newsaledate", "saleprice", "sale_no",
                    "previous_saleprice",
                    (F.col("saleprice") - F.col("previous_saleprice")).alias("price_change")))


# ------------------------------------------------ SQL statements of the results
# Plain SQL statements of the same results over a table ``property_sales``,
# written with window functions rather than the aggregate-and-join plans
# above, for cross-checking with an independent engine.

_BLANKED_SQL = """
blanked AS (
  SELECT uniqueid, parcelid, nullif(landuse, '') AS landuse,
         nullif(propertyaddress, '') AS propertyaddress, nullif(saledate, '') AS saledate,
         saleprice, nullif(legalreference, '') AS legalreference,
         nullif(soldasvacant, '') AS soldasvacant, nullif(ownername, '') AS ownername,
         nullif(owneraddress, '') AS owneraddress, acreage, nullif(taxdistrict, '') AS taxdistrict,
         landvalue, buildingvalue, totalvalue, yearbuilt, bedrooms, fullbath, halfbath
  FROM property_sales)"""

_LONG_DATE_SQL = ("CASE WHEN regexp_full_match(saledate, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') "
                  "THEN CAST(try_strptime(saledate, '%B %d, %Y') AS DATE) END")

_RECODE_SQL = ("CASE WHEN soldasvacant IN ('Y', 'y') THEN 'Yes' "
               "WHEN soldasvacant IN ('N', 'n') THEN 'No' ELSE soldasvacant END")


def _filled_sql(parcel: str) -> str:
    return f"""
filled AS (
  SELECT * REPLACE (coalesce(propertyaddress, first_value(propertyaddress IGNORE NULLS) OVER (
           PARTITION BY {parcel} ORDER BY uniqueid
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS propertyaddress)
  FROM blanked)"""


_DUP_PARTITION_SQL = ("lower(parcelid), lower(propertyaddress), saleprice, lower(saledate), "
                      "lower(legalreference), acreage, yearbuilt, bedrooms, fullbath, halfbath")

# The sales that stay, with the values by which duplicates were found.
KEPT_SALES_SQL = f"""
WITH {_BLANKED_SQL}, {_filled_sql('lower(parcelid)')}
SELECT uniqueid, lower(parcelid) AS parcelid, lower(propertyaddress) AS propertyaddress, saleprice,
       lower(saledate) AS saledate, lower(legalreference) AS legalreference, acreage, yearbuilt, bedrooms, fullbath, halfbath
FROM filled QUALIFY row_number() OVER (PARTITION BY {_DUP_PARTITION_SQL} ORDER BY uniqueid) = 1
"""

BLANK_TO_NULL_PROPERTY_SALES_SQL = f"WITH {_BLANKED_SQL} SELECT * FROM blanked"

PARSE_SALE_DATES_SQL = f"SELECT uniqueid, saledate, {_LONG_DATE_SQL} AS newsaledate FROM property_sales"

FILL_PROPERTY_ADDRESSES_SQL = """
SELECT a.uniqueid, a.parcelid, coalesce(a.addr, d.addr) AS propertyaddress,
       CASE WHEN a.addr IS NULL THEN d.donor END AS donor_uniqueid
FROM (SELECT uniqueid, parcelid, nullif(propertyaddress, '') AS addr FROM property_sales) a
LEFT JOIN (SELECT parcelid, arg_min(nullif(propertyaddress, ''), uniqueid) AS addr,
                  min(uniqueid) AS donor
           FROM property_sales WHERE nullif(propertyaddress, '') IS NOT NULL
           GROUP BY parcelid) d ON a.parcelid = d.parcelid
"""

FILL_CANDIDATES_SQL = """
WITH s AS (SELECT uniqueid, parcelid, nullif(propertyaddress, '') AS addr FROM property_sales)
SELECT a.uniqueid AS a_uniqueid, a.parcelid AS a_parcelid, a.addr AS a_propertyaddress,
       b.uniqueid AS b_uniqueid, b.addr AS b_propertyaddress, b.addr AS proposed
FROM s a JOIN s b ON a.parcelid = b.parcelid AND a.uniqueid <> b.uniqueid
WHERE a.addr IS NULL
"""

UNFILLED_ADDRESSES_SQL = f"""
WITH {_BLANKED_SQL}, {_filled_sql('parcelid')}
SELECT uniqueid, parcelid FROM filled WHERE propertyaddress IS NULL
"""

CONFLICTING_PARCEL_ADDRESSES_SQL = """
WITH addresses AS (
  SELECT lower(parcelid) AS parcel, arg_min(parcelid, uniqueid) AS own_id, min(uniqueid) AS first_id,
         arg_min(propertyaddress, uniqueid) AS propertyaddress, count(*) AS n_sales
  FROM property_sales WHERE propertyaddress <> '' GROUP BY lower(parcelid), lower(propertyaddress))
SELECT arg_min(own_id, first_id) OVER (PARTITION BY parcel) AS parcelid, propertyaddress, n_sales
FROM addresses QUALIFY count(*) OVER (PARTITION BY parcel) > 1
"""

PARCEL_ADDRESS_PAIRS_SQL = f"""
WITH {_BLANKED_SQL}, {_filled_sql('parcelid')}
SELECT DISTINCT a.parcelid, a.propertyaddress AS a_propertyaddress,
       b.propertyaddress AS b_propertyaddress
FROM filled a JOIN filled b ON a.parcelid = b.parcelid AND a.uniqueid <> b.uniqueid
"""

SPLIT_PROPERTY_ADDRESS_SQL = """
SELECT uniqueid, propertyaddress, split_part(propertyaddress, ',', 1) AS newpropertyaddress,
       string_split(propertyaddress, ',')[-1] AS newpropertycity
FROM property_sales
"""

SPLIT_OWNER_ADDRESS_SQL = """
SELECT uniqueid, owneraddress,
       ltrim(split_part(owneraddress, ',', 1), ' ') AS newowneraddress,
       ltrim(split_part(owneraddress, ',', 2), ' ') AS newownercity,
       ltrim(split_part(owneraddress, ',', 3), ' ') AS newownerstate
FROM property_sales
"""

SOLDASVACANT_COUNTS_SQL = """
SELECT nullif(soldasvacant, '') AS soldasvacant, count(*) AS n_sales
FROM property_sales GROUP BY 1
"""

SOLDASVACANT_RECODE_PREVIEW_SQL = f"""
SELECT {_RECODE_SQL} AS standardized, count(*) AS n_sales
FROM (SELECT nullif(soldasvacant, '') AS soldasvacant FROM property_sales) GROUP BY 1
"""

RECODE_SOLD_AS_VACANT_SQL = f"""
SELECT uniqueid, raw AS soldasvacant_raw, {_RECODE_SQL} AS soldasvacant
FROM (SELECT uniqueid, soldasvacant AS raw, nullif(soldasvacant, '') AS soldasvacant
      FROM property_sales)
"""

FIND_DUPLICATE_SALES_SQL = f"""
WITH {_BLANKED_SQL}, {_filled_sql('lower(parcelid)')},
numbered AS (
  SELECT uniqueid, parcelid,
         min(uniqueid) OVER (PARTITION BY {_DUP_PARTITION_SQL}) AS kept_uniqueid,
         row_number() OVER (PARTITION BY {_DUP_PARTITION_SQL} ORDER BY uniqueid) AS dup_rank
  FROM filled)
SELECT uniqueid, parcelid, kept_uniqueid, CAST(dup_rank AS INTEGER) AS dup_rank
FROM numbered WHERE dup_rank > 1
"""

CLEAN_PROPERTY_SALES_SQL = f"""
WITH {_BLANKED_SQL}, {_filled_sql('lower(parcelid)')},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY {_DUP_PARTITION_SQL} ORDER BY uniqueid) AS rn
  FROM filled)
SELECT uniqueid, parcelid, landuse, saleprice, legalreference, {_RECODE_SQL} AS soldasvacant,
       ownername, acreage, landvalue, buildingvalue, totalvalue, yearbuilt, bedrooms,
       fullbath, halfbath, {_LONG_DATE_SQL} AS newsaledate,
       split_part(propertyaddress, ',', 1) AS newpropertyaddress,
       string_split(propertyaddress, ',')[-1] AS newpropertycity,
       ltrim(split_part(owneraddress, ',', 1), ' ') AS newowneraddress,
       ltrim(split_part(owneraddress, ',', 2), ' ') AS newownercity,
       ltrim(split_part(owneraddress, ',', 3), ' ') AS newownerstate
FROM numbered WHERE rn = 1
"""

CLEANING_AUDIT_SQL = f"""
WITH {_BLANKED_SQL}, {_filled_sql('lower(parcelid)')},
recoded AS (SELECT * REPLACE ({_RECODE_SQL} AS soldasvacant) FROM filled),
numbered AS (
  SELECT row_number() OVER (PARTITION BY {_DUP_PARTITION_SQL} ORDER BY uniqueid) AS rn
  FROM recoded)
SELECT 'unfilled_address' AS check_name,
       CAST(count(*) FILTER (WHERE propertyaddress IS NULL) AS BIGINT) AS violations FROM recoded
UNION ALL
SELECT 'conflicting_address_parcels', CAST(count(*) AS BIGINT) FROM (
  SELECT lower(parcelid) FROM recoded WHERE propertyaddress IS NOT NULL
  GROUP BY lower(parcelid) HAVING count(DISTINCT lower(propertyaddress)) >= 2)
UNION ALL
SELECT 'unrecoded_soldasvacant',
       CAST(count(*) FILTER (WHERE soldasvacant IS NULL OR soldasvacant NOT IN ('Yes', 'No')) AS BIGINT)
FROM recoded
UNION ALL
SELECT 'duplicate_rows', CAST(count(*) FILTER (WHERE rn > 1) AS BIGINT) FROM numbered
"""

CHECK_PROPERTY_CONSTRAINTS_SQL = """
SELECT 'not_null' AS rule, 'uniqueid' AS column_name,
       CAST(count(*) FILTER (WHERE uniqueid IS NULL) AS BIGINT) AS violations FROM property_sales
UNION ALL SELECT 'not_null', 'parcelid', CAST(count(*) FILTER (WHERE parcelid IS NULL) AS BIGINT)
FROM property_sales
UNION ALL SELECT 'max_length', 'parcelid', CAST(count(*) FILTER (WHERE length(parcelid) > 20) AS BIGINT)
FROM property_sales
UNION ALL SELECT 'unique', 'uniqueid', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (
  SELECT count(*) AS n FROM property_sales WHERE uniqueid IS NOT NULL
  GROUP BY uniqueid HAVING count(*) > 1)
UNION ALL SELECT 'unique', 'legalreference', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (
  SELECT count(*) AS n FROM property_sales WHERE legalreference IS NOT NULL
  GROUP BY legalreference HAVING count(*) > 1)
"""

ENFORCE_UNIQUE_LEGALREFERENCE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY legalreference ORDER BY uniqueid) AS rn
  FROM property_sales)
WHERE rn = 1 OR legalreference IS NULL
"""

_TEXT_RAW = {"parcelid", "landuse", "propertyaddress", "saledate", "legalreference",
             "soldasvacant", "ownername", "owneraddress", "taxdistrict"}

PROPERTY_MISSING_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c == 'acreage' else ''}) AS BIGINT) AS nulls, "
    f"CAST({'count(*) FILTER (WHERE ' + c + " = '')" if c in _TEXT_RAW else '0'} AS BIGINT) AS blanks, "
    f"CAST(count(*) AS BIGINT) AS total_rows FROM property_sales"
    for i, c in enumerate(RAW_COLUMNS))


def describe_sql(table: str, columns: list[str]) -> str:
    """count, mean, sample std, min, interpolated quartiles and max per column."""
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, "
        f"min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, "
        f"quantile_cont(v, 0.75) AS p75, max(v) AS max "
        f"FROM (SELECT CAST({c} AS DOUBLE) AS v FROM {table})"
        for c in columns)


PROPERTY_DESCRIBE_NUMERIC_SQL = describe_sql("property_sales", NUMERIC_COLUMNS)


PARCEL_SALE_HISTORY_SQL = f"""
WITH clean AS ({CLEAN_PROPERTY_SALES_SQL})
SELECT uniqueid, parcelid, newsaledate, saleprice,
       CAST(row_number() OVER w AS INTEGER) AS sale_no,
       lag(saleprice) OVER w AS previous_saleprice,
       saleprice - lag(saleprice) OVER w AS price_change
FROM clean WHERE newsaledate IS NOT NULL
WINDOW w AS (PARTITION BY lower(parcelid) ORDER BY newsaledate, uniqueid)
"""
