"""The property-sale cleaning job: literal cases and checks against SQL."""

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.repair import keep_first_non_null_key
from tablewright.plans import property_cleaning as pc
from tablewright.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.conftest import data_dir

# Made-up sale records for the test (ids, parcels, addresses and dates are invented).
HOUSING_ROWS = [
    (1, "A", "1 ELM ST, ALTON", "April 9, 2013", 100, "L1", "Y", "1 ELM ST, ALTON, TN", 0),
    (2, "A", "", "April 9, 2013", 100, "L1", "N", "", 0),
    (3, "A", "2 ELM ST, ALTON", "June 10, 2014", 150, "L2", "y", "9 OAK AVE, BRIAR", 1),
    (4, "A", "", "", 175, "L3", "N", "", 1),
    (5, "B", "", "February 30, 2015", 200, "L4", "", "", None),
    (6, "B", "", "February 30, 2015", 200, "L4", "Yes", "", None),
    (7, "C", "LOT 7", "May 1, 2016", 300, "L5", "No", "5 FIR RD, APT 2, COLE, TN", 2),
]


def housing(spark):
    shown = ["uniqueid", "parcelid", "propertyaddress", "saledate", "saleprice",
             "legalreference", "soldasvacant", "owneraddress", "halfbath"]
    df = spark.createDataFrame(HOUSING_ROWS, T.StructType([pc.RAW_SCHEMA[c] for c in shown]))
    return df.select(*[F.col(c) if c in shown else F.lit(None).cast(pc.RAW_SCHEMA[c].dataType).alias(c)
                       for c in pc.RAW_COLUMNS])


def test_clean_literal_fixture(spark):
    out = pc.clean_property_sales(housing(spark))
    assert out.columns == pc.CLEAN_COLUMNS
    got = {r.uniqueid: r for r in out.collect()}
    assert sorted(got) == [1, 3, 4, 5, 7]
    d = datetime.date
    expect = {
        1: ("Yes", d(2013, 4, 9), "1 ELM ST", " ALTON", "1 ELM ST", "ALTON", "TN"),
        3: ("Yes", d(2014, 6, 10), "2 ELM ST", " ALTON", "9 OAK AVE", "BRIAR", ""),
        4: ("No", None, "1 ELM ST", " ALTON", None, None, None),
        5: (None, None, None, None, None, None, None),
        7: ("No", d(2016, 5, 1), "LOT 7", "LOT 7", "5 FIR RD", "APT 2", "COLE"),
    }
    for uid, values in expect.items():
        r = got[uid]
        assert (r.soldasvacant, r.newsaledate, r.newpropertyaddress, r.newpropertycity,
                r.newowneraddress, r.newownercity, r.newownerstate) == values
    assert got[1].halfbath == 0


def test_zero_as_null_reproduces_loose_blanking(spark):
    out = pc.blank_text_to_null(housing(spark), zero_as_null=True)
    assert out.where("uniqueid = 1").first().halfbath is None


def test_fill_names_lowest_donor(spark):
    out = {r.uniqueid: r for r in pc.fill_property_addresses(housing(spark)).collect()}
    assert out[4].propertyaddress == "1 ELM ST, ALTON" and out[4].donor_uniqueid == 1
    assert out[1].donor_uniqueid is None
    assert out[5].propertyaddress is None and out[5].donor_uniqueid is None


def test_duplicates_partition_the_input(spark):
    raw = read_table(spark, data_dir("sf0.01"), "property_sales")
    removed = pc.find_duplicate_sales(raw)
    clean = pc.clean_property_sales(raw)
    assert removed.count() + clean.count() == raw.count()
    assert clean.join(removed, "uniqueid", "left_semi").count() == 0
    # removing them leaves no duplicates
    again = pc.find_duplicate_sales(raw.join(removed.select("uniqueid"), "uniqueid", "left_anti"))
    assert again.count() == 0


def test_idempotent_steps(spark):
    raw = read_table(spark, data_dir("odd"), "property_sales")
    once = pc.blank_to_null_property_sales(raw)
    assert once.exceptAll(pc.blank_to_null_property_sales(once)).count() == 0
    kept = pc.enforce_unique_legalreference(raw)
    assert kept.exceptAll(pc.enforce_unique_legalreference(kept)).count() == 0


def test_repartitioning_does_not_change_the_clean_table(spark):
    raw = read_table(spark, data_dir("sf0.01"), "property_sales")
    a = pc.clean_property_sales(raw)
    b = pc.clean_property_sales(raw.repartition(13, "legalreference"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_batch_job_writes_same_rows_on_rerun(spark, scratch_dir):
    src = f"{data_dir('sf0.001')}/property_sales.parquet"
    before = spark.read.parquet(src).count()
    out = f"{scratch_dir}/clean"
    first = pc.run_clean_property_sales(spark, src, out, f"{scratch_dir}/w1").collect()
    second = pc.run_clean_property_sales(spark, src, out, f"{scratch_dir}/w2").collect()
    assert sorted(first) == sorted(second)
    assert spark.read.parquet(src).count() == before


CASES = {
    "blank_to_null_property_sales": (pc.blank_to_null_property_sales, pc.BLANK_TO_NULL_PROPERTY_SALES_SQL),
    "parse_sale_dates": (pc.parse_sale_dates, pc.PARSE_SALE_DATES_SQL),
    "fill_property_addresses": (pc.fill_property_addresses, pc.FILL_PROPERTY_ADDRESSES_SQL),
    "fill_candidates": (pc.property_fill_candidates, pc.FILL_CANDIDATES_SQL),
    "unfilled_addresses": (pc.unfilled_addresses, pc.UNFILLED_ADDRESSES_SQL),
    "conflicting_parcel_addresses": (pc.conflicting_parcel_addresses, pc.CONFLICTING_PARCEL_ADDRESSES_SQL),
    "parcel_address_pairs": (pc.parcel_address_pairs, pc.PARCEL_ADDRESS_PAIRS_SQL),
    "split_property_address": (pc.split_property_address, pc.SPLIT_PROPERTY_ADDRESS_SQL),
    "split_owner_address": (pc.split_owner_address, pc.SPLIT_OWNER_ADDRESS_SQL),
    "soldasvacant_counts": (pc.soldasvacant_counts, pc.SOLDASVACANT_COUNTS_SQL),
    "soldasvacant_recode_preview": (pc.soldasvacant_recode_preview, pc.SOLDASVACANT_RECODE_PREVIEW_SQL),
    "recode_sold_as_vacant": (pc.recode_sold_as_vacant, pc.RECODE_SOLD_AS_VACANT_SQL),
    "find_duplicate_sales": (pc.find_duplicate_sales, pc.FIND_DUPLICATE_SALES_SQL),
    "clean_property_sales": (pc.clean_property_sales, pc.CLEAN_PROPERTY_SALES_SQL),
    "cleaning_audit": (pc.cleaning_audit, pc.CLEANING_AUDIT_SQL),
    "check_property_constraints": (pc.check_property_constraints, pc.CHECK_PROPERTY_CONSTRAINTS_SQL),
    "enforce_unique_legalreference": (pc.enforce_unique_legalreference, pc.ENFORCE_UNIQUE_LEGALREFERENCE_SQL),
    "property_missing_counts": (pc.property_missing_counts, pc.PROPERTY_MISSING_COUNTS_SQL),
    "property_describe_numeric": (pc.property_describe_numeric, pc.PROPERTY_DESCRIBE_NUMERIC_SQL),
    "parcel_sale_history": (pc.parcel_sale_history, pc.PARCEL_SALE_HISTORY_SQL),
}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, table_set):
    fn, sql = CASES[name]
    folder = data_dir(table_set)
    assert_same_rows(fn(read_table(spark, folder, "property_sales")), sql, folder, rel=1e-6)


def test_approx_median_rule(spark):
    raw = read_table(spark, data_dir("sf0.01"), "property_sales")
    got = {r.sale_year: r for r in pc.approx_median_saleprice_by_year(raw).collect()}
    prices = (raw.select(F.year(pc.parse_long_date("saledate")).alias("y"), "saleprice")
              .where("y is not null and saleprice is not null").collect())
    by_year = {}
    for r in prices:
        by_year.setdefault(r.y, []).append(r.saleprice)
    assert set(got) == set(by_year)
    for year, values in by_year.items():
        m = got[year].approx_median_price
        assert got[year].n_sales == len(values) and m in values
        assert sum(v <= m for v in values) >= 0.49 * len(values)
        assert sum(v >= m for v in values) >= 0.49 * len(values)


def test_constraint_violations_on_literal_rows(spark):
    # made-up records: a NULL id, a repeated id, a long parcel id, repeated legal references
    rows = [(1, "P1", "L1"), (1, "P2", "L2"), (None, "P3", "L2"), (4, None, ""),
            (5, "X" * 21, ""), (6, "P6", None), (7, "P7", None)]
    df = spark.createDataFrame(rows, "uniqueid bigint, parcelid string, legalreference string")
    got = {(r.rule, r.column_name): r.violations for r in pc.check_property_constraints(df).collect()}
    assert got == {("not_null", "uniqueid"): 1, ("not_null", "parcelid"): 1,
                   ("max_length", "parcelid"): 1, ("unique", "uniqueid"): 2,
                   ("unique", "legalreference"): 4}
    kept = sorted(r.uniqueid if r.uniqueid is not None else -1
                  for r in keep_first_non_null_key(df, "legalreference", "uniqueid").collect())
    assert kept == [1, 1, 4, 6, 7]


def test_parcel_ids_compare_alike_everywhere(spark):
    raw = read_table(spark, data_dir("sf0.001"), "property_sales").limit(3)
    rows = [(1, "ab", "1 A ST, X", "April 9, 2013", 10), (2, "AB", "2 B ST, X", "May 9, 2013", 30), (3, "c", "3 C ST, X", "May 9, 2013", 5)]
    sales = spark.createDataFrame(rows, "uniqueid bigint, parcelid string, propertyaddress string, saledate string, saleprice int")
    sales = raw.limit(0).unionByName(sales, allowMissingColumns=True)
    audit = {r.check_name: r.violations for r in pc.cleaning_audit(sales).collect()}
    listed = pc.conflicting_parcel_addresses(sales).collect()
    assert audit["conflicting_address_parcels"] == len({r.parcelid.lower() for r in listed}) == 1
    history = {r.uniqueid: (r.sale_no, r.previous_saleprice) for r in pc.parcel_sale_history(sales).collect()}
    assert history == {1: (1, None), 2: (2, 10), 3: (1, None)}
