"""Texts compared by collation, in groups and in joins.  All rows are made up for the tests."""

import pytest

from tablewright.functions import ANY_SPELLING
from tablewright.operators.aggregates import totals_by_spelling
from tablewright.operators.repair import fill_from_peers
from tablewright.plans import sales_analysis as sa
from tablewright.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.conftest import data_dir

NAMES = [("José", 1), ("José", 2), ("jose", 4), ("JOSE  ", 8), ("Josh", 16), (None, 32), (None, None), ("", 64), (" jose", 128)]


def test_groups(spark):
    rows = spark.createDataFrame(NAMES, "name string, v int")
    assert {tuple(r) for r in totals_by_spelling(rows, "name", "v", "total").collect()} == {
        ("José", 15, 3), ("Josh", 16, 1), (None, 32, 1), ("", 64, 1), (" jose", 128, 1)}
    counted = {r["name"]: r.n for r in totals_by_spelling(rows, "name", collation="UNICODE_CI").collect()}
    assert counted["José"] == 2 and counted["jose"] == 1 and counted[None] == 2
    assert totals_by_spelling(rows.limit(0), "name").count() == 0


@pytest.mark.parametrize("collation, filled", [(ANY_SPELLING, "x"), (None, None)])
def test_joins(spark, collation, filled):
    rows = spark.createDataFrame([(1, "José", "x"), (2, "jose ", None), (3, None, None)], "id int, k string, v string")
    got = {r.id: r.v for r in fill_from_peers(rows, "k", "id", "v", collation=collation).collect()}
    assert got == {1: "x", 2: filled, 3: None}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_sellers_match_sql(spark, table_set):
    folder = data_dir(table_set)
    got = sa.best_sellers_any_spelling(read_table(spark, folder, "pizza_order_lines"))
    assert_same_rows(got, sa.BEST_SELLERS_ANY_SPELLING_SQL, folder)
