"""The order-line analysis: literal cases, SQL checks and approximate answers."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewright.operators.profile import duplicate_count
from tablewright.plans import sales_analysis as sa
from tablewright.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.conftest import data_dir

D = datetime.date
# Made-up order lines for the test.
LINES = [
    (1, D(2015, 1, 2), "12:05:00", "a_s", "A", "X", 3, Decimal("30.00")),
    (1, D(2015, 1, 2), "12:05:00", "b_l", "B", "Y", 1, Decimal("20.00")),
    (2, D(2015, 1, 2), "13:10:00", "a_l", "A", "X", 1, Decimal("15.00")),
    (2, D(2015, 1, 2), "13:10:00", "a_l", "A", "X", 1, Decimal("15.00")),
    (5, D(2015, 2, 7), "18:30:00", "c_m", "C", "Y", 2, Decimal("24.00")),
    (6, D(2016, 1, 4), "17:00:00", "b_l", "B", "Y", 1, Decimal("20.00")),
]


@pytest.fixture
def lines(spark):
    df = spark.createDataFrame(LINES, "order_id bigint, order_date date, order_time string, "
                                      "pizza_id string, pizza_name string, pizza_category string, "
                                      "quantity int, total_price decimal(12,2)")
    return df.withColumn("order_details_id", F.monotonically_increasing_id())


def test_literal_answers(spark, lines):
    assert {r.weekday: r.n_lines for r in sa.busiest_weekdays(lines).collect()} == {
        "Friday": 4, "Monday": 1, "Saturday": 1}
    assert {r.order_hour: r.units for r in sa.units_by_hour(lines).collect()} == {
        12: 4, 13: 2, 18: 2, 17: 1}
    assert [tuple(r) for r in sa.peak_period_units(lines).collect()] == [("1-2", 6), ("3-4", 3)]
    assert [tuple(r) for r in sa.sellers(lines, "pizza_name", True).collect()] == [
        (1, "A", 5), (2, "B", 2), (3, "C", 2)]
    aov = sa.overall_order_value(lines).first()
    assert aov.aov_max_id == pytest.approx(124 / 6) and aov.aov_distinct == pytest.approx(124 / 4)
    monthly = {r.month: r for r in sa.monthly_sales(lines).collect()}
    assert (monthly["January"].orders, monthly["January"].units, monthly["January"].revenue) == (
        3, 7, Decimal("100.00"))
    assert (monthly["February"].orders, monthly["February"].units) == (1, 2)
    assert duplicate_count(lines.drop("order_details_id")).first()[0] == 1


def test_empty_input(spark, lines):
    empty = lines.limit(0)
    assert duplicate_count(empty).first()[0] == 0
    assert [tuple(r) for r in sa.peak_period_units(empty).collect()] == [("1-2", 0), ("3-4", 0)]
    assert sa.sellers(empty, "pizza_id").count() == 0


CASES = {
    "add_calendar_parts": (sa.add_calendar_parts, sa.ADD_CALENDAR_PARTS_SQL),
    "busiest_months": (sa.busiest_months, sa.BUSIEST_MONTHS_SQL),
    "busiest_weekdays": (sa.busiest_weekdays, sa.BUSIEST_WEEKDAYS_SQL),
    "busiest_hours": (sa.busiest_hours, sa.BUSIEST_HOURS_SQL),
    "units_by_hour": (sa.units_by_hour, sa.UNITS_BY_HOUR_SQL),
    "peak_period_units": (sa.peak_period_units, sa.PEAK_PERIOD_UNITS_SQL),
    "friday_hour_units": (sa.day_hour_units, sa.FRIDAY_HOUR_UNITS_SQL),
    "weekday_hour_units": (sa.weekday_hour_units, sa.WEEKDAY_HOUR_UNITS_SQL),
    "quantity_distribution": (sa.quantity_distribution, sa.QUANTITY_DISTRIBUTION_SQL),
    "units_by_category": (sa.units_by_category, sa.UNITS_BY_CATEGORY_SQL),
    "best_sellers_by_name": (lambda d: sa.sellers(d, "pizza_name", True), sa.BEST_SELLERS_BY_NAME_SQL),
    "worst_sellers_by_name": (lambda d: sa.sellers(d, "pizza_name", False), sa.WORST_SELLERS_BY_NAME_SQL),
    "best_sellers_by_id": (lambda d: sa.sellers(d, "pizza_id", True), sa.BEST_SELLERS_BY_ID_SQL),
    "worst_sellers_by_id": (lambda d: sa.sellers(d, "pizza_id", False), sa.WORST_SELLERS_BY_ID_SQL),
    "overall_order_value": (sa.overall_order_value, sa.OVERALL_ORDER_VALUE_SQL),
    "monthly_sales": (sa.monthly_sales, sa.MONTHLY_SALES_SQL),
    "monthly_sales_by_year": (sa.monthly_sales_by_year, sa.MONTHLY_SALES_BY_YEAR_SQL),
    "order_value_by_year": (sa.order_value_by_year, sa.ORDER_VALUE_BY_YEAR_SQL),
    "order_lines_schema_profile": (sa.order_lines_schema_profile, sa.ORDER_LINES_SCHEMA_PROFILE_SQL),
    "order_lines_null_counts": (sa.order_lines_null_counts, sa.ORDER_LINES_NULL_COUNTS_SQL),
    "order_lines_duplicate_count": (sa.order_lines_duplicate_count, sa.ORDER_LINES_DUPLICATE_COUNT_SQL),
    "order_lines_describe": (sa.order_lines_describe, sa.ORDER_LINES_DESCRIBE_SQL),
    "order_lines_preview": (sa.order_lines_preview, sa.ORDER_LINES_PREVIEW_SQL),
    "discounted_order_lines": (sa.discounted_order_lines, sa.DISCOUNTED_ORDER_LINES_SQL),
    "pizza_name_variants": (sa.pizza_name_variants, sa.PIZZA_NAME_VARIANTS_SQL),
}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, table_set):
    fn, sql = CASES[name]
    folder = data_dir(table_set)
    assert_same_rows(fn(read_table(spark, folder, "pizza_order_lines")), sql, folder, rel=1e-6)


def test_approx_distinct_orders_within_five_percent(spark):
    lines = read_table(spark, data_dir("sf0.1"), "pizza_order_lines")
    approx = {r.month: r.approx_orders for r in sa.approx_distinct_orders_by_month(lines).collect()}
    exact = {r.month: r.orders for r in sa.monthly_sales(lines).collect()}
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def test_approx_quartiles_rank_rule(spark):
    lines = read_table(spark, data_dir("sf0.01"), "pizza_order_lines")
    got = {r.column_name: r for r in sa.approx_order_line_quartiles(lines).collect()}
    for column in ["quantity", "unit_price", "total_price"]:
        values = [float(r[0]) for r in lines.select(column).where(F.col(column).isNotNull()).collect()]
        n = len(values)
        for q, v in [(0.25, got[column].p25), (0.5, got[column].p50), (0.75, got[column].p75)]:
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x >= v for x in values) >= (1 - q - 0.01) * n
