"""Physical plans of the main jobs: no pairwise joins, no row-at-a-time
Python, and scans that read only the needed columns."""

from tablewright.operators.profile import duplicate_count
from tablewright.plans import property_cleaning as pc
from tablewright.plans import sales_analysis as sa
from tablewright.sources.tables import read_table
from tests.conftest import data_dir


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_plan_has_no_pairwise_join_or_python(spark):
    plan = plan_of(pc.clean_property_sales(read_table(spark, data_dir("sf0.01"), "property_sales")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    # the duplicate choice is a partial aggregate before the shuffle and a final one after
    assert plan.count("SortAggregate") + plan.count("HashAggregate") >= 2


def test_duplicate_listing_has_no_pairwise_join(spark):
    plan = plan_of(pc.find_duplicate_sales(read_table(spark, data_dir("sf0.01"), "property_sales")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_seller_scan_reads_two_columns(spark):
    df = sa.sellers(read_table(spark, data_dir("sf0.01"), "pizza_order_lines"), "pizza_name")
    plan = plan_of(df)
    assert "ReadSchema: struct<quantity:int,pizza_name:string>" in plan
    assert "IsNotNull(pizza_name)" in plan


def test_partial_aggregation_before_shuffle(spark):
    df = sa.units_by_hour(read_table(spark, data_dir("sf0.01"), "pizza_order_lines"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") >= 2


def test_whole_rows_are_counted_only_after_equal_ones_are_brought_together(spark):
    rows = [(1, "a"), (1, "a"), (1, None), (1, None), (1, None), (None, "a"), (2, "b")]
    repeated = duplicate_count(spark.createDataFrame(rows, "id int, name string"))
    assert repeated.first()[0] == 3
    shuffles = plan_of(repeated).split("Exchange hashpartitioning")
    assert len(shuffles) == 2 and "Aggregate" not in shuffles[1]
