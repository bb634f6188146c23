"""Reports over orders and sales, and daily closing, against SQL and by their rules."""

import datetime
import decimal
import statistics

import pytest
from pyspark.sql import functions as F

from tablewright import jobs
from tablewright.operators.quantiles import group_medians
from tablewright.plans import order_cleaning, sale_review, shop_month
from tablewright.plans import sales_analysis as sa
from tablewright.sources.tables import read_table
from tablewright.streaming import closing
from tests.compare import assert_same_rows
from tests.conftest import data_dir

RESULTS = [
    (jobs.order_dates_describe, sa.ORDER_DATES_DESCRIBE_SQL), (jobs.shop_report, shop_month.SHOP_REPORT_SQL),
    (jobs.clean_order_lines, order_cleaning.CLEAN_ORDER_LINES_SQL),
    (jobs.near_duplicate_sales, sale_review.NEAR_DUPLICATE_SALES_SQL),
    (jobs.assessment_ratios, sale_review.ASSESSMENT_RATIOS_SQL), (jobs.stream_daily_closing, closing.STREAM_DAILY_CLOSING_SQL)]


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", RESULTS)
def test_results_match_sql(spark, table_set, job, sql):
    df = job(spark, data_dir(table_set))
    assert df.head(1) or job is jobs.near_duplicate_sales
    assert_same_rows(df, sql, data_dir(table_set), rel=1e-6)


def test_cleaning_order_lines_twice_changes_nothing(spark, scratch_dir):
    menu = read_table(spark, data_dir("odd"), "pizza_menu")
    once = jobs.clean_order_lines(spark, data_dir("odd"), scratch_dir)
    twice = order_cleaning.clean_order_lines(once, menu)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    listed = {r.order_details_id: r.missing for r in spark.read.parquet(f"{scratch_dir}/incomplete_lines").collect()}
    assert listed == {r.order_details_id: [c for c in once.columns if r[c] is None] for r in once.collect() if None in tuple(r)}


def test_medians_of_skewed_groups(spark):
    rows = [("hot", 5.0)] * 900 + [("hot", float(i)) for i in range(700)] + [("one", 3.0), ("two", 1.0), ("two", 2.0)]
    rows += [("nan", float("nan")), (None, 1.0), ("none", None)]
    got = {r.k: r.median for r in group_medians(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", 8).collect()}
    assert got == {k: statistics.median(v for g, v in rows if g == k) for k in ("hot", "one", "two")}


def test_state_of_closed_days_expires(spark, scratch_dir):
    """Twelve days of made-up deliveries, one file per day of arrival, with a stop in between."""
    def at(day, hour=12):
        return datetime.datetime(2024, 1, 1, hour, tzinfo=datetime.timezone.utc) + datetime.timedelta(days=day)

    price = decimal.Decimal(5)
    schema = ("feed_seq bigint, arrived_at timestamp, order_details_id bigint, order_id bigint, pizza_id string, "
              "quantity int, order_ts timestamp, total_price decimal(12,2)")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/in/*")
    sizes = []
    for day in range(12):
        rows = [(100 * day + i, at(day), 100 * day + i, i // 2, "p", 1, at(day, 9), price) for i in range(50)]
        if day >= 4:
            rows.append((100 * day + 60, at(day), 100 * (day - 2), 0, "p", 3, at(day - 2, 9), price))  # amends an open day
            rows.append((100 * day + 61, at(day), 100 * (day - 4), 0, "p", 9, at(day - 4, 9), price))  # comes after the close
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch_dir}/in/{day:02d}")
        queries = closing.start_daily_closing(stream, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
        for query in queries:
            query.awaitTermination()
        sizes.append(queries[0].lastProgress.stateOperators[0].numRowsTotal)
    assert max(sizes[5:]) <= max(sizes[:5]) < 250
    days = closing.closed_days(spark, f"{scratch_dir}/out").orderBy("order_date").collect()
    assert [r.order_date for r in days] == [at(d).date() for d in range(9)]
    assert [(r.orders, r.units) for r in days] == [(25, 50)] * 2 + [(25, 52)] * 7
    late = closing.late_postings(spark, f"{scratch_dir}/out")
    assert late.count() == 8 and late.where(F.col("quantity") != 9).count() == 0
