"""Stored sketches: estimates merged from days and batches against exact answers."""

import random

from pyspark.sql import functions as F

from tablewright import jobs
from tablewright.plans import sales_analysis as sa
from tablewright.sources.tables import read_table
from tablewright.streaming import sketches
from tests.conftest import data_dir


def test_monthly_orders_within_stated_error(spark):
    exact = {(r.year, r.month_number): r.orders for r in sa.monthly_sales_by_year(
        read_table(spark, data_dir("sf0.01"), "pizza_order_lines")).collect()}
    got = {(r.year, r.month_number): r.approx_orders for r in jobs.sketched_orders_by_month(spark, data_dir("sf0.01")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - n) <= 0.025 * n for m, n in exact.items())


def test_top_products_equal_exact_ranking(spark):
    lines = read_table(spark, data_dir("sf0.01"), "pizza_order_lines")
    exact = [(r.rank, r.pizza_id, r.units) for r in sa.sellers(lines, "pizza_id").orderBy("rank").collect()]
    assert [tuple(r) for r in jobs.sketched_top_products(spark, data_dir("sf0.01")).collect()] == exact


def test_skewed_keys_over_many_batches(spark, scratch_dir, monkeypatch):
    """Made-up lines: a few products sell often, thousands once, and the sketch tracks only some."""
    monkeypatch.setattr(sketches, "PRODUCTS", 500)
    rng, sold = random.Random(2), {}
    for batch in range(4):
        rows = []
        for i in range(3000):
            product = f"hot{rng.randrange(3)}" if rng.random() < 0.6 else f"rare{rng.randrange(10**6)}"
            rows.append((batch * 3000 + i, product, 1 + i % 2))
            sold[product] = sold.get(product, 0) + 1 + i % 2
        rows += [(1, None, 3), (2, "unsold", None)]
        lines = spark.createDataFrame(rows, "order_id bigint, pizza_id string, quantity int")
        lines = lines.withColumn("order_date", F.date_add(F.lit("2024-01-01").cast("date"), (F.col("order_id") % 40).cast("int")))
        sketches.write_batch(sketches.daily_sketches(lines), scratch_dir, batch)
    got = {r.pizza_id: r.approx_units for r in sketches.top_products(spark, scratch_dir).collect()}
    assert set(got) == {"hot0", "hot1", "hot2"}
    assert all(abs(units - sold[p]) <= 3.5 / 500 * sum(sold.values()) for p, units in got.items())
    assert sum(r.approx_orders for r in sketches.orders_by_month(spark, scratch_dir).collect()) > 11_700
