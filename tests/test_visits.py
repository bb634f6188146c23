"""Visits matched to orders: two streams landing in any order, with restarts."""

import datetime
from decimal import Decimal

import pytest

from tablewright.sources.tables import read_table
from tablewright.streaming import visits as sv
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.test_feed_streaming import drop_last_commit, feed_stream, land_in_chunks


@pytest.mark.parametrize("visits_first, merge_every", [(True, 32), (False, 2)])
def test_visits_and_orders_in_any_order(spark, scratch_dir, visits_first, merge_every):
    folder = data_dir("sf0.001")
    tables = {name: read_table(spark, folder, name) for name in ("table_visits", "order_line_feed")}
    land = {name: land_in_chunks(df, order, f"{scratch_dir}/{name}", 3) for (name, df), order in
            zip(tables.items(), ("seated_at", "feed_seq"))}
    early, late = tables if visits_first else reversed(tables)
    steps = [[(early, 0), (early, 1), (late, 0)], [(early, 2), (late, 1)], [(late, 2)]]
    for number, step in enumerate(steps):
        for name, chunk in step:
            land[name](chunk)
        streams = [feed_stream(spark, f"{scratch_dir}/{name}", df.schema) for name, df in tables.items()]
        sv.run_visit_orders(*streams, f"{scratch_dir}/out", f"{scratch_dir}/ck", merge_every)
        if number == 1:
            drop_last_commit(f"{scratch_dir}/ck")
    assert_same_rows(sv.visit_orders(spark, f"{scratch_dir}/out"), sv.STREAM_VISIT_ORDERS_SQL, folder)


def test_amended_and_moved_lines(spark, scratch_dir):
    """Made-up visits: two share an order, one has none, and a line moves to another order."""
    def at(second):
        return datetime.datetime(2024, 5, 1, 12) + datetime.timedelta(seconds=second)

    parties = [(1, 1, 10, 2, at(0)), (2, 1, 10, 4, at(9)), (3, 1, 20, 1, at(0)), (4, 1, None, 1, at(0)), (5, 1, 30, 1, at(0))]
    parties = spark.createDataFrame(parties, sv.VISIT_SCHEMA)
    line = "feed_seq bigint, arrived_at timestamp, order_details_id bigint, order_id bigint, pizza_id string, " \
           "quantity int, order_ts timestamp, total_price decimal(12,2)"
    steps = [[(1, at(1), 100, 10, "a", 1, at(8), Decimal(5)), (2, at(1), 101, 10, "a", 2, at(6), Decimal(7))],
             [(3, at(2), 101, 20, "a", 3, at(6), Decimal(8)), (1, at(1), 100, 10, "a", 1, at(8), Decimal(5))]]
    parties.write.parquet(f"{scratch_dir}/visits")
    for step in steps:
        spark.createDataFrame(step, line).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/feed")
        sv.run_visit_orders(feed_stream(spark, f"{scratch_dir}/visits", parties.schema),
                            spark.readStream.schema(line).parquet(f"{scratch_dir}/feed"), f"{scratch_dir}/out", f"{scratch_dir}/ck")
    got = {r.visit_id: (r.wait_seconds, r.n_lines, r.units, r.spend) for r in sv.visit_orders(spark, f"{scratch_dir}/out").collect()}
    assert got == {1: (8, 1, 1, 5), 2: (-1, 1, 1, 5), 3: (6, 1, 3, 8), 4: (None, 0, 0, 0), 5: (None, 0, 0, 0)}
