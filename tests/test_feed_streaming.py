"""The till feed: batch views against SQL, streams against batch results.

Streams are fed files landed in several steps; each test restarts the query
from its checkpoint between steps and also replays one batch by removing its
commit marker, then checks the final tables.
"""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright.plans import feed as fd
from tablewright.plans import property_load as pl
from tablewright.plans import workbook_load as wl
from tablewright.sources.tables import read_table
from tablewright.streaming import feed as sf
from tablewright.streaming import landing
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_batch_views_match_sql(spark, table_set):
    folder = data_dir(table_set)
    feed = read_table(spark, folder, "order_line_feed")
    assert_same_rows(fd.delivery_audit(feed), fd.FEED_DELIVERY_AUDIT_SQL, folder)
    assert_same_rows(fd.late_deliveries(feed), fd.LATE_FEED_LINES_SQL, folder)
    assert_same_rows(fd.late_lines_by_hour(feed), fd.LATE_LINES_BY_HOUR_SQL, folder)
    assert_same_rows(fd.current_lines(feed).select(*fd.CURRENT_COLUMNS),
                     fd.INGEST_ORDER_FEED_STREAM_SQL, folder)
    merged = fd.merge_feed_into_order_lines(read_table(spark, folder, "pizza_order_lines"), feed,
                                            read_table(spark, folder, "pizza_menu"))
    assert_same_rows(merged, fd.MERGE_FEED_INTO_ORDER_LINES_SQL, folder)


def test_audit_adds_up(spark):
    a = fd.delivery_audit(read_table(spark, data_dir("sf0.01"), "order_line_feed")).first()
    assert a.deliveries == a.distinct_lines + a.redeliveries + a.amendments


def land_in_chunks(df, order_col, folder, chunks):
    """Write ``df`` as ``chunks`` files in ``order_col`` order; returns a
    function that lands chunk i into ``folder``."""
    ranked = df.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy(order_col)))

    def land(i):
        (ranked.where(F.col("_chunk") == i + 1).drop("_chunk").coalesce(1)
         .write.mode("append").parquet(folder))
    return land


def drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def feed_stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(folder)


@pytest.mark.parametrize("table_set, merge_every", [("sf0.001", 32), ("odd", 32), ("sf0.001", 1), ("odd", 2)])
def test_current_lines_and_rollups_survive_restarts(spark, scratch_dir, table_set, merge_every):
    folder = data_dir(table_set)
    feed = read_table(spark, folder, "order_line_feed")
    landed = f"{scratch_dir}/landed"
    land = land_in_chunks(feed, "feed_seq", landed, 4)
    land(0)
    land(1)
    out, ck_cur, ck_roll = f"{scratch_dir}/out", f"{scratch_dir}/ck_cur", f"{scratch_dir}/ck_roll"
    sf.run_current_lines(feed_stream(spark, landed, feed.schema), out, ck_cur, merge_every)
    sf.run_feed_rollups(feed_stream(spark, landed, feed.schema), out, ck_roll, merge_every=merge_every)
    land(2)
    land(3)
    drop_last_commit(ck_cur)
    drop_last_commit(ck_roll)
    sf.run_current_lines(feed_stream(spark, landed, feed.schema), out, ck_cur, merge_every)
    sf.run_feed_rollups(feed_stream(spark, landed, feed.schema), out, ck_roll, merge_every=merge_every)
    want = fd.current_lines(feed).select(*fd.CURRENT_COLUMNS)
    got = sf.current_order_lines(spark, out)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert_same_rows(sf.units_by_hour(spark, out), fd.STREAM_UNITS_BY_HOUR_SQL, folder)
    assert_same_rows(sf.monthly_sales(spark, out), fd.STREAM_MONTHLY_SALES_SQL, folder)
    assert_same_rows(sf.top_sellers(spark, out), fd.STREAM_TOP_SELLERS_SQL, folder)


def test_late_quarantine_stream(spark, scratch_dir):
    folder = data_dir("sf0.001")
    feed = read_table(spark, folder, "order_line_feed")
    landed = f"{scratch_dir}/landed"
    land = land_in_chunks(feed, "feed_seq", landed, 3)
    land(0)
    q = f"{scratch_dir}/late"
    sf.run_to_end(sf.start_late_quarantine(feed_stream(spark, landed, feed.schema), q, f"{scratch_dir}/ck"))
    land(1)
    land(2)
    sf.run_to_end(sf.start_late_quarantine(feed_stream(spark, landed, feed.schema), q, f"{scratch_dir}/ck"))
    assert_same_rows(spark.read.parquet(q), fd.LATE_FEED_LINES_SQL, folder)


def test_csv_landing_equals_batch_load(spark, scratch_dir):
    folder = data_dir("sf0.01")
    lines = read_table(spark, folder, "property_sale_csv")
    # split the export into several files by line position, in path order
    split = lines.withColumn("file_path", F.concat(F.col("file_path"), F.lit(".part"),
                                                   (F.col("line_number") % 3).cast("string")))
    landed = f"{scratch_dir}/landed"
    for part in range(3):
        split.where(F.col("line_number") % 3 == part).coalesce(1).write.mode("append").parquet(landed)
        stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", "1").parquet(landed)
        landing.run_csv_landing(stream, f"{scratch_dir}/out", f"{scratch_dir}/ck")
        if part == 1:
            drop_last_commit(f"{scratch_dir}/ck/records")
            drop_last_commit(f"{scratch_dir}/ck/rejects")
    got = landing.landed_records(spark, f"{scratch_dir}/out")
    want = pl.load_property_sales(split)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    rejects = landing.landed_rejects(spark, f"{scratch_dir}/out")
    want_rejects = pl.rejected_lines(split)
    assert rejects.count() == want_rejects.count()
    assert rejects.exceptAll(want_rejects).count() == 0


def test_workbook_landing_loads_each_path_once(spark, scratch_dir):
    folder = data_dir("sf0.01")
    files = read_table(spark, folder, "order_workbook_files")
    landed = f"{scratch_dir}/landed"
    files.coalesce(1).write.mode("append").parquet(landed)
    schema = files.schema

    def stream():
        return spark.readStream.schema(schema).parquet(landed)

    landing.run_workbook_landing(stream(), f"{scratch_dir}/out", f"{scratch_dir}/ck", 4)
    # the same files land again under the same paths
    files.coalesce(1).write.mode("append").parquet(landed)
    landing.run_workbook_landing(stream(), f"{scratch_dir}/out", f"{scratch_dir}/ck", 4)
    got = landing.landed_order_lines(spark, f"{scratch_dir}/out")
    want = wl.load_order_workbooks(files, 4)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    assert landing.landed_unreadable_files(spark, f"{scratch_dir}/out").count() == \
        wl.unreadable_workbook_archives(files, 4).count()


def test_csv_landing_keeps_first_line_when_files_arrive_out_of_order(spark, scratch_dir):
    # made-up export lines: record 5 appears in b.csv first and a.csv later
    schema = "file_path string, line_number bigint, line string"
    line = "5,P1,,,,{},,,,,,,,,,,,,"
    landed = f"{scratch_dir}/landed"

    def stream():
        return spark.readStream.schema(schema).parquet(landed)

    spark.createDataFrame([("/b.csv", 1, line.format(200))], schema).write.mode("append").parquet(landed)
    landing.run_csv_landing(stream(), f"{scratch_dir}/out", f"{scratch_dir}/ck")
    spark.createDataFrame([("/a.csv", 7, line.format(100))], schema).write.mode("append").parquet(landed)
    landing.run_csv_landing(stream(), f"{scratch_dir}/out", f"{scratch_dir}/ck")
    assert [r.saleprice for r in landing.landed_records(spark, f"{scratch_dir}/out").collect()] == [100]
