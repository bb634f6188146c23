"""Jobs that write, through their entry points."""

from tablewright import jobs
from tablewright.sources.tables import read_table
from tests.conftest import data_dir


def same(a, b):
    return not a.exceptAll(b).count() and not b.exceptAll(a).count()


def test_merging_a_feed_again_changes_nothing(spark, scratch_dir):
    folder = data_dir("sf0.001")
    first = jobs.merge_feed_into_order_lines(spark, folder, output_path=f"{scratch_dir}/first")
    again = jobs.merge_feed_into_order_lines(spark, folder, f"{scratch_dir}/first", f"{scratch_dir}/again")
    assert {r.source for r in first.select("source").distinct().collect()} == {"workbook", "feed"}
    assert same(first, again)


def test_archive_members_come_with_a_list_of_the_unreadable(spark, scratch_dir):
    folder = data_dir("sf0.001")
    members = jobs.list_archive_members(spark, folder, scratch_dir)
    unreadable = spark.read.parquet(f"{scratch_dir}/unreadable")
    paths = {r.path for r in members.collect()} | {r.path for r in unreadable.collect()}
    assert unreadable.count() and paths == {r.path for r in read_table(spark, folder, "order_workbook_files").collect()}


def test_csv_batch_merges_into_an_existing_clean_table(spark, scratch_dir):
    folder = data_dir("sf0.001")
    first = jobs.merge_csv_batch_into_clean_sales(spark, folder, f"{scratch_dir}/a")
    given = jobs.merge_csv_batch_into_clean_sales(spark, folder, f"{scratch_dir}/b", f"{scratch_dir}/a/clean_before")
    assert same(first, given)
