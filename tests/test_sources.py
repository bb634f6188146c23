"""Table access helpers and scratch locations."""

from tablewright.session import checkpoint_root, new_run_dir
from tablewright.sources.tables import read_table, spread, stream_table
from tests.conftest import data_dir


def test_single_file_table_streams(spark, scratch_dir):
    folder = data_dir("sf0.001")
    stream = stream_table(spark, folder, "order_line_feed")
    assert stream.isStreaming
    query = (stream.writeStream.format("memory").queryName("feed_copy")
             .option("checkpointLocation", f"{scratch_dir}/ck").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("feed_copy").count() == read_table(spark, folder, "order_line_feed").count()


def test_spread_only_touches_small_inputs(spark):
    many = spark.range(0, 1000, numPartitions=12)
    assert spread(many, 8) is many
    few = spark.range(0, 1000, numPartitions=1)
    assert spread(few, 8).rdd.getNumPartitions() == 8


def test_scratch_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
