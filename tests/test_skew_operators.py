"""Repair operators on inputs where one key holds a third of all rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright.operators.repair import fill_from_peers, keep_first, rank_in_groups, rows_before_cells


def skewed(spark, n=3000):
    # id i belongs to group "hot" when i % 3 == 0, else to one of many small groups
    return spark.range(1, n + 1).select(
        F.col("id").alias("uid"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(
            (F.col("id") % 97).cast("string")).alias("g"),
        F.when(F.col("id") % 4 == 0, F.lit(None)).otherwise(
            F.concat(F.lit("v"), F.col("id").cast("string"))).alias("v"))


def test_rank_in_groups_equals_row_number(spark):
    df = skewed(spark)
    got = rank_in_groups(df, "g", "uid", "rn", cell_width=16)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy("uid")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_rank_in_groups_with_struct_keys_and_nulls(spark):
    df = skewed(spark).withColumn("k", F.struct(F.when(F.col("g") == "hot", F.lit(None)).otherwise(
        F.col("g")).alias("a")))
    got = rank_in_groups(df.select("k", "uid"), "k", "uid", "rn", cell_width=7)
    want = df.select("k", "uid").withColumn(
        "rn", F.row_number().over(Window.partitionBy("k").orderBy("uid")))
    assert got.exceptAll(want).count() == 0


def test_rank_in_groups_with_composite_cells(spark):
    # made-up dates: a third of all rows share one group, and many of them one date
    df = skewed(spark).withColumn("day", F.floor(F.sqrt("uid")).cast("int") % 7)
    got = rank_in_groups(df, "g", order_by=["day", "uid"], cells=[F.col("day"), F.floor(F.col("uid") / 50)])
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy("day", "uid")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_no_offset_window_holds_a_hot_group(spark):
    df = skewed(spark).select("g", F.floor(F.col("uid") / 100).alias("_cell0"), F.floor(F.col("uid") / 10).alias("_cell1"))
    cells = df.distinct()
    of_group = cells.where("g = 'hot'").count()
    per_window = cells.groupBy("g", "_cell0").count().agg(F.max("count")).first()[0]
    assert of_group > 300 and per_window <= 10
    plan = rows_before_cells(df, "g", ["_cell0", "_cell1"])._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert len(windows) == 2 and sum("_cell0" in w.split("], [")[1] for w in windows) == 1


def test_keep_first_and_fill_on_hot_key(spark):
    df = skewed(spark)
    first = {r.g: r.uid for r in keep_first(df, F.col("g"), "uid").collect()}
    assert first["hot"] == 3 and len(first) == 98
    filled = fill_from_peers(df, "g", "uid", "v", donor_name="donor")
    assert filled.count() == df.count()
    hot = {r.uid: r for r in filled.where(F.col("g") == "hot").collect()}
    assert hot[12].v == "v3" and hot[12].donor == 3 and hot[3].donor is None


def test_delivery_numbering_on_a_hot_line(spark):
    from tablewright.plans.feed import number_deliveries

    # made-up deliveries: line 1 holds a third of them, with repeated arrival times
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id")).cast("bigint")
        .alias("order_details_id"),
        F.timestamp_seconds(F.floor(F.col("id") / 7)).alias("arrived_at"),
        (10_000 - F.col("id")).alias("feed_seq"))
    got = number_deliveries(df)
    want = df.withColumn("delivery_no", F.row_number().over(
        Window.partitionBy("order_details_id").orderBy("arrived_at", "feed_seq")).cast("int"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
