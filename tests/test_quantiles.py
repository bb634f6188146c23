"""Exact order statistics by band narrowing, against numpy."""

import numpy as np
from pyspark.sql import functions as F

from tablewright.operators.profile import describe_numeric
from tablewright.operators.quantiles import exact_quantiles


def test_skewed_column_with_small_bands(spark):
    # a third of the rows share one value; the rest are spread out, with NULLs
    df = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7.0))
        .when(F.col("id") % 11 == 0, F.lit(None))
        .otherwise(F.col("id") * 1.5 - 9000).alias("x"),
        (F.col("id") % 13).cast("double").alias("y"))
    values = {c: np.array([r[0] for r in df.select(c).collect() if r[0] is not None])
              for c in ("x", "y")}
    counts = {c: len(v) for c, v in values.items()}
    probs = (0.0, 0.25, 0.5, 0.75, 0.9, 1.0)
    got = exact_quantiles(df, ["x", "y"], probs, counts, sketch_size=100, band_limit=200)
    for c, v in values.items():
        for q in probs:
            assert got[(c, q)] == np.quantile(v, q, method="linear"), (c, q)


def test_describe_all_null_and_single_value(spark):
    df = spark.createDataFrame([(None, 5.0), (None, None)], "a double, b double")
    rows = {r.column_name: r for r in describe_numeric(df, ["a", "b"]).collect()}
    assert rows["a"]["count"] == 0 and rows["a"].p50 is None and rows["a"].mean is None
    assert rows["b"]["count"] == 1 and rows["b"].p25 == rows["b"].p75 == 5.0 and rows["b"].std is None


def test_few_distinct_values_with_small_bands(spark):
    for values in ([1.0] * 500 + [2.0] * 500, [1.0, 2.0, 3.0, 4.0] * 250, [1.0] * 250 + [5.0] * 750):
        df = spark.createDataFrame([(v,) for v in values], "v double")
        row = describe_numeric(df, ["v"], band_limit=10).first()
        assert [row.p25, row.p50, row.p75] == np.quantile(values, [0.25, 0.5, 0.75]).tolist()


def test_nan_is_the_largest_value(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0] + [float("nan")] * 5], "v double")
    row = describe_numeric(df, ["v"], band_limit=1).first()
    assert row.p25 == 2.75 or np.isnan(row.p25)
    assert np.isnan(row.p50) and np.isnan(row.p75)
