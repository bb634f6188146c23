"""Column functions on small literal inputs, odd values included."""

import datetime

from pyspark.sql import functions as F

from tablewright.functions import (
    first_part,
    hour_of_clock_text,
    last_part,
    nth_field,
    parse_long_date,
    recode,
)


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_nth_field_edges(spark):
    values = ["1 ELM ST, ALTON, TN", "9 OAK AVE, BRIAR", "", None, "PO BOX 1, CITY, TN, 37201",
              "  A,\tB , C "]
    assert _one_col(spark, values, lambda c: nth_field(c, ",", 1)) == [
        "1 ELM ST", "9 OAK AVE", "", None, "PO BOX 1", "A"]
    assert _one_col(spark, values, lambda c: nth_field(c, ",", 2)) == [
        "ALTON", "BRIAR", "", None, "CITY", "\tB "]
    assert _one_col(spark, values, lambda c: nth_field(c, ",", 3)) == [
        "TN", "", "", None, "TN", "C "]
    assert _one_col(spark, values, lambda c: nth_field(c, ",", 0)) == ["", "", "", None, "", ""]
    assert _one_col(spark, values, lambda c: nth_field(c, "", 1)) == ["", "", "", None, "", ""]


def test_first_and_last_part_keep_spaces(spark):
    values = ["1 ELM ST, ALTON", "LOT 7", "A, B, C", "", None]
    assert _one_col(spark, values, first_part) == ["1 ELM ST", "LOT 7", "A", "", None]
    assert _one_col(spark, values, last_part) == [" ALTON", "LOT 7", " C", "", None]


def test_parse_long_date(spark):
    values = ["April 9, 2013", "APRIL 09, 2013", "february 28, 2015", "February 30, 2015",
              " April 9, 2013", "Apr 9, 2013", "2013-04-09", "April 9,2013", "April  9, 2013",
              "April 9, 13", "", None, "April 9, 2013 "]
    d = datetime.date
    assert _one_col(spark, values, parse_long_date) == [
        d(2013, 4, 9), d(2013, 4, 9), d(2015, 2, 28), None, None, None, None, None, None,
        None, None, None, None]


def test_hour_of_clock_text(spark):
    values = ["00:00:00", "12:05:59", "23:59:59", "24:00:00", "7:05:00", "12:60:00", "", None,
              "12:05"]
    assert _one_col(spark, values, hour_of_clock_text) == [0, 12, 23, None, None, None, None,
                                                          None, None]


def test_recode_passes_other_values(spark):
    mapping = {"Y": "Yes", "y": "Yes", "N": "No", "n": "No"}
    values = ["Y", "y", "N", "n", "Yes", "yes ", "NO", "", None]
    assert _one_col(spark, values, lambda c: recode(c, mapping)) == [
        "Yes", "Yes", "No", "No", "Yes", "yes ", "NO", "", None]
