"""Delimited files: block borders anywhere give the same records as a plain reader."""

import os
import random

import pytest
from pyspark.sql import types as T

from tablewright.sources.delimited import Format, read_delimited, read_records

FORMATS = [
    Format(),
    Format(separator=";", quote="'", escape="'", line_end="\r\n"),
    Format(separator="\t", escape="\\", header_lines=0),
    Format(separator="|", header_lines=3),
]
NAMES = ["a", "b", "c"]


def write_field(value, written):
    if value is None:
        return ""
    if not written.doubled:
        value = value.replace(written.escape, written.escape * 2)
    return written.quote + value.replace(written.quote, written.escape + written.quote) + written.quote


@pytest.fixture
def small_blocks(spark):
    """Splits files into blocks of a few hundred bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "331", "spark.sql.files.openCostInBytes": "1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("written", FORMATS)
def test_blocks_cut_anywhere(spark, small_blocks, scratch_dir, written):
    rng, want = random.Random(5), []
    for number in range(3):
        rows = []
        for _ in range(150):
            # Made-up fields of the characters that matter to some format.
            fields = [None if rng.random() < 0.1 else "".join(rng.choices(",;|\t'\"\\ x\n\r", k=rng.randrange(25))) for _ in NAMES]
            rows.append(tuple(fields))
        if number == 1:
            rows.insert(70, ("long", "line\n" * 400, '"'))
        rows = [r for r in rows if r != (None,) * 3]
        lines = ["x" * 10] * written.header_lines + [written.separator.join(write_field(f, written) for f in r) for r in rows]
        text = written.line_end.join(lines) + written.line_end * (number != 2)
        with open(os.path.join(scratch_dir, f"{number}.txt"), "w", newline="", encoding="utf-8") as file:
            file.write(text)
        want += rows
    assert spark.read.text(scratch_dir).rdd.getNumPartitions() > 20
    got = [tuple(r) for r in read_records(spark, scratch_dir, NAMES, written).collect()]
    key = repr
    assert sorted(got, key=key) == sorted(((*r, None) for r in want), key=key)


def test_quotes_inside_plain_fields_and_rejected_records(spark, small_blocks, scratch_dir):
    text = 'h,h,h\n1,5" pipe,x\n2,"a\nb" c,\n\n3,only two\n4,a,b,"c\nd"\n' + '5,"",y\n' * 300 + '6,"never closed\nuntil the end'
    with open(os.path.join(scratch_dir, "t.csv"), "w") as file:
        file.write(text)
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType()), T.StructField("c", T.FloatType())])
    rows = read_delimited(spark, scratch_dir, schema).collect()
    assert sorted({tuple(r) for r in rows}) == [(1, '5" pipe', None), (2, "a\nb c", None), (5, "", None)] and len(rows) == 302
    rejected = {r.rejected for r in read_records(spark, scratch_dir, NAMES, Format()).collect()} - {None}
    assert rejected == {"3,only two", '4,a,b,"c\nd"', '6,"never closed\nuntil the end'}


def test_empty_file_and_header_only(spark, scratch_dir):
    for name, text in (("a", ""), ("b", "x,y,z\n"), ("c", "x,y,z")):
        with open(os.path.join(scratch_dir, name), "w") as file:
            file.write(text)
    assert read_records(spark, scratch_dir, NAMES, Format()).count() == 0
