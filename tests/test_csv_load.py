"""CSV export lines: brute-force comparison, generated lines, round trips."""

import math
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.plans import property_cleaning as pc
from tablewright.plans import property_load as pl
from tablewright.sources.tables import read_table, read_text_lines
from tests import csv_oracle as ref
from tests.conftest import data_dir


def _same_records(got_rows, want):
    assert len(got_rows) == len(want)
    for g in got_rows:
        w = want[g["uniqueid"]]
        for c in ref.COLUMNS:
            a, b = g[c], w[c]
            if isinstance(a, float) or isinstance(b, float):
                assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-6), (c, a, b)
            else:
                assert a == b, (c, a, b)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_load_matches_brute_force_reader(spark, table_set):
    lines = read_table(spark, data_dir(table_set), "property_sale_csv")
    rows = [(r.file_path, r.line_number, r.line) for r in lines.collect()]
    records, rejects, malformed = ref.read_lines(rows)
    _same_records([r.asDict() for r in pl.load_property_sales(lines).collect()], records)
    got_rejects = sorted(tuple(r) for r in pl.rejected_lines(lines).collect())
    assert got_rejects == sorted(rejects)
    assert {r.column_name: r.malformed for r in pl.malformed_numbers(lines).collect()} == malformed


# Made-up CSV lines for the test: field text drawn from characters that
# matter to the format (commas, quotes, spaces, carriage returns, digits).
_field = st.text(alphabet=st.sampled_from(list('ab ,"1.-$\r')), max_size=6)


def _quote(value, force):
    if force or any(ch in value for ch in ',"'):
        return '"' + value.replace('"', '""') + '"'
    return value


@st.composite
def csv_line(draw):
    n = draw(st.sampled_from([18, 19, 19, 19, 20]))
    fields = [draw(st.sampled_from(["1", "22", "-3", "x", "", "007"]))] + [
        draw(_field) for _ in range(n - 1)]
    # Now and then, stray text follows a closing quote.
    text = ",".join(_quote(f, draw(st.booleans()) and draw(st.booleans()))
                    + draw(st.sampled_from([""] * 12 + ["x", ' "y"'])) for f in fields)
    cut = draw(st.integers(min_value=0, max_value=3))
    if cut and len(text) > cut:
        text = text[:-cut]
    if draw(st.booleans()):
        text += "\r"
    return text


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(csv_line(), min_size=1, max_size=30))
def test_generated_lines_match_brute_force_reader(spark, texts):
    rows = [("/landing/t.csv", i + 1, t) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, "file_path string, line_number bigint, line string")
    records, rejects, malformed = ref.read_lines(rows)
    _same_records([r.asDict() for r in pl.load_property_sales(lines).collect()], records)
    assert sorted(tuple(r) for r in pl.rejected_lines(lines).collect()) == sorted(rejects)
    assert {r.column_name: r.malformed for r in pl.malformed_numbers(lines).collect()} == malformed


def _to_line(record):
    out = []
    for c in ref.COLUMNS:
        v = record[c]
        v = "" if v is None else (repr(v) if isinstance(v, float) else str(v))
        out.append(_quote(v, False))
    return ",".join(out)


def test_round_trip_of_written_lines(spark):
    raw = read_table(spark, data_dir("sf0.001"), "property_sales").where(
        F.col("acreage").isNull() | (F.col("acreage") == F.round("acreage", 2)))
    records = [r.asDict() for r in raw.collect()]
    header = ",".join(["UniqueID"] + ref.COLUMNS[1:])
    rows = [("/landing/a.csv", 1, header)] + [
        ("/landing/a.csv", i + 2, _to_line(r) + ("\r" if i % 3 == 0 else ""))
        for i, r in enumerate(records)] + [("/landing/a.csv", len(records) + 2, "")]
    lines = spark.createDataFrame(rows, "file_path string, line_number bigint, line string")
    loaded = {r.uniqueid: r.asDict() for r in pl.load_property_sales(lines).collect()}
    assert len(loaded) == len(records)
    for r in records:
        g = loaded[r["uniqueid"]]
        for c in ref.COLUMNS:
            want = None if r[c] == "" else r[c]
            if isinstance(want, float):
                assert math.isclose(g[c], want, rel_tol=1e-6)
            else:
                assert g[c] == want, (c, g[c], want)


def test_first_line_wins_across_files(spark):
    # a made-up export line, landed three times with different prices
    line = "5,P1,,,,100,,,,,,,,,,,,,"
    rows = [("/b.csv", 1, line.replace("100", "200")), ("/a.csv", 9, line), ("/a.csv", 3, line.replace("100", "300"))]
    lines = spark.createDataFrame(rows, "file_path string, line_number bigint, line string")
    assert [r.saleprice for r in pl.load_property_sales(lines).collect()] == [300]


def test_batch_jobs_rerun_and_merge(spark, scratch_dir):
    folder = data_dir("sf0.001")
    lines = f"{folder}/property_sale_csv.parquet"
    out = [f"{scratch_dir}/{n}" for n in ("sales", "rejects", "report")]
    first = sorted(pl.run_load_property_sales_csv(spark, lines, *out).collect())
    second = sorted(pl.run_load_property_sales_csv(spark, lines, *out).collect())
    assert first == second
    held = read_table(spark, folder, "property_sales")
    batch = pl.load_property_sales(read_table(spark, folder, "property_sale_csv"))
    merged, clean = pl.merge_batch_into_clean(held, batch, pc.clean_property_sales(held))
    full = pc.clean_property_sales(pl.merge_records(held, batch))
    assert clean.exceptAll(full).count() == 0 and full.exceptAll(clean).count() == 0
    # a batch that replaces held records, some of them losing their address
    replace = held.where(F.col("uniqueid") % 5 == 0).withColumn(
        "propertyaddress", F.when(F.col("uniqueid") % 10 == 0, F.lit("")).otherwise(
            F.col("propertyaddress"))).withColumn(
        "parcelid", F.when(F.col("uniqueid") % 15 != 0, F.col("parcelid")))
    merged, clean = pl.merge_batch_into_clean(held, replace, pc.clean_property_sales(held))
    full = pc.clean_property_sales(merged)
    assert clean.exceptAll(full).count() == 0 and full.exceptAll(clean).count() == 0
    _, again = pl.merge_batch_into_clean(merged, replace, clean)
    assert again.exceptAll(clean).count() == 0 and clean.exceptAll(again).count() == 0
    # the batch job: land the export lines into held records and their clean table
    pc.clean_property_sales(held).write.parquet(f"{scratch_dir}/clean_before")
    job_args = (spark, f"{folder}/property_sales.parquet", f"{scratch_dir}/clean_before", lines,
                f"{scratch_dir}/records", f"{scratch_dir}/clean", f"{scratch_dir}/rej")
    first = pl.run_merge_csv_batch(*job_args, f"{scratch_dir}/m1")
    want = pc.clean_property_sales(pl.merge_records(held, batch))
    assert first.exceptAll(want).count() == 0 and want.exceptAll(first).count() == 0
    rerun = pl.run_merge_csv_batch(*job_args, f"{scratch_dir}/m2")
    assert rerun.exceptAll(want).count() == 0 and want.exceptAll(rerun).count() == 0


def test_export_files_read_back_as_lines(spark, scratch_dir):
    lines = read_table(spark, data_dir("sf0.01"), "property_sale_csv")
    rows = sorted((r.file_path, r.line_number, r.line) for r in lines.collect())
    folder = f"{scratch_dir}/exports"
    os.makedirs(folder)
    by_file = {}
    for path, _, line in rows:
        by_file.setdefault(os.path.basename(path), []).append(line)
    for name, texts in by_file.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write("\n".join(texts) + "\n")
    read = read_text_lines(spark, folder)
    got = sorted((os.path.basename(r.file_path), r.line_number, r.line) for r in read.collect())
    assert got == sorted((os.path.basename(p), n, t) for p, n, t in rows)
    assert pl.load_property_sales(read).count() == pl.load_property_sales(lines).count()
