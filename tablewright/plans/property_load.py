"""Typed loading of raw property-sale CSV export lines.

Input is one row per physical line: ``file_path``, ``line_number`` (1-based
within the file) and ``line``.  Blank lines and header lines (first field
``UniqueID`` in any case) are skipped.  A line is rejected, with a reason,
when its quotes are unbalanced, it does not have exactly 19 fields, or its
first field is not an integer.  Accepted fields map by position onto the 19
sale columns.  A number field that is not an optional minus sign and digits
(for acreage, also one decimal point) within its type's range loads as
NULL and is counted as malformed.  When several accepted lines carry the same
record id, the one with the smallest ``(file_path, line_number)`` is kept.

Every line is parsed on its own, so the work is a map over the lines plus
one aggregation by record id that Spark reduces map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.repair import keep_first
from tablewright.plans.property_cleaning import (
    CLEAN_COLUMNS,
    RAW_COLUMNS,
    RAW_SCHEMA,
    clean_property_sales,
)
from tablewright.session import new_run_dir
from tablewright.sources import csv_lines
from tablewright.sources.tables import spread

N_FIELDS = len(RAW_COLUMNS)

_INTEGER_RE = r"^-?[0-9]+\z"
_DECIMAL_RE = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

NUMBER_COLUMNS = [f.name for f in RAW_SCHEMA.fields
                  if isinstance(f.dataType, T.NumericType) and f.name != "uniqueid"]


def load_multiline_csv(spark: SparkSession, path: str) -> DataFrame:
    """The typed sale table from CSV files whose quoted fields may span lines.

    Each file starts with a header line.  Text is kept exactly as written;
    empty fields, numbers that cannot be read and an acreage that is not finite
    become NULL.  A record's lines need the ones before them, so Spark streams
    each file through one task; spread large exports over many files.
    """
    text = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])
    records = spark.read.schema(text).csv(path, header=True, multiLine=True, quote='"', escape='"', lineSep="\n")
    finite = ~F.isnan("acreage") & (F.abs("acreage") != float("inf"))
    return (records.select(*[F.nullif(F.col(f.name), F.lit("")).try_cast(f.dataType).alias(f.name)
                             for f in RAW_SCHEMA.fields])
            .withColumn("acreage", F.when(finite, F.col("acreage"))))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank, non-header line with its raw fields and verdict.

    Adds ``_fields`` (raw field values, quoting removed, '' as NULL) and
    ``reason`` (NULL for an accepted line).  Each line is parsed on its own,
    so the work is a map over the input partitions.
    """
    text = csv_lines.strip_one_cr(F.col("line"))
    df = spread(lines).select("file_path", "line_number", text.alias("_text"))
    df = df.where(~csv_lines.is_blank(F.col("_text")))
    df = df.withColumn("_raw", csv_lines.raw_fields(F.col("_text")))
    df = df.withColumn("_fields", csv_lines.field_values(F.col("_raw")))
    first = F.element_at("_fields", 1)
    df = df.where(F.coalesce(F.lower(first) != F.lit("uniqueid"), F.lit(True)))
    good_id = F.coalesce(first.rlike(_INTEGER_RE) & first.try_cast("bigint").isNotNull(),
                         F.lit(False))
    reason = (F.when(csv_lines.has_unterminated_quote(F.col("_raw")), F.lit("unbalanced_quotes"))
              .when(F.size("_raw") != F.lit(N_FIELDS), F.lit("field_count"))
              .when(~good_id, F.lit("bad_uniqueid")))
    return df.withColumn("reason", reason).drop("_raw", "_text")


def _valid_number(value, data_type: T.DataType):
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        ok = value.rlike(_DECIMAL_RE) & ~F.isnan(value.try_cast(data_type)) \
            & (F.abs(value.try_cast(data_type)) != F.lit(float("inf")))
    else:
        ok = value.rlike(_INTEGER_RE) & value.try_cast(data_type).isNotNull()
    return F.coalesce(ok, F.lit(False))


def typed_records(parsed: DataFrame) -> DataFrame:
    """Accepted lines as typed 19-column records, keeping the line position."""
    accepted = parsed.where(F.col("reason").isNull())
    cols = []
    for i, field in enumerate(RAW_SCHEMA.fields):
        value = F.element_at("_fields", i + 1)
        if isinstance(field.dataType, T.StringType):
            cols.append(value.alias(field.name))
        else:
            cols.append(F.when(_valid_number(value, field.dataType),
                               value.try_cast(field.dataType)).alias(field.name))
    return accepted.select("file_path", "line_number", *cols)


def rejects_of(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_path", "line_number", "reason")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """One row per rejected line: file_path, line_number, reason."""
    return rejects_of(parse_lines(lines))


def malformed_numbers(lines: DataFrame) -> DataFrame:
    """Per number column: accepted lines whose non-empty field is not a valid number."""
    return malformed_of(parse_lines(lines))


def _malformed_counts() -> list[Column]:
    """Per number column: how many accepted lines hold text there that is not a valid number."""
    counts = []
    for i, field in enumerate(RAW_SCHEMA.fields):
        if field.name in NUMBER_COLUMNS:
            value = F.get("_fields", i)
            bad = F.col("reason").isNull() & value.isNotNull() & ~_valid_number(value, field.dataType)
            counts.append(F.count_if(bad).alias(field.name))
    return counts


def malformed_of(parsed: DataFrame) -> DataFrame:
    return parsed.agg(*_malformed_counts()).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("malformed")) for c in NUMBER_COLUMNS])))


def records_of(parsed: DataFrame) -> DataFrame:
    """The typed sale table from parsed lines: one row per record id, first line wins."""
    kept = keep_first(typed_records(parsed), F.col("uniqueid"), ["file_path", "line_number"])
    return kept.select(*RAW_COLUMNS)


def load_property_sales(lines: DataFrame) -> DataFrame:
    """The typed sale table: one row per record id, first line wins."""
    return records_of(parse_lines(lines))


def write_parsed(spark: SparkSession, lines_path: str, work_dir: str,
                 malformed: Observation | None = None) -> DataFrame:
    """Parse the landed lines once into ``work_dir`` and read the copy back.

    ``malformed`` counts the malformed numbers while the copy is written.
    """
    parsed_path = f"{work_dir}/parsed_lines"
    parsed = parse_lines(spark.read.parquet(lines_path))
    if malformed:
        parsed = parsed.observe(malformed, *_malformed_counts())
    parsed.write.mode("overwrite").parquet(parsed_path)
    return spark.read.parquet(parsed_path)


def run_load_property_sales_csv(spark: SparkSession, lines_path: str, output_path: str,
                                rejects_path: str, report_path: str,
                                work_dir: str | None = None) -> DataFrame:
    """Batch job: read landed lines, write the typed table, the quarantine of
    rejected lines and the malformed-number report.

    The lines are parsed once into ``work_dir`` (by default a fresh folder
    under the checkpoint root) and every output is derived from that copy,
    except the report, which is counted while the copy is written.
    Each output replaces what was at its location, so a rerun after a stop
    writes the same rows again.
    """
    malformed = Observation()
    parsed = write_parsed(spark, lines_path, work_dir or new_run_dir(spark, "load-property-csv"), malformed)
    rejects_of(parsed).write.mode("overwrite").parquet(rejects_path)
    counts = [(c, malformed.get[c]) for c in NUMBER_COLUMNS]
    report = spark.createDataFrame(counts, "column_name string, malformed bigint")
    report.coalesce(1).write.mode("overwrite").parquet(report_path)
    records_of(parsed).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def merge_records(held: DataFrame, batch: DataFrame) -> DataFrame:
    """Union of two record sets by uniqueid; batch records replace held ones."""
    held = held.select(*RAW_COLUMNS)
    batch = batch.select(*RAW_COLUMNS)
    return held.join(batch.select("uniqueid"), "uniqueid", "left_anti") \
        .select(*RAW_COLUMNS).unionByName(batch)


def _parcel_key():
    """The parcel id, lower-cased; records without one share an empty key."""
    return F.coalesce(F.lower(F.col("parcelid")), F.lit(""))


def touched_parcels(held: DataFrame, batch: DataFrame) -> DataFrame:
    """Parcels (lower-cased) whose clean rows can change when ``batch`` lands:
    those of the batch records and of the held records they replace."""
    key = _parcel_key().alias("_parcel")
    replaced = held.join(batch.select("uniqueid"), "uniqueid", "left_semi")
    return batch.select(key).unionByName(replaced.select(key)).distinct()


def clean_after_merge(merged: DataFrame, touched: DataFrame,
                      existing_clean: DataFrame) -> DataFrame:
    """The clean table after a merge: touched parcels cleaned again from the
    merged records, every other parcel kept from the existing clean table."""
    parcel = _parcel_key()
    affected = merged.join(touched, parcel == F.col("_parcel"), "left_semi")
    untouched = existing_clean.join(touched, parcel == F.col("_parcel"), "left_anti")
    return untouched.select(*CLEAN_COLUMNS).unionByName(clean_property_sales(affected))


def merge_batch_into_clean(held: DataFrame, batch: DataFrame,
                           existing_clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert a batch of records into a clean table.

    Address fill and duplicate removal both work within a parcel, so only
    the parcels the batch touches are cleaned again, from the merged records;
    every other parcel keeps its existing clean rows.  Returns the merged
    record set and the new clean table, which equals cleaning the merged
    record set from scratch.
    """
    merged = merge_records(held, batch)
    touched = touched_parcels(held.select(*RAW_COLUMNS), batch.select(*RAW_COLUMNS))
    return merged, clean_after_merge(merged, touched, existing_clean)


def run_merge_csv_batch(spark: SparkSession, held_path: str, clean_path: str, lines_path: str,
                        records_out: str, clean_out: str, rejects_out: str,
                        work_dir: str | None = None) -> DataFrame:
    """Batch job: land a CSV batch into the record store and the clean table.

    Reads the held records, the current clean table and the batch lines;
    writes the quarantined batch lines, the merged record store and the new
    clean table.  The batch is parsed and typed once into ``work_dir``.
    Outputs go to their own locations, so the inputs stay readable for the
    whole run; running again with the same batch writes the same tables.
    """
    work_dir = work_dir or new_run_dir(spark, "merge-csv-batch")
    parsed = write_parsed(spark, lines_path, work_dir)
    rejects_of(parsed).write.mode("overwrite").parquet(rejects_out)
    batch_path = f"{work_dir}/batch_records"
    records_of(parsed).write.mode("overwrite").parquet(batch_path)
    held = spark.read.parquet(held_path)
    batch = spark.read.parquet(batch_path)
    merge_records(held, batch).write.mode("overwrite").parquet(records_out)
    touched = touched_parcels(held.select(*RAW_COLUMNS), batch)
    clean = clean_after_merge(spark.read.parquet(records_out), touched, spark.read.parquet(clean_path))
    clean.write.mode("overwrite").parquet(clean_out)
    return spark.read.parquet(clean_out)
