"""Incremental loading of landed files with Structured Streaming.

Both jobs read a stream of newly landed files and handle every micro-batch
with the same code as the batch loads:

* workbooks - each archive is decoded once; paths seen before are kept in
  the state store, so a file re-landed under the same path is not loaded
  twice.  Decoded rows go to ``order_lines``, undecodable files to
  ``unreadable_files``.
* CSV exports - every line is parsed and judged as the batch load does;
  rejected lines go to ``rejected_lines``; for accepted records a streaming
  aggregation keeps each id's first line by ``(file_path, line_number)``,
  and the records table is appended with the ids a batch set or moved.

State lookups replace any read of earlier output, so the work per batch
follows the batch, and every foreachBatch output is written under the batch
id, so a replayed batch rewrites exactly its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.repair import keep_first
from tablewright.plans import property_load
from tablewright.plans.property_cleaning import RAW_COLUMNS, RAW_SCHEMA
from tablewright.plans.sales_analysis import ORDER_LINE_COLUMNS
from tablewright.plans.workbook_load import LOADED_COLUMNS, type_order_lines
from tablewright.sources.workbooks import decode_workbooks, decoded_problems
from tablewright.streaming.common import path_exists, read_batches, run_to_end, write_batch

LOADED_SCHEMA = ("source_path string, member string, sheet_row int, order_details_id bigint, "
                 "order_id bigint, pizza_id string, quantity int, order_date date, "
                 "order_time string, unit_price decimal(12,2), total_price decimal(12,2), "
                 "pizza_size string, pizza_category string, pizza_ingredients string, "
                 "pizza_name string")

RECORD_SCHEMA = "file_path string, line_number bigint, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields)

REJECT_SCHEMA = "file_path string, line_number bigint, reason string"
UNREADABLE_SCHEMA = "path string, length bigint, reason string"


def start_workbook_landing(files_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                           partitions: int | None = None, available_now: bool = True):
    """Start loading landed archives (rows of path, length, content).

    ``dropDuplicates`` on the path keeps every path seen in the state store,
    so a file landing again under a loaded path is skipped without reading
    what was loaded before.
    """
    spark = files_stream.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Both the decoder and the list of problems read the batch.
        files = batch.select("path", "length", "content").persist()
        write_batch(decode_workbooks(files, ORDER_LINE_COLUMNS, partitions),
                    f"{out_dir}/decoded", batch_id)
        decoded = spark.read.parquet(f"{out_dir}/decoded/batch_id={batch_id}")
        write_batch(type_order_lines(decoded).select(*LOADED_COLUMNS),
                    f"{out_dir}/order_lines", batch_id)
        write_batch(decoded_problems(decoded, files), f"{out_dir}/unreadable_files", batch_id)
        files.unpersist()

    writer = (files_stream.dropDuplicates(["path"]).writeStream.foreachBatch(sink)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_workbook_landing(files_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                         partitions: int | None = None) -> None:
    run_to_end(start_workbook_landing(files_stream, out_dir, checkpoint_dir, partitions))


def landed_order_lines(spark, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/order_lines", LOADED_SCHEMA).select(*LOADED_COLUMNS)


def landed_unreadable_files(spark, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/unreadable_files", UNREADABLE_SCHEMA).drop("batch_id")


def first_lines(records_stream: DataFrame) -> DataFrame:
    """Per record id, its first accepted line so far by (file_path, line_number)."""
    cols = ["file_path", "line_number"] + RAW_COLUMNS
    first = F.min(F.struct(*[F.col(c) for c in cols])).alias("_first")
    return (records_stream.groupBy(F.col("uniqueid").alias("_id")).agg(first)
            .select(*[F.col(f"_first.{c}").alias(c) for c in cols]))


def start_csv_landing(lines_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                      available_now: bool = True):
    """Start loading landed CSV lines (rows of file_path, line_number, line).

    Two queries share the stream: rejected lines go to ``rejected_lines``
    through an exactly-once file sink, and accepted records feed a streaming
    aggregation that keeps each record id's first line in the state store.
    In update mode every batch appends, under its batch id, the ids whose
    first line it set or moved earlier.  Returns both queries.
    """
    parsed = property_load.parse_lines(lines_stream)
    rejects = (parsed.where(F.col("reason").isNotNull())
               .select("file_path", "line_number", "reason").writeStream.format("parquet")
               .option("checkpointLocation", f"{checkpoint_dir}/rejects").outputMode("append"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/records", batch_id)

    records = (first_lines(property_load.typed_records(parsed)).writeStream.foreachBatch(sink)
               .option("checkpointLocation", f"{checkpoint_dir}/records").outputMode("update"))
    if available_now:
        rejects = rejects.trigger(availableNow=True)
        records = records.trigger(availableNow=True)
    return rejects.start(f"{out_dir}/rejected_lines"), records.start()


def run_csv_landing(lines_stream: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    for query in start_csv_landing(lines_stream, out_dir, checkpoint_dir):
        run_to_end(query)


def landed_records(spark, out_dir: str) -> DataFrame:
    """One row per record id: its first line over every batch written so far."""
    rows = read_batches(spark, f"{out_dir}/records", RECORD_SCHEMA)
    return keep_first(rows.drop("batch_id"), F.col("uniqueid"),
                      ["file_path", "line_number"]).select(*RAW_COLUMNS)


def landed_rejects(spark, out_dir: str) -> DataFrame:
    path = f"{out_dir}/rejected_lines"
    if not path_exists(spark, path):
        return spark.createDataFrame([], REJECT_SCHEMA)
    return spark.read.parquet(path)
