"""Access to the Parquet tables a job reads.

Each table is one Parquet file or folder named ``<name>.parquet`` under a
data folder.  Readers never infer anything beyond the stored schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table, file by file.

    The file source needs a folder or a glob; a single-file table is given as
    a one-character class glob so that it matches exactly itself while a
    folder-shaped table is listed file by file.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    head, tail = path.rsplit("/", 1)
    glob = f"{head}/[{tail[0]}]{tail[1:]}"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(glob)


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread an input read as fewer partitions than ``partitions`` (by
    default the number of cores) - a small table kept in one file - over that
    many tasks.  An input that already has enough partitions, or a streaming
    one, is returned as it is, so large inputs are never shuffled for this."""
    if df.isStreaming:
        return df
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it read back.

    Writing to a location other than the one being read keeps the source
    intact; rerunning replaces the output with the same rows.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Physical lines of text files (e.g. CSV exports) with their positions.

    Returns ``file_path``, ``line_number`` (1-based within the file) and
    ``line``, split at ``\\n`` so a trailing carriage return stays on the line
    for the parser to drop; the newline that ends the last line starts no
    new line.  Each file is read whole by one task, which is
    what makes exact line numbers possible; files are independent, so many
    files load in parallel.  A file must fit in a task's memory.
    """
    whole = (spark.read.format("text").option("wholetext", "true").load(path)
             .select(F.col("_metadata.file_path").alias("file_path"),
                     F.regexp_replace("value", r"\n\z", "").alias("value")))
    lines = whole.select("file_path", F.posexplode(F.split("value", "\n")).alias("pos", "line"))
    return lines.select("file_path", (F.col("pos") + 1).cast("bigint").alias("line_number"), "line")
