"""Removing lines that many documents repeat, with DataFrame functions only.

Only hashes of the lines travel.  They are range-partitioned by line and
document and sorted, so the first row of a line is the document that keeps it.
A line that very many documents hold spans several partitions and stays spread
over them; only the first and last line of a partition can do so.  What comes
back is a compressed bitmap per document, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.storage import free_name, materialise
from tablewright.sources.tables import read_table

MIN_CHARS = 40
MIN_DOCS = 5

_SPACE = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z lower-cased."""
    key = F.btrim(line, F.lit(_SPACE))
    ascii_only = F.octet_length(key) == F.char_length(key)
    return F.when(ascii_only, F.lower(key)).otherwise(F.translate(key, _UPPER, _UPPER.lower()))


def _sorted_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Each long line of each document: its range partition and place there.

    ``place`` counts the documents that hold the line, from the largest
    ``doc_id`` down, and ``docs`` is their number, both within the partition.
    ``lines`` has the positions.  Rows that share a ``doc_id`` are one document,
    but ``text_id`` tells their lines apart.
    """
    lines = docs.where("doc_id IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("text_id"), F.posexplode(F.split("text", "\n")).alias("position", "line"))
    keys = lines.withColumn("key", line_key(F.col("line"))).where(F.char_length("key") >= min_chars)
    hashes = materialise(keys.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"),
                                     "doc_id", "text_id", "position"), "line-hashes")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = (hashes.repartitionByRange(partitions, "h1", "h2", "doc_id").groupBy("h1", "h2", "doc_id")
            .agg(F.collect_set(F.struct("text_id", "position")).alias("lines"))
            .withColumn("part", F.spark_partition_id()))
    same_line = Window.partitionBy("part", "h1", "h2")
    return materialise(held.withColumn("place", F.row_number().over(same_line.orderBy(F.desc("doc_id"))))
                       .withColumn("docs", F.count("*").over(same_line)), "sorted-lines")


def _across_partitions(held: DataFrame) -> DataFrame:
    """The lines at either end of a partition, with their documents in all partitions.

    There are at most two for each partition.  ``last_part`` holds the largest
    ids, since partitions are in ascending order.
    """
    line = F.struct("h1", "h2")
    ends = (held.groupBy("part").agg(F.min(line).alias("low"), F.max(line).alias("high"))
            .select(F.explode(F.array_distinct(F.array("low", "high"))).alias("end")).distinct())
    firsts = held.where("place = 1").select("part", "h1", "h2", "docs")
    return (firsts.join(F.broadcast(ends), line == F.col("end")).groupBy("h1", "h2")
            .agg(F.sum("docs").alias("all_docs"), F.max("part").alias("last_part")))


def dropped_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Bitmaps of the repeated lines to drop: ``doc_id``, ``text_id`` and ``dropped``.

    A line is dropped if its key has at least ``min_chars`` characters and
    occurs in at least ``min_docs`` documents, except in the largest ``doc_id``
    that holds it.  ``dropped`` is an array of ``(word, bits)``: bit ``i`` of
    ``word`` marks line ``64 * word + i``, counted from 0.  Words without a
    dropped line are left out, and so are documents without one.  ``text_id`` is
    a hash of the text.  Rows with a NULL doc_id are not considered; rows that
    repeat a doc_id count as one document.
    """
    held = _sorted_lines(docs, min_chars)
    spread = F.broadcast(_across_partitions(held))
    keeps = (F.col("place") == 1) & (F.col("part") == F.coalesce("last_part", "part"))
    drop = held.join(spread, ["h1", "h2"], "left").where((F.coalesce("all_docs", "docs") >= min_docs) & ~keeps)
    words = (drop.select("doc_id", F.inline("lines"))
             .groupBy("doc_id", "text_id", F.shiftright("position", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, position % 64)")).alias("bits")))
    return words.groupBy("doc_id", "text_id").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def _full_bitmap(dropped: Column) -> Column:
    """One bigint for each run of 64 lines, up to the last with a dropped line."""
    def with_gap(entry: Column, i: Column) -> Column:
        previous = F.when(i == 0, F.lit(-1)).otherwise(F.get(dropped, i - 1)["word"])
        return F.concat(F.array_repeat(F.lit(0).cast("bigint"), entry["word"] - previous - 1), F.array(entry["bits"]))
    return F.flatten(F.transform(dropped, with_gap))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                        counts: bool = True) -> DataFrame:
    """``docs`` with the lines that ``dropped_lines`` names taken out of ``text``.

    With ``counts``, adds ``n_lines`` (before) and ``n_dropped``, in place of
    columns of these names in any case.  All other columns stay.  The lines
    left stay in order, joined by line feeds.  A text without a dropped line is
    unchanged, NULL included, and a NULL or empty text counts as one line.
    """
    bits, of_doc, of_text = (free_name(docs, name) for name in ("line_bits", "of_doc", "of_text"))
    bitmaps = dropped_lines(docs.select("doc_id", "text"), min_chars, min_docs).select(
        F.col("doc_id").alias(of_doc), F.col("text_id").alias(of_text), _full_bitmap(F.col("dropped")).alias(bits))
    marked = docs.join(bitmaps.hint("shuffle_hash"),
                       (F.col("doc_id") == F.col(of_doc)) & (F.xxhash64("text") == F.col(of_text)), "left")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line, i: F.coalesce(
        F.getbit(F.get(bits, F.shiftright(i, 6)), i % 64), F.lit(0)) == 0)
    text = F.when(F.col(bits).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias(c) if c.lower() == "text" else F.col(f"`{c}`")
               for c in docs.columns if not (counts and c.lower() in ("n_lines", "n_dropped"))]
    if counts:
        dropped = F.aggregate(bits, F.lit(0).cast("bigint"), lambda total, word: total + F.bit_count(word))
        columns += [F.coalesce(F.size(lines), F.lit(1)).cast("bigint").alias("n_lines"),
                    F.coalesce(dropped, F.lit(0)).cast("bigint").alias("n_dropped")]
    return marked.select(*columns)


def line_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many went, and a digest of the text left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
