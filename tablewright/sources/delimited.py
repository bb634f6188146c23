"""Delimited text files of any format, read by many tasks per file.

Quoted fields may hold line ends, so a line by itself doesn't tell whether it
begins a record.  What a line does to the state "inside a quoted field" can be
told, though, for either state before it.  Chaining these steps over the blocks
of a file gives the state at the start of each block.  The blocks are then
parsed independently, and only the records that cross a border are put together
from their pieces.

The files are read twice.  Between the reads, one small row per block travels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.session import new_run_dir


@dataclass(frozen=True)
class Format:
    """How the records of a file are written.

    ``escape`` stands before a quote, or before itself, inside a quoted field.
    If it equals ``quote``, inner quotes are doubled.  The first
    ``header_lines`` lines of each file are skipped; they must lie in its first
    block.
    """

    separator: str = ","
    quote: str = '"'
    escape: str = '"'
    line_end: str = "\n"
    header_lines: int = 1

    @property
    def doubled(self) -> bool:
        return self.escape == self.quote

    def patterns(self) -> tuple[str, str]:
        """Patterns of lines that end inside a quoted field, if they begin outside or inside one."""
        s, q, e = (re.escape(c) for c in (self.separator, self.quote, self.escape))
        if self.doubled:
            inner, other, first = f"(?:[^{q}]|{q}{q})*", f"[^{s}]", f"[^{q}{s}]"
            to_end = inner
        else:
            inner, other, first = f"(?:[^{q}{e}]|{e}.)*", f"(?:[^{s}{e}]|{e}.)", f"(?:[^{q}{s}{e}]|{e}.)"
            to_end = f"{inner}{e}?"
        plain = f"(?:{first}{other}*)?"
        opened = f"(?:(?:{q}{inner}{q})?{plain}{s})*{q}{to_end}"
        return rf"(?s)\A{opened}\z", rf"(?s)\A(?:{to_end}|{inner}{q}{plain}{s}{opened})\z"


def _chain(outside: np.ndarray, inside: np.ndarray, start: bool) -> np.ndarray:
    """The state before each line and after the last, from where each line leads from either state."""
    n = len(outside)
    settles = np.concatenate([[True], outside == inside])
    value = np.concatenate([[start], outside])
    flips = np.concatenate([[0], np.cumsum(outside & ~inside)])
    last = np.maximum.accumulate(np.where(settles, np.arange(n + 1), 0))
    return value[last] ^ ((flips - flips[last]) % 2).astype(bool)


def _runs(batches: Iterator[pa.RecordBatch], header_lines: int) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Rows of one block at a time, without header lines, and whether the block is new."""
    block, seen = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        path, start = batch.column("path"), batch.column("block")
        changed = pc.or_(pc.not_equal(path.slice(1), path.slice(0, len(path) - 1)),
                         pc.not_equal(start.slice(1), start.slice(0, len(start) - 1)))
        cuts = [0, *(np.flatnonzero(changed.to_numpy(zero_copy_only=False)) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            name = path[low].as_py(), start[low].as_py()
            new = name != block
            block, seen = name, 0 if new else seen
            skip = min(max(0, header_lines - seen), high - low) if name[1] == 0 else 0
            seen += high - low
            yield new, batch.slice(low + skip, high - low - skip)


def _physical_lines(spark: SparkSession, path: str, written: Format) -> DataFrame:
    return spark.read.option("lineSep", written.line_end).text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), "value",
        (F.col("_metadata.file_block_length") < F.col("_metadata.file_size")).alias("divided"))


def _leads_to(lines: pa.Array, written: Format) -> tuple[np.ndarray, np.ndarray]:
    """Whether each line ends inside a quoted field, if it begins outside or inside one."""
    return tuple(pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
                 for pattern in written.patterns())


def opened_blocks(lines: DataFrame, written: Format) -> DataFrame:
    """The blocks, as ``path`` and ``block``, that begin inside a quoted field."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(state: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in state], ["path", "block", "outside", "inside"])

        state = None
        for new, part in _runs(batches, written.header_lines):
            if new:
                if state:
                    yield row(state)
                state = None
            if part.num_rows:
                state = state or [part.column("path")[0].as_py(), part.column("block")[0].as_py(), False, True]
                leads = _leads_to(part.column("value"), written)
                state[2:] = [bool(_chain(*leads, before)[-1]) for before in state[2:]]
        if state:
            yield row(state)

    blocks = lines.where("divided").select("path", "block", "value").mapInArrow(
        run, "path string, block bigint, outside boolean, inside boolean")
    # A block that leads to the same state from either one settles it; the others keep or flip it.
    ordered = Window.partitionBy("path").orderBy("block")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    flips = F.sum((F.col("outside") & ~F.col("inside")).cast("int")).over(ordered)
    settled = F.when(F.col("outside") == F.col("inside"), F.struct("block", "outside", "flips"))
    chained = blocks.withColumn("flips", flips).select(
        "path", "block", F.coalesce(F.max("flips").over(earlier), F.lit(0)).alias("flips"),
        F.max(settled).over(earlier).alias("settled"))
    since = F.col("flips") - F.coalesce("settled.flips", F.lit(0))
    return chained.where((since % 2 == 1) != F.coalesce("settled.outside", F.lit(False))).select("path", "block")


def _parse(records: pa.Array, names: list[str], written: Format) -> pa.RecordBatch:
    """The fields of whole records as strings.  A record with another number of fields goes to ``rejected``."""
    rejected = []

    def reject(row: csv.InvalidRow) -> str:
        rejected.append(row.text)
        return "skip"

    # The text ends with a line end; without one, the parser takes an empty last field for a quoted one.
    lines = pa.concat_arrays([records, pa.array([""], records.type)])
    text = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(lines)], pa.int32()), lines), "\n")[0].as_buffer()
    columns = [pa.array([], pa.string())] * len(names)
    if len(records):
        table = csv.read_csv(
            pa.BufferReader(text),
            csv.ReadOptions(use_threads=False, block_size=text.size + 1, column_names=names),
            csv.ParseOptions(delimiter=written.separator, quote_char=written.quote, double_quote=written.doubled,
                             escape_char=False if written.doubled else written.escape, newlines_in_values=True,
                             ignore_empty_lines=len(names) > 1, invalid_row_handler=reject),
            csv.ConvertOptions(column_types=dict.fromkeys(names, pa.string()), null_values=[""],
                               strings_can_be_null=True, quoted_strings_can_be_null=False))
        columns = [c.combine_chunks() for c in table.columns]
    nothing = pa.nulls(len(rejected), pa.string())
    columns = [pa.concat_arrays([c, nothing]) for c in columns]
    lost = pa.concat_arrays([pa.nulls(len(columns[0]) - len(rejected), pa.string()), pa.array(rejected, pa.string())])
    return pa.RecordBatch.from_arrays([*columns, lost], [*names, "rejected"])


def _cut(lines: DataFrame, names: list[str], written: Format) -> DataFrame:
    """Parse each block; records that cross its borders come out as pieces of text.

    ``lines`` has ``opened`` for blocks that begin inside a quoted field.
    ``piece`` is 'end' for the end (or middle) of a record that began in an
    earlier block and 'start' for one that goes on in the next.  ``closed``
    tells whether the record ends with the piece.
    """
    line_end = written.line_end

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def whole(records: pa.Array) -> pa.RecordBatch:
            parsed = _parse(records, names, written)
            n = parsed.num_rows
            return pa.RecordBatch.from_arrays(
                [*parsed.columns, pa.nulls(n, pa.string()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.string()),
                 pa.nulls(n, pa.bool_())], fields)

        def piece(place: tuple, kind: str, parts: list[str], closed: bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [*[pa.nulls(1, pa.string())] * len(names), pa.array([line_end.join(parts)]), pa.array([place[0]]),
                 pa.array([place[1]]), pa.array([kind]), pa.array([closed])], fields)

        fields = [*names, "rejected", "path", "block", "piece", "closed"]
        place, inside, parts, kind = None, False, [], None
        for new, part in _runs(batches, written.header_lines):
            if new and parts:
                yield piece(place, kind, parts, False)
            if new:
                place, inside, parts, kind = None, False, [], "start"
            if not part.num_rows:
                continue
            if place is None:
                place = part.column("path")[0].as_py(), part.column("block")[0].as_py()
                inside = part.column("opened")[0].as_py()
                kind = "end" if inside else "start"
            value = part.column("value")
            state = _chain(*_leads_to(value, written), inside)
            inside = bool(state[-1])
            begins = np.flatnonzero(~state[:-1])
            goes_on = int(begins[0]) if len(begins) else len(value)
            parts += value.slice(0, goes_on).to_pylist()
            if not len(begins):
                # Still inside the same field, or just out of it at the end of this portion.
                if not inside:
                    yield piece(place, kind, parts, True) if kind == "end" else whole(pa.array([line_end.join(parts)]))
                    parts, kind = [], "start"
                continue
            if parts:
                yield piece(place, kind, parts, True) if kind == "end" else whole(pa.array([line_end.join(parts)]))
            parts, kind = [], "start"
            if inside:
                parts, begins = value.slice(int(begins[-1])).to_pylist(), begins[:-1]
                value = value.slice(0, len(value) - len(parts))
            if len(begins):
                bounds = pa.array([*begins.tolist(), len(value)], pa.int32())
                yield whole(pc.binary_join(pa.ListArray.from_arrays(bounds, value), line_end))
        if parts:
            yield piece(place, kind, parts, False)

    columns = ", ".join(f"`{n}` string" for n in names)
    return lines.select("path", "block", "value", "opened").mapInArrow(
        run, f"{columns}, rejected string, path string, block bigint, piece string, closed boolean")


def _join_pieces(cut: DataFrame, names: list[str], written: Format) -> DataFrame:
    """Records that cross block borders, put together and parsed."""
    order = F.struct("block", F.col("piece") == "start")
    number = F.count_if(F.col("piece") == "start").over(Window.partitionBy("path").orderBy(order))
    whole = (cut.where("piece IS NOT NULL").withColumn("number", number).groupBy("path", "number")
             .agg(F.sort_array(F.collect_list(F.struct(order.alias("at"), F.col("rejected").alias("text")))).alias("parts"),
                  F.max("closed").alias("closed"))
             .select(F.array_join("parts.text", written.line_end).alias("record"), "closed"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            closed = batch.column("closed")
            yield _parse(batch.column("record").filter(closed), names, written)
            open_ended = batch.column("record").filter(pc.invert(closed))
            nothing = pa.nulls(len(open_ended), pa.string())
            yield pa.RecordBatch.from_arrays([*[nothing] * len(names), open_ended], [*names, "rejected"])

    return whole.mapInArrow(run, ", ".join(f"`{n}` string" for n in [*names, "rejected"]))


def read_records(spark: SparkSession, path: str, names: list[str], written: Format) -> DataFrame:
    """All records under ``path``: their fields as strings, by position, and ``rejected``.

    An empty field is NULL without quotes and '' with them; all other text stays
    as written.  ``rejected`` holds the text of a record that has another
    number of fields, or whose last quote never closes; its fields are NULL.
    Blank lines between records are skipped.
    """
    lines = _physical_lines(spark, path, written)
    opened = opened_blocks(lines, written).withColumn("opened", F.lit(True))
    # A row for some of the blocks, each of which stands for megabytes of text.  The
    # join must keep the order of the lines, which a shuffle would not.
    marked = lines.join(F.broadcast(opened), ["path", "block"], "left").withColumn("opened", F.coalesce("opened", F.lit(False)))
    stored = new_run_dir(spark, "delimited-records")
    _cut(marked, names, written).write.parquet(stored)
    cut = spark.read.parquet(stored)
    return cut.where("piece IS NULL").select(*names, "rejected").unionByName(_join_pieces(cut, names, written))


def typed(records: DataFrame, schema: T.StructType) -> DataFrame:
    """The records that were not rejected, in the types of ``schema``.

    What is not a number of its column's type gives NULL, and so does a number
    that is not finite.
    """
    def column(field: T.StructField) -> F.Column:
        value = F.col(field.name).try_cast(field.dataType)
        if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            value = F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)
        return value.alias(field.name)

    return records.where("rejected IS NULL").select(*map(column, schema.fields))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, written: Format = Format()) -> DataFrame:
    """The typed table under ``path``; fields map to the columns of ``schema`` by position."""
    return typed(read_records(spark, path, schema.fieldNames(), written), schema)
