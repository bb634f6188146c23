"""Expanding ZIP archives held in a DataFrame, inside Spark tasks.

Input rows carry one whole archive each (``path``, ``length``, ``content``),
as ``spark.read.format("binaryFile")`` or a table of landed files gives
them.  Each task opens its archives in memory with the standard ``zipfile``
module and emits one row per member; nothing is written to local disk.
Archives that cannot be opened yield a problem row instead, so they can be
quarantined.
"""

from __future__ import annotations

import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.sources.tables import spread

# The task functions below run in Python workers, which need not have this
# package installed: they are shipped with the job by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# What reading damaged or encrypted archives raises.
READ_ERRORS = (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, lzma.LZMAError, OSError, EOFError,
               NotImplementedError, RuntimeError, ValueError)

MEMBER_SCHEMA = "path string, member string, uncompressed_size bigint, content binary, problem string"

_MEMBER_ARROW = pa.schema([
    ("path", pa.string()), ("member", pa.string()), ("uncompressed_size", pa.int64()),
    ("content", pa.binary()), ("problem", pa.string())])


def open_archive(content: bytes) -> zipfile.ZipFile:
    """Open ZIP bytes, checking the central directory can be read."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    archive.infolist()
    return archive


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One batch per member, so that a task holds one member at a time."""

    def row(path, member, size, content, problem):
        return pa.RecordBatch.from_pylist([dict(zip(
            _MEMBER_ARROW.names, (path, member, size, content, problem)))], schema=_MEMBER_ARROW)

    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            try:
                archive = open_archive(content.as_py() or b"")
            except READ_ERRORS as exc:
                yield row(path, None, None, None, f"not a readable ZIP archive: {exc}")
                continue
            for info in archive.infolist():
                if info.is_dir():
                    continue
                try:
                    found = row(path, info.filename, info.file_size, archive.read(info), None)
                except READ_ERRORS as exc:
                    found = row(path, info.filename, info.file_size, None, f"unreadable member: {exc}")
                yield found


def archive_members(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per file member of every archive.

    ``problem`` is set, and ``content`` NULL, for a member that cannot be read
    (damaged or encrypted) and, with ``member`` NULL, for an archive that
    cannot be opened.

    ``partitions`` spreads the archives over that many tasks first, which a
    table that packs many archives into one row group needs for parallelism.
    """
    files = files.select("path", "content")
    if partitions:
        files = spread(files, partitions)
    return files.mapInArrow(_members, MEMBER_SCHEMA)


def list_archive_members(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """Members of the archives that can be opened: path, member, size, bytes."""
    return readable_members(archive_members(files, partitions))


def readable_members(members: DataFrame) -> DataFrame:
    """The readable rows among expanded ``members``."""
    return members.where(F.col("problem").isNull()).drop("problem")


def unreadable_archives(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """Archives and members that cannot be read: path, listed length, member
    (NULL for a whole archive) and the reason."""
    return problems_of(archive_members(files, partitions), files)


def problems_of(members: DataFrame, files: DataFrame) -> DataFrame:
    """The unreadable rows among expanded ``members``, with each file's listed length."""
    return members.where(F.col("problem").isNotNull()).join(files.select("path", "length"), "path").select(
        "path", "length", "member", F.col("problem").alias("reason"))
