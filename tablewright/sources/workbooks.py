"""Decoding XLSX workbooks inside Spark tasks.

A workbook is a ZIP of XML parts.  The first sheet is located through
``xl/workbook.xml`` and its relationships, shared strings are read once per
workbook, and the sheet is streamed with ``iterparse`` so a large sheet is
never held as a tree.  The decoder emits raw cell text per wanted header:
numbers as written in the file, shared and inline strings resolved.  Typing
is left to Spark expressions afterwards.

Rows come out of ``mapInArrow`` in bounded batches; a workbook that cannot
be decoded yields one problem row naming the archive and the reason.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.sources.archives import READ_ERRORS, open_archive
from tablewright.sources.tables import spread

# The task functions below run in Python workers, which need not have this
# package installed: they are shipped with the job by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

BATCH_ROWS = 10000


class WorkbookError(Exception):
    """The bytes are not a readable workbook."""


def _text_of(element) -> str:
    """Concatenated ``t`` text of an ``si`` or ``is`` element, skipping
    phonetic (``rPh``) runs."""
    parts = []

    def walk(node):
        if node.tag == f"{_MAIN}rPh":
            return
        if node.tag == f"{_MAIN}t" and node.text:
            parts.append(node.text)
        for child in node:
            walk(child)

    walk(element)
    return "".join(parts)


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    names = set(book.namelist())
    if "xl/workbook.xml" not in names:
        raise WorkbookError("no xl/workbook.xml part")
    root = ElementTree.fromstring(book.read("xl/workbook.xml"))
    sheet = root.find(f"{_MAIN}sheets/{_MAIN}sheet")
    if sheet is None:
        raise WorkbookError("workbook lists no sheet")
    rel_id = sheet.get(f"{_REL}id")
    target = None
    if "xl/_rels/workbook.xml.rels" in names and rel_id:
        rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.iter(f"{_PKG_REL}Relationship"):
            if rel.get("Id") == rel_id:
                target = rel.get("Target")
    if target is None:
        target = "worksheets/sheet1.xml"
    path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    if path not in names:
        raise WorkbookError(f"sheet part {path} is missing")
    return path


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    out = []
    with book.open("xl/sharedStrings.xml") as part:
        for _, element in ElementTree.iterparse(part, events=("end",)):
            if element.tag == f"{_MAIN}si":
                out.append(_text_of(element))
                element.clear()
    return out


_COLUMN_RE = re.compile(r"([A-Z]+)")


def _column_index(ref: str | None, fallback: int) -> int:
    if not ref:
        return fallback
    m = _COLUMN_RE.match(ref)
    if not m:
        return fallback
    n = 0
    for ch in m.group(1):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _cell_text(cell, strings: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        inline = cell.find(f"{_MAIN}is")
        return None if inline is None else _text_of(inline)
    value = cell.find(f"{_MAIN}v")
    if value is None or value.text is None:
        return None
    if kind == "s":
        return strings[int(value.text)]
    return value.text


def sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """(row number, {column index: raw text}) for every row of the first sheet."""
    try:
        book = zipfile.ZipFile(io.BytesIO(content))
        sheet = _first_sheet_path(book)
        strings = _shared_strings(book)
        with book.open(sheet) as part:
            row_no = 0
            for _, element in ElementTree.iterparse(part, events=("end",)):
                if element.tag != f"{_MAIN}row":
                    continue
                row_no = int(element.get("r", row_no + 1))
                cells = {}
                for pos, cell in enumerate(element.iter(f"{_MAIN}c")):
                    text = _cell_text(cell, strings)
                    if text is not None:
                        cells[_column_index(cell.get("r"), pos)] = text
                element.clear()
                yield row_no, cells
    except WorkbookError:
        raise
    except (*READ_ERRORS, ElementTree.ParseError, KeyError, IndexError) as exc:
        raise WorkbookError(f"{type(exc).__name__}: {exc}") from exc


def is_workbook_member(name: str) -> bool:
    """A '.xlsx' member outside any '__MACOSX' folder."""
    parts = name.split("/")
    return name.endswith(".xlsx") and "__MACOSX" not in parts


def _decoder(headers: Sequence[str]):
    schema = pa.schema([("source_path", pa.string()), ("member", pa.string()),
                        ("sheet_row", pa.int32()), ("problem", pa.string())]
                       + [(h, pa.string()) for h in headers])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = {name: [] for name in schema.names}

        def flush():
            nonlocal out
            batch = pa.RecordBatch.from_pydict(out, schema=schema)
            out = {name: [] for name in schema.names}
            return batch

        def problem(path, member, reason):
            out["source_path"].append(path)
            out["member"].append(member)
            out["sheet_row"].append(None)
            out["problem"].append(reason)
            for h in headers:
                out[h].append(None)

        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                try:
                    archive = open_archive(contents[i].as_py() or b"")
                    members = [m for m in archive.infolist()
                               if not m.is_dir() and is_workbook_member(m.filename)]
                except READ_ERRORS as exc:
                    problem(path, None, f"not a readable ZIP archive: {exc}")
                    continue
                for info in members:
                    # The first pass only finds out whether the whole sheet can
                    # be read, so that its rows need not be held for that.
                    try:
                        workbook = archive.read(info)
                        for _ in sheet_rows(workbook):
                            pass
                    except (WorkbookError, *READ_ERRORS) as exc:
                        problem(path, info.filename, f"unreadable workbook: {exc}")
                        continue
                    rows = sheet_rows(workbook)
                    _, titles = next(rows, (0, {}))
                    names = {v: k for k, v in titles.items()}
                    positions = [names.get(h) for h in headers]
                    for row_no, cells in rows:
                        out["source_path"].append(path)
                        out["member"].append(info.filename)
                        out["sheet_row"].append(row_no)
                        out["problem"].append(None)
                        for h, pos in zip(headers, positions):
                            out[h].append(None if pos is None else cells.get(pos))
                        if len(out["source_path"]) >= BATCH_ROWS:
                            yield flush()
        yield flush()

    return decode, schema


def decode_workbooks(files: DataFrame, headers: Sequence[str],
                     partitions: int | None = None) -> DataFrame:
    """Raw cell text of every data row of every workbook in the archives.

    Output: ``source_path``, ``member``, ``sheet_row``, ``problem`` and one
    string column per header.  Row 1 of the sheet names the columns; values
    go to ``headers`` by name.  A row with ``problem`` set reports an archive
    or workbook that could not be decoded.
    """
    decode, schema = _decoder(list(headers))
    files = files.select("path", "content")
    if partitions:
        files = spread(files, partitions)
    ddl = ", ".join(f"`{f.name}` {'int' if f.name == 'sheet_row' else 'string'}"
                    for f in schema)
    return files.mapInArrow(decode, ddl)


def decoded_problems(decoded: DataFrame, files: DataFrame) -> DataFrame:
    """One row per file with a decoding problem: path, listed length, reason."""
    bad = (decoded.where(F.col("problem").isNotNull())
           .groupBy("source_path").agg(F.min("problem").alias("reason")))
    return bad.join(files.select("path", "length"), bad.source_path == files.path) \
        .select("path", "length", "reason")
