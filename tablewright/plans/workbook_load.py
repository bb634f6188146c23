"""Typed loading of zipped order-line workbooks.

Each landed file is a ZIP archive holding one ``.xlsx`` workbook (metadata
members under ``__MACOSX`` and other files are ignored).  Row 1 of the first
sheet names the columns; every later row is one order line.  Cells are typed
by column: ids and quantity as whole numbers; ``order_date`` from a serial
day number of the 1900 date system (serial 25569 is 1970-01-01); and
``order_time`` from a fraction of a day, written ``HH:MM:SS`` and rounded
to the nearest second.  Prices are rounded to cents and text is kept exactly
as stored.  Files that cannot be decoded are set aside with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.sales_analysis import ORDER_LINE_COLUMNS
from tablewright.sources.workbooks import decode_workbooks, decoded_problems

LOADED_COLUMNS = ["source_path", "member", "sheet_row"] + ORDER_LINE_COLUMNS

# Day 0 of the 1900 date system as spreadsheets count it.
SERIAL_DAY_ZERO = "1899-12-30"

_WHOLE_RE = r"^-?[0-9]+\z"


def _whole(text: Column, type_name: str) -> Column:
    direct = text.try_cast(type_name)
    rounded = F.round(text.try_cast("double")).try_cast(type_name)
    return F.when(text.rlike(_WHOLE_RE), direct).otherwise(rounded)


def _serial_date(text: Column) -> Column:
    """NULL for text that is no number or lies outside the years 1 to 9999."""
    days = F.floor(text.try_cast("double")).try_cast("int")
    return F.when(days.between(-693_593, 2_958_465), F.date_add(F.lit(SERIAL_DAY_ZERO).cast("date"), days))


def _day_fraction_clock(text: Column) -> Column:
    value = text.try_cast("double")
    seconds = F.pmod(F.round((value - F.floor(value)) * F.lit(86400)).cast("int"), F.lit(86400))
    return F.when(value.isNotNull(), F.format_string(
        "%02d:%02d:%02d", (seconds / 3600).cast("int"), ((seconds / 60) % 60).cast("int"),
        (seconds % 60).cast("int")))


def _cents(text: Column) -> Column:
    return F.round(text.try_cast("decimal(38,10)"), 2).try_cast("decimal(12,2)")


def type_order_lines(decoded: DataFrame) -> DataFrame:
    """Typed order lines from decoded raw cells (problem rows left out)."""
    rows = decoded.where(F.col("problem").isNull())
    typed = {
        "order_details_id": _whole(F.col("order_details_id"), "bigint"),
        "order_id": _whole(F.col("order_id"), "bigint"),
        "pizza_id": F.col("pizza_id"),
        "quantity": _whole(F.col("quantity"), "int"),
        "order_date": _serial_date(F.col("order_date")),
        "order_time": _day_fraction_clock(F.col("order_time")),
        "unit_price": _cents(F.col("unit_price")),
        "total_price": _cents(F.col("total_price")),
        "pizza_size": F.col("pizza_size"),
        "pizza_category": F.col("pizza_category"),
        "pizza_ingredients": F.col("pizza_ingredients"),
        "pizza_name": F.col("pizza_name"),
    }
    return rows.select("source_path", "member", "sheet_row",
                       *[expr.alias(name) for name, expr in typed.items()])


def load_order_workbooks(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """The typed order-line table from a listing of landed archives."""
    return type_order_lines(decode_workbooks(files, ORDER_LINE_COLUMNS, partitions))


def unreadable_workbook_archives(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """Landed files that cannot be decoded: path, listed length, reason."""
    decoded = decode_workbooks(files, ORDER_LINE_COLUMNS, partitions)
    return decoded_problems(decoded, files)


def run_load_order_workbooks(spark: SparkSession, files_path: str, output_path: str,
                             quarantine_path: str, work_dir: str,
                             partitions: int | None = None) -> DataFrame:
    """Batch job: decode every landed archive once, then write the typed
    order-line table and the quarantine of unreadable files.

    The decoded cells are written once to ``work_dir`` so the archives are
    decoded a single time for both outputs.  Outputs replace what was at
    their locations, so a rerun after a stop writes the same rows.
    """
    files = spark.read.parquet(files_path)
    decoded_path = f"{work_dir}/decoded"
    decode_workbooks(files, ORDER_LINE_COLUMNS, partitions).write.mode("overwrite").parquet(decoded_path)
    decoded = spark.read.parquet(decoded_path)
    decoded_problems(decoded, files).write.mode("overwrite").parquet(quarantine_path)
    type_order_lines(decoded).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)
