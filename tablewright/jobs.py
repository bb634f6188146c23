"""Entry points: each job reads its tables from a data folder and returns
its result as a lazy DataFrame (or, for jobs that write, the written table).

``data_dir`` is a folder holding one ``<table>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans import property_cleaning as pc
from tablewright.plans import property_load as pl
from tablewright.plans import sales_analysis as sa
from tablewright.plans import order_cleaning, sale_review, sale_store, sales_report, shop_month
from tablewright.plans import baskets, daily_sales, forecast, parcels, seating
from tablewright.plans import feed as fd
from tablewright.plans import workbook_load as wl
from tablewright.sources import archives
from tablewright.session import ensure_utc, new_run_dir
from tablewright.sources.tables import (
    read_table,
    read_text_lines,
    stream_table,
    table_path,
    write_table,
)
from tablewright.streaming import feed as feed_stream
from tablewright.streaming import closing, landing, sketches, visits


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "property_sales")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "pizza_order_lines")


# ------------------------------------------------------- property sales

def blank_to_null_property_sales(spark, data_dir):
    return pc.blank_to_null_property_sales(_sales(spark, data_dir))


def parse_sale_dates(spark, data_dir):
    return pc.parse_sale_dates(_sales(spark, data_dir))


def fill_property_addresses(spark, data_dir):
    return pc.fill_property_addresses(_sales(spark, data_dir))


def fill_candidates(spark, data_dir):
    return pc.property_fill_candidates(_sales(spark, data_dir))


def unfilled_addresses(spark, data_dir):
    return pc.unfilled_addresses(_sales(spark, data_dir))


def conflicting_parcel_addresses(spark, data_dir):
    return pc.conflicting_parcel_addresses(_sales(spark, data_dir))


def parcel_address_pairs(spark, data_dir):
    return pc.parcel_address_pairs(_sales(spark, data_dir))


def split_property_address(spark, data_dir):
    return pc.split_property_address(_sales(spark, data_dir))


def split_owner_address(spark, data_dir):
    return pc.split_owner_address(_sales(spark, data_dir))


def soldasvacant_counts(spark, data_dir):
    return pc.soldasvacant_counts(_sales(spark, data_dir))


def soldasvacant_recode_preview(spark, data_dir):
    return pc.soldasvacant_recode_preview(_sales(spark, data_dir))


def recode_sold_as_vacant(spark, data_dir):
    return pc.recode_sold_as_vacant(_sales(spark, data_dir))


def find_duplicate_sales(spark, data_dir):
    return pc.find_duplicate_sales(_sales(spark, data_dir))


def clean_property_sales(spark, data_dir, output_path=None):
    """Run the cleaning job; the clean table goes to ``output_path``
    (by default a fresh folder under the checkpoint root)."""
    output_path = output_path or f"{new_run_dir(spark, 'clean-property-sales-out')}/clean"
    return pc.run_clean_property_sales(spark, table_path(data_dir, "property_sales"), output_path)


def parcel_sale_history(spark, data_dir):
    return pc.parcel_sale_history(_sales(spark, data_dir))


def cleaning_audit(spark, data_dir):
    return pc.cleaning_audit(_sales(spark, data_dir))


def check_property_constraints(spark, data_dir):
    return pc.check_property_constraints(_sales(spark, data_dir))


def enforce_unique_legalreference(spark, data_dir):
    return pc.enforce_unique_legalreference(_sales(spark, data_dir))


def property_missing_counts(spark, data_dir):
    return pc.property_missing_counts(_sales(spark, data_dir))


def property_describe_numeric(spark, data_dir):
    return pc.property_describe_numeric(_sales(spark, data_dir))


def approx_median_saleprice_by_year(spark, data_dir):
    return pc.approx_median_saleprice_by_year(_sales(spark, data_dir))


# --------------------------------------------------------- order lines

def add_calendar_parts(spark, data_dir):
    return sa.add_calendar_parts(_lines(spark, data_dir))


def busiest_months(spark, data_dir):
    return sa.busiest_months(_lines(spark, data_dir))


def busiest_weekdays(spark, data_dir):
    return sa.busiest_weekdays(_lines(spark, data_dir))


def busiest_hours(spark, data_dir):
    return sa.busiest_hours(_lines(spark, data_dir))


def units_by_hour(spark, data_dir):
    return sa.units_by_hour(_lines(spark, data_dir))


def peak_period_units(spark, data_dir):
    return sa.peak_period_units(_lines(spark, data_dir))


def friday_hour_units(spark, data_dir):
    return sa.day_hour_units(_lines(spark, data_dir), "Friday")


def weekday_hour_units(spark, data_dir):
    return sa.weekday_hour_units(_lines(spark, data_dir))


def quantity_distribution(spark, data_dir):
    return sa.quantity_distribution(_lines(spark, data_dir))


def units_by_category(spark, data_dir):
    return sa.units_by_category(_lines(spark, data_dir))


def best_sellers_by_name(spark, data_dir):
    return sa.sellers(_lines(spark, data_dir), "pizza_name", best=True)


def worst_sellers_by_name(spark, data_dir):
    return sa.sellers(_lines(spark, data_dir), "pizza_name", best=False)


def best_sellers_by_id(spark, data_dir):
    return sa.sellers(_lines(spark, data_dir), "pizza_id", best=True)


def worst_sellers_by_id(spark, data_dir):
    return sa.sellers(_lines(spark, data_dir), "pizza_id", best=False)


def overall_order_value(spark, data_dir):
    return sa.overall_order_value(_lines(spark, data_dir))


def monthly_sales(spark, data_dir):
    return sa.monthly_sales(_lines(spark, data_dir))


def monthly_sales_by_year(spark, data_dir):
    return sa.monthly_sales_by_year(_lines(spark, data_dir))


def order_value_by_year(spark, data_dir):
    return sa.order_value_by_year(_lines(spark, data_dir))


def approx_distinct_orders_by_month(spark, data_dir):
    return sa.approx_distinct_orders_by_month(_lines(spark, data_dir))


def approx_order_line_quartiles(spark, data_dir):
    return sa.approx_order_line_quartiles(_lines(spark, data_dir))


def order_lines_schema_profile(spark, data_dir):
    return sa.order_lines_schema_profile(_lines(spark, data_dir))


def order_lines_null_counts(spark, data_dir):
    return sa.order_lines_null_counts(_lines(spark, data_dir))


def order_lines_duplicate_count(spark, data_dir):
    return sa.order_lines_duplicate_count(_lines(spark, data_dir))


def order_lines_describe(spark, data_dir):
    return sa.order_lines_describe(_lines(spark, data_dir))


def order_lines_preview(spark, data_dir):
    return sa.order_lines_preview(_lines(spark, data_dir))


def discounted_order_lines(spark, data_dir):
    return sa.discounted_order_lines(_lines(spark, data_dir))


def best_sellers_any_spelling(spark, data_dir):
    return sa.best_sellers_any_spelling(_lines(spark, data_dir))


def pizza_name_variants(spark, data_dir):
    return sa.pizza_name_variants(_lines(spark, data_dir))


def pizzas_bought_together(spark, data_dir):
    return baskets.pizzas_bought_together(_lines(spark, data_dir), read_table(spark, data_dir, "pizza_menu"))


def forecast_hourly_units(spark, data_dir):
    return forecast.forecast_hourly_units(_lines(spark, data_dir))


def order_dates_describe(spark, data_dir):
    return sa.order_dates_describe(_lines(spark, data_dir), _feed(spark, data_dir), read_table(spark, data_dir, "table_visits"))


def clean_order_lines(spark, data_dir, output_dir=None):
    """Clean the order-line table; the clean table and the list of lines that
    still lack a value go under ``output_dir``."""
    out = output_dir or new_run_dir(spark, "clean-order-lines")
    return order_cleaning.run_clean_order_lines(
        spark, table_path(data_dir, "pizza_order_lines"), table_path(data_dir, "pizza_menu"),
        f"{out}/order_lines", f"{out}/incomplete_lines")


def shop_report(spark, data_dir):
    return shop_month.shop_report(_feed(spark, data_dir), read_table(spark, data_dir, "table_visits"))


def seat_utilization_by_hour(spark, data_dir):
    return seating.seat_utilization_by_hour(read_table(spark, data_dir, "table_visits"))


def parcel_register(spark, data_dir):
    return parcels.parcel_register(pc.clean_property_sales(_sales(spark, data_dir)))


def repeat_sale_price_index(spark, data_dir):
    return parcels.repeat_sale_price_index(pc.clean_property_sales(_sales(spark, data_dir)))


def near_duplicate_sales(spark, data_dir):
    return sale_review.near_duplicate_sales(_sales(spark, data_dir))


def assessment_ratios(spark, data_dir):
    return sale_review.assessment_ratios(pc.clean_property_sales(_sales(spark, data_dir)))


# ------------------------------------------------- property CSV exports

def _csv_lines(spark, data_dir):
    return read_table(spark, data_dir, "property_sale_csv")


def load_property_sales_csv(spark, data_dir, output_dir=None):
    """Run the CSV load; typed table, quarantine and report go under ``output_dir``."""
    out = output_dir or new_run_dir(spark, "load-property-csv")
    return pl.run_load_property_sales_csv(
        spark, table_path(data_dir, "property_sale_csv"), f"{out}/property_sales",
        f"{out}/rejected_lines", f"{out}/malformed_numbers", f"{out}/work")


def load_property_csv_files(spark, csv_path, output_dir):
    """Load CSV export files (a folder or glob of them) into the typed sale
    table, with quarantine and report, under ``output_dir``."""
    lines_path = f"{output_dir}/landed_lines"
    write_table(read_text_lines(spark, csv_path), lines_path)
    return pl.run_load_property_sales_csv(
        spark, lines_path, f"{output_dir}/property_sales", f"{output_dir}/rejected_lines",
        f"{output_dir}/malformed_numbers", f"{output_dir}/work")


def property_csv_rejects(spark, data_dir):
    return pl.rejected_lines(_csv_lines(spark, data_dir))


def property_csv_malformed_numbers(spark, data_dir):
    return pl.malformed_numbers(_csv_lines(spark, data_dir))


def merge_csv_batch_into_clean_sales(spark, data_dir, output_dir=None, clean_path=None):
    """Upsert the CSV batch into the clean sale table at ``clean_path``.

    Without that table, the held sale records are cleaned first.
    """
    out = output_dir or new_run_dir(spark, "merge-csv-batch")
    held = table_path(data_dir, "property_sales")
    if clean_path is None:
        clean_path = f"{out}/clean_before"
        write_table(pc.clean_property_sales(spark.read.parquet(held)), clean_path)
    return pl.run_merge_csv_batch(
        spark, held, clean_path, table_path(data_dir, "property_sale_csv"),
        f"{out}/records", f"{out}/clean", f"{out}/rejected_lines", f"{out}/work")


def merge_csv_batch_into_sale_store(spark, data_dir, store=None):
    """Upsert the CSV batch into the bucketed store in the folder ``store`` and
    return its clean sales.

    Without a store, one is made from the held sale records first.
    """
    if store is None:
        store = new_run_dir(spark, "sale-store")
        sale_store.create_store(_sales(spark, data_dir), store)
    sale_store.merge_into_store(spark, store, pl.load_property_sales(_csv_lines(spark, data_dir)))
    return sale_store.stored_clean_sales(spark, store)


# ------------------------------------------------ order-line workbooks

def _files(spark, data_dir):
    return read_table(spark, data_dir, "order_workbook_files")


def _spread(spark):
    return spark.sparkContext.defaultParallelism


def list_archive_members(spark, data_dir, output_dir=None):
    """Expand the archives once; the members, and the list of what cannot be
    read with the reasons, go under ``output_dir``."""
    out = output_dir or new_run_dir(spark, "archive-members")
    files = _files(spark, data_dir)
    expanded = write_table(archives.archive_members(files, _spread(spark)), f"{out}/expanded")
    write_table(archives.problems_of(expanded, files), f"{out}/unreadable")
    return archives.readable_members(expanded)


def unreadable_workbook_archives(spark, data_dir):
    return wl.unreadable_workbook_archives(_files(spark, data_dir), _spread(spark))


def load_order_workbooks(spark, data_dir, output_dir=None):
    """Run the workbook load; the typed table and quarantine go under ``output_dir``."""
    ensure_utc(spark)
    out = output_dir or new_run_dir(spark, "load-order-workbooks")
    return wl.run_load_order_workbooks(
        spark, table_path(data_dir, "order_workbook_files"), f"{out}/order_lines",
        f"{out}/unreadable_files", f"{out}/work", _spread(spark))


def daily_product_sales(spark, data_dir, output_dir=None):
    """Daily sales from workbooks, order-line table and feed; the table and
    the list of unreadable files go under ``output_dir``."""
    ensure_utc(spark)
    out = output_dir or new_run_dir(spark, "daily-product-sales")
    return daily_sales.run_daily_product_sales(
        spark, table_path(data_dir, "order_workbook_files"), table_path(data_dir, "pizza_order_lines"),
        table_path(data_dir, "order_line_feed"), f"{out}/daily_sales", f"{out}/unreadable_files",
        f"{out}/work", _spread(spark))


# ------------------------------------------------------------ till feed

def _feed(spark, data_dir):
    ensure_utc(spark)
    return read_table(spark, data_dir, "order_line_feed")


def feed_delivery_audit(spark, data_dir):
    return fd.delivery_audit(_feed(spark, data_dir))


def late_lines_by_hour(spark, data_dir):
    return fd.late_lines_by_hour(_feed(spark, data_dir))


def merge_feed_into_order_lines(spark, data_dir, lines_path=None, output_path=None):
    """Upsert the feed into the order-line table at ``lines_path`` and write
    the result to ``output_path``, which must be another place."""
    held = spark.read.parquet(lines_path or table_path(data_dir, "pizza_order_lines"))
    merged = fd.merge_feed_into_order_lines(
        held, _feed(spark, data_dir), read_table(spark, data_dir, "pizza_menu"))
    return write_table(merged, output_path or new_run_dir(spark, "merge-feed"))


def ingest_order_feed_stream(spark, data_dir, run_dir=None):
    """Stream the feed into the current order-line table and return it."""
    ensure_utc(spark)
    run = run_dir or new_run_dir(spark, "feed-current-lines")
    feed_stream.run_current_lines(stream_table(spark, data_dir, "order_line_feed"),
                                  f"{run}/out", f"{run}/checkpoint")
    return feed_stream.current_order_lines(spark, f"{run}/out")


def _rollup(spark, data_dir, run_dir, name):
    ensure_utc(spark)
    run = run_dir or new_run_dir(spark, "feed-rollups")
    feed_stream.run_feed_rollups(stream_table(spark, data_dir, "order_line_feed"),
                                 f"{run}/out", f"{run}/checkpoint", [name])
    return f"{run}/out"


def stream_units_by_hour(spark, data_dir, run_dir=None):
    return feed_stream.units_by_hour(spark, _rollup(spark, data_dir, run_dir, "hourly"))


def stream_monthly_sales(spark, data_dir, run_dir=None):
    return feed_stream.monthly_sales(spark, _rollup(spark, data_dir, run_dir, "monthly"))


def stream_top_sellers(spark, data_dir, run_dir=None):
    return feed_stream.top_sellers(spark, _rollup(spark, data_dir, run_dir, "products"))


def late_feed_lines(spark, data_dir, run_dir=None, max_delay_seconds=3600):
    """Stream the feed and quarantine late deliveries; return the quarantine table."""
    ensure_utc(spark)
    run = run_dir or new_run_dir(spark, "feed-late-lines")
    query = feed_stream.start_late_quarantine(
        stream_table(spark, data_dir, "order_line_feed"), f"{run}/late_lines",
        f"{run}/checkpoint", max_delay_seconds)
    feed_stream.run_to_end(query)
    return spark.read.parquet(f"{run}/late_lines")


def stream_daily_closing(spark, data_dir, run_dir=None):
    """Stream the feed, close the days that are over, and return their totals."""
    ensure_utc(spark)
    run = run_dir or new_run_dir(spark, "daily-closing")
    closing.run_daily_closing(stream_table(spark, data_dir, "order_line_feed"), f"{run}/out", f"{run}/checkpoint")
    return closing.closed_days(spark, f"{run}/out")


def stream_visit_orders(spark, data_dir, run_dir=None):
    """Stream the visits and the feed together and return each party with its order."""
    ensure_utc(spark)
    run = run_dir or new_run_dir(spark, "visit-orders")
    visits.run_visit_orders(stream_table(spark, data_dir, "table_visits"), stream_table(spark, data_dir, "order_line_feed"),
                            f"{run}/out", f"{run}/checkpoint")
    return visits.visit_orders(spark, f"{run}/out")


def _sketches(spark, data_dir, run_dir):
    """Stream the order lines into a store of sketches and return its path."""
    ensure_utc(spark)
    run = run_dir or new_run_dir(spark, "sales-sketches")
    sketches.run_sketching(stream_table(spark, data_dir, "pizza_order_lines"), f"{run}/sketches", f"{run}/checkpoint")
    return f"{run}/sketches"


def sketched_orders_by_month(spark, data_dir, run_dir=None):
    return sketches.orders_by_month(spark, _sketches(spark, data_dir, run_dir))


def sketched_top_products(spark, data_dir, run_dir=None):
    return sketches.top_products(spark, _sketches(spark, data_dir, run_dir))


# ------------------------------------------------------ landing streams

def stream_load_order_workbooks(spark, data_dir, run_dir=None):
    ensure_utc(spark)
    run = run_dir or new_run_dir(spark, "workbook-landing")
    landing.run_workbook_landing(stream_table(spark, data_dir, "order_workbook_files"),
                                 f"{run}/out", f"{run}/checkpoint", _spread(spark))
    return landing.landed_order_lines(spark, f"{run}/out")


def stream_load_property_csv(spark, data_dir, run_dir=None):
    run = run_dir or new_run_dir(spark, "csv-landing")
    landing.run_csv_landing(stream_table(spark, data_dir, "property_sale_csv"),
                            f"{run}/out", f"{run}/checkpoint")
    return landing.landed_records(spark, f"{run}/out")


def pizza_sales_eda_report(spark, data_dir, run_dir=None):
    """Ingest the workbooks, combine with the held order lines, answer every question."""
    ensure_utc(spark)
    run = run_dir or new_run_dir(spark, "eda-report")
    return sales_report.run_eda_report(
        spark, table_path(data_dir, "order_workbook_files"),
        table_path(data_dir, "pizza_order_lines"), f"{run}/work", f"{run}/report",
        _spread(spark))
