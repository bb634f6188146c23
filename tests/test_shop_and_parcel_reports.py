"""Daily sales, seating, baskets, hourly forecast, parcel register, price index and multi-line CSV files."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright import jobs
from tablewright.plans import baskets, daily_sales, parcels, property_cleaning, property_load, seating
from tablewright.sources.tables import read_table
from tests.compare import assert_same_rows, duck_connection, rows_of_duck, rows_of_spark
from tests.conftest import data_dir

D = datetime.date


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("job, sql", [
    (jobs.seat_utilization_by_hour, seating.SEAT_UTILIZATION_BY_HOUR_SQL),
    (jobs.pizzas_bought_together, baskets.PIZZAS_BOUGHT_TOGETHER_SQL),
    (jobs.parcel_register, parcels.PARCEL_REGISTER_SQL),
], ids=["seating", "baskets", "register"])
def test_report_equals_its_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, data_dir(tables)), sql, data_dir(tables))


def test_seating_across_midnight_and_hand_over(spark):
    visits = spark.sql("""
        SELECT * FROM VALUES (1L, 2, timestamp'2024-01-01 23:30:00', timestamp'2024-01-02 00:15:00'),
                             (1L, 4, timestamp'2024-01-02 00:15:00', timestamp'2024-01-02 00:30:00'),
                             (1L, 1, timestamp'2024-01-02 00:40:00', timestamp'2024-01-02 00:40:00'),
                             (1L, 1, timestamp'2024-01-02 00:40:00', NULL)
        AS t(shop_id, guests, seated_at, left_at)""")
    rows = {(r.visit_date, r.visit_hour): tuple(r)[3:] for r in
            seating.seat_utilization_by_hour(visits, tables=1, seats=4).collect()}
    assert rows == {(D(2024, 1, 1), 23): (1, 1, 0.5, 0.25), (D(2024, 1, 2), 0): (2, 1, 0.5, 0.375)}


def test_daily_sales_count_each_line_once(spark, tmp_path):
    tables = data_dir("sf0.01")
    sales = jobs.daily_product_sales(spark, tables, str(tmp_path))
    first = rows_of_spark(sales)
    con = duck_connection(tables)
    con.execute(f"""CREATE VIEW workbook_lines AS SELECT l.*, f.modification_time
                    FROM read_parquet('{tmp_path}/work/workbook_lines/*.parquet') l
                    JOIN order_workbook_files f ON f.path = l.source_path""")
    assert first == rows_of_duck(con, daily_sales.DAILY_PRODUCT_SALES_SQL)
    assert spark.read.parquet(f"{tmp_path}/unreadable_files").count() == 1
    assert rows_of_spark(jobs.daily_product_sales(spark, tables, str(tmp_path))) == first


def test_daily_sales_prefer_feed_then_table_then_latest_workbook(spark):
    line = "order_details_id bigint, order_id bigint, pizza_id string, quantity int, total_price decimal(12,2)"
    day = D(2024, 5, 1)
    files = spark.createDataFrame([("a", datetime.datetime(2024, 6, 2)), ("b", datetime.datetime(2024, 6, 1))],
                                  "path string, modification_time timestamp")
    workbook = spark.createDataFrame(
        [(i, 1, "p", q, None, day, path, "m", 2) for i, q, path in [(1, 10, "a"), (1, 20, "b"), (2, 30, "a"), (3, 40, "a")]],
        line + ", order_date date, source_path string, member string, sheet_row bigint")
    table = spark.createDataFrame([(2, 1, "p", 100, None, day), (3, 1, "p", 200, None, day)], line + ", order_date date")
    feed = spark.createDataFrame(
        [(3, 1, "p", 1000, None, datetime.datetime(2024, 5, 1, 12), datetime.datetime(2024, 5, 1, 13), 1),
         (3, 1, None, 2000, None, datetime.datetime(2024, 5, 1, 12), datetime.datetime(2024, 5, 1, 13), 2)],
        line + ", order_ts timestamp, arrived_at timestamp, feed_seq bigint")
    rows = daily_sales.daily_product_sales(workbook, files, table, feed).collect()
    assert [tuple(r) for r in rows] == [(day, "p", 1, 110, 0)]


def test_forecast_beats_hourly_average_and_ignores_later_lines(spark):
    lines = read_table(spark, data_dir("sf0.1"), "pizza_order_lines")
    last = lines.agg(F.max("order_date")).first()[0]
    # The table ends within its last day, so only whole days are compared.
    whole = lines.where(F.col("order_date") < last)
    start = last - datetime.timedelta(days=28)
    forecast = jobs.forecast.forecast_hourly_units(whole).toPandas()
    assert len(forecast) == 56 * 24 and (forecast["forecast_units"] >= 0).all()
    tested = forecast[forecast["units"].notna()]
    assert len(tested) == 28 * 24
    history = (whole.where(F.col("order_date") < start).groupBy(F.substring("order_time", 1, 2).cast("int").alias("hour"))
               .agg(F.sum("quantity").alias("units")).where("hour IS NOT NULL").toPandas().set_index("hour")["units"])
    days = (start - whole.agg(F.min("order_date")).first()[0]).days
    plain = tested["order_hour"].map(history).fillna(0) / days
    assert ((tested["forecast_units"] - tested["units"]) ** 2).mean() <= 0.9 * ((plain - tested["units"]) ** 2).mean()
    changed = whole.withColumn("quantity", F.when(F.col("order_date") >= start, 99).otherwise(F.col("quantity")))
    again = jobs.forecast.forecast_hourly_units(changed).toPandas()
    key = ["order_date", "order_hour"]
    both = tested.merge(again, on=key)
    assert np.allclose(both["forecast_units_x"], both["forecast_units_y"])


def test_forecast_of_no_lines_is_empty(spark):
    lines = read_table(spark, data_dir("sf0.001"), "pizza_order_lines").where("false")
    assert jobs.forecast.forecast_hourly_units(lines).count() == 0


def test_price_index_equals_least_squares_over_all_pairs(spark):
    clean = property_cleaning.clean_property_sales(read_table(spark, data_dir("sf0.01"), "property_sales"))
    sales = clean.where("newpropertyaddress IS NOT NULL AND newsaledate IS NOT NULL AND saleprice > 0").toPandas()
    home = [sales[c].str.lower().fillna("") for c in ["parcelid", "newpropertyaddress", "newpropertycity"]]
    pairs = []
    for _, group in sales.sort_values(["newsaledate", "uniqueid"]).groupby(home):
        for a, b in zip(group.itertuples(), list(group.itertuples())[1:]):
            quarters = [D(x.newsaledate.year, (x.newsaledate.month - 1) // 3 * 3 + 1, 1) for x in (a, b)]
            if quarters[0] != quarters[1]:
                pairs.append((*quarters, np.log(b.saleprice / a.saleprice)))
    quarters = sorted({q for p in pairs for q in p[:2]})
    design = np.zeros((len(pairs), len(quarters)))
    for row, (a, b, _) in enumerate(pairs):
        design[row, quarters.index(a)], design[row, quarters.index(b)] = -1, 1
    level = np.linalg.lstsq(design[:, 1:], np.array([p[2] for p in pairs]), rcond=None)[0]
    got = parcels.repeat_sale_price_index(clean).toPandas().sort_values("quarter_start")
    assert list(got["quarter_start"]) == quarters
    assert list(got["resales"]) == [sum(p[1] == q for p in pairs) for q in quarters]
    assert np.allclose(got["price_index"], 100 * np.exp(np.append(0, level)))


def test_price_index_of_unlinked_quarters_is_null(spark):
    # Made-up sales: home h2 links two quarters that no other home reaches.
    sales = [(1, "h1", D(2020, 1, 5), 100), (2, "h1", D(2020, 2, 5), 110), (3, "h1", D(2020, 4, 5), 220),
             (4, "h2", D(2021, 1, 5), 100), (5, "h2", D(2021, 4, 5), 300)]
    clean = spark.createDataFrame([(i, h, "1 ELM", None, d, p) for i, h, d, p in sales],
                                  "uniqueid bigint, parcelid string, newpropertyaddress string, "
                                  "newpropertycity string, newsaledate date, saleprice int")
    rows = sorted(tuple(r) for r in parcels.repeat_sale_price_index(clean).collect())
    assert [r[1] for r in rows] == [0, 1, 0, 1]
    assert rows[1][2] == pytest.approx(200) and rows[2][2] is None and rows[3][2] is None
    assert parcels.repeat_sale_price_index(clean.where("false")).count() == 0


def test_quoted_fields_span_lines(spark, tmp_path):
    header = ",".join(property_cleaning.RAW_COLUMNS)
    # Made-up records with line feeds, doubled quotes, outer spaces and unreadable numbers.
    (tmp_path / "a.csv").write_bytes(
        (header + '\n1,"p"," X ","1 ELM,\nALTON",,"5","","No","A ""B"" C","2 OAK,\n\r\nALTON,\nTN",NaN,"",1,2,3,,0,x,\n'
         + '2,"q",' + "," * 16 + "\n").encode())
    (tmp_path / "b.csv").write_text(header + "\n")
    rows = {r.uniqueid: r for r in property_load.load_multiline_csv(spark, str(tmp_path)).collect()}
    assert set(rows) == {1, 2}
    assert tuple(rows[1]) == (1, "p", " X ", "1 ELM,\nALTON", None, 5, None, "No", 'A "B" C',
                              "2 OAK,\n\r\nALTON,\nTN", None, None, 1, 2, 3, None, 0, None, None)
    assert tuple(rows[2]) == (2, "q") + (None,) * 17
