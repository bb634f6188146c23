"""The long-format analysis report agrees with the individual answers."""

from tablewright.plans import sales_analysis as sa
from tablewright.plans.sales_report import grouped_lines, report_sections
from tablewright.sources.tables import read_table
from tests.conftest import data_dir


def test_report_sections_match_queries(spark):
    lines = read_table(spark, data_dir("sf0.01"), "pizza_order_lines")
    report = report_sections(lines).collect()
    by_section = {}
    for r in report:
        by_section.setdefault(r.section, {})[r.item] = (r.rank, r.value)
    months = {r.month: r.n_lines for r in sa.busiest_months(lines).collect()}
    assert {k: v[1] for k, v in by_section["busiest_months"].items()} == months
    monthly = {r.month: r for r in sa.monthly_sales(lines).collect()}
    assert {k: v[1] for k, v in by_section["monthly_orders"].items()} == {
        m: r.orders for m, r in monthly.items()}
    best = [(r.rank, r.pizza_name, r.units) for r in sa.sellers(lines, "pizza_name").collect()]
    assert sorted((v[0], k, v[1]) for k, v in by_section["best_sellers_by_name"].items()) == best
    assert by_section["profile"]["rows"][1] == lines.count()
    assert set(by_section["peak_period_units"]) == {"1-2", "3-4"}
    described = {r.column_name: r for r in sa.order_lines_describe(lines).collect()}
    assert {k: v[1] for k, v in by_section["describe_p50"].items()} == {c: r.p50 for c, r in described.items()}
    assert by_section["schema"]["order_id bigint"] == (2, lines.count())
    for section, answer, item, value in [
            ("units_by_hour", sa.units_by_hour(lines), "order_hour", "units"),
            ("friday_hour_units", sa.day_hour_units(lines, "Friday"), "order_hour", "units"),
            ("worst_sellers_by_id", sa.sellers(lines, "pizza_id", best=False), "pizza_id", "units"),
            ("units_by_category", sa.units_by_category(lines), "pizza_category", "units"),
            ("quantity_distribution", sa.quantity_distribution(lines), "quantity", "n_lines"),
            ("busiest_weekdays", sa.busiest_weekdays(lines), "weekday", "n_lines"),
            ("peak_period_units", sa.peak_period_units(lines), "band", "units"),
            ("null_counts", sa.order_lines_null_counts(lines), "column_name", "nulls")]:
        assert {k: v[1] for k, v in by_section[section].items()} == {str(r[item]): r[value] for r in answer.collect()}
    value = sa.overall_order_value(lines).first()
    assert {k: v[1] for k, v in by_section["order_value"].items()} == {c: float(v) for c, v in value.asDict().items()}
    for measure in ("units", "revenue", "avg_order_value"):
        assert {k: v[1] for k, v in by_section[f"monthly_{measure}"].items()} == {m: float(r[measure]) for m, r in monthly.items()}


def test_report_reads_the_lines_at_most_three_times_besides_the_quartiles(spark):
    path = f"{data_dir('sf0.001')}/pizza_order_lines.parquet"
    scans = {"report": report_sections(read_table(spark, data_dir("sf0.001"), "pizza_order_lines")),
             "counts": grouped_lines(read_table(spark, data_dir("sf0.001"), "pizza_order_lines"))}
    found = {name: df._jdf.queryExecution().sparkPlan().toString().count(path[-40:]) for name, df in scans.items()}
    assert found == {"report": 2, "counts": 1}
