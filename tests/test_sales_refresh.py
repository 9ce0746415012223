"""The refresh of all sales reports, and the revenue forecast."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from mentiongraph import queries as q
from mentiongraph.operators.forecast import revenue_forecast
from mentiongraph.plans import sales_reports
from mentiongraph.sources import raw

SALES = "date date, client_id bigint, prod_id bigint, prod_price decimal(12,2), prod_qty int"


def test_refresh_fills_three_tables_and_can_be_repeated(spark, small_dir, tmp_path):
    out = str(tmp_path)
    tables = [sales_reports.DAILY, sales_reports.CLIENTS, sales_reports.SUMMARY]
    runs = []
    for _ in range(2):
        sales_reports.refresh_sales_reports(spark, raw.sales(spark, small_dir), raw.products(spark, small_dir), out)
        runs.append([sorted(map(str, spark.read.parquet(f"{out}/{t}").collect())) for t in tables])
    assert runs[0] == runs[1]
    for table, report, year in ((tables[0], q.daily_revenue, 2019), (tables[1], q.client_revenue_all_types, 2020)):
        got = spark.read.parquet(f"{out}/{table}").where(F.col("year") == year).drop("year")
        assert sorted(map(str, got.collect())) == sorted(map(str, report(spark, small_dir, year).collect()))
    total = dict(spark.read.parquet(f"{out}/{tables[0]}").groupBy("year").agg(F.sum("ventes")).collect())
    years = spark.read.parquet(f"{out}/{tables[2]}").where("level = 'year' AND all_types")
    assert {r.period_start.year: r.revenue for r in years.collect()} == total


def test_forecast_of_a_regular_shop(spark):
    # Made-up sales: 100 every Monday, 10 on other days but Sundays, and one very large order.
    start = dt.date(2019, 1, 7)
    days = [start + dt.timedelta(n) for n in range(728)]
    rows = [(d, 1, 1, Decimal(100 if d.weekday() == 0 else 10), 1) for d in days if d.weekday() != 6]
    rows += [(dt.date(2020, 3, 4), 1, 1, Decimal(9999), 100), (None, 1, 1, Decimal(5), 1), (days[0], 1, 1, None, 1)]
    first = days[-1] + dt.timedelta(1)
    got = {r.date: r.forecast for r in revenue_forecast(spark.createDataFrame(rows, SALES), first, 800).collect()}
    want = [first + dt.timedelta(n) for n in range(800)]
    assert got == {d: {0: 100.0, 6: 0.0}.get(d.weekday(), 10.0) for d in want}

    later = [(first + dt.timedelta(n), 1, 1, Decimal(777), 9) for n in range(50)]
    again = revenue_forecast(spark.createDataFrame(later + rows[::-1], SALES), first, 800)
    assert {r.date: r.forecast for r in again.collect()} == got


def test_forecast_with_little_or_no_past(spark):
    one = spark.createDataFrame([(dt.date(2020, 12, 28), 1, 1, Decimal(7), 2)], SALES)
    assert [r.forecast for r in revenue_forecast(one, days=7).orderBy("date").collect()] == [0, 0, 0, 14, 0, 0, 0]
    none = revenue_forecast(one.limit(0), days=3).orderBy("date").collect()
    assert [tuple(r) for r in none] == [(dt.date(2021, 1, d), 0.0) for d in (1, 2, 3)]


def test_forecast_beats_last_year(spark, small_dir):
    actual = (raw.sales(spark, small_dir).groupBy("date").agg(F.sum(F.col("prod_price") * F.col("prod_qty")).alias("r")))
    actual = {r.date: float(r.r or 0) for r in actual.collect()}
    forecast = q.revenue_forecast(spark, small_dir).collect()
    assert len(forecast) == 364
    miss = sum(abs(actual.get(r.date, 0) - r.forecast) for r in forecast)
    last_year = sum(abs(actual.get(r.date, 0) - actual.get(r.date - dt.timedelta(364), 0)) for r in forecast)
    assert miss < 0.8 * last_year


def test_large_sales_are_counted_in_more_parts(spark, small_dir, tmp_path, monkeypatch):
    found = [sales_reports.refresh_sales_reports(spark, raw.sales(spark, small_dir), raw.products(spark, small_dir), str(tmp_path / "one"))]
    monkeypatch.setattr(sales_reports, "TASK_BYTES", 500)
    table = raw.sales(spark, small_dir)
    assert sales_reports._dealt(table, "client_id").rdd.getNumPartitions() > spark.sparkContext.defaultParallelism
    found.append(sales_reports.refresh_sales_reports(spark, table, raw.products(spark, small_dir), str(tmp_path / "more")))
    assert sorted(map(str, found[0].collect())) == sorted(map(str, found[1].collect()))
