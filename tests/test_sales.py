"""Sales reports against DuckDB SQL over the same Parquet tables."""

import os

import duckdb
import pytest

from mentiongraph import queries as q
from mentiongraph.operators import purchases, sales
from mentiongraph.plans import sales_reports

CASES = [
    (q.daily_revenue, sales.DAILY_REVENUE_2019_SQL, True),
    (q.sales_with_product_type, sales.SALES_WITH_PRODUCT_TYPE_SQL, False),
    (q.client_revenue_by_type, sales.CLIENT_REVENUE_BY_TYPE_2020_SQL, False),
    (q.client_revenue_all_types, sales.CLIENT_REVENUE_ALL_TYPES_2020_SQL, False),
    (q.client_revenue_trend, sales.CLIENT_REVENUE_TREND_SQL, False),
    (q.client_retention_cohorts, sales.CLIENT_RETENTION_COHORTS_SQL, False),
    (q.daily_revenue_by_type, sales.DAILY_REVENUE_BY_TYPE_2019_SQL, False),
    (q.unknown_product_sales, sales.UNKNOWN_PRODUCT_SALES_SQL, False),
    (q.client_type_affinity, purchases.CLIENT_TYPE_AFFINITY_SQL, False),
    (q.sales_price_changes, purchases.SALES_PRICE_CHANGES_SQL, False),
    (q.refresh_sales_reports, sales_reports.SALES_SUMMARY_SQL, False),
    (q.duplicate_product_ids, sales.DUPLICATE_PRODUCT_IDS_SQL, False),
]


def _duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in ("shop_tx", "product_nomenclature"):
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, which, request, query, sql, ordered):
    tables_dir = small_dir if which == "small" else request.getfixturevalue("odd_dir")
    got = [tuple(r) for r in query(spark, tables_dir).collect()]
    want = _duckdb_rows(tables_dir, sql)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert got == want


def test_daily_revenue_sorts_by_calendar_date(spark):
    # Made-up sales lines; a text sort of dd/MM/yyyy would put 01/02 before 02/01.
    import datetime as dt
    from decimal import Decimal
    rows = [(dt.date(2019, 2, 1), 1, 10, Decimal("1.50"), 2),
            (dt.date(2019, 1, 2), 1, 10, Decimal("2.00"), 1),
            (dt.date(2019, 1, 2), 2, 11, None, 3),
            (dt.date(2018, 12, 31), 1, 10, Decimal("9.99"), 1),
            (None, 1, 10, Decimal("1.00"), 1)]
    df = spark.createDataFrame(rows, "date date, client_id bigint, prod_id bigint, "
                                     "prod_price decimal(12,2), prod_qty int")
    got = [tuple(r) for r in sales.daily_revenue(df, 2019).collect()]
    assert got == [("02/01/2019", Decimal("2.00")), ("01/02/2019", Decimal("3.00"))]
