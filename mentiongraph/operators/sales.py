"""Sales reports over sales lines and the product nomenclature.

Money is summed as exact decimals: price DECIMAL(12,2) times an integer
quantity is DECIMAL(23,2) per line and DECIMAL(33,2) once summed.  Year
filters are written as half-open date ranges so Parquet can skip row groups.
The nomenclature join is left to the planner: Spark broadcasts it only when
its measured size is under the broadcast threshold, and adaptive execution
splits skewed partitions otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(33,2)"


def amount() -> F.Column:
    """Line amount: price times quantity, NULL when either is NULL."""
    return F.col("prod_price") * F.col("prod_qty")


def in_year(col: str, year: int) -> F.Column:
    """``col`` lies in calendar year ``year`` (a range the scan can push down)."""
    return (F.col(col) >= F.lit(dt.date(year, 1, 1))) & (F.col(col) < F.lit(dt.date(year + 1, 1, 1)))


def _money_sum(col: F.Column) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


def daily_revenue(sales: DataFrame, year: int = 2019) -> DataFrame:
    """Revenue per day of ``year``, in date order, the day written dd/MM/yyyy."""
    per_day = (sales.where(in_year("date", year))
               .groupBy("date").agg(F.sum(amount()).cast(MONEY).alias("ventes")))
    return (per_day.orderBy("date")
            .select(F.date_format("date", "dd/MM/yyyy").alias("date"), "ventes"))


def sales_with_product_type(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales joined to every nomenclature row of their product, with amounts."""
    joined = sales.join(products, sales["prod_id"] == products["product_id"], "inner")
    return joined.select("date", "client_id", "prod_id", "product_type",
                         amount().cast("decimal(23,2)").alias("amount"))


def client_revenue_by_type(sales: DataFrame, products: DataFrame, year: int = 2020,
                           types: tuple[str, str] = ("MEUBLE", "DECO")) -> DataFrame:
    """Per client, revenue on two exact product types in ``year``; never NULL."""
    joined = sales_with_product_type(sales.where(in_year("date", year)), products)
    first, second = types
    return joined.groupBy("client_id").agg(
        _money_sum(F.when(F.col("product_type") == first, F.col("amount"))).alias("ventes_meuble"),
        _money_sum(F.when(F.col("product_type") == second, F.col("amount"))).alias("ventes_deco"))


def client_revenue_all_types(sales: DataFrame, products: DataFrame, year: int = 2020) -> DataFrame:
    """Per client and exact product type: revenue and joined line count."""
    joined = sales_with_product_type(sales.where(in_year("date", year)), products)
    return joined.groupBy("client_id", "product_type").agg(
        _money_sum(F.col("amount")).alias("revenue"), F.count(F.lit(1)).alias("lines"))


def daily_revenue_by_type(sales: DataFrame, products: DataFrame, year: int = 2019) -> DataFrame:
    """Per day and exact product type of ``year``: revenue and line count."""
    joined = sales_with_product_type(sales.where(in_year("date", year)), products)
    return joined.groupBy("date", "product_type").agg(
        _money_sum(F.col("amount")).alias("revenue"), F.count(F.lit(1)).alias("lines"))


def client_revenue_trend(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per client, exact product type and calendar month: revenue, over all years."""
    joined = sales_with_product_type(sales.where(F.col("date").isNotNull()), products)
    return joined.groupBy("client_id", "product_type", F.trunc("date", "month").alias("month")).agg(
        _money_sum(F.col("amount")).alias("revenue"))


def client_retention_cohorts(sales: DataFrame) -> DataFrame:
    """Of the clients who first bought in a month, how many buy in each later one.

    A purchase is a line with a positive quantity, a client and a date.  Lines are
    first reduced to the months of each client, so a busy client stays small.
    """
    months = (sales.where((F.col("prod_qty") > 0) & F.col("client_id").isNotNull() & F.col("date").isNotNull())
              .select("client_id", F.trunc("date", "month").alias("month")).distinct())
    first = F.min("month").over(Window.partitionBy("client_id"))
    after = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    return (months.withColumn("cohort_month", first)
            .groupBy("cohort_month", after.cast("int").alias("months_after"))
            .agg(F.count(F.lit(1)).alias("clients")))


def unknown_product_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales of products missing from the nomenclature, per product id."""
    known = products.select(F.col("product_id").alias("prod_id")).where(
        F.col("prod_id").isNotNull()).distinct()
    unknown = sales.join(known, "prod_id", "left_anti")
    return unknown.groupBy("prod_id").agg(
        F.count(F.lit(1)).alias("lines"), _money_sum(amount()).alias("revenue"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def duplicate_product_ids(products: DataFrame) -> DataFrame:
    """Product ids listed more than once, with their distinct types."""
    return (products.where(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct("product_type").alias("distinct_types"),
                F.max(F.col("product_type").isNull()).alias("has_null_type"))
            .where(F.col("rows") >= 2))


SALES_COLUMNS = ["date", "client_id", "prod_id", "prod_price", "prod_qty"]


def sales_anomalies(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly counts of suspicious sales lines per issue.

    Row-level issues are flagged in one pass and exploded; double bookings
    come from grouping identical rows (k copies give k - 1), which Spark
    pre-aggregates before the shuffle.
    """
    known = (products.select(F.col("product_id").alias("prod_id"))
             .where(F.col("prod_id").isNotNull()).distinct()
             .withColumn("_known", F.lit(True)))
    flagged = sales.join(known, "prod_id", "left")
    checks = [
        ("null_date", F.col("date").isNull()),
        ("null_client", F.col("client_id").isNull()),
        ("null_product", F.col("prod_id").isNull()),
        ("null_price", F.col("prod_price").isNull()),
        ("null_qty", F.col("prod_qty").isNull()),
        ("negative_qty", F.col("prod_qty") < 0),
        ("zero_qty", F.col("prod_qty") == 0),
        ("unknown_product", F.col("_known").isNull()),
    ]
    issues = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                      lambda x: x.isNotNull())
    row_issues = (flagged.select(F.year("date").alias("year"), F.explode(issues).alias("issue"))
                  .groupBy("year", "issue").agg(F.count(F.lit(1)).alias("rows")))
    repeats = (sales.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
               .where(F.col("_n") > 1)
               .groupBy(F.year("date").alias("year"))
               .agg(F.sum(F.col("_n") - 1).alias("rows"))
               .select("year", F.lit("repeated_row").alias("issue"), "rows"))
    return row_issues.unionByName(repeats).where(F.col("rows") > 0)


# Reference SQL (DuckDB, over views named shop_tx and product_nomenclature)
# stating what the reports above return for their default years.

DAILY_REVENUE_2019_SQL = """
SELECT strftime(d, '%d/%m/%Y') AS date, ventes FROM (
  SELECT date AS d, CAST(SUM(prod_price * prod_qty) AS DECIMAL(33,2)) AS ventes
  FROM shop_tx WHERE date >= DATE '2019-01-01' AND date < DATE '2020-01-01'
  GROUP BY date) ORDER BY d
"""

SALES_WITH_PRODUCT_TYPE_SQL = """
SELECT s.date, s.client_id, s.prod_id, p.product_type,
       CAST(s.prod_price * s.prod_qty AS DECIMAL(23,2)) AS amount
FROM shop_tx s JOIN product_nomenclature p ON s.prod_id = p.product_id
"""

CLIENT_REVENUE_BY_TYPE_2020_SQL = """
SELECT s.client_id,
  CAST(COALESCE(SUM(CASE WHEN p.product_type = 'MEUBLE' THEN s.prod_price * s.prod_qty END), 0)
       AS DECIMAL(33,2)) AS ventes_meuble,
  CAST(COALESCE(SUM(CASE WHEN p.product_type = 'DECO' THEN s.prod_price * s.prod_qty END), 0)
       AS DECIMAL(33,2)) AS ventes_deco
FROM shop_tx s JOIN product_nomenclature p ON s.prod_id = p.product_id
WHERE s.date >= DATE '2020-01-01' AND s.date < DATE '2021-01-01'
GROUP BY s.client_id
"""

CLIENT_REVENUE_ALL_TYPES_2020_SQL = """
SELECT s.client_id, p.product_type,
  CAST(COALESCE(SUM(s.prod_price * s.prod_qty), 0) AS DECIMAL(33,2)) AS revenue,
  COUNT(*) AS lines
FROM shop_tx s JOIN product_nomenclature p ON s.prod_id = p.product_id
WHERE s.date >= DATE '2020-01-01' AND s.date < DATE '2021-01-01'
GROUP BY s.client_id, p.product_type
"""

DAILY_REVENUE_BY_TYPE_2019_SQL = """
SELECT s.date, p.product_type,
  CAST(COALESCE(SUM(s.prod_price * s.prod_qty), 0) AS DECIMAL(33,2)) AS revenue,
  COUNT(*) AS lines
FROM shop_tx s JOIN product_nomenclature p ON s.prod_id = p.product_id
WHERE s.date >= DATE '2019-01-01' AND s.date < DATE '2020-01-01'
GROUP BY s.date, p.product_type
"""

CLIENT_REVENUE_TREND_SQL = """
SELECT s.client_id, p.product_type, CAST(date_trunc('month', s.date) AS DATE) AS month,
  CAST(COALESCE(SUM(s.prod_price * s.prod_qty), 0) AS DECIMAL(33,2)) AS revenue
FROM shop_tx s JOIN product_nomenclature p ON s.prod_id = p.product_id
WHERE s.date IS NOT NULL
GROUP BY ALL
"""

CLIENT_RETENTION_COHORTS_SQL = """
WITH bought AS (
  SELECT client_id, date_trunc('month', date) AS month FROM shop_tx
  WHERE prod_qty > 0 AND client_id IS NOT NULL AND date IS NOT NULL),
cohorts AS (SELECT client_id, MIN(month) AS first_month FROM bought GROUP BY client_id)
SELECT CAST(first_month AS DATE) AS cohort_month,
  CAST(date_diff('month', first_month, month) AS INTEGER) AS months_after,
  COUNT(DISTINCT client_id) AS clients
FROM bought JOIN cohorts USING (client_id)
GROUP BY ALL
"""

UNKNOWN_PRODUCT_SALES_SQL = """
SELECT s.prod_id, COUNT(*) AS lines,
  CAST(COALESCE(SUM(s.prod_price * s.prod_qty), 0) AS DECIMAL(33,2)) AS revenue,
  MIN(s.date) AS first_date, MAX(s.date) AS last_date
FROM shop_tx s
WHERE NOT EXISTS (SELECT 1 FROM product_nomenclature p WHERE p.product_id = s.prod_id)
GROUP BY s.prod_id
"""

DUPLICATE_PRODUCT_IDS_SQL = """
SELECT product_id, COUNT(*) AS rows, COUNT(DISTINCT product_type) AS distinct_types,
  BOOL_OR(product_type IS NULL) AS has_null_type
FROM product_nomenclature WHERE product_id IS NOT NULL
GROUP BY product_id HAVING COUNT(*) >= 2
"""
