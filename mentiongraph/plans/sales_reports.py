"""Refresh the sales reports of all years in one run.

Sales are reduced once to one row per client, month and product type.  The report per
client and the summary both come from these rows, so the nomenclature is joined once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiongraph.operators.sales import MONEY, amount, sales_with_product_type
from mentiongraph.session import stored_bytes, written
from mentiongraph.sources import sinks

DAILY, CLIENTS, SUMMARY = "daily_revenue", "client_revenue_all_types", "sales_summary"


#: Stored bytes behind one task that counts per client, some hundred thousand rows.
TASK_BYTES = 4 << 20


def _dealt(rows: DataFrame, *by: str) -> DataFrame:
    """``rows`` in as many parts as their size asks for.

    Nearly every row has a group of its own when clients are counted, so a task that read a
    large part of the table would hold all of that part's groups.
    """
    parts = -(-stored_bytes(rows) // TASK_BYTES)
    return rows.repartition(parts, *by) if parts > rows.sparkSession.sparkContext.defaultParallelism else rows


def daily_revenue_all_years(sales: DataFrame) -> DataFrame:
    """Revenue per day with its year, in date order, the day written dd/MM/yyyy."""
    per_day = sales.where(F.col("date").isNotNull()).groupBy("date").agg(F.sum(amount()).cast(MONEY).alias("ventes"))
    return per_day.orderBy("date").select(F.year("date").alias("year"), F.date_format("date", "dd/MM/yyyy").alias("date"),
                                          "ventes")


def client_months(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and lines per month, client and product type.

    With ``all_types`` every sale counts once, whatever its product.  Without it, a sale
    counts for each nomenclature row of its product, and not at all if there is none.
    """
    dated = _dealt(sales, "client_id", "date").where(F.col("date").isNotNull())
    every = dated.select("date", "client_id", F.lit(True).alias("all_types"),
                         F.lit(None).cast("string").alias("product_type"), amount().cast("decimal(23,2)").alias("amount"))
    typed = sales_with_product_type(dated, products).select(
        "date", "client_id", F.lit(False).alias("all_types"), "product_type", "amount")
    return (every.unionByName(typed)
            .groupBy(F.trunc("date", "month").alias("month"), "all_types", "product_type", "client_id")
            .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("lines")))


def client_revenue_all_years(months: DataFrame) -> DataFrame:
    """Per year, client and exact product type: revenue and joined line count."""
    return (months.where(~F.col("all_types")).groupBy(F.year("month").alias("year"), "client_id", "product_type")
            .agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("lines").alias("lines")))


def sales_summary(months: DataFrame) -> DataFrame:
    """Revenue, lines and distinct clients by month, by year and overall, per product type and in total.

    Clients are brought together once per period before they are counted, so a client
    with many sales is one row.
    """
    periods = F.array(F.struct(F.lit("month").alias("level"), F.col("month").alias("period_start")),
                      F.struct(F.lit("year").alias("level"), F.trunc("month", "year").alias("period_start")),
                      F.struct(F.lit("all").alias("level"), F.lit(None).cast("date").alias("period_start")))
    key = ["level", "period_start", "all_types", "product_type"]
    per_client = (months.withColumn("period", F.explode(periods)).select("*", "period.*")
                  .groupBy(*key, "client_id").agg(F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines")))
    return per_client.groupBy(*key).agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("lines").alias("lines"),
                                        F.count("client_id").alias("clients"))


def refresh_sales_reports(spark: SparkSession, sales: DataFrame, products: DataFrame, out_root: str | None) -> DataFrame:
    """Overwrite the three report tables; returns the summary as written.

    Each table is replaced from the inputs alone, so a run that was stopped is simply
    run again.  Sales without a date are left out.
    """
    months = _dealt(written(client_months(sales, products), "client-months"), "client_id", "month")
    sinks.overwrite_table(daily_revenue_all_years(sales), out_root, DAILY)
    sinks.overwrite_table(client_revenue_all_years(months), out_root, CLIENTS)
    summary = sales_summary(months)
    sinks.overwrite_table(summary, out_root, SUMMARY)
    return sinks.read_table(spark, out_root, SUMMARY, summary.schema)


# Reference SQL (DuckDB, over views named shop_tx and product_nomenclature).

SALES_SUMMARY_SQL = """
WITH counted AS (
  SELECT date, client_id, TRUE AS all_types, NULL AS product_type, prod_price * prod_qty AS amount
  FROM shop_tx WHERE date IS NOT NULL
  UNION ALL
  SELECT s.date, s.client_id, FALSE, p.product_type, s.prod_price * s.prod_qty
  FROM shop_tx s JOIN product_nomenclature p ON s.prod_id = p.product_id WHERE s.date IS NOT NULL),
periods AS (
  SELECT 'month' AS level, CAST(date_trunc('month', date) AS DATE) AS period_start, * FROM counted
  UNION ALL SELECT 'year', CAST(date_trunc('year', date) AS DATE), * FROM counted
  UNION ALL SELECT 'all', NULL, * FROM counted)
SELECT level, period_start, all_types, product_type,
  CAST(COALESCE(SUM(amount), 0) AS DECIMAL(33,2)) AS revenue, COUNT(*) AS lines,
  COUNT(DISTINCT client_id) AS clients
FROM periods GROUP BY level, period_start, all_types, product_type
"""
