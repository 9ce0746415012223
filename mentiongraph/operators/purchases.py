"""What clients buy together, and how prices move from sale to sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def client_type_affinity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of product types that a client buys in the same month more often than chance.

    Chance would give ``months_a * months_b / months`` common months.  Sales are first reduced
    to distinct types per client and month, so a client with most of the sales is no hot spot,
    and pairs are only formed among the types of one month.
    """
    bought = (sales.where((F.col("prod_qty") > 0) & F.col("client_id").isNotNull() & F.col("date").isNotNull())
              .join(products.where(F.col("product_type").isNotNull()), F.col("prod_id") == F.col("product_id"))
              .groupBy("client_id", F.trunc("date", "month").alias("month"))
              .agg(F.sort_array(F.collect_set("product_type")).alias("types")))
    # A type stands for itself as the pair (type, null), and the month as (null, null).
    none = F.lit(None).cast("string")
    alone = F.transform("types", lambda a: F.struct(a.alias("a"), none.alias("b")))
    pairs = F.flatten(F.transform("types", lambda a: F.transform(
        F.filter("types", lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    counted = F.concat(F.array(F.struct(none.alias("a"), none.alias("b"))), alone, pairs)
    months = (bought.select("client_id", F.inline(counted)).groupBy("client_id", "a", "b")
              .agg(F.count(F.lit(1)).alias("n")))
    per_client = months.where("a is null").select("client_id", F.col("n").alias("months"))
    single = months.where("a is not null and b is null")
    first = single.select("client_id", F.col("a").alias("type_a"), F.col("n").alias("months_a"))
    second = single.select("client_id", F.col("a").alias("type_b"), F.col("n").alias("months_b"))
    both = months.where("b is not null").select(
        "client_id", F.col("a").alias("type_a"), F.col("b").alias("type_b"), F.col("n").alias("months_together"))
    found = both.join(per_client, "client_id").join(first, ["client_id", "type_a"]).join(second, ["client_id", "type_b"])
    together, chance = F.col("months_together") * F.col("months"), F.col("months_a") * F.col("months_b")
    return found.where(together > chance).select(
        "client_id", "type_a", "type_b", "months", "months_a", "months_b", "months_together", (together / chance).alias("lift"))


def sales_price_changes(sales: DataFrame) -> DataFrame:
    """Every sale with its product's price on the last earlier day that has one.

    Prices are first reduced to the highest per product and day.  Only that small table is
    ordered by date; sales then look up their own product and day, which spreads the sales of
    a popular product.
    """
    days = (sales.where(F.col("prod_id").isNotNull() & F.col("date").isNotNull())
            .groupBy("prod_id", "date").agg(F.max("prod_price").alias("price")))
    earlier = Window.partitionBy("prod_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    priced = F.when(F.col("price").isNotNull(), F.struct("date", "price"))
    previous = days.select("prod_id", "date", F.last(priced, ignorenulls=True).over(earlier).alias("last"))
    return (sales.join(previous, ["prod_id", "date"], "left")
            .select(*sales.columns, F.col("last.date").alias("previous_date"), F.col("last.price").alias("previous_price"),
                    (F.col("prod_price") - F.col("last.price")).cast("decimal(13,2)").alias("price_change")))


CLIENT_TYPE_AFFINITY_SQL = """
WITH bought AS (
  SELECT DISTINCT client_id, date_trunc('month', date) AS month, product_type AS type
  FROM shop_tx JOIN product_nomenclature ON prod_id = product_id
  WHERE prod_qty > 0 AND client_id IS NOT NULL AND date IS NOT NULL AND product_type IS NOT NULL),
total AS (SELECT client_id, COUNT(DISTINCT month) AS months FROM bought GROUP BY client_id),
single AS (SELECT client_id, type, COUNT(*) AS months FROM bought GROUP BY client_id, type),
pair AS (
  SELECT a.client_id, a.type AS type_a, b.type AS type_b, COUNT(*) AS together
  FROM bought a JOIN bought b ON a.client_id = b.client_id AND a.month = b.month AND a.type < b.type
  GROUP BY ALL)
SELECT p.client_id, type_a, type_b, t.months, a.months, b.months, together,
       CAST(together * t.months AS DOUBLE) / (a.months * b.months)
FROM pair p JOIN total t USING (client_id)
JOIN single a ON a.client_id = p.client_id AND a.type = type_a
JOIN single b ON b.client_id = p.client_id AND b.type = type_b
WHERE together * t.months > a.months * b.months
"""

SALES_PRICE_CHANGES_SQL = """
WITH priced AS (
  SELECT prod_id, date, MAX(prod_price) AS price FROM shop_tx
  WHERE prod_price IS NOT NULL AND prod_id IS NOT NULL AND date IS NOT NULL GROUP BY prod_id, date)
SELECT s.date, s.client_id, s.prod_id, s.prod_price, s.prod_qty, p.date, p.price,
       CAST(s.prod_price - p.price AS DECIMAL(13,2))
FROM shop_tx s ASOF LEFT JOIN priced p ON s.prod_id = p.prod_id AND s.date > p.date
"""
