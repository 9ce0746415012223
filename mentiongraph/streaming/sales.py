"""Daily revenue kept up to date while sales lines stream in.

A streaming aggregation keeps, per sale date, the running exact sum of price
times quantity (NULL amounts add 0) and the line count in the state store.
In update mode each trigger emits only the dates it changed, with their full
totals, and those rows replace the same dates in the daily table.  Late lines
for past dates simply update their date: there is no watermark, so nothing is
dropped for lateness; state holds one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mentiongraph.operators.sales import MONEY, amount
from mentiongraph.schemas import SALES
from mentiongraph.streaming.common import latest_snapshot, upsert_snapshot
from mentiongraph.streaming.ingest import run_available

#: Size of the files that one batch takes.
BATCH_BYTES = 128 << 20

DAILY = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("ventes", T.DecimalType(33, 2)),
    T.StructField("lines", T.LongType()),
])


def daily_revenue_stream(spark: SparkSession, landing: str, out_root: str, checkpoint: str,
                         table: str = "daily_revenue", bytes_per_batch: int = BATCH_BYTES) -> None:
    """Stream sales line files into the keyed daily revenue table.

    A batch takes files up to a total size, so many small files don't make many batches.
    """
    sales = (spark.readStream.schema(SALES).option("maxBytesPerTrigger", bytes_per_batch)
             .option("recursiveFileLookup", "true").parquet(landing))
    zero = F.lit(0).cast("decimal(23,2)")
    per_day = (sales.where(F.col("date").isNotNull())
               .groupBy("date")
               .agg(F.sum(F.coalesce(amount(), zero)).cast(MONEY).alias("ventes"),
                    F.count(F.lit(1)).alias("lines")))

    def handle(changed: DataFrame, batch_id: int) -> None:
        upsert_snapshot(spark, changed, out_root, table, DAILY, ["date"], batch_id)

    run_available(per_day, handle, checkpoint, output_mode="update")


def read_daily_revenue(spark: SparkSession, out_root: str, table: str = "daily_revenue"
                       ) -> DataFrame:
    """The current daily revenue table."""
    current = latest_snapshot(spark, out_root, table, DAILY)
    return current if current is not None else spark.createDataFrame([], DAILY)
