"""Helpers shared by the corpus operators: written tables and running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentiongraph.session import new_run_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    This cuts the lineage, survives lost executors, and gives the planner the
    table's real size, so that it broadcasts a join side only when that is small.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added if ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def running_total(df: DataFrame, keys: list[str], order: list[str], weight: Column,
                  name: str) -> DataFrame:
    """Add the sum of ``weight`` over the rows before this one with the same ``keys``.

    Rows are dealt out by ranges of (keys, order), summed within each range, and
    moved by the totals of the ranges before.  A key that holds most of the rows
    is therefore spread over many tasks.  ``order`` must tell all rows of a key
    apart.  With a weight of 1 the result is a gapless number from 0.
    """
    ranged = stored(df.withColumn("_weight", weight.cast("long"))
                    .repartitionByRange(*keys, *order)
                    .withColumn("_range", F.spark_partition_id()), "ranges")
    part = [*keys, "_range"]
    before = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(*part).agg(F.sum("_weight").alias("_total"))
              .withColumn("_start", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
              .drop("_total"))
    local = ranged.withColumn("_before", F.coalesce(F.sum("_weight").over(before), F.lit(0)))
    return (local.join(starts, part)
            .withColumn(name, F.col("_start") + F.col("_before"))
            .drop("_range", "_weight", "_before", "_start"))
