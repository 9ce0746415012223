"""Readers for the delivered raw tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiongraph.schemas import RAW_SCHEMAS
from mentiongraph.session import stored_bytes, table_path


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` (``<tables_dir>/<name>.parquet``).

    The schema is given, never inferred, so a column that drifts in type
    fails loudly instead of silently changing the results.
    """
    schema = RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, f"{name}.parquet"))


#: Only tables of fewer bytes than this are spread; larger ones are never shuffled.
SPREAD_BELOW = 256 << 20


def spread(df: DataFrame, below: int = SPREAD_BELOW) -> DataFrame:
    """Spread rows over every core before CPU-heavy parsing when the scan is narrow.

    A small table stored as one row group scans as a single task.  Only such a table,
    smaller than ``below`` bytes and with fewer partitions than the cluster has cores,
    is redistributed.  Larger inputs are read as they lie, whatever the core count.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if stored_bytes(df) < below and df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def drug_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "drug_csv_lines")


def trial_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_raw(spark, tables_dir, "trial_csv_lines"))


def pubmed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_raw(spark, tables_dir, "pubmed_csv_lines"))


def pubmed_json_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_raw(spark, tables_dir, "pubmed_json_files"))


def sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "shop_tx")


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "product_nomenclature")


def text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of delivered CSV files, one row per physical line, with the file path.

    This is the file-based twin of the line tables: the same ingest accepts
    either.  Folders are read with all their sub-folders.  Spark splits large
    files across tasks; a record cannot span lines.
    """
    return spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("line"))


def json_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Delivered JSON-array files, one row per file holding its whole text.

    A JSON array file cannot be split, so each file must fit in one task;
    parallelism comes from the number of files.
    """
    return spark.read.text(paths, wholetext=True, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("content"))
