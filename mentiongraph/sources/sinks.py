"""Writing and reading typed tables and the JSON export of the graph.

Tables are Parquet folders under an output root, one folder per table name, or,
where no root is given, existing tables of the session's catalog.
Overwrites replace a table's whole contents, so a rerun with the same inputs
leaves the same rows.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mentiongraph.session import has_arrays, replace_files, stored_bytes, table_path, written


def overwrite_table(df: DataFrame, root: str | None, name: str,
                    schema: T.StructType | None = None) -> str:
    """Replace table ``name`` with the rows of ``df`` (columns in schema order).

    A catalog table must exist; it is emptied and refilled, and keeps its columns.
    """
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    if root is None:
        _refill(df.select(*df.sparkSession.table(name).columns), name)
        return name
    path = table_path(root, name)
    replace_files(df, path)
    return path


def _refill(rows: DataFrame, name: str) -> None:
    """Empty the catalog table ``name`` and fill it with ``rows``.

    An insert builds each array of structs anew, element by element, even if its type is the
    table's; a row with long arrays is then in memory several times.  Such rows are appended to
    the emptied table instead, which takes them as they are.
    """
    spark = rows.sparkSession
    columns = spark.catalog.listColumns(name)
    as_declared = ([(c.name, c.dataType) for c in columns] == rows.dtypes
                   and not any(c.isPartition or c.isBucket for c in columns))
    if not (as_declared and has_arrays(rows)):
        rows.write.insertInto(name, overwrite=True)
        return
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Provider'").collect()
    rows.limit(0).write.insertInto(name, overwrite=True)
    rows.write.mode("append").format(details[-1].data_type).saveAsTable(name)


def read_table(spark: SparkSession, root: str | None, name: str, schema: T.StructType) -> DataFrame:
    """Read table ``name`` with its declared schema."""
    if root is None:
        return spark.table(name).select(*schema.names)
    return spark.read.schema(schema).parquet(table_path(root, name))


# JSON export -------------------------------------------------------------

EXPORT_NAME = "graph_drug_mention"
#: Table bytes behind one exported file; its JSON text is several times as long.
FILE_BYTES = 64 << 20


def _export_file_name(shard: int, n_files: int, base: str) -> str:
    if n_files == 1:
        return f"{base}.json"
    return f"{base}-{shard:05d}-of-{n_files:05d}.json"


def _json_value(col: Column) -> Column:
    """The JSON text of a value of any type, nulls written out."""
    held = F.to_json(F.struct(col.alias("v")), {"ignoreNullFields": "false"})  # {"v":...}
    return held.substr(F.lit(6), F.length(held) - 6)


def _json_pieces(df: DataFrame, carried: list[Column]) -> DataFrame:
    """Each row of ``df`` as a JSON object in pieces: a line per column and per array element.

    ``carried`` columns are repeated on each line; ``field`` and ``item`` give its place in the
    object.  A row with a long array thus never becomes one long text.
    """
    fields = df.schema.fields
    ends = [F.coalesce(F.size(f.name), F.lit(-1)) if isinstance(f.dataType, T.ArrayType) else F.lit(-1) for f in fields]
    field, item, end = F.col("field"), F.col("item"), F.get(F.array(*ends), F.col("field"))

    def text(k: int, f: T.StructField) -> Column:
        name = F.lit(("," if k else "{") + json.dumps(f.name, ensure_ascii=False) + ":")
        if not isinstance(f.dataType, T.ArrayType):
            return F.concat(name, _json_value(F.col(f.name)))
        return (F.when(item < 0, F.concat(name, F.when(F.col(f.name).isNull(), "null").otherwise("[")))
                .when(item == end, "]")
                .otherwise(F.concat(F.when(item > 0, ",").otherwise(""), _json_value(F.get(f.name, item)))))

    texts = F.when(field == 0, text(0, fields[0]))
    for k, f in enumerate(fields[1:], 1):
        texts = texts.when(field == k, text(k, f))
    closed = F.when((field == len(fields) - 1) & (item == end), "}").otherwise("")
    return (df.select("*", *carried).select("*", F.explode(F.array(*map(F.lit, range(len(fields))))).alias("field"))
            .select("*", F.explode(F.sequence(F.lit(-1), end)).alias("item"))
            .withColumn("text", F.concat(texts, closed)))


def export_json_arrays(df: DataFrame, folder: str, key_cols: list[str],
                       n_files: int | None = None, base_name: str = EXPORT_NAME) -> list[str]:
    """Write ``df`` as ``n_files`` UTF-8 files, each holding one JSON array.

    By default there is one file per started ``FILE_BYTES`` of the table.  Rows are
    assigned to files by a hash of ``key_cols`` and written in key order, each over
    several lines: one per column and per element of its arrays.  The first line of a
    file also opens its array, the first of each later object starts with a comma, the
    last closes the array.  The lines are written once and each file's ends found by a
    partial aggregation, so the only task that sees all rows of a file is its writer,
    which streams them.  A file with no rows holds ``[]``.  NULL fields are written as
    ``null``.

    Earlier output in ``folder`` is replaced.  Returns the file paths.
    """
    spark = df.sparkSession
    if n_files is None:
        n_files = max(1, -(-stored_bytes(df) // FILE_BYTES))
    shard = F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(n_files)).cast("int")
    keys = F.struct(*[F.col(c) for c in key_cols])
    pieces = _json_pieces(df, [shard.alias("shard"), F.monotonically_increasing_id().alias("row")])
    place = F.struct(keys.alias("key"), "row", "field", "item")
    placed = written(pieces.select("shard", place.alias("place"), "text"), "export-lines")
    ends = placed.groupBy("shard").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    begins = (F.col("place.field") == 0) & (F.col("place.item") == -1)
    line = F.concat(F.when(F.col("place") == F.col("first"), "[").when(begins, ",").otherwise(""), F.col("text"),
                    F.when(F.col("place") == F.col("last"), "]").otherwise(""))
    lines = placed.join(F.broadcast(ends), "shard").select("shard", "place", line.alias("value"))
    empty = (spark.range(n_files).select(F.col("id").cast("int").alias("shard")).join(F.broadcast(ends), "shard", "left_anti")
             .withColumn("value", F.lit("[]")))
    out = (lines.unionByName(empty, allowMissingColumns=True)
           .repartition("shard").sortWithinPartitions("shard", "place"))
    staging = folder.rstrip("/")
    (out.select("shard", "value").write.mode("overwrite")
     .partitionBy("shard").text(staging))
    return _rename_shards(spark, staging, n_files, base_name)


def _rename_shards(spark: SparkSession, folder: str, n_files: int, base: str) -> list[str]:
    """Move each ``shard=i/part-*`` file written by this export to its final name."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(conf)
    written = []
    for shard in range(n_files):
        shard_dir = jvm.org.apache.hadoop.fs.Path(root, f"shard={shard}")
        parts = [s.getPath() for s in fs.listStatus(shard_dir)
                 if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one file for shard {shard}, found {len(parts)}")
        target = jvm.org.apache.hadoop.fs.Path(root, _export_file_name(shard, n_files, base))
        if not fs.rename(parts[0], target):
            raise RuntimeError(f"could not move {parts[0]} to {target}")
        fs.delete(shard_dir, True)
        written.append(target.toString())
    return written


def read_json_export(spark: SparkSession, folder: str, schema: T.StructType,
                     base_name: str = EXPORT_NAME) -> DataFrame:
    """Read the objects of every exported JSON array file back as rows."""
    pattern = f"{folder.rstrip('/')}/{base_name}*.json"
    return spark.read.schema(schema).option("multiLine", "true").json(pattern)
