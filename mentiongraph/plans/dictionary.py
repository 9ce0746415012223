"""Keep the history of the drug dictionary as full snapshots of it arrive.

The history is a keyed table with one version per merge.  A merge writes the
rejects of its snapshots, then the history, and last the list of merged snapshots;
a run stopped before that repeats the merge and replaces what it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiongraph.operators import cdc, ingest
from mentiongraph.schemas import DRUGS_SPEC, ERRORS
from mentiongraph.streaming.common import committed_batches, latest_snapshot, read_batches, write_batch

HISTORY, MERGED, REJECTS = "drug_history", "merged_snapshots", "errors_drugs"
HISTORY_SCHEMA = ("atccode string, drug string, first_seen timestamp, last_seen timestamp, "
                  "deleted boolean, last_updated timestamp")
SNAPSHOT_SCHEMA = "path string, arrived_at timestamp"


def update_history(spark: SparkSession, lines: DataFrame, out_root: str) -> DataFrame:
    """Merge the snapshots among ``lines`` that were not merged before; return the history.

    ``lines`` has path, arrived_at and line; each path is one snapshot.  The first call
    takes all its snapshots at once, later ones merge one at a time in arrival order.
    A snapshot older than one already merged is an error, as it would need a rebuild.
    """
    merged = read_batches(spark, out_root, MERGED, _schema(spark, SNAPSHOT_SCHEMA))
    # One row per delivered dictionary file, so the list is short.
    new = (lines.select("path", "arrived_at").distinct().join(merged, "path", "left_anti")
           .orderBy("arrived_at", "path").collect())
    last = merged.orderBy(F.desc("arrived_at"), F.desc("path")).first()
    if new and last and (new[0].arrived_at, new[0].path) < (last.arrived_at, last.path):
        raise ValueError(f"{new[0].path} arrived before {last.path}, which is already merged")
    batch = len(committed_batches(spark, out_root, MERGED))
    for group in ([[s] for s in new] if last else [new] if new else []):
        snapshots = spark.createDataFrame(group, SNAPSHOT_SCHEMA)
        classified = ingest.classify_csv(lines.join(F.broadcast(snapshots.select("path")), "path", "left_semi"),
                                         DRUGS_SPEC)
        write_batch(ingest.rejects(classified), out_root, REJECTS, batch, ERRORS)
        entries = classified.where(F.col("outcome") == ingest.ACCEPTED).select("path", *cdc.ENTRY)
        if last:
            before = latest_snapshot(spark, out_root, HISTORY, _schema(spark, HISTORY_SCHEMA), before=batch)
            history = cdc.merge_snapshot(before, entries, group[0].arrived_at)
        else:
            history = cdc.dictionary_history(entries, snapshots)
        write_batch(history, out_root, HISTORY, batch)
        write_batch(snapshots, out_root, MERGED, batch)
        batch += 1
    return read_history(spark, out_root)


def read_history(spark: SparkSession, out_root: str) -> DataFrame:
    """The newest version of the history; empty before the first merge."""
    schema = _schema(spark, HISTORY_SCHEMA)
    current = latest_snapshot(spark, out_root, HISTORY, schema)
    return current if current is not None else spark.createDataFrame([], schema)


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema
