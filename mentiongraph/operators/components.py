"""Connected components of large graphs, and drug clusters found with them.

Components are found by alternating two steps on the edge list.  The large-star
step links every node's larger neighbours to its smallest neighbour; the
small-star step does so for its smaller neighbours and itself.  Both keep the
components as they are, and the list ends as one star around each component's
smallest node, after a number of rounds that grows with the logarithm of the
graph's size, not with its diameter.  A node with very many neighbours is no hot
spot: its minimum is pre-aggregated, and its edges are joined with that minimum,
which adaptive execution can split.  Each round is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentiongraph.session import shared_dir


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One step over (a, b) edges with a > b; returns edges of the same form."""
    if larger:
        near = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = F.col("b") > F.col("a")
    else:
        near, move = edges, F.lit(True)
    least = near.groupBy("a").agg(F.min("b").alias("least"))
    if larger:
        least = least.withColumn("least", F.least("a", "least"))
    moved = near.where(move).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node of an undirected graph, the smallest node that it can reach.

    ``edges`` has columns a and b of one orderable type.  Returns (node,
    component) for every node that has an edge to another one; self-loops and
    repeated edges change nothing, and no edges give no rows.
    """
    shared_dir(edges.sparkSession)
    state = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where(F.col("a") != F.col("b")).distinct().checkpoint())
    mark = None
    while True:
        state = _star(_star(state, larger=True), larger=False).checkpoint()
        seen = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    roots = state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def drug_journal_components(pairs: DataFrame) -> DataFrame:
    """Per drug: the smallest drug of its component and the component's size.

    ``pairs`` holds (drug_name, drug_atc_code, journal_title) rows.  Drugs of one
    journal are linked to the journal's smallest drug; a NULL title is one journal.
    """
    shared_dir(pairs.sparkSession)
    nodes = pairs.select(F.struct("drug_name", "drug_atc_code").alias("drug"), "journal_title").distinct().checkpoint()
    hubs = nodes.groupBy("journal_title").agg(F.min("drug").alias("hub"))
    edges = (nodes.join(hubs, nodes["journal_title"].eqNullSafe(hubs["journal_title"]))
             .select(F.col("drug").alias("a"), F.col("hub").alias("b")))
    drugs = nodes.select("drug").distinct()
    found = connected_components(edges)
    labels = (drugs.join(found, drugs["drug"].eqNullSafe(found["node"]), "left")
              .select("drug", F.coalesce("component", "drug").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_drugs"))
    return labels.join(sizes, "label").select(
        F.col("drug.drug_name").alias("drug_name"), F.col("drug.drug_atc_code").alias("drug_atc_code"),
        F.col("label.drug_name").alias("component_drug_name"),
        F.col("label.drug_atc_code").alias("component_atc_code"),
        F.col("component_drugs").cast("long"))
