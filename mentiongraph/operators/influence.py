"""Influence of journals in the graph that links them to the drugs they mention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentiongraph.session import written

DAMPING = 0.85
#: Largest relative error of a score.
TOLERANCE = 1e-4


def journal_influence(pairs: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Score of every journal, given distinct (drug_name, drug_atc_code, journal_title) rows.

    A node's score is its even share of ``1 - damping`` plus ``damping`` times what its
    neighbours pass on; each divides its score evenly among its edges.  A NULL title is one
    journal.  Returns journal_title, influence and drugs, the journal's number of edges.

    The rounds work on scores per edge, of which each is a constant plus ``damping`` times
    the mean of its neighbours'.  So the largest change of a round bounds the error left, and
    Chebyshev weights need about a third of the rounds of plain repetition.
    """
    drug = F.xxhash64(F.lit("drug"), "drug_name", F.col("drug_name").isNull(), "drug_atc_code", F.col("drug_atc_code").isNull())
    journal = F.xxhash64(F.lit("journal"), "journal_title", F.col("journal_title").isNull())
    links = written(pairs.distinct().select(drug.alias("a"), journal.alias("b"), "journal_title"), "links")
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = written(both, "edges")
    degrees = edges.groupBy("a").agg(F.count(F.lit(1)).alias("edges"))
    nodes = degrees.count()
    start = (F.lit(1 - damping) / F.lit(float(max(nodes, 1))) / F.col("edges"))
    state = written(degrees.select("a", "edges", start.alias("share"), F.lit(0.0).alias("before"),
                                   F.lit(1.0 / max(edges.count(), 1)).alias("now")), "scores")
    weight = 1.0
    while nodes:
        passed = edges.join(state.select(F.col("a").alias("b"), "now"), "b").groupBy("a").agg(F.avg("now").alias("mean"))
        stepped = F.col("share") + damping * F.col("mean")
        state = written(state.join(passed, "a").select(
            "a", "edges", "share", F.col("now").alias("before"), (stepped - F.col("now")).alias("change"),
            (F.lit(weight) * (stepped - F.col("before")) + F.col("before")).alias("now"), stepped.alias("stepped")), "scores")
        largest, least = state.agg(F.max(F.abs("change")), F.min("stepped")).first()
        if largest * damping / (1 - damping) <= tolerance * least:
            break
        weight = 1 / (1 - damping ** 2 / 2) if weight == 1.0 else 1 / (1 - damping ** 2 * weight / 4)
    titles = links.groupBy("b").agg(F.first("journal_title").alias("journal_title"))
    scores = state.select(F.col("a").alias("b"), (F.col("stepped" if nodes else "now") * F.col("edges")).alias("influence"),
                          F.col("edges").alias("drugs"))
    return titles.join(scores, "b").select("journal_title", "influence", "drugs")
