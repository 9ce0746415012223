"""Mentions over time: months with a new level, and distinct drugs in any run of months."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mentiongraph.session import written

#: Least gain in log-likelihood for a month to begin a new level.
MIN_GAIN = 10.0
#: Gains closer than this are equal.
EQUAL_GAIN = 1e-6

SHIFTS = T.ArrayType(T.StructType([
    T.StructField("at", T.IntegerType()), T.StructField("mean_before", T.DoubleType()), T.StructField("mean_after", T.DoubleType())]))


def level_shifts(counts: np.ndarray, min_gain: float) -> list[tuple[int, float, float]]:
    """Where a series of counts is split into stretches of one level: (index, mean before, mean after)."""
    total = np.concatenate([[0.0], np.cumsum(counts)])

    def fit(start, end):
        held, n = total[end] - total[start], np.asarray(end - start, dtype=float)
        return np.where(held > 0, held * np.log(np.where(held > 0, held, 1) / n), 0.0)

    cuts, open_stretches = [0, len(counts)], [(0, len(counts))]
    while open_stretches:
        start, end = open_stretches.pop()
        inner = np.arange(start + 1, end)
        if len(inner):
            gains = fit(start, inner) + fit(inner, end) - fit(start, end)
            if gains.max() > min_gain:
                at = int(inner[np.argmax(gains >= gains.max() - EQUAL_GAIN)])
                cuts.append(at)
                open_stretches += [(start, at), (at, end)]
    cuts.sort()
    means = [(total[b] - total[a]) / (b - a) for a, b in zip(cuts, cuts[1:])]
    return list(zip(cuts[1:-1], means, means[1:]))


def mention_shifts(mentions: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """Months in which a drug's mentions jump or drop to a new level.

    Series run over all months between the first and last mention of any drug, so a drug's
    counts fit in a row however often it is mentioned.  Mentions without a date don't count.
    They are counted once and the counts written, as the first and last month are needed first.
    """
    month = (F.year("date") * 12 + F.month("date") - 1).alias("month")
    monthly = mentions.where(F.col("date").isNotNull()).groupBy("drug", "atccode", month).agg(F.count(F.lit(1)).alias("n"))
    monthly = written(monthly, "monthly-mentions")
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    first, months = first or 0, (last or 0) - (first or 0) + 1

    @F.pandas_udf(SHIFTS)
    def shifts(series: pd.Series) -> pd.Series:
        def of_one(pairs) -> list[tuple[int, float, float]]:
            counts = np.zeros(months)
            for pair in pairs:
                counts[pair["month"] - first] = pair["n"]
            return [{"at": at, "mean_before": a, "mean_after": b} for at, a, b in level_shifts(counts, min_gain)]
        return series.map(of_one)

    found = (monthly.groupBy("drug", "atccode").agg(F.collect_list(F.struct("month", "n")).alias("series"))
             .withColumn("shifts", shifts("series")))
    at = F.col("at") + F.lit(first)
    return (found.select(F.col("drug").alias("drug_name"), F.col("atccode").alias("drug_atc_code"), F.inline("shifts"))
            .select("drug_name", "drug_atc_code", F.make_date(F.floor(at / 12).cast("int"), at % 12 + 1, F.lit(1)).alias("month"),
                    "mean_before", "mean_after"))


# Distinct drugs of a period ------------------------------------------------------

#: A sketch has 2**12 registers at most: its estimates are within 5 % in 99 of 100 cases.
SKETCH_SIZE = 12


def monthly_sketches(mentions: DataFrame) -> DataFrame:
    """A small summary of the drug names that each journal mentions in each month."""
    return (mentions.where(F.col("date").isNotNull()).groupBy("journal_title", F.trunc("date", "month").alias("month"))
            .agg(F.hll_sketch_agg(F.coalesce("drug", F.lit("")), SKETCH_SIZE).alias("sketch")))


def merged_sketches(sketches: DataFrame) -> DataFrame:
    """One summary per journal and month, from those of several loads."""
    return sketches.groupBy("journal_title", "month").agg(F.hll_union_agg("sketch").alias("sketch"))


def drugs_by_period(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimated distinct drugs per journal in the ``months`` months that end with each of its months.

    Only summaries are read.  Each is passed on to the later months whose period it is in.
    """
    passed = sketches.select("journal_title", "sketch", F.col("month").alias("own"), F.explode(
        F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda k: F.add_months("month", k))).alias("month"))
    present = F.max(F.col("own") == F.col("month"))
    return (passed.groupBy("journal_title", "month")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_drugs"), present.alias("present"))
            .where("present").select("journal_title", "month", F.greatest("approx_drugs", F.lit(1)).cast("long").alias("approx_drugs")))
