"""Remove passages that recur across documents, by content-defined windows of lines.

Each line is hashed, and so is every pair of neighbouring lines.  Where pairs recur
in the corpus, a window is taken forwards and one backwards from each line, of just
more than MIN_WORDS words.  Such windows depend only on what the lines say, and
together they cover a shared passage wherever it stands in a document.

A line goes if a window around it occurs as a whole in an earlier document, and its
lines are equal byte by byte; the first copy stays.  Everything works on one small
row per line; only documents that lose lines are put together anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from mentiongraph.llm.common import stored, table

#: Only passages of more words than this are removed.
MIN_WORDS = 50


def document_lines(docs: DataFrame) -> DataFrame:
    """One row per line, with the hashes and words of this line and the next."""
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    facts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.transform(lines, lambda x: F.struct(
        F.xxhash64(x).alias("hash"),
        (F.length(x) - F.length(F.replace(x, F.lit(" "))) + 1).alias("words"))).alias("own"))
    follow = F.slice("own", F.lit(2), F.greatest(F.size("own") - 1, F.lit(0)))
    both = facts.select("doc_id", "own", follow.alias("next"))
    return (both.select("doc_id", F.posexplode(F.arrays_zip("own", "next")).alias("line", "x"))
            .select("doc_id", "line", "x.own.hash", "x.own.words",
                    F.col("x.next.hash").alias("next_hash"), F.col("x.next.words").alias("next_words")))


def recurring_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """Lines in runs whose neighbouring pairs all recur: doc_id, run, line, hash, words.

    Every passage that two documents share lies within one run, but a run can join
    pairs of different documents.  A line of more than ``min_words`` needs no pair.
    """
    single = lines.where(F.col("words") > min_words).withColumn("next_hash", F.lit(None).cast("long"))
    rolled = (lines.where(F.col("next_hash").isNotNull()).unionByName(single)
              .withColumn("rolled", F.xxhash64("hash", F.coalesce("next_hash", F.lit(0)), F.col("next_hash").isNull())))
    shared = stored(rolled.groupBy("rolled").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                    .where("first < last").select("rolled"), "recurring")
    found = rolled.join(shared, "rolled").repartition("doc_id")
    here = F.struct("line", "hash", "words")
    ahead = F.struct((F.col("line") + 1).alias("line"), F.col("next_hash").alias("hash"), F.col("next_words").alias("words"))
    each = (found.select("doc_id", F.explode(F.when(F.col("next_hash").isNull(), F.array(here)).otherwise(F.array(here, ahead)))
                         .alias("x")).select("doc_id", "x.*").distinct())
    run = F.col("line") - F.row_number().over(Window.partitionBy("doc_id").orderBy("line"))
    return (each.withColumn("run", run)
            .withColumn("run_words", F.sum("words").over(Window.partitionBy("doc_id", "run")))
            .where(F.col("run_words") > min_words).drop("run_words"))


def repeated_passages(lines: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines to remove and the lines that they copy: doc_id, line, hash, removed."""
    run = Window.partitionBy("doc_id", "run")
    runs = stored(recurring_runs(lines, min_words).withColumn("end", F.sum("words").over(run.orderBy("line")))
                  .withColumn("start", F.col("end") - F.col("words")), "runs")
    forwards = run.orderBy("start").rangeBetween(0, min_words)
    backwards = run.orderBy("end").rangeBetween(-min_words, 0)

    def window(over: WindowSpec) -> Column:
        return F.struct(F.min("line").over(over).alias("line"), F.max("line").over(over).alias("to"),
                        (F.max("end").over(over) - F.min("start").over(over)).alias("held"),
                        F.xxhash64(F.collect_list("hash").over(over)).alias("whole"))

    windows = stored(runs.select("doc_id", F.array(window(forwards), window(backwards)).alias("both"))
                     .select("doc_id", F.explode("both").alias("x")).select("doc_id", "x.*")
                     .where(F.col("held") > min_words).drop("held"), "windows")
    known = stored(
        windows.groupBy("whole").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.max("doc_id").alias("last"))
        .where(F.col("first.doc_id") < F.col("last")).select("whole", "first"), "known")
    copies = windows.join(known, "whole").where(F.col("doc_id") > F.col("first.doc_id")).select(
        "doc_id", "line", F.struct("to", F.col("line").alias("from"), "first").alias("copy"))

    furthest = F.max("copy").over(Window.partitionBy("doc_id").orderBy("line").rangeBetween(
        Window.unboundedPreceding, Window.currentRow))
    gone = (runs.select("doc_id", "line", "hash").unionByName(copies, allowMissingColumns=True)
            .withColumn("copy", furthest).where(F.col("hash").isNotNull() & (F.col("copy.to") >= F.col("line"))))
    first_line = F.col("copy.first.line") + F.col("line") - F.col("copy.from")
    sides = F.array(F.struct(F.col("doc_id"), F.col("line"), F.lit(True).alias("removed")),
                    F.struct(F.col("copy.first.doc_id").alias("doc_id"), first_line.alias("line"), F.lit(False).alias("removed")))
    return (gone.select("hash", F.explode(sides).alias("y")).select("y.doc_id", "y.line", "hash", "y.removed")
            .groupBy("doc_id", "line", "hash").agg(F.max("removed").alias("removed")))


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, counted: str = "removed_lines") -> DataFrame:
    """Documents without later copies of passages of more than ``min_words`` words.

    ``doc_id`` must be unique; a passage's copy with the smallest (doc_id, line)
    stays, and repeats within that document too.  All columns are kept; the
    number of removed lines replaces or adds the one called ``counted``.  A null text stays null, and a document that repeats
    others in full ends with an empty text.  Rows without a doc_id stay as they are,
    and so does the text of a doc_id that has several.  No documents give no rows.
    """
    marked = repeated_passages(stored(document_lines(docs), "lines"), min_words)
    while True:
        per_doc = marked.groupBy("doc_id").agg(F.sort_array(F.collect_list(
            F.struct("line", "hash", "removed"))).alias("_marked"))
        joined = stored(docs.join(per_doc, "doc_id", "left"), "marked")
        lines = F.split("text", "\n")
        texts = joined.where(F.col("_marked").isNotNull()).select(F.explode(F.transform(
            "_marked", lambda m: F.struct(m["hash"].alias("hash"), F.get(lines, m["line"]).alias("bytes")))).alias("x"))
        unlike = (texts.select("x.*").groupBy("hash", "bytes").count()
                  .groupBy("hash").count().where(F.col("count") > 1).select("hash"))
        if unlike.isEmpty():
            break
        marked = marked.join(unlike, "hash", "left_anti")  # different lines of one hash stay
    gone = F.transform(F.filter(F.coalesce("_marked", F.array()), lambda m: m["removed"]), lambda m: m["line"])
    left = joined.withColumn("_gone", gone)
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("_gone", i)), "\n")
    return (left.withColumn("text", F.when(F.size("_gone") == 0, F.col("text")).otherwise(kept))
            .withColumn(counted, F.size("_gone")).drop("_gone", "_marked"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text after repeated passages are removed."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs)
