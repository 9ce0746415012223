"""Turn conversations into training examples that each teach one reply.

Every assistant turn becomes an example of its own: all turns before it are the
context, and only that reply is trainable.  Turns after the last reply come as
one more example without a trainable part, so no text is lost.

A turn is written as ``<|role|>text<|end|>``.  Inside roles and texts ``&``, ``<``
and ``>`` are written as character references, so no text can imitate a marker
and reading the example back gives the exact turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
END = "<|end|>"


MARKS = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def escaped(text: Column) -> Column:
    """Text without any ``<`` or ``>``."""
    for mark, written in MARKS:
        text = F.replace(text, F.lit(mark), F.lit(written))
    return text


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    for mark, written in reversed(MARKS):
        text = F.replace(text, F.lit(written), F.lit(mark))
    return text


def reply_examples(conversations: DataFrame) -> DataFrame:
    """One example per assistant turn: ``text`` with one trainable span.

    Takes conv_id, turn, role and text; other columns are ignored, null roles and
    texts are empty, and repeated rows are turns of their own.  Turns are ordered
    by (turn, role, text).  ``example`` counts from 0 in a conversation;
    ``loss_start`` and ``loss_length`` give the reply's escaped characters in
    ``text``, and are 0 for an example without one.  No turns give no rows.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    talks = (conversations.groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
             .withColumn("heads", F.transform("turns", lambda t: F.concat(F.lit("<|"), escaped(t["role"]), F.lit("|>"))))
             .withColumn("bodies", F.transform("turns", lambda t: escaped(t["text"])))
             .withColumn("written", F.zip_with("heads", "bodies", lambda h, b: F.concat(h, b, F.lit(END)))))
    last = F.size("turns") - 1
    targets = F.filter(F.sequence(F.lit(0), last), lambda i: (
        (F.get(F.col("turns"), i)["role"] == ASSISTANT) | (i == last)))
    one = talks.select("*", F.posexplode(targets).alias("example", "target"))
    body = F.get("bodies", F.col("target"))
    context = F.array_join(F.slice("written", F.lit(1), F.col("target")), "")
    trained = F.get("turns", F.col("target"))["role"] == ASSISTANT
    return (one.withColumn("context", context).select(
        "conv_id", "example", F.concat("context", F.get("written", F.col("target"))).alias("text"),
        F.when(trained, F.length("context") + F.length(F.get("heads", F.col("target")))).otherwise(0)
        .cast("long").alias("loss_start"),
        F.when(trained, F.length(body)).otherwise(0).cast("long").alias("loss_length")))


def read_turns(text: Column) -> Column:
    """The (role, text) turns of an example, read back from its text alone."""
    written = F.filter(F.split(text, r"<\|end\|>"), lambda t: t != "")
    return F.transform(written, lambda t: F.struct(
        unescaped(F.substr(F.substring_index(t, "|>", 1), F.lit(3))).alias("role"),
        unescaped(F.substr(t, F.locate("|>", t) + 2)).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Digests of each conversation, read back from its examples.

    A conversation's last example holds all its turns.  The trained text is what
    lies under the loss spans of its examples, in order.
    """
    trained = F.struct("example", unescaped(
        F.substr("text", F.col("loss_start").cast("int") + 1, F.col("loss_length").cast("int"))).alias("text"))
    read = examples.groupBy("conv_id").agg(
        read_turns(F.max_by("text", "example")).alias("turns"),
        F.array_join(F.sort_array(F.collect_list(trained))["text"], "").alias("trained"),
        F.sum(F.length("text")).alias("formatted_chars"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.encode(F.array_join(lines, ""), "UTF-8"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.encode("trained", "UTF-8"), 256).alias("loss_sha256"), "formatted_chars")
