"""Matching the drug dictionary against article titles.

A drug mentions an article when the lower-cased title contains the lower-cased
name as a literal substring: no word boundaries, no accent folding, and
characters such as ``.`` or ``+`` are literal.

Testing every (article, drug) pair costs articles x drugs.  Instead each name
is keyed by the first bytes of its lower-cased UTF-8 form, 4, 8 or 12 of them
(the whole name when shorter), and each title is cut into its byte substrings of
the key lengths in use.  Names share their first syllables, so with short keys
alone the candidates of a title would grow with the dictionary.  Bytes, not characters: a character offset into a UTF-8 string
is found by scanning from its start, which makes cutting every position of a
long title quadratic, while a byte offset is direct.  For valid UTF-8 a name
occurs in a title as characters exactly when it occurs as bytes.  Keys are joined by
their hash, a number being looked up far faster than bytes; the confirmation is exact.

The explosion, the broadcast hash join on the gram and the confirmation are
fused into one whole-stage-generated stage: carried columns stay references
into the input row, and only confirmed matches are materialised.  The
confirmation compares the whole name at the key's place, and keeps its first occurrence,
so every (name, article row) match appears exactly once, and there is no
shuffle at all.  The work per title grows with its length, not with the
dictionary.

A dictionary too large for every task is joined by a shuffle instead.  Then only
grams and row numbers move; each title moves once, to meet its candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentiongraph.session import written

#: Keys are one to three times this many bytes long, as long as the name allows.
GRAM = 4

#: Largest dictionary, in bytes of its names and codes, sent to every task.
BROADCAST_BELOW = 64 << 20

MENTION_COLUMNS = ["source", "drug", "atccode", "date", "journal_title", "article_title", "id"]


def dictionary(drugs: DataFrame) -> DataFrame:
    """Distinct ``(atccode, drug)`` pairs of an accepted drugs table."""
    return drugs.select("atccode", "drug").distinct()


def tag_articles(trials: DataFrame, pubmed: DataFrame) -> DataFrame:
    """Union of trial and publication rows with a ``source`` column."""
    cols = ["date", "journal_title", "article_title", "id"]
    return (trials.select(F.lit("trial").alias("source"), *cols)
            .unionByName(pubmed.select(F.lit("pubmed").alias("source"), *cols)))


def _title_grams(titled: DataFrame, lengths: list[int]) -> DataFrame:
    """One row per (article row, byte position, key length) with the hash ``_key`` of its gram.

    ``explode`` and binary ``substr`` are compiled by whole-stage code
    generation; a binary offset is direct, unlike a character offset.
    """
    with_n = titled.select("*", F.explode(F.array(*[F.lit(x) for x in lengths])).alias("_n"))
    last = F.greatest(F.length("_title_b") - F.col("_n") + 1, F.lit(1))
    with_pos = with_n.select("*", F.explode(F.sequence(F.lit(1), last)).alias("_pos"))
    return with_pos.withColumn("_key", F.xxhash64(F.col("_title_b").substr(F.col("_pos"), F.col("_n"))))


def _first_byte_position(text: str, part: str):
    """1-based byte position of the first occurrence of ``part``; 0 when absent."""
    at = F.instr(F.col(text), F.col(part))
    before = F.octet_length(F.col(text).substr(F.lit(1), at - 1))
    return F.when(at > 0, before + 1).otherwise(F.lit(0))


def match_mentions(articles: DataFrame, drugs: DataFrame, gram: int = GRAM,
                   broadcast_below: int = BROADCAST_BELOW) -> DataFrame:
    """One row per (drug pair, article row) whose title contains the name.

    ``articles`` needs ``article_title`` (other columns are carried);
    ``drugs`` needs ``atccode`` and ``drug`` and is deduplicated here.  NULL or
    empty names and titles never match.  Repeated article rows give repeated
    pairs; a name found twice in a title gives one row.
    """
    names = (dictionary(drugs)
             .where(F.length("drug") > 0)
             .withColumn("_drug_lc", F.lower("drug")))
    size = F.octet_length("_drug_lc")
    key_size = F.when(size < gram, size).otherwise(F.least(F.floor(size / gram).cast("int"), F.lit(3)) * gram)
    names = names.withColumn("_key", F.col("_drug_lc").cast("binary").substr(F.lit(1), key_size))
    # One small aggregate over the dictionary: its size (for the broadcast
    # decision) and the key lengths titles must be cut into.
    held = F.octet_length("drug") + F.octet_length("_drug_lc") + F.coalesce(F.octet_length("atccode"), F.lit(0))
    stats = names.agg(F.sum(held).alias("bytes"),
                      F.collect_set(F.length("_key")).alias("lengths")).first()
    lengths = sorted(int(x) for x in (stats["lengths"] or []) if x)
    carried = list(articles.columns)
    if not lengths:
        return _empty_mentions(articles)
    side = names.select("atccode", "drug", "_drug_lc", F.xxhash64("_key").alias("_name_key"))
    if stats["bytes"] >= broadcast_below:
        return _match_by_shuffle(articles, side, lengths).select(*carried, "atccode", "drug")
    side = F.broadcast(side.withColumn("_drug_b", F.col("_drug_lc").cast("binary")))
    titled = _folded(articles)
    # Comparing bytes in place is cheap, so few candidates are searched for their first occurrence.
    here = F.col("_title_b").substr(F.col("_pos"), F.length("_drug_b")) == F.col("_drug_b")
    # The first occurrence of the whole name exists exactly when the title
    # contains the name, and only once per title.  The test reads the name's
    # column, so it runs on join candidates only.
    first_occurrence = _first_byte_position("_title_lc", "_drug_lc") == F.col("_pos")
    joined = _title_grams(titled, lengths).join(
        side, (F.col("_key") == F.col("_name_key")) & here & first_occurrence)
    return joined.select(*carried, "atccode", "drug")


def _folded(articles: DataFrame) -> DataFrame:
    """Articles with a title, with its lower-cased text and bytes."""
    return (articles.where(F.length("article_title") > 0)
            .withColumn("_title_lc", F.lower("article_title"))
            .withColumn("_title_b", F.col("_title_lc").cast("binary")))


def _match_by_shuffle(articles: DataFrame, names: DataFrame, lengths: list[int]) -> DataFrame:
    """Candidates by row number and gram first, then one join with the titles to confirm them."""
    rows = written(articles.withColumn("_row", F.monotonically_increasing_id()), "articles-by-row")
    grams = _title_grams(_folded(rows).select("_row", "_title_b"), lengths).select("_row", "_key").distinct()
    found = grams.join(names, F.col("_key") == F.col("_name_key")).select("_row", "atccode", "drug", "_drug_lc")
    return rows.join(found, "_row").where(F.contains(F.lower("article_title"), F.col("_drug_lc")))


def _empty_mentions(articles: DataFrame) -> DataFrame:
    """No usable names: an empty result with the matched schema."""
    return (articles.where(F.lit(False))
            .withColumn("atccode", F.lit(None).cast("string"))
            .withColumn("drug", F.lit(None).cast("string")))


def mention_pairs(trials: DataFrame, pubmed: DataFrame, drugs: DataFrame, **kw) -> DataFrame:
    """The flat mention table over trials (``trial``) and publications (``pubmed``)."""
    matched = match_mentions(tag_articles(trials, pubmed), drugs, **kw)
    return matched.select(*MENTION_COLUMNS)
