"""Dictionary matching against titles, checked against a brute-force join."""

from pyspark.sql import functions as F

from mentiongraph.operators import mentions
from mentiongraph.plans.inputs import RawTables

# Made-up dictionary: names inside names, metacharacters, a space, a leading
# accented capital, one name under two codes, short names, empty and NULL names.
DRUGS = [
    ("A01", "Diphenhydramine"), ("A02", "Diphen"), ("B01", "Iso.prenaline"),
    ("B02", "Tetra+cycline"), ("B03", "Beta blocker"), ("C01", "Éthanol"),
    ("C02", "Atropine"), ("C03", "Atropine"), ("D01", "ab"), ("D02", "x"),
    ("E01", ""), ("E02", None), ("A01", "Diphenhydramine"),
]

# Made-up titles: case variants, a name inside a longer word, a name twice,
# metacharacters that must stay literal, non-ASCII text, a long title, a
# repeated row, and NULL and empty titles.
TITLES = [
    (1, "DIPHENHYDRAMINE hydrochloride and diphen again"),
    (2, "antidiphenic effects of isoXprenaline"),
    (3, "Iso.prenaline vs tetra+cycline in a beta blocker trial"),
    (4, "éthanol and Éthanol — twice, 日本語 ab"),
    (5, "atropine atropine ATROPINE"),
    (6, "nothing here"),
    (7, None),
    (8, ""),
    (9, ("lorem ípsum " * 400) + "tetra+cycline"),
    (10, "DIPHENHYDRAMINE hydrochloride and diphen again"),
    (11, "x marks the spot ab ab"),
]


def _frames(spark):
    drugs = spark.createDataFrame(DRUGS, "atccode string, drug string")
    arts = spark.createDataFrame(TITLES, "k bigint, article_title string").withColumn(
        "article_key", F.col("k").cast("string"))
    return drugs, arts


def _brute(arts, drugs):
    names = drugs.select("atccode", "drug").distinct().where(F.length("drug") > 0)
    return (arts.where(F.length("article_title") > 0).crossJoin(names)
            .where(F.lower("article_title").contains(F.lower("drug"))))


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_matches_brute_force(spark):
    drugs, arts = _frames(spark)
    cols = ["k", "atccode", "drug"]
    want = _rows(_brute(arts, drugs), cols)
    assert _rows(mentions.match_mentions(arts, drugs), cols) == want
    assert (1, "A02", "Diphen") in want and (2, "A02", "Diphen") in want
    assert not any(r[0] == 2 and r[1] == "B01" for r in want)


def test_repeated_rows_repeat_pairs_and_name_twice_counts_once(spark):
    drugs, arts = _frames(spark)
    dup = arts.drop("article_key").unionByName(arts.where("k = 5").drop("article_key"))
    got = mentions.match_mentions(dup, drugs)
    atro = got.where("k = 5 and drug = 'Atropine'").groupBy("atccode").count().collect()
    assert sorted((r["atccode"], r["count"]) for r in atro) == [("C02", 2), ("C03", 2)]


def test_case_of_title_or_name_does_not_change_rows(spark):
    drugs, arts = _frames(spark)
    base = _rows(mentions.match_mentions(arts, drugs), ["k", "atccode"])
    upper = mentions.match_mentions(arts.withColumn("article_title", F.upper("article_title")),
                                    drugs.withColumn("drug", F.lower("drug")))
    assert _rows(upper, ["k", "atccode"]) == base


def test_shuffled_dictionary_broadcast_off_gives_same_rows(spark):
    drugs, arts = _frames(spark)
    cols = ["k", "atccode", "drug"]
    want = _rows(mentions.match_mentions(arts, drugs), cols)
    got = mentions.match_mentions(arts.repartition(3), drugs.repartition(2), broadcast_below=0)
    assert _rows(got, cols) == want
    # Only row numbers and grams are dealt out by gram; names meet them there.
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    by_gram = plan[plan.index("Join Inner, (_key"):]
    assert "Project [_row" in by_gram.splitlines()[1] or "Aggregate [_row" in by_gram.splitlines()[1]
    assert "article_title" not in by_gram.splitlines()[1]


def _check_tables(spark, tables_dir):
    t = RawTables(spark, tables_dir)
    got = t.mentions
    brute = (_brute(t.article_rows, t.drugs).select(*mentions.MENTION_COLUMNS))
    assert got.count() == brute.count()
    assert got.exceptAll(brute).count() == 0
    assert brute.exceptAll(got).count() == 0
    keyless = mentions.mention_pairs(t.clinical_trials, t.pubmed, t.drugs)
    assert keyless.exceptAll(got).count() == 0 and got.exceptAll(keyless).count() == 0


def test_small_tables_match_brute_force(spark, small_dir):
    _check_tables(spark, small_dir)


def test_odd_tables_match_brute_force(spark, odd_dir):
    _check_tables(spark, odd_dir)
