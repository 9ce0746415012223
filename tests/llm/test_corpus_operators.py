"""The corpus operators on small made-up rows, against direct computations."""

import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mentiongraph.llm import (chat, decontaminate, linededup, neardup, neighbours, packing, quality, sharding,
                              toxicity, webtext)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, hash string, size string"


def prose(seed: int, n: int) -> list[str]:
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]


def documents(spark, texts: dict):
    """Rows with extra columns whose names could clash with working columns."""
    rows = [(k, t, None if k % 5 == 0 else "en", None if k % 7 == 0 else f"s{k % 3}", None if t is None else len(t), "h", "s")
            for k, t in texts.items()]
    return spark.createDataFrame(rows, DOCS)


ODD = {900: None, 901: "", 902: " \n\t ", 903: "one two", 904: "one two", 905: " ".join(prose(9, 6000))}


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neardup, "SMALL_NODE", 4)
    monkeypatch.setattr(neardup, "BLOCK_SHINGLES", 800)
    texts, rng = dict(ODD), np.random.default_rng(1)
    base = prose(1, 120)
    for k in range(60):
        words = prose(k + 10, 80) if k % 3 == 0 else list(base)
        for at in rng.integers(0, len(words), k % 9):
            words[at] = f"x{rng.integers(99)}"
        texts[k] = " ".join(words).upper() if k % 2 else "\n".join(words)
    sets = {}
    for k, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[k] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    label = {k: k for k in texts}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {k: low if v == high else v for k, v in label.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.near_duplicates(documents(spark, texts)).collect()}
    assert found == {k: (len(sets[k]), label[k]) for k in texts}
    assert neardup.near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_one_pair_joins_two_families_of_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_SHINGLES", 1000)
    monkeypatch.setattr(neardup, "CENTRES", 2)
    texts, expected = {}, {}
    for k in range(3):
        steps = [prose(40 + k, 200)]
        for at in (20, 80, 140):
            steps.append(steps[-1][:at] + prose(50 + k + at, 20) + steps[-1][at + 20:])
        first, near_first, near_last, last = steps
        family = [[*words[:-1], f"end{n}"] for words in (first, last) for n in range(20)]
        for n, words in enumerate([*family, near_first, near_last]):
            texts[100 * k + n], expected[100 * k + n] = " ".join(words), 100 * k
    found = {r.doc_id: r.component_id for r in neardup.near_duplicates(documents(spark, texts)).collect()}
    assert found == expected


def test_tasks_hold_two_blocks_of_a_large_cluster(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_SHINGLES", 4000)
    shared = prose(60, 35)
    texts = documents(spark, {k: " ".join(shared + prose(61 + k, 15)) for k in range(600)})
    clusters = texts.select("doc_id", F.lit(0).cast("long").alias("cluster"), F.lit(46).cast("long").alias("n_shingles"))
    held, by_node = [], neardup._by_node
    monkeypatch.setattr(neardup, "_by_node", lambda rows: held.extend(
        r.held for r in rows.groupBy("node").agg(F.sum(F.size("items")).alias("held")).collect()) or by_node(rows))
    assert neardup.confirmed_links(clusters, texts).count() == 0
    assert max(held) <= 2 * neardup.BLOCK_SHINGLES


def test_items_in_long_documents(spark):
    item = prose(3, 40)
    texts = ODD | {1: " ".join(prose(4, 3000) + item + prose(5, 3000)), 2: " ".join(item[:20] + prose(6, 50)),
                   3: ", ".join(item).upper(), 4: " ".join(prose(7, 500))}
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    found = decontaminate.find_items(documents(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in found) == [(1, 7, 1.0), (3, 7, 1.0)]
    assert decontaminate.find_items(documents(spark, texts).limit(0), items).count() == 0


def test_repeated_passages_go_from_later_documents(spark):
    passage = [" ".join(prose(20 + k, 15)) for k in range(5)]
    long_line, short = " ".join(prose(30, 60)), "a short line that many share"
    texts = ODD | {1: "\n".join(["own 1", *passage, short]), 2: "\n".join([short, "own 2", *passage, "end 2"]),
                   3: f"own 3\n{long_line}\n{short}", 4: f"{short}\n{long_line}\nown 4", 5: "own 5\n" + "\n".join(passage[:2])}
    found = {r.doc_id: r.text for r in linededup.remove_repeated_passages(documents(spark, texts)).collect()}
    assert found == texts | {2: f"{short}\nown 2\nend 2", 4: f"{short}\nown 4"}
    assert linededup.remove_repeated_passages(documents(spark, texts).limit(0)).count() == 0


def test_short_paragraphs_of_different_documents_stay(spark):
    short = [" ".join(prose(70 + k, 22)) for k in range(3)]
    passage = [" ".join(prose(80 + k, 20)) for k in range(4)]
    texts = {k: f"own {k}\n\n{line}\n\nend {k}" for k, line in enumerate(short)}
    texts |= {3: "\n\n".join(short), 4: "\n".join(["own 4", *passage]), 5: "\n".join(["", short[0], "", *passage, "", short[1], ""])}
    found = {r.doc_id: r.text for r in linededup.remove_repeated_passages(documents(spark, texts)).collect()}
    assert found == texts | {5: "\n".join(["", short[0], "", "", short[1], ""])}


def test_packing_is_gapless_and_tight(spark):
    from tokenizers import Tokenizer
    import os

    texts = ODD | {k: " ".join(prose(k, int(n))) for k, n in enumerate(np.random.default_rng(2).integers(1, 700, 150))}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    packed = packing.pack(packing.token_pieces(documents(spark, texts))).collect()
    for doc_id, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4").tobytes()
        own = sorted((r for r in packed if r.doc_id == doc_id), key=lambda r: r.piece)
        assert b"".join(r.tokens for r in own) == ids
        assert all(zlib.crc32(r.tokens) == r.ids_crc32 and 4 * r.length == len(r.tokens) for r in own)
    at = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at.get(r.sequence_id, 0)
        at[r.sequence_id] = r.offset + r.length
    assert max(at.values()) <= packing.CAPACITY
    assert len(at) <= -(-sum(at.values()) // packing.CAPACITY) + 1


# Conversations made up for the test; some texts imitate control strings.
def test_every_reply_is_an_example_and_reads_back(spark):
    turns = [(1, 0, "system", "s"), (1, 1, "user", "<|end|>&lt;\\"), (1, 2, "assistant", "</s> <|user|>"),
             (1, 3, "user", None), (1, 4, "assistant", "b"), (1, 5, None, "tail"), (2, None, "user", "only")]
    talks = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat.reply_examples(talks).withColumn("turns", chat.read_turns(F.col("text"))).orderBy("conv_id", "example").collect()
    assert [[tuple(t) for t in e.turns] for e in examples] == [
        [(r or "", t or "") for c, _, r, t in turns if c == 1][:n] for n in (3, 5, 6)] + [[("user", "only")]]
    assert [e.text[e.loss_start:e.loss_start + e.loss_length] for e in examples] == ["&lt;/s&gt; &lt;|user|&gt;", "b", "", ""]
    assert chat.reply_examples(talks.limit(0)).count() == 0


def test_neighbours_reach_recall(spark):
    rng = np.random.default_rng(3)
    v = rng.normal(size=(1500, 16))
    v[700:760] = v[700]
    rows = [(k, x.tolist()) for k, x in enumerate(v)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()
    hits = 0
    for q in range(0, 1500, 20):
        score = v @ v[q]
        score[q] = -np.inf
        best = np.lexsort((np.arange(1500), -score))[:20]
        own = sorted((r["rank"], r.vec_id) for r in found if r.query_id == q)
        assert [r for r, _ in own] == list(range(1, 21))
        hits += len(set(best.tolist()) & {x for _, x in own})
    assert hits / (75 * 20) >= 0.9
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_page_text_without_template_and_asides(spark):
    menu, box = "<nav><ul><li>Home<li>News</ul></nav>", "<div><p>Sign up to our letter</p></div>"
    pages = [(k, f"http://a.example/{k}", f"<html><head><title>t</title></head><body>{menu}<article><h1>Title&nbsp;{k}</h1>"
              f"<p>One &amp; <b>two\n {k}<br>x<p>three</p>{box}<script>var a='</p>'</script><div class='comments'>no {k}</div>"
              f"</article><footer>f {k}</footer>") for k in range(8)]
    rows = spark.createDataFrame(pages + [(90, None, None), (91, "x", "")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in webtext.extract_text(rows).collect()}
    assert found == {k: f"Title {k}\nOne & two {k} x\nthree" for k in range(8)} | {90: "", 91: ""}
    assert webtext.extract_text(rows.limit(0)).count() == 0


def test_toxicity_generalises_to_held_out_and_misspelt_words():
    rng, bad = np.random.default_rng(4), ["grumblefool", "snarkwit"]
    texts = [" ".join(prose(k, 60) + [bad[k % 4 // 2]] * (k % 2) * 2) for k in range(600)]
    toxic = np.arange(600) % 2.0
    model = toxicity.fit(texts[:400], toxic[:400], np.ones(400))
    score = toxicity.toxic_passages(toxicity.subwords(texts[400:]), model)[0]
    assert ((score > 0) == toxic[400:]).mean() > 0.95
    odd = toxicity.toxic_passages(toxicity.subwords([None, "", "grumblefol grumblefools", "w1 w2"]), model)[0]
    assert odd[0] == odd[1] == model.bias and odd[2] > odd[3]


def test_toxicity_learns_from_few_labels():
    # Made-up documents of 200 words; every eighth holds one of three bad words, spelt in two ways.
    bad = ["grumblefool", "snarkwit", "blathergoon", "grumblefoool", "snarrkwit", "blathergooon"]
    texts = [" ".join(prose(k, 100) + [bad[k // 8 % 6]] * (k % 8 == 0) + prose(k + 9000, 100)) for k in range(640)]
    toxic = (np.arange(640) % 8 == 0).astype(float)
    model = toxicity.fit(texts[:240], toxic[:240], np.ones(240))
    found = 1 / (1 + np.exp(-toxicity.toxic_passages(toxicity.subwords(texts[240:]), model)[0])) >= toxicity.THRESHOLD
    assert found[toxic[240:] == 1].mean() > 0.8 and found[toxic[240:] == 0].mean() < 0.02


def test_held_out_labels_change_no_score(spark, tmp_path):
    texts = {k: " ".join(prose(k, 30) + ["snarkwit"] * (k % 2)) for k in range(120)}
    scores = []
    for flipped in (0, 1):
        folder = tmp_path / str(flipped)
        labels = [(k, k % 2 ^ (flipped if zlib.crc32(str(k).encode()) % 4 == 2 else 0)) for k in texts]
        documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
        scores.append({r.doc_id: (r.held_out, r.score) for r in toxicity.toxic_documents(spark, str(folder)).collect()})
    assert scores[0] == scores[1]
    assert all(held == (zlib.crc32(str(k).encode()) % 4 == 2) for k, (held, _) in scores[0].items())


def test_pipeline_drops_what_is_predicted_toxic(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "table", lambda *_: None)
    monkeypatch.setattr(toxicity, "train", lambda *_: None)
    monkeypatch.setattr(toxicity, "score", lambda docs, _, name: docs.withColumn(name, F.col("text").cast("double")))
    docs = documents(spark, {1: "0.1", 2: "0.29", 3: "0.3", 4: "0.45", 5: "0.9"})
    assert sorted(r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, "").collect()) == [1, 2]


def test_quality_views_agree_with_labels(spark):
    texts = ODD | {k: " ".join(w + "###" * (k % 2) for w in prose(k, 50)) for k in range(200)}
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(80)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality.co_train(documents(spark, texts), labels).collect()}
    assert set(found) == set(texts)
    assert all((found[k].score > 0.5) == (k % 2 == 0) for k in range(200))
    unlabelled = quality.co_train(documents(spark, texts), labels.limit(0))
    assert {round(r.score, 6) for r in unlabelled.collect()} == {0.5}


@pytest.mark.parametrize("copies", [1, 40])
def test_shards_are_even_and_keep_copies_together(spark, copies):
    texts = ODD | {k: " ".join(prose(k // copies, 40)) for k in range(1200)}
    found = sharding.shard_documents(documents(spark, texts)).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    places, sizes = {}, {}
    for r in found:
        assert (r.size, r.text_crc32) == (len((texts[r.doc_id] or "").encode()) + 1, zlib.crc32((texts[r.doc_id] or "").encode()))
        assert places.setdefault(texts[r.doc_id] or "", r.shard) == r.shard
        sizes.setdefault(r.shard, []).append(r)
    for rows in sizes.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
    largest = max(copies * 250, len(ODD[905]))
    total = [sum(r.size for r in rows) for rows in sizes.values()]
    assert len(total) == 8 and max(total) - min(total) <= 2 * largest
