"""Classes and link counts against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from factorpanel.llm import near_duplicates as nd
from factorpanel.llm.components import components


def grams(text):
    words = re.findall(r"[a-z0-9_\x80-\U0010ffff]+", (text or "").translate(
        {i: i + 32 for i in range(65, 91)}))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(texts):
    sets = [grams(t) for t in texts]
    links = [[j for j, b in enumerate(sets) if i != j and a and b
              and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min([root[i], *(root[j] for j in own)]) for i, own in enumerate(links)]
    return root, [len(own) for own in links]


def near_copies(rng):
    """Invented texts in groups of copies and near copies, and odd rows."""
    word = lambda: "".join(rng.choice("abcdefé") for _ in range(4))
    texts = [None, "", "  ,.", "Two words", "two WORDS!", "one", "one two three four five", "one"]
    for size in (1, 2, 3, 5, 30):
        base = [word() for _ in range(rng.randint(60, 160))]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(rng.choice([" ", "  ", "\n"]).join(copy))
    rng.shuffle(texts)
    return texts


def test_matches_all_pairs(documents, monkeypatch):
    for seed, block in ((1, 256), (2, 7)):
        monkeypatch.setattr(nd, "BLOCK", block)
        texts = near_copies(random.Random(seed))
        got = {r["doc_id"]: r for r in nd.near_duplicates(documents(texts)).collect()}
        root, links = all_pairs(texts)
        assert [got[i]["class_id"] for i in range(len(texts))] == root
        assert [got[i]["n_links"] for i in range(len(texts))] == links
        kept = nd.keep_one_of_each(documents(texts)).collect()
        assert sorted(r["doc_id"] for r in kept) == sorted(set(root))


def test_copies_beside_half_similar_texts_and_texts_in_longer_ones(documents):
    """Invented words: copies next to a text of similarity 0.7, and texts that a longer one holds."""
    texts = []
    for group in range(5):
        base = [f"w{group}x{i}" for i in range(104)]
        texts += [" ".join(base)] * 3 + [" ".join(base[:82] + [f"v{group}x{i}" for i in range(18)])]
        base = [f"u{group}x{i}" for i in range(104)]
        texts += [" ".join(base), " ".join(base[:86])]
    root, links = all_pairs(texts)
    assert links == [2, 2, 2, 0, 1, 1] * 5
    got = {r["doc_id"]: r for r in nd.near_duplicates(documents(texts)).collect()}
    assert [got[i]["n_links"] for i in range(len(texts))] == links
    assert [got[i]["class_id"] for i in range(len(texts))] == root
    kept = nd.keep_one_of_each(documents(texts)).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(root))


def test_repeated_rows_null_ids_and_empty_table(spark, documents):
    text = "the same few words in every single row of this"
    docs = documents([(None, text), (None, text), (3, text), (3, text), (4, "alone"), (None, "x y")])
    got = sorted((str(r["doc_id"]), r["n_links"]) for r in nd.near_duplicates(docs).collect())
    assert got == [("3", 3), ("3", 3), ("4", 0), ("None", 0), ("None", 3), ("None", 3)]
    kept = nd.keep_one_of_each(docs.withColumn("links", F.lit("own")))
    assert sorted((str(r["doc_id"]), r["text"], r["links"]) for r in kept.collect()) == [
        ("4", "alone", "own"), ("None", text, "own"), ("None", "x y", "own")]
    assert nd.near_duplicates(documents([])).collect() == []


def test_band_choice_reaches_recall():
    bands, rows = nd.choose_bands(0.8, 0.9999)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.9999 and bands * rows <= nd.MAX_HASHES


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    names = {r["node"]: r["component"] for r in components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({names[i] for i in range(51)}) == 1
    assert len({names[i] for i in range(100, 130)}) == 1
    assert names[0] != names[100] and len(names) == 81


def test_pages_with_one_template_are_compared_within_bands(documents, monkeypatch):
    """Invented pages share 60 of 100 words, so chains of bands tie unlike pages together."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    frame = [word() for _ in range(60)]
    texts = [" ".join(frame + [word() for _ in range(40)]) for _ in range(400)]
    for page in range(0, 40, 2):
        texts[page + 1] = texts[page] + " " + word()
    monkeypatch.setattr(nd, "BLOCK", 16)
    root, links = all_pairs(texts)
    assert sum(links) == 40
    got = {r["doc_id"]: r for r in nd.near_duplicates(documents(texts)).collect()}
    assert [got[i]["n_links"] for i in range(len(texts))] == links
    assert [got[i]["class_id"] for i in range(len(texts))] == root


def test_only_texts_that_share_a_band_meet_in_large_loose_groups(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 8)
    chain = [(i, [i // 2, 1000 + (i + 1) // 2]) for i in range(100)]
    versions = [(200 + i, [5000, 6000]) for i in range(20)]
    places = {r["node"]: r["places"] for r in nd._places(
        spark.createDataFrame(chain + versions, "node long, bands array<long>")).collect()}
    meeting = {}
    for node, own in places.items():
        for place in own:
            meeting.setdefault((place["group"], place["band"]), set()).add(node)
    assert sorted(len(m) for m in meeting.values()) == [2] * 99 + [20]
