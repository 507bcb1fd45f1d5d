import hashlib
import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from delaylens.llm import passages
from delaylens.llm.passages import remove_repeated_passages


def plain(rows, window):
    """Kept words per row by looking every window up in every document."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    first = {}
    for (i, _), w in zip(rows, words, strict=True):
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for (i, _), w in zip(rows, words, strict=True):
        gone = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k : k + window])] < i:
                gone.update(range(k, k + window))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out)


def corpus(seed, n):
    rng = random.Random(seed)
    vocabulary = ["the", "a", "of", "Hub", "hub", "dépôt", "late", " ", "van x", "7"]
    shared = [rng.choices(vocabulary, k=60) for _ in range(4)] + [["same"] * 40]
    rows = []
    for i in rng.sample(range(-50, 4 * n), n):
        parts = rng.choices(vocabulary, k=rng.randrange(40))
        for _ in range(rng.randrange(3)):
            passage = rng.choice(shared)
            start = rng.randrange(20)
            parts += passage[start : start + rng.randrange(10, 60)] + rng.choices(vocabulary, k=rng.randrange(5))
        rows.append((i, rng.choice([" ", "\n", "\t \x0b"]).join(parts)))
    return rows


def test_removal_equals_a_search_of_every_window(spark, monkeypatch):
    for seed, group_bytes in ((1, 6_000_000), (2, 4_000), (3, 500)):
        monkeypatch.setattr("delaylens.llm.passages.GROUP_BYTES", group_bytes)
        rows = corpus(seed, 120)
        docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id bigint, part string")
        got = remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "text").collect()
        assert sorted(tuple(r) for r in got) == plain(rows, 13)


def test_many_different_windows_around_one_phrase(spark, monkeypatch):
    monkeypatch.setattr("delaylens.llm.passages.GROUP_BYTES", 3_000)
    monkeypatch.setattr("delaylens.llm.passages.CORE_EDGES", 20)
    rng = random.Random(8)
    phrase = "all rights reserved by the hub"
    rows = [(i, " ".join([*(f"w{rng.randrange(50)}" for _ in range(12)), phrase, *(f"w{rng.randrange(3)}" for _ in range(9))])) for i in range(400)]
    rows += [(1000 + i, text) for i, text in rows[::7]]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string")).select("doc_id", "n_words", "n_removed", "text")
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, 13)


def test_a_path_whose_source_has_other_words_is_not_cut():
    words, others = [f"w{i}" for i in range(60)], [f"z{i}" for i in range(15)]
    table = pa.table({"doc_id": [1, 2], "text": [" ".join(words), " ".join([*words[:30], *others])]})
    kinds = {"doc_id": pa.int64(), "start": pa.int32(), "length": pa.int32(), "source_doc": pa.int64(), "source_start": pa.int32()}
    claims = pa.table([pa.array(c, k) for c, k in zip(([2, 2], [0, 30], [18, 3], [1, 1], [0, 7]), kinds.values(), strict=True)], names=list(kinds))
    first, second = table.slice(0, 1), table.slice(1, 1)
    kept = passages._cut(second, passages._prove(first, claims, 13), 13).to_pylist()[0]
    assert kept["n_removed"] == 30 and kept["text"] == " ".join(others)


def test_spans_name_where_the_passage_came_from(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(5, f"a b {passage}"), (9, f"c {passage} d"), (2, "short"), (11, f"{passage}")]
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [tuple(s) for s in got[9].spans] == [(1, 20, 5, 2)]
    assert [tuple(s) for s in got[11].spans] == [(0, 20, 5, 2)]
    assert got[9].text == "c d" and got[11].text == "" and got[5].spans == [] and got[2].text == "short"


def test_odd_rows(spark):
    schema = "doc_id bigint, text string"
    assert remove_repeated_passages(spark.createDataFrame([], schema)).count() == 0
    long = " ".join(f"w{i}" for i in range(300_000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, long), (4, long), (None, long), (None, "x y"), (8, long)]
    got = remove_repeated_passages(spark.createDataFrame(rows, schema)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("digest")).collect()
    empty, full = hashlib.sha256(b"").hexdigest(), hashlib.sha256(long.encode()).hexdigest()
    n = 300_000
    assert sorted((tuple(r) for r in got), key=str) == sorted([
        (1, 0, 0, empty), (2, 0, 0, empty), (3, 0, 0, empty), (4, n, 0, full), (4, n, 0, full), (8, n, n, empty),
        (None, n, n, empty), (None, 2, 0, hashlib.sha256(b"x y").hexdigest())], key=str)
