"""Learned text operators: accuracy on documents that were held out (all texts are made up for the tests)."""

import random

from pyspark.sql import functions as F

from delaylens.llm.language import identify_languages
from delaylens.llm.quality import classify_quality
from delaylens.llm.rules import apply_quality_rules, text_statistics

WORDS = {"en": ["the", "and", "thing", "with", "shipment", "they"], "de": ["und", "nicht", "schaden", "über", "für", "lieferung"],
         "es": ["el", "mañana", "envío", "pero", "años", "llega"]}


def sentence(rng, lang, n):
    return " ".join(rng.choices(WORDS[lang], k=n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang, rng.randrange(5, 60)), lang) for i, lang in enumerate(rng.choices(list(WORDS), k=300))]
    mixed = sentence(rng, "en", 40) + " " + sentence(rng, "de", 60)
    rows += [(1000, mixed, None), (1001, None, "en"), (1002, "12 !?", "en"), (1003, "", None), (None, "und nicht für", None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, lang string, score string")
    got = {r.doc_id: r for r in identify_languages(docs, training=F.col("doc_id") % 3 != 1).collect()}
    held = [(i, lang) for i, _, lang in rows[:300] if i % 3 == 1]
    assert sum(got[i].lang_pred == lang for i, lang in held) / len(held) > 0.97
    assert [x.lang for x in got[1000].languages] == ["de", "en"] and 0.5 < got[1000].score < 0.7
    assert [(got[i].lang_pred, got[i].score) for i in (1001, 1002, 1003)] == [("und", 0.0)] * 3
    assert got[None].lang_pred == "de"
    assert identify_languages(docs.limit(0), F.lit(True)).count() == 0
    assert {r.lang_pred for r in identify_languages(docs.withColumn("lang", F.lit(None)), F.lit(True)).collect()} == {"und"}


def graded(rng, grade, n):
    words = rng.choices(WORDS["en"] + WORDS["de"], k=n)
    for _ in range(3 * (2 - grade)):
        words.insert(rng.randrange(n), "junk")
    return " ".join(w + "!!" if grade == 0 else w for w in words)


def test_grades_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, graded(rng, i % 3, rng.randrange(20, 80)), i % 3) for i in range(360)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(900, None, "x"), (901, " ", "x"), (None, "the thing", "x")],
                                 "doc_id bigint, text string, kept string")
    grades = spark.createDataFrame([(i, g) for i, _, g in rows if i % 2] + [(None, 1), (5, None)], "doc_id bigint, grade int")
    got = {r.doc_id: r for r in classify_quality(docs, grades).collect()}
    held = [(i, g) for i, _, g in rows if i % 2 == 0]
    assert sum(got[i].kept == (g == 2) for i, g in held) / len(held) > 0.95
    means = [sum(got[i].expected_grade for i, x in held if x == g) for g in range(3)]
    assert means == sorted(means)
    assert [(got[i].expected_grade, got[i].kept) for i in (900, 901)] == [(0.0, False)] * 2
    assert len(got) == 363 and classify_quality(docs.limit(0), grades).count() == 0


def test_statistics_follow_their_definitions(spark):
    text = "one two three\none two three\n \n \nÄb #1 | one two three x"
    rows = [(1, text), (2, None), (3, ""), (None, "a\x0bb")]
    got = {r.doc_id: r for r in text_statistics(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    r = got[1]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (13, 39, 2, 1, 9)
    assert (got[2].n_words, got[3].word_chars, got[None].n_words) == (0, 0, 2)


def test_rules_find_junk_among_held_out_texts(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(400):
        words = rng.choices(vocabulary, k=rng.randrange(60, 200))
        rows.append((i, " ".join(w + "###" if i % 4 == 0 else w.upper() if i % 4 == 1 else w for w in words), int(i % 4 > 1)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(800, "a " * 90), (801, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 3], "doc_id bigint, quality int")
    got = {r.doc_id: r for r in apply_quality_rules(docs, labels).collect()}
    held = [(i, q) for i, _, q in rows if i % 3 == 0]
    assert sum(got[i].kept == bool(q) for i, q in held) / len(held) > 0.97
    assert [(got[i].base_failed, got[i].kept) for i in (800, 801)] == [(True, False)] * 2
    assert all(r.kept != r.base_failed for r in apply_quality_rules(docs, labels.limit(0)).collect())
