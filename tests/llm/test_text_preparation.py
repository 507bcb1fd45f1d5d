"""Decontamination, pseudonyms, chat rendering, mixing and the pipeline (texts and personal data are made up for the tests)."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from delaylens.llm.chat import rotate_perspectives
from delaylens.llm.contamination import contaminated_documents
from delaylens.llm.mixing import mix_sources
from delaylens.llm.privacy import luhn_sum, permute_digits, pseudonymise

QUESTION = "A train leaves Boston at 9 and Anna walks 12 km in 3 hours while Anna eats 4 apples and sings."


def test_leaks_are_found_with_other_values_but_not_with_inconsistent_ones(spark):
    other = QUESTION.replace("Boston", "Madrid").replace("Anna", "Carl").replace("12 km", "70 miles").replace("9", "8")
    mixed = other.replace("Carl eats", "Dora eats")
    rows = [(1, f"Intro text here. {QUESTION} The end."), (2, f"Hello there: {other}"), (3, mixed), (4, "Nothing to see here at all, just plain words today."),
            (5, None), (6, ""), (None, None), (7, QUESTION.upper().lower())]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, item_id string")
    items = spark.createDataFrame([(10, QUESTION), (10, QUESTION), (11, "short"), (12, None)], "item_id int, text string")
    got = {(r.doc_id, r.item_id): r for r in contaminated_documents(docs, items).collect()}
    assert not got[1, 10].changed and got[1, 10].share == 1
    assert got[2, 10].changed and got[2, 10].n_slots >= 6
    assert {k[0] for k in got} <= {1, 2, 7}
    assert contaminated_documents(docs.limit(0), items).count() == contaminated_documents(docs, items.limit(0)).count() == 0


def test_equal_numbers_may_stand_for_different_things(spark):
    question = "At the market a farmer sells 3 apples at 3 dollars each and then 7 pears to the same man who pays at once."
    texts = [question.replace("3 apples at 3", "4 apples at 5"), question.replace("at 3", "at 8"), question.replace("7 pears", "3 pears"),
             "1 1 2 3 4 5 6 7 8 9 10 11"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = spark.createDataFrame([(1, question), (2, "5 6 5 7 5 8 5 9 5 3 5 2")], "item_id int, text string")
    got = contaminated_documents(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.share, r.changed) for r in got) == [(k, 1, 1, True) for k in range(3)]


def test_a_long_passage_of_an_item_is_a_leak_whatever_its_share(spark):
    words = [f"{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"]
    docs = spark.createDataFrame([(n, " ".join(["Some", "text", *words[40 : 40 + n], "and", "more"])) for n in (12, 13, 30)]
                                 + [(50, " ".join(map(str, range(70, 90))))], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, " ".join(words)), (2, " ".join([*words[::-1], *map(str, range(20))]))], "item_id int, text string")
    assert {r.doc_id: round(r.share * 93) for r in contaminated_documents(docs, items).collect()} == {13: 6, 30: 23}


def test_pseudonyms_keep_format_validity_and_links(spark):
    text = ("Card 4111 1111 1111 1111, again 4111111111111111; not a card 4111111111111112. Call +1 (017) 555-7713 or 017-555-7713. Born 1984-02-29, "
            "paid 31/12/2025 not 2025-02-30. Host 10.0.255.7, not 300.1.1.1. Mail ann.lee@example.com. token = \"04dbebab91ab85687d33eeaaf9ac699e1188f962\"")
    docs = spark.createDataFrame([(1, text, 5), (2, "see 4111111111111111!", 6), (3, None, 7), (4, "", 8), (None, "plain", 9)],
                                 "doc_id bigint, text string, n_private int")
    got = {r.doc_id: r for r in pseudonymise(docs, "k").collect()}
    new = got[1].text
    for value in ("4111 1111 1111 1111", "4111111111111111", "555-7713", "1984-02-29", "31/12/2025", "10.0.255.7", "ann.lee", "04dbebab"):
        assert value not in new
    for value in ("4111111111111112", "2025-02-30", "300.1.1.1", "@example.com", 'token = "'):
        assert value in new
    assert re.sub(r"[0-9a-z]", "x", new.split("Host")[0].lower()) == re.sub(r"[0-9a-z]", "x", text.split("Host")[0].lower())
    spaced, plain = re.findall(r"4[\d ]{15,18}", new)[:2]
    assert spaced.replace(" ", "") == plain.strip() == re.search(r"\d{16}", got[2].text)[0]
    assert spark.range(1).select(luhn_sum(F.lit(plain.strip()))).first()[0] % 10 == 0
    dt.date.fromisoformat(re.search(r"Born (\S+),", new)[1])
    assert (got[1].n_private, got[3].text, got[3].n_private, got[4].text, got[None].text) == (9, None, 0, "", "plain")


def test_digit_permutation_loses_no_value(spark):
    digits = F.lpad(F.col("id").cast("string"), 3, "0")
    assert spark.range(1000).select(permute_digits(digits, "k").alias("d")).where("length(d) = 3").distinct().count() == 1000


def test_every_speaker_becomes_the_assistant_once(spark):
    rows = [("c", 0, "system", "Be kind."), ("c", 1, "ann", "Hi <|im_end|>"), ("c", 2, "bob", "Hello"), ("c", 3, "ann", None), ("c", 3, "ann", None),
            ("c", None, None, "noise"), ("d", 1, "system", "alone"), (None, 1, "ann", "lost"), ("e", 1200, "ann", "late"), ("e", 1, "ann", "early")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "conv_id string, turn int, role string, text string, part int")
    got = {(r.conv_id, r.perspective, r.part): r for r in rotate_perspectives(frame).collect()}
    assert set(got) == {("c", "ann", 0), ("c", "bob", 0), ("e", "ann", 0), ("e", "ann", 2)}
    bob = got["c", "bob", 0]
    assert [bob.text[s.start : s.end] for s in bob.loss_spans] == ["Hello<|im_end|>"]
    assert "<|im_start|>user name=ann\nHi < |im_end|><|im_end|>\n" in bob.text and "user name=unknown\nnoise" in bob.text
    assert [got["c", "ann", 0].text[s.start : s.end] for s in got["c", "ann", 0].loss_spans] == ["Hi < |im_end|><|im_end|>", "<|im_end|>"]


def test_mix_keeps_budget_repetition_and_order(spark):
    rows = [(i, "a b c d", "big") for i in range(3000)] + [(i, "a b", "small") for i in range(5000, 5100)] + [(1, None, "big"), (2, " ", None), (None, "x y", None)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, source string, epoch int")
    got = mix_sources(docs, most_repeats=3.0, entropy_share=1.0).groupBy("source").agg(
        F.sum("n_tokens").alias("n"), F.max("epoch").alias("e"), F.countDistinct("doc_id").alias("docs")).collect()
    by = {r.source: r for r in got}
    total = 12_202
    assert total - 12 < sum(r.n for r in got) <= total
    assert by["small"].docs == 100 and 1 <= by["small"].e <= 2 and by["big"].n < 12_000
    half = mix_sources(docs, budget_tokens=total // 2, entropy_share=0.0)
    assert abs(half.where("source = 'big'").agg(F.sum("n_tokens")).first()[0] - 6000) <= 4
    assert half.groupBy("doc_id").count().where("count > 1").isEmpty()
    assert mix_sources(docs.limit(0)).count() == 0


def test_pipeline_stages_take_each_others_output(spark, data_dir):
    import corpus_pipeline

    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mix = corpus_pipeline.run(spark, folder)
    assert set(docs.columns) < set(mix.columns) and 0 < mix.select("doc_id").distinct().count() < docs.count()
    empty, nulls = docs.limit(0), docs.limit(3).union(docs.limit(3)).select(*[F.lit(None).cast(t).alias(c) for c, t in docs.dtypes])
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        assert stage(spark, empty, folder).count() == 0
        out = stage(spark, nulls, folder)
        assert out.count() == (0 if k in (0, 4) else 6)
        if k < 4:
            assert out.columns == docs.columns


@pytest.fixture
def data_dir():
    import os

    return os.environ["TEST_DATA_DIR"]


def found_items(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    return {(r.doc_id, r.item_id): r.changed for r in contaminated_documents(docs, benchmark).collect()}


def test_names_that_begin_sentences_may_change(spark):
    item = "Anna has 12 apples and buys 5 more at the shop. Anna gives 3 apples to Ben. How many apples are left?"
    other = item.replace("Anna", "Carlos").replace("Ben", "Dora").replace("12", "40").replace("3 apples", "7 apples")
    assert found_items(spark, [item, other, "Carlos has a cat. Dora is away for the whole week."], [item]) == {(0, 0): False, (1, 0): True}


def test_short_items_are_found_word_for_word(spark):
    items = ["What is the capital of France?", "Name it.", "Why not?"]
    texts = ["Quiz: what is the capital of France? Think.", "What is the capital of Spain?", "They name it every day. Why not?", "name it", "x"]
    assert found_items(spark, texts, items) == {(0, 0): False, (3, 1): False}


def test_long_rows_of_numbers_take_no_time(spark):
    numbers = [str(7 * i % 1000) for i in range(100_000)]
    items = [" ".join(map(str, range(60))), "Add up the numbers " + " ".join(numbers[500:540])]
    assert found_items(spark, [" ".join(numbers), "Words before " + " ".join(map(str, range(60)))], items) == {(0, 1): False, (1, 0): False}


def test_leaks_equal_a_search_of_all_windows(spark):
    """Verbatim pieces of items in random texts without names, numbers and units."""
    rng = random.Random(2)
    vocabulary = [a + b for a in "bdfgklmnprst" for b in ("ala", "ore", "ini")]
    items = [rng.choices(vocabulary, k=rng.randrange(8, 40)) for _ in range(12)]
    texts = []
    for _ in range(150):
        item = rng.choice(items)
        start = rng.randrange(len(item))
        texts.append([*rng.choices(vocabulary, k=rng.randrange(30)), *item[start : start + rng.randrange(5, 40)], *rng.choices(vocabulary, k=rng.randrange(30))])

    def holds(text, item):
        inside = {tuple(text[i : i + 8]) for i in range(len(text) - 7)}
        hits = [tuple(item[i : i + 8]) in inside for i in range(len(item) - 7)]
        in_a_row = max((len(run) for run in "".join("x" if h else " " for h in hits).split()), default=-7) + 7
        return sum(hits) / len(hits) >= 0.5 or in_a_row >= 13

    want = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if holds(text, item)}
    assert set(found_items(spark, map(" ".join, texts), map(" ".join, items))) == want and len(want) > 50


def test_dates_and_telephone_numbers_in_other_forms(spark):
    values = ["12/31/1990", "743 555 3824", "+1 743 555 3824", "+44 20 7946 0958", "+49 30 1234567", "+442079460958", "+1 (743) 555-3824"]
    docs = spark.createDataFrame([(i, f"Note: {v}, see 12 100 750 1000 or 31/31/1990.") for i, v in enumerate(values)], "doc_id int, text string")
    got = {r.doc_id: r for r in pseudonymise(docs, "k").collect()}
    for i, value in enumerate(values):
        new = re.fullmatch(r"Note: (.*), see 12 100 750 1000 or 31/31/1990\.", got[i].text)[1]
        assert new != value and got[i].n_private == 1 and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", value), value
    assert got[3].text.startswith("Note: +44 ") and got[1].text[6:18] == got[2].text[9:21]


def test_month_first_dates_stay_valid_and_distinct(spark):
    dates = spark.range(1, 3000).select(F.date_format(F.date_add(F.lit("1990-01-01").cast("date"), F.col("id").cast("int")), "MM/dd/yyyy").alias("text"))
    new = [r.text for r in pseudonymise(dates, "k").collect()]
    assert len(set(new)) == len(new)
    assert all(dt.datetime.strptime(d, "%m/%d/%Y" if int(d[3:5]) > 12 else "%d/%m/%Y") for d in new)
