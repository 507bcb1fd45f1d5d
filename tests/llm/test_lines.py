import random
import re

import pytest

from delaylens.llm.lines import drop_lines, one_word_apart, repeated_lines


def distance(a, b):
    """Word edit distance by the full table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def near_enough(a, b):
    """Whether two lines may count as copies: equal, or both long and with the same numbers in the same order."""
    return a == b or (min(len(a), len(b)) >= 10 and [w for w in a if re.search("[0-9]", w)] == [w for w in b if re.search("[0-9]", w)])


def plain(rows):
    """Places of lines that have an earlier line within one edit, by comparing all lines."""
    lines = [(i, n, line.split()) for i, text in sorted(rows) for n, line in enumerate((text or "").split("\n"))]
    lines = [x for x in lines if x[2]]
    out = {}
    for k, (i, n, words) in enumerate(lines):
        near = [distance(words, w) for _, _, w in lines[:k] if near_enough(w, words)]
        if near and min(near) <= 1:
            out[i, n] = min(near)
    return out


def corpus(seed, n):
    rng = random.Random(seed)
    words = ["a", "b", "c", "dépôt", "van", "Van", "7", "8€"]
    known, rows = [], []
    for i in range(n):
        text = []
        for _ in range(rng.randrange(7)):
            line = rng.choice(known).copy() if known and rng.random() < 0.6 else rng.choices(words, k=rng.choice([1, 4, 5, 6, 8, 9, 10, 17, 18, 30]))
            for _ in range(rng.randrange(3)):
                at = rng.randrange(len(line) + 1)
                line[at : at + rng.randrange(2)] = rng.choices(words, k=rng.randrange(2))
            known.append(line or ["x"])
            text.append(rng.choice([" ", "  ", "\t"]).join(line))
        rows.append((7 * i % 101, "\n".join(text)))
    return rows


@pytest.mark.parametrize("batch_rows", [10_000, 7, 1])
def test_dropped_lines_equal_a_comparison_of_all_lines(spark, batch_rows):
    """Whether lines meet in one batch of texts or only after the shuffle."""
    rows = corpus(batch_rows, 70)
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id bigint, line string").coalesce(2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        got = {(r.doc_id, r.line): r.edits for r in repeated_lines(docs).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == plain(rows)


def test_one_word_apart_agrees_with_the_edit_distance():
    rng = random.Random(4)
    for _ in range(3000):
        a, b = (rng.choices("ab", k=rng.randrange(6)) for _ in range(2))
        assert one_word_apart(a, b) == (distance(a, b) <= 1)


def test_lines_are_taken_out_and_odd_rows_stay(spark):
    schema = "doc_id bigint, text string, n int"
    assert repeated_lines(spark.createDataFrame([], schema)).count() == 0
    long = " ".join(f"w{i}" for i in range(60_000))
    line = "one two three four five six seven eight nine ten"
    rows = [(1, f"{line}\nshort line", 1), (2, f"short line\n{line.replace('three', 'drei')}\n\nend", 2), (3, None, 3), (4, "", 4),
            (None, line, 5), (5, long, 6), (6, long + " more", 7), (5, long, 6)]
    docs = spark.createDataFrame(rows, schema)
    dropped = repeated_lines(docs)
    assert sorted((r.doc_id, r.line, r.first_doc, r.first_line, r.edits) for r in dropped.collect()) == [(2, 0, 1, 1, 0), (2, 1, 1, 0, 1), (6, 0, 5, 0, 1)]
    kept = {r.n: r.text for r in drop_lines(docs, dropped).collect()}
    assert kept == {n: {2: "\nend", 7: ""}.get(n, t) for _, t, n in rows}


def test_a_copy_of_a_document_leaves_no_short_line_behind(spark):
    text = "The depot opens at seven every day.\nAll rights reserved.\n\nEnd"
    docs = spark.createDataFrame([(1, text), (2, text)], "doc_id bigint, text string")
    assert {r.doc_id: r.text.strip() for r in drop_lines(docs, repeated_lines(docs)).collect()} == {1: text, 2: ""}


def test_lines_with_another_fact_stay(spark):
    short, long = "Room 12 costs 90 euros", "The large room on the second floor costs 90 euros a night"
    texts = [short, short.replace("90", "40"), "Anna lives in Rome now", "Anna lives in Oslo now", long, long.replace("90", "40"), long.replace("large", "big")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert [(r.doc_id, r.first_doc) for r in repeated_lines(docs).collect()] == [(6, 4)]
