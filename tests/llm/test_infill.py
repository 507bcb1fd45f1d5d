import hashlib
import random

import pytest

from delaylens.llm import infill


def plain(doc_id, text):
    """The example of one text by the definition."""
    text = text or ""
    n, digest = len(text), hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    first, last = sorted((a % (n + 1), b % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    prefix, middle, suffix = "<P>" + text[:first], "<M>" + text[first:last], "<S>" + text[last:]
    spm = d % 100 < 20
    return doc_id, n, "spm" if spm else "psm", first, last - first, (suffix + prefix if spm else prefix + suffix) + middle


def check(spark, rows):
    docs = spark.createDataFrame([(t, i, "x", 3) for i, t in rows], "text string, doc_id bigint, form string, row int")
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = sorted(((*plain(i, t), digest(plain(i, t)[-1]), digest(t or "")) for i, t in rows), key=str)
    assert sorted((tuple(r) for r in infill.fill_in_middle(docs).collect()), key=str) == want
    return {w[2] for w in want}


@pytest.mark.parametrize("piece_chars", [1, 3, 2000])
def test_examples_equal_the_definition_and_restore_the_text(spark, monkeypatch, piece_chars):
    monkeypatch.setattr(infill, "PIECE_CHARS", piece_chars)
    rng = random.Random(piece_chars)
    rows = [(i, "".join(rng.choices("ab é\n\r 😀<P>", k=rng.randrange(40)))) for i in range(300)]
    assert check(spark, rows) == {"plain", "psm", "spm"}


def test_odd_rows(spark):
    long = "wörd 😀\n" * 200_000
    check(spark, [(1, None), (2, ""), (2, ""), (3, "has <S> inside"), (4, long), (4, long), (4, "other"), (None, long), (None, None), (-9, "x")])
    empty = infill.fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string"))
    assert empty.collect() == [] and empty.columns[-1] == "restored_sha256"


def test_digests_without_texts(spark):
    row = infill.fill_in_middle(spark.createDataFrame([(5, "some text")], "doc_id bigint, text string"), with_text=False).first()
    assert row.text is None and row.output_sha256 == hashlib.sha256(plain(5, "some text")[-1].encode()).hexdigest()
