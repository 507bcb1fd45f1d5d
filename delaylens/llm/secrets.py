"""Secrets in text: keys by their form, and passwords by how many guesses they would take.

Known forms are found by pattern. A value that stands where a credential belongs is judged by its guess cost: the
cheapest way to split it into words, dates, repeats, keyboard walks and characters to try one by one. A cheap value, such as
a word in a sentence or a placeholder, is no secret. The words that an attacker tries first are counted in the corpus itself.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")  # on lower-cased text
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{32,}")
LEAST_ASSIGNED, LEAST_ACCESS = 8, 16
KINDS = ("assign", "access", "hex", "password")

# where a credential is expected, and what stands there
CONTEXT = re.compile(rb"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|auth)[_ -]?key)["'`]?\x20*"""
                     rb"""(?:[:=]>?|\x20is)\x20*(?:"([^"\n]+)"|'([^'\n]+)'|`([^`\n]+)`|([^\s"'`<$%{][^\s"'`<>]*))""")
TRAILING = b".,;:!?)]}"

KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
STEPS = {a + b for row in KEY_ROWS for line in (row, row[::-1]) for a, b in zip(line, line[1:], strict=False)}
LOOKALIKES = str.maketrans("@4310$5", "aaeioss")
DATE = re.compile(r"(?:19|20)\d\d(?:([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d")
REPEAT = re.compile(r"(.{1,8}?)\1+", re.DOTALL)
LONGEST_WORD = 20
YEAR_BITS, DATE_BITS, WALK_BITS = math.log2(200), math.log2(200 * 366), math.log2(2 * 62)


def character_bits(c: str) -> float:
    """Guesses, as a power of two, for one character tried by brute force: its kind's number of characters."""
    return math.log2(10 if "0" <= c <= "9" else 26 if "a" <= c <= "z" or "A" <= c <= "Z" else 33 if c < "\x7f" else 100)


def guess_bits(value: str, ranks: dict[str, int]) -> float:
    """The guess cost of `value` as a power of two: the minimum over all ways to split it.

    `ranks` gives the place of each word in the order of trying. Each part after the first costs one bit more, for the choice
    of the split. The time grows with the length of `value`, as no part but a repeat, walk or date is longer than a word.
    """
    lower = value.lower() if len(value.lower()) == len(value) else value
    plain = lower.translate(LOOKALIKES)
    best = [0.0] + [math.inf] * len(value)

    def offer(start: int, end: int, bits: float) -> None:
        best[end] = min(best[end], best[start] + bits + (start > 0))

    walk_end = repeat_end = 0
    for i in range(len(value)):
        best[i + 1] = min(best[i + 1], best[i] + character_bits(value[i]))
        for end in range(i + 3, min(i + LONGEST_WORD, len(value)) + 1):
            rank = ranks.get(plain[i:end])
            if rank:
                upper = sum(a != b for a, b in zip(value[i:end], lower[i:end], strict=True))
                swaps = sum(a != b for a, b in zip(lower[i:end], plain[i:end], strict=True))
                offer(i, end, math.log2(rank + 1) + min(upper, end - i - upper + 1) + swaps)
        found = DATE.match(value, i)
        if found:
            offer(i, found.end(), YEAR_BITS if found.end() - i == 4 else DATE_BITS)
        if i >= walk_end - 1:  # a walk is offered from its start, to each of its keys
            walk_end = i + 1
            while walk_end < len(value) and lower[walk_end - 1 : walk_end + 1] in STEPS:
                walk_end += 1
                if walk_end - i >= 3:
                    offer(i, walk_end, WALK_BITS + math.log2(walk_end - i))
        if i >= repeat_end:
            found = REPEAT.match(value, i)
            if found:
                unit, repeat_end = found.group(1), found.end()
                offer(i, repeat_end, sum(map(character_bits, unit)) + math.log2((repeat_end - i) / len(unit)))
    return best[-1]


def common_words(docs: DataFrame, most_words: int = 20_000) -> dict[str, int]:
    """Rank of the corpus's most frequent words of 3 to 20 letters, counted over all texts; equally frequent ones share a rank.

    The counts of counts show how frequent a word must be for at most `most_words` to pass, so only those reach the driver.
    """
    words = F.explode(F.regexp_extract_all(F.lower(F.col("text").cast("string")), F.lit(rf"(?<!\S)\p{{L}}{{3,{LONGEST_WORD}}}+(?=[\s.,;:!?]|$)"), F.lit(0)))
    counts = docs.select(words.alias("word")).groupBy("word").agg(F.count("*").alias("n")).checkpoint()
    ranks, passed = {}, 0
    for r in counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(most_words).collect():
        if passed + r.words > most_words:
            break
        ranks[r.n] = passed + 1
        passed += r.words
    return {r.word: ranks[r.n] for r in counts.where(F.col("n") >= min(ranks)).collect()} if ranks else {}


def _spans(text: bytes, cost, least_bits: float) -> list[tuple[int, str, int, float | None]]:
    """start, kind, end (in bytes) and guess bits of every secret in one text, by start and kind."""
    found = [(m.start(), 1, m.end(), None) for m in ACCESS.finditer(text) if m.end() - m.start() >= LEAST_ACCESS]
    found += [(m.start(), 2, m.end(), None) for m in HEX.finditer(text)]
    if b":" in text or b"=" in text or b" is" in text:
        lower = text.lower()
        found += [(m.start(), 0, m.end(), None) for m in ASSIGN.finditer(lower) if m.end(2) - m.start(2) >= LEAST_ASSIGNED]
        known = sorted(found)
        reach = np.maximum.accumulate([k[2] for k in known]) if known else None
        starts = [k[0] for k in known]
        for m in CONTEXT.finditer(lower):
            start, end = m.span(m.lastindex)
            end = start + len(text[start:end].rstrip(TRAILING)) if m.lastindex == 4 else end
            before = np.searchsorted(starts, start, side="right")
            if end > start and not (before and reach[before - 1] >= end):
                bits = cost(text[start:end].decode(errors="replace"))
                if bits >= least_bits:
                    found.append((start, 3, end, bits))
    return sorted(found, key=lambda f: f[:2])


def find_secrets(docs: DataFrame, least_bits: float = 36.0, most_words: int = 20_000) -> DataFrame:
    """doc_id and the secrets of every document: spans of kind, start, end (code points, end exclusive) and guess bits.

    Kinds: assign, a value of 8 or more characters given to a password, secret, token or API key, name included; access, a cloud
    access key; hex, 32 or more hexadecimal digits; password, any other value in the place of a credential that takes at least
    2**`least_bits` guesses. The last alone has bits, and is left out where a span of another kind covers it.
    `most_words` bounds the list of words that count as easy to guess; it is learned from all texts of `docs`.

    NULL and empty texts have no secrets. Each row gives one row, repeated ones and those without a doc_id too; an empty table
    gives none. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ranks = docs.sparkSession.sparkContext.broadcast(common_words(docs, most_words))
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("bits", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = ranks.value
        cost = lru_cache(10_000)(lambda value: guess_bits(value, words))
        for batch in batches:
            spans = []
            for text in batch.column(1).cast(pa.large_binary()):
                text = text.as_py() or b""
                found = _spans(text, cost, least_bits)
                if found and not text.isascii():  # bytes that begin a character, before each place
                    places = np.r_[0, np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)]
                    found = [(int(places[s]), k, int(places[e]), b) for s, k, e, b in found]
                spans.append([{"kind": KINDS[k], "start": s, "end": e, "bits": b} for s, k, e, b in found])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(item))], ["doc_id", "spans"])

    return docs.mapInArrow(scan, "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint,bits:double>>")
