import itertools
import math
import random
import re

from delaylens.llm import secrets
from delaylens.llm.secrets import common_words, find_secrets, guess_bits

# all credentials in this file are made up for the test

PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}


def plain(text):
    """Spans of the known forms, by their patterns."""
    found = [(m.start(), k, m.end()) for k, (pattern, good) in enumerate(PATTERNS.values()) for m in re.finditer(pattern, text or "", re.ASCII) if good(m)]
    return [(list(PATTERNS)[k], s, e) for s, k, e in sorted(found)]


def spans(spark, rows):
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id bigint, spans string")
    return [(r.doc_id, [(s.kind, s.start, s.end) for s in r.spans]) for r in find_secrets(docs).collect()]


def test_known_forms_equal_their_patterns(spark):
    rng = random.Random(4)
    parts = ["password", "PassWd", "ſecret", "secret", "api_key", "apiKey", "token", "toKen", ":", "=", " ", "'", '"', "\n", "é", "😀", "AKIA", "ABCDEFGH1234",
             "0123456789abcdef", "deadbeef", "x", "A/b+c_d.e", "short"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(1, 30)))) for i in range(3000)]
    got = spans(spark, rows)
    assert sum(len(plain(t)) for _, t in rows) > 500
    for (i, found), (j, text) in zip(sorted(got), rows, strict=True):
        assert i == j and [s for s in found if s[0] != "password"] == plain(text)


def test_passwords_count_when_they_are_hard_to_guess(spark):
    prose = "the password is required and the secret is a great mystery for the whole team of people that keep the token in a safe place"
    rows = [(1, prose), (2, "pwd: tR9#vx!Lq2&z."), (3, 'é passphrase = "glum ?Zebra 7 orbits!"'), (4, "password: ************"), (5, "password=qwertyuiop"),
            (6, "token: ${API_TOKEN_FROM_VAULT}"), (7, "passcode: 2021-03-05"), (8, "secret = 'abcd!efgh'")] + [(9, prose)] * 3
    got = dict(spans(spark, rows))
    assert got[1] == got[4] == got[6] == got[7] == got[9] == []
    assert got[2] == [("password", 5, 17)] and got[3] == [("password", 16, 37)]
    assert got[5] == [("assign", 0, 19)]


def exhaustive(value, ranks):
    """The guess cost as the least over every list of cuts."""
    best = math.inf
    for cuts in itertools.product([False, True], repeat=len(value) - 1):
        ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(value)]
        starts, total = [0, *ends[:-1]], 0.0
        for n, (s, e) in enumerate(zip(starts, ends, strict=True)):
            part = value[s:e]
            costs = [secrets.character_bits(part)] if len(part) == 1 else []
            if part in ranks:
                costs.append(math.log2(ranks[part] + 1))
            total += min(costs, default=math.inf) + (n > 0 and len(part) > 1)
        best = min(best, total)
    return best


def test_guess_cost_is_the_cheapest_split():
    ranks = {"van": 3, "vanilla": 900, "illa": 40, "nil": 2, "lap": 7}
    rng = random.Random(1)
    for _ in range(200):
        value = "".join(rng.choices(["van", "illa", "n", "i", "lap", "k"], k=4))[:11]
        if not secrets.REPEAT.search(value) and not any(a + b in secrets.STEPS for a, b in itertools.pairwise(value)):
            assert math.isclose(guess_bits(value, ranks), exhaustive(value, ranks)), value
    assert guess_bits("V4n", ranks) == 2 + 1 + 1
    assert guess_bits("a" * 50, {}) < 12 and guess_bits("poiuytrewq", {}) < 12 and guess_bits("31.12.2024", {}) == secrets.DATE_BITS


def test_common_words_keep_within_their_bound(spark):
    docs = spark.createDataFrame([("the The van, van the.",), ("van hub hub",), ("bay x9x to",), (None,)], "text string")
    assert common_words(docs) == {"the": 1, "van": 1, "hub": 3, "bay": 4}
    assert common_words(docs, 3) == {"the": 1, "van": 1, "hub": 3} and common_words(docs, 2) == {"the": 1, "van": 1} and common_words(docs, 1) == {}


def test_odd_rows(spark):
    long = "väl " * 500_000 + "token = abcdefgh12"
    got = spans(spark, [(1, None), (2, ""), (3, long), (3, long), (None, "password: longenough")])
    place = [("assign", 2_000_000, 2_000_018)]
    assert sorted(got, key=str) == sorted([(1, []), (2, []), (3, place), (3, place), (None, [("assign", 0, 20)])], key=str)
    assert spans(spark, []) == []
    value = "password: " + "x!7" * 100_000
    assert spans(spark, [(1, value)])[0][1] in ([], [("password", 10, 300_010)])
