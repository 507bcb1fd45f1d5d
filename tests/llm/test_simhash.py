import random

import numpy as np
import xxhash

from delaylens.llm.simhash import fingerprint, fingerprint_links, near_duplicates, trie_links

SPACES = " \t\n\r\x0b\x0c"


def plain_fingerprint(text):
    """The definition, one bit and one shingle at a time."""
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in SPACES else c for c in lowered).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(ids, prints, budget=3):
    """Smallest reachable id by comparing every pair."""
    label = dict(zip(ids, ids, strict=True))
    changed = True
    while changed:
        changed = False
        for a, x in zip(ids, prints, strict=True):
            for b, y in zip(ids, prints, strict=True):
                if (x ^ y).bit_count() <= budget and label[a] < label[b]:
                    label[b] = label[a]
                    changed = True
    return label


def texts(seed, n):
    rng = random.Random(seed)
    words = ["Stock", "late", "dépôt", "hub", "x y", "ÀB", "port", "van", "rail", "air"]
    out = []
    for _ in range(n):
        if out and rng.random() < 0.5:
            old = (rng.choice(out) or "a").split(" ")
            old[rng.randrange(len(old))] = "edited"
            out.append(" ".join(old))
        else:
            out.append(rng.choice(SPACES).join(rng.choices(words, k=rng.choice([0, 1, 2, 3, 40, 200]))))
    return out


def test_fingerprints_follow_the_definition():
    for text in [*texts(1, 60), "", " \n", "a", "A b", "one TWO three", "word " * 70_000]:
        assert fingerprint(text.encode(), 3) == plain_fingerprint(text)


def test_trie_join_links_what_all_pairs_link():
    rng = random.Random(2)
    for bits in (8, 14, 30):
        base = [rng.getrandbits(64) for _ in range(30)]
        keys = {b ^ sum(1 << rng.randrange(48 - bits, 48) for _ in range(rng.randrange(4))) for b in base for _ in range(40)}
        keys = np.array(sorted(keys), dtype=np.uint64)
        same_top = [k >> 48 for k in keys.tolist()]
        expected = np.arange(len(keys))
        while True:
            before = expected.copy()
            for i in range(len(keys)):
                near = (np.bitwise_count(keys ^ keys[i]) <= 3) & (np.array(same_top) == same_top[i])
                expected[near] = expected[near].min()
            if (before == expected).all():
                break
        assert trie_links(keys, 16, 3).tolist() == expected.tolist()


def test_components_equal_a_comparison_of_all_pairs(spark):
    rows = list(enumerate(texts(3, 150)))
    rows += [(900, None), (901, ""), (902, "\t")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, component_id string")
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for _, t in rows]
    expected = groups([i for i, _ in rows], prints)
    assert {i: r.component_id for i, r in got.items()} == expected
    assert [got[i].fingerprint for i, _ in rows] == [f"{p:016x}" for p in prints]


def test_odd_ids_and_an_empty_table(spark):
    schema = "doc_id bigint, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "no number here at all")]
    got = sorted(near_duplicates(spark.createDataFrame(rows, schema)).select("doc_id", "component_id").collect(), key=str)
    assert [tuple(r) for r in got] == [(7, 7), (7, 7), (None, 7), (None, None)]


def test_a_large_group_of_near_copies_gives_few_links(spark):
    prints = [(i, (0x0123456789ABCDEF ^ (1 << (i % 60)) ^ (1 << (i // 60)))) for i in range(3600)]
    distinct = {p: i for i, p in reversed(prints)}
    frame = spark.createDataFrame([(i, p) for p, i in distinct.items()], "node bigint, fp bigint")
    assert fingerprint_links(frame).count() <= 4 * len(distinct)
