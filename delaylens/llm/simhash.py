"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked by a self-join over a binary trie."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.llm.components import connected_components
from delaylens.llm.textscan import chunks

SEED = 42
LEAF_PAIRS = 64
PAIRS_AT_ONCE = 2_000_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The majority of each bit over the XXH64 of every shingle, repeats included; 0 without a word."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    stops = (ends[shingle_words - 1 :] - 1).tolist() or [len(line)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts, stops, strict=False)), np.uint64, len(stops))
    bits = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 65_536):
        block = hashes[part : part + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and its fingerprint as a bigint with the same 64 bits."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(texts.encoded(i), shingle_words) for texts in chunks(batch.column(1)) for i in range(len(texts))]
            signed = np.array(found, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed)], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(scan, "doc_id bigint, fp bigint")


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the label groups that the pairs (a, b) connect; the smallest index names a group."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(deeper := labels[labels], labels):
            labels = deeper


def trie_links(keys: np.ndarray, depth: int, budget: int) -> np.ndarray:
    """Group number (smallest index) of each of the sorted, distinct 64-bit keys, linking keys at `budget` bits or fewer.

    Only keys with the same first `depth` bits are compared. A trie node is a range of the sorted keys with a common
    prefix. Pairs of nodes go down the trie together and carry the bits in which their prefixes differ; a pair over
    the budget is dropped, as is one whose keys are all linked already; small pairs are compared key by key.
    """
    labels = np.arange(len(keys))
    tops = keys >> np.uint64(64 - depth)
    lo = np.flatnonzero(np.r_[True, tops[1:] != tops[:-1]])
    hi = np.r_[lo[1:], len(keys)]
    many = hi - lo > 1
    stack = [(depth, np.stack([lo, hi, lo, hi, np.zeros_like(lo)])[:, many])]
    while stack:
        level, pairs = stack.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE // LEAF_PAIRS:
            half = pairs.shape[1] // 2
            stack += [(level, pairs[:, half:]), (level, pairs[:, :half])]
            continue
        changes = np.r_[0, np.cumsum(labels[1:] != labels[:-1])]
        a, b, c, d, errors = pairs
        settled = (changes[a] == changes[b - 1]) & (changes[c] == changes[d - 1]) & (labels[a] == labels[c])
        pairs = pairs[:, ~settled]
        a, b, c, d, errors = pairs
        leaf = ((b - a) * (d - c) <= LEAF_PAIRS) | (level == 64)
        if leaf.any():
            la, lc, wide, sizes = a[leaf], c[leaf], (d - c)[leaf], ((b - a) * (d - c))[leaf]
            which = np.repeat(np.arange(len(sizes)), sizes)
            step = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            x, y = la[which] + step // wide[which], lc[which] + step % wide[which]
            near = (x < y) & (np.bitwise_count(keys[x] ^ keys[y]) <= budget)
            labels = _join(labels, x[near], y[near])
        a, b, c, d, errors = pairs[:, ~leaf]
        if not len(a):
            continue
        bit = np.uint64(1) << np.uint64(63 - level)
        above = ~((bit << np.uint64(1)) - np.uint64(1)) if level else np.uint64(0)
        ab, cd = (np.searchsorted(keys, (keys[i] & above) | bit) for i in (a, c))
        same = a == c
        below = np.concatenate([
            np.stack([a, ab, c, cd, errors]), np.stack([ab, b, cd, d, errors]), np.stack([a, ab, cd, d, errors + 1]),
            np.stack([ab, b, c, cd, errors + 1])[:, ~same],
        ], axis=1)
        stack.append((level + 1, below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= budget)]))
    return labels


def fingerprint_links(prints: DataFrame, budget: int = 3) -> DataFrame:
    """Links a, b between nodes whose fingerprints differ in at most `budget` bits: enough of them to connect each group.

    `prints` has node and fp, distinct. Two fingerprints within the budget agree in one of budget + 1 bands of bits, so
    each is turned to begin with every band once, and the tries below equal first bands are joined in parallel.
    """
    bands = budget + 1
    width = 64 // bands

    def turned(band: int) -> Column:
        fp = F.col("fp")
        return fp if not band else F.shiftleft(fp, band * width).bitwiseOR(F.shiftrightunsigned(fp, 64 - band * width))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []

        def links(rows: np.ndarray) -> pa.RecordBatch:
            found = []
            for band in np.unique(rows[0]):
                _, keys, nodes = rows[:, rows[0] == band]
                order = np.argsort(keys.view(np.uint64))
                keys, nodes = keys.view(np.uint64)[order], nodes[order]
                labels = trie_links(keys, width, budget)
                linked = np.flatnonzero(labels != np.arange(len(labels)))
                found.append(np.stack([nodes[linked], nodes[labels[linked]]]))
            a, b = np.concatenate(found, axis=1)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:  # sorted by band and key; a trie that may go on in the next batch waits for it
            kept.append(np.stack([column.to_numpy(zero_copy_only=False).astype(np.int64) for column in batch.columns]))
            last = kept[-1]
            if not last.shape[1]:
                continue
            open_trie = (last[0] == last[0, -1]) & ((last[1] ^ last[1, -1]).view(np.uint64) >> np.uint64(64 - width) == 0)
            if not open_trie.all():
                start = int(np.argmax(open_trie))
                yield links(np.concatenate([*kept[:-1], last[:, :start]], axis=1))
                kept = [last[:, start:]]
        if kept and sum(k.shape[1] for k in kept):
            yield links(np.concatenate(kept, axis=1))

    keyed = prints.select(F.explode(F.array(*[F.struct(F.lit(b).alias("band"), turned(b).alias("key")) for b in range(bands)])).alias("k"),
                          "node").select("k.band", "k.key", "node")
    trie = F.shiftrightunsigned("key", 64 - width)
    return keyed.repartition("band", trie).sortWithinPartitions("band", "key").mapInArrow(join, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, budget: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id it is linked to.

    Documents are linked, also through others, when their fingerprints differ in at most `budget` bits. Equal
    fingerprints are gathered first, so a group of exact copies counts once in the join. Texts without a word (NULL,
    empty or white space) share fingerprint zero and are linked like any others. Rows with the same doc_id are kept;
    a row whose doc_id is NULL gets the component of the numbered rows it is linked to through an equal fingerprint,
    else NULL. Other columns of `docs` are ignored.
    """
    prints = fingerprints(docs, shingle_words).checkpoint()
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("node")).checkpoint()
    numbered = nodes.where("node is not null")
    components = connected_components(fingerprint_links(numbered, budget))
    named = nodes.join(components, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return prints.join(named, "fp").select("doc_id", digits.alias("fingerprint"), "component_id")
