"""Removal of passages that an earlier document already holds, by compacting repeated word k-mers into paths.

Every run of `window` words is an edge of a de Bruijn graph over the corpus. Edges are dealt out by the smallest
hash among their inner word runs, so neighbouring edges travel and meet together; there each finds its earliest source,
and edges whose sources also follow one another compact into one path. Each path is then taken to its source, which
answers for the words there by a second hash, and back to its own document, where only a path whose words agree is cut.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.llm.textscan import Words, mix, powers, range_hashes, shingles, split_words, whole

CORE_WORDS = 5
GROUP_BYTES = 6_000_000
CORE_EDGES = 1_000_000  # a core with more different edges is split over several groups
LAST = np.iinfo(np.int64).max
PROOF_BYTE_BASE, PROOF_WORD_BASE = 0xD6E8FEB86659FD93, 0xA0761D6478BD642F

EDGES = "part bigint, docs binary, starts binary, sizes binary, hashes binary"
PATHS = "doc_id bigint, start int, length int, source_doc bigint, source_start int"
PROVEN = f"{PATHS}, proof bigint"
SPANS = "array<struct<start:int,length:int,source_doc:bigint,source_start:int>>"


class _Group:
    """The documents of one group in doc_id order (NULL last), their words and their word windows."""

    def __init__(self, table: pa.Table, window: int) -> None:
        ids = table.column("doc_id").fill_null(LAST).to_numpy()
        order = np.argsort(ids, kind="stable")
        if len(np.unique(ids)) < len(ids):  # texts that share a doc_id need an order that a second reading repeats
            texts = table.column("text").to_pylist()
            order = np.array(sorted(range(len(ids)), key=lambda i: (ids[i], texts[i] or "")))
        self.ids = ids[order]
        self.texts = whole(table.column("text").take(pa.array(order)))
        self.words: Words = split_words(self.texts)
        self.first_word = np.searchsorted(self.words.row, np.arange(len(self.ids) + 1))
        self.base = self.first_word[np.searchsorted(self.ids, self.ids)]  # positions count from a doc_id's first text
        self.at, hashes = shingles(self.words, window)
        by_hash = np.argsort(hashes, kind="stable")
        ranked = hashes[by_hash]
        new = np.r_[True, ranked[1:] != ranked[:-1]][: len(ranked)]
        self.earliest = np.empty(len(by_hash), dtype=np.int64)  # for each window, the first one here with its words
        self.earliest[by_hash] = by_hash[np.flatnonzero(new)][np.cumsum(new) - 1] if len(ranked) else 0
        self.hashes = hashes
        self.doc = self.ids[self.words.row[self.at]]
        self.start = self.at - self.base[self.words.row[self.at]]

    def cores(self, window: int) -> np.ndarray:
        """For each window the smallest hash among its inner runs of CORE_WORDS words."""
        inner_hashes = np.full(len(self.words.row) + 1, np.iinfo(np.uint64).max, dtype=np.uint64)
        inner, hashes = shingles(self.words, CORE_WORDS)
        inner_hashes[inner] = hashes
        least = inner_hashes[self.at]
        for k in range(1, window - CORE_WORDS + 1):
            np.minimum(least, inner_hashes[self.at + k], out=least)
        return least

    def own(self) -> np.ndarray:
        """The windows that are the first here with their words."""
        return np.flatnonzero(self.earliest == np.arange(len(self.at)))

    def proofs(self, docs: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """A hash of `lengths` words from the given places on, unrelated to the one that windows are matched by."""
        if not len(docs):
            return np.zeros(0, dtype=np.int64)
        first = self.base[np.searchsorted(self.ids, docs)] + starts
        words = range_hashes(self.texts.data, self.words.starts, self.words.ends, PROOF_BYTE_BASE)
        power, inverse = powers(PROOF_WORD_BASE, len(words) + 1)
        sums = np.r_[np.uint64(0), np.cumsum(words * power[: len(words)], dtype=np.uint64)]
        return mix((sums[first + lengths] - sums[first]) * inverse[first]).view(np.int64)


def _runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run, where breaks marks the first members."""
    first = np.flatnonzero(breaks)
    return first, np.diff(np.r_[first, len(breaks)])


def _frequent_cores(table: pa.Table, window: int) -> pa.Table:
    """How many different edges each core has in one group, for cores with more than one."""
    group = _Group(table, window)
    cores, times = np.unique(group.cores(window)[group.own()], return_counts=True)
    return pa.table({"core": cores[times > 1].view(np.int64), "edges": times[times > 1].astype(np.int64)})


def _edges(table: pa.Table, window: int, groups: int, spread: dict[int, int]) -> pa.Table:
    """One row for each group that gets edges from here: document, first word and size of every run of them, and their hashes.

    A group holds all edges of its cores; the edges of a core in `spread` are dealt over that many groups by their own hash.
    """
    group = _Group(table, window)
    own = group.own()
    at, core, hashes = group.at[own], group.cores(window)[own], group.hashes[own]
    if spread:
        frequent = np.array(sorted(spread), dtype=np.uint64)
        over = np.array([spread[int(c)] for c in frequent], dtype=np.uint64)
        place = np.minimum(np.searchsorted(frequent, core), len(frequent) - 1)
        core = np.where(frequent[place] == core, core + np.uint64(1) + hashes % over[place], core)
    part = (mix(core) % np.uint64(groups)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    own, at, part = own[order], at[order], part[order]
    breaks = np.ones(len(own), dtype=bool)
    breaks[1:] = (at[1:] != at[:-1] + 1) | (part[1:] != part[:-1]) | (group.doc[own][1:] != group.doc[own][:-1])
    first, sizes = _runs(breaks)
    parts, run_bounds = np.unique(part[first], return_index=True)
    edge_bounds = np.searchsorted(part, parts)
    return pa.table({"part": parts, "docs": _pack(group.doc[own][first], run_bounds), "starts": _pack(group.start[own][first].astype(np.int32), run_bounds),
                     "sizes": _pack(sizes.astype(np.int32), run_bounds), "hashes": _pack(hashes[order], edge_bounds)})


def _pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The values in binary cells; a cell begins at each of the bounds."""
    offsets = values.itemsize * np.r_[bounds, len(values)].astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(bounds), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def _unpack(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """All values of packed cells, one after the other."""
    return np.frombuffer(b"".join(cell.as_buffer() for cell in column), dtype=kind)


def _paths(table: pa.Table) -> pa.Table:
    """Of edges that an earlier document holds, the maximal runs whose earliest sources are consecutive too."""
    docs, starts, sizes, edge = (_unpack(table.column(c), k) for c, k in (("docs", np.int64), ("starts", np.int32), ("sizes", np.int32), ("hashes", np.uint64)))
    run = np.repeat(np.arange(len(sizes)), sizes)
    doc, start = docs[run], starts[run].astype(np.int64) + np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = np.lexsort((start, doc, edge))
    new = np.r_[True, edge[order][1:] != edge[order][:-1]]
    source = np.empty(len(order), dtype=np.int64)
    source[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    found = np.flatnonzero(doc[source] < doc)
    run, doc, start, source_doc, source_start = run[found], doc[found], start[found], doc[source[found]], start[source[found]]
    return _compact(doc, start, source_doc, source_start, run)


def _prove(table: pa.Table, paths: pa.Table, window: int) -> pa.Table:
    """Each path with a hash of the words that its source has at the place it names."""
    group = _Group(table, window)
    lengths = paths.column("length").to_numpy().astype(np.int64) + (window - 1)
    proof = group.proofs(paths.column("source_doc").to_numpy(), paths.column("source_start").to_numpy(), lengths)
    return paths.select(["doc_id", "start", "length", "source_doc", "source_start"]).append_column("proof", pa.array(proof))


def _compact(doc: np.ndarray, start: np.ndarray, source_doc: np.ndarray, source_start: np.ndarray, run: np.ndarray) -> pa.Table:
    """Join consecutive edges of a document into one path while their sources are consecutive as well."""
    breaks = np.ones(len(doc), dtype=bool)
    breaks[1:] = ((run[1:] != run[:-1]) | (start[1:] != start[:-1] + 1) | (source_doc[1:] != source_doc[:-1])
                  | (source_start[1:] != source_start[:-1] + 1))
    first, sizes = _runs(breaks)
    return pa.table({"doc_id": doc[first], "start": start[first].astype(np.int32), "length": sizes.astype(np.int32),
                     "source_doc": source_doc[first], "source_start": source_start[first].astype(np.int32)})


def _cut(table: pa.Table, paths: pa.Table, window: int) -> pa.Table:
    """Each document's text without the words of repeated paths, and those paths with their sources."""
    group = _Group(table, window)
    lengths = paths.column("length").to_numpy().astype(np.int64) + (window - 1)
    words_here = group.proofs(paths.column("doc_id").to_numpy(), paths.column("start").to_numpy(), lengths)
    paths = paths.filter(pa.array(words_here == paths.column("proof").to_numpy()))
    n = len(group.at)
    source_doc, source_start = group.doc[group.earliest], group.start[group.earliest]
    # a path names its windows by document and first word; doc_ids are sorted, so their place is found by search
    row = np.searchsorted(group.ids, paths.column("doc_id").to_numpy())
    lengths = paths.column("length").to_numpy()
    step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    word = np.repeat(group.base[row] + paths.column("start").to_numpy(), lengths) + step
    hit = np.searchsorted(group.at, word)
    outer_doc, outer_start = np.full(n, LAST), np.zeros(n, dtype=np.int64)
    outer_doc[hit] = np.repeat(paths.column("source_doc").to_numpy(), lengths)
    outer_start[hit] = np.repeat(paths.column("source_start").to_numpy(), lengths) + step
    outer = outer_doc[group.earliest] < source_doc
    source_doc = np.where(outer, outer_doc[group.earliest], source_doc)
    source_start = np.where(outer, outer_start[group.earliest], source_start)

    gone = np.flatnonzero(source_doc < group.doc)
    cover = np.zeros(len(group.words.row) + 1, dtype=np.int64)
    np.add.at(cover, group.at[gone], 1)
    np.add.at(cover, group.at[gone] + window, -1)
    keep = np.cumsum(cover[:-1]) == 0
    found = _compact(group.doc[gone], group.start[gone], source_doc[gone], source_start[gone], group.words.row[group.at[gone]])
    rows_of_paths = group.words.row[group.at[gone]][np.r_[0, np.cumsum(found.column("length").to_numpy())[:-1]].astype(np.int64)] if len(gone) else gone
    bounds = np.searchsorted(rows_of_paths, np.arange(len(group.ids) + 1))

    lines, removed = [], []
    for i in range(len(group.ids)):
        words = group.texts.encoded(i).split()
        kept = keep[group.first_word[i] : group.first_word[i + 1]]
        removed.append(len(words) - int(kept.sum()))
        lines.append(b" ".join(words if not removed[-1] else [w for w, k in zip(words, kept, strict=True) if k]))
    fields = [found.column(c).to_numpy() for c in ("start", "length", "source_doc", "source_start")]
    fields[1] = fields[1] + (window - 1)
    names = ["start", "length", "source_doc", "source_start"]
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int32()]
    structs = pa.StructArray.from_arrays([pa.array(f, k) for f, k in zip(fields, kinds, strict=True)], names)
    return pa.table({
        "doc_id": pa.array(group.ids, mask=group.ids == LAST), "text": pa.array(lines, pa.binary()).cast(pa.string()),
        "n_words": np.diff(group.first_word), "n_removed": np.array(removed, dtype=np.int64),
        "spans": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), structs)})


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Each document without the passages of `window` or more words that a document with a smaller doc_id holds.

    Returns doc_id, text (kept words joined by one space), n_words, n_removed and spans: word position and length of
    each removed passage, with the document and position of its earliest source. Windows are judged on the input, so
    what is removed from one document still counts as a source for others. Words are compared exactly, case included.
    NULL and empty texts have no words; rows that share a doc_id are not sources for each other; rows without a doc_id
    are compared as if they came last. Other columns of `docs` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = 1 + size // GROUP_BYTES

    def group(column: str) -> F.Column:
        return F.pmod(F.xxhash64(F.nullif(F.col(column), F.lit(int(LAST)))), F.lit(groups))

    grouped = docs.select(group("doc_id").alias("part"), "doc_id", "text")
    by_document = grouped.groupBy("part")
    # a part of the groups tells which cores are too frequent for one group; it decides only where edges meet
    looked_at = math.isqrt(groups)
    counts = (grouped.where(F.col("part") < looked_at).groupBy("part").applyInArrow(lambda table: _frequent_cores(table, window), "core bigint, edges bigint")
              .groupBy("core").agg((F.sum("edges") * groups / looked_at / CORE_EDGES).alias("times")).where("times > 1"))
    spread = {r.core % 2**64: math.ceil(r.times) for r in counts.collect()}

    edges = by_document.applyInArrow(lambda table: _edges(table, window, groups, spread), EDGES)
    paths = edges.groupBy("part").applyInArrow(_paths, PATHS)
    proven = by_document.cogroup(paths.select(group("source_doc").alias("part"), "*").groupBy("part")).applyInArrow(
        lambda table, found: _prove(table, found, window), PROVEN)
    return by_document.cogroup(proven.select(group("doc_id").alias("part"), "*").groupBy("part")).applyInArrow(
        lambda table, found: _cut(table, found, window),
        f"doc_id bigint, text string, n_words bigint, n_removed bigint, spans {SPANS}")
