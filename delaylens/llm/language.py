"""Language identification of documents that may mix languages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.llm.textscan import Texts, chunks

BUCKETS = 1 << 16
UNKNOWN = "und"
STEPS = 8


def letters(texts: Texts) -> np.ndarray:
    """The bytes in lower case, with everything that can't belong to a word as a space."""
    lower = np.full(256, 32, dtype=np.uint8)
    lower[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
    lower[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    lower[128:] = np.arange(128, 256)
    out = lower[texts.data]
    capital = (out[:-1] == 0xC3) & (out[1:] >= 0x80) & (out[1:] <= 0x9E)  # the accented capitals of Latin-1
    out[1:][capital] += 0x20
    return out


def trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each letter byte: its place, the bucket of the three bytes around it, and whether it begins a word."""
    text = letters(texts)
    around = np.full(len(text) + 2, 32, dtype=np.uint32)
    around[1:-1] = text
    before, after = around[:-2].copy(), around[2:].copy()
    inner = texts.offsets[1:-1]
    before[inner[inner < len(text)]] = 32
    after[inner[inner > 0] - 1] = 32
    at = np.flatnonzero(text != 32)
    code = (before[at] << np.uint32(16)) | (around[1:-1][at] << np.uint32(8)) | after[at]
    return at, (code * np.uint32(0x9E3779B1)) >> np.uint32(16), before[at] == 32


def learn_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in `docs` (text, lang) and the log likelihood of each trigram bucket in each, from all of its rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for texts in chunks(batch.column(0)):
                coded = batch.column(1).slice(texts.first, len(texts)).dictionary_encode()
                at, bucket, _ = trigrams(texts)
                lang = coded.indices.to_numpy()[np.searchsorted(texts.offsets, at, side="right") - 1]
                counts = np.bincount(lang.astype(np.int64) * BUCKETS + bucket, minlength=len(coded.dictionary) * BUCKETS)
                for name, row in zip(coded.dictionary.to_pylist(), counts.reshape(-1, BUCKETS), strict=True):
                    totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            seen = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(row[seen])],
                                             ["lang", "bucket", "n"])

    known = docs.select(F.col("text").cast("string"), F.col("lang").cast("string")).where("lang is not null and text is not null")
    counts = known.mapInArrow(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.full((len(names), BUCKETS), 0.5)
    np.add.at(table, (np.searchsorted(names, counts["lang"]), counts["bucket"]), counts["n"])
    return names, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def _mixture(likelihood: np.ndarray, first: np.ndarray, shares: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation of each text's language shares; also the log of each text's word mixture likelihood."""
    sizes = np.diff(np.r_[first, len(likelihood)])
    for _ in range(steps):
        joint = likelihood * np.repeat(shares, sizes, axis=0)
        joint /= joint.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(joint, first, axis=0) / sizes[:, None]
    fit = np.log((likelihood * np.repeat(shares, sizes, axis=0)).sum(axis=1))
    return shares, np.add.reduceat(fit, first)


def language_shares(texts: Texts, table: np.ndarray, penalty: float) -> np.ndarray:
    """Estimated share of each language in each text; all zero without a letter.

    A word's likelihood in a language is that of its trigrams. Languages are added in order of their share in the full
    mixture as long as the log likelihood grows by more than `penalty` times the log of the number of words.
    """
    out = np.zeros((len(texts), len(table)), dtype=np.float32)
    at, bucket, begins = trigrams(texts)
    if not len(at) or not len(table):
        return out
    word = np.flatnonzero(begins)
    row = np.searchsorted(texts.offsets, at[word], side="right") - 1
    score = np.stack([np.add.reduceat(language[bucket], word) for language in table], axis=1) / 3  # each byte is in three trigrams
    likelihood = np.maximum(np.exp(score - score.max(axis=1, keepdims=True)), 1e-6)
    first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
    sizes, rows = np.diff(np.r_[first, len(row)]), row[first]
    full, _ = _mixture(likelihood, first, np.full((len(first), len(table)), 1 / len(table), dtype=np.float32), STEPS)
    single = np.add.reduceat(np.log(likelihood), first, axis=0)
    best, fit = np.eye(len(table), dtype=np.float32)[single.argmax(axis=1)], single.max(axis=1)
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1, kind="stable")
    open_ = np.sort(full, axis=1)[:, -2] > 0.01 if len(table) > 1 else np.zeros(len(first), dtype=bool)
    for most in range(2, len(table) + 1):
        if not open_.any():
            break
        chosen = np.where(rank[open_] < most, np.maximum(full[open_], 1e-3), 0).astype(np.float32)
        inside = np.repeat(open_, sizes)
        starts = np.r_[0, np.cumsum(sizes[open_])[:-1]]
        shares, better = _mixture(likelihood[inside], starts, chosen / chosen.sum(axis=1, keepdims=True), STEPS)
        gain = better - fit[open_] > penalty * np.log(sizes[open_] + 1)
        taken = np.flatnonzero(open_)[gain]
        best[taken], fit[taken] = shares[gain], better[gain]
        open_[:] = False
        open_[taken] = True
    out[rows] = best
    return out


def has_letter(texts: Texts) -> np.ndarray:
    plain = np.zeros(256, dtype=bool)
    plain[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = True
    sums = np.r_[0, np.cumsum(plain[texts.data])]
    found = sums[texts.offsets[1:]] > sums[texts.offsets[:-1]]
    for i in np.flatnonzero(~found):
        found[i] = any(map(str.isalpha, texts.encoded(i).decode()))
    return found


def identify_languages(docs: DataFrame, training: Column, penalty: float = 2.0) -> DataFrame:
    """One row per document: doc_id, lang_pred, score and languages (names and shares, largest first).

    Trigram likelihoods are learned from every row of `docs` (doc_id, text, lang) for which `training` holds and lang
    is set; predictions use the text alone. score is the share of lang_pred in the text. A NULL text, a text without a
    letter, or a table without a learned language gives `und` and score 0. Ties go to the language first in the
    alphabet; repeated rows are predicted alike; other columns are ignored.
    """
    names, table = learn_languages(docs.where(training))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(1)):
                shares = np.where(has_letter(texts)[:, None], language_shares(texts, table, penalty), 0)
                order = np.argsort(-shares, axis=1, kind="stable")
                ranked = [[{"lang": names[k], "share": float(s[k])} for k in o if s[k] > 0] for s, o in zip(shares, order, strict=True)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(texts.first, len(texts)),
                    pa.array([r[0]["lang"] if r else UNKNOWN for r in ranked], pa.string()),
                    pa.array([min(1.0, r[0]["share"]) if r else 0.0 for r in ranked], pa.float64()),
                    pa.array(ranked, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))),
                ], ["doc_id", "lang_pred", "score", "languages"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double, languages array<struct<lang:string,share:double>>")
