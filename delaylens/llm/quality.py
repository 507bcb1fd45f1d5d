"""Quality classifier for graded ratings: a cumulative-link (ordinal) regression on hashed text.

One weight per feature is shared by all grades; ordered thresholds on the weighted sum separate them. That gives each
text the probability of every grade, hence an expected grade and the probability of at least a wanted grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaylens.llm.textscan import Texts, chunks, mix, split_words

BUCKETS = 1 << 18
RESULTS = ("expected_grade", "p_top", "kept")
NOT_LETTER = np.ones(256, dtype=bool)
NOT_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(128, 256)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every distinct feature of each text, ordered by text.

    Features are words in lower case without marks, the last three bytes of each white-space word (its case and marks),
    and, as one feature, a word that repeats the one before it.
    """
    plain = split_words(Texts(texts.first, LOWER[texts.data], texts.offsets), NOT_LETTER)
    raw = split_words(texts)
    last = np.zeros(len(raw.ends), dtype=np.uint64)
    for back in range(1, 4):
        at = np.maximum(raw.ends - back, 0)
        last = last * np.uint64(256) + np.where(raw.ends - back >= raw.starts, texts.data[at] if len(texts.data) else 0, 0).astype(np.uint64)
    again = np.flatnonzero((raw.hashes[1:] == raw.hashes[:-1]) & (raw.row[1:] == raw.row[:-1]))
    rows = np.concatenate([plain.row, raw.row, raw.row[again]]).astype(np.uint64)
    hashes = np.concatenate([plain.hashes, mix(last + np.uint64(1 << 32)), np.full(len(again), 7, dtype=np.uint64)])
    keys = np.unique(rows * np.uint64(BUCKETS) + hashes % np.uint64(BUCKETS))
    return (keys // np.uint64(BUCKETS)).astype(np.int64), (keys % np.uint64(BUCKETS)).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class OrdinalModel:
    """P(grade > k) = sigmoid(score - thresholds[k]); score is the weight sum over the root of the feature count."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, rows: np.ndarray, buckets: np.ndarray, n: int) -> np.ndarray:
        """P(grade > k) for each of n texts and each threshold; 0 for a text without a feature."""
        sizes = np.bincount(rows, minlength=n)
        score = np.bincount(rows, self.weights[buckets], minlength=n) / np.sqrt(np.maximum(sizes, 1))
        return _sigmoid(score[:, None] - self.thresholds) * (sizes > 0)[:, None]


def fit_ordinal(rows: np.ndarray, buckets: np.ndarray, grades: np.ndarray, steps: int = 100, rate: float = 0.5) -> OrdinalModel:
    """Maximum likelihood by adaptive gradient steps over all rows; thresholds start at the observed grade shares."""
    n, top = len(grades), max(1, int(grades.max(initial=0)))
    scale = 1 / np.sqrt(np.maximum(np.bincount(rows, minlength=n), 1))
    share = np.clip([(grades > k).mean() if n else 0.5 for k in range(top)], 0.01, 0.99)
    model = OrdinalModel(np.zeros(BUCKETS), np.sort(-np.log(share / (1 - share))))
    seen, seen_thresholds = np.full(BUCKETS, 1e-8), np.full(top, 1e-8)
    for _ in range(steps if n else 0):
        above = np.hstack([np.ones((n, 1)), model.above(rows, buckets, n), np.zeros((n, 1))])
        upper, lower = above[np.arange(n), grades], above[np.arange(n), grades + 1]
        slope = (1 - upper - lower) * scale
        gradient = np.bincount(buckets, slope[rows], minlength=BUCKETS) / n - 1e-6 * model.weights
        seen += gradient**2
        chance = np.maximum(upper - lower, 1e-9)
        pull = np.array([(lower * (1 - lower) / chance)[grades == k].sum() - (upper * (1 - upper) / chance)[grades == k + 1].sum()
                         for k in range(top)]) / n
        seen_thresholds += pull**2
        model.weights += rate * gradient / np.sqrt(seen)
        model.thresholds = np.maximum.accumulate(model.thresholds + 0.1 * rate * pull / np.sqrt(seen_thresholds) + 1e-6 * np.arange(top))
    return model


def learn_quality(docs: DataFrame, grades: DataFrame, sample_rows: int = 5_000) -> OrdinalModel:
    """Fit on at most `sample_rows` graded documents, taken by a hash of doc_id."""
    chosen = (grades.select(F.col("doc_id").cast("bigint"), F.col("grade").cast("int")).where("doc_id is not null and grade >= 0")
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("text is not null")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(1)):
                rows, buckets = features(part)
                ends = np.searchsorted(rows, np.arange(len(part) + 1))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(buckets, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(part)), lists], ["grade", "buckets"])

    # the sample is bounded by sample_rows, so it can be sent to every task instead of moving the texts
    sample = texts.join(F.broadcast(chosen), "doc_id").select("grade", "text").mapInArrow(scan, "grade int, buckets array<int>").toArrow()
    lists = sample.column("buckets").combine_chunks()
    sizes = np.array([len(x) for x in lists.to_numpy(zero_copy_only=False)], dtype=np.int64)
    return fit_ordinal(np.repeat(np.arange(len(sizes)), sizes), lists.flatten().to_numpy().astype(np.int64), sample.column("grade").to_numpy().astype(np.int64))


def classify_quality(docs: DataFrame, grades: DataFrame, least_probability: float = 0.5, sample_rows: int = 5_000) -> DataFrame:
    """`docs` with expected_grade, p_top (probability of the highest grade) and kept (p_top at or over the limit).

    `grades` has doc_id and grade (0 is worst); rows without either are skipped. A NULL text, or one without a word,
    gets grade 0 and isn't kept. Without any grade every other text has an even chance. Repeated rows are judged alike;
    all rows and other columns stay, and columns with the names of the three results are replaced.
    """
    model = learn_quality(docs, grades, sample_rows)
    docs = docs.drop(*RESULTS).withColumn("text", F.col("text").cast("string"))
    text = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = [model.above(*features(part), len(part)) for part in chunks(batch.column(text))]
            above = np.concatenate([np.zeros((0, len(model.thresholds))), *above])
            p_top = above[:, -1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(above.sum(axis=1)), pa.array(p_top), pa.array((p_top >= least_probability) & (p_top > 0))],
                [*batch.schema.names, *RESULTS])

    schema = T.StructType(docs.schema.fields + [T.StructField(c, k()) for c, k in zip(RESULTS, (T.DoubleType, T.DoubleType, T.BooleanType), strict=True)])
    return docs.mapInArrow(score, schema)
