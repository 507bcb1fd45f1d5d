"""Quality rules: text statistics of whole documents and a decision list learned from labelled ones."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.llm.textscan import SPACE, Texts, Words, chunks, mix, shingles, split_words

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_upper", "n_marks", "n_lines")
RATIOS = {  # what rules may test, by name: a count and the count that it is divided by
    "symbols_per_word": ("n_symbols", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def _flags(members: bytes | range) -> np.ndarray:
    flags = np.zeros(256, dtype=bool)
    flags[list(members)] = True
    return flags


NOT_NEWLINE = _flags(b"\n")
KINDS = {
    "word_chars": ~SPACE & ~_flags(range(0x80, 0xC0)),  # a code point has one byte that doesn't continue another
    "n_symbols": _flags(SYMBOLS),
    "n_upper": _flags(range(ord("A"), ord("Z") + 1)),
    "n_marks": _flags(b"!?.,;:\"'()[]{}_=+-/\\@^~`") | _flags(SYMBOLS),
}


def _same(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: how often its hash occurs in its own text, and whether it is the first there."""
    keys = mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, place, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    is_first = np.zeros(len(keys), dtype=bool)
    is_first[first] = True
    return times[place], is_first


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Every statistic in COUNTS for each text."""
    n = len(texts)
    words: Words = split_words(texts)
    out = {"n_words": words.counts(texts)}
    for name, flags in KINDS.items():
        sums = np.r_[0, np.cumsum(flags[texts.data])]
        out[name] = sums[texts.offsets[1:]] - sums[texts.offsets[:-1]]
    lines = split_words(texts, NOT_NEWLINE)
    solid = np.r_[0, np.cumsum(~SPACE[texts.data])]
    with_word = solid[lines.ends] > solid[lines.starts]
    rows = lines.row[with_word]
    _, first = _same(rows, lines.hashes[with_word])
    out["n_lines"] = np.bincount(rows, minlength=n)
    out["n_dup_lines"] = np.bincount(rows[~first], minlength=n)
    _, first = _same(words.row, words.hashes)
    out["n_distinct_words"] = np.bincount(words.row[first], minlength=n)
    at, hashes = shingles(words, 3)
    times, _ = _same(words.row[at], hashes)
    covered = np.zeros(len(words.row), dtype=bool)
    for k in range(3):
        covered[at[times > 1] + k] = True
    out["n_repeat_words"] = np.bincount(words.row[covered], minlength=n)
    return out


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the counts of COUNTS for every whole text; a NULL text counts as empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(1)):
                counts = text_counts(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)],
                    ["doc_id", *COUNTS])

    schema = "doc_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS)
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(scan, schema)


@dataclass(frozen=True)
class Test:
    """One threshold on one ratio."""

    ratio: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.ratio] > self.threshold if self.above else values[self.ratio] <= self.threshold

    def column(self) -> Column:
        over, under = RATIOS[self.ratio]
        value = F.col(over) / F.greatest(F.col(under), F.lit(1))
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Test, ...]


def _covered(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([t.holds(values) for t in rule]) if rule else np.ones(len(next(iter(values.values()))), dtype=bool)


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, most_tests: int) -> Rule:
    """Add the test with the highest information gain until only bad texts are covered."""
    rule: Rule = ()
    inside = np.ones(len(bad), dtype=bool)
    while len(rule) < most_tests and bad[inside].any() and not bad[inside].all():
        before, best = np.log2(bad[inside].mean()), (1e-9, None)
        for ratio, all_values in values.items():
            seen = all_values[inside]
            for threshold in np.unique(np.quantile(seen, np.linspace(0.005, 0.995, 100), method="midpoint")):
                for above in (True, False):
                    took = seen > threshold if above else seen <= threshold
                    hits = np.count_nonzero(bad[inside] & took)
                    gain = hits * (np.log2(hits / np.count_nonzero(took)) - before) if hits else 0
                    if gain > best[0]:
                        best = (gain, Test(ratio, above, float(threshold)))
        if best[1] is None:
            break
        rule += (best[1],)
        inside &= best[1].holds(values)
    return rule


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, most_rules: int = 12, most_tests: int = 4) -> list[Rule]:
    """Sequential covering: each rule is grown on two thirds of what is left and pruned on the rest.

    Pruning drops last tests while that doesn't lower (bad - good) / covered on the held-out third. Learning ends when
    no bad text is left or a rule covers more good than bad held-out texts.
    """
    rules: list[Rule] = []
    left = np.ones(len(bad), dtype=bool)
    held = np.arange(len(bad)) % 3 == 2
    while len(rules) < most_rules and (bad & left & ~held).any():
        part = {k: v[left & ~held] for k, v in values.items()}
        rule = _grow(part, bad[left & ~held], most_tests)
        check = {k: v[left & held] for k, v in values.items()}

        def worth(r: Rule, check: dict = check, target: np.ndarray = bad[left & held]) -> float:
            took = _covered(r, check)
            return (2 * np.count_nonzero(target & took) - np.count_nonzero(took)) / max(1, np.count_nonzero(took))

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        if not rule or worth(rule) <= 0:
            break
        rules.append(rule)
        left &= ~_covered(rule, values)
    return rules


def rule_verdict(rules: list[Rule]) -> Column:
    """The decision list as one ordered conditional expression: False at the first rule that holds, else True."""
    verdict = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        condition = F.lit(True)
        for test in rule:
            condition = condition & test.column()
        verdict = verdict.when(condition, F.lit(False))
    return verdict.otherwise(F.lit(True))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """doc_id, the counts of COUNTS, base_failed and kept for every document.

    base_failed: under 50 words, or over half of them in three-word runs that the text repeats. kept: not base_failed,
    and no learned rule holds. Rules are learned from at most `sample_rows` rows of `labels` (doc_id, quality 0 or 1),
    taken by a hash of doc_id, as far as their documents pass the base rules; without labels of both kinds there are no
    rules. A NULL or empty text has no words and fails. Repeated rows are judged alike; other columns are ignored.
    """
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = text_statistics(docs).withColumn("base_failed", base_failed).checkpoint()
    chosen = (labels.select(F.col("doc_id").cast("bigint"), (F.col("quality") == 0).alias("bad")).where("doc_id is not null and bad is not null")
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    # the sample is bounded by sample_rows before it meets the documents, so no task sends more than its share
    sample = (stats.where("not base_failed").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").toPandas())
    values = {k: (sample[a] / np.maximum(sample[b], 1)).to_numpy() for k, (a, b) in RATIOS.items()}
    rules = learn_rules(values, sample["bad"].to_numpy(dtype=bool)) if len(sample) else []
    return stats.withColumn("kept", ~F.col("base_failed") & rule_verdict(rules))
