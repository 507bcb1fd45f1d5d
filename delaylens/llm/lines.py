"""Removal of lines that repeat an earlier line of the corpus, word for word or with one word changed.

Near copies are found by a deletion-neighbourhood join: a line is keyed by every version of it that lacks one word, and
two lines are within one word of each other exactly when such a version of one equals the other line, or the version
of the other without the same word. A word with a digit is never left out: rows that differ in a number state different
facts. Only lines that share their first or last words with a different line can have
such a partner, so only those are keyed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from delaylens.llm.textscan import WORD_BASE, Texts, Words, chunks, mix, powers, range_hashes, split_words, whole

LEAST_WORDS = 10  # in a shorter line one word is too large a part to call the rest a copy
NOT_NEWLINE = np.arange(256) == 10
DIGIT = (np.arange(256) >= ord("0")) & (np.arange(256) <= ord("9"))
PREFIX, SUFFIX = np.uint64(0xA5A5A5A5), np.uint64(0x5A5A5A5A)

PLACES = "line_hash bigint, doc_id bigint, line int"
ENDS = f"key bigint, known boolean, {PLACES}"
FOUND = "doc_id bigint, line int, first_doc bigint, first_line int"
VARIANTS = "key bigint, position int, doc_id bigint, line int"


def _half(n: np.ndarray) -> np.ndarray:
    """The largest power of two that is under half of n words: one edit leaves so many words intact at one end."""
    return np.left_shift(1, np.floor(np.log2(np.maximum((n - 1) // 2, 1))).astype(np.int64))


@dataclass
class Lines:
    """The lines of some texts that have enough words: text number, line number, hash, and the range of their words."""

    row: np.ndarray
    number: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    last: np.ndarray
    words: Words


def lines_of(texts: Texts, least_words: int) -> Lines:
    lines, words = split_words(texts, NOT_NEWLINE), split_words(texts)
    first, last = np.searchsorted(words.starts, lines.starts), np.searchsorted(words.starts, lines.ends)
    long = last - first >= least_words
    first, last, row, start = first[long], last[long], lines.row[long], lines.starts[long]
    breaks = np.r_[0, np.cumsum(texts.data == 10)]
    number = (breaks[start] - breaks[texts.offsets[row]]).astype(np.int32)
    return Lines(row, number, range_hashes(words.hashes, first, last, WORD_BASE), first, last, words)


def end_keys(texts: Texts, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Rows of ENDS: keys of the first and last words of each different line, at its first place in these texts.

    Of the lines with one key here, two are enough to tell the other texts that the key is shared. Those between them
    are known to share it and go by their own hash, so a frequent beginning sends two rows and not all its lines.
    """
    lines = lines_of(texts, LEAST_WORDS)
    n, rows, keys = lines.last - lines.first, [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
    sizes, shorter = _half(n), _half(n - 1)
    for take, size in ((n > 0, sizes), ((n > LEAST_WORDS) & (shorter < sizes), shorter)):
        at = np.flatnonzero(take)
        k, first, last = size[at], lines.first[at], lines.last[at]
        rows += [at, at]
        keys += [mix(range_hashes(lines.words.hashes, first, first + k, WORD_BASE) + k.astype(np.uint64) * PREFIX),
                 mix(range_hashes(lines.words.hashes, last - k, last, WORD_BASE) + k.astype(np.uint64) * SUFFIX)]
    at, key = np.concatenate(rows), np.concatenate(keys)
    line_hash, doc, number = lines.hashes[at], ids[lines.row[at]], lines.number[at]
    order = np.lexsort((number, doc, line_hash, key))
    changed = (key[order][1:] != key[order][:-1]) | (line_hash[order][1:] != line_hash[order][:-1])
    order = order[np.r_[True, changed][: len(order)]]
    key, line_hash = key[order], line_hash[order]
    new_key = np.r_[True, key[1:] != key[:-1], True]
    known = ~(new_key[: len(key)] | new_key[1 : len(key) + 1])
    return np.where(known, line_hash, key), known, line_hash, doc[order], number[order]


def deletion_variants(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, position and hash of each text without the word there; position -1 stands for the whole text.

    Words with a digit are never left out.
    """
    words = split_words(texts)
    ends = np.searchsorted(words.row, np.arange(len(texts) + 1))
    first, last = ends[:-1], ends[1:]
    power, inverse = powers(WORD_BASE, len(words.row) + 2)
    sums = np.r_[np.uint64(0), np.cumsum(words.hashes * power[: len(words.row)], dtype=np.uint64)]
    at, row = np.arange(len(words.row)), words.row
    left, right = sums[at] - sums[first[row]], sums[last[row]] - sums[at + 1]
    without = (left + right * inverse[1]) * inverse[first[row]]
    all_words = (sums[last] - sums[first]) * inverse[first]
    digits = np.r_[0, np.cumsum(DIGIT[texts.data])]
    free = digits[words.starts] == digits[words.ends]
    return (np.r_[np.arange(len(texts)), row[free]], np.r_[np.full(len(texts), -1), (at - first[row])[free]], mix(np.r_[all_words, without[free]]))


def _partners(variants: DataFrame) -> DataFrame:
    """For each keyed line the first line with an equal key that is one word away, if that line comes earlier."""
    place, complete = F.struct("doc_id", "line"), F.col("position") < 0
    same_key, same_spot = Window.partitionBy("key"), Window.partitionBy("key", "position")
    best = F.when(complete, F.min(F.when(~complete, place)).over(same_key)).otherwise(
        F.least(F.min(place).over(same_spot), F.min(F.when(complete, place)).over(same_key)))
    return (variants.repartition("key").withColumn("first", best).where(F.col("first") < place)
            .select("doc_id", "line", F.col("first.doc_id").alias("first_doc"), F.col("first.line").alias("first_line")).distinct())


def one_word_apart(a: list[str], b: list[str]) -> bool:
    """Whether inserting, dropping or replacing at most one word turns a into b."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines to drop: doc_id, line (from 0), first_doc, first_line of an earlier line it repeats, and edits (0 or 1).

    Lines are compared as sequences of white-space separated words, case included, over all documents in the order of
    doc_id and line. A line is dropped if any earlier one equals it or differs in one word inserted, dropped or replaced;
    earlier lines count even if they are dropped themselves. Lines under ten words, and those that differ in a word with
    a digit (0 to 9), are dropped only if an earlier one equals them. Lines without a word stay, as do those of rows whose
    doc_id or text is NULL. Rows with the same doc_id count as copies of one document. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("doc_id is not null and text is not null")
    place = F.struct("doc_id", "line")

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(1)):
                lines = lines_of(texts, 1)
                ids = batch.column(0).slice(texts.first, len(texts)).to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(lines.hashes.view(np.int64)), pa.array(ids[lines.row]), pa.array(lines.number)],
                                                 ["line_hash", "doc_id", "line"])

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(1)):
                key, known, line_hash, doc, line = end_keys(texts, batch.column(0).slice(texts.first, len(texts)).to_numpy())
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(known), pa.array(line_hash.view(np.int64)), pa.array(doc),
                                                  pa.array(line)], ["key", "known", "line_hash", "doc_id", "line"])

    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(2)):
                row, position, key = deletion_variants(texts)
                ids, numbers = (batch.column(c).slice(texts.first, len(texts)).to_numpy()[row] for c in (0, 1))
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(position.astype(np.int32)), pa.array(ids), pa.array(numbers)],
                                                 ["key", "position", "doc_id", "line"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, others = whole(batch.column(4)), whole(batch.column(5))
            near = [one_word_apart(texts.encoded(i).split(), others.encoded(i).split()) for i in range(len(texts))]
            yield pa.RecordBatch.from_arrays(batch.columns[:4], ["doc_id", "line", "first_doc", "first_line"]).filter(pa.array(near, pa.bool_()))

    # exact copies: the first place is a minimum, which Spark pre-aggregates; it can split the join for a frequent line
    found = docs.mapInArrow(places, PLACES)
    repeated = found.groupBy("line_hash").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = found.join(repeated, "line_hash").where(place != F.col("first")).select(
        "doc_id", "line", F.col("first.doc_id").alias("first_doc"), F.col("first.line").alias("first_line"))

    same_key = Window.partitionBy("key")
    shared = F.col("known") | (F.min("line_hash").over(same_key) != F.max("line_hash").over(same_key))
    open_lines = (docs.mapInArrow(ends, ENDS).withColumn("shared", shared).where("shared").groupBy("line_hash").agg(F.min(place).alias("first"))
                  .groupBy("first.doc_id").agg(F.collect_set("first.line").alias("lines")))
    lines = (docs.join(open_lines, "doc_id").withColumn("all", F.split("text", "\n"))
             .select("doc_id", F.explode(F.transform("lines", lambda i: F.struct(i.alias("line"), F.get("all", i).alias("text")))).alias("l"))
             .select("doc_id", "l.line", "l.text").distinct().checkpoint())
    pairs = _partners(lines.mapInArrow(variants, VARIANTS))
    other = lines.select(F.col("doc_id").alias("first_doc"), F.col("line").alias("first_line"), F.col("text").alias("first_text"))
    near = (pairs.join(lines, ["doc_id", "line"]).join(other, ["first_doc", "first_line"])
            .select("doc_id", "line", "first_doc", "first_line", "text", "first_text").mapInArrow(verify, FOUND))
    every = copies.withColumn("edits", F.lit(0)).union(near.withColumn("edits", F.lit(1)))
    return (every.groupBy("doc_id", "line").agg(F.min(F.struct("edits", "first_doc", "first_line")).alias("f"))
            .select("doc_id", "line", "f.first_doc", "f.first_line", "f.edits"))


def drop_lines(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """`docs` with the lines (doc_id, line) of `dropped` taken out of text; all columns and rows stay."""
    gone = dropped.groupBy("doc_id").agg(F.collect_set("line").alias("_gone"))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_gone", i))
    return (docs.join(gone, "doc_id", "left").withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
            .select(docs.columns))
