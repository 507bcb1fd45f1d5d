"""Fill-in-the-middle examples, put together from pieces by a secondary sort.

A document is cut into short pieces that are keyed by document and place in the output. Spark deals them out by document
and sorts each partition, so the example streams by in order, and a digest takes it in piece by piece. The same
partition, sorted back into reading order, proves that the text can be restored from the example. No step needs
a whole text in memory, unless texts are asked for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SECTION = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}  # their order in the text
SECTION_STEP = 1 << 40
PIECE_CHARS = 2000

FACTS = "row bigint, doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint"
STREAMED = f"{FACTS}, place bigint, piece string, output_sha256 string, text string"


def _draw(digest: Column, k: int) -> Column:
    """The k-th group of eight hex digits as a number."""
    return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint")


def example_pieces(docs: DataFrame, plain_percent: int = 10, spm_percent: int = 20, seed: int = 1) -> DataFrame:
    """The pieces of every document's example: its row and facts, position in the output, and piece."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"),
                        F.length(text).cast("bigint").alias("n"), digest.alias("digest"))
    a, b = _draw(F.col("digest"), 0) % (F.col("n") + 1), _draw(F.col("digest"), 1) % (F.col("n") + 1)
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = (F.when((F.col("n") == 0) | marked | (_draw(F.col("digest"), 2) % 100 >= 100 - plain_percent), "plain")
            .when(_draw(F.col("digest"), 3) % 100 < spm_percent, "spm").otherwise("psm"))
    cuts = drawn.select("row", "doc_id", "text", "n", form.alias("form"), F.least(a, b).cast("int").alias("first"), F.greatest(a, b).cast("int").alias("last"))

    def section(mark: str, start: Column, length: Column) -> Column:
        return F.concat(F.array(F.lit(mark)), pieces(F.substring("text", start + 1, length)))

    def pieces(part: Column) -> Column:
        return F.regexp_extract_all(part, F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))

    prefix = section(PREFIX, F.lit(0), F.col("first"))
    middle = section(MIDDLE, F.col("first"), F.col("last") - F.col("first"))
    suffix = section(SUFFIX, F.col("last"), F.col("n").cast("int"))
    output = (F.when(F.col("form") == "plain", pieces(F.col("text"))).when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
              .otherwise(F.concat(suffix, prefix, middle)))
    opened = F.col("form") != "plain"
    return cuts.select("row", "doc_id", "n", "form", F.when(opened, F.col("first").cast("bigint")).alias("prefix_chars"),
                       F.when(opened, (F.col("last") - F.col("first")).cast("bigint")).alias("middle_chars"),
                       F.posexplode_outer(output).alias("position", "piece"))


def _by_row(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """Row number, facts and the named columns of each record; facts are read where a new row begins."""
    facts = [f.split()[0] for f in FACTS.split(", ")]
    before, known = None, ()
    for batch in batches:
        rows = batch.column(0).to_pylist()
        for i, (row, *values) in enumerate(zip(rows, *[batch.column(c).to_pylist() for c in columns], strict=True)):
            if row != before:
                before, known = row, tuple(batch.column(f)[i].as_py() for f in facts)
            yield known, *values


def _batches(rows: Iterator[tuple], schema: pa.Schema, most_chars: int = 8_000_000, most_rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    """The rows in record batches that stay small however long the texts in them are."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += sum(len(v) for v in row if isinstance(v, str))
        if chars >= most_chars or len(held) >= most_rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def _schema(text: str) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in text.split(", "))])


def _stream(batches: Iterator[pa.RecordBatch], with_text: bool) -> Iterator[tuple]:
    """Digest each example as it goes by; hand its pieces on, keyed by their place in the text, and last its digest."""
    facts, digest, whole, section, step = None, None, [], 0, 0

    def end() -> tuple:
        return *facts, -1, None, digest.hexdigest(), "".join(whole) if with_text else None

    for known, piece in _by_row(batches, "piece"):
        if known is not facts:
            if facts:
                yield end()
            facts, digest, whole, section, step = known, hashlib.sha256(), [], 0, 0
        if piece is None:  # an empty text
            continue
        digest.update(piece.encode())
        if with_text:
            whole.append(piece)
        if known[3] != "plain" and piece in SECTION:
            section = SECTION[piece]
        else:
            yield *known, section * SECTION_STEP + step, piece, None, None
            step += 1
    if facts:
        yield end()


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """One record for each document: its facts, text and both digests. A document's first record holds the example's digest."""
    facts, out, text, digest = None, None, None, None
    for known, piece, output_digest, output in _by_row(batches, "piece", "output_sha256", "text"):
        if known is not facts:
            if facts:
                yield *facts[1:], text, out, digest.hexdigest()
            facts, out, text, digest = known, output_digest, output, hashlib.sha256()
        if piece is not None:
            digest.update(piece.encode())
    if facts:
        yield *facts[1:], text, out, digest.hexdigest()


def fill_in_middle(docs: DataFrame, plain_percent: int = 10, spm_percent: int = 20, seed: int = 1, with_text: bool = True) -> DataFrame:
    """One training example for each row of `docs`, with its middle moved to the end behind marks.

    Returns doc_id, n (characters of the input), form, prefix_chars, middle_chars, text (NULL unless `with_text`), output_sha256
    and restored_sha256, the digest of the text as rebuilt from the example. Forms: psm is prefix, suffix, middle; spm is
    suffix, prefix, middle; plain texts stay as they are and have no cuts. Cuts and form are drawn from the seeded digest of
    doc_id, so a rerun draws them again. Characters are code points.

    NULL and empty texts are plain and empty; so are texts that hold a mark already. Rows without a doc_id are drawn alike.
    Repeated rows give one example each, an empty table gives none, and other columns are ignored.
    """
    streamed, result = _schema(STREAMED), f"{FACTS.removeprefix('row bigint, ')}, text string, output_sha256 string, restored_sha256 string"
    restored = _schema(result)
    ordered = example_pieces(docs, plain_percent, spm_percent, seed).repartition("row").sortWithinPartitions("row", "position")
    examples = ordered.mapInArrow(lambda batches: _batches(_stream(batches, with_text), streamed), STREAMED)
    return examples.sortWithinPartitions("row", "place").mapInArrow(lambda batches: _batches(_restore(batches), restored), result)
