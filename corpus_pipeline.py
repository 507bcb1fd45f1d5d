"""The corpus pipeline: from raw documents to a training mix, stage by stage.

Every stage takes the documents that the one before it wrote, and keeps the columns of the documents table; the last one
adds the reading order of the mix. Stages are written as Parquet in the shared folder spark.checkpoint.dir, so a lost
executor costs no more than the tasks it ran.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.llm.contamination import contaminated_documents
from delaylens.llm.jobs import graded_ratings, read
from delaylens.llm.lines import drop_lines, repeated_lines
from delaylens.llm.mixing import mix_sources
from delaylens.llm.quality import classify_quality
from delaylens.llm.simhash import near_duplicates
from delaylens.sources.tables import work_dir

MOST_BROADCAST_IDS = 1_000_000


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """`docs` less those whose doc_id is in `ids`; few ids are sent to the documents, many meet them in a shuffle."""
    ids = ids.select("doc_id").distinct().checkpoint()
    return docs.join(F.broadcast(ids) if ids.count() <= MOST_BROADCAST_IDS else ids, "doc_id", "left_anti")


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that probably fail a rating: bad quality or toxic, or no text at all."""
    return classify_quality(docs, graded_ratings(read(spark, sf_dir, "labels"))).where("kept").select(docs.columns)


def line_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier one; a document of which no word is left goes too."""
    short = drop_lines(docs.withColumn("_had", F.col("text").rlike(r"\S")), repeated_lines(docs))
    kept = short.where(~F.coalesce("_had", F.lit(False)) | F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates; rows without a doc_id stay."""
    return without(docs, near_duplicates(docs, shingle_words=3, budget=3).where("doc_id != component_id")).select(docs.columns)


def decontamination_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without(docs, contaminated_documents(docs, read(spark, sf_dir, "benchmark"))).select(docs.columns)


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose and order the documents of one training run."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", quality_stage),
    ("line dedup", line_stage),
    ("SimHash near-dedup", near_duplicate_stage),
    ("benchmark decontamination", decontamination_stage),
    ("mixing sources to target weights", mixing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the training mix."""
    folder = work_dir(spark, f"corpus-{uuid.uuid4().hex}")
    docs = read(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
