"""Jobs over a folder of tables: each reads its whole table and returns the operator's result in a compact form."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.llm import chat, clusters, contamination, infill, language, lines, mixing, passages, privacy, quality, rules, secrets, simhash
from delaylens.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=3, budget=3)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document because an earlier one holds the same 13-word passage."""
    found = passages.remove_repeated_passages(read(spark, folder, "documents"), window=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), F.size("spans").alias("n_spans"))


def learned_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict of the learned decision list for every document."""
    found = rules.apply_quality_rules(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the ids is held out from learning, to measure accuracy."""
    docs = read(spark, folder, "documents")

    def held_out() -> Column:
        return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1

    found = language.identify_languages(docs, training=~held_out())
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", F.size("languages").alias("n_languages"))


def graded_ratings(labels: DataFrame) -> DataFrame:
    """The two yes/no ratings as one grade: how many a document passed, good quality and not toxic."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def ordinal_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade and selection of every document."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return quality.classify_quality(docs, graded_ratings(read(spark, folder, "labels"))).drop("text")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that repeats an earlier one, with that line's place."""
    return lines.repeated_lines(read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other values."""
    return contamination.contaminated_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def private_values(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document's text with pseudonyms for personal values.

    The key is the argument or the setting spark.delaylens.pseudonymKey. Without either a new one is drawn, so that values
    are linked within this result only, and nobody can undo or repeat it.
    """
    key = key or spark.conf.get("spark.delaylens.pseudonymKey", None) or token_hex(16)
    return privacy.pseudonymise(read(spark, folder, "documents"), key).select("doc_id", "text", "n_private")


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the point of view of each speaker."""
    return chat.rotate_perspectives(read(spark, folder, "conversations"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of one training run in their reading order."""
    return mixing.mix_sources(read(spark, folder, "documents")).select("doc_id", "source", "n_tokens", "epoch", "block_order")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with a digest of the cluster's centroid."""
    found = clusters.cluster_vectors(read(spark, folder, "embeddings"))
    listed = F.array_join(F.transform("centroid", lambda x: x.cast("string")), ",")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(listed, 256).alias("centroid_sha256"))


def infill_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of the example and of the text restored from it."""
    return infill.fill_in_middle(read(spark, folder, "documents"), with_text=False).drop("text")


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each known form, and where all of them stand."""
    found = secrets.find_secrets(read(spark, folder, "documents"))

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s.kind.isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    counts = [F.size(of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed(of_kind("assign", "access", "hex")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), F.size(of_kind("password")).cast("bigint").alias("n_password"))
