"""Mixing sources by temperature: flatter than their sizes, within a limit on entropy and repetition."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_DOCS = 1_000
PASSES, POINTS = 6, 15


def _entropy(norm: float, log_sum: float, exponent: float) -> float:
    """Entropy of weights share**exponent / norm, given the sum of share**exponent * log(share)."""
    return math.log(norm) - exponent * log_sum / norm


def temperature(sources: DataFrame, budget: float, total: float, entropy_share: float, most_repeats: float) -> float:
    """The smallest exponent from 0 to 1 whose weights keep both limits; 1 (the sources' own shares) if none does.

    `sources` has n_tokens. Weights are token shares to the power of the exponent, normalised. Their entropy may be at
    most `entropy_share` of an even mix's, and no source may be read more than `most_repeats` times for `budget` tokens.
    Bisection, four halvings a pass: a pass sums over the sources for all the exponents that it may need.
    """
    share = F.col("n_tokens") / F.lit(float(total))
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        at = [low + (high - low) * k / (POINTS + 1) for k in range(POINTS + 1)]
        sums = sources.agg(F.log(F.greatest(F.count("*"), F.lit(1))).alias("even"), *[x for k, a in enumerate(at) for x in (
            F.sum(F.pow(share, F.lit(a))).alias(f"z{k}"), F.sum(F.pow(share, F.lit(a)) * F.log(share)).alias(f"s{k}"),
            F.max(F.pow(share, F.lit(a - 1))).alias(f"m{k}"))]).first()
        kept = next((k for k, a in enumerate(at) if sums[f"z{k}"] and (
            _entropy(sums[f"z{k}"], sums[f"s{k}"], a) <= entropy_share * sums["even"] + 1e-9
            and sums[f"m{k}"] / sums[f"z{k}"] * budget / total <= most_repeats)), POINTS + 1)
        if kept == 0:
            return at[0]
        low, high = at[kept - 1], (at + [high])[kept]
    return high


def mix_sources(docs: DataFrame, budget_tokens: int | None = None, entropy_share: float = 0.97, most_repeats: float = 4.0, seed: int = 0) -> DataFrame:
    """The rows of `docs` to train on, in `budget_tokens` words (by default as many as there are).

    Adds n_tokens (words), epoch (0 for the first reading of a document) and block_order: read by epoch and block_order.
    Each source gets its weight's share of the budget: whole readings, then as many documents of another permutation as
    fit. Documents are permuted in blocks of about 1,000, so no source is sorted as one. A source falls short of its
    share by less than one document. Rows without a word are left out; a NULL source is a source; repeated rows count
    separately. Columns n_tokens, epoch and block_order in `docs` are replaced.
    """
    names = [c for c in docs.columns if c not in ("n_tokens", "epoch", "block_order")]
    counted = docs.select(*names, F.regexp_count(F.col("text").cast("string"), F.lit(r"\S+")).cast("bigint").alias("n_tokens")).where("n_tokens > 0")

    def draw(*columns: Column | str) -> Column:
        return F.xxhash64(*columns, F.lit(seed))

    sources = counted.groupBy("source").agg(F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n_docs")).checkpoint()
    total = sources.agg(F.sum("n_tokens")).first()[0] or 1
    budget = total if budget_tokens is None else budget_tokens
    exponent = temperature(sources, budget, total, entropy_share, most_repeats)
    weight = F.pow(F.col("n_tokens") / F.lit(float(total)), F.lit(exponent))
    norm = sources.agg(F.sum(weight)).first()[0] or 1.0
    plan = sources.select(F.col("source").alias("_source"), (weight / F.lit(norm) * F.lit(float(budget))).alias("_share"),
                          F.col("n_tokens").alias("_tokens"), F.ceil(F.col("n_docs") / BLOCK_DOCS).alias("_blocks"))
    planned = (counted.join(plan, F.col("source").eqNullSafe(F.col("_source")))
               .withColumn("_block", F.pmod(draw("doc_id", "n_tokens"), F.col("_blocks")))
               .withColumn("_full", F.floor(F.col("_share") / F.col("_tokens")))
               .withColumn("_rest", F.col("_share") - F.col("_full") * F.col("_tokens")))
    order = draw("_source", "_block", "_full")
    sizes = planned.groupBy("_source", "_block", "_full").agg(F.sum("n_tokens").alias("_size"))
    before = F.sum("_size").over(Window.partitionBy("_source").orderBy(order, "_block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = sizes.select(F.col("_source").alias("_s"), F.col("_block").alias("_b"), F.coalesce(before, F.lit(0)).alias("_before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("_source", "_block").orderBy(draw("doc_id", "_full"), "doc_id")
                                    .rowsBetween(Window.unboundedPreceding, 0))
    placed = planned.withColumn("_inside", inside).join(blocks, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_block") == F.col("_b")))
    copies = F.col("_full") + F.when(F.col("_before") + F.col("_inside") <= F.col("_rest"), 1).otherwise(0)
    return (placed.withColumn("_copies", copies).where("_copies > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), (F.col("_copies") - 1).cast("int"))))
            .select(*names, "n_tokens", "epoch", draw("_source", "_block", "epoch").alias("block_order")))
