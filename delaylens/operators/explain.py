"""What the delay model sees: inputs that changed since it was trained, and what drives the risk of a shipment."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylens.operators.features import BASE_NUMERIC, CATEGORICAL, NUMERIC

DRIVERS = {
    "supplier": ("supplier_id", "reliability_band", "reliability_score", "supplier_historical_delay_rate"),
    "warehouse": ("warehouse_id", "overload_risk_band", "warehouse_overload_flag", "warehouse_historical_delay_rate"),
    "inventory": ("stockout_risk_flag",),
}
DRIVERS["order"] = tuple(c for c in CATEGORICAL + NUMERIC if c not in sum(DRIVERS.values(), ()))


def model_input_drift(known: DataFrame, scored: DataFrame) -> DataFrame:
    """How far each model input of the `scored` rows has moved from the `known` rows: one row per feature.

    shift is 0 for equal and 1 for separate distributions: the total variation distance of a categorical input, the
    Kolmogorov-Smirnov distance of a numeric one. Rows are first counted per value. Values are then dealt by range, so
    running shares are made range by range and an input with very many values is never sorted in one task.
    """
    text = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("text"), F.lit(None).cast("double").alias("number")) for c in CATEGORICAL]
    numbers = [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("string").alias("text"), F.col(c).cast("double").alias("number")) for c in BASE_NUMERIC]

    def values(rows: DataFrame, is_known: int) -> DataFrame:
        return rows.select(F.inline(F.array(*text, *numbers)), F.lit(is_known).alias("known"), F.lit(1 - is_known).alias("scored"))

    has_value = F.coalesce("text", F.col("number").cast("string")).isNotNull()
    counts = (values(known, 1).unionByName(values(scored, 0)).groupBy("feature", "text", "number")
              .agg(F.sum("known").alias("known"), F.sum("scored").alias("scored"))
              .repartitionByRange("feature", "text", "number").withColumn("range", F.spark_partition_id()).checkpoint())
    count = lambda side, which: F.coalesce(F.sum(F.when(which, F.col(side))), F.lit(0))
    totals = counts.groupBy("feature").agg(
        count("known", has_value).alias("known_rows"), count("scored", has_value).alias("scored_rows"),
        count("scored", ~has_value).alias("missing_rows"),
        count("scored", has_value & (F.col("known") == 0)).alias("unseen_rows")).checkpoint()

    found = counts.where(has_value)
    earlier = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = found.groupBy("feature", "range").agg(F.sum("known").alias("k"), F.sum("scored").alias("s")).select(
        "feature", "range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("k", "s")])
    upto = Window.partitionBy("feature", "range").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    gap = lambda k, s: F.abs(k / F.nullif("known_rows", F.lit(0)) - s / F.nullif("scored_rows", F.lit(0)))
    numeric = (found.where("number is not null").withColumn("k", F.sum("known").over(upto)).withColumn("s", F.sum("scored").over(upto))
               .join(before, ["feature", "range"]).join(F.broadcast(totals), "feature")
               .groupBy("feature").agg(F.max(gap(F.col("k") + F.col("k_before"), F.col("s") + F.col("s_before"))).alias("shift")))
    categorical = (found.where("text is not null").join(F.broadcast(totals), "feature")
                   .groupBy("feature").agg((F.sum(gap(F.col("known"), F.col("scored"))) / 2).alias("shift")))
    features = known.sparkSession.createDataFrame([(c, c in CATEGORICAL) for c in CATEGORICAL + BASE_NUMERIC], "feature string, listed boolean")
    rows = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return features.join(totals, "feature", "left").join(numeric.unionByName(categorical), "feature", "left").select(
        "feature", rows("known_rows"), rows("scored_rows"), rows("missing_rows"),
        F.when(F.col("listed"), F.coalesce("unseen_rows", F.lit(0))).cast("bigint").alias("unseen_rows"), "shift")


def explain_log_odds(model: PipelineModel, train: DataFrame, rows: DataFrame) -> DataFrame:
    """Splits the log-odds of a fitted logistic pipeline into those of an average train row and four contributions.

    Each encoded input counts with its coefficient; a group's contribution is that sum less its mean over `train`. A
    categorical input has one coefficient per known value, looked up by the value's index; unknown values have none.
    """
    indexer = next(s for s in model.stages if type(s).__name__ == "StringIndexerModel")
    logistic = model.stages[-1]
    weights = logistic.coefficients.toArray().tolist()
    effects: dict[str, Column] = {}
    for name, labels in zip(CATEGORICAL, indexer.labelsArray, strict=True):
        own, weights = weights[: len(labels)], weights[len(labels) :]
        effects[name] = F.coalesce(F.get(F.lit(own), F.col(f"_idx_{name}").cast("int")), F.lit(0.0)) if own else F.lit(0.0)
    for name, weight in zip(NUMERIC, weights, strict=True):
        effects[name] = F.col(f"_num_{name}") * F.lit(weight)
    sums = {driver: reduce(add, [effects[c] for c in inputs]) for driver, inputs in DRIVERS.items()}
    means = model.transform(train).agg(*[F.avg(s).alias(driver) for driver, s in sums.items()]).first()
    parts = [(s - F.lit(means[driver])).alias(f"{driver}_contribution") for driver, s in sums.items()]
    most = F.greatest(*[f"{driver}_contribution" for driver in DRIVERS])
    main = F.coalesce(*[F.when(F.col(f"{driver}_contribution") == most, F.lit(driver)) for driver in DRIVERS])
    return model.transform(rows).select(
        "shipment_id", vector_to_array("probability")[1].alias("probability"), F.lit(logistic.intercept + sum(means)).alias("base_log_odds"), *parts,
    ).withColumn("main_driver", F.when(most > 0, main))
