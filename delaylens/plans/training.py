"""Training and scoring jobs for the late-delivery classifier.

The labelled, split and rate-enriched training frame is materialized once
with a reliable checkpoint (in the cluster's checkpoint directory): both model
fits, the statistics and the evaluation read it many times, and a lost
executor then re-reads checkpoint files instead of recomputing the joins.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.functions.measures import rounded_ratio
from delaylens.operators import features as fx
from delaylens.operators import models as mx
from delaylens.operators.explain import explain_log_odds
from delaylens.plans.inputs import mart_rows
from delaylens.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


@dataclass
class TrainingData:
    frame: DataFrame  # modeling_frame rows
    split: DataFrame  # shipment_id, delayed_flag, split
    train: DataFrame  # modelling columns + rates
    test: DataFrame
    rates: DataFrame
    rows_used: int
    n_train: int
    n_test: int


def train_rows(mart: DataFrame, test_fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """The modelling rows that the split gives to training, without rates."""
    frame = fx.modeling_frame(mart).checkpoint()
    return fx.split_rows(frame, fx.stratified_split(frame, test_fraction, seed))[0]


def prepare_training(spark: SparkSession, mart: DataFrame, test_fraction: float = 0.25, seed: int = 42) -> TrainingData:
    frame = fx.modeling_frame(mart).checkpoint()
    split = fx.stratified_split(frame, test_fraction, seed).checkpoint()
    train, test = fx.split_rows(frame, split)
    rates = fx.historical_delay_rates(train).checkpoint()
    train_r = fx.apply_delay_rates(train, rates).checkpoint()
    test_r = fx.apply_delay_rates(test, rates).checkpoint()
    counts = {r["split"]: r["n"] for r in split.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    return TrainingData(
        frame=frame,
        split=split,
        train=train_r,
        test=test_r,
        rates=rates,
        rows_used=counts.get("train", 0) + counts.get("test", 0),
        n_train=counts.get("train", 0),
        n_test=counts.get("test", 0),
    )


def training_data(spark: SparkSession, source_dir: str) -> TrainingData:
    return prepare_training(spark, mart_rows(spark, source_dir))


def fit_logistic(data: TrainingData, stats: fx.FeatureStats | None = None):
    stats = stats or fx.fit_feature_statistics(data.train)
    return mx.fit_classifier(data.train, stats, mx.logistic_estimator(data.n_train))


def fit_forest(data: TrainingData, stats: fx.FeatureStats | None = None):
    stats = stats or fx.fit_feature_statistics(data.train)
    return mx.fit_classifier(data.train, stats, mx.delay_forest())


def _metrics_row(name: str, data: TrainingData, predictions: DataFrame, positive_rate: float) -> DataFrame:
    cm = mx.confusion_matrix(predictions)
    metrics = mx.classification_metrics(cm)
    auc = mx.roc_auc(predictions)
    row = {**cm.first().asDict(), **metrics.first().asDict(), **auc.first().asDict()}
    spark = predictions.sparkSession
    return spark.createDataFrame(
        [
            (
                name,
                data.rows_used,
                data.n_train,
                data.n_test,
                positive_rate,
                row["accuracy"],
                row["precision"],
                row["recall"],
                row["f1_score"],
                row["roc_auc"],
                row["true_negative"],
                row["false_positive"],
                row["false_negative"],
                row["true_positive"],
            )
        ],
        "model string, rows_used bigint, train_rows bigint, test_rows bigint, positive_delay_rate double, "
        "accuracy double, precision double, recall double, f1_score double, roc_auc double, true_negative bigint, "
        "false_positive bigint, false_negative bigint, true_positive bigint",
    )


def train_delay_model(spark: SparkSession, mart: DataFrame, output_dir: str, threshold: float = 0.5) -> DataFrame:
    """Fit both classifiers, evaluate them on the test split, save the forest bundle and reports."""
    data = prepare_training(spark, mart)
    stats = fx.fit_feature_statistics(data.train)
    positive = data.frame.agg(F.round(F.avg(F.col(fx.TARGET).cast("double")), 4).alias("r")).first()["r"]
    logistic = fit_logistic(data, stats)
    forest = fit_forest(data, stats)
    report = _metrics_row("logistic_regression", data, mx.predict(logistic, data.test).checkpoint(), positive).unionByName(
        _metrics_row("random_forest", data, mx.predict(forest, data.test).checkpoint(), positive)
    )
    mx.save_bundle(forest, data.rates, f"{output_dir}/bundle", threshold)
    mx.feature_importance(spark, forest).coalesce(1).write.mode("overwrite").option("header", True).csv(
        f"{output_dir}/feature_importance"
    )
    report.coalesce(1).write.mode("overwrite").json(f"{output_dir}/model_metrics")
    write_table(report, f"{output_dir}/model_metrics_table")
    return read_table(spark, f"{output_dir}/model_metrics_table")


def backtest_delay_model(mart: DataFrame, cutoff: dt.date = dt.date(2026, 10, 1)) -> DataFrame:
    """One row of metrics per order month from `cutoff` on, for a forest that knows only what was delivered before it.

    Train rows were ordered and delivered before the cutoff; rates and preprocessing come from them alone. Orders from
    before the cutoff that arrived later are used for neither side.
    """
    dates = mart.select("shipment_id", "order_date", "actual_delivery_date")
    frame = fx.modeling_frame(mart).join(dates, "shipment_id").checkpoint()
    known = frame.where((F.col("order_date") < F.lit(cutoff)) & (F.col("actual_delivery_date") < F.lit(cutoff)))
    later = frame.where(F.col("order_date") >= F.lit(cutoff))
    rates = fx.historical_delay_rates(known).checkpoint()
    train = fx.apply_delay_rates(known, rates).checkpoint()
    n_train = train.count()
    if not n_train:
        raise ValueError(f"no shipment was ordered and delivered before {cutoff}")
    forest = mx.fit_classifier(train, fx.fit_feature_statistics(train), mx.delay_forest())
    months = later.select("shipment_id", F.trunc("order_date", "month").alias("order_month"))
    judged = mx.predict(forest, fx.apply_delay_rates(later, rates)).join(months, "shipment_id").checkpoint()
    counts = judged.groupBy("order_month").agg(
        F.lit(n_train).cast("bigint").alias("train_rows"), F.count(F.lit(1)).alias("test_rows"),
        rounded_ratio(F.sum(fx.TARGET), F.count(F.lit(1)), 4).alias("positive_delay_rate"),
    )
    rows = []
    for month in counts.orderBy("order_month").collect():  # one row a month
        predictions = judged.where(F.col("order_month") == F.lit(month.order_month))
        confusion = mx.confusion_matrix(predictions).first()
        metrics = mx.classification_metrics(mart.sparkSession.createDataFrame([confusion])).first()
        rows.append((*month, *metrics, *mx.roc_auc(predictions).first(), *confusion))
    return mart.sparkSession.createDataFrame(
        rows,
        "order_month date, train_rows bigint, test_rows bigint, positive_delay_rate double, accuracy double, "
        "precision double, recall double, f1_score double, roc_auc double, true_negative bigint, false_positive bigint, "
        "false_negative bigint, true_positive bigint",
    )


def score_shipments(spark: SparkSession, mart: DataFrame, bundle_dir: str) -> DataFrame:
    """Score in-transit mart rows with a saved bundle (never refits)."""
    model, rates, meta = mx.load_bundle(spark, bundle_dir)
    threshold = float(meta.get("threshold", 0.5))
    enriched = fx.apply_delay_rates(fx.scoring_frame(mart), rates)
    scored = model.transform(enriched)
    p = mx.vector_to_array("probability")[1]
    return scored.select(
        "shipment_id",
        F.round(p, 4).alias("delay_risk_probability"),
        F.when(p >= F.lit(threshold), F.lit("likely_delayed")).otherwise(F.lit("likely_on_time")).alias("delay_risk_label"),
        F.lit(threshold).alias("threshold"),
        *[f for f, _ in fx.RATE_FEATURES],
    )


def explain_delay_risk(spark: SparkSession, mart: DataFrame) -> DataFrame:
    """Fits the logistic model and splits the delay risk of each shipment in transit by what raises or lowers it."""
    data = prepare_training(spark, mart)
    return explain_log_odds(fit_logistic(data), data.train, fx.apply_delay_rates(fx.scoring_frame(mart), data.rates))
