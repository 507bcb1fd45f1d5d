"""Feature engineering for the late-delivery classifier.

Everything here is distributed: the split ranks rows by a seeded hash inside
small hash-range buckets rather than in one global window, the delay-rate
tables and preprocessing statistics are grouped aggregates, and exact medians
are found from an approximate quantile window plus a bounded per-value count.
Only fitted scalars (class counts, medians, the global rate) reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylens.functions.parsing import WHITE_SPACE, truthy_flag

CATEGORICAL = (
    "customer_region",
    "supplier_id",
    "reliability_band",
    "warehouse_id",
    "overload_risk_band",
    "category",
    "priority",
)
BASE_NUMERIC = (
    "reliability_score",
    "order_quantity",
    "order_value_eur",
    "stockout_risk_flag",
    "warehouse_overload_flag",
    "order_month",
)
RATE_FEATURES = (
    ("supplier_historical_delay_rate", "supplier_id"),
    ("warehouse_historical_delay_rate", "warehouse_id"),
    ("category_historical_delay_rate", "category"),
)
NUMERIC = BASE_NUMERIC + tuple(f for f, _ in RATE_FEATURES)
TARGET = "delayed_flag"
DEFAULT_GLOBAL_RATE = 0.4
MOST_BROADCAST_RATES = 500_000


def modeling_frame(mart: DataFrame) -> DataFrame:
    """Delivered mart rows with 0/1 target and flags, order month and double numerics; rows with a NULL input dropped."""
    status = F.lower(F.btrim(F.col("shipment_status").cast("string"), F.lit(WHITE_SPACE)))
    order_date = F.col("order_date").cast("string").try_cast("date")
    rows = mart.where(status == F.lit("delivered")).select(
        "shipment_id",
        *CATEGORICAL,
        F.col("reliability_score").cast("string").try_cast("double").alias("reliability_score"),
        F.col("order_quantity").cast("string").try_cast("double").alias("order_quantity"),
        F.col("order_value_eur").cast("string").try_cast("double").alias("order_value_eur"),
        truthy_flag("stockout_risk_flag").alias("stockout_risk_flag"),
        truthy_flag("warehouse_overload_flag").alias("warehouse_overload_flag"),
        F.month(order_date).alias("order_month"),
        truthy_flag("late_delivery_flag").alias(TARGET),
    )
    return rows.dropna(subset=[*CATEGORICAL, *BASE_NUMERIC])


def scoring_frame(mart: DataFrame) -> DataFrame:
    """The mart rows in transit with the inputs of modeling_frame, made in the same way; NULL inputs stay, the target is NULL."""
    status = F.lower(F.btrim(F.col("shipment_status").cast("string"), F.lit(WHITE_SPACE)))
    return mart.where(status == F.lit("in_transit")).select(
        "shipment_id",
        *CATEGORICAL,
        F.col("reliability_score").cast("string").try_cast("double").alias("reliability_score"),
        F.col("order_quantity").cast("string").try_cast("double").alias("order_quantity"),
        F.col("order_value_eur").cast("string").try_cast("double").alias("order_value_eur"),
        truthy_flag("stockout_risk_flag").alias("stockout_risk_flag"),
        truthy_flag("warehouse_overload_flag").alias("warehouse_overload_flag"),
        F.month(F.col("order_date").cast("string").try_cast("date")).alias("order_month"),
        F.lit(None).cast("double").alias(TARGET),
    )


def _class_quotas(counts: dict[int, int], test_fraction: float) -> dict[int, int]:
    """Largest-remainder split of ceil(fraction * n) test rows across classes (ties to class 1)."""
    n = sum(counts.values())
    total = math.ceil(test_fraction * n - 1e-9)
    exact = {k: total * v / n for k, v in counts.items()} if n else {}
    quotas = {k: int(math.floor(x)) for k, x in exact.items()}
    left = total - sum(quotas.values())
    order = sorted(exact, key=lambda k: (-(exact[k] - quotas[k]), -k))
    for k in order[:left]:
        quotas[k] += 1
    return quotas


def stratified_split(frame: DataFrame, test_fraction: float = 0.25, seed: int = 42, bucket_bits: int = 16) -> DataFrame:
    """Exact-size stratified train/test split by seeded hash, independent of partitioning.

    Each class takes its quota of lowest hash(seed, shipment_id) rows. The hash's
    top `bucket_bits` bits form buckets; bucket counts (a small aggregate) locate
    the one boundary bucket per class, and only that bucket is ranked row by row.
    """
    h = F.xxhash64(F.lit(seed), F.col("shipment_id"))
    # Materialized once (reliable checkpoint): the class counts, bucket counts and the final join all read it.
    rows = frame.select("shipment_id", TARGET).withColumns({"_h": h, "_b": F.shiftright(h, 64 - bucket_bits)}).checkpoint()
    counts = {r[TARGET]: r["n"] for r in rows.groupBy(TARGET).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = _class_quotas(counts, test_fraction)
    quota_col = reduce(
        lambda acc, kv: F.when(F.col(TARGET) == kv[0], F.lit(kv[1])).otherwise(acc),
        quotas.items(),
        F.lit(0),
    )
    per_bucket = rows.groupBy(TARGET, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(TARGET).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per (class, bucket): rows in lower buckets, and how many of this bucket go to test.
    bounds = (
        per_bucket.withColumn("_through", F.sum("_n").over(w))
        .withColumn("_before", F.col("_through") - F.col("_n"))
        .withColumn("_take", F.greatest(F.lit(0), F.least(F.col("_n"), quota_col - F.col("_before"))))
        .select(TARGET, "_b", "_n", "_take")
    )
    tagged = rows.join(bounds, [TARGET, "_b"], "inner")
    rank_in_bucket = F.row_number().over(Window.partitionBy(TARGET, "_b").orderBy("_h", "shipment_id"))
    whole = F.col("_take") == F.col("_n")
    none = F.col("_take") == 0
    partial = tagged.where(~whole & ~none).withColumn(
        "split", F.when(rank_in_bucket <= F.col("_take"), F.lit("test")).otherwise(F.lit("train"))
    )
    settled = tagged.where(whole | none).withColumn("split", F.when(whole, F.lit("test")).otherwise(F.lit("train")))
    return settled.unionByName(partial).select("shipment_id", TARGET, "split")


def split_rows(frame: DataFrame, split: DataFrame) -> tuple[DataFrame, DataFrame]:
    tagged = frame.join(split.select("shipment_id", "split"), "shipment_id", "inner")
    return tagged.where(F.col("split") == "train").drop("split"), tagged.where(F.col("split") == "test").drop("split")


def historical_delay_rates(train: DataFrame) -> DataFrame:
    """Unsmoothed train delay rate per supplier, warehouse and category, plus the global rate, in one pass."""
    keyed = train.select(
        F.col(TARGET),
        F.explode(
            F.array(
                *[F.struct(F.lit(f).alias("feature"), F.col(k).cast("string").alias("key_value")) for f, k in RATE_FEATURES],
                F.struct(F.lit("global_delay_rate").alias("feature"), F.lit(None).cast("string").alias("key_value")),
            )
        ).alias("k"),
    )
    return keyed.groupBy("k.feature", "k.key_value").agg(
        F.avg(F.col(TARGET).cast("double")).alias("delay_rate"),
        F.count(F.lit(1)).cast("bigint").alias("train_rows"),
    )


def apply_delay_rates(rows: DataFrame, rates: DataFrame, default_global: float = DEFAULT_GLOBAL_RATE) -> DataFrame:
    """Adds the three rate columns; unseen or NULL keys get the global rate (or `default_global`)."""
    known = rates.agg(
        F.count(F.lit(1)).alias("n"), F.max(F.when(F.col("feature") == "global_delay_rate", F.col("delay_rate"))).alias("overall")
    ).first()
    overall = F.lit(float(default_global if known["overall"] is None else known["overall"]))
    out = rows
    for feature, key in RATE_FEATURES:
        table = rates.where(F.col("feature") == feature).select(
            F.col("key_value").alias("_key"), F.col("delay_rate").alias("_rate")
        )
        table = F.broadcast(table) if known["n"] <= MOST_BROADCAST_RATES else table
        out = out.join(table, F.col(key).cast("string") == F.col("_key"), "left")
        out = out.withColumn(feature, F.coalesce("_rate", overall)).drop("_key", "_rate")
    return out


def as_of_delay_rates(mart: DataFrame, default_global: float = DEFAULT_GLOBAL_RATE) -> DataFrame:
    """The delay rates of each shipment's supplier, warehouse and category as they stood on the day it was ordered.

    Only deliveries that arrived before the order date count. Keys without any get the rate of all deliveries known
    that day, or `default_global` on days before the first one; a NULL order date gives NULL rates. Deliveries are
    summed per key and day first, so running totals cover days, not shipments.
    """
    keys = F.explode(F.array(
        *[F.struct(F.lit(f).alias("feature"), F.col(k).cast("string").alias("key_value")) for f, k in RATE_FEATURES],
        F.struct(F.lit("global_delay_rate").alias("feature"), F.lit("").alias("key_value")),
    )).alias("k")
    arrived = (F.col("shipment_status") == "delivered") & F.col("actual_delivery_date").isNotNull()
    late = F.coalesce(F.col("late_delivery_flag"), F.lit(False)).cast("bigint")
    deliveries = mart.where(arrived).select(keys, F.col("actual_delivery_date").alias("day"), F.lit(1).alias("n"), late.alias("late"))
    asked = mart.where("order_date is not null").select(keys, F.col("order_date").alias("day"), F.lit(0).alias("n"), F.lit(0).alias("late"))
    daily = (deliveries.unionByName(asked).where("k.key_value is not null")
             .groupBy("k.feature", "k.key_value", "day").agg(F.sum("n").alias("n"), F.sum("late").alias("late")))
    earlier = Window.partitionBy("feature", "key_value").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    rates = (daily.withColumn("_n", F.sum("n").over(earlier)).withColumn("_late", F.sum("late").over(earlier))
             .where("_n > 0").select("feature", "key_value", "day", (F.col("_late") / F.col("_n")).alias("rate"))).checkpoint()
    small = rates.count() <= MOST_BROADCAST_RATES

    def known(feature: str) -> DataFrame:
        table = rates.where(F.col("feature") == feature).select(F.col("key_value").alias("_key"), F.col("day").alias("_day"), F.col("rate").alias("_rate"))
        return F.broadcast(table) if small else table

    out = mart.join(known("global_delay_rate"), F.col("order_date") == F.col("_day"), "left")
    out = out.withColumn("_overall", F.when(F.col("order_date").isNotNull(), F.coalesce("_rate", F.lit(default_global)))).drop("_key", "_day", "_rate")
    for feature, key in RATE_FEATURES:
        out = out.join(known(feature), (F.col(key).cast("string") == F.col("_key")) & (F.col("order_date") == F.col("_day")), "left")
        out = out.withColumn(feature, F.coalesce("_rate", "_overall")).drop("_key", "_day", "_rate")
    return out.select("shipment_id", "order_date", *[f for f, _ in RATE_FEATURES])


def apply_delay_rates_report(rows: DataFrame, rates: DataFrame) -> DataFrame:
    return apply_delay_rates(rows, rates).select("shipment_id", *[f for f, _ in RATE_FEATURES])


def exact_medians(
    df: DataFrame, columns: list[str], accuracy: int = 10_000, most_values: int = 10_000
) -> dict[str, float | None]:
    """Exact medians (mean of the two middle values for even counts) of several columns.

    Approximate quantiles (rank error n/accuracy) bracket each column's middle ranks. While a bracket holds more than
    about `most_values` distinct values, the quantiles of the values inside it narrow it again; then those few are
    counted and brought to the driver, however many rows there are. One task merges the quantile summaries of all
    others, so `accuracy`, their size, stays small; it decides how often brackets narrow, not the result.
    """
    eps = 3.0 / accuracy
    vals = {c: F.col(c).cast("double") for c in columns}
    brackets: dict[str, list[float]] = {}
    counts, below = {}, {}
    wide = {c: (0.5 - eps, 0.5 + eps) for c in columns}  # column -> shares of its bracket between which the middle lies
    while wide:
        names = list(wide)
        inside = [F.when(vals[c].between(*brackets[c]), vals[c]) if c in brackets else vals[c] for c in names]
        cut = df.agg(
            *[F.count(v).alias(f"n_{i}") for i, v in enumerate(inside)],
            *[F.percentile_approx(v, [max(0.0, wide[c][0]), min(1.0, wide[c][1])], accuracy).alias(f"q_{i}")
              for i, (c, v) in enumerate(zip(names, inside, strict=True))],
        ).first()
        for i, c in enumerate(names):
            counts.setdefault(c, cut[f"n_{i}"])
            if cut[f"n_{i}"]:
                brackets[c] = cut[f"q_{i}"]
        names = [c for c in names if counts[c]]
        if not names:
            break
        found = df.agg(*[x for i, c in enumerate(names) for x in (
            F.count_if(vals[c] < F.lit(brackets[c][0])).alias(f"b_{i}"),
            F.count_if(vals[c].between(*brackets[c])).alias(f"n_{i}"),
            F.approx_count_distinct(F.when(vals[c].between(*brackets[c]), vals[c])).alias(f"d_{i}"),
        )]).first()
        wide = {}
        for i, c in enumerate(names):
            below[c] = found[f"b_{i}"]
            if found[f"d_{i}"] > most_values:
                first, last = (counts[c] - 1) // 2 - below[c], counts[c] // 2 - below[c]
                wide[c] = (first / found[f"n_{i}"] - eps, (last + 1) / found[f"n_{i}"] + eps)
    medians: dict[str, float | None] = {c: None for c in columns}
    if not brackets:
        return medians
    middle = df.select(F.explode(F.array(*[
        F.when(vals[c].between(lo, hi), F.struct(F.lit(c).alias("c"), vals[c].alias("v"))) for c, (lo, hi) in brackets.items()
    ])).alias("x")).where(F.col("x").isNotNull())
    values: dict[str, list[tuple[float, int]]] = {c: [] for c in brackets}
    for row in middle.groupBy("x.c", "x.v").count().collect():
        values[row["c"]].append((row["v"], row["count"]))
    for c in brackets:
        picked = []
        for target in ((counts[c] - 1) // 2, counts[c] // 2):  # zero-based ranks of the middle value(s)
            pos = below[c]
            for value, k in sorted(values[c]):
                if pos + k > target:
                    picked.append(value)
                    break
                pos += k
        if len(picked) != 2:
            raise RuntimeError(f"median bracket missed for {c}")
        medians[c] = (picked[0] + picked[1]) / 2.0
    return medians


def exact_median(df: DataFrame, column: str, accuracy: int = 10_000) -> float | None:
    """Exact median of one column (see exact_medians)."""
    return exact_medians(df, [column], accuracy)[column]


@dataclass
class FeatureStats:
    modes: dict[str, str | None]
    categories: dict[str, int]
    medians: dict[str, float | None]
    means: dict[str, float | None]
    scales: dict[str, float]


def fit_feature_statistics(train: DataFrame) -> FeatureStats:
    """Train-only imputation values, one-hot widths and scaling constants."""
    cat_counts = (
        train.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("f"), F.col(c).cast("string").alias("v")) for c in CATEGORICAL])).alias(
                "x"
            )
        )
        .where(F.col("x.v").isNotNull())
        .groupBy("x.f", "x.v")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_feature = cat_counts.groupBy("f").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("v").alias("v"))).alias("best"),
        F.count(F.lit(1)).alias("categories"),
    )
    modes, widths = {}, {}
    for row in per_feature.collect():
        modes[row["f"]] = row["best"]["v"]
        widths[row["f"]] = row["categories"]
    moments = train.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in NUMERIC],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in NUMERIC],
    ).first()
    means = {c: moments[f"m_{c}"] for c in NUMERIC}
    scales = {c: (moments[f"s_{c}"] if moments[f"s_{c}"] else 1.0) for c in NUMERIC}
    medians = exact_medians(train, list(NUMERIC))
    return FeatureStats(
        modes={c: modes.get(c) for c in CATEGORICAL},
        categories={c: widths.get(c, 0) for c in CATEGORICAL},
        medians=medians,
        means=means,
        scales=scales,
    )


def feature_statistics_frame(spark, stats: FeatureStats) -> DataFrame:
    rows = [(c, "categorical", stats.modes[c], int(stats.categories[c]), None, None, None) for c in CATEGORICAL] + [
        (c, "numeric", None, None, stats.medians[c], stats.means[c], stats.scales[c]) for c in NUMERIC
    ]
    return spark.createDataFrame(
        rows, "feature string, kind string, mode string, categories bigint, median double, mean double, scale double"
    )


def class_weights(train: DataFrame) -> DataFrame:
    """Balanced weights: all train rows / (2 x rows in the class)."""
    per_class = train.groupBy(TARGET).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return per_class.select(TARGET, "rows", (total.cast("double") / (F.lit(2.0) * F.col("rows"))).alias("weight"))
