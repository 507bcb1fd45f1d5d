"""Analyst reports: ordered and top-k views of the KPI datasets.

Sorts spell out NULL placement and end with the row's key, so ties never
depend on partitioning. A limited report plans as TakeOrderedAndProject (a
per-task top-k, then one small merge) rather than a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.functions.measures import count_where, is_delivered, is_late, is_on_time, late_delay_mean, mean_rounded, pct, sum_where


def _limit(df: DataFrame, limit: int | None) -> DataFrame:
    if limit is None:
        return df
    if limit < 1:
        raise ValueError("limit must be at least 1")
    return df.limit(limit)


def executive_kpis(overview: DataFrame) -> DataFrame:
    """The dashboard's headline card row: delivery_overview without the variance column."""
    return overview.drop("avg_delivery_variance_days")


def region_on_time(base: DataFrame) -> DataFrame:
    agg = base.groupBy("customer_region").agg(
        count_where(is_delivered()).alias("delivered_shipments"),
        count_where(is_on_time()).alias("_on_time"),
        late_delay_mean().alias("avg_delay_days"),
    )
    out = agg.select(
        "customer_region",
        "delivered_shipments",
        pct(F.col("_on_time"), F.col("delivered_shipments")).alias("on_time_delivery_rate_pct"),
        "avg_delay_days",
    )
    return out.orderBy(F.col("on_time_delivery_rate_pct").asc_nulls_last(), F.col("customer_region").asc_nulls_last())


def priority_delays(base: DataFrame) -> DataFrame:
    agg = base.groupBy("priority").agg(
        count_where(is_delivered()).alias("delivered_shipments"),
        count_where(is_late()).alias("delayed_shipments"),
        late_delay_mean().alias("avg_delay_days"),
        F.max(F.when(is_delivered(), F.col("delay_days"))).alias("max_delay_days"),
    )
    return agg.orderBy(F.col("avg_delay_days").desc_nulls_last(), F.col("priority").asc_nulls_last())


def worst_suppliers(reliability: DataFrame, min_delivered: int = 0, limit: int | None = 25) -> DataFrame:
    """Lowest blended score first (NULL scores last), then most delayed, then id."""
    ordered = (
        reliability.where(F.col("delivered_shipments") >= min_delivered)
        .drop("total_shipments")
        .orderBy(
            F.col("supplier_reliability_score_pct").asc_nulls_last(),
            F.col("delayed_shipments").desc_nulls_last(),
            F.col("supplier_id").asc_nulls_last(),
        )
    )
    return _limit(ordered, limit)


def warehouse_ranking(bottlenecks: DataFrame, limit: int | None = None) -> DataFrame:
    """Worst delay rate first (NULL rates first, as in a descending SQL sort), then overload rate."""
    ordered = bottlenecks.drop("warehouse_state", "daily_capacity_units", "overload_flagged_shipments").orderBy(
        F.col("delay_rate_pct").desc_nulls_first(),
        F.col("overload_flag_rate_pct").desc_nulls_first(),
        F.col("warehouse_id").asc_nulls_last(),
    )
    return _limit(ordered, limit)


def replenishment_queue(stock_risk: DataFrame, limit: int | None = 50) -> DataFrame:
    """High then medium risk positions, lowest coverage and availability first."""
    ordered = (
        stock_risk.where(F.col("stockout_risk_level").isin("high", "medium"))
        .orderBy(
            F.when(F.col("stockout_risk_level") == "high", 0).otherwise(1),
            F.col("stock_coverage_ratio").asc_nulls_last(),
            F.col("available_units").asc_nulls_last(),
            F.col("inventory_id").asc_nulls_last(),
        )
        .drop("inventory_id", "warehouse_city", "last_stock_count_date")
    )
    return _limit(ordered, limit)


def delay_trend_series(trends: DataFrame) -> DataFrame:
    return trends.orderBy(F.col("delivery_month").asc_nulls_last())


def category_ranking(categories: DataFrame) -> DataFrame:
    return categories.orderBy(
        F.col("delay_rate_pct").desc_nulls_first(),
        F.col("stockout_flagged_shipments").desc_nulls_first(),
        F.col("category").asc_nulls_last(),
    )


def top_delay_reasons(shares: DataFrame, limit: int | None = 10) -> DataFrame:
    """Most frequent reasons first; shares were computed over all late deliveries before the limit."""
    ordered = shares.orderBy(F.col("delayed_shipments").desc_nulls_last(), F.col("delay_reason").asc_nulls_last())
    return _limit(ordered, limit)


REVIEW_QUEUE_DROPPED = ["order_date", "category", "order_quantity", "reliability_band", "overload_risk_band"]


def shipment_review_queue(high_risk: DataFrame, limit: int | None = 50) -> DataFrame:
    """critical, high, medium; then longest delay (NULLs last), highest value, id."""
    rank = F.when(F.col("risk_level") == "critical", 0).when(F.col("risk_level") == "high", 1).otherwise(2)
    ordered = high_risk.orderBy(
        rank,
        F.col("delay_days").desc_nulls_last(),
        F.col("order_value_eur").desc_nulls_last(),
        F.col("shipment_id").asc_nulls_last(),
    ).drop(*REVIEW_QUEUE_DROPPED)
    return _limit(ordered, limit)


def raw_delay_profile(shipments: DataFrame) -> DataFrame:
    """Delivered volume, share labelled late and mean lateness, on labels as loaded."""
    late = F.col("is_delayed") == F.lit(True)
    late_delay = late & F.col("delay_days").isNotNull()
    delivered = shipments.where(is_delivered())
    agg = delivered.agg(
        F.count(F.lit(1)).cast("bigint").alias("delivered_shipments"),
        count_where(late).alias("_late"),
        sum_where(late_delay, F.col("delay_days")).alias("_sum"),
        count_where(late_delay).alias("_n"),
    )
    return agg.select(
        "delivered_shipments",
        pct(F.col("_late"), F.col("delivered_shipments")).alias("delayed_percentage"),
        mean_rounded(F.col("_sum"), F.col("_n")).alias("average_delay_days_for_late_shipments"),
    )


def raw_top_reasons(shipments: DataFrame, limit: int = 5) -> DataFrame:
    """The most common reasons among rows labelled late (any status), NULL its own group."""
    counts = (
        shipments.where(F.col("is_delayed") == F.lit(True))
        .groupBy("delay_reason")
        .agg(F.count(F.lit(1)).cast("bigint").alias("delayed_shipments"))
    )
    return counts.orderBy(F.col("delayed_shipments").desc(), F.col("delay_reason").asc_nulls_last()).limit(limit)
