"""Datasets behind the delivery dashboard: segments, contributions, slicers and cards.

All inputs are already aggregated KPI rows (one per supplier, warehouse,
month...), so windows without a partition only ever see those small rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylens.functions.measures import count_where, is_late, mean_rounded, pct, rounded_ratio, sum_where
from delaylens.operators.kpis import delivery_overview


def supplier_risk_segments(
    reliability: DataFrame, min_delivered: int = 30, high_risk_below: float = 55, watchlist_below: float = 70
) -> DataFrame:
    """High Risk (< 55), Watchlist (< 70) or Stable, on the rounded blended score."""
    score = F.col("supplier_reliability_score_pct")
    segment = (
        F.when(score < high_risk_below, F.lit("High Risk"))
        .when(score < watchlist_below, F.lit("Watchlist"))
        .otherwise(F.lit("Stable"))
    )
    return (
        reliability.where(F.col("delivered_shipments") >= min_delivered)
        .drop("total_shipments")
        .withColumn("supplier_risk_segment", segment)
        .orderBy(score.asc_nulls_last(), F.col("supplier_id").asc_nulls_last())
    )


def supplier_delay_contribution(reliability: DataFrame) -> DataFrame:
    """Each supplier's share of all late deliveries (one row per supplier id)."""
    rows = reliability.where(F.col("delayed_shipments") > 0)
    total = F.sum("delayed_shipments").over(Window.partitionBy())
    return rows.select(
        "supplier_id",
        "supplier_name",
        "delayed_shipments",
        pct(F.col("delayed_shipments"), total).alias("delay_contribution_pct"),
    ).orderBy(F.col("delayed_shipments").desc(), F.col("supplier_id").asc_nulls_last())


def inventory_risk_summary(stock_risk: DataFrame) -> DataFrame:
    """Stock positions by warehouse, category and risk level; the coverage mean is of rounded ratios."""
    hundredths = F.round(F.col("stock_coverage_ratio") * F.lit(100)).cast("bigint")
    agg = stock_risk.groupBy(
        "warehouse_id", "warehouse_name", "warehouse_city", "category", "stockout_risk_level"
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("sku_count"),
        F.sum(F.col("on_hand_units").cast("bigint")).alias("total_on_hand_units"),
        F.sum(F.col("reserved_units").cast("bigint")).alias("total_reserved_units"),
        F.sum(F.col("available_units").cast("bigint")).alias("total_available_units"),
        F.sum(hundredths).alias("_ratio_sum"),
        F.count(hundredths).alias("_ratio_n"),
    )
    severity = (
        F.when(F.col("stockout_risk_level") == "high", 0).when(F.col("stockout_risk_level") == "medium", 1).otherwise(2)
    )
    return agg.select(
        "warehouse_id",
        "warehouse_name",
        "warehouse_city",
        "category",
        "stockout_risk_level",
        "sku_count",
        "total_on_hand_units",
        "total_reserved_units",
        "total_available_units",
        rounded_ratio(F.col("_ratio_sum"), F.lit(100) * F.col("_ratio_n"), 2).alias("avg_stock_coverage_ratio"),
    ).orderBy(
        F.col("warehouse_name").asc_nulls_last(),
        severity,
        F.col("category").asc_nulls_last(),
        F.col("warehouse_id").asc_nulls_last(),
    )


def slicer_months(trends: DataFrame) -> DataFrame:
    return trends.select("delivery_month").distinct().orderBy(F.col("delivery_month").asc_nulls_last())


def slicer_suppliers(reliability: DataFrame) -> DataFrame:
    return (
        reliability.select("supplier_country", "reliability_band")
        .distinct()
        .orderBy(F.col("supplier_country").asc_nulls_last(), F.col("reliability_band").asc_nulls_last())
    )


def slicer_warehouses(bottlenecks: DataFrame) -> DataFrame:
    return (
        bottlenecks.select("warehouse_city", "overload_risk_band")
        .distinct()
        .orderBy(F.col("warehouse_city").asc_nulls_last(), F.col("overload_risk_band").asc_nulls_last())
    )


def slicer_categories(categories: DataFrame) -> DataFrame:
    return categories.select("category").distinct().orderBy(F.col("category").asc_nulls_last())


SLICE_COLUMNS = (
    "delivery_month",
    "reliability_band",
    "warehouse_city",
    "category",
    "priority",
    "delay_reason",
    "supplier_id",
    "warehouse_id",
)


def sliced_kpis(base: DataFrame, **selection: list | None) -> DataFrame:
    """Headline KPIs over the rows matching every given value list (NULL never matches)."""
    unknown = set(selection) - set(SLICE_COLUMNS)
    if unknown:
        raise ValueError(f"cannot slice by {sorted(unknown)}")
    rows = base
    for column, values in selection.items():
        if values is not None:
            rows = rows.where(F.col(column).isin(list(values)))
    return delivery_overview(rows).drop("in_transit_shipments", "avg_delivery_variance_days")


def supplier_segment_counts(segments: DataFrame) -> DataFrame:
    return segments.groupBy("supplier_risk_segment").agg(F.count(F.lit(1)).cast("bigint").alias("suppliers"))


def stockout_matrix(stock_risk: DataFrame) -> DataFrame:
    """High-risk positions per (warehouse, category), long form; empty cells are absent."""
    return (
        stock_risk.where(F.col("stockout_risk_level") == "high")
        .groupBy("warehouse_id", "warehouse_name", "category")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("high_risk_positions"),
        )
        .select("warehouse_id", "warehouse_name", "category", "high_risk_positions")
    )


def risk_cards(base: DataFrame, critical_days: int = 7) -> DataFrame:
    """Critical and high review-queue counts, mean lateness and value of late deliveries, in one pass.

    The counts use high_risk_shipments' levels: late deliveries at least
    `critical_days` late are critical, other late deliveries high.
    """
    late = is_late()
    late_delay = late & F.col("delay_days").isNotNull()
    critical = late & (F.col("delay_days") >= critical_days)
    stats = base.agg(
        count_where(critical).alias("critical_shipments"),
        count_where(late & ~F.coalesce(critical, F.lit(False))).alias("high_shipments"),
        sum_where(late_delay, F.col("delay_days")).alias("_sum"),
        count_where(late_delay).alias("_n"),
        sum_where(late, F.col("order_value_eur")).cast("decimal(24,2)").alias("late_order_value_eur"),
    )
    return stats.select(
        "critical_shipments",
        "high_shipments",
        mean_rounded(F.col("_sum"), F.col("_n")).alias("avg_delay_days"),
        "late_order_value_eur",
    )


def risk_by_priority(high_risk: DataFrame) -> DataFrame:
    return high_risk.groupBy("priority", "risk_level").agg(F.count(F.lit(1)).cast("bigint").alias("shipments"))


def dashboard_warehouse_ranking(bottlenecks: DataFrame) -> DataFrame:
    """The warehouse page's table: worst delay rate first (NULL rates on top), with state and capacity."""
    return bottlenecks.drop("overload_flagged_shipments").orderBy(
        F.col("delay_rate_pct").desc_nulls_first(), F.col("warehouse_id").asc_nulls_last()
    )


def dashboard_review_queue(high_risk: DataFrame) -> DataFrame:
    """Every high-risk shipment, most urgent first, with the order date and category that the slicers filter on."""
    rank = F.when(F.col("risk_level") == "critical", 0).when(F.col("risk_level") == "high", 1).otherwise(2)
    return high_risk.orderBy(
        rank,
        F.col("delay_days").desc_nulls_last(),
        F.col("order_value_eur").desc_nulls_first(),
        F.col("shipment_id").asc_nulls_last(),
    ).drop("order_quantity", "reliability_band", "overload_risk_band")
