"""Delivery KPI datasets over the shipment base.

Every KPI is one hash aggregate with conditional counts, so Spark computes a
partial aggregate before the shuffle and only one row per group and task
crosses the network. Names and other attributes of a supplier or warehouse are
grouped on together with its unique id, because taking the first text value of
a group would sort the rows. Rates and means are exact (see functions.measures).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylens.functions.measures import (
    count_where,
    is_delivered,
    is_in_transit,
    is_late,
    is_on_time,
    late_delay_mean,
    mean_rounded,
    pct,
    rounded_ratio,
    sum_where,
)
from delaylens.operators.enrich import rule_risk_decimal


def delivery_overview(base: DataFrame) -> DataFrame:
    """One row of headline KPIs, even on empty input."""
    delivered_delay = is_delivered() & F.col("delay_days").isNotNull()
    agg = base.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_shipments"),
        count_where(is_delivered()).alias("delivered_shipments"),
        count_where(is_in_transit()).alias("in_transit_shipments"),
        count_where(is_late()).alias("delayed_shipments"),
        count_where(is_on_time()).alias("_on_time"),
        sum_where(delivered_delay, F.col("delay_days")).alias("_variance_sum"),
        count_where(delivered_delay).alias("_variance_n"),
        late_delay_mean().alias("avg_delay_days"),
        F.sum("order_value_eur").cast("decimal(24,2)").alias("total_order_value_eur"),
    )
    return agg.select(
        "total_shipments",
        "delivered_shipments",
        "in_transit_shipments",
        "delayed_shipments",
        pct(F.col("_on_time"), F.col("delivered_shipments")).alias("on_time_delivery_rate_pct"),
        pct(F.col("delayed_shipments"), F.col("delivered_shipments")).alias("delayed_delivery_rate_pct"),
        mean_rounded(F.col("_variance_sum"), F.col("_variance_n")).alias("avg_delivery_variance_days"),
        "avg_delay_days",
        "total_order_value_eur",
    )


def supplier_reliability(base: DataFrame, on_time_weight: int = 70, score_weight: int = 30) -> DataFrame:
    """Per-supplier performance with the blended score (0.7 on-time rate + 0.3 rated score) x 100."""
    agg = base.groupBy("supplier_id", "supplier_name", "supplier_country", "reliability_band", "reliability_score").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_shipments"),
        count_where(is_delivered()).alias("delivered_shipments"),
        count_where(is_late()).alias("delayed_shipments"),
        count_where(is_on_time()).alias("_on_time"),
        late_delay_mean().alias("avg_delay_days"),
    )
    # Exact blend in thousandths of a percent: (w1*1000*OT + w2*score_thousandths*D) / (1000*D).
    score_units = (F.col("reliability_score") * F.lit(1000)).cast("decimal(38,0)")
    d = F.col("delivered_shipments").cast("decimal(38,0)")
    blend_num = F.lit(on_time_weight * 1000) * F.col("_on_time").cast("decimal(38,0)") + F.lit(score_weight) * score_units * d
    return agg.select(
        "supplier_id",
        "supplier_name",
        "supplier_country",
        "reliability_band",
        "reliability_score",
        "total_shipments",
        "delivered_shipments",
        "delayed_shipments",
        pct(F.col("_on_time"), F.col("delivered_shipments")).alias("on_time_delivery_rate_pct"),
        "avg_delay_days",
        rounded_ratio(blend_num, F.lit(1000) * d, 2).alias("supplier_reliability_score_pct"),
    )


def warehouse_bottlenecks(base: DataFrame) -> DataFrame:
    """Per-warehouse delay and overload rates."""
    agg = base.groupBy(
        "warehouse_id", "warehouse_name", "warehouse_city", "warehouse_state", "overload_risk_band", "daily_capacity_units"
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_shipments"),
        count_where(is_delivered()).alias("_delivered"),
        count_where(is_late()).alias("delayed_shipments"),
        count_where(F.col("warehouse_overload_flag")).alias("overload_flagged_shipments"),
        late_delay_mean().alias("avg_delay_days"),
    )
    return agg.select(
        "warehouse_id",
        "warehouse_name",
        "warehouse_city",
        "warehouse_state",
        "overload_risk_band",
        "daily_capacity_units",
        "total_shipments",
        "delayed_shipments",
        "overload_flagged_shipments",
        pct(F.col("delayed_shipments"), F.col("_delivered")).alias("delay_rate_pct"),
        pct(F.col("overload_flagged_shipments"), F.col("total_shipments")).alias("overload_flag_rate_pct"),
        "avg_delay_days",
    )


def inventory_stockout_risk(
    inventory: DataFrame, products: DataFrame, warehouses: DataFrame, medium_factor: tuple[int, int] = (3, 2)
) -> DataFrame:
    """Stock positions classified high / medium / low by on-hand units against the reorder point.

    medium_factor (3, 2) means "on hand <= 1.5 x reorder point", compared exactly
    as 2 * on_hand <= 3 * reorder_point.
    """
    num, den = medium_factor
    prod = products.select("product_id", "product_name", "category")
    wh = warehouses.select("warehouse_id", "warehouse_name", F.col("city").alias("warehouse_city"))
    on_hand = F.col("on_hand_units")
    rp = F.col("reorder_point")
    level = (
        F.when(on_hand <= rp, F.lit("high"))
        .when(F.lit(den) * on_hand.cast("bigint") <= F.lit(num) * rp.cast("bigint"), F.lit("medium"))
        .otherwise(F.lit("low"))
    )
    return (
        inventory.join(prod, "product_id", "inner")
        .join(wh, "warehouse_id", "inner")
        .select(
            "inventory_id",
            "product_id",
            "product_name",
            "category",
            "warehouse_id",
            "warehouse_name",
            "warehouse_city",
            "on_hand_units",
            "reserved_units",
            (on_hand - F.col("reserved_units")).alias("available_units"),
            "reorder_point",
            level.alias("stockout_risk_level"),
            F.when(rp != 0, rounded_ratio(on_hand, rp, 2)).alias("stock_coverage_ratio"),
            "last_stock_count_date",
        )
    )


def monthly_delay_trends(base: DataFrame) -> DataFrame:
    agg = base.groupBy("delivery_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_shipments"),
        count_where(is_delivered()).alias("delivered_shipments"),
        count_where(is_late()).alias("delayed_shipments"),
        late_delay_mean().alias("avg_delay_days"),
        F.sum("order_value_eur").cast("decimal(24,2)").alias("total_order_value_eur"),
    )
    return agg.select(
        "delivery_month",
        "total_shipments",
        "delivered_shipments",
        "delayed_shipments",
        pct(F.col("delayed_shipments"), F.col("delivered_shipments")).alias("delay_rate_pct"),
        "avg_delay_days",
        "total_order_value_eur",
    )


def category_delays(base: DataFrame) -> DataFrame:
    agg = base.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_shipments"),
        count_where(is_delivered()).alias("delivered_shipments"),
        count_where(is_late()).alias("delayed_shipments"),
        late_delay_mean().alias("avg_delay_days"),
        count_where(F.col("stockout_flag")).alias("stockout_flagged_shipments"),
        F.sum("order_value_eur").cast("decimal(24,2)").alias("total_order_value_eur"),
    )
    return agg.select(
        "category",
        "total_shipments",
        "delivered_shipments",
        "delayed_shipments",
        pct(F.col("delayed_shipments"), F.col("delivered_shipments")).alias("delay_rate_pct"),
        "avg_delay_days",
        "stockout_flagged_shipments",
        "total_order_value_eur",
    )


def delay_reason_shares(base: DataFrame) -> DataFrame:
    """Late deliveries by reason (NULL is its own reason) with their share of all late deliveries.

    The share's denominator is a window over the already aggregated rows (one
    per reason), never over shipments.
    """
    late_delay = F.col("delay_days").isNotNull()
    agg = base.where(is_late()).groupBy("delay_reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("delayed_shipments"),
        sum_where(late_delay, F.col("delay_days")).alias("_delay_sum"),
        count_where(late_delay).alias("_delay_n"),
    )
    total = F.sum("delayed_shipments").over(Window.partitionBy())
    return agg.select(
        "delay_reason",
        "delayed_shipments",
        pct(F.col("delayed_shipments"), total).alias("share_of_delays_pct"),
        mean_rounded(F.col("_delay_sum"), F.col("_delay_n")).alias("avg_delay_days"),
    )


HIGH_RISK_COLUMNS = [
    "shipment_id",
    "order_id",
    "order_date",
    "promised_delivery_date",
    "actual_delivery_date",
    "shipment_status",
    "supplier_name",
    "reliability_band",
    "warehouse_name",
    "overload_risk_band",
    "product_name",
    "category",
    "priority",
    "order_quantity",
    "order_value_eur",
    "delay_days",
    "delay_reason",
    "stockout_flag",
    "warehouse_overload_flag",
]


def high_risk_shipments(base: DataFrame, critical_days: int = 7) -> DataFrame:
    """Late deliveries (critical at >= 7 days late, else high) and exposed in-transit shipments (medium)."""
    late = is_late()
    exposed = is_in_transit() & (
        F.coalesce(F.col("stockout_flag"), F.lit(False)) | F.coalesce(F.col("warehouse_overload_flag"), F.lit(False))
    )
    level = (
        F.when(late & (F.col("delay_days") >= critical_days), F.lit("critical"))
        .when(late, F.lit("high"))
        .otherwise(F.lit("medium"))
    )
    return base.where(late | exposed).select(*HIGH_RISK_COLUMNS, level.alias("risk_level"))


def carrier_delay_performance(base: DataFrame) -> DataFrame:
    agg = base.groupBy("carrier").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_shipments"),
        count_where(is_delivered()).alias("delivered_shipments"),
        count_where(is_late()).alias("delayed_shipments"),
        late_delay_mean().alias("avg_delay_days"),
    )
    return agg.select(
        "carrier",
        "total_shipments",
        "delivered_shipments",
        "delayed_shipments",
        pct(F.col("delayed_shipments"), F.col("delivered_shipments")).alias("delay_rate_pct"),
        "avg_delay_days",
    )


def supplier_monthly_trends(base: DataFrame) -> DataFrame:
    agg = base.groupBy("supplier_id", "supplier_name", "delivery_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_shipments"),
        count_where(is_delivered()).alias("delivered_shipments"),
        count_where(is_late()).alias("delayed_shipments"),
        late_delay_mean().alias("avg_delay_days"),
    )
    return agg.select(
        "supplier_id",
        "delivery_month",
        "supplier_name",
        "total_shipments",
        "delivered_shipments",
        "delayed_shipments",
        pct(F.col("delayed_shipments"), F.col("delivered_shipments")).alias("delay_rate_pct"),
        "avg_delay_days",
    )


def warehouse_daily_utilization(base: DataFrame) -> DataFrame:
    """Units shipped per warehouse and ship day against the warehouse's daily capacity."""
    agg = base.groupBy("warehouse_id", "ship_date", "daily_capacity_units").agg(
        F.count(F.lit(1)).cast("bigint").alias("shipments"),
        F.coalesce(F.sum(F.col("order_quantity").cast("bigint")), F.lit(0)).cast("bigint").alias("units_shipped"),
    )
    cap = F.col("daily_capacity_units")
    return agg.select(
        "warehouse_id",
        "ship_date",
        "shipments",
        "units_shipped",
        "daily_capacity_units",
        pct(F.col("units_shipped"), cap).alias("utilization_pct"),
        F.when(cap.isNotNull(), F.col("units_shipped") > cap).alias("over_capacity"),
    )


def approx_delay_quantiles(base: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of delay_days per warehouse over delivered rows (rank error 1/accuracy)."""
    rows = base.where(is_delivered() & F.col("delay_days").isNotNull())
    agg = rows.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("delivered_with_delay"),
        F.percentile_approx("delay_days", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "warehouse_id",
        "delivered_with_delay",
        F.col("_q")[0].cast("int").alias("p50_delay_days"),
        F.col("_q")[1].cast("int").alias("p90_delay_days"),
        F.col("_q")[2].cast("int").alias("p99_delay_days"),
    )


def approx_distinct_products(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct products per (customer_region, order month), HyperLogLog++ at `rsd`."""
    agg = (
        orders.where(F.col("order_date").isNotNull())
        .groupBy("customer_region", F.trunc("order_date", "month").alias("order_month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("orders"),
            F.approx_count_distinct("product_id", rsd).cast("bigint").alias("_estimate"),
        )
    )
    return agg.select(
        "customer_region", "order_month", "orders", F.least("_estimate", "orders").alias("distinct_products")
    )


def rule_risk_calibration(base: DataFrame) -> DataFrame:
    """Observed delay rate against the rule-based probability, by risk decile bucket."""
    scored = rule_risk_decimal(base.where(is_delivered())).where(F.col("delay_risk").isNotNull())
    risk_units = (F.col("delay_risk") * F.lit(100000)).cast("bigint")
    agg = scored.groupBy(F.floor(F.col("delay_risk") * F.lit(10)).alias("_bucket")).agg(
        count_where(is_delivered()).alias("delivered_shipments"),
        count_where(is_late()).alias("delayed_shipments"),
        F.sum(risk_units).alias("_risk_sum"),
        F.count(F.lit(1)).alias("_n"),
    )
    return agg.select(
        (F.col("_bucket").cast("double") / F.lit(10.0)).alias("risk_bucket"),
        "delivered_shipments",
        "delayed_shipments",
        pct(F.col("delayed_shipments"), F.col("delivered_shipments")).alias("observed_delay_rate_pct"),
        rounded_ratio(F.col("_risk_sum"), F.lit(1000) * F.col("_n"), 2).alias("mean_predicted_risk_pct"),
    )


def carrier_monthly_trends(base: DataFrame) -> DataFrame:
    """Per carrier and delivery month: volumes, late deliveries, delay rate and mean lateness."""
    agg = base.groupBy("carrier", "delivery_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_shipments"),
        count_where(is_delivered()).alias("delivered_shipments"),
        count_where(is_late()).alias("delayed_shipments"),
        late_delay_mean().alias("avg_delay_days"),
    )
    return agg.select(
        "carrier",
        "delivery_month",
        "total_shipments",
        "delivered_shipments",
        "delayed_shipments",
        pct(F.col("delayed_shipments"), F.col("delivered_shipments")).alias("delay_rate_pct"),
        "avg_delay_days",
    )


def warehouse_overload_days(base: DataFrame) -> DataFrame:
    """Warehouse ship days whose shipped units exceed the daily capacity, with that day's delivery lateness."""
    agg = base.groupBy("warehouse_id", "ship_date", "warehouse_name", "daily_capacity_units").agg(
        F.coalesce(F.sum(F.col("order_quantity").cast("bigint")), F.lit(0)).cast("bigint").alias("units_shipped"),
        count_where(is_delivered()).alias("delivered_shipments"),
        count_where(is_late()).alias("delayed_shipments"),
    )
    cap = F.col("daily_capacity_units")
    return agg.where(cap.isNotNull() & (F.col("units_shipped") > cap)).select(
        "warehouse_id",
        "ship_date",
        "warehouse_name",
        "units_shipped",
        "daily_capacity_units",
        pct(F.col("units_shipped"), cap).alias("utilization_pct"),
        "delivered_shipments",
        "delayed_shipments",
        pct(F.col("delayed_shipments"), F.col("delivered_shipments")).alias("delay_rate_pct"),
    )


def region_category_delays(base: DataFrame) -> DataFrame:
    """Delay rate and mean lateness per customer region and product category, NULL being a value of its own."""
    agg = base.groupBy("customer_region", "category").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_shipments"),
        count_where(is_delivered()).alias("delivered_shipments"),
        count_where(is_late()).alias("delayed_shipments"),
        late_delay_mean().alias("avg_delay_days"),
    )
    return agg.select(
        "customer_region",
        "category",
        "total_shipments",
        "delivered_shipments",
        "delayed_shipments",
        pct(F.col("delayed_shipments"), F.col("delivered_shipments")).alias("delay_rate_pct"),
        "avg_delay_days",
    )


def supplier_dispatch_lag(base: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Days from order to ship date per supplier against its lead time, and how often late deliveries left late."""
    days = F.datediff("ship_date", "order_date")
    lead = suppliers.select(F.col("supplier_id").alias("_supplier_id"), "standard_lead_time_days")
    rows = (
        base.select("supplier_id", "supplier_name", "shipment_status", "is_delayed", days.alias("_days"))
        .join(lead, F.col("supplier_id") == F.col("_supplier_id"), "left")
        .withColumn("_late", F.col("_days") > F.col("standard_lead_time_days"))
    )
    agg = rows.groupBy("supplier_id", "supplier_name", "standard_lead_time_days").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_shipments"),
        mean_rounded(F.sum("_days"), F.count("_days")).alias("avg_dispatch_days"),
        F.count("_late").cast("bigint").alias("compared_shipments"),
        count_where(F.col("_late")).alias("late_dispatches"),
        count_where(is_late() & F.col("_late")).alias("delayed_after_late_dispatch"),
        count_where(is_late() & ~F.col("_late")).alias("delayed_after_timely_dispatch"),
    )
    return agg.select(
        "supplier_id",
        "supplier_name",
        "standard_lead_time_days",
        "total_shipments",
        "avg_dispatch_days",
        "compared_shipments",
        "late_dispatches",
        pct(F.col("late_dispatches"), F.col("compared_shipments")).alias("late_dispatch_rate_pct"),
        "delayed_after_late_dispatch",
        "delayed_after_timely_dispatch",
    )
