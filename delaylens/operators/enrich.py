"""Wide shipment tables and order-level enrichments.

Joins are written fact-first. The two facts (shipments, orders) meet on
order_id; both can be pre-partitioned on it by the cleaning dedupe so the
join is shuffle-free on the fact side. Suppliers and warehouses are
fixed-size, so Spark's size-checked automatic broadcast picks them up; they
are joined last, so that their columns are in no shuffle. Products and stock
rows grow with the data and popular products are hot keys, so neither side of
that join is partitioned on them beforehand: adaptive execution can then split
the partitions that hold a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.functions.measures import IN_TRANSIT


def _products_with_stock(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Each product row with `stock`, the array of its stock rows in all warehouses.

    The rows are dealt evenly, not by product, so that the join with the shipments asks for the shuffle itself and Spark can
    split a hot product there.
    """
    position = F.struct("warehouse_id", "on_hand_units", "reserved_units", "reorder_point")
    stock = inventory.groupBy("product_id").agg(F.collect_list(position).alias("stock"))
    return products.join(stock, "product_id", "left").hint("rebalance")


def shipment_base(
    shipments: DataFrame,
    orders: DataFrame,
    suppliers: DataFrame,
    warehouses: DataFrame,
    products: DataFrame,
    inventory: DataFrame | None,
) -> DataFrame:
    """The wide 39-column shipment table behind every KPI.

    Shipments inner-join their order, supplier, warehouse and product (a
    shipment missing any is dropped) and left-join the stock row of their
    (product, warehouse). Pass inventory=None when (product_id, warehouse_id)
    is known unique and no stock column is read: the stock columns are then
    NULL and the join is skipped.
    """
    s = shipments.alias("s")
    o = orders.select(
        "order_id", "order_date", "customer_region", "order_quantity", "order_value_eur", "priority", "order_status"
    ).alias("o")
    sup = suppliers.select(
        "supplier_id",
        "supplier_name",
        F.col("country").alias("supplier_country"),
        "reliability_score",
        "reliability_band",
    )
    wh = warehouses.select(
        "warehouse_id",
        "warehouse_name",
        F.col("city").alias("warehouse_city"),
        F.col("state").alias("warehouse_state"),
        "daily_capacity_units",
        "overload_risk_band",
    )
    prod = products.select("product_id", "product_name", "category", "unit_cost_eur")

    joined = s.join(o, F.col("s.order_id") == F.col("o.order_id"), "inner").drop(F.col("o.order_id"))
    # One shuffle on the product brings a shipment both its product and its stock row.
    if inventory is not None:
        here = F.filter("stock", lambda row: row["warehouse_id"] == F.col("warehouse_id"))
        joined = joined.join(_products_with_stock(prod, inventory), "product_id", "inner")
        joined = joined.withColumn("stock", F.explode_outer(here)).withColumns(
            {name: F.col(f"stock.{name}") for name in ("on_hand_units", "reserved_units", "reorder_point")}
        )
    else:
        joined = joined.join(prod, "product_id", "inner").withColumns(
            {
                "on_hand_units": F.lit(None).cast("int"),
                "reserved_units": F.lit(None).cast("int"),
                "reorder_point": F.lit(None).cast("int"),
            }
        )

    return joined.join(sup, "supplier_id", "inner").join(wh, "warehouse_id", "inner").select(
        "shipment_id",
        "order_id",
        "order_date",
        F.trunc(F.coalesce("promised_delivery_date", "order_date"), "month").alias("delivery_month"),
        "customer_region",
        "order_quantity",
        "order_value_eur",
        "priority",
        "order_status",
        "ship_date",
        "promised_delivery_date",
        "actual_delivery_date",
        "delay_days",
        "is_delayed",
        "delay_reason",
        "carrier",
        "shipment_status",
        "stockout_flag",
        "warehouse_overload_flag",
        "supplier_id",
        "supplier_name",
        "supplier_country",
        "reliability_score",
        "reliability_band",
        "warehouse_id",
        "warehouse_name",
        "warehouse_city",
        "warehouse_state",
        "daily_capacity_units",
        "overload_risk_band",
        "product_id",
        "product_name",
        "category",
        "unit_cost_eur",
        "on_hand_units",
        "reserved_units",
        "reorder_point",
        (F.col("on_hand_units") - F.col("reserved_units")).alias("available_units"),
        F.coalesce(F.col("on_hand_units") <= F.col("reorder_point"), F.lit(False)).alias("below_reorder_point_flag"),
    )


def shipment_mart(
    shipments: DataFrame,
    orders: DataFrame,
    suppliers: DataFrame,
    warehouses: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """The 27-column mart the model trains on: order optional, three dimensions required, no stock."""
    o = orders.select(
        "order_id", "order_date", "customer_region", "order_quantity", "order_value_eur", "priority"
    ).alias("o")
    sup = suppliers.select("supplier_id", "supplier_name", "reliability_score", "reliability_band")
    wh = warehouses.select("warehouse_id", "warehouse_name", "city", "overload_risk_band")
    prod = products.select("product_id", "product_name", "category")
    joined = (
        shipments.alias("s")
        .join(o, F.col("s.order_id") == F.col("o.order_id"), "left")
        .drop(F.col("o.order_id"))
        .join(prod, "product_id", "inner")
        .join(sup, "supplier_id", "inner")
        .join(wh, "warehouse_id", "inner")
    )
    return joined.select(
        "shipment_id",
        "order_id",
        "order_date",
        F.date_format("promised_delivery_date", "yyyy-MM").alias("delivery_month"),
        "customer_region",
        "supplier_id",
        "supplier_name",
        "reliability_score",
        "reliability_band",
        "warehouse_id",
        "warehouse_name",
        "city",
        "overload_risk_band",
        "product_id",
        "product_name",
        "category",
        "order_quantity",
        "order_value_eur",
        "priority",
        "shipment_status",
        "promised_delivery_date",
        "actual_delivery_date",
        "delay_days",
        F.col("is_delayed").alias("late_delivery_flag"),
        "delay_reason",
        F.col("stockout_flag").alias("stockout_risk_flag"),
        "warehouse_overload_flag",
    )


def shipment_extract(
    shipments: DataFrame,
    orders: DataFrame,
    suppliers: DataFrame,
    warehouses: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """The flat 22-column analytical extract (callers gate relationships first)."""
    o = orders.select("order_id", "order_date", "customer_region", "order_quantity", "priority").alias("o")
    sup = suppliers.select("supplier_id", "supplier_name", F.col("reliability_score").alias("supplier_reliability_score"))
    wh = warehouses.select("warehouse_id", "warehouse_name")
    prod = products.select("product_id", "category")
    joined = (
        shipments.alias("s")
        .join(o, F.col("s.order_id") == F.col("o.order_id"), "inner")
        .drop(F.col("o.order_id"))
        .join(prod, "product_id", "inner")
        .join(sup, "supplier_id", "inner")
        .join(wh, "warehouse_id", "inner")
    )
    return joined.select(
        "shipment_id",
        "order_id",
        "order_date",
        "ship_date",
        "promised_delivery_date",
        "actual_delivery_date",
        "supplier_id",
        "supplier_name",
        "supplier_reliability_score",
        "warehouse_id",
        "warehouse_name",
        "warehouse_overload_flag",
        "product_id",
        "category",
        "customer_region",
        "order_quantity",
        "priority",
        "shipment_status",
        "stockout_flag",
        "delay_days",
        "is_delayed",
        "delay_reason",
    )


def flag_order_stockouts(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """stockout_flag = on-hand stock at the order's (product, warehouse) < quantity; NULL without stock."""
    inv = inventory.select("product_id", "warehouse_id", "on_hand_units")
    return orders.join(inv, ["product_id", "warehouse_id"], "left").select(
        "order_id",
        "product_id",
        "warehouse_id",
        "order_quantity",
        "on_hand_units",
        (F.col("on_hand_units") < F.col("order_quantity")).alias("stockout_flag"),
    )


def derive_order_fields(orders: DataFrame, products: DataFrame, shipments: DataFrame) -> DataFrame:
    """Expected supplier, value and status of each order, and whether the stored fields match them."""
    prod = products.select(
        "product_id", F.col("primary_supplier_id").alias("derived_supplier_id"), "unit_cost_eur"
    )
    ship = shipments.select(F.col("order_id").alias("ship_order_id"), "shipment_status")
    o = orders.alias("o")
    joined = o.join(prod, "product_id", "left").join(ship, F.col("order_id") == F.col("ship_order_id"), "left")
    value = F.round(F.col("order_quantity").cast("decimal(10,0)") * F.col("unit_cost_eur"), 2).try_cast(
        "decimal(14,2)"
    )
    status = F.when(F.col("ship_order_id").isNull(), F.lit(None).cast("string")).when(
        F.col("shipment_status") == F.lit(IN_TRANSIT), F.lit("open")
    ).otherwise(F.lit("fulfilled"))
    return joined.select(
        "order_id",
        "derived_supplier_id",
        value.alias("derived_order_value_eur"),
        status.alias("derived_order_status"),
        (
            F.col("derived_supplier_id").eqNullSafe(F.col("supplier_id"))
            & value.eqNullSafe(F.col("order_value_eur"))
            & status.eqNullSafe(F.col("order_status"))
        ).alias("matches_stored"),
    )


# Warehouse overload band adders of the rule-based delay probability.
BAND_RISK = {"low": "0.02", "medium": "0.06", "high": "0.11"}


def rule_risk_decimal(base: DataFrame) -> DataFrame:
    """Exact decimal rule-based delay probability per shipment (column delay_risk, decimal)."""
    band = F.lit(None).cast("decimal(3,2)")
    for name, value in BAND_RISK.items():
        band = F.when(F.col("overload_risk_band") == F.lit(name), F.lit(value).cast("decimal(3,2)")).otherwise(band)

    def add_if(cond, value: str):
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(value).cast("decimal(3,2)")).otherwise(
            F.lit("0").cast("decimal(3,2)")
        )

    raw = (
        F.lit("0.05").cast("decimal(3,2)")
        + F.lit("0.55").cast("decimal(3,2)") * (F.lit(1).cast("decimal(1,0)") - F.col("reliability_score"))
        + band
        + F.when(F.col("order_date").isNull(), F.lit(None).cast("decimal(3,2)")).otherwise(
            add_if(F.month("order_date") >= 10, "0.05")
        )
        + add_if(F.col("stockout_flag"), "0.16")
        + add_if(F.col("warehouse_overload_flag"), "0.12")
    )
    capped = F.when(raw.isNull(), raw).otherwise(F.least(F.lit("0.65").cast("decimal(10,5)"), raw.cast("decimal(10,5)")))
    return base.select("shipment_id", capped.cast("decimal(10,5)").alias("delay_risk"), *[c for c in base.columns if c != "shipment_id"])


def rule_based_delay_risk(base: DataFrame) -> DataFrame:
    """Fixed rule-based delay probability: min(0.65, 0.05 + 0.55(1 - score) + band + seasonal + flags)."""
    return rule_risk_decimal(base).select("shipment_id", F.col("delay_risk").cast("double").alias("delay_risk"))
