"""Sharing stock: among the open orders that compete for it, and between warehouses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

URGENCY = ("critical", "expedited", "standard")


def allocate_open_orders(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Units each open order gets from the free stock of its product and warehouse, and how many it lacks.

    Orders are served by priority, then order date (NULL last), then order_id. What was claimed earlier is summed in
    two steps, over whole (priority, date) turns and then inside one turn, so a popular product's orders are never
    sorted together. A NULL or negative quantity claims nothing; a place without a stock row has no free stock.
    """
    place = ["product_id", "warehouse_id"]
    turn = [*place, "_urgency", "order_date"]
    urgency = F.coalesce(*[F.when(F.col("priority") == p, F.lit(i)) for i, p in enumerate(URGENCY)], F.lit(len(URGENCY)))
    claims = orders.where(F.col("order_status") == "open").select(
        "order_id", *place, "priority", "order_date", "order_quantity", urgency.alias("_urgency"),
        F.greatest(F.coalesce("order_quantity", F.lit(0)), F.lit(0)).cast("bigint").alias("_claim"),
    )
    free = inventory.groupBy(*place).agg(
        F.sum(F.coalesce("on_hand_units", F.lit(0)).cast("bigint") - F.coalesce("reserved_units", F.lit(0))).alias("_free")
    )
    earlier_turns = Window.partitionBy(*place).orderBy("_urgency", F.col("order_date").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    left = (
        claims.groupBy(*turn).agg(F.sum("_claim").alias("_turn"))
        .withColumn("_before", F.coalesce(F.sum("_turn").over(earlier_turns), F.lit(0)))
        .join(free, place, "left")
        .select(*[F.col(c).alias(f"_t{i}") for i, c in enumerate(turn)],
                (F.greatest(F.coalesce("_free", F.lit(0)), F.lit(0)) - F.col("_before")).alias("_left"))
    )
    same_turn = F.lit(True)
    for i, c in enumerate(turn):
        same_turn = same_turn & F.col(c).eqNullSafe(F.col(f"_t{i}"))
    earlier_orders = Window.partitionBy(*turn).orderBy("order_id").rowsBetween(Window.unboundedPreceding, -1)
    served = claims.withColumn("_ahead", F.coalesce(F.sum("_claim").over(earlier_orders), F.lit(0))).join(left, same_turn)
    allocated = F.greatest(F.least(F.col("_claim"), F.col("_left") - F.col("_ahead")), F.lit(0)).cast("bigint")
    return (
        served.withColumn("allocated_units", allocated)
        .withColumn("short_units", F.col("_claim") - F.col("allocated_units"))
        .select(
            "order_id", *place, "priority", "order_date", "order_quantity", "allocated_units", "short_units",
            F.when(F.col("short_units") == 0, "full").when(F.col("allocated_units") == 0, "none").otherwise("partial")
            .alias("allocation_status"),
        )
    )


def plan_stock_transfers(stock_risk: DataFrame) -> DataFrame:
    """Units to move between positions of a product, so that those at high stockout risk reach 1.5 times their reorder point.

    Takes inventory_stockout_risk rows. Low-risk positions give what they hold above that level, if it is not reserved;
    the largest surplus is used first, and the most urgent needs are met first. All needs of a product are laid end to
    end on one line of units, and so are all surpluses: where the two overlap, stock moves. Sorting the ends finds the
    overlaps without comparing every need with every surplus. A product has one position per warehouse, so few rows
    share a product.
    """
    needy = F.col("stockout_risk_level") == "high"
    above = F.col("on_hand_units").cast("bigint") - F.ceil(F.col("reorder_point") * F.lit(1.5))
    spare = F.when(above <= F.col("available_units"), above).when(above > F.col("available_units"), F.col("available_units"))
    positions = (
        stock_risk.where(F.col("stockout_risk_level").isin("high", "low"))
        .select("product_id", needy.alias("needy"), F.struct("inventory_id", "warehouse_id").alias("place"),
                F.when(needy, -above).otherwise(spare).cast("bigint").alias("units"),
                F.when(needy, F.col("stock_coverage_ratio")).alias("coverage"), F.when(needy, F.col("available_units")).alias("available"))
        .where("units > 0").repartition("product_id")
    )
    served = Window.partitionBy("product_id", "needy").orderBy(
        F.col("coverage").asc_nulls_last(), F.when(~F.col("needy"), -F.col("units")), F.col("available").asc_nulls_last(), "place.inventory_id"
    ).rowsBetween(Window.unboundedPreceding, 0)
    backwards = Window.partitionBy("product_id").orderBy(F.col("end").desc(), "needy")
    so_far = backwards.rowsBetween(Window.unboundedPreceding, 0)
    stretches = positions.withColumn("end", F.sum("units").over(served)).select(
        "product_id",
        F.last(F.when(~F.col("needy"), F.col("place")), ignorenulls=True).over(so_far).alias("giver"),
        F.last(F.when(F.col("needy"), F.col("place")), ignorenulls=True).over(so_far).alias("taker"),
        (F.col("end") - F.lead("end", 1, 0).over(backwards)).alias("units"),
    )
    return stretches.where("units > 0 and giver is not null and taker is not null").select(
        "product_id",
        F.col("giver.inventory_id").alias("from_inventory_id"), F.col("giver.warehouse_id").alias("from_warehouse_id"),
        F.col("taker.inventory_id").alias("to_inventory_id"), F.col("taker.warehouse_id").alias("to_warehouse_id"),
        "units",
    )
