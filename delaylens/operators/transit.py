"""Shipments under way: the backlog of each warehouse, and when each shipment will probably arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylens.functions.measures import is_delivered, is_in_transit


def warehouse_backlog(base: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Shipments under way and overdue at the end of each day, for every warehouse and day of the period.

    Each shipment adds to its warehouse on the day it leaves or becomes overdue and is taken off on the day it arrives.
    These changes are summed per warehouse and day before running totals are made, so a shipment costs the same however
    long it is under way. Deliveries without an arrival date and rows without a ship date are left out.
    """
    first, last = F.lit(first_day), F.lit(last_day)
    arrived = F.when(is_delivered(), F.col("actual_delivery_date"))
    under_way = (is_in_transit() | arrived.isNotNull()) & F.col("ship_date").isNotNull()
    overdue_from = F.when(F.col("promised_delivery_date").isNotNull(), F.greatest("ship_date", F.date_add("promised_delivery_date", 1)))
    value = F.coalesce("order_value_eur", F.lit(0)).cast("decimal(24,2)")

    def change(day: Column, shipments: int, overdue: int) -> Column:
        return F.struct(F.greatest(day, first).alias("day"), F.lit(shipments).alias("shipments"), F.lit(overdue).alias("overdue"),
                        (value * F.lit(overdue)).cast("decimal(24,2)").alias("value"))

    def stay(start: Column, shipments: int, overdue: int) -> Column:
        some = F.coalesce(under_way & (start <= last) & (arrived.isNull() | (start < arrived)), F.lit(False))
        return F.when(some, F.array(change(start, shipments, overdue), change(F.coalesce(arrived, F.date_add(last, 1)), -shipments, -overdue)))

    none = F.array().cast("array<struct<day:date,shipments:int,overdue:int,value:decimal(24,2)>>")
    changes = base.select("warehouse_id", F.inline(F.concat(
        F.coalesce(stay(F.col("ship_date"), 1, 0), none), F.coalesce(stay(overdue_from, 0, 1), none)))).where(F.col("day") <= last)
    calendar = base.select("warehouse_id").distinct().select(
        "warehouse_id", F.explode(F.sequence(first, last)).alias("day"), F.lit(0).alias("shipments"), F.lit(0).alias("overdue"),
        F.lit(0).cast("decimal(24,2)").alias("value"))
    daily = changes.unionByName(calendar).groupBy("warehouse_id", "day").agg(*[F.sum(c).alias(c) for c in ("shipments", "overdue", "value")])
    so_far = Window.partitionBy("warehouse_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "warehouse_id", "day",
        F.sum("shipments").over(so_far).alias("shipments_under_way"),
        F.sum("overdue").over(so_far).alias("overdue_shipments"),
        F.sum("value").over(so_far).cast("decimal(24,2)").alias("overdue_order_value_eur"),
    )


def estimate_arrivals(shipments: DataFrame, today: dt.date) -> DataFrame:
    """Likely and latest arrival of each shipment in transit, and how likely it is late, judged by its supplier's deliveries.

    Only deliveries that took at least as long as the shipment has been under way say something about it. Deliveries are
    counted per supplier and number of days, which leaves one short list for each supplier, however much it ships.
    Shipments without a ship date, a supplier or comparable deliveries have no estimate.
    """
    took = F.date_diff("actual_delivery_date", "ship_date")
    by_days = Window.partitionBy("supplier_id").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    history = (
        shipments.where(is_delivered() & (took >= 0) & F.col("supplier_id").isNotNull())
        .groupBy("supplier_id", took.alias("days")).count()
        .select("supplier_id", F.struct("days", F.sum("count").over(by_days).alias("upto")).alias("h"))
        .groupBy("supplier_id").agg(F.array_sort(F.collect_list("h")).alias("history"))
    )
    under_way = F.date_diff(F.lit(today), F.col("ship_date"))
    highest = lambda found: F.coalesce(F.array_max(found)["upto"], F.lit(0))
    rows = (
        shipments.where(is_in_transit()).select("shipment_id", "supplier_id", "ship_date", "promised_delivery_date", under_way.alias("days_in_transit"))
        .join(history, "supplier_id", "left")
        .withColumn("sooner", highest(F.filter("history", lambda h: h.days < F.col("days_in_transit"))))
        .withColumn("n", F.when(F.col("days_in_transit").isNotNull(), highest(F.col("history")) - F.col("sooner")).otherwise(0))
    )

    def arrival(percent: int) -> Column:
        enough = F.filter("history", lambda h: (h.upto - F.col("sooner")) * 100 >= F.col("n") * percent)
        return F.when(F.col("n") > 0, F.date_add("ship_date", F.get(enough, 0)["days"]))

    allowed = F.date_diff("promised_delivery_date", "ship_date")
    in_time = F.greatest(highest(F.filter("history", lambda h: h.days <= allowed)) - F.col("sooner"), F.lit(0))
    return rows.select(
        "shipment_id", "supplier_id", "ship_date", "promised_delivery_date", "days_in_transit",
        F.col("n").cast("bigint").alias("comparable_deliveries"),
        arrival(50).alias("expected_arrival_date"),
        arrival(90).alias("latest_arrival_date"),
        F.when((F.col("n") > 0) & allowed.isNotNull(), (F.col("n") - in_time) / F.col("n")).alias("late_probability"),
    )
