"""The delivery KPIs as sums that can be added up, for every combination of the dashboard's slicers.

Shipments are grouped once by all slicers together; the 64 combinations are then built from those few cells, so their
number does not multiply the shipments. Any selection is answered from the cube without reading shipments again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.functions.measures import count_where, is_delivered, is_late, is_on_time, mean_rounded, pct, sum_where

SLICERS = ("delivery_month", "reliability_band", "warehouse_city", "category", "priority", "delay_reason")
SUMS = {
    "total_shipments": "bigint", "delivered_shipments": "bigint", "on_time_shipments": "bigint", "delayed_shipments": "bigint",
    "delay_days_sum": "bigint", "delay_days_count": "bigint", "total_order_value_eur": "decimal(24,2)",
}


def all_groupings(cells: DataFrame, columns: tuple[str, ...], sums: dict[str, str]) -> DataFrame:
    """`cells` added up for every subset of `columns`, with `grouped_by`: the subset's names as an array.

    Columns outside the subset are NULL; a NULL inside it is a value of its own.
    """
    totals = [F.sum(c).cast(kind).alias(c) for c, kind in sums.items()]
    inside = F.array_compact(F.array(*[F.when(F.grouping(c) == 0, F.lit(c)) for c in columns]))
    return cells.cube(*columns).agg(inside.alias("grouped_by"), *totals)


def delivery_kpi_cube(base: DataFrame) -> DataFrame:
    """One row for each subset of the slicers and combination of its values, with sums to build every headline KPI."""
    late = is_late() & F.col("delay_days").isNotNull()
    cells = base.groupBy(*SLICERS).agg(
        F.count("*").alias("total_shipments"), count_where(is_delivered()).alias("delivered_shipments"),
        count_where(is_on_time()).alias("on_time_shipments"), count_where(is_late()).alias("delayed_shipments"),
        F.coalesce(sum_where(late, F.col("delay_days")), F.lit(0)).alias("delay_days_sum"), count_where(late).alias("delay_days_count"),
        F.sum("order_value_eur").alias("total_order_value_eur"),
    )
    return all_groupings(cells, SLICERS, SUMS).select(F.array_join("grouped_by", ",").alias("sliced_by"), *SLICERS, *SUMS)


def kpis_from_cube(cube: DataFrame, **selection: list | None) -> DataFrame:
    """The headline KPIs of the rows that match every given value list, as sliced_kpis gives them, from the cube alone."""
    unknown = set(selection) - set(SLICERS)
    if unknown:
        raise ValueError(f"the cube has no slicer {sorted(unknown)}")
    chosen = [c for c in SLICERS if selection.get(c) is not None]
    rows = cube.where(F.col("sliced_by") == ",".join(chosen))
    for column in chosen:
        rows = rows.where(F.col(column).isin(list(selection[column])))
    counts = [F.coalesce(F.sum(c), F.lit(0)).cast(SUMS[c]).alias(c) for c in SUMS if c != "total_order_value_eur"]
    total = rows.agg(*counts, F.sum("total_order_value_eur").cast("decimal(24,2)").alias("total_order_value_eur"))
    return total.select(
        "total_shipments", "delivered_shipments", "delayed_shipments",
        pct(F.col("on_time_shipments"), F.col("delivered_shipments")).alias("on_time_delivery_rate_pct"),
        pct(F.col("delayed_shipments"), F.col("delivered_shipments")).alias("delayed_delivery_rate_pct"),
        mean_rounded(F.col("delay_days_sum"), F.col("delay_days_count")).alias("avg_delay_days"), "total_order_value_eur",
    )


TRAITS = ("reliability_band", "warehouse_id", "category", "carrier", "stockout_flag", "warehouse_overload_flag")


def late_delivery_patterns(base: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Combinations of one to six traits that at least `min_support` of all late deliveries share, with their delay rate.

    Lift compares that rate with the rate of all deliveries. A flag is a trait only where it is set, and a missing value is none.
    """
    flags = [F.when(F.col(c), F.lit(True)).alias(c) for c in TRAITS[4:]]
    cells = (base.where(is_delivered()).select(*TRAITS[:4], *flags, "is_delayed").groupBy(*TRAITS)
             .agg(F.count("*").alias("delivered_shipments"), count_where(F.col("is_delayed")).alias("delayed_shipments")))
    groups = all_groupings(cells, TRAITS, {"delivered_shipments": "bigint", "delayed_shipments": "bigint"})
    values = [F.col(c).isNotNull().cast("int") for c in TRAITS]
    whole = groups.where(F.size("grouped_by") == sum(values[1:], values[0])).checkpoint()  # no NULL stands for a value
    total = whole.where(F.size("grouped_by") == 0).select(F.col("delivered_shipments").alias("_delivered"), F.col("delayed_shipments").alias("_delayed"))
    rate = F.col("delayed_shipments") / F.col("delivered_shipments")
    return (whole.where((F.size("grouped_by") > 0) & (F.col("delayed_shipments") > 0)).join(F.broadcast(total))
            .withColumn("support", F.col("delayed_shipments") / F.col("_delayed")).where(F.col("support") >= min_support)
            .select(*TRAITS, "delivered_shipments", "delayed_shipments", "support", rate.alias("delay_rate"),
                    (rate / (F.col("_delayed") / F.col("_delivered"))).alias("lift")))
