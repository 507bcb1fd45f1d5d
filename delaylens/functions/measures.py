"""Delivery predicates and exact rounded ratios shared by every KPI.

Ratios are rounded half away from zero in integer arithmetic, so results do
not depend on binary floating point or on Spark's decimal-division scale: a
value n/d rounded to k places is sign(n) * ((2 * 10^k * |n| + d) div (2 * d))
units of 10^-k. Inputs must be integral (counts, sums of integers or unscaled
decimals); the result is NULL when the denominator is 0 or NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIVERED = "delivered"
IN_TRANSIT = "in_transit"


def is_delivered(status: str = "shipment_status") -> Column:
    return F.col(status) == F.lit(DELIVERED)


def is_in_transit(status: str = "shipment_status") -> Column:
    return F.col(status) == F.lit(IN_TRANSIT)


def is_late(status: str = "shipment_status", label: str = "is_delayed") -> Column:
    """Delivered and labelled late (a NULL label is neither late nor on time)."""
    return is_delivered(status) & (F.col(label) == F.lit(True))


def is_on_time(status: str = "shipment_status", label: str = "is_delayed") -> Column:
    return is_delivered(status) & (F.col(label) == F.lit(False))


def count_where(cond: Column) -> Column:
    """Number of rows where the condition is true (NULL counts as false), as bigint."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def sum_where(cond: Column, value: Column) -> Column:
    return F.sum(F.when(F.coalesce(cond, F.lit(False)), value))


def rounded_ratio(num: Column, den: Column, places: int = 2) -> Column:
    """num/den rounded half away from zero to `places` decimals as a double; NULL when den is 0 or NULL."""
    scale = 10**places
    negative = (num < 0) != (den < 0)
    n = num.cast("decimal(38,0)")
    d = F.abs(den.cast("decimal(38,0)"))
    a = F.lit(2 * scale).cast("decimal(38,0)") * F.abs(n) + d
    b = F.lit(2).cast("decimal(38,0)") * d
    # (a - a mod b) is an exact multiple of b, so the division below is exact.
    units = ((a - a % b) / b).cast("decimal(38,0)")
    signed = F.when(negative, -units).otherwise(units)
    return F.when(d > 0, (signed.cast("double") / F.lit(float(scale))))


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole to 2 places, half away from zero; NULL when whole is 0."""
    return rounded_ratio(part.cast("decimal(38,0)") * F.lit(100), whole, 2)


def mean_rounded(total: Column, n: Column, places: int = 2) -> Column:
    """Mean of integer values given their sum and count, rounded; NULL when there are none."""
    return rounded_ratio(total, n, places)


def late_delay_mean(status: str = "shipment_status", label: str = "is_delayed") -> Column:
    """Mean delay_days over late deliveries with a known delay, to 2 places."""
    late = is_late(status, label) & F.col("delay_days").isNotNull()
    return mean_rounded(sum_where(late, F.col("delay_days")), count_where(late))


def delivery_counts() -> dict[str, Column]:
    """The standard grouped measures over shipment_base rows."""
    return {
        "total_shipments": F.count(F.lit(1)).cast("bigint"),
        "delivered_shipments": count_where(is_delivered()),
        "delayed_shipments": count_where(is_late()),
    }
