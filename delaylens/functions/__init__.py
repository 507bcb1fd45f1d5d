"""Column-level building blocks: lenient parsing and exact KPI measures."""

from delaylens.functions.measures import (
    count_where,
    delivery_counts,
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
from delaylens.functions.parsing import (
    clean_text,
    parse_bool,
    parse_date,
    parse_decimal,
    parse_int,
    truthy_flag,
)

__all__ = [
    "clean_text",
    "count_where",
    "delivery_counts",
    "is_delivered",
    "is_in_transit",
    "is_late",
    "is_on_time",
    "late_delay_mean",
    "mean_rounded",
    "parse_bool",
    "parse_date",
    "parse_decimal",
    "parse_int",
    "pct",
    "rounded_ratio",
    "sum_where",
    "truthy_flag",
]
