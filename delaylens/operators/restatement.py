"""Monthly delay figures kept up to date from the change feed, without recomputing the months.

Figures are stored as sums. A change takes the shipment's old values out of its old month and adds the new ones to its new
month, so the work grows with the changes and not with the shipments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylens.functions.measures import is_delivered, is_late, mean_rounded, pct
from delaylens.operators.updates import UPSERT_COLUMNS, is_cancelled, with_record_applied

RECORD = ("event_time", "update_id", "change_type", "promised_delivery_date", *UPSERT_COLUMNS)
STATE = ("order_date", "order_value_eur", "promised_delivery_date", "shipment_status", "is_delayed", "delay_days")
SUMS = ("total", "delivered", "delayed", "delay_sum", "delay_n", "value", "value_n")


def capture_date() -> Column:
    """The UTC day on which a feed record was captured."""
    return F.date_from_unix_date(F.floor(F.unix_seconds("extracted_at") / F.lit(86400)).cast("int"))


def _values() -> dict[str, Column]:
    """What one shipment adds to the sums of its month."""
    late = is_late() & F.col("delay_days").isNotNull()
    yes = lambda condition: F.when(condition, 1).otherwise(0).cast("bigint")
    return {
        "total": F.lit(1).cast("bigint"), "delivered": yes(is_delivered()), "delayed": yes(is_late()),
        "delay_sum": F.when(late, F.col("delay_days")).otherwise(0).cast("bigint"), "delay_n": yes(late),
        "value": F.coalesce("order_value_eur", F.lit(0)).cast("decimal(24,2)"), "value_n": yes(F.col("order_value_eur").isNotNull()),
    }


def _month() -> Column:
    return F.trunc(F.coalesce("promised_delivery_date", "order_date"), "month")


def _add_up(sums: dict[str, Column]) -> list[Column]:
    return [F.sum(c).cast("decimal(24,2)" if name == "value" else "bigint").alias(name) for name, c in sums.items()]


def month_sums(base: DataFrame) -> DataFrame:
    """delivery_month and the sums behind its figures."""
    return base.groupBy(_month().alias("delivery_month")).agg(*_add_up(_values()))


def figures() -> dict[str, Column]:
    """The published figures from the sums; an emptied month has value 0."""
    s = {name: F.col(name) for name in SUMS}
    return {
        "total_shipments": s["total"], "delivered_shipments": s["delivered"], "delayed_shipments": s["delayed"],
        "delay_rate_pct": pct(s["delayed"], s["delivered"]), "avg_delay_days": mean_rounded(s["delay_sum"], s["delay_n"]),
        "total_order_value_eur": F.when((s["value_n"] > 0) | (s["total"] == 0), s["value"]).cast("decimal(24,2)"),
    }


def current_figures(changes: DataFrame) -> DataFrame:
    """delivery_month and its published figures after all `changes`."""
    sums = changes.groupBy("delivery_month").agg(*[F.sum(n).alias(n) for n in SUMS])
    return sums.select("delivery_month", *[c.alias(n) for n, c in figures().items()])


def newest_records(records: DataFrame, *by: str) -> DataFrame:
    """The record that wins for each shipment (and `by`), as a struct named record."""
    return records.groupBy("shipment_id", *by).agg(F.max(F.struct(*RECORD)).alias("record"))


def month_changes(base: DataFrame, known: DataFrame, records: DataFrame) -> DataFrame:
    """How much each captured day changes the sums of each month: capture_date, delivery_month and the differences.

    base: the exported shipments; known: shipment_id and the record applied last, for those that had one; records: the feed's
    records of the days to apply. Copies and records older than the applied one change nothing.
    """
    daily = newest_records(records.withColumn("capture_date", capture_date()), "capture_date")
    touched = base.select("shipment_id", *STATE).join(daily.select("shipment_id").distinct(), "shipment_id", "left_semi")
    before = touched.select("shipment_id").join(known, "shipment_id", "left").select("shipment_id", F.lit(None).cast("date").alias("capture_date"), "record")
    so_far = Window.partitionBy("shipment_id").orderBy(F.asc_nulls_first("capture_date"))
    days = before.unionByName(daily).withColumn("record", F.max("record").over(so_far))
    rows = days.join(touched, "shipment_id").select("shipment_id", "capture_date", *STATE, *[F.col(f"record.{c}").alias(f"u_{c}") for c in RECORD])
    values = F.struct(_month().alias("delivery_month"), *[c.alias(n) for n, c in _values().items()])
    states = with_record_applied(rows).select("shipment_id", "capture_date", F.when(~is_cancelled(), values).alias("now"))
    steps = states.withColumn("old", F.lag("now").over(so_far)).where("capture_date is not null")
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("v")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("v")))
    moved = steps.where(~F.col("now").eqNullSafe(F.col("old"))).select("capture_date", F.inline(signed)).where("v is not null")
    return moved.groupBy("capture_date", F.col("v.delivery_month").alias("delivery_month")).agg(*_add_up({n: F.col("v")[n] * F.col("sign") for n in SUMS}))


def restate_months(changes: DataFrame) -> DataFrame:
    """One row per captured day and month whose published figures changed on that day.

    changes: the months' sums at the export, with a NULL capture_date, and what each later day changed. These are few rows,
    months times days, however many shipments stand behind them.
    """
    so_far = Window.partitionBy("delivery_month").orderBy(F.asc_nulls_first("capture_date"))
    after = changes.select("capture_date", "delivery_month", *[F.sum(n).over(so_far).alias(n) for n in SUMS])
    shown = after.select("capture_date", "delivery_month", F.struct(*[c.alias(n) for n, c in figures().items()]).alias("new"))
    compared = shown.withColumn("old", F.lag("new").over(so_far)).where("capture_date is not null")
    return compared.where(~F.col("new").eqNullSafe(F.col("old"))).select(
        "capture_date", "delivery_month", "new.*", F.col("old.delay_rate_pct").alias("previous_delay_rate_pct"))
