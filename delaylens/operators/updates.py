"""Merging the shipment change feed into the repaired shipments table.

The newest record per shipment wins (greatest event_time, ties to the higher
update_id). It is chosen with a max over a struct ordered by (event_time,
update_id): a plain hash aggregate with a map-side partial step, so a
shipment with very many records never lands whole in one task, and repeated
copies of a record cannot change the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylens.functions.measures import rounded_ratio

# Columns an upsert overwrites (NULLs included); promised date is set only when the record has one.
UPSERT_COLUMNS = ("shipment_status", "actual_delivery_date", "delay_days", "is_delayed", "delay_reason", "carrier")


def latest_feed_records(updates: DataFrame) -> DataFrame:
    """One row per shipment_id: its winning record's fields (prefixed u_)."""
    payload = F.struct(
        F.col("event_time").alias("event_time"),
        F.col("update_id").alias("update_id"),
        F.col("change_type").alias("change_type"),
        F.col("warehouse_id").alias("warehouse_id"),
        F.col("promised_delivery_date").alias("promised_delivery_date"),
        *[F.col(c).alias(c) for c in UPSERT_COLUMNS],
    )
    latest = updates.groupBy("shipment_id").agg(F.max(payload).alias("_w"))
    return latest.select(
        F.col("shipment_id").alias("u_shipment_id"),
        *[F.col(f"_w.{c}").alias(f"u_{c}") for c in ("event_time", "update_id", "change_type", "warehouse_id", "promised_delivery_date", *UPSERT_COLUMNS)],
    )


def is_cancelled() -> Column:
    """Whether the feed record beside a shipment (columns u_*) deletes it."""
    return F.coalesce(F.col("u_change_type") == F.lit("delete"), F.lit(False))


def with_record_applied(rows: DataFrame) -> DataFrame:
    """Shipments with the values of the feed record beside them (columns u_*, NULL where there is none)."""
    upsert = F.coalesce(F.col("u_change_type") == F.lit("upsert"), F.lit(False))
    replaced = {c: F.when(upsert, F.col(f"u_{c}")).otherwise(F.col(c)) for c in UPSERT_COLUMNS if c in rows.columns}
    replaced["promised_delivery_date"] = F.coalesce(F.when(upsert, F.col("u_promised_delivery_date")), F.col("promised_delivery_date"))
    return rows.withColumns(replaced)


def apply_shipment_updates(shipments: DataFrame, updates: DataFrame) -> DataFrame:
    """The export state with each shipment's winning feed record applied; winning deletes remove the row."""
    latest = latest_feed_records(updates)
    joined = shipments.join(latest, F.col("shipment_id") == F.col("u_shipment_id"), "left")
    return with_record_applied(joined.where(~is_cancelled())).select(*shipments.columns)


def shipment_history(shipments: DataFrame, updates: DataFrame) -> DataFrame:
    """Every state of each exported shipment with the time it held: valid_from (NULL for the export) to valid_to.

    Each upsert opens a version, any later record closes it, and a delete opens none. Of records with the same event
    time only the highest update_id counts, so copies and arrival order never matter.
    """
    values = ("promised_delivery_date", *UPSERT_COLUMNS)
    records = updates.groupBy("shipment_id", "event_time").agg(F.max(F.struct("update_id", "change_type", *values)).alias("_r"))
    exported = shipments.select("shipment_id", F.col("promised_delivery_date").alias("_promised"))
    changes = records.join(exported, "shipment_id").select(
        "shipment_id", F.col("event_time").alias("valid_from"), "_r.change_type",
        F.coalesce("_r.promised_delivery_date", "_promised").alias("promised_delivery_date"), *[f"_r.{c}" for c in UPSERT_COLUMNS],
    )
    first = shipments.select(
        "shipment_id", F.lit(None).cast("timestamp").alias("valid_from"), F.lit("upsert").alias("change_type"), *values
    )
    following = Window.partitionBy("shipment_id").orderBy(F.col("valid_from").asc_nulls_first())
    versions = first.unionByName(changes).withColumn("valid_to", F.lead("valid_from").over(following))
    return versions.where(F.col("change_type") != "delete").select(
        "shipment_id", "valid_from", "valid_to", "shipment_status", "promised_delivery_date", "actual_delivery_date",
        "delay_days", "is_delayed", "delay_reason", "carrier",
    )


def feed_captured_by(updates: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Feed records captured (extracted_at) at or before `as_of`, compared as UTC instants."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    micros = int(as_of.timestamp()) * 1_000_000 + as_of.microsecond
    return updates.where(F.unix_micros("extracted_at") <= F.lit(micros))


DEFAULT_AS_OF = dt.datetime(2027, 1, 20, tzinfo=dt.timezone.utc)


def shipment_state_as_of(shipments: DataFrame, updates: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Shipments per status as known at `as_of`: export plus feed records captured by then."""
    state = apply_shipment_updates(shipments, feed_captured_by(updates, as_of))
    return state.groupBy("shipment_status").agg(F.count(F.lit(1)).cast("bigint").alias("shipments"))


MICROS_PER_HOUR = 3600 * 1_000_000


def feed_lag_profile(updates: DataFrame, late_after_hours: int = 48) -> DataFrame:
    """Capture lag of distinct feed records per warehouse and UTC event day.

    records, mean and largest lag in hours (mean rounded half away from zero to
    2 places), and how many records were captured more than `late_after_hours`
    after they happened.
    """
    distinct = updates.dropDuplicates(["update_id"])
    lag = F.unix_micros("extracted_at") - F.unix_micros("event_time")
    event_date = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / F.lit(86400)).cast("int"))
    agg = distinct.groupBy("warehouse_id", event_date.alias("event_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.sum(lag).alias("_lag_sum"),
        F.max(lag).alias("_lag_max"),
        F.count_if(lag > F.lit(late_after_hours * MICROS_PER_HOUR)).cast("bigint").alias("late_captured_records"),
    )
    return agg.select(
        "warehouse_id",
        "event_date",
        "records",
        rounded_ratio(F.col("_lag_sum"), F.col("records") * F.lit(MICROS_PER_HOUR), 2).alias("avg_lag_hours"),
        (F.col("_lag_max").cast("double") / F.lit(float(MICROS_PER_HOUR))).alias("max_lag_hours"),
        "late_captured_records",
    )
