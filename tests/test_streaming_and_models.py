import datetime as dt
import os

from pyspark.sql import functions as F
from delaylens.schemas import SHIPMENT_UPDATES
from delaylens.streaming import feed as streams

UTC = dt.timezone.utc


def _feed_rows(start, n):
    rows = []
    for i in range(start, start + n):
        event = dt.datetime(2027, 1, 1, tzinfo=UTC) + dt.timedelta(hours=i)
        lag = dt.timedelta(days=3) if i % 5 == 0 else dt.timedelta(minutes=20)
        status = "delivered" if i % 2 else "in_transit"
        rows.append((i, f"S{i % 7}", "O", f"WH-{i % 3}", "SUP-1", "delete" if i % 11 == 0 else "upsert", status, None,
                     None, i % 4 if status == "delivered" else None, (i % 4 > 0) if status == "delivered" else None,
                     None, "C", event, event + lag))
    return rows


def _write_feed(spark, folder, name, rows):
    """Adds one part file of made-up feed records to the feed folder (`name` only labels the batch)."""
    spark.createDataFrame(rows, SHIPMENT_UPDATES).coalesce(1).write.mode("append").parquet(folder)


def test_stream_dedupe_is_exactly_once_across_restarts(spark, scratch_dir):
    feed_dir = f"{scratch_dir}/feed"
    first = _feed_rows(0, 30)
    _write_feed(spark, feed_dir, "part1", first + first[:5])  # repeated copies
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    streams.stream_dedupe_updates(spark, feed_dir, out, ckpt)
    _write_feed(spark, feed_dir, "part2", _feed_rows(30, 20) + first[10:12])
    result = streams.stream_dedupe_updates(spark, feed_dir, out, ckpt)  # restart from the checkpoint
    ids = [r.update_id for r in result.collect()]
    assert sorted(ids) == list(range(50))


def test_stream_counts_equal_batch_counts(spark, scratch_dir):
    feed_dir = f"{scratch_dir}/feed"
    rows = _feed_rows(0, 60)
    _write_feed(spark, feed_dir, "part1", rows[:30] + rows[:3])
    daily = streams.stream_daily_delivery_counts(spark, feed_dir, f"{scratch_dir}/d", f"{scratch_dir}/dc")
    _write_feed(spark, feed_dir, "part2", rows[30:])
    daily = streams.stream_daily_delivery_counts(spark, feed_dir, f"{scratch_dir}/d", f"{scratch_dir}/dc")
    latest = streams.stream_latest_status_by_warehouse(spark, feed_dir, f"{scratch_dir}/l", f"{scratch_dir}/lc")
    batch = spark.createDataFrame(rows, SHIPMENT_UPDATES)
    delivered = batch.where("change_type = 'upsert' AND shipment_status = 'delivered'")
    expected = {
        (r.d, r.warehouse_id): (r.n, r.late)
        for r in delivered.groupBy(F.to_date("event_time").alias("d"), "warehouse_id")
        .agg(F.count("*").alias("n"), F.count_if("is_delayed").alias("late"))
        .collect()
    }
    assert {(r.event_date, r.warehouse_id): (r.delivered_updates, r.late_updates) for r in daily.collect()} == expected
    assert sum(r.shipments for r in latest.collect()) == batch.select("shipment_id").distinct().count()


def test_stream_late_arrivals_strictly_over_48_hours(spark, scratch_dir):
    feed_dir = f"{scratch_dir}/feed"
    event = dt.datetime(2027, 1, 1, tzinfo=UTC)
    rows = [
        (1, "S1", "O", "WH-1", "SUP-1", "upsert", "in_transit", None, None, None, None, None, "C", event,
         event + dt.timedelta(hours=48)),
        (2, "S1", "O", "WH-1", "SUP-1", "upsert", "in_transit", None, None, None, None, None, "C", event,
         event + dt.timedelta(hours=49, minutes=30)),
    ]
    _write_feed(spark, feed_dir, "p", rows)
    late = streams.stream_late_arrivals(spark, feed_dir, f"{scratch_dir}/late", f"{scratch_dir}/ck").collect()
    assert [(r.update_id, r.lag_hours) for r in late] == [(2, 49.5)]


def _separable(spark, n=120):
    rows = []
    for i in range(n):
        late = i % 3 == 0
        rows.append((f"S{i:04d}", "EU-West" if i % 2 else "EU-East", "SUP-001" if late else "SUP-002",
                     "low" if late else "high", f"WH-00{i % 2}", "high" if late else "low",
                     "Electronics" if i % 2 else "Packaging", "standard", 0.6 if late else 0.95, 10.0, 100.0,
                     1 if late else 0, 1 if late else 0, 1 + i % 12, 1 if late else 0))
    cols = ("shipment_id string, customer_region string, supplier_id string, reliability_band string, "
            "warehouse_id string, overload_risk_band string, category string, priority string, reliability_score double, "
            "order_quantity double, order_value_eur double, stockout_risk_flag int, warehouse_overload_flag int, "
            "order_month int, delayed_flag int")
    return spark.createDataFrame(rows, cols)
