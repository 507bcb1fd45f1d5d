"""Late batches, replaced files and restarts of the change feed (all records are made up for the tests)."""

import datetime as dt
import glob
import shutil
from pathlib import Path

from delaylens.plans import jobs
from delaylens.schemas import SHIPMENT_UPDATES
from delaylens.streaming import feed as streams

UTC = dt.timezone.utc
NEW, OLD = dt.datetime(2027, 3, 1, tzinfo=UTC), dt.datetime(2027, 1, 20, tzinfo=UTC)


def record(i, captured, lag_hours=1, status="delivered", shipment=None):
    return (i, shipment or f"S{i}", "O", "WH-1", "SUP-1", "upsert", status, None, None, 2, True, None, "C",
            captured - dt.timedelta(hours=lag_hours), captured)


def write(spark, folder, rows):
    spark.createDataFrame(rows, SHIPMENT_UPDATES).coalesce(1).write.mode("append").parquet(folder)


def test_records_captured_long_before_the_newest_one_count(spark, scratch_dir):
    feed = f"{scratch_dir}/feed"
    write(spark, feed, [record(1, NEW), record(2, NEW, 50)])
    names = ("stream_dedupe_updates", "stream_late_arrivals", "stream_daily_delivery_counts", "stream_latest_status_by_warehouse")

    def run(name):
        return getattr(streams, name)(spark, feed, f"{scratch_dir}/{name}/out", f"{scratch_dir}/{name}/state").collect()

    for name in names:
        run(name)
    write(spark, feed, [record(3, OLD), record(4, OLD, 60), record(1, NEW)])
    seen, late, daily, latest = map(run, names)
    assert sorted(r.update_id for r in seen) == [1, 2, 3, 4]
    assert sorted(r.update_id for r in late) == [2, 4]
    assert sum(r.delivered_updates for r in daily) == 4
    assert [(r.latest_state, r.shipments) for r in latest] == [("delivered", 4)]


def test_a_replaced_feed_is_read_again_and_a_grown_one_goes_on(spark, scratch_dir):
    source = f"{scratch_dir}/source"
    feed = f"{source}/shipment_updates.parquet"
    write(spark, feed, [record(1, NEW)])
    assert jobs.stream_dedupe_updates(spark, source).count() == 1
    write(spark, feed, [record(2, NEW)])
    assert jobs.stream_dedupe_updates(spark, source).count() == 2
    spark.createDataFrame([record(i, NEW) for i in range(5, 12)], SHIPMENT_UPDATES).coalesce(1).write.parquet(f"{scratch_dir}/new")
    new, old = (Path(min(glob.glob(f"{folder}/part-*"))) for folder in (f"{scratch_dir}/new", feed))
    shutil.copyfile(new, old)
    shutil.copyfile(new.with_name(f".{new.name}.crc"), old.with_name(f".{old.name}.crc"))
    assert jobs.stream_dedupe_updates(spark, source).count() == 8
    assert jobs.stream_dedupe_updates(spark, source).count() == 8
