"""The KPI cube and the monthly figures kept current from the feed, against the reports that read all shipments."""

import datetime as dt
import os
import random
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from delaylens.operators import cube, dashboard, kpis, updates
from delaylens.operators.pattern_sql import LATE_DELIVERY_PATTERNS
from delaylens.plans import jobs, restatement
from delaylens.plans.inputs import base_rows, feed


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_any_selection_is_answered_from_the_cube(spark, source):
    base, table = base_rows(spark, source), jobs.delivery_kpi_cube(spark, source).checkpoint()
    assert table.select("sliced_by").distinct().count() == 64
    whole = table.where("sliced_by = ''").first()
    for r in table.groupBy("sliced_by").agg(*[F.sum(c).alias(c) for c in cube.SUMS]).collect():
        assert [r[c] for c in cube.SUMS] == [whole[c] for c in cube.SUMS]
    rng = random.Random(3)
    values = {c: [r[0] for r in base.select(c).distinct().collect()] for c in cube.SLICERS}
    for size in (0, 1, 2, 3, 6):
        chosen = {c: rng.sample(values[c], min(len(values[c]), 4)) for c in rng.sample(cube.SLICERS, size)}
        assert cube.kpis_from_cube(table, **chosen).collect() == dashboard.sliced_kpis(base, **chosen).collect(), chosen
    nothing = {"category": ["no such category"]}
    assert cube.kpis_from_cube(table, **nothing).first().total_shipments == 0
    with pytest.raises(ValueError, match="carrier"):
        cube.kpis_from_cube(table, carrier=["C1"])


def test_patterns_equal_their_sql(spark, source):
    base = base_rows(spark, source).select(*cube.TRAITS, "shipment_status", "is_delayed")
    base = base.unionByName(base.limit(40).withColumn("carrier", F.lit(None).cast("string")))
    con = duckdb.connect()
    con.register("shipment_base", base.toArrow())
    want = con.execute(LATE_DELIVERY_PATTERNS, {"min_support": 0.02}).fetchall()
    got = cube.late_delivery_patterns(base, 0.02).collect()
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, want)) and len(got) > 100
    assert cube.late_delivery_patterns(base.where("not is_delayed")).isEmpty()


FIGURES = ("total_shipments", "delivered_shipments", "delayed_shipments", "delay_rate_pct", "avg_delay_days", "total_order_value_eur")


def by_recomputing(base, records, days):
    """Every day's changed figures, by building all months anew for each day."""
    months = lambda rows: {r.delivery_month: tuple(r[c] for c in FIGURES) for r in kpis.monthly_delay_trends(rows).collect()}
    known, out = months(base), []
    for day in days:
        captured = records.where(F.col("extracted_at") < F.lit(day + dt.timedelta(days=1)).cast("timestamp"))
        merged = updates.apply_shipment_updates(base, captured)
        month = F.trunc(F.coalesce("promised_delivery_date", "order_date"), "month")
        now = {**dict.fromkeys(known, (0, 0, 0, None, None, Decimal("0.00"))), **months(merged.withColumn("delivery_month", month))}
        out += [(day, m, *f, known.get(m, (None,) * 6)[3]) for m, f in now.items() if known.get(m) != f]
        known = now
    return out, {m: f for m, f in known.items() if f[0]}


def test_restated_months_equal_recomputed_ones(spark, source, scratch_dir):
    base = base_rows(spark, source).checkpoint()
    days = [dt.date(2027, 1, 5) + dt.timedelta(days=i) for i in (0, 1, 4, 30)]
    # captured on four days instead of seventy; order and copies must not matter
    day = F.array(*[F.lit(d) for d in days])[(F.col("update_id") % 4).cast("int")]
    records = feed(spark, source).withColumn("extracted_at", day.cast("timestamp")).checkpoint()
    # the only shipment of a month of its own is cancelled on the third day
    lone = base.limit(1).withColumns({"shipment_id": F.lit("LONE"), "promised_delivery_date": F.lit(dt.date(2031, 5, 5)), "delivery_month": F.lit(dt.date(2031, 5, 1))})
    gone = records.limit(1).withColumns({"shipment_id": F.lit("LONE"), "change_type": F.lit("delete"), "extracted_at": F.lit(days[2]).cast("timestamp")})
    base, records = base.unionByName(lone.select(base.columns)).checkpoint(), records.unionByName(gone).checkpoint()
    want, figures = by_recomputing(base, records, days)

    result = restatement.restate_monthly_kpis(spark, base, records, f"{scratch_dir}/once")
    assert sorted(map(tuple, result.collect()), key=str) == sorted(want, key=str)
    for upto in (1, 2, 2, 4):  # the second day arrives in two halves
        part = records.where(F.col("extracted_at") <= F.lit(days[upto - 1]).cast("timestamp"))
        part = part.where("update_id % 3 > 0 or extracted_at < '2027-01-06'") if upto == 2 else part
        steps = restatement.restate_monthly_kpis(spark, base, part, f"{scratch_dir}/steps")
    assert sorted(steps.collect(), key=str) == sorted(result.collect(), key=str)
    current = {r.delivery_month: tuple(r[c] for c in FIGURES) for r in restatement.current_monthly_figures(spark, f"{scratch_dir}/steps").collect()}
    assert {m: f for m, f in current.items() if f[0]} == figures
