import datetime as dt
import itertools
import random

from helpers import D, shipment, table
from pyspark.sql import functions as F

from delaylens.operators import features, updates
from delaylens.plans import jobs, training
from delaylens.schemas import SHIPMENT_UPDATES

UTC = dt.timezone.utc


def _rec(uid, sid, t, change="upsert", status="delivered", promised=None, actual=D(2026, 5, 10), delay=3, late=True,
         reason="carrier_delay", carrier="C2", extracted=None):
    event = dt.datetime(2027, 1, 1, tzinfo=UTC) + dt.timedelta(hours=t)
    return (uid, sid, "O", "WH-1", "SUP-1", change, status, promised, actual, delay, late, reason, carrier, event,
            extracted or event + dt.timedelta(minutes=30))


def test_newest_record_wins_and_deletes_remove(spark):
    export = table(spark, "shipments", [
        shipment("S1", "O1", status="in_transit", actual=None, delay=None, late=None),
        shipment("S2", "O2", status="in_transit", actual=None, delay=None, late=None),
        shipment("S3", "O3"),
    ])
    feed = spark.createDataFrame([
        _rec(1, "S1", 1, delay=1),
        _rec(2, "S1", 2, delay=2, promised=D(2026, 5, 8)),
        _rec(3, "S1", 2, delay=5),  # same event time, higher id wins
        _rec(3, "S1", 2, delay=5),  # a repeated copy
        _rec(4, "S2", 1, change="delete", status=None, actual=None, delay=None, late=None, reason=None, carrier=None),
        _rec(5, "S9", 1),  # unknown shipment: ignored
    ], SHIPMENT_UPDATES)
    got = {r.shipment_id: r for r in updates.apply_shipment_updates(export, feed).collect()}
    assert set(got) == {"S1", "S3"}
    assert got["S1"].delay_days == 5 and got["S1"].shipment_status == "delivered" and got["S1"].carrier == "C2"
    assert got["S1"].promised_delivery_date == D(2026, 5, 7)  # the winner has no promised date: kept
    assert got["S3"].carrier == "C1"


def test_feed_order_and_copies_do_not_change_the_merge(spark):
    export = table(spark, "shipments", [shipment(f"S{i}", f"O{i}", status="in_transit", actual=None, delay=None,
                                                 late=None) for i in range(5)])
    rng = random.Random(7)
    recs = [_rec(i, f"S{rng.randrange(5)}", rng.randrange(4), delay=i) for i in range(40)]
    shuffled = recs + recs[:10]
    rng.shuffle(shuffled)
    a = updates.apply_shipment_updates(export, spark.createDataFrame(recs, SHIPMENT_UPDATES).repartition(3))
    b = updates.apply_shipment_updates(export, spark.createDataFrame(shuffled, SHIPMENT_UPDATES).repartition(5))
    assert sorted(a.collect()) == sorted(b.collect())


def test_state_as_of_uses_only_captured_records(spark):
    export = table(spark, "shipments", [shipment("S1", "O1", status="in_transit", actual=None, delay=None, late=None)])
    late_capture = dt.datetime(2027, 2, 1, tzinfo=UTC)
    feed = spark.createDataFrame([_rec(1, "S1", 1, extracted=late_capture)], SHIPMENT_UPDATES)
    early = updates.shipment_state_as_of(export, feed, dt.datetime(2027, 1, 20, tzinfo=UTC)).collect()
    later = updates.shipment_state_as_of(export, feed, dt.datetime(2027, 3, 1, tzinfo=UTC)).collect()
    assert [(r.shipment_status, r.shipments) for r in early] == [("in_transit", 1)]
    assert [(r.shipment_status, r.shipments) for r in later] == [("delivered", 1)]


def _frame(spark, n_pos, n_neg):
    rows = [(f"S{i:05d}", 1) for i in range(n_pos)] + [(f"S{i:05d}", 0) for i in range(n_pos, n_pos + n_neg)]
    return spark.createDataFrame(rows, "shipment_id string, delayed_flag int")


def test_split_sizes_are_exact_stratified_and_stable(spark):
    frame = _frame(spark, 337, 664)
    a = features.stratified_split(frame, bucket_bits=4)
    b = features.stratified_split(frame.repartition(7), bucket_bits=4)
    rows = a.collect()
    test = [r for r in rows if r.split == "test"]
    assert len(rows) == 1001 and len(test) == 251  # ceil(0.25 * 1001)
    # 251 * 337 / 1001 = 84.5 and 251 * 664 / 1001 = 166.5: the tie goes to class 1
    assert sum(r.delayed_flag for r in test) == 85
    assert sorted(rows) == sorted(b.collect())


def test_quotas_largest_remainder():
    assert features._class_quotas({0: 3, 1: 1}, 0.25) == {0: 1, 1: 0}
    assert sum(features._class_quotas({0: 6736, 1: 4507}, 0.25).values()) == 2811


def test_exact_median_matches_brute_force(spark):
    rng = random.Random(3)
    for values in ([1.0, 2.0, 3.0, 4.0], [5.0], [rng.choice([0.0, 1.0]) for _ in range(101)],
                   [rng.gauss(0, 1) for _ in range(500)]):
        df = spark.createDataFrame([(v,) for v in values], "x double")
        s = sorted(values)
        expected = (s[(len(s) - 1) // 2] + s[len(s) // 2]) / 2
        assert abs(features.exact_median(df, "x", accuracy=50) - expected) < 1e-12


def test_rates_are_train_only_and_unseen_keys_get_global(spark):
    train = spark.createDataFrame(
        [("S1", "SUP-001", "WH-001", "Electronics", 1), ("S2", "SUP-002", "WH-002", "Packaging", 0),
         ("S3", "SUP-001", "WH-001", "Electronics", 1)],
        "shipment_id string, supplier_id string, warehouse_id string, category string, delayed_flag int",
    )
    rates = features.historical_delay_rates(train)
    got = {(r.feature, r.key_value): r.delay_rate for r in rates.collect()}
    assert got[("supplier_historical_delay_rate", "SUP-001")] == 1.0
    assert got[("supplier_historical_delay_rate", "SUP-002")] == 0.0
    assert abs(got[("global_delay_rate", None)] - 2 / 3) < 1e-12
    unseen = spark.createDataFrame([("T1", "SUP-404", None, "Electronics")],
                                   "shipment_id string, supplier_id string, warehouse_id string, category string")
    r = features.apply_delay_rates(unseen, rates).first()
    assert abs(r.supplier_historical_delay_rate - 2 / 3) < 1e-12 and abs(r.warehouse_historical_delay_rate - 2 / 3) < 1e-12
    assert r.category_historical_delay_rate == 1.0
    no_global = rates.where(F.col("feature") != "global_delay_rate")
    assert features.apply_delay_rates(unseen, no_global).first().supplier_historical_delay_rate == 0.4


def test_exact_medians_of_several_columns_match_brute_force(spark):
    rng = random.Random(9)
    rows = [(rng.choice([None, rng.randrange(5)]), rng.gauss(3, 2), None) for _ in range(301)]
    df = spark.createDataFrame(rows, "a int, b double, c double")
    got = features.exact_medians(df, ["a", "b", "c"], accuracy=40)
    for i, col in enumerate(["a", "b"]):
        s = sorted(float(r[i]) for r in rows if r[i] is not None)
        assert got[col] == (s[(len(s) - 1) // 2] + s[len(s) // 2]) / 2
    assert got["c"] is None


def test_medians_merge_small_quantile_summaries(spark, monkeypatch):
    sizes, quantiles = [], F.percentile_approx

    def noted(values, shares, accuracy):
        sizes.append(accuracy)
        return quantiles(values, shares, accuracy)

    monkeypatch.setattr(F, "percentile_approx", noted)
    assert features.exact_medians(spark.range(60_000).selectExpr("id * 0.5 as x"), ["x"], most_values=5) == {"x": 14_999.75}
    assert max(sizes) <= 10_000


def test_delay_rates_are_joined_once_and_equal_those_of_training(spark, data_dir, monkeypatch):
    source = f"{data_dir}/sf0.001"
    columns = ["shipment_id", *[name for name, _ in features.RATE_FEATURES]]
    data = training.training_data(spark, source)
    expected = data.train.select(columns).unionByName(data.test.select(columns)).collect()
    joined, apply = [], features.apply_delay_rates
    monkeypatch.setattr(features, "apply_delay_rates", lambda *args, **kwargs: joined.append(1) or apply(*args, **kwargs))
    found = jobs.apply_delay_rates(spark, source).collect()
    assert len(found) > 0 and sorted(found) == sorted(expected)
    assert len(joined) == 1
