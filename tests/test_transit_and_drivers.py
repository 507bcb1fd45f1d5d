"""Backlog, arrivals, stock transfers, input drift and risk drivers on small made-up rows."""

import datetime as dt
import math
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from delaylens.operators import allocation, explain, features, kpis, transit
from delaylens.plans import training
from delaylens.plans.inputs import mart_rows
from tests.helpers import D, product, shipment, stock, table, warehouse


def test_transfers_serve_urgent_needs_from_the_largest_surplus(spark):
    rows = [stock(wid="WH-1", on_hand=0, reserved=0), stock(wid="WH-2", on_hand=100, reserved=0), stock(wid="WH-3", on_hand=230, reserved=0),
            stock(wid="WH-4", on_hand=500, reserved=380), stock(wid="WH-5", on_hand=151, reserved=None), stock("PRD-2", "WH-1", 900, 0)]
    places = [warehouse(f"WH-{i}") for i in range(1, 6)]
    risk = kpis.inventory_stockout_risk(
        table(spark, "inventory", rows), table(spark, "products", [product(), product("PRD-2")]), table(spark, "warehouses", places))
    moves = {(r.from_warehouse_id, r.to_warehouse_id): r.units for r in allocation.plan_stock_transfers(risk).collect()}
    assert moves == {("WH-4", "WH-1"): 120, ("WH-3", "WH-1"): 30, ("WH-3", "WH-2"): 50}


def test_backlog_counts_each_day_under_way_and_overdue(spark):
    schema = ("warehouse_id string, shipment_status string, ship_date date, promised_delivery_date date, actual_delivery_date date, "
              "order_value_eur decimal(12,2)")
    base = spark.createDataFrame([
        ("A", "delivered", D(2026, 4, 1), D(2026, 5, 1), D(2026, 5, 3), Decimal("7.50")),
        ("A", "in_transit", D(2026, 5, 2), None, None, Decimal("1.00")),
        ("A", "delivered", D(2026, 5, 2), D(2026, 5, 9), D(2026, 5, 2), Decimal("1.00")),
        ("A", "delivered", D(2026, 5, 1), D(2026, 5, 1), None, Decimal("1.00")),
        ("A", "in_transit", D(2026, 5, 3), D(2026, 4, 1), None, None),
        ("B", "in_transit", None, D(2026, 4, 1), None, Decimal("1.00")),
    ], schema)
    got = {(r.warehouse_id, r.day.day): tuple(r)[2:] for r in transit.warehouse_backlog(base, D(2026, 5, 1), D(2026, 5, 3)).collect()}
    nothing = (0, 0, Decimal("0.00"))
    assert got == {("A", 1): (1, 0, Decimal("0.00")), ("A", 2): (2, 1, Decimal("7.50")), ("A", 3): (2, 1, Decimal("0.00")),
                   ("B", 1): nothing, ("B", 2): nothing, ("B", 3): nothing}


def test_arrivals_compare_only_deliveries_that_took_as_long(spark):
    sent = D(2026, 5, 2)  # the helper's ship date
    took = [1, 3, 4, 4, 9]
    rows = [shipment(f"D{i}", f"O{i}", actual=sent + dt.timedelta(n)) for i, n in enumerate(took)]
    rows += [shipment("D8", "O8", actual=sent - dt.timedelta(1)), shipment("D9", "O9", sid="SUP-2", actual=sent + dt.timedelta(30))]
    under_way = {"status": "in_transit", "actual": None}
    rows += [shipment("T1", "P1", promised=sent + dt.timedelta(4), **under_way), shipment("T2", "P2", promised=None, **under_way),
             shipment("T3", "P3", sid="SUP-3", **under_way), {**shipment("T4", "P4", **under_way), "ship_date": None}]
    got = {r.shipment_id: tuple(r)[4:] for r in transit.estimate_arrivals(table(spark, "shipments", rows), sent + dt.timedelta(3)).collect()}
    assert got == {"T1": (3, 4, D(2026, 5, 6), D(2026, 5, 11), 0.25), "T2": (3, 4, D(2026, 5, 6), D(2026, 5, 11), None),
                   "T3": (3, 0, None, None, None), "T4": (None, 0, None, None, None)}


def _shift(known, scored, numeric):
    known, scored = [[v for v in side if v is not None] for side in (known, scored)]
    if not known or not scored:
        return None
    if numeric:
        return max(abs(sum(v <= x for v in known) / len(known) - sum(v <= x for v in scored) / len(scored)) for x in known + scored)
    a, b = Counter(known), Counter(scored)
    return sum(abs(a[v] / len(known) - b[v] / len(scored)) for v in a | b) / 2


def test_drift_equals_brute_force(spark):
    rng = random.Random(5)
    columns = features.CATEGORICAL + features.BASE_NUMERIC
    schema = ", ".join(f"{c} {'string' if c in features.CATEGORICAL else 'double'}" for c in columns)

    def rows(n, low, high):
        return [tuple(None if rng.random() < 0.1 else (str if c in features.CATEGORICAL else float)(rng.randint(low, high)) for c in columns[:-1])
                + (None,) for _ in range(n)]

    known, scored = rows(200, 0, 20), rows(90, 5, 30)
    got = {r.feature: r for r in explain.model_input_drift(spark.createDataFrame(known, schema), spark.createDataFrame(scored, schema)).collect()}
    assert set(got) == set(columns)
    for i, c in enumerate(columns):
        a, b, text = [r[i] for r in known], [r[i] for r in scored], c in features.CATEGORICAL
        assert got[c]["shift"] == pytest.approx(_shift(a, b, not text))
        assert (got[c].known_rows, got[c].scored_rows, got[c].missing_rows) == (200 - a.count(None), 90 - b.count(None), b.count(None))
        assert got[c].unseen_rows == (sum(v is not None and v not in a for v in b) if text else None)


def test_contributions_add_up_to_the_log_odds(spark, data_dir):
    mart = mart_rows(spark, f"{data_dir}/sf0.001")
    rows = training.explain_delay_risk(spark, mart).collect()
    drivers = ("supplier", "warehouse", "inventory", "order")
    assert len(rows) == mart.where(F.col("shipment_status") == "in_transit").count() > 0
    assert len({r.base_log_odds for r in rows}) == 1
    for r in rows:
        parts = [r[f"{d}_contribution"] for d in drivers]
        assert r.base_log_odds + sum(parts) == pytest.approx(math.log(r.probability / (1 - r.probability)), abs=1e-6)
        assert r.main_driver == (drivers[parts.index(max(parts))] if max(parts) > 0 else None)
