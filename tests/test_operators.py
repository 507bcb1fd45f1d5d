from pyspark.sql import functions as F

from helpers import D, order, product, shipment, stock, supplier, table, warehouse

from delaylens.operators import cleaning, dashboard, enrich, kpis, quality, reports


def _dims(spark):
    return (
        table(spark, "suppliers", [supplier()]),
        table(spark, "warehouses", [warehouse()]),
        table(spark, "products", [product()]),
    )


def _base(spark, shipments, orders, inventory=()):
    sup, wh, prod = _dims(spark)
    return enrich.shipment_base(
        table(spark, "shipments", shipments),
        table(spark, "orders", orders),
        sup,
        wh,
        prod,
        table(spark, "inventory", list(inventory)),
    )


def test_overview_of_no_shipments_is_one_row(spark):
    row = kpis.delivery_overview(_base(spark, [], [])).collect()
    assert len(row) == 1
    r = row[0]
    assert (r.total_shipments, r.delivered_shipments, r.delayed_shipments) == (0, 0, 0)
    assert r.on_time_delivery_rate_pct is None and r.avg_delay_days is None and r.total_order_value_eur is None


def test_null_label_is_in_neither_rate(spark):
    ships = [shipment("S1", "O1", late=True), shipment("S2", "O2", late=False, delay=-1), shipment("S3", "O3", late=None)]
    orders = [order("O1"), order("O2"), order("O3")]
    r = kpis.delivery_overview(_base(spark, ships, orders)).first()
    assert r.on_time_delivery_rate_pct == 33.33 and r.delayed_delivery_rate_pct == 33.33
    assert r.avg_delivery_variance_days == 1.0  # (2 - 1 + 2) / 3


def test_base_keeps_shipment_without_stock_and_drops_one_without_order(spark):
    ships = [shipment("S1", "O1"), shipment("S2", "O-missing")]
    base = _base(spark, ships, [order("O1")]).collect()
    assert [r.shipment_id for r in base] == ["S1"]
    assert base[0].available_units is None and base[0].below_reorder_point_flag is False
    assert base[0].delivery_month == D(2026, 5, 1)


def test_mart_keeps_shipment_without_order(spark):
    sup, wh, prod = _dims(spark)
    mart = enrich.shipment_mart(
        table(spark, "shipments", [shipment("S1", "O-missing", promised=None)]),
        table(spark, "orders", [order("O1")]),
        sup,
        wh,
        prod,
    ).collect()
    assert len(mart) == 1 and mart[0].order_date is None and mart[0].delivery_month is None


def test_stock_risk_levels_and_coverage(spark):
    rows = [stock(pid=f"P{i}", on_hand=h, reorder=100) for i, h in enumerate([100, 101, 150, 151])]
    rows += [stock(pid="Z0", on_hand=0, reorder=0), stock(pid="Z1", on_hand=1, reorder=0)]
    prods = [product(pid=r["product_id"]) for r in rows]
    out = kpis.inventory_stockout_risk(table(spark, "inventory", rows), table(spark, "products", prods),
                                       table(spark, "warehouses", [warehouse()]))
    got = {r.product_id: (r.stockout_risk_level, r.stock_coverage_ratio) for r in out.collect()}
    assert got == {"P0": ("high", 1.0), "P1": ("medium", 1.01), "P2": ("medium", 1.5), "P3": ("low", 1.51),
                   "Z0": ("high", None), "Z1": ("low", None)}


def test_high_risk_levels(spark):
    ships = [
        shipment("S6", "O6", delay=6),
        shipment("S7", "O7", delay=7),
        shipment("SN", "ON", delay=None),
        shipment("ST", "OT", status="in_transit", actual=None, delay=None, late=None, stockout=True),
        shipment("SQ", "OQ", status="in_transit", actual=None, delay=None, late=None),
    ]
    orders = [order(o) for o in ("O6", "O7", "ON", "OT", "OQ")]
    got = {r.shipment_id: r.risk_level for r in kpis.high_risk_shipments(_base(spark, ships, orders)).collect()}
    assert got == {"S6": "high", "S7": "critical", "SN": "high", "ST": "medium"}


def test_supplier_segments_on_rounded_score(spark):
    rel = spark.createDataFrame(
        [(f"S{i}", 40, 1, 5, s) for i, s in enumerate([54.99, 55.0, 69.99, 70.0, None])],
        "supplier_id string, delivered_shipments long, delayed_shipments long, total_shipments long, "
        "supplier_reliability_score_pct double",
    )
    got = [(r.supplier_id, r.supplier_risk_segment) for r in dashboard.supplier_risk_segments(rel).collect()]
    assert got == [("S0", "High Risk"), ("S1", "Watchlist"), ("S2", "Watchlist"), ("S3", "Stable"), ("S4", "Stable")]


def test_blended_score_is_exact(spark):
    # 2 of 3 on time, score 0.8: (0.7 * 2/3 + 0.3 * 0.8) * 100 = 70.6666... -> 70.67
    ships = [shipment("S1", "O1", late=False, delay=0), shipment("S2", "O2", late=False, delay=0), shipment("S3", "O3")]
    r = kpis.supplier_reliability(_base(spark, ships, [order("O1"), order("O2"), order("O3")])).first()
    assert r.supplier_reliability_score_pct == 70.67 and r.on_time_delivery_rate_pct == 66.67


def test_in_transit_only_supplier_sorts_last(spark):
    rel = spark.createDataFrame(
        [("A", 0, 0, None), ("B", 10, 1, 80.0), ("C", 10, 5, 60.0)],
        "supplier_id string, delivered_shipments long, delayed_shipments long, supplier_reliability_score_pct double",
    ).withColumn("total_shipments", F.lit(1))
    assert [r.supplier_id for r in reports.worst_suppliers(rel).collect()] == ["C", "B", "A"]


def test_repair_fixes_label_and_is_idempotent(spark):
    # Delivered 2 days late but stored as -1 and on time (the classic stale label).
    ships = table(spark, "shipments", [
        shipment("S1", "O1", delay=-1, late=False, reason="carrier_delay"),
        shipment("S2", "O2", status="in_transit", delay=3, late=True, reason="x"),
        shipment("S3", "O3", promised=None, delay=4, late=False),
        shipment("S4", "O4", promised=D(2026, 5, 9), delay=5, late=True, reason="r"),
    ])
    assert quality.audit_delay_labels(ships).first()[0] == 3
    once = cleaning.repair_delay_labels(ships)
    twice = cleaning.repair_delay_labels(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert quality.audit_delay_labels(once).first()[0] == 0
    got = {r.shipment_id: (r.delay_days, r.is_delayed, r.delay_reason, r.actual_delivery_date) for r in once.collect()}
    assert got["S1"] == (2, True, "carrier_delay", D(2026, 5, 9))
    assert got["S2"] == (None, None, None, None)
    assert got["S3"] == (4, True, None, D(2026, 5, 9))
    assert got["S4"] == (0, False, None, D(2026, 5, 9))


def test_audits_treat_null_labels_differently(spark):
    ships = table(spark, "shipments", [shipment("S1", "O1", delay=2, late=None)])
    assert quality.audit_delay_labels(ships).first()[0] == 0
    assert quality.audit_stored_labels(ships).first()[0] == 1


def test_impute_promised_dates(spark):
    ships = table(spark, "shipments", [
        shipment("S1", "O1", promised=None, actual=D(2026, 5, 8), delay=0, late=False, reason="r"),
        shipment("S2", "O2", promised=None, actual=None, delay=3, late=True, reason="r"),
    ])
    once = cleaning.impute_promised_dates(ships)
    got = {r.shipment_id: (r.promised_delivery_date, r.delay_days, r.is_delayed, r.delay_reason) for r in once.collect()}
    assert got["S1"] == (D(2026, 5, 7), 1, True, "r")
    assert got["S2"] == (D(2026, 5, 7), None, None, None)
    assert sorted(cleaning.impute_promised_dates(once).collect()) == sorted(once.collect())


def test_rule_risk_is_capped_and_null_safe(spark):
    ships = [shipment("S1", "O1", stockout=True, overload=True), shipment("S2", "O2")]
    orders = [order("O1", date=D(2026, 11, 3)), order("O2", date=D(2026, 3, 3))]
    got = {r.shipment_id: r.delay_risk for r in enrich.rule_based_delay_risk(_base(spark, ships, orders)).collect()}
    # S2: 0.05 + 0.55 * 0.2 + 0.02 = 0.18; S1 adds 0.05 (November) + 0.16 + 0.12 = 0.51
    assert got == {"S1": 0.51, "S2": 0.18}


def test_delay_reason_shares_keep_null_reason(spark):
    ships = [shipment("S1", "O1", reason="carrier_delay"), shipment("S2", "O2", reason=None),
             shipment("S3", "O3", reason=None, delay=4)]
    base = _base(spark, ships, [order("O1"), order("O2"), order("O3")])
    got = {r.delay_reason: (r.delayed_shipments, r.share_of_delays_pct, r.avg_delay_days)
           for r in kpis.delay_reason_shares(base).collect()}
    assert got == {"carrier_delay": (1, 33.33, 2.0), None: (2, 66.67, 3.0)}


def test_top_k_plans_as_take_ordered(spark):
    ships = [shipment("S1", "O1")]
    base = _base(spark, ships, [order("O1")])
    plan = reports.shipment_review_queue(kpis.high_risk_shipments(base))._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_foreign_key_check_reports_orphans(spark):
    raw = {
        "suppliers": table(spark, "suppliers", [supplier("SUP-001")]),
        "warehouses": table(spark, "warehouses", [warehouse()]),
        "products": table(spark, "products", [product(supplier_id="SUP-999")]),
        "inventory": table(spark, "inventory", []),
        "orders": table(spark, "orders", []),
        "shipments": table(spark, "shipments", []),
    }
    rows = {(r.child_table, r.child_column): r for r in quality.check_foreign_keys(raw).collect()}
    bad = rows[("products", "primary_supplier_id")]
    assert bad.violating_rows == 1 and bad.examples == ["SUP-999"] and not bad.passed
