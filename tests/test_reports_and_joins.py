"""Rankings, dispatch lag, negative denominators and the plans behind them."""

import pytest

from delaylens.operators import dashboard, enrich, kpis, reports
from delaylens.plans.inputs import base_from, clean_inputs
from tests.helpers import D, order, product, shipment, stock, supplier, table, warehouse


@pytest.fixture(scope="module")
def tables(spark):
    orders = [order("O1", date=D(2026, 5, 1)), order("O2", "PRD-2", "SUP-2", "WH-2", date=D(2026, 4, 20), region=None), order("O3", "PRD-3"), order("O4")]
    shipments = [
        shipment("S1", "O1"), shipment("S2", "O2", pid="PRD-2", sid="SUP-2", wid="WH-2"),
        shipment("S3", "O3", pid="PRD-3", status="in_transit", actual=None, delay=None, late=None, stockout=True),
        shipment("S4", "O4", delay=0, late=False, actual=D(2026, 5, 7)),
    ]
    return {
        "suppliers": table(spark, "suppliers", [supplier(), supplier("SUP-2")]),
        "warehouses": table(spark, "warehouses", [warehouse(), warehouse("WH-2", capacity=-4)]),
        "products": table(spark, "products", [product(), product("PRD-2", "Toys"), product("PRD-3", None)]),
        "inventory": table(spark, "inventory", [stock(), stock("PRD-2", "WH-2", on_hand=50, reorder=-100)]),
        "orders": table(spark, "orders", orders), "shipments": table(spark, "shipments", shipments),
    }


@pytest.fixture(scope="module")
def base(tables):
    return enrich.shipment_base(*(tables[n] for n in ("shipments", "orders", "suppliers", "warehouses", "products", "inventory")))


def test_dispatch_lag_counts_late_deliveries_by_how_they_left(tables, base):
    rows = {r.supplier_id: r for r in kpis.supplier_dispatch_lag(base, tables["suppliers"]).collect()}
    assert tuple(rows["SUP-1"])[3:] == (3, 1.0, 3, 0, 0.0, 0, 1)
    assert tuple(rows["SUP-2"])[3:] == (1, 12.0, 1, 1, 100.0, 1, 0)


def test_region_and_category_keep_null_as_a_value(base):
    rows = {(r.customer_region, r.category): r for r in kpis.region_category_delays(base).collect()}
    assert set(rows) == {("EU-West", "Optics"), (None, "Toys"), ("EU-West", None)}
    assert tuple(rows["EU-West", "Optics"])[2:] == (2, 2, 1, 50.0, 2.0)
    assert tuple(rows["EU-West", None])[2:] == (1, 0, 0, None, None)


def test_rankings_put_null_rates_first_and_break_ties(base):
    ranked = reports.category_ranking(kpis.category_delays(base)).collect()
    assert [r.category for r in ranked] == [None, "Toys", "Optics"]
    assert [r.warehouse_id for r in dashboard.dashboard_warehouse_ranking(kpis.warehouse_bottlenecks(base)).collect()] == ["WH-2", "WH-1"]
    queue = dashboard.dashboard_review_queue(kpis.high_risk_shipments(base))
    assert {"order_date", "category"} <= set(queue.columns)
    assert [r.shipment_id for r in queue.collect()][:2] == ["S1", "S2"]


def test_negative_denominators_give_negative_ratios(tables, base):
    risk = kpis.inventory_stockout_risk(tables["inventory"], tables["products"], tables["warehouses"]).collect()
    assert {r.product_id: r.stock_coverage_ratio for r in risk} == {"PRD-1": 0.5, "PRD-2": -0.5}
    days = {r.warehouse_id: r.utilization_pct for r in kpis.warehouse_daily_utilization(base).collect()}
    assert days == {"WH-1": 3.0, "WH-2": -25.0}


def test_no_kpi_sorts_rows_to_aggregate_them(base, tables):
    risk = kpis.inventory_stockout_risk(tables["inventory"], tables["products"], tables["warehouses"])
    for frame in (kpis.supplier_reliability(base), kpis.warehouse_bottlenecks(base), kpis.supplier_monthly_trends(base),
                  kpis.warehouse_overload_days(base), dashboard.stockout_matrix(risk)):
        assert "SortAggregate" not in frame._jdf.queryExecution().executedPlan().toString()


def test_spark_splits_a_hot_product(spark, data_dir):
    lowered = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.01",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in lowered}
    for k, v in lowered.items():
        spark.conf.set(k, v)
    try:
        tables = clean_inputs(spark, f"{data_dir}/sf0.001")  # not the kept base, whose plan has no joins left
        frame = base_from(tables, tables.shipments).select("shipment_id", "product_name", "on_hand_units")
        frame.collect()
        plan = frame._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert any("skew=true" in line and "[product_id#" in line for line in plan.split("\n") if "SortMergeJoin" in line)
