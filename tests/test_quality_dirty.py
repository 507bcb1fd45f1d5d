"""Checks and gates on tables with planted defects (all rows are made up for the tests)."""

import pytest
from helpers import D, order, product, shipment, stock, supplier, table, warehouse
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from delaylens.operators import cleaning, enrich, kpis, quality
from delaylens.plans import etl
from delaylens.schemas import TABLES
from delaylens.sources.tables import read_raw_tables


def _typed_tables(spark):
    return {
        "suppliers": table(spark, "suppliers", [supplier("SUP-1", score="1.200", band="gold"), supplier("SUP-2")]),
        "warehouses": table(spark, "warehouses", [warehouse("WH-1", band="extreme", capacity=0)]),
        "products": table(spark, "products", [product(cost="-1.00"), product("PRD-2", category=None)]),
        "inventory": table(spark, "inventory", [stock(on_hand=5, reserved=9), stock("PRD-2", on_hand=5, reserved=1)]),
        "orders": table(spark, "orders", [order("O1", qty=0, priority="asap"), order("O2", pid="PRD-404")]),
        "shipments": table(spark, "shipments", [
            shipment("S1", "O1", actual=None),
            shipment("S2", "O2", status="in_transit", actual=None, delay=3, late=None),
            shipment("S" + "9" * 40, "O9", carrier="x" * 81),
        ]),
    }


def test_column_constraints_find_planted_defects(spark):
    report = {(r.table_name, r.column_name, r.rule): r.violations
              for r in quality.check_column_constraints(_typed_tables(spark)).collect()}
    assert len(report) == 95
    assert report[("suppliers", "reliability_score", "range")] == 1
    assert report[("suppliers", "reliability_band", "allowed_values")] == 1
    assert report[("warehouses", "daily_capacity_units", "range")] == 1
    assert report[("products", "unit_cost_eur", "range")] == 1
    assert report[("products", "category", "not_null")] == 1
    assert report[("orders", "order_quantity", "range")] == 1
    assert report[("orders", "priority", "allowed_values")] == 1
    assert report[("shipments", "shipment_id", "max_length")] == 1
    assert report[("shipments", "carrier", "max_length")] == 1
    assert ("shipments", "promised_delivery_date", "not_null") not in report


def test_row_invariants_and_non_negative(spark):
    t = _typed_tables(spark)
    inv = {r.rule_name: r.violations for r in quality.check_row_invariants(t["inventory"], t["shipments"]).collect()}
    assert inv == {"reserved_exceeds_on_hand": 1, "delivered_without_actual_date": 1, "in_transit_with_outcome": 1}
    neg = {(r.table_name, r.column_name): r.negative_values for r in quality.check_non_negative(t).collect()}
    assert len(neg) == 11 and neg[("products", "unit_cost_eur")] == 1 and sum(neg.values()) == 1


def test_orphans_and_alternate_keys(spark):
    t = _typed_tables(spark)
    t["inventory"] = t["inventory"].unionByName(t["inventory"].limit(1))
    orphans = {r.check_name: r.invalid_rows for r in quality.orphan_counts(t).collect()}
    assert orphans["orders_missing_product"] == 1 and orphans["shipments_missing_order"] == 1
    assert len(orphans) == 7
    alt = {r.table_name: r.duplicate_keys for r in quality.check_alternate_keys(t["inventory"], t["shipments"]).collect()}
    assert alt == {"inventory": 1, "shipments": 0}


def _raw_text(spark, typed):
    """Render typed tables back as all-text raw exports."""
    return {n: df.select([df[c].cast("string").alias(c) for c in df.columns]) for n, df in typed.items()}


def test_source_gate_raises_on_duplicate_keys_and_missing_columns(spark):
    raw = _raw_text(spark, _typed_tables(spark))
    raw["suppliers"] = raw["suppliers"].unionByName(raw["suppliers"].limit(1))
    report = quality.validate_sources(spark, raw)
    rows = {(r.check_name, r.table_name, r.column_name): r for r in report.collect()}
    assert len(rows) == 22
    assert rows[("unique_key", "suppliers", "supplier_id")].violations == 1
    assert rows[("foreign_key", "orders", "product_id")].examples == ["PRD-404"]
    with pytest.raises(quality.SourceValidationError):
        quality.gate(report, "source validation")
    raw["warehouses"] = raw["warehouses"].drop("city")
    rows = quality.validate_sources(spark, raw).collect()
    assert len(rows) == 22
    shape = {r.table_name: r for r in rows if r.check_name == "shape"}
    assert shape["warehouses"].examples == ["city"] and not shape["warehouses"].passed


def test_csv_export_round_trip_and_strict_load(spark, scratch_dir):
    typed = _typed_tables(spark)
    typed["products"] = table(spark, "products", [product(), product("PRD-2")])
    raw = _raw_text(spark, typed)
    etl.export_raw_csv(raw, scratch_dir)
    back = read_raw_tables(spark, scratch_dir, fmt="csv")
    for name in TABLES:
        assert back[name].columns == TABLES[name].names
        assert back[name].count() == raw[name].count()
        assert all(file.endswith(".csv.gz") for file in back[name].inputFiles())
    counts = {r.table_name: r.row_count for r in etl.load_typed_tables(spark, scratch_dir, f"{scratch_dir}/typed").collect()}
    assert counts["shipments"] == 3
    bad = {**raw, "orders": raw["orders"].withColumn("order_date", raw["orders"]["order_id"])}
    etl.export_raw_csv(bad, f"{scratch_dir}/bad")
    with pytest.raises(Exception):
        etl.load_typed_tables(spark, f"{scratch_dir}/bad", f"{scratch_dir}/typed_bad").collect()


def test_normalize_orders_fails_on_unreadable_order(spark):
    orders = table(spark, "orders", [order("O1"), {**order("O2"), "order_quantity": None}])
    with pytest.raises(cleaning.UnreadableOrdersError):
        cleaning.normalize_orders(orders)


def test_clean_table_merges_rows_equal_after_cleaning(spark):
    raw = spark.createDataFrame(
        [("SUP-1", "Acme", " Spain", "0.800", "Medium\t", "5", "yes"),
         ("SUP-1 ", "Acme", "Spain", "0.8000", "medium", "5.0", "Y"),
         ("SUP-2", "Acme", "nan", "x", " LOW ", "2.5", "t")],
        ",".join(f"{c} string" for c in TABLES["suppliers"].names),
    )
    rows = sorted(cleaning.clean_table(raw, "suppliers").collect())
    assert len(rows) == 2
    assert rows[0].supplier_id == "SUP-1" and rows[0].reliability_band == "medium" and rows[0].active_flag is True
    assert rows[1].country is None and rows[1].reliability_score is None
    assert rows[1].standard_lead_time_days is None and rows[1].active_flag is None and rows[1].reliability_band == "low"


statuses = st.sampled_from(["delivered", "in_transit", "returned"])
labels = st.sampled_from([True, False, None])
delays = st.one_of(st.none(), st.integers(-5, 15))
dates = st.one_of(st.none(), st.dates(min_value=D(2026, 1, 1), max_value=D(2026, 12, 31)))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(statuses, labels, delays, dates, dates), min_size=0, max_size=12))
def test_repair_is_idempotent_and_audit_clean(spark, rows):
    ships = table(spark, "shipments", [
        shipment(f"S{i}", f"O{i}", status=s, late=lab, delay=d, promised=p, actual=a, reason="r")
        for i, (s, lab, d, p, a) in enumerate(rows)
    ])
    once = cleaning.repair_delay_labels(ships)
    assert sorted(cleaning.repair_delay_labels(once).collect()) == sorted(once.collect())
    assert quality.audit_delay_labels(once).first()[0] == 0


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(statuses, labels, delays, st.sampled_from(["SUP-1", "SUP-2"])), min_size=0, max_size=12))
def test_grouped_counts_sum_to_overview(spark, rows):
    ships = table(spark, "shipments", [
        shipment(f"S{i}", f"O{i}", status=s, late=lab, delay=d, sid=sid) for i, (s, lab, d, sid) in enumerate(rows)
    ])
    orders = table(spark, "orders", [order(f"O{i}") for i in range(len(rows))])
    base = enrich.shipment_base(ships, orders, table(spark, "suppliers", [supplier("SUP-1"), supplier("SUP-2")]),
                                table(spark, "warehouses", [warehouse()]), table(spark, "products", [product()]), None)
    overview = kpis.delivery_overview(base).first()
    per_supplier = kpis.supplier_reliability(base).collect()
    assert sum(r.total_shipments for r in per_supplier) == overview.total_shipments == len(rows)
    assert sum(r.delayed_shipments for r in per_supplier) == overview.delayed_shipments
    shares = kpis.delay_reason_shares(base).collect()
    assert sum(r.delayed_shipments for r in shares) == overview.delayed_shipments
