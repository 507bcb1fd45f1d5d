"""Loading under the schema's rules (all rows are made up for the tests)."""

import os

import pytest
from pyspark.sql import functions as F

from delaylens.operators import quality
from delaylens.plans import etl, jobs
from delaylens.schemas import TABLES
from delaylens.sources.tables import read_table

GOOD = {
    "suppliers": {"supplier_id": "S1", "supplier_name": "Acme", "country": "Spain", "reliability_score": "0.8", "reliability_band": "High",
                  "standard_lead_time_days": "5", "active_flag": "yes"},
    "warehouses": {"warehouse_id": "W1", "warehouse_name": "Hub", "city": "Metz", "state": "GE", "daily_capacity_units": "10",
                   "storage_capacity_units": "90", "overload_risk_band": "low"},
    "products": {"product_id": "P1", "product_name": "Lens", "category": "Optics", "primary_supplier_id": "S1", "unit_cost_eur": "2.5",
                 "reorder_point": "3", "hazmat_flag": "no"},
    "inventory": {"inventory_id": "I1", "product_id": "P1", "warehouse_id": "W1", "on_hand_units": "9", "reserved_units": "1",
                  "reorder_point": "3", "last_stock_count_date": "2026-11-01"},
    "orders": {"order_id": "O1", "customer_region": "EU", "product_id": "P1", "supplier_id": "S1", "warehouse_id": "W1",
               "order_date": "2026-05-01", "order_quantity": "2", "order_value_eur": "5", "priority": "standard", "order_status": "open"},
    "shipments": {"shipment_id": "H1", "order_id": "O1", "supplier_id": "S1", "warehouse_id": "W1", "product_id": "P1",
                  "ship_date": "2026-05-02", "promised_delivery_date": None, "actual_delivery_date": "2026-05-04", "delay_days": "0",
                  "is_delayed": "false", "delay_reason": None, "carrier": "C", "shipment_status": "delivered", "stockout_flag": "no",
                  "warehouse_overload_flag": "no"},
}


def load(spark, folder, **changes):
    """The report over one good row per table plus, for each table, the good row with the given changes."""
    raw = {}
    for name, spec in TABLES.items():
        rows = [GOOD[name], *({**GOOD[name], **change} for change in changes.get(name, ()))]
        raw[name] = spark.createDataFrame([tuple(r[c] for c in spec.names) for r in rows], ", ".join(f"{c} string" for c in spec.names))
    report = {(r.table_name, r.row_id): r.reasons for r in etl.load_with_quarantine(spark, raw, folder).collect()}
    return report, {name: read_table(spark, f"{folder}/loaded/{name}.parquet") for name in TABLES}


def test_good_rows_are_loaded_whole(spark, scratch_dir):
    report, loaded = load(spark, scratch_dir, suppliers=[{}, {"supplier_name": " Acme\t"}])
    assert report == {} and {n: df.count() for n, df in loaded.items()} == dict.fromkeys(TABLES, 1)


def test_a_rejection_passes_through_three_levels(spark, scratch_dir):
    report, loaded = load(
        spark, scratch_dir,
        suppliers=[{"supplier_id": "S2", "reliability_score": "1.5"}],
        products=[{"product_id": "P2", "primary_supplier_id": "S2"}],
        orders=[{"order_id": "O2", "product_id": "P2"}],
        shipments=[{"shipment_id": "H2", "order_id": "O2"}, {"shipment_id": "H3", "order_id": "O9", "supplier_id": None}],
    )
    assert report == {
        ("suppliers", "S2"): ["reliability_score:range"], ("products", "P2"): ["primary_supplier_id:orphan"],
        ("orders", "O2"): ["product_id:orphan"], ("shipments", "H2"): ["order_id:orphan"],
        ("shipments", "H3"): ["order_id:orphan", "supplier_id:not_null"],
    }
    assert {df.count() for df in loaded.values()} == {1}


def test_every_kind_of_reason(spark, scratch_dir):
    report, _ = load(
        spark, scratch_dir,
        # two copies clean to the same row, but only one of them holds text that cannot be read
        suppliers=[{"supplier_id": "S3", "country": "x" * 81, "reliability_band": "good"}],
        warehouses=[{"warehouse_id": "W2", "daily_capacity_units": "many"}, {"warehouse_id": "W2", "daily_capacity_units": "nan"}],
        inventory=[{"inventory_id": "I2", "reserved_units": "10"}, {"inventory_id": None, "warehouse_id": "W9"}],
        shipments=[{"shipment_id": "H4", "order_id": "O4", "actual_delivery_date": "TBD"}, {"shipment_id": "H4", "order_id": "O5"},
                   {"shipment_id": "H5", "order_id": "O1", "shipment_status": "in_transit"}],
    )
    assert report == {
        ("suppliers", "S3"): ["country:max_length", "reliability_band:allowed_values"],
        ("warehouses", "W2"): ["daily_capacity_units:not_null", "daily_capacity_units:unreadable"],
        ("inventory", "I1"): ["product_id,warehouse_id:duplicate"],
        ("inventory", "I2"): ["product_id,warehouse_id:duplicate", "reserved_exceeds_on_hand"],
        ("inventory", None): ["inventory_id:not_null", "warehouse_id:orphan"],
        ("shipments", "H1"): ["order_id:duplicate"],
        ("shipments", "H4"): ["actual_delivery_date:unreadable", "delivered_without_actual_date", "order_id:orphan", "shipment_id:duplicate"],
        ("shipments", "H5"): ["in_transit_with_outcome", "order_id:duplicate"],
    }


@pytest.mark.parametrize("spoiled", [False, True])
def test_loaded_tables_pass_all_checks_and_no_row_is_lost(spark, data_dir, scratch_dir, spoiled):
    source = os.path.join(data_dir, "sf0.001")
    raw = jobs.raw_tables(spark, source)
    if spoiled:
        raw["products"] = raw["products"].withColumn("unit_cost_eur", F.when(F.crc32("product_id") % 3 > 0, F.col("unit_cost_eur")))
    report = etl.load_with_quarantine(spark, raw, scratch_dir)
    loaded, aside = ({n: read_table(spark, f"{scratch_dir}/{part}/{n}.parquet") for n in TABLES} for part in ("loaded", "set_aside"))
    assert quality.check_column_constraints(loaded).where("violations > 0").isEmpty()
    assert quality.check_row_invariants(loaded["inventory"], loaded["shipments"]).where("violations > 0").isEmpty()
    assert quality.check_alternate_keys(loaded["inventory"], loaded["shipments"]).where("duplicate_keys > 0").isEmpty()
    assert quality.check_unique_keys(loaded).where("not passed").isEmpty() and quality.check_foreign_keys(loaded).where("not passed").isEmpty()
    for name, clean in jobs.typed_inputs(spark, source).as_dict().items():
        if not (spoiled and name == "products"):
            both = loaded[name].unionByName(aside[name].drop("reasons"))
            assert both.exceptAll(clean).isEmpty() and clean.exceptAll(both).isEmpty()
    assert report.count() == sum(df.select(TABLES[n].key).distinct().count() for n, df in aside.items()) > 0
    assert not spoiled or aside["shipments"].count() > loaded["shipments"].count() > 0
