"""Physical plans: no Python UDFs anywhere, top-k as TakeOrderedAndProject, no extra fact shuffle."""

import os
import re

import pytest
from pyspark.sql import functions as F

from delaylens.operators import kpis
from delaylens.operators.cleaning import cleaned_text, repair_delay_labels
from delaylens.plans import jobs
from delaylens.plans.inputs import base_from, clean_inputs
from delaylens.schemas import TABLES
from delaylens.sources.tables import read_raw_table

LAZY_JOBS = [
    "shipment_base", "shipment_mart", "flag_order_stockouts", "derive_order_fields", "rule_based_delay_risk",
    "delivery_overview", "supplier_reliability", "warehouse_bottlenecks", "inventory_stockout_risk",
    "monthly_delay_trends", "category_delays", "delay_reason_shares", "high_risk_shipments",
    "carrier_delay_performance", "carrier_monthly_trends", "supplier_monthly_trends", "warehouse_daily_utilization",
    "warehouse_overload_days", "approx_delay_quantiles", "approx_distinct_products", "rule_risk_calibration",
    "region_on_time", "priority_delays", "worst_suppliers", "warehouse_ranking", "replenishment_queue",
    "top_delay_reasons", "shipment_review_queue", "supplier_risk_segments", "supplier_delay_contribution",
    "inventory_risk_summary", "slicer_months", "slicer_suppliers", "slicer_warehouses", "slicer_categories",
    "sliced_kpis", "supplier_segment_counts", "stockout_matrix", "risk_cards", "risk_by_priority",
    "check_table_shape", "check_unique_keys", "check_foreign_keys", "check_non_negative",
    "check_column_constraints", "check_row_invariants", "check_alternate_keys", "table_row_counts",
    "orphan_counts", "audit_delay_labels", "audit_stored_labels", "reconcile_base_rows",
    "duplicate_base_shipments", "raw_delay_profile", "raw_top_reasons", "clean_shipments", "clean_orders",
    "repair_delay_labels", "impute_promised_dates", "shipment_state_as_of", "refreshed_delivery_overview",
    "feed_lag_profile", "modeling_frame",
]
TOP_K = ["worst_suppliers", "replenishment_queue", "top_delay_reasons", "shipment_review_queue", "raw_top_reasons"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_udfs(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)


@pytest.mark.parametrize("name", TOP_K)
def test_top_k_is_take_ordered(spark, folder, name):
    assert "TakeOrderedAndProject" in _plan(getattr(jobs, name)(spark, folder))


def test_fact_join_reuses_the_cleaning_shuffle(spark, folder):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tables = clean_inputs(spark, folder)
        plan = _plan(kpis.delivery_overview(base_from(tables, repair_delay_labels(tables.shipments), with_inventory=False)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # The facts are shuffled once each, on their cleaned order_id, and the join on order_id adds no exchange.
    assert len(re.findall(r"Exchange hashpartitioning\(order_id", plan)) == 0
    assert re.search(r"SortMergeJoin \[order_id#\d+\], \[order_id#\d+\], Inner", plan)
    assert len(re.findall(r"Exchange hashpartitioning\(CASE WHEN NOT trim\(order_id", plan)) == 2


def test_one_shuffle_brings_product_and_stock(spark, folder):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tables = clean_inputs(spark, folder)
        plan = _plan(base_from(tables, repair_delay_labels(tables.shipments)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert not re.search(r"Exchange hashpartitioning\(product_id#\d+, warehouse_id", plan)


REPORT_COLUMNS = {
    "delivery_overview": {"shipment_status", "is_delayed", "delay_days", "order_value_eur"},
    "priority_delays": {"shipment_status", "is_delayed", "delay_days", "priority"},
    "slicer_months": {"delivery_month"},
}


@pytest.mark.parametrize("name", REPORT_COLUMNS)
def test_reports_scan_only_their_columns_of_one_table(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert [set(re.findall(r"(\w+):", scan)) for scan in scans] == [REPORT_COLUMNS[name]]
    assert "Join" not in plan


def test_changed_exports_are_cleaned_again(spark, scratch_dir, folder):
    for name in ("suppliers", "warehouses", "products", "inventory", "purchase_orders", "shipments"):
        rows = spark.read.parquet(f"{folder}/{name}.parquet")
        rows.write.parquet(f"{scratch_dir}/{name}.parquet")
    before = jobs.delivery_overview(spark, scratch_dir).first()
    assert jobs.delivery_overview(spark, scratch_dir).first() == before == jobs.delivery_overview(spark, folder).first()
    more = spark.read.parquet(f"{folder}/shipments.parquet").limit(5).withColumn("shipment_id", F.concat(F.lit("NEW-"), "shipment_id"))
    more.write.mode("append").parquet(f"{scratch_dir}/shipments.parquet")
    assert jobs.delivery_overview(spark, scratch_dir).first().total_shipments == before.total_shipments + 5


def test_cleaning_trims_each_value_once(spark, folder):
    plan = _plan(cleaned_text(read_raw_table(spark, folder, "shipments"), TABLES["shipments"]))
    assert plan.count("trim(") == len(TABLES["shipments"].columns)
