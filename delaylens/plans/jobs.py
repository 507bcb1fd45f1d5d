"""Ready-to-run jobs: each takes a SparkSession and the folder holding the raw tables.

These are the entry points a scheduler calls. Each reads the tables it needs
from `source_dir`, cleans them, and returns the result DataFrame lazily (gates
that must fail a run evaluate their small reports eagerly).

Reports read the kept typed tables and the kept shipment base, so the first job
after new exports arrive cleans and joins them and later ones scan only the
columns they need. Checks of raw values read the exports themselves.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.operators import allocation, cleaning, cube, dashboard, enrich, explain, features, kpis, models, quality, reports, transit, updates
from delaylens.plans import etl, restatement, training
from delaylens.plans.inputs import (
    base_from,
    base_rows,
    clean_shipments_only,
    feed,
    mart_rows,
    raw_tables,
    source_state,
    typed_inputs,
)
from delaylens.sources.tables import read_raw_tables_if_present, read_table, table_path, work_dir, write_table
from delaylens.streaming import feed as streams


# ---------------------------------------------------------------- cleaning


def clean_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed_inputs(spark, source_dir, "suppliers").suppliers


def clean_warehouses(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed_inputs(spark, source_dir, "warehouses").warehouses


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed_inputs(spark, source_dir, "products").products


def clean_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed_inputs(spark, source_dir, "inventory").inventory


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed_inputs(spark, source_dir, "orders").orders


def clean_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_shipments_only(spark, source_dir)


def repair_delay_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.repair_delay_labels(clean_shipments_only(spark, source_dir))


def impute_promised_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.impute_promised_dates(clean_shipments_only(spark, source_dir))


def normalize_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.normalize_orders(clean_orders(spark, source_dir))


# ---------------------------------------------------------------- quality


def check_table_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_table_shape(spark, read_raw_tables_if_present(spark, source_dir))


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_unique_keys(raw_tables(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_foreign_keys(raw_tables(spark, source_dir))


def validate_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    report = quality.validate_sources(spark, read_raw_tables_if_present(spark, source_dir))
    return quality.gate(report, "source validation")


def check_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_non_negative(typed_inputs(spark, source_dir).as_dict())


def check_column_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_column_constraints(typed_inputs(spark, source_dir).as_dict())


def check_row_invariants(spark: SparkSession, source_dir: str) -> DataFrame:
    t = typed_inputs(spark, source_dir, "inventory", "shipments")
    return quality.check_row_invariants(t.inventory, t.shipments)


def check_alternate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    t = typed_inputs(spark, source_dir, "inventory", "shipments")
    return quality.check_alternate_keys(t.inventory, t.shipments)


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.table_row_counts(typed_inputs(spark, source_dir).as_dict())


def orphan_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_counts(typed_inputs(spark, source_dir).as_dict())


def audit_delay_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.audit_delay_labels(clean_shipments_only(spark, source_dir))


def audit_stored_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.audit_stored_labels(clean_shipments_only(spark, source_dir))


def reconcile_base_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.reconcile_base_rows(clean_shipments_only(spark, source_dir), base_rows(spark, source_dir))


def duplicate_base_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_base_shipments(base_rows(spark, source_dir))


def operational_sanity(spark: SparkSession, source_dir: str, min_rows: int = 10000) -> DataFrame:
    return quality.operational_sanity(impute_promised_dates(spark, source_dir), min_rows=min_rows)


def raw_delay_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.raw_delay_profile(clean_shipments_only(spark, source_dir))


def raw_top_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.raw_top_reasons(clean_shipments_only(spark, source_dir))


# ---------------------------------------------------------------- enrichment


def shipment_base(spark: SparkSession, source_dir: str) -> DataFrame:
    return base_rows(spark, source_dir)


def shipment_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return mart_rows(spark, source_dir)


def flag_order_stockouts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = typed_inputs(spark, source_dir, "orders", "inventory")
    return enrich.flag_order_stockouts(t.orders, t.inventory)


def derive_order_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    t = typed_inputs(spark, source_dir, "orders", "products", "shipments")
    return enrich.derive_order_fields(t.orders, t.products, cleaning.repair_delay_labels(t.shipments))


def rule_based_delay_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrich.rule_based_delay_risk(base_rows(spark, source_dir))


# ---------------------------------------------------------------- KPIs


def delivery_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.delivery_overview(base_rows(spark, source_dir))


def supplier_reliability(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.supplier_reliability(base_rows(spark, source_dir))


def warehouse_bottlenecks(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.warehouse_bottlenecks(base_rows(spark, source_dir))


def inventory_stockout_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    t = typed_inputs(spark, source_dir, "inventory", "products", "warehouses")
    return kpis.inventory_stockout_risk(t.inventory, t.products, t.warehouses)


def monthly_delay_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.monthly_delay_trends(base_rows(spark, source_dir))


def category_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.category_delays(base_rows(spark, source_dir))


def delay_reason_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.delay_reason_shares(base_rows(spark, source_dir))


def high_risk_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.high_risk_shipments(base_rows(spark, source_dir))


def carrier_delay_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.carrier_delay_performance(base_rows(spark, source_dir))


def supplier_monthly_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.supplier_monthly_trends(base_rows(spark, source_dir))


def warehouse_daily_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.warehouse_daily_utilization(base_rows(spark, source_dir))


def approx_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.approx_delay_quantiles(base_rows(spark, source_dir))


def approx_distinct_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.approx_distinct_products(clean_orders(spark, source_dir))


def rule_risk_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.rule_risk_calibration(base_rows(spark, source_dir))


# ---------------------------------------------------------------- reports


def region_on_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.region_on_time(base_rows(spark, source_dir))


def priority_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.priority_delays(base_rows(spark, source_dir))


def worst_suppliers(spark: SparkSession, source_dir: str, min_delivered: int = 0, limit: int | None = 25) -> DataFrame:
    return reports.worst_suppliers(supplier_reliability(spark, source_dir), min_delivered, limit)


def warehouse_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.warehouse_ranking(warehouse_bottlenecks(spark, source_dir))


def replenishment_queue(spark: SparkSession, source_dir: str, limit: int | None = 50) -> DataFrame:
    return reports.replenishment_queue(inventory_stockout_risk(spark, source_dir), limit)


def top_delay_reasons(spark: SparkSession, source_dir: str, limit: int | None = 10) -> DataFrame:
    return reports.top_delay_reasons(delay_reason_shares(spark, source_dir), limit)


def shipment_review_queue(spark: SparkSession, source_dir: str, limit: int | None = 50) -> DataFrame:
    return reports.shipment_review_queue(high_risk_shipments(spark, source_dir), limit)


# ---------------------------------------------------------------- dashboard


def supplier_risk_segments(spark: SparkSession, source_dir: str, min_delivered: int = 30) -> DataFrame:
    return dashboard.supplier_risk_segments(supplier_reliability(spark, source_dir), min_delivered)


def supplier_delay_contribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.supplier_delay_contribution(supplier_reliability(spark, source_dir))


def inventory_risk_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.inventory_risk_summary(inventory_stockout_risk(spark, source_dir))


def slicer_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.slicer_months(monthly_delay_trends(spark, source_dir))


def slicer_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.slicer_suppliers(supplier_reliability(spark, source_dir))


def slicer_warehouses(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.slicer_warehouses(warehouse_bottlenecks(spark, source_dir))


def slicer_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.slicer_categories(category_delays(spark, source_dir))


def sliced_kpis(spark: SparkSession, source_dir: str, **selection: list | None) -> DataFrame:
    return dashboard.sliced_kpis(base_rows(spark, source_dir), **selection)


def supplier_segment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.supplier_segment_counts(supplier_risk_segments(spark, source_dir))


def stockout_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.stockout_matrix(inventory_stockout_risk(spark, source_dir))


def risk_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.risk_cards(base_rows(spark, source_dir))


def risk_by_priority(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.risk_by_priority(high_risk_shipments(spark, source_dir))


# ---------------------------------------------------------------- change feed


def apply_shipment_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merges the change feed into the repaired shipments and replaces the job's current shipments table."""
    table_dir = _pipeline_dir(spark, source_dir, "apply_shipment_updates") + "/fact_shipments"
    return etl.merge_shipment_updates(
        spark, cleaning.repair_delay_labels(clean_shipments_only(spark, source_dir)), feed(spark, source_dir), table_dir
    )


def shipment_state_as_of(
    spark: SparkSession, source_dir: str, as_of: dt.datetime = updates.DEFAULT_AS_OF
) -> DataFrame:
    export = cleaning.repair_delay_labels(clean_shipments_only(spark, source_dir))
    return updates.shipment_state_as_of(export, feed(spark, source_dir), as_of)


def refreshed_delivery_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    t = typed_inputs(spark, source_dir)
    merged = updates.apply_shipment_updates(cleaning.repair_delay_labels(t.shipments), feed(spark, source_dir))
    return kpis.delivery_overview(base_from(t, merged, with_inventory=False))


# ---------------------------------------------------------------- features and models


def modeling_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.modeling_frame(mart_rows(spark, source_dir))


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.stratified_split(modeling_frame(spark, source_dir))


def historical_delay_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.historical_delay_rates(training.train_rows(mart_rows(spark, source_dir)))


def apply_delay_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train rates attached to every modelling row (train and test)."""
    frame = features.modeling_frame(mart_rows(spark, source_dir)).checkpoint()
    train, _ = features.split_rows(frame, features.stratified_split(frame))
    return features.apply_delay_rates_report(frame, features.historical_delay_rates(train).checkpoint())


def feature_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    data = training.training_data(spark, source_dir)
    return features.feature_statistics_frame(spark, features.fit_feature_statistics(data.train))


def class_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.class_weights(training.train_rows(mart_rows(spark, source_dir)))


def train_logistic(spark: SparkSession, source_dir: str) -> DataFrame:
    data = training.training_data(spark, source_dir)
    return models.predict(training.fit_logistic(data), data.test)


def train_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    data = training.training_data(spark, source_dir)
    return models.predict(training.fit_forest(data), data.test)


def forest_test_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The forest's predictions for the test rows, computed once however often a metric reads them."""
    return train_forest(spark, source_dir).checkpoint()


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.confusion_matrix(forest_test_predictions(spark, source_dir))


def classification_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.classification_metrics(models.confusion_matrix(forest_test_predictions(spark, source_dir)))


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.roc_auc(forest_test_predictions(spark, source_dir))


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.feature_importance(spark, training.fit_forest(training.training_data(spark, source_dir)))


def train_delay_model(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    out = output_dir or _pipeline_dir(spark, source_dir, "train_delay_model")
    return training.train_delay_model(spark, mart_rows(spark, source_dir), out)


def score_shipments(spark: SparkSession, source_dir: str, bundle_dir: str | None = None) -> DataFrame:
    """Scores in-transit shipments with the bundle that train_delay_model saved; fails when there is none."""
    bundle = bundle_dir or f"{_pipeline_dir(spark, source_dir, 'train_delay_model')}/bundle"
    return training.score_shipments(spark, mart_rows(spark, source_dir), bundle)


def train_and_score_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trains and saves the model on all deliveries known so far, then scores the shipments in transit with it."""
    train_delay_model(spark, source_dir)
    return score_shipments(spark, source_dir)


# ---------------------------------------------------------------- streaming over the change feed


def _stream_dirs(spark: SparkSession, source_dir: str, job: str) -> tuple[str, str, str]:
    """(feed path, output folder, checkpoint folder) for a streaming job over `source_dir`'s feed."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    base = f"{work_dir(spark, job)}/{tag}"
    # A glob, so the stream accepts the feed as one file or as a folder of part files.
    feed_glob = table_path(source_dir, "shipment_updates") + "*"
    number = streams.feed_generation(spark, feed_glob, f"{base}/files")
    return feed_glob, f"{base}/{number}/output", f"{base}/{number}/checkpoint"


def stream_dedupe_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.stream_dedupe_updates(spark, *_stream_dirs(spark, source_dir, "stream_dedupe_updates"))


def stream_late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.stream_late_arrivals(spark, *_stream_dirs(spark, source_dir, "stream_late_arrivals"))


def stream_daily_delivery_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.stream_daily_delivery_counts(spark, *_stream_dirs(spark, source_dir, "stream_daily_delivery_counts"))


def stream_latest_status_by_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.stream_latest_status_by_warehouse(
        spark, *_stream_dirs(spark, source_dir, "stream_latest_status_by_warehouse")
    )


# ---------------------------------------------------------------- pipelines


def _pipeline_dir(spark: SparkSession, source_dir: str, job: str) -> str:
    return f"{work_dir(spark, job)}/{hashlib.sha1(source_dir.rstrip('/').encode()).hexdigest()[:12]}"


def etl_raw_to_star(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    return etl.etl_raw_to_star(spark, source_dir, output_dir or _pipeline_dir(spark, source_dir, "etl_raw_to_star"))


def publish_kpi_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs the ETL into the job folder, then publishes the nine KPI datasets from its star tables."""
    star_dir = _pipeline_dir(spark, source_dir, "etl_raw_to_star")
    etl.etl_raw_to_star(spark, source_dir, star_dir)
    return etl.publish_kpi_views(spark, star_dir, _pipeline_dir(spark, source_dir, "publish_kpi_views"))


def refresh_dashboard_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    star_dir = _pipeline_dir(spark, source_dir, "etl_raw_to_star")
    views_dir = _pipeline_dir(spark, source_dir, "publish_kpi_views")
    etl.etl_raw_to_star(spark, source_dir, star_dir)
    etl.publish_kpi_views(spark, star_dir, views_dir)
    return etl.refresh_dashboard_datasets(spark, views_dir, _pipeline_dir(spark, source_dir, "refresh_dashboard_datasets"))


def build_shipment_extract(spark: SparkSession, source_dir: str, min_rows: int = 10000) -> DataFrame:
    clean = typed_inputs(spark, source_dir).as_dict()
    return etl.build_shipment_extract(
        spark, clean, _pipeline_dir(spark, source_dir, "build_shipment_extract"), min_rows=min_rows
    )


def load_typed_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """ETL to the star schema, export it as CSV, then load those exports strictly into typed tables."""
    star_dir = _pipeline_dir(spark, source_dir, "etl_raw_to_star")
    csv_dir = _pipeline_dir(spark, source_dir, "load_typed_tables") + "/exports"
    etl.etl_raw_to_star(spark, source_dir, star_dir)
    etl.export_raw_csv(etl.read_star(spark, star_dir), csv_dir)
    return etl.load_typed_tables(spark, csv_dir, _pipeline_dir(spark, source_dir, "load_typed_tables") + "/typed")


def load_with_quarantine(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Loads the exports into typed tables that obey the schema, and reports the rows set aside with their reasons."""
    out = output_dir or _pipeline_dir(spark, source_dir, "load_with_quarantine")
    return etl.load_with_quarantine(spark, raw_tables(spark, source_dir), out)


def restate_monthly_kpis(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Applies the feed's new days to the monthly figures; new exports start the figures afresh."""
    state = state_dir or f"{_pipeline_dir(spark, source_dir, 'restate_monthly_kpis')}/{source_state(spark, source_dir)}"
    return restatement.restate_monthly_kpis(spark, base_rows(spark, source_dir), feed(spark, source_dir), state)


def delivery_kpi_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """The KPI cube, written as a table from which cube.kpis_from_cube answers every slicer selection."""
    path = table_path(_pipeline_dir(spark, source_dir, "delivery_kpi_cube"), "delivery_kpi_cube")
    write_table(cube.delivery_kpi_cube(base_rows(spark, source_dir)), path)
    return read_table(spark, path)


def late_delivery_patterns(spark: SparkSession, source_dir: str, min_support: float = 0.01) -> DataFrame:
    return cube.late_delivery_patterns(base_rows(spark, source_dir), min_support)


# ---------------------------------------------------------------- further reports


def carrier_monthly_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.carrier_monthly_trends(base_rows(spark, source_dir))


def warehouse_overload_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.warehouse_overload_days(base_rows(spark, source_dir))


def feed_lag_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return updates.feed_lag_profile(feed(spark, source_dir))


def region_category_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.region_category_delays(base_rows(spark, source_dir))


def supplier_dispatch_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.supplier_dispatch_lag(base_rows(spark, source_dir), clean_suppliers(spark, source_dir))


def category_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_ranking(category_delays(spark, source_dir))


def dashboard_review_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.dashboard_review_queue(high_risk_shipments(spark, source_dir))


def dashboard_warehouse_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.dashboard_warehouse_ranking(warehouse_bottlenecks(spark, source_dir))


def allocate_open_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return allocation.allocate_open_orders(clean_orders(spark, source_dir), clean_inventory(spark, source_dir))


def as_of_delay_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.as_of_delay_rates(mart_rows(spark, source_dir).checkpoint())


def backtest_delay_model(spark: SparkSession, source_dir: str, cutoff: dt.date = dt.date(2026, 10, 1)) -> DataFrame:
    return training.backtest_delay_model(mart_rows(spark, source_dir).checkpoint(), cutoff)


def build_shipment_history(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes every state of each shipment with its validity as a table, and returns it."""
    export = cleaning.repair_delay_labels(clean_shipments_only(spark, source_dir))
    path = table_path(output_dir or _pipeline_dir(spark, source_dir, "build_shipment_history"), "shipment_history")
    write_table(updates.shipment_history(export, feed(spark, source_dir)), path)
    return read_table(spark, path)


def plan_stock_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    return allocation.plan_stock_transfers(inventory_stockout_risk(spark, source_dir))


def warehouse_backlog(
    spark: SparkSession, source_dir: str, first_day: dt.date = dt.date(2026, 1, 1), last_day: dt.date = dt.date(2026, 12, 31)
) -> DataFrame:
    return transit.warehouse_backlog(base_rows(spark, source_dir), first_day, last_day)


def estimate_arrivals(spark: SparkSession, source_dir: str, today: dt.date = dt.date(2027, 1, 1)) -> DataFrame:
    return transit.estimate_arrivals(repair_delay_labels(spark, source_dir), today)


def model_input_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    mart = mart_rows(spark, source_dir)
    return explain.model_input_drift(features.modeling_frame(mart), features.scoring_frame(mart))


def explain_delay_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return training.explain_delay_risk(spark, mart_rows(spark, source_dir))
