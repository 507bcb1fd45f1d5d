"""Batch pipelines: raw exports to the star schema, published KPI datasets, dashboard datasets,
the analytical shipment extract and the strict typed load.

A rerun replaces each table in one step, and every pipeline returns a small
report read back from what it wrote.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.operators import cleaning, dashboard, enrich, kpis, quality, quarantine, reports
from delaylens.operators.updates import apply_shipment_updates
from delaylens.plans.inputs import typed_inputs
from delaylens.schemas import TABLES
from delaylens.sources.tables import (
    RAW_TABLE_NAMES,
    load_typed_csv,
    read_optional_outputs,
    read_raw_tables_if_present,
    read_table,
    table_path,
    write_preview,
    write_summary_json,
    write_table,
)

log = logging.getLogger(__name__)

# Star-table name for each logical table.
STAR_NAMES = {
    "suppliers": "dim_suppliers",
    "warehouses": "dim_warehouses",
    "products": "dim_products",
    "inventory": "fact_inventory",
    "orders": "fact_orders",
    "shipments": "fact_shipments",
}
MART_NAME = "mart_shipment_analytics"


def etl_raw_to_star(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Gate, clean, repair labels, write six star tables and the mart, and report label counts."""
    previous = read_optional_outputs(spark, output_dir, [*STAR_NAMES.values(), MART_NAME])
    log.info("%d earlier outputs present", len(previous))

    raw = read_raw_tables_if_present(spark, source_dir)
    missing = [name for name, df in raw.items() if df is None]
    if missing:
        raise FileNotFoundError(f"raw tables missing: {missing}")
    quality.gate(quality.validate_sources(spark, raw), "source validation")

    clean = typed_inputs(spark, source_dir).as_dict()  # cleaned once, however many checks read them
    quality.gate(quality.check_non_negative(clean), "non-negative check")

    before = quality.audit_delay_labels(clean["shipments"]).first()["inconsistent_delay_labels"]
    repaired = cleaning.repair_delay_labels(clean["shipments"])
    after = quality.audit_delay_labels(repaired).first()["inconsistent_delay_labels"]

    tables = {**clean, "shipments": repaired}
    for name, df in tables.items():
        write_table(df.select(*TABLES[name].names), table_path(output_dir, STAR_NAMES[name]))
    star = {name: read_table(spark, table_path(output_dir, STAR_NAMES[name])) for name in tables}
    mart = enrich.shipment_mart(star["shipments"], star["orders"], star["suppliers"], star["warehouses"], star["products"])
    write_table(mart, table_path(output_dir, MART_NAME))

    counts = {
        "fact_orders_rows": star["orders"].count(),
        "fact_shipments_rows": star["shipments"].count(),
        "mart_shipment_analytics_rows": read_table(spark, table_path(output_dir, MART_NAME)).count(),
    }
    summary = spark.createDataFrame(
        [(before, after, counts["fact_orders_rows"], counts["fact_shipments_rows"], counts["mart_shipment_analytics_rows"])],
        "inconsistent_delay_labels_before bigint, inconsistent_delay_labels_after bigint, fact_orders_rows bigint, "
        "fact_shipments_rows bigint, mart_shipment_analytics_rows bigint",
    )
    write_summary_json(summary, f"{output_dir}/etl_summary")
    return summary


def read_star(spark: SparkSession, star_dir: str) -> dict[str, DataFrame]:
    """The cleaned, repaired tables written by etl_raw_to_star, keyed by logical name."""
    return {name: read_table(spark, table_path(star_dir, STAR_NAMES[name])) for name in RAW_TABLE_NAMES}


def _base(star: dict[str, DataFrame], with_inventory: bool = True) -> DataFrame:
    return enrich.shipment_base(
        star["shipments"],
        star["orders"],
        star["suppliers"],
        star["warehouses"],
        star["products"],
        star["inventory"] if with_inventory else None,
    )


PUBLISHED_VIEWS = (
    "vw_shipment_analytics_base",
    "vw_delivery_performance_overview",
    "vw_supplier_reliability_ranking",
    "vw_warehouse_bottlenecks",
    "vw_inventory_stockout_risk",
    "vw_monthly_delay_trends",
    "vw_product_category_delay_analysis",
    "vw_top_delay_reasons",
    "vw_high_risk_shipments",
)


def publish_kpi_views(spark: SparkSession, star_dir: str, output_dir: str) -> DataFrame:
    """Write the shipment base and eight KPI datasets and register each as a temp view for SQL.

    The base is written first and every KPI reads the written base, so the
    joins run once.
    """
    star = read_star(spark, star_dir)
    base_path = table_path(output_dir, "vw_shipment_analytics_base")
    write_table(_base(star), base_path)
    base = read_table(spark, base_path)
    datasets = {
        "vw_delivery_performance_overview": kpis.delivery_overview(base),
        "vw_supplier_reliability_ranking": kpis.supplier_reliability(base),
        "vw_warehouse_bottlenecks": kpis.warehouse_bottlenecks(base),
        "vw_inventory_stockout_risk": kpis.inventory_stockout_risk(star["inventory"], star["products"], star["warehouses"]),
        "vw_monthly_delay_trends": kpis.monthly_delay_trends(base),
        "vw_product_category_delay_analysis": kpis.category_delays(base),
        "vw_top_delay_reasons": kpis.delay_reason_shares(base),
        "vw_high_risk_shipments": kpis.high_risk_shipments(base),
    }
    for name, df in datasets.items():
        write_table(df, table_path(output_dir, name))
    return _register_and_count(spark, output_dir, PUBLISHED_VIEWS, "view_name")


def _register_and_count(spark: SparkSession, folder: str, names, label: str) -> DataFrame:
    frames = []
    for name in names:
        df = read_table(spark, table_path(folder, name))
        df.createOrReplaceTempView(name)
        frames.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias(label), "row_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


DASHBOARD_DATASETS = (
    "executive_kpis",
    "supplier_risk_segments",
    "supplier_delay_contribution",
    "warehouse_ranking",
    "inventory_risk_summary",
    "monthly_delay_trends",
    "top_delay_reasons",
    "shipment_review_queue",
    "slicer_months",
    "slicer_suppliers",
    "slicer_warehouses",
    "slicer_categories",
)


def refresh_dashboard_datasets(spark: SparkSession, views_dir: str, output_dir: str) -> DataFrame:
    """Rebuild the twelve dashboard datasets from the published KPI datasets."""

    def view(name: str) -> DataFrame:
        return read_table(spark, table_path(views_dir, name))

    reliability = view("vw_supplier_reliability_ranking")
    bottlenecks = view("vw_warehouse_bottlenecks")
    trends = view("vw_monthly_delay_trends")
    categories = view("vw_product_category_delay_analysis")
    datasets = {
        "executive_kpis": reports.executive_kpis(view("vw_delivery_performance_overview")),
        "supplier_risk_segments": dashboard.supplier_risk_segments(reliability),
        "supplier_delay_contribution": dashboard.supplier_delay_contribution(reliability),
        "warehouse_ranking": reports.warehouse_ranking(bottlenecks, limit=None),
        "inventory_risk_summary": dashboard.inventory_risk_summary(view("vw_inventory_stockout_risk")),
        "monthly_delay_trends": reports.delay_trend_series(trends),
        "top_delay_reasons": reports.top_delay_reasons(view("vw_top_delay_reasons"), limit=None),
        "shipment_review_queue": reports.shipment_review_queue(view("vw_high_risk_shipments"), limit=None),
        "slicer_months": dashboard.slicer_months(trends),
        "slicer_suppliers": dashboard.slicer_suppliers(reliability),
        "slicer_warehouses": dashboard.slicer_warehouses(bottlenecks),
        "slicer_categories": dashboard.slicer_categories(categories),
    }
    for name, df in datasets.items():
        write_table(df, table_path(output_dir, name))
    return _register_and_count(spark, output_dir, DASHBOARD_DATASETS, "dataset_name")


class RelationshipError(ValueError):
    """Raised when a shipment or order references a missing parent."""


EXTRACT_CHECKS = (
    ("shipments", "order_id", "orders", "order_id"),
    ("shipments", "supplier_id", "suppliers", "supplier_id"),
    ("shipments", "warehouse_id", "warehouses", "warehouse_id"),
    ("shipments", "product_id", "products", "product_id"),
    ("orders", "product_id", "products", "product_id"),
    ("orders", "supplier_id", "suppliers", "supplier_id"),
    ("orders", "warehouse_id", "warehouses", "warehouse_id"),
)


def build_shipment_extract(
    spark: SparkSession, clean: dict[str, DataFrame], output_dir: str, min_rows: int = 10000
) -> DataFrame:
    """Relationship gate, imputed shipments and normalized orders joined into the flat extract.

    Writes the extract, a 100-row preview of each input table, and the
    operational sanity metrics as JSON; fails when the sanity gate fails.
    """
    bad = sum(v["rows"] for v in quality.key_violations(clean, [], list(EXTRACT_CHECKS)))
    if bad:
        raise RelationshipError(f"{bad} shipment or order rows reference a missing parent")

    shipments = cleaning.impute_promised_dates(clean["shipments"])
    orders = cleaning.normalize_orders(clean["orders"])
    sanity = quality.operational_sanity(shipments, min_rows=min_rows)
    extract = enrich.shipment_extract(shipments, orders, clean["suppliers"], clean["warehouses"], clean["products"])
    write_table(extract, table_path(output_dir, "shipment_analytics"))
    for name, df in {**clean, "shipments": shipments, "orders": orders}.items():
        write_preview(df, f"{output_dir}/samples/{name}_sample", [TABLES[name].key])
    write_summary_json(sanity, f"{output_dir}/generation_summary")
    return read_table(spark, table_path(output_dir, "shipment_analytics"))


def load_typed_tables(spark: SparkSession, csv_dir: str, output_dir: str) -> DataFrame:
    """Full refresh of the six CSV exports into typed Parquet tables; any unparseable value fails the load."""
    frames = []
    for name in RAW_TABLE_NAMES:
        spec = TABLES[name]
        typed = load_typed_csv(spark, table_path(csv_dir, spec.source, "csv"), spec)
        write_table(typed, table_path(output_dir, name))
        written = read_table(spark, table_path(output_dir, name))
        frames.append(written.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def export_raw_csv(raw: dict[str, DataFrame], csv_dir: str) -> None:
    """Write raw text tables as one CSV export per table (header row, source column order)."""
    for name, df in raw.items():
        spec = TABLES[name]
        write_table(df, table_path(csv_dir, spec.source, "csv"), "csv", spec.names)


def merge_shipment_updates(spark: SparkSession, shipments: DataFrame, feed: DataFrame, table_dir: str) -> DataFrame:
    """Replace the shipments table at `table_dir` with the export merged with the change feed.

    The merge is a pure function of the export and the whole feed (newest
    record per shipment wins, repeated copies collapse), so a stopped run is
    simply run again: no record is lost and none is applied twice. The merged
    rows are checkpointed first, so the table can be replaced even when the
    export was read from it.
    """
    merged = apply_shipment_updates(shipments, feed).checkpoint()
    write_table(merged, table_dir)
    return read_table(spark, table_dir)


def load_with_quarantine(spark: SparkSession, raw: dict[str, DataFrame], output_dir: str) -> DataFrame:
    """Load the exports into typed tables that obey the schema, and set all other rows aside with their reasons.

    Writes `loaded/<table>` and `set_aside/<table>` (the typed rows with `reasons`) for each of the six tables, and returns
    one row per table and primary key that has a row set aside. Each table is judged once, parents first; the loaded
    parents are read back from what was written, so a child never counts on a parent that did not arrive.
    """
    loaded, rejected = {}, {}
    for name in RAW_TABLE_NAMES:
        judged = quarantine.judge(quarantine.clean_with_unreadable(raw[name], name).checkpoint(), name, loaded).checkpoint()
        paths = [table_path(f"{output_dir}/{part}", name) for part in ("loaded", "set_aside")]
        write_table(judged.where(F.size("reasons") == 0).drop("reasons"), paths[0])
        write_table(judged.where(F.size("reasons") > 0), paths[1])
        loaded[name], rejected[name] = (read_table(spark, path) for path in paths)
    return quarantine.set_aside_report(rejected)
