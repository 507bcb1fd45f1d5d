"""The jobs that write: their files, their reports and how they fail."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaylens.operators import features, quality
from delaylens.plans import etl, jobs, training
from delaylens.plans.inputs import clean_inputs
from delaylens.sources.tables import read_table


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def written(spark, source, tmp_path_factory):
    """One run of the ETL, the published views and the dashboard refresh."""
    folder = str(tmp_path_factory.mktemp("outputs"))
    reports = (
        etl.etl_raw_to_star(spark, source, f"{folder}/star").first(),
        {r.view_name: r.row_count for r in etl.publish_kpi_views(spark, f"{folder}/star", f"{folder}/views").collect()},
        {r.dataset_name: r.row_count for r in etl.refresh_dashboard_datasets(spark, f"{folder}/views", f"{folder}/board").collect()},
    )
    return folder, *reports


def test_etl_writes_repaired_tables_and_its_summary(spark, source, written):
    folder, summary, _, _ = written
    star = etl.read_star(spark, f"{folder}/star")
    assert same_rows(star["shipments"], jobs.repair_delay_labels(spark, source).select(star["shipments"].columns))
    assert same_rows(star["suppliers"], jobs.clean_suppliers(spark, source))
    assert summary.inconsistent_delay_labels_before > 0 and summary.inconsistent_delay_labels_after == 0
    assert summary.fact_shipments_rows == star["shipments"].count() == summary.mart_shipment_analytics_rows
    assert spark.read.json(f"{folder}/star/etl_summary").first().asDict() == summary.asDict()


def test_etl_names_missing_tables(spark, scratch_dir):
    with pytest.raises(FileNotFoundError, match="shipments"):
        etl.etl_raw_to_star(spark, scratch_dir, f"{scratch_dir}/star")


def test_published_views_answer_sql(spark, source, written):
    _, summary, views, _ = written
    assert set(views) == set(etl.PUBLISHED_VIEWS) and views["vw_shipment_analytics_base"] == summary.fact_shipments_rows
    assert same_rows(spark.table("vw_supplier_reliability_ranking"), jobs.supplier_reliability(spark, source))


def test_dashboard_datasets_come_from_the_views(spark, written):
    folder, _, views, board = written
    assert set(board) == set(etl.DASHBOARD_DATASETS) and board["executive_kpis"] == 1
    assert board["shipment_review_queue"] == views["vw_high_risk_shipments"]
    assert same_rows(spark.table("executive_kpis"), spark.table("vw_delivery_performance_overview").select(spark.table("executive_kpis").columns))
    months = [r.delivery_month for r in read_table(spark, f"{folder}/board/monthly_delay_trends.parquet").collect()]
    assert months == sorted(months) and len(months) == views["vw_monthly_delay_trends"]


def test_extract_has_a_preview_and_a_sanity_gate(spark, source, scratch_dir):
    clean = clean_inputs(spark, source).as_dict()
    extract = etl.build_shipment_extract(spark, clean, scratch_dir, min_rows=1000)
    assert len(extract.columns) == 22 and extract.count() == clean["shipments"].count()
    preview = spark.read.option("header", True).csv(f"{scratch_dir}/samples/shipments_sample")
    assert preview.count() == 100
    with pytest.raises(quality.OperationalSanityError):
        etl.build_shipment_extract(spark, clean, f"{scratch_dir}/again", min_rows=10**9)


def test_trained_bundle_scores_shipments_in_transit(spark, source, scratch_dir):
    mart = jobs.shipment_mart(spark, source).checkpoint()
    report = training.train_delay_model(spark, mart, scratch_dir).collect()
    assert {r.model for r in report} == {"logistic_regression", "random_forest"}
    for r in report:
        assert r.true_negative + r.false_positive + r.false_negative + r.true_positive == r.test_rows
        assert r.train_rows + r.test_rows == r.rows_used
    scored = training.score_shipments(spark, mart, f"{scratch_dir}/bundle")
    assert scored.count() == mart.where("shipment_status = 'in_transit'").count() > 0
    assert scored.where("not delay_risk_probability between 0 and 1").isEmpty()
    with pytest.raises(FileNotFoundError, match="nowhere"):
        training.score_shipments(spark, mart, f"{scratch_dir}/nowhere")


def test_backtest_learns_only_from_before_the_cutoff(spark, source):
    mart = jobs.shipment_mart(spark, source).checkpoint()
    cutoff = dt.date(2026, 11, 1)
    rows = training.backtest_delay_model(mart, cutoff).collect()
    assert [r.order_month for r in rows] == [dt.date(2026, 11, 1), dt.date(2026, 12, 1)]
    known = mart.where((F.col("order_date") < F.lit(cutoff)) & (F.col("actual_delivery_date") < F.lit(cutoff)))
    assert {r.train_rows for r in rows} == {features.modeling_frame(known).count()}
    for r in rows:
        assert r.true_negative + r.false_positive + r.false_negative + r.true_positive == r.test_rows
        assert r.positive_delay_rate == pytest.approx((r.false_negative + r.true_positive) / r.test_rows, abs=5.1e-5)
    with pytest.raises(ValueError, match="before 2020"):
        training.backtest_delay_model(mart, dt.date(2020, 1, 1))


def test_modelling_rows_and_class_weights(spark, source):
    frame = jobs.modeling_frame(spark, source)
    delivered = jobs.shipment_mart(spark, source).where("shipment_status = 'delivered'").dropna(
        subset=["customer_region", "reliability_band", "overload_risk_band", "category", "priority", "order_date",
                "reliability_score", "order_quantity", "order_value_eur"])
    late = delivered.select("shipment_id", F.coalesce(F.col("late_delivery_flag"), F.lit(False)).cast("int").alias("delayed_flag"))
    assert same_rows(frame.select("shipment_id", F.col("delayed_flag").cast("int")), late)
    weights = jobs.class_weights(spark, source).collect()
    total = sum(r.rows for r in weights)
    assert [round(r.weight * r.rows * 2, 6) for r in weights] == [total, total]


def test_medians_are_exact_however_few_values_may_be_collected(spark):
    rows = [(float(i * i % 7919), float(i % 3), None) for i in range(4000)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    expected = {"a": float(np.median([r[0] for r in rows])), "b": 1.0, "c": None}
    assert features.exact_medians(df, ["a", "b", "c"], accuracy=300, most_values=20) == expected
    assert features.exact_medians(df, ["a", "b", "c"]) == expected


def test_etl_reads_tables_that_were_cleaned_once(spark, data_dir, scratch_dir, monkeypatch):
    def again(*_):
        raise AssertionError("the ETL cleans a table by itself")

    monkeypatch.setattr("delaylens.operators.cleaning.clean_table", again)
    assert etl.etl_raw_to_star(spark, f"{data_dir}/sf0.001", f"{scratch_dir}/star").first().fact_orders_rows > 0
