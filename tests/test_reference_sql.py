"""Every job with reference SQL must return the same rows as DuckDB over the same tables."""

import datetime
import decimal
import os

import duckdb
import pytest

from delaylens.operators.reference_sql import sql_by_job
from delaylens.plans import jobs
from delaylens.streaming.reference_sql import stream_sql_by_job

TABLES = ("suppliers", "warehouses", "products", "inventory", "purchase_orders", "shipments", "shipment_updates")
ALL_SQL = {**sql_by_job(), **stream_sql_by_job()}


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (2, str(v))
    if isinstance(v, (int, float, decimal.Decimal)):
        return (1, round(float(v), 9))
    if isinstance(v, datetime.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, (list, tuple)):
        return (4, str([_norm(x) for x in v]))
    return (5, str(v))


@pytest.fixture(scope="module")
def source(data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(ALL_SQL))
def test_job_matches_reference_sql(spark, source, name):
    folder, con = source
    expected = con.execute(ALL_SQL[name]).fetchall()
    expected_cols = [d[0] for d in con.description]
    df = getattr(jobs, name)(spark, folder)
    got = df.collect()
    assert df.columns == expected_cols
    assert sorted(tuple(_norm(v) for v in r) for r in got) == sorted(tuple(_norm(v) for v in r) for r in expected)
