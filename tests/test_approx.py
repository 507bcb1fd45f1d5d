"""The approximate jobs against exact brute-force answers over the same tables."""

import bisect
import os

import duckdb
import pytest

from delaylens.operators.reference_sql import CLEAN, PREFIX
from delaylens.plans import jobs


@pytest.fixture(scope="module")
def source(data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    for t in ("suppliers", "warehouses", "products", "inventory", "purchase_orders", "shipments"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def test_delay_quantiles_within_rank_error(spark, source):
    folder, con = source
    values = {}
    sql = PREFIX + "\nSELECT warehouse_id, delay_days FROM base WHERE shipment_status = 'delivered' AND delay_days IS NOT NULL"
    for w, d in con.execute(sql).fetchall():
        values.setdefault(w, []).append(d)
    rows = jobs.approx_delay_quantiles(spark, folder).collect()
    assert {r.warehouse_id for r in rows} == set(values)
    for r in rows:
        s = sorted(values[r.warehouse_id])
        n = len(s)
        assert r.delivered_with_delay == n
        assert r.p50_delay_days <= r.p90_delay_days <= r.p99_delay_days
        for q, v in ((0.5, r.p50_delay_days), (0.9, r.p90_delay_days), (0.99, r.p99_delay_days)):
            first, last = bisect.bisect_left(s, v), bisect.bisect_right(s, v)
            assert first < last  # an actual value of the warehouse
            assert first - 0.01 * n <= q * n <= last + 0.01 * n


def test_distinct_products_within_ten_percent(spark, source):
    folder, con = source
    sql = "WITH " + CLEAN + """
SELECT customer_region, CAST(date_trunc('month', order_date) AS DATE), count(*), count(DISTINCT product_id)
FROM c_orders WHERE order_date IS NOT NULL GROUP BY 1, 2"""
    exact = {(a, b): (n, d) for a, b, n, d in con.execute(sql).fetchall()}
    rows = jobs.approx_distinct_products(spark, folder).collect()
    assert len(rows) == len(exact)
    for r in rows:
        n, d = exact[(r.customer_region, r.order_month)]
        assert r.orders == n and r.distinct_products <= n
        assert abs(r.distinct_products - d) <= 0.1 * d
