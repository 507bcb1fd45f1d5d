"""Reference SQL (DuckDB dialect) for the deterministic jobs, used by the tests.

Each constant states one job's result as plain SQL over the raw tables,
registered as views under their table names (suppliers, warehouses, products,
inventory, purchase_orders, shipments, shipment_updates). The cleaning rules
are spelled out once, as common table expressions built from the table specs,
and every constant starts from them. Rounding is the same integer
half-away-from-zero formula the jobs use.
"""

from __future__ import annotations

from delaylens.schemas import TABLES, TableSpec

_STRIP = r"regexp_replace({c}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"
_DATE_RE = r"^(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?([zZ]|[+-]\d{2}:?\d{2})?)?$"


def _clean_expr(spec: TableSpec, column: str, spark_type: str) -> str:
    text = _STRIP.format(c=f"CAST({column} AS VARCHAR)")
    text = f"(CASE WHEN {text} IN ('', 'nan', 'None') THEN NULL ELSE {text} END)"
    if column in spec.lower_case:
        text = f"lower({text})"
    if spark_type == "string":
        return text
    if spark_type == "int":
        return (
            f"(CASE WHEN regexp_matches({text}, '^[+-]?\\d+(\\.0*)?$') "
            f"THEN TRY_CAST(regexp_extract({text}, '^([+-]?\\d+)', 1) AS INTEGER) END)"
        )
    if spark_type == "date":
        return f"(CASE WHEN regexp_matches({text}, '{_DATE_RE}') THEN TRY_CAST(substr({text}, 1, 10) AS DATE) END)"
    if spark_type == "boolean":
        return (
            f"(CASE WHEN lower({text}) IN ('true', '1', 'yes', 'y') THEN TRUE "
            f"WHEN lower({text}) IN ('false', '0', 'no', 'n') THEN FALSE END)"
        )
    return (
        f"(CASE WHEN regexp_matches({text}, '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)$') "
        f"THEN TRY_CAST({text} AS {spark_type.upper()}) END)"
    )


def _clean_cte(name: str) -> str:
    spec = TABLES[name]
    cols = ",\n    ".join(f"{_clean_expr(spec, c, t)} AS {c}" for c, t in spec.columns)
    return f"c_{name} AS (SELECT DISTINCT\n    {cols}\n  FROM {spec.source})"


def rnd(n: str, d: str, places: int = 2) -> str:
    """SQL for n/d rounded half away from zero to `places`, as DOUBLE; NULL when d <= 0."""
    q = 10**places
    nn = f"CAST(({n}) AS HUGEINT)"
    dd = f"CAST(({d}) AS HUGEINT)"
    return (
        f"(CASE WHEN {dd} > 0 THEN CAST(sign({nn}) * ((2 * {q} * abs({nn}) + {dd}) // (2 * {dd})) AS DOUBLE) / {q} END)"
    )


def pct(a: str, b: str) -> str:
    return rnd(f"100 * ({a})", b, 2)


CLEAN = ",\n".join(_clean_cte(n) for n in TABLES)

REPAIRED = """
r_shipments AS (
  SELECT shipment_id, order_id, supplier_id, warehouse_id, product_id, ship_date, promised_delivery_date,
    CASE WHEN shipment_status = 'in_transit' THEN NULL ELSE actual_delivery_date END AS actual_delivery_date,
    CASE WHEN shipment_status = 'in_transit' THEN NULL ELSE d END AS delay_days,
    CASE WHEN shipment_status = 'in_transit' THEN NULL ELSE l END AS is_delayed,
    CASE WHEN shipment_status = 'in_transit' THEN NULL
         WHEN shipment_status = 'delivered' AND l = FALSE THEN NULL ELSE delay_reason END AS delay_reason,
    carrier, shipment_status, stockout_flag, warehouse_overload_flag
  FROM (
    SELECT *, CASE WHEN shipment_status = 'delivered' AND d IS NOT NULL THEN d > 0 ELSE is_delayed END AS l
    FROM (
      SELECT *, CASE WHEN shipment_status = 'delivered' AND promised_delivery_date IS NOT NULL
                          AND actual_delivery_date IS NOT NULL
                     THEN CAST(actual_delivery_date - promised_delivery_date AS INTEGER)
                     ELSE delay_days END AS d
      FROM c_shipments) x) y)"""


def _base_cte(shipments: str = "r_shipments", name: str = "base") -> str:
    return f"""
{name} AS (
  SELECT s.shipment_id, s.order_id, o.order_date,
    CAST(date_trunc('month', coalesce(s.promised_delivery_date, o.order_date)) AS DATE) AS delivery_month,
    o.customer_region, o.order_quantity, o.order_value_eur, o.priority, o.order_status, s.ship_date,
    s.promised_delivery_date, s.actual_delivery_date, s.delay_days, s.is_delayed, s.delay_reason, s.carrier,
    s.shipment_status, s.stockout_flag, s.warehouse_overload_flag, s.supplier_id, sup.supplier_name,
    sup.country AS supplier_country, sup.reliability_score, sup.reliability_band, s.warehouse_id,
    w.warehouse_name, w.city AS warehouse_city, w.state AS warehouse_state, w.daily_capacity_units,
    w.overload_risk_band, s.product_id, p.product_name, p.category, p.unit_cost_eur, i.on_hand_units,
    i.reserved_units, i.reorder_point, i.on_hand_units - i.reserved_units AS available_units,
    coalesce(i.on_hand_units <= i.reorder_point, FALSE) AS below_reorder_point_flag
  FROM {shipments} s
  JOIN c_orders o ON s.order_id = o.order_id
  JOIN c_suppliers sup ON s.supplier_id = sup.supplier_id
  JOIN c_warehouses w ON s.warehouse_id = w.warehouse_id
  JOIN c_products p ON s.product_id = p.product_id
  LEFT JOIN c_inventory i ON s.product_id = i.product_id AND s.warehouse_id = i.warehouse_id)"""


PREFIX = "WITH " + CLEAN + "," + REPAIRED + "," + _base_cte()

D = "shipment_status = 'delivered'"
L = "(shipment_status = 'delivered' AND is_delayed = TRUE)"
OT = "(shipment_status = 'delivered' AND is_delayed = FALSE)"
LD = f"({L} AND delay_days IS NOT NULL)"
AVG_LATE = rnd(f"sum(CASE WHEN {LD} THEN delay_days END)", f"count(CASE WHEN {LD} THEN 1 END)")


def _cnt(cond: str) -> str:
    return f"CAST(count(CASE WHEN {cond} THEN 1 END) AS BIGINT)"


DELIVERY_OVERVIEW_BODY = f"""
SELECT CAST(count(*) AS BIGINT) AS total_shipments, {_cnt(D)} AS delivered_shipments,
  {_cnt("shipment_status = 'in_transit'")} AS in_transit_shipments, {_cnt(L)} AS delayed_shipments,
  {pct(f"count(CASE WHEN {OT} THEN 1 END)", f"count(CASE WHEN {D} THEN 1 END)")} AS on_time_delivery_rate_pct,
  {pct(f"count(CASE WHEN {L} THEN 1 END)", f"count(CASE WHEN {D} THEN 1 END)")} AS delayed_delivery_rate_pct,
  {rnd(f"sum(CASE WHEN {D} AND delay_days IS NOT NULL THEN delay_days END)", f"count(CASE WHEN {D} AND delay_days IS NOT NULL THEN 1 END)")}
    AS avg_delivery_variance_days,
  {AVG_LATE} AS avg_delay_days,
  CAST(sum(order_value_eur) AS DECIMAL(24,2)) AS total_order_value_eur
FROM base"""

DELIVERY_OVERVIEW_SQL = PREFIX + DELIVERY_OVERVIEW_BODY

SUPPLIER_RELIABILITY_BODY = f"""
SELECT supplier_id, any_value(supplier_name) AS supplier_name, any_value(supplier_country) AS supplier_country,
  any_value(reliability_band) AS reliability_band, any_value(reliability_score) AS reliability_score,
  CAST(count(*) AS BIGINT) AS total_shipments, {_cnt(D)} AS delivered_shipments, {_cnt(L)} AS delayed_shipments,
  {pct(f"count(CASE WHEN {OT} THEN 1 END)", f"count(CASE WHEN {D} THEN 1 END)")} AS on_time_delivery_rate_pct, {AVG_LATE} AS avg_delay_days,
  {rnd(f"70000 * count(CASE WHEN {OT} THEN 1 END) + 30 * CAST(any_value(reliability_score) * 1000 AS HUGEINT) * count(CASE WHEN {D} THEN 1 END)",
       f"1000 * count(CASE WHEN {D} THEN 1 END)")} AS supplier_reliability_score_pct
FROM base GROUP BY supplier_id"""

SUPPLIER_RELIABILITY_SQL = PREFIX + SUPPLIER_RELIABILITY_BODY

WAREHOUSE_BOTTLENECKS_BODY = f"""
SELECT warehouse_id, any_value(warehouse_name) AS warehouse_name, any_value(warehouse_city) AS warehouse_city,
  any_value(warehouse_state) AS warehouse_state, any_value(overload_risk_band) AS overload_risk_band,
  any_value(daily_capacity_units) AS daily_capacity_units, CAST(count(*) AS BIGINT) AS total_shipments,
  {_cnt(L)} AS delayed_shipments, {_cnt("warehouse_overload_flag")} AS overload_flagged_shipments,
  {pct(f"count(CASE WHEN {L} THEN 1 END)", f"count(CASE WHEN {D} THEN 1 END)")} AS delay_rate_pct,
  {pct("count(CASE WHEN warehouse_overload_flag THEN 1 END)", "count(*)")} AS overload_flag_rate_pct,
  {AVG_LATE} AS avg_delay_days
FROM base GROUP BY warehouse_id"""

WAREHOUSE_BOTTLENECKS_SQL = PREFIX + WAREHOUSE_BOTTLENECKS_BODY

STOCK_RISK_BODY = f"""
SELECT i.inventory_id, i.product_id, p.product_name, p.category, i.warehouse_id, w.warehouse_name,
  w.city AS warehouse_city, i.on_hand_units, i.reserved_units, i.on_hand_units - i.reserved_units AS available_units,
  i.reorder_point,
  CASE WHEN i.on_hand_units <= i.reorder_point THEN 'high'
       WHEN 2 * i.on_hand_units <= 3 * i.reorder_point THEN 'medium' ELSE 'low' END AS stockout_risk_level,
  CASE WHEN i.reorder_point <> 0 THEN {rnd("i.on_hand_units", "i.reorder_point")} END AS stock_coverage_ratio,
  i.last_stock_count_date
FROM c_inventory i JOIN c_products p ON i.product_id = p.product_id JOIN c_warehouses w ON i.warehouse_id = w.warehouse_id"""

INVENTORY_STOCKOUT_RISK_SQL = "WITH " + CLEAN + STOCK_RISK_BODY

MONTHLY_DELAY_TRENDS_BODY = f"""
SELECT delivery_month, CAST(count(*) AS BIGINT) AS total_shipments, {_cnt(D)} AS delivered_shipments,
  {_cnt(L)} AS delayed_shipments, {pct(f"count(CASE WHEN {L} THEN 1 END)", f"count(CASE WHEN {D} THEN 1 END)")} AS delay_rate_pct,
  {AVG_LATE} AS avg_delay_days, CAST(sum(order_value_eur) AS DECIMAL(24,2)) AS total_order_value_eur
FROM base GROUP BY delivery_month"""

MONTHLY_DELAY_TRENDS_SQL = PREFIX + MONTHLY_DELAY_TRENDS_BODY

CATEGORY_DELAYS_BODY = f"""
SELECT category, CAST(count(*) AS BIGINT) AS total_shipments, {_cnt(D)} AS delivered_shipments,
  {_cnt(L)} AS delayed_shipments, {pct(f"count(CASE WHEN {L} THEN 1 END)", f"count(CASE WHEN {D} THEN 1 END)")} AS delay_rate_pct,
  {AVG_LATE} AS avg_delay_days, {_cnt("stockout_flag")} AS stockout_flagged_shipments,
  CAST(sum(order_value_eur) AS DECIMAL(24,2)) AS total_order_value_eur
FROM base GROUP BY category"""

CATEGORY_DELAYS_SQL = PREFIX + CATEGORY_DELAYS_BODY

DELAY_REASON_SHARES_BODY = f"""
SELECT delay_reason, CAST(n AS BIGINT) AS delayed_shipments, {pct("n", "sum(n) OVER ()")} AS share_of_delays_pct,
  {rnd("s", "k")} AS avg_delay_days
FROM (SELECT delay_reason, count(*) AS n, sum(delay_days) AS s, count(delay_days) AS k FROM base WHERE {L}
      GROUP BY delay_reason) g"""

DELAY_REASON_SHARES_SQL = PREFIX + DELAY_REASON_SHARES_BODY

HIGH_RISK_BODY = f"""
SELECT shipment_id, order_id, order_date, promised_delivery_date, actual_delivery_date, shipment_status,
  supplier_name, reliability_band, warehouse_name, overload_risk_band, product_name, category, priority,
  order_quantity, order_value_eur, delay_days, delay_reason, stockout_flag, warehouse_overload_flag,
  CASE WHEN {L} AND delay_days >= 7 THEN 'critical' WHEN {L} THEN 'high' ELSE 'medium' END AS risk_level
FROM base
WHERE {L} OR (shipment_status = 'in_transit' AND (stockout_flag OR warehouse_overload_flag))"""

HIGH_RISK_SHIPMENTS_SQL = PREFIX + HIGH_RISK_BODY

CARRIER_DELAY_PERFORMANCE_SQL = PREFIX + f"""
SELECT carrier, CAST(count(*) AS BIGINT) AS total_shipments, {_cnt(D)} AS delivered_shipments,
  {_cnt(L)} AS delayed_shipments, {pct(f"count(CASE WHEN {L} THEN 1 END)", f"count(CASE WHEN {D} THEN 1 END)")} AS delay_rate_pct,
  {AVG_LATE} AS avg_delay_days
FROM base GROUP BY carrier"""

SUPPLIER_MONTHLY_TRENDS_SQL = PREFIX + f"""
SELECT supplier_id, delivery_month, any_value(supplier_name) AS supplier_name, CAST(count(*) AS BIGINT) AS total_shipments,
  {_cnt(D)} AS delivered_shipments, {_cnt(L)} AS delayed_shipments,
  {pct(f"count(CASE WHEN {L} THEN 1 END)", f"count(CASE WHEN {D} THEN 1 END)")} AS delay_rate_pct, {AVG_LATE} AS avg_delay_days
FROM base GROUP BY supplier_id, delivery_month"""

WAREHOUSE_DAILY_UTILIZATION_SQL = PREFIX + f"""
SELECT warehouse_id, ship_date, shipments, units_shipped, daily_capacity_units,
  {pct("units_shipped", "daily_capacity_units")} AS utilization_pct,
  CASE WHEN daily_capacity_units IS NOT NULL THEN units_shipped > daily_capacity_units END AS over_capacity
FROM (SELECT warehouse_id, ship_date, CAST(count(*) AS BIGINT) AS shipments,
        CAST(coalesce(sum(order_quantity), 0) AS BIGINT) AS units_shipped,
        any_value(daily_capacity_units) AS daily_capacity_units
      FROM base GROUP BY warehouse_id, ship_date) g"""

REGION_ON_TIME_SQL = PREFIX + f"""
SELECT customer_region, {_cnt(D)} AS delivered_shipments,
  {pct(f"count(CASE WHEN {OT} THEN 1 END)", f"count(CASE WHEN {D} THEN 1 END)")} AS on_time_delivery_rate_pct, {AVG_LATE} AS avg_delay_days
FROM base GROUP BY customer_region"""

PRIORITY_DELAYS_SQL = PREFIX + f"""
SELECT priority, {_cnt(D)} AS delivered_shipments, {_cnt(L)} AS delayed_shipments, {AVG_LATE} AS avg_delay_days,
  max(CASE WHEN {D} THEN delay_days END) AS max_delay_days
FROM base GROUP BY priority"""

_SR = "WITH " + CLEAN + "," + REPAIRED + "," + _base_cte() + ", sr AS (" + SUPPLIER_RELIABILITY_BODY + ")"
_WB = "WITH " + CLEAN + "," + REPAIRED + "," + _base_cte() + ", wb AS (" + WAREHOUSE_BOTTLENECKS_BODY + ")"
_KR = "WITH " + CLEAN + ", kr AS (" + STOCK_RISK_BODY + ")"
_HR = "WITH " + CLEAN + "," + REPAIRED + "," + _base_cte() + ", hr AS (" + HIGH_RISK_BODY + ")"

_SUPPLIER_COLS = (
    "supplier_id, supplier_name, supplier_country, reliability_band, reliability_score, delivered_shipments, "
    "delayed_shipments, on_time_delivery_rate_pct, avg_delay_days, supplier_reliability_score_pct"
)

WORST_SUPPLIERS_SQL = _SR + f"""
SELECT {_SUPPLIER_COLS} FROM sr
ORDER BY supplier_reliability_score_pct ASC NULLS LAST, delayed_shipments DESC, supplier_id LIMIT 25"""

WAREHOUSE_RANKING_SQL = _WB + """
SELECT warehouse_id, warehouse_name, warehouse_city, overload_risk_band, total_shipments, delayed_shipments,
  delay_rate_pct, overload_flag_rate_pct, avg_delay_days
FROM wb ORDER BY delay_rate_pct DESC NULLS FIRST, overload_flag_rate_pct DESC NULLS FIRST, warehouse_id"""

REPLENISHMENT_QUEUE_SQL = _KR + """
SELECT product_id, product_name, category, warehouse_id, warehouse_name, on_hand_units, reserved_units,
  available_units, reorder_point, stockout_risk_level, stock_coverage_ratio
FROM kr WHERE stockout_risk_level IN ('high', 'medium')
ORDER BY CASE WHEN stockout_risk_level = 'high' THEN 0 ELSE 1 END, stock_coverage_ratio ASC NULLS LAST,
  available_units ASC NULLS LAST, inventory_id LIMIT 50"""

TOP_DELAY_REASONS_SQL = (
    PREFIX
    + ", drs AS ("
    + DELAY_REASON_SHARES_BODY
    + """)
SELECT * FROM drs ORDER BY delayed_shipments DESC, delay_reason ASC NULLS LAST LIMIT 10"""
)

SHIPMENT_REVIEW_QUEUE_SQL = _HR + """
SELECT shipment_id, order_id, promised_delivery_date, actual_delivery_date, shipment_status, supplier_name,
  warehouse_name, product_name, priority, order_value_eur, delay_days, delay_reason, stockout_flag,
  warehouse_overload_flag, risk_level
FROM hr ORDER BY CASE risk_level WHEN 'critical' THEN 0 WHEN 'high' THEN 1 ELSE 2 END,
  delay_days DESC NULLS LAST, order_value_eur DESC NULLS LAST, shipment_id LIMIT 50"""

SUPPLIER_RISK_SEGMENTS_SQL = _SR + f"""
SELECT {_SUPPLIER_COLS},
  CASE WHEN supplier_reliability_score_pct < 55 THEN 'High Risk'
       WHEN supplier_reliability_score_pct < 70 THEN 'Watchlist' ELSE 'Stable' END AS supplier_risk_segment
FROM sr WHERE delivered_shipments >= 30"""

SUPPLIER_SEGMENT_COUNTS_SQL = _SR + """
SELECT supplier_risk_segment, CAST(count(*) AS BIGINT) AS suppliers FROM (
  SELECT CASE WHEN supplier_reliability_score_pct < 55 THEN 'High Risk'
              WHEN supplier_reliability_score_pct < 70 THEN 'Watchlist' ELSE 'Stable' END AS supplier_risk_segment
  FROM sr WHERE delivered_shipments >= 30) x GROUP BY supplier_risk_segment"""

SUPPLIER_DELAY_CONTRIBUTION_SQL = _SR + f"""
SELECT supplier_id, supplier_name, delayed_shipments,
  {pct("delayed_shipments", "sum(delayed_shipments) OVER ()")} AS delay_contribution_pct
FROM sr WHERE delayed_shipments > 0"""

INVENTORY_RISK_SUMMARY_SQL = _KR + f"""
SELECT warehouse_id, warehouse_name, warehouse_city, category, stockout_risk_level, CAST(count(*) AS BIGINT) AS sku_count,
  CAST(sum(on_hand_units) AS BIGINT) AS total_on_hand_units, CAST(sum(reserved_units) AS BIGINT) AS total_reserved_units,
  CAST(sum(available_units) AS BIGINT) AS total_available_units,
  {rnd("sum(CAST(round(stock_coverage_ratio * 100) AS BIGINT))", "100 * count(stock_coverage_ratio)")}
    AS avg_stock_coverage_ratio
FROM kr GROUP BY warehouse_id, warehouse_name, warehouse_city, category, stockout_risk_level"""

STOCKOUT_MATRIX_SQL = _KR + """
SELECT warehouse_id, any_value(warehouse_name) AS warehouse_name, category, CAST(count(*) AS BIGINT) AS high_risk_positions
FROM kr WHERE stockout_risk_level = 'high' GROUP BY warehouse_id, category"""

SLICER_MONTHS_SQL = PREFIX + "\nSELECT DISTINCT delivery_month FROM base"
SLICER_SUPPLIERS_SQL = _SR + "\nSELECT DISTINCT supplier_country, reliability_band FROM sr"
SLICER_WAREHOUSES_SQL = _WB + "\nSELECT DISTINCT warehouse_city, overload_risk_band FROM wb"
SLICER_CATEGORIES_SQL = PREFIX + "\nSELECT DISTINCT category FROM base"

SLICED_KPIS_SQL = PREFIX + f"""
SELECT CAST(count(*) AS BIGINT) AS total_shipments, {_cnt(D)} AS delivered_shipments, {_cnt(L)} AS delayed_shipments,
  {pct(f"count(CASE WHEN {OT} THEN 1 END)", f"count(CASE WHEN {D} THEN 1 END)")} AS on_time_delivery_rate_pct,
  {pct(f"count(CASE WHEN {L} THEN 1 END)", f"count(CASE WHEN {D} THEN 1 END)")} AS delayed_delivery_rate_pct,
  {AVG_LATE} AS avg_delay_days, CAST(sum(order_value_eur) AS DECIMAL(24,2)) AS total_order_value_eur
FROM base"""

RISK_CARDS_SQL = PREFIX + f"""
SELECT {_cnt(f"{L} AND delay_days >= 7")} AS critical_shipments,
  {_cnt(f"{L} AND NOT coalesce(delay_days >= 7, FALSE)")} AS high_shipments,
  {AVG_LATE} AS avg_delay_days,
  CAST(sum(CASE WHEN {L} THEN order_value_eur END) AS DECIMAL(24,2)) AS late_order_value_eur
FROM base"""

RISK_BY_PRIORITY_SQL = _HR + """
SELECT priority, risk_level, CAST(count(*) AS BIGINT) AS shipments FROM hr GROUP BY priority, risk_level"""

_RISK = """
  least(0.65, 0.05 + 0.55 * (1 - reliability_score)
    + CASE overload_risk_band WHEN 'low' THEN 0.02 WHEN 'medium' THEN 0.06 WHEN 'high' THEN 0.11 END
    + CASE WHEN order_date IS NULL THEN NULL WHEN month(order_date) >= 10 THEN 0.05 ELSE 0 END
    + CASE WHEN stockout_flag THEN 0.16 ELSE 0 END + CASE WHEN warehouse_overload_flag THEN 0.12 ELSE 0 END)"""

RULE_BASED_DELAY_RISK_SQL = PREFIX + f"\nSELECT shipment_id, CAST({_RISK} AS DOUBLE) AS delay_risk FROM base"

RULE_RISK_CALIBRATION_SQL = PREFIX + f"""
, scored AS (SELECT *, CAST({_RISK} AS DECIMAL(10,5)) AS risk FROM base WHERE {D})
SELECT CAST(floor(risk * 10) AS DOUBLE) / 10 AS risk_bucket, {_cnt(D)} AS delivered_shipments, {_cnt(L)} AS delayed_shipments,
  {pct(f"count(CASE WHEN {L} THEN 1 END)", f"count(CASE WHEN {D} THEN 1 END)")} AS observed_delay_rate_pct,
  {rnd("sum(CAST(risk * 100000 AS BIGINT))", "1000 * count(*)")} AS mean_predicted_risk_pct
FROM scored WHERE risk IS NOT NULL GROUP BY floor(risk * 10)"""

SHIPMENT_BASE_SQL = PREFIX + "\nSELECT * FROM base"

SHIPMENT_MART_SQL = "WITH " + CLEAN + "," + REPAIRED + """
SELECT s.shipment_id, s.order_id, o.order_date, strftime(s.promised_delivery_date, '%Y-%m') AS delivery_month,
  o.customer_region, s.supplier_id, sup.supplier_name, sup.reliability_score, sup.reliability_band, s.warehouse_id,
  w.warehouse_name, w.city, w.overload_risk_band, s.product_id, p.product_name, p.category, o.order_quantity,
  o.order_value_eur, o.priority, s.shipment_status, s.promised_delivery_date, s.actual_delivery_date, s.delay_days,
  s.is_delayed AS late_delivery_flag, s.delay_reason, s.stockout_flag AS stockout_risk_flag, s.warehouse_overload_flag
FROM r_shipments s LEFT JOIN c_orders o ON s.order_id = o.order_id
JOIN c_suppliers sup ON s.supplier_id = sup.supplier_id
JOIN c_warehouses w ON s.warehouse_id = w.warehouse_id
JOIN c_products p ON s.product_id = p.product_id"""


def clean_table_sql(name: str) -> str:
    return "WITH " + CLEAN + f"\nSELECT * FROM c_{name}"


REPAIR_DELAY_LABELS_SQL = "WITH " + CLEAN + "," + REPAIRED + "\nSELECT * FROM r_shipments"

IMPUTE_PROMISED_DATES_SQL = "WITH " + CLEAN + """
SELECT shipment_id, order_id, supplier_id, warehouse_id, product_id, ship_date, p AS promised_delivery_date,
  actual_delivery_date, CASE WHEN actual_delivery_date IS NOT NULL THEN d END AS delay_days,
  CASE WHEN actual_delivery_date IS NOT NULL THEN d > 0 END AS is_delayed,
  CASE WHEN actual_delivery_date IS NULL OR d <= 0 THEN NULL ELSE delay_reason END AS delay_reason,
  carrier, shipment_status, stockout_flag, warehouse_overload_flag
FROM (SELECT *, CAST(actual_delivery_date - p AS INTEGER) AS d FROM (
  SELECT *, coalesce(promised_delivery_date, CAST(ship_date + INTERVAL 5 DAY AS DATE)) AS p FROM c_shipments) x) y"""

AUDIT_DELAY_LABELS_SQL = "WITH " + CLEAN + """
SELECT CAST(count(CASE WHEN shipment_status = 'delivered' AND d IS NOT NULL AND is_delayed IS NOT NULL
                     AND is_delayed <> (d > 0) THEN 1 END) AS BIGINT) AS inconsistent_delay_labels
FROM (SELECT *, coalesce(CAST(actual_delivery_date - promised_delivery_date AS INTEGER), delay_days) AS d
      FROM c_shipments) x"""

AUDIT_STORED_LABELS_SQL = "WITH " + CLEAN + """
SELECT CAST(count(CASE WHEN shipment_status = 'delivered' AND delay_days IS NOT NULL
                     AND is_delayed IS DISTINCT FROM (delay_days > 0) THEN 1 END) AS BIGINT) AS inconsistent_delay_labels
FROM c_shipments"""

RAW_DELAY_PROFILE_SQL = "WITH " + CLEAN + f"""
SELECT CAST(count(*) AS BIGINT) AS delivered_shipments,
  {pct("count(CASE WHEN is_delayed = TRUE THEN 1 END)", "count(*)")} AS delayed_percentage,
  {rnd("sum(CASE WHEN is_delayed = TRUE THEN delay_days END)", "count(CASE WHEN is_delayed = TRUE AND delay_days IS NOT NULL THEN 1 END)")}
    AS average_delay_days_for_late_shipments
FROM c_shipments WHERE shipment_status = 'delivered'"""

RAW_TOP_REASONS_SQL = "WITH " + CLEAN + """
SELECT delay_reason, CAST(count(*) AS BIGINT) AS delayed_shipments FROM c_shipments WHERE is_delayed = TRUE
GROUP BY delay_reason ORDER BY delayed_shipments DESC, delay_reason ASC NULLS LAST LIMIT 5"""

FLAG_ORDER_STOCKOUTS_SQL = "WITH " + CLEAN + """
SELECT o.order_id, o.product_id, o.warehouse_id, o.order_quantity, i.on_hand_units,
  i.on_hand_units < o.order_quantity AS stockout_flag
FROM c_orders o LEFT JOIN c_inventory i ON o.product_id = i.product_id AND o.warehouse_id = i.warehouse_id"""

DERIVE_ORDER_FIELDS_SQL = "WITH " + CLEAN + "," + REPAIRED + """
SELECT order_id, derived_supplier_id, derived_order_value_eur, derived_order_status,
  (derived_supplier_id IS NOT DISTINCT FROM supplier_id AND derived_order_value_eur IS NOT DISTINCT FROM order_value_eur
   AND derived_order_status IS NOT DISTINCT FROM order_status) AS matches_stored
FROM (
  SELECT o.*, p.primary_supplier_id AS derived_supplier_id,
    TRY_CAST(round(o.order_quantity * p.unit_cost_eur, 2) AS DECIMAL(14,2)) AS derived_order_value_eur,
    CASE WHEN s.order_id IS NULL THEN NULL WHEN s.shipment_status = 'in_transit' THEN 'open' ELSE 'fulfilled' END
      AS derived_order_status
  FROM c_orders o LEFT JOIN c_products p ON o.product_id = p.product_id
  LEFT JOIN r_shipments s ON o.order_id = s.order_id) x"""

TABLE_ROW_COUNTS_SQL = "WITH " + CLEAN + "\n" + "\nUNION ALL ".join(
    f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM c_{n}" for n in sorted(TABLES)
)

CHECK_NON_NEGATIVE_SQL = "WITH " + CLEAN + "\n" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(CASE WHEN {c} < 0 THEN 1 END) AS BIGINT) AS negative_values, "
    f"count(CASE WHEN {c} < 0 THEN 1 END) = 0 AS passed FROM c_{t}"
    for t, c in (
        ("suppliers", "reliability_score"),
        ("suppliers", "standard_lead_time_days"),
        ("warehouses", "daily_capacity_units"),
        ("warehouses", "storage_capacity_units"),
        ("products", "unit_cost_eur"),
        ("products", "reorder_point"),
        ("inventory", "on_hand_units"),
        ("inventory", "reserved_units"),
        ("inventory", "reorder_point"),
        ("orders", "order_quantity"),
        ("orders", "order_value_eur"),
    )
)

ORPHAN_COUNTS_SQL = "WITH " + CLEAN + "\n" + "\nUNION ALL ".join(
    f"SELECT '{check}' AS check_name, CAST(count(*) AS BIGINT) AS invalid_rows FROM c_{child} c "
    f"WHERE c.{cc} IS NULL OR NOT EXISTS (SELECT 1 FROM c_{parent} p WHERE p.{pc} = c.{cc})"
    for check, child, cc, parent, pc in (
        ("products_missing_supplier", "products", "primary_supplier_id", "suppliers", "supplier_id"),
        ("inventory_missing_product", "inventory", "product_id", "products", "product_id"),
        ("inventory_missing_warehouse", "inventory", "warehouse_id", "warehouses", "warehouse_id"),
        ("orders_missing_product", "orders", "product_id", "products", "product_id"),
        ("orders_missing_supplier", "orders", "supplier_id", "suppliers", "supplier_id"),
        ("orders_missing_warehouse", "orders", "warehouse_id", "warehouses", "warehouse_id"),
        ("shipments_missing_order", "shipments", "order_id", "orders", "order_id"),
    )
)

CHECK_ROW_INVARIANTS_SQL = "WITH " + CLEAN + """
SELECT 'reserved_exceeds_on_hand' AS rule_name, CAST(count(CASE WHEN reserved_units > on_hand_units THEN 1 END) AS BIGINT) AS violations
FROM c_inventory
UNION ALL SELECT 'delivered_without_actual_date', CAST(count(CASE WHEN shipment_status = 'delivered'
  AND actual_delivery_date IS NULL THEN 1 END) AS BIGINT) FROM c_shipments
UNION ALL SELECT 'in_transit_with_outcome', CAST(count(CASE WHEN shipment_status = 'in_transit' AND (actual_delivery_date
  IS NOT NULL OR delay_days IS NOT NULL OR is_delayed IS NOT NULL) THEN 1 END) AS BIGINT) FROM c_shipments"""

CHECK_ALTERNATE_KEYS_SQL = "WITH " + CLEAN + """
SELECT 'inventory' AS table_name, 'product_id,warehouse_id' AS key_columns, CAST(count(*) AS BIGINT) AS duplicate_keys
FROM (SELECT product_id, warehouse_id FROM c_inventory WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL
      GROUP BY 1, 2 HAVING count(*) > 1) x
UNION ALL SELECT 'shipments', 'order_id', CAST(count(*) AS BIGINT)
FROM (SELECT order_id FROM c_shipments WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) y"""

RECONCILE_BASE_ROWS_SQL = PREFIX + """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM r_shipments) AS shipment_table_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM base) AS analytics_base_rows"""

DUPLICATE_BASE_SHIPMENTS_SQL = PREFIX + """
SELECT CAST(count(*) AS BIGINT) AS duplicate_shipment_ids
FROM (SELECT shipment_id FROM base GROUP BY shipment_id HAVING count(*) > 1) x"""

_LATEST = """
latest AS (
  SELECT shipment_id AS u_shipment_id, arg_max(u, (event_time, update_id)) AS w
  FROM (SELECT shipment_id, event_time, update_id, struct_pack(change_type, shipment_status, promised_delivery_date,
          actual_delivery_date, delay_days, is_delayed, delay_reason, carrier) AS u
        FROM shipment_updates {where}) f
  GROUP BY shipment_id),
merged AS (
  SELECT s.shipment_id, s.order_id, s.supplier_id, s.warehouse_id, s.product_id, s.ship_date,
    CASE WHEN w.change_type = 'upsert' AND w.promised_delivery_date IS NOT NULL THEN w.promised_delivery_date
         ELSE s.promised_delivery_date END AS promised_delivery_date,
    CASE WHEN w.change_type = 'upsert' THEN w.actual_delivery_date ELSE s.actual_delivery_date END AS actual_delivery_date,
    CASE WHEN w.change_type = 'upsert' THEN w.delay_days ELSE s.delay_days END AS delay_days,
    CASE WHEN w.change_type = 'upsert' THEN w.is_delayed ELSE s.is_delayed END AS is_delayed,
    CASE WHEN w.change_type = 'upsert' THEN w.delay_reason ELSE s.delay_reason END AS delay_reason,
    CASE WHEN w.change_type = 'upsert' THEN w.carrier ELSE s.carrier END AS carrier,
    CASE WHEN w.change_type = 'upsert' THEN w.shipment_status ELSE s.shipment_status END AS shipment_status,
    s.stockout_flag, s.warehouse_overload_flag
  FROM r_shipments s LEFT JOIN latest ON s.shipment_id = latest.u_shipment_id
  WHERE w.change_type IS NULL OR w.change_type <> 'delete')"""

APPLY_SHIPMENT_UPDATES_SQL = (
    "WITH " + CLEAN + "," + REPAIRED + "," + _LATEST.format(where="") + "\nSELECT * FROM merged"
)

SHIPMENT_STATE_AS_OF_SQL = (
    "WITH "
    + CLEAN
    + ","
    + REPAIRED
    + ","
    + _LATEST.format(where="WHERE extracted_at <= TIMESTAMPTZ '2027-01-20 00:00:00+00'")
    + "\nSELECT shipment_status, CAST(count(*) AS BIGINT) AS shipments FROM merged GROUP BY shipment_status"
)

REFRESHED_DELIVERY_OVERVIEW_SQL = (
    "WITH "
    + CLEAN
    + ","
    + REPAIRED
    + ","
    + _LATEST.format(where="")
    + ","
    + _base_cte("merged")
    + DELIVERY_OVERVIEW_BODY
)


CARRIER_MONTHLY_TRENDS_SQL = PREFIX + f"""
SELECT carrier, delivery_month, CAST(count(*) AS BIGINT) AS total_shipments, {_cnt(D)} AS delivered_shipments,
  {_cnt(L)} AS delayed_shipments, {pct(f"count(CASE WHEN {L} THEN 1 END)", f"count(CASE WHEN {D} THEN 1 END)")} AS delay_rate_pct, {AVG_LATE} AS avg_delay_days
FROM base GROUP BY carrier, delivery_month"""

WAREHOUSE_OVERLOAD_DAYS_SQL = PREFIX + f"""
SELECT warehouse_id, ship_date, warehouse_name, units_shipped, daily_capacity_units,
  {pct("units_shipped", "daily_capacity_units")} AS utilization_pct, delivered_shipments, delayed_shipments,
  {pct("delayed_shipments", "delivered_shipments")} AS delay_rate_pct
FROM (SELECT warehouse_id, ship_date, any_value(warehouse_name) AS warehouse_name,
        any_value(daily_capacity_units) AS daily_capacity_units,
        CAST(coalesce(sum(order_quantity), 0) AS BIGINT) AS units_shipped,
        {_cnt(D)} AS delivered_shipments, {_cnt(L)} AS delayed_shipments
      FROM base GROUP BY warehouse_id, ship_date) g
WHERE daily_capacity_units IS NOT NULL AND units_shipped > daily_capacity_units"""

FEED_LAG_PROFILE_SQL = f"""
WITH feed AS (SELECT DISTINCT * FROM shipment_updates),
lags AS (SELECT warehouse_id, CAST(DATE '1970-01-01' + CAST(floor(epoch(event_time) / 86400) AS INTEGER) AS DATE) AS event_date,
           epoch_us(extracted_at) - epoch_us(event_time) AS lag FROM feed)
SELECT warehouse_id, event_date, CAST(count(*) AS BIGINT) AS records,
  {rnd("sum(lag)", "count(*) * CAST(3600000000 AS BIGINT)")} AS avg_lag_hours,
  CAST(max(lag) AS DOUBLE) / 3600000000 AS max_lag_hours,
  CAST(count(CASE WHEN lag > 48 * CAST(3600000000 AS BIGINT) THEN 1 END) AS BIGINT) AS late_captured_records
FROM lags GROUP BY 1, 2"""


ALLOCATE_OPEN_ORDERS_SQL = "WITH " + CLEAN + """,
claims AS (
  SELECT o.*, CAST(greatest(coalesce(order_quantity, 0), 0) AS BIGINT) AS claim,
    coalesce((SELECT greatest(sum(coalesce(on_hand_units, 0) - coalesce(reserved_units, 0)), 0) FROM c_inventory i
              WHERE i.product_id = o.product_id AND i.warehouse_id = o.warehouse_id), 0) AS free
  FROM c_orders o WHERE order_status = 'open'),
served AS (
  SELECT *, CAST(greatest(least(claim, free - coalesce(sum(claim) OVER (
      PARTITION BY product_id, warehouse_id
      ORDER BY CASE priority WHEN 'critical' THEN 0 WHEN 'expedited' THEN 1 WHEN 'standard' THEN 2 ELSE 3 END,
        order_date NULLS LAST, order_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)), 0) AS BIGINT) AS allocated_units
  FROM claims)
SELECT order_id, product_id, warehouse_id, priority, order_date, order_quantity, allocated_units,
  claim - allocated_units AS short_units,
  CASE WHEN claim = allocated_units THEN 'full' WHEN allocated_units = 0 THEN 'none' ELSE 'partial' END AS allocation_status
FROM served"""

AS_OF_DELAY_RATES_SQL = "WITH mart AS (" + SHIPMENT_MART_SQL + """),
known AS (
  SELECT supplier_id, warehouse_id, category, actual_delivery_date, CASE WHEN late_delivery_flag THEN 1.0 ELSE 0.0 END AS late
  FROM mart WHERE shipment_status = 'delivered')
SELECT m.shipment_id, m.order_date,
  CASE WHEN m.order_date IS NOT NULL THEN coalesce(avg(late) FILTER (k.supplier_id = m.supplier_id), avg(late), 0.4) END
    AS supplier_historical_delay_rate,
  CASE WHEN m.order_date IS NOT NULL THEN coalesce(avg(late) FILTER (k.warehouse_id = m.warehouse_id), avg(late), 0.4) END
    AS warehouse_historical_delay_rate,
  CASE WHEN m.order_date IS NOT NULL THEN coalesce(avg(late) FILTER (k.category = m.category), avg(late), 0.4) END
    AS category_historical_delay_rate
FROM mart m LEFT JOIN known k ON k.actual_delivery_date < m.order_date
GROUP BY m.shipment_id, m.order_date"""

BUILD_SHIPMENT_HISTORY_SQL = "WITH " + CLEAN + "," + REPAIRED + """,
records AS (
  SELECT * FROM shipment_updates
  QUALIFY row_number() OVER (PARTITION BY shipment_id, event_time ORDER BY update_id DESC) = 1),
versions AS (
  SELECT shipment_id, NULL AS valid_from, 'upsert' AS change_type, shipment_status, promised_delivery_date,
    actual_delivery_date, delay_days, is_delayed, delay_reason, carrier
  FROM r_shipments
  UNION ALL
  SELECT r.shipment_id, r.event_time, r.change_type, r.shipment_status,
    coalesce(r.promised_delivery_date, s.promised_delivery_date), r.actual_delivery_date, r.delay_days, r.is_delayed,
    r.delay_reason, r.carrier
  FROM records r JOIN r_shipments s ON r.shipment_id = s.shipment_id)
SELECT shipment_id, valid_from, valid_to, shipment_status, promised_delivery_date, actual_delivery_date, delay_days,
  is_delayed, delay_reason, carrier
FROM (SELECT *, lead(valid_from) OVER (PARTITION BY shipment_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM versions)
WHERE change_type <> 'delete'"""


PLAN_STOCK_TRANSFERS_SQL = _KR + """,
amounts AS (
  SELECT *, CASE WHEN stockout_risk_level = 'high' THEN ceil(1.5 * reorder_point) - on_hand_units
    WHEN stockout_risk_level = 'low' AND available_units IS NOT NULL
    THEN least(on_hand_units - ceil(1.5 * reorder_point), available_units) END AS units
  FROM kr),
needs AS (
  SELECT *, sum(units) OVER (PARTITION BY product_id ORDER BY stock_coverage_ratio NULLS LAST, available_units NULLS LAST, inventory_id
    ROWS UNBOUNDED PRECEDING) AS upto
  FROM amounts WHERE stockout_risk_level = 'high' AND units > 0),
spares AS (
  SELECT *, sum(units) OVER (PARTITION BY product_id ORDER BY units DESC, inventory_id ROWS UNBOUNDED PRECEDING) AS upto
  FROM amounts WHERE stockout_risk_level = 'low' AND units > 0)
SELECT n.product_id, s.inventory_id AS from_inventory_id, s.warehouse_id AS from_warehouse_id, n.inventory_id AS to_inventory_id,
  n.warehouse_id AS to_warehouse_id, CAST(least(n.upto, s.upto) - greatest(n.upto - n.units, s.upto - s.units) AS BIGINT) AS units
FROM needs n JOIN spares s ON n.product_id = s.product_id AND n.upto > s.upto - s.units AND s.upto > n.upto - n.units"""

WAREHOUSE_BACKLOG_SQL = PREFIX + """,
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2026-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS t(d)),
stays AS (
  SELECT warehouse_id, ship_date, promised_delivery_date, order_value_eur,
    CASE WHEN shipment_status = 'delivered' THEN actual_delivery_date ELSE DATE '9999-12-31' END AS gone
  FROM base WHERE shipment_status IN ('delivered', 'in_transit')),
places AS (SELECT DISTINCT warehouse_id FROM base)
SELECT p.warehouse_id, d.day, count(s.ship_date) AS shipments_under_way,
  count(CASE WHEN d.day > s.promised_delivery_date THEN 1 END) AS overdue_shipments,
  CAST(coalesce(sum(CASE WHEN d.day > s.promised_delivery_date THEN s.order_value_eur END), 0) AS DECIMAL(24,2)) AS overdue_order_value_eur
FROM places p CROSS JOIN days d
LEFT JOIN stays s ON s.warehouse_id = p.warehouse_id AND s.ship_date <= d.day AND d.day < s.gone
GROUP BY p.warehouse_id, d.day"""

ESTIMATE_ARRIVALS_SQL = "WITH " + CLEAN + "," + REPAIRED + """,
deliveries AS (
  SELECT supplier_id, actual_delivery_date - ship_date AS took FROM r_shipments
  WHERE shipment_status = 'delivered' AND actual_delivery_date >= ship_date),
open AS (SELECT *, DATE '2027-01-01' - ship_date AS days_in_transit FROM r_shipments WHERE shipment_status = 'in_transit'),
compared AS (
  SELECT o.*, took, count(took) OVER (PARTITION BY shipment_id) AS n,
    count(took) OVER (PARTITION BY shipment_id ORDER BY took RANGE UNBOUNDED PRECEDING) AS upto
  FROM open o LEFT JOIN deliveries d ON d.supplier_id = o.supplier_id AND took >= days_in_transit)
SELECT shipment_id, any_value(supplier_id) AS supplier_id, any_value(ship_date) AS ship_date,
  any_value(promised_delivery_date) AS promised_delivery_date, any_value(days_in_transit) AS days_in_transit,
  count(took) AS comparable_deliveries,
  any_value(ship_date) + CAST(min(CASE WHEN 2 * upto >= n THEN took END) AS INTEGER) AS expected_arrival_date,
  any_value(ship_date) + CAST(min(CASE WHEN 10 * upto >= 9 * n THEN took END) AS INTEGER) AS latest_arrival_date,
  avg(CASE WHEN ship_date + CAST(took AS INTEGER) > promised_delivery_date THEN 1.0
    WHEN ship_date + CAST(took AS INTEGER) <= promised_delivery_date THEN 0.0 END) AS late_probability
FROM compared GROUP BY shipment_id"""


def sql_by_job() -> dict[str, str]:
    """Job name -> reference SQL, for every job that has one."""
    out = {
        "shipment_base": SHIPMENT_BASE_SQL,
        "shipment_mart": SHIPMENT_MART_SQL,
        "flag_order_stockouts": FLAG_ORDER_STOCKOUTS_SQL,
        "derive_order_fields": DERIVE_ORDER_FIELDS_SQL,
        "rule_based_delay_risk": RULE_BASED_DELAY_RISK_SQL,
        "delivery_overview": DELIVERY_OVERVIEW_SQL,
        "supplier_reliability": SUPPLIER_RELIABILITY_SQL,
        "warehouse_bottlenecks": WAREHOUSE_BOTTLENECKS_SQL,
        "inventory_stockout_risk": INVENTORY_STOCKOUT_RISK_SQL,
        "monthly_delay_trends": MONTHLY_DELAY_TRENDS_SQL,
        "category_delays": CATEGORY_DELAYS_SQL,
        "delay_reason_shares": DELAY_REASON_SHARES_SQL,
        "high_risk_shipments": HIGH_RISK_SHIPMENTS_SQL,
        "carrier_delay_performance": CARRIER_DELAY_PERFORMANCE_SQL,
        "supplier_monthly_trends": SUPPLIER_MONTHLY_TRENDS_SQL,
        "warehouse_daily_utilization": WAREHOUSE_DAILY_UTILIZATION_SQL,
        "rule_risk_calibration": RULE_RISK_CALIBRATION_SQL,
        "region_on_time": REGION_ON_TIME_SQL,
        "priority_delays": PRIORITY_DELAYS_SQL,
        "worst_suppliers": WORST_SUPPLIERS_SQL,
        "warehouse_ranking": WAREHOUSE_RANKING_SQL,
        "replenishment_queue": REPLENISHMENT_QUEUE_SQL,
        "top_delay_reasons": TOP_DELAY_REASONS_SQL,
        "shipment_review_queue": SHIPMENT_REVIEW_QUEUE_SQL,
        "supplier_risk_segments": SUPPLIER_RISK_SEGMENTS_SQL,
        "supplier_segment_counts": SUPPLIER_SEGMENT_COUNTS_SQL,
        "supplier_delay_contribution": SUPPLIER_DELAY_CONTRIBUTION_SQL,
        "inventory_risk_summary": INVENTORY_RISK_SUMMARY_SQL,
        "stockout_matrix": STOCKOUT_MATRIX_SQL,
        "slicer_months": SLICER_MONTHS_SQL,
        "slicer_suppliers": SLICER_SUPPLIERS_SQL,
        "slicer_warehouses": SLICER_WAREHOUSES_SQL,
        "slicer_categories": SLICER_CATEGORIES_SQL,
        "sliced_kpis": SLICED_KPIS_SQL,
        "risk_cards": RISK_CARDS_SQL,
        "risk_by_priority": RISK_BY_PRIORITY_SQL,
        "repair_delay_labels": REPAIR_DELAY_LABELS_SQL,
        "impute_promised_dates": IMPUTE_PROMISED_DATES_SQL,
        "audit_delay_labels": AUDIT_DELAY_LABELS_SQL,
        "audit_stored_labels": AUDIT_STORED_LABELS_SQL,
        "raw_delay_profile": RAW_DELAY_PROFILE_SQL,
        "raw_top_reasons": RAW_TOP_REASONS_SQL,
        "table_row_counts": TABLE_ROW_COUNTS_SQL,
        "check_non_negative": CHECK_NON_NEGATIVE_SQL,
        "orphan_counts": ORPHAN_COUNTS_SQL,
        "check_row_invariants": CHECK_ROW_INVARIANTS_SQL,
        "check_alternate_keys": CHECK_ALTERNATE_KEYS_SQL,
        "reconcile_base_rows": RECONCILE_BASE_ROWS_SQL,
        "duplicate_base_shipments": DUPLICATE_BASE_SHIPMENTS_SQL,
        "apply_shipment_updates": APPLY_SHIPMENT_UPDATES_SQL,
        "shipment_state_as_of": SHIPMENT_STATE_AS_OF_SQL,
        "refreshed_delivery_overview": REFRESHED_DELIVERY_OVERVIEW_SQL,
        "carrier_monthly_trends": CARRIER_MONTHLY_TRENDS_SQL,
        "warehouse_overload_days": WAREHOUSE_OVERLOAD_DAYS_SQL,
        "feed_lag_profile": FEED_LAG_PROFILE_SQL,
        "allocate_open_orders": ALLOCATE_OPEN_ORDERS_SQL,
        "as_of_delay_rates": AS_OF_DELAY_RATES_SQL,
        "build_shipment_history": BUILD_SHIPMENT_HISTORY_SQL,
        "plan_stock_transfers": PLAN_STOCK_TRANSFERS_SQL,
        "warehouse_backlog": WAREHOUSE_BACKLOG_SQL,
        "estimate_arrivals": ESTIMATE_ARRIVALS_SQL,
    }
    for name in TABLES:
        out[f"clean_{name}"] = clean_table_sql(name)
    return out
