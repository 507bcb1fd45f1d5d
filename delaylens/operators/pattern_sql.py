"""Reference SQL for the patterns of late deliveries, over a table named shipment_base."""

LATE_DELIVERY_PATTERNS = """
WITH delivered AS (
    SELECT reliability_band, warehouse_id, category, carrier,
           CASE WHEN stockout_flag THEN TRUE END AS stockout_flag,
           CASE WHEN warehouse_overload_flag THEN TRUE END AS warehouse_overload_flag,
           COALESCE(is_delayed, FALSE) AS late
    FROM shipment_base WHERE shipment_status = 'delivered'
), chosen AS (
    SELECT d.late, m.mask,
           CASE WHEN m.mask & 1 > 0 THEN reliability_band END AS reliability_band,
           CASE WHEN m.mask & 2 > 0 THEN warehouse_id END AS warehouse_id,
           CASE WHEN m.mask & 4 > 0 THEN category END AS category,
           CASE WHEN m.mask & 8 > 0 THEN carrier END AS carrier,
           CASE WHEN m.mask & 16 > 0 THEN stockout_flag END AS stockout_flag,
           CASE WHEN m.mask & 32 > 0 THEN warehouse_overload_flag END AS warehouse_overload_flag
    FROM delivered d, (SELECT unnest(range(1, 64)) AS mask) m
    WHERE (m.mask & 1 = 0 OR reliability_band IS NOT NULL) AND (m.mask & 2 = 0 OR warehouse_id IS NOT NULL)
      AND (m.mask & 4 = 0 OR category IS NOT NULL) AND (m.mask & 8 = 0 OR carrier IS NOT NULL)
      AND (m.mask & 16 = 0 OR stockout_flag) AND (m.mask & 32 = 0 OR warehouse_overload_flag)
), total AS (SELECT count(*) AS n, count(*) FILTER (WHERE late) AS late FROM delivered)
SELECT reliability_band, warehouse_id, category, carrier, stockout_flag, warehouse_overload_flag,
       count(*) AS delivered_shipments, count(*) FILTER (WHERE c.late) AS delayed_shipments,
       count(*) FILTER (WHERE c.late) / any_value(t.late) AS support,
       count(*) FILTER (WHERE c.late) / count(*) AS delay_rate,
       (count(*) FILTER (WHERE c.late) / count(*)) / (any_value(t.late) / any_value(t.n)) AS lift
FROM chosen c, total t
GROUP BY mask, reliability_band, warehouse_id, category, carrier, stockout_flag, warehouse_overload_flag
HAVING count(*) FILTER (WHERE c.late) > 0 AND count(*) FILTER (WHERE c.late) / any_value(t.late) >= $min_support
"""
