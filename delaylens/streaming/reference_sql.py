"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs.

Each constant states what a streaming job's output holds once the whole feed
has been read, over the feed registered as the view `shipment_updates`.
"""

from __future__ import annotations

from delaylens.operators.reference_sql import rnd

DISTINCT_FEED = "feed AS (SELECT DISTINCT * FROM shipment_updates)"

STREAM_DEDUPE_UPDATES_SQL = "SELECT DISTINCT * FROM shipment_updates"

STREAM_LATE_ARRIVALS_SQL = f"""WITH {DISTINCT_FEED}
SELECT update_id, shipment_id, warehouse_id, event_time, extracted_at,
  CAST(epoch_us(extracted_at) - epoch_us(event_time) AS DOUBLE) / 3600000000 AS lag_hours
FROM feed WHERE epoch_us(extracted_at) - epoch_us(event_time) > 48 * 3600 * CAST(1000000 AS BIGINT)"""

STREAM_DAILY_DELIVERY_COUNTS_SQL = f"""WITH {DISTINCT_FEED}
SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch(event_time) / 86400) AS INTEGER) AS DATE) AS event_date, warehouse_id,
  CAST(count(*) AS BIGINT) AS delivered_updates, CAST(count(CASE WHEN is_delayed = TRUE THEN 1 END) AS BIGINT) AS late_updates,
  {rnd("sum(delay_days)", "count(delay_days)")} AS avg_delay_days
FROM feed WHERE change_type = 'upsert' AND shipment_status = 'delivered'
GROUP BY 1, 2"""

STREAM_LATEST_STATUS_BY_WAREHOUSE_SQL = f"""WITH {DISTINCT_FEED},
latest AS (
  SELECT shipment_id, arg_max(struct_pack(warehouse_id, change_type, shipment_status), (event_time, update_id)) AS w
  FROM feed GROUP BY shipment_id)
SELECT w.warehouse_id AS warehouse_id,
  CASE WHEN w.change_type = 'delete' THEN 'cancelled' ELSE w.shipment_status END AS latest_state,
  CAST(count(*) AS BIGINT) AS shipments
FROM latest GROUP BY 1, 2"""


def stream_sql_by_job() -> dict[str, str]:
    return {
        "stream_dedupe_updates": STREAM_DEDUPE_UPDATES_SQL,
        "stream_late_arrivals": STREAM_LATE_ARRIVALS_SQL,
        "stream_daily_delivery_counts": STREAM_DAILY_DELIVERY_COUNTS_SQL,
        "stream_latest_status_by_warehouse": STREAM_LATEST_STATUS_BY_WAREHOUSE_SQL,
    }
