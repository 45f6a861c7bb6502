"""Reference SQL (DuckDB dialect) for the streaming jobs' final tables.

Once every row has arrived, each streaming table equals a batch query over the
whole feed; these constants state those queries.
"""

from __future__ import annotations

from ordermart.plans.history_sql import ORDER_CURRENT_STATE_SQL
from ordermart.plans.warehouse_sql import FIRST_PURCHASES_SQL, ORDER_SUBSIDIES_SQL

ORDERS_STREAM_LANDING_SQL = "SELECT DISTINCT * FROM raw_orders"

STREAMING_ORDER_STATE_SQL = ORDER_CURRENT_STATE_SQL

STREAMING_MERCHANT_DAY_COUNTS_SQL = r"""
SELECT poi_id, day_id, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS completed_orders,
       CAST(COALESCE(SUM(fee), 0) AS DECIMAL(18,2)) AS gross
FROM (SELECT DISTINCT * FROM raw_orders) WHERE status = 9 GROUP BY poi_id, day_id
"""

STREAMING_CITY_HOURLY_WINDOWS_SQL = r"""
SELECT city_id, date_trunc('hour', order_time) AS window_start,
       date_trunc('hour', order_time) + INTERVAL 1 HOUR AS window_end,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(COUNT(DISTINCT order_id) FILTER (WHERE status = 9) AS BIGINT) AS completed
FROM (SELECT DISTINCT * FROM raw_orders) WHERE order_time IS NOT NULL GROUP BY ALL
"""

STREAMING_FIRST_PURCHASE_ALERTS_SQL = FIRST_PURCHASES_SQL

STREAMING_ORDER_DELIVERY_JOIN_SQL = r"""
SELECT o.order_id, o.day_id, o.status, o.fee, d.shipping_fee, d.rider, d.delivery_time
FROM (SELECT DISTINCT * FROM raw_orders) o
LEFT JOIN (SELECT DISTINCT * FROM raw_deliveries) d ON o.order_id = d.order_id AND o.day_id = d.day_id
"""

STREAMING_ORDER_SUBSIDIES_SQL = ORDER_SUBSIDIES_SQL

STREAMING_STUCK_PICKUPS_SQL = r"""
WITH e AS (SELECT DISTINCT order_id, status, event_time FROM raw_delivery_events
           WHERE status IS NOT NULL AND event_time IS NOT NULL),
w AS (
  SELECT a.order_id, a.event_time AS waiting_since, min(b.event_time) AS ended_at
  FROM e a LEFT JOIN e b ON b.order_id = a.order_id AND b.status IN (4, 6, 9) AND b.event_time >= a.event_time
  WHERE a.status = 3 GROUP BY ALL)
SELECT order_id, waiting_since, waiting_since + INTERVAL 15 MINUTE AS alert_at, ended_at
FROM w WHERE coalesce(ended_at, (SELECT max(event_time) FROM e)) > waiting_since + INTERVAL 15 MINUTE
"""
