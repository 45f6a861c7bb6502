"""Reference SQL (DuckDB dialect) for the single-block jobs in ``blocks``."""

from __future__ import annotations

from ordermart.plans.warehouse_sql import CALENDAR, FACTS, LOOKUPS, REPORT, _with

ORDER_COLS = "o.order_id, o.city_id, o.poi_id, o.user_id, o.terminal_id, o.fee, o.order_time, o.status, o.remark, o.day_id"

CONFORM_SCHEMA_SQL = """
SELECT day_id, order_id, CAST(delivery_type_id AS BIGINT) AS carrier_id,
       CAST(delivery_time AS BIGINT) AS delivery_time
FROM raw_deliveries
"""

HISTORY_BEFORE_DAY_SQL = "SELECT * FROM raw_orders WHERE day_id < (SELECT MAX(day_id) FROM raw_orders)"

COMPLETED_ORDERS_SQL = "SELECT * FROM raw_orders WHERE status = 9"

MALFORMED_RECORD_FILTER_SQL = _with(LOOKUPS) + "SELECT line FROM terminal_split WHERE len(f) = 4"

FLATTEN_HIERARCHY_SQL = """
SELECT p.province_id, p.province_name, u.c.city_id AS city_id, u.c.city_name AS city_name
FROM raw_provinces p, unnest(p.citys) AS u(c)
"""

JOIN_GEOGRAPHY_SQL = _with(LOOKUPS) + f"""
SELECT {ORDER_COLS}, g.province_id, g.province_name, g.city_name
FROM (SELECT DISTINCT * FROM raw_orders) o LEFT JOIN dim_city g ON o.city_id = g.city_id
"""

JOIN_DELIVERY_TYPE_SQL = _with(LOOKUPS) + """
SELECT d.*, t.delivery_name
FROM (SELECT DISTINCT * FROM raw_deliveries) d LEFT JOIN dim_delivery_type t ON d.delivery_type_id = t.delivery_id
"""

JOIN_ORDER_DELIVERY_SQL = f"""
SELECT {ORDER_COLS}, d.shipping_fee, d.rider, d.delivery_type_id, d.delivery_time
FROM (SELECT DISTINCT * FROM raw_orders) o
LEFT JOIN (SELECT DISTINCT * FROM raw_deliveries) d ON o.order_id = d.order_id AND o.day_id = d.day_id
"""

JOIN_TERMINAL_DEFAULTS_SQL = _with(LOOKUPS) + f"""
SELECT {ORDER_COLS},
  CASE WHEN t.terminal_id IS NULL THEN 0 ELSE t.platform_id END AS platform_id,
  CASE WHEN t.terminal_id IS NULL THEN '未知' ELSE t.platform_name END AS platform_name,
  CASE WHEN t.terminal_id IS NULL THEN '未知' ELSE t.terminal_name END AS terminal_name
FROM (SELECT DISTINCT * FROM raw_orders) o LEFT JOIN dim_terminal t ON o.terminal_id = t.terminal_id
"""

JOIN_PROMOTION_TYPE_SQL = _with(LOOKUPS, FACTS) + """
SELECT u.order_id, u.act_id, u.charge_fee, u.day_id, p.act_type_id, p.act_type_name, p.act_name
FROM promotion_uses u LEFT JOIN dim_promotion p ON u.act_id = p.act_id
"""

JOIN_DAILY_SNAPSHOTS_SQL = _with(LOOKUPS, FACTS) + f"""
SELECT {ORDER_COLS}, m.poi_name, m.phone, m.address, u.user_name, u.gender
FROM (SELECT DISTINCT * FROM raw_orders) o
LEFT JOIN merchant_snapshot m ON o.poi_id = m.poi_id AND o.day_id = m.day_id
LEFT JOIN user_snapshot u ON o.user_id = u.user_id AND o.day_id = u.day_id
"""

JOIN_ORDER_SUBSIDIES_SQL = _with(LOOKUPS, FACTS) + f"""
SELECT {ORDER_COLS}, s.plat_charge_fee, s.poi_charge_fee
FROM (SELECT DISTINCT * FROM raw_orders) o
LEFT JOIN order_subsidies s ON o.order_id = s.order_id AND o.day_id = s.day_id
"""

NEW_CUSTOMER_FLAG_SQL = _with(LOOKUPS, FACTS) + f"""
SELECT {ORDER_COLS}, CASE WHEN fp.user_id IS NOT NULL THEN 1 ELSE 0 END AS new_old_id
FROM (SELECT DISTINCT * FROM raw_orders) o
LEFT JOIN first_purchases fp ON o.user_id = fp.user_id AND o.day_id = fp.day_id
"""

CUSTOMER_TYPE_LABEL_SQL = _with(LOOKUPS, FACTS) + f"""
SELECT {ORDER_COLS}, CASE WHEN fp.user_id IS NOT NULL THEN 1 ELSE 0 END AS new_old_id,
  COALESCE(ct.new_old_name, '未知') AS new_old_name
FROM (SELECT DISTINCT * FROM raw_orders) o
LEFT JOIN first_purchases fp ON o.user_id = fp.user_id AND o.day_id = fp.day_id
LEFT JOIN dim_customer_type ct ON ct.new_old_id = CASE WHEN fp.user_id IS NOT NULL THEN 1 ELSE 0 END
"""

JOIN_CALENDAR_SQL = _with(CALENDAR) + f"""
SELECT {ORDER_COLS}, c.week_id, c.month_id
FROM (SELECT DISTINCT * FROM raw_orders) o LEFT JOIN calendar c ON o.day_id = c.day_id
"""

UNSEEN_USERS_ANTI_JOIN_SQL = """
WITH last AS (SELECT MAX(day_id) AS d FROM raw_orders),
today AS (
  SELECT user_id, day_id, order_id, poi_id, order_time FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
                                 ORDER BY order_time NULLS FIRST, order_id, poi_id NULLS FIRST) AS rn
    FROM raw_orders WHERE day_id = (SELECT d FROM last)) WHERE rn = 1)
SELECT * FROM today t
WHERE NOT EXISTS (SELECT 1 FROM raw_orders h
                  WHERE h.day_id < (SELECT d FROM last) AND h.user_id IS NOT DISTINCT FROM t.user_id)
"""

MERCHANT_DAILY_FIGURES_SQL = _with(LOOKUPS, FACTS) + """
SELECT poi_id, poi_name, phone, address, day_id,
       CAST(COUNT(*) AS BIGINT) AS order_num_d, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS user_num,
       CAST(SUM(poi_charge_fee) AS DECIMAL(18,2)) AS poi_charge_fee,
       CAST(SUM(fee) AS DECIMAL(18,2)) AS original_fee,
       CAST(SUM(fee - shipping_fee - poi_charge_fee) AS DECIMAL(18,2)) AS actual_fee
FROM order_detail WHERE status = 9
GROUP BY poi_id, poi_name, phone, address, day_id
"""

UNION_PROMOTIONS_SQL = "SELECT * FROM raw_platform_promotions UNION ALL SELECT * FROM raw_merchant_promotions"

DEDUPE_PROMOTIONS_SQL = (
    "SELECT DISTINCT * FROM (SELECT * FROM raw_platform_promotions UNION ALL SELECT * FROM raw_merchant_promotions)"
)

DAY_PARTITION_SCAN_SQL = "SELECT * FROM raw_orders"

RUNNING_TOTALS_SQL = _with(LOOKUPS, FACTS, CALENDAR, REPORT) + """
SELECT poi_id, poi_name, phone, address, day_id, order_num_d, order_num_w, order_num_m, order_num_all
FROM merchant_report
"""
