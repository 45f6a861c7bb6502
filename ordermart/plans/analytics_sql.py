"""Reference SQL (DuckDB dialect) for the reports and audits.

Each constant states over the raw source tables what the matching job returns;
tests compare the two.
"""

from __future__ import annotations

from ordermart.plans.warehouse_sql import CALENDAR, FACTS, LOOKUPS, REPORT, _with

_WEEK = (
    "strftime(date_trunc('week', strptime({d}, '%Y%m%d')), '%Y%m%d') || '-' || "
    "strftime(date_trunc('week', strptime({d}, '%Y%m%d')) + INTERVAL 6 DAY, '%Y%m%d')"
)


def week_sql(day: str) -> str:
    return _WEEK.format(d=day)


RAW_ORDERS_VALIDATION_SQL = r"""
SELECT order_id, day_id, reason FROM (
  SELECT order_id, day_id,
    CASE
      WHEN day_id IS NULL OR NOT regexp_matches(day_id, '^[0-9]{8}$')
           OR try_strptime(day_id, '%Y%m%d') IS NULL
           OR strftime(try_strptime(day_id, '%Y%m%d'), '%Y%m%d') <> day_id THEN 'bad_day'
      WHEN poi_id IS NULL OR user_id IS NULL THEN 'missing_key'
      WHEN status IS NULL OR status < 0 OR status > 9 THEN 'bad_status'
      WHEN fee IS NULL OR fee < 0 THEN 'bad_fee'
      WHEN order_time IS NULL THEN 'missing_time'
    END AS reason
  FROM raw_orders) WHERE reason IS NOT NULL
"""


def _dup(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, day_id,
  CAST(SUM(n) AS BIGINT) AS rows,
  CAST(COUNT(*) AS BIGINT) AS distinct_rows,
  CAST(SUM(n) - COUNT(*) AS BIGINT) AS repeated_rows,
  CAST((SELECT COUNT(*) FROM (
     SELECT {key} FROM (SELECT DISTINCT * FROM {table}) x WHERE x.day_id IS NOT DISTINCT FROM d.day_id
     GROUP BY {key} HAVING COUNT(*) > 1)) AS BIGINT) AS conflicting_keys
FROM (SELECT *, COUNT(*) AS n FROM {table} GROUP BY ALL) d
GROUP BY day_id"""


FEED_DUPLICATE_AUDIT_SQL = "\nUNION ALL\n".join(
    _dup(t, k)
    for t, k in [
        ("raw_orders", "order_id"),
        ("raw_deliveries", "order_id"),
        ("raw_platform_promotions", "order_id, act_id"),
        ("raw_merchant_promotions", "order_id, act_id"),
        ("raw_merchants", "poi_id"),
        ("raw_users", "user_id"),
    ]
)


def _orphan(kind: str, rows: str, key: str, keys: str, on_day: bool = False) -> str:
    day = " AND k.day_id = r.day_id" if on_day else ""
    return f"""
SELECT '{kind}' AS key_kind, r.day_id,
  CAST(COUNT(*) AS BIGINT) AS checked_rows,
  CAST(COUNT(*) FILTER (WHERE r.{key} IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM {keys} k WHERE k.{key} = r.{key}{day})) AS BIGINT) AS unmatched_rows,
  CAST(COUNT(*) FILTER (WHERE r.{key} IS NULL) AS BIGINT) AS null_rows
FROM (SELECT DISTINCT * FROM {rows}) r GROUP BY r.day_id"""


ORPHAN_KEY_AUDIT_SQL = _with(LOOKUPS) + "\nUNION ALL\n".join(
    [
        _orphan("city", "raw_orders", "city_id", "dim_city"),
        _orphan("terminal", "raw_orders", "terminal_id", "dim_terminal"),
        _orphan("merchant", "raw_orders", "poi_id", "raw_merchants", on_day=True),
        _orphan("user", "raw_orders", "user_id", "raw_users", on_day=True),
        _orphan(
            "delivery_type",
            "raw_deliveries",
            "delivery_type_id",
            "(SELECT delivery_id AS delivery_type_id FROM dim_delivery_type)",
        ),
        _orphan(
            "promotion",
            "(SELECT * FROM raw_platform_promotions UNION ALL SELECT * FROM raw_merchant_promotions)",
            "act_id",
            "dim_promotion",
        ),
    ]
)

LATE_ARRIVAL_AUDIT_SQL = r"""
SELECT day_id,
  CAST(date_diff('day', CAST(order_time AS DATE), CAST(strptime(day_id, '%Y%m%d') AS DATE)) AS INTEGER) AS lag_days,
  CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM raw_orders) GROUP BY ALL
"""

MISSING_DELIVERY_ORDERS_SQL = r"""
SELECT o.order_id, o.day_id, o.status,
  EXISTS (SELECT 1 FROM raw_deliveries d WHERE d.order_id = o.order_id AND d.day_id <> o.day_id)
    AS delivered_other_day
FROM (SELECT order_id, day_id, MAX(status) AS status FROM raw_orders GROUP BY order_id, day_id) o
WHERE NOT EXISTS (SELECT 1 FROM raw_deliveries d WHERE d.order_id = o.order_id AND d.day_id = o.day_id)
"""

SNAPSHOT_KEY_CONFLICTS_SQL = r"""
SELECT 'raw_merchants' AS table_name, CAST(poi_id AS BIGINT) AS id, day_id, CAST(COUNT(*) AS BIGINT) AS distinct_rows
FROM (SELECT DISTINCT * FROM raw_merchants) GROUP BY poi_id, day_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'raw_users', CAST(user_id AS BIGINT), day_id, CAST(COUNT(*) AS BIGINT)
FROM (SELECT DISTINCT * FROM raw_users) GROUP BY user_id, day_id HAVING COUNT(*) > 1
"""

LOOKUP_KEY_CHECK_SQL = _with(LOOKUPS) + r"""
SELECT 'city' AS lookup_name, CAST(city_id AS BIGINT) AS key_value, CAST(COUNT(*) AS BIGINT) AS distinct_rows
FROM dim_city GROUP BY city_id HAVING COUNT(*) > 1
UNION ALL SELECT 'terminal', terminal_id, COUNT(*) FROM dim_terminal GROUP BY terminal_id HAVING COUNT(*) > 1
UNION ALL SELECT 'carrier', delivery_id, COUNT(*) FROM dim_delivery_type GROUP BY delivery_id HAVING COUNT(*) > 1
UNION ALL SELECT 'promotion', act_id, COUNT(*) FROM (SELECT DISTINCT * FROM promotion_types) GROUP BY act_id HAVING COUNT(*) > 1
UNION ALL SELECT 'status', status, COUNT(*) FROM (SELECT DISTINCT * FROM order_statuses) GROUP BY status HAVING COUNT(*) > 1
UNION ALL SELECT 'customer_type', new_old_id, COUNT(*) FROM (SELECT DISTINCT * FROM customer_types) GROUP BY new_old_id HAVING COUNT(*) > 1
"""

TERMINAL_LINE_REJECTS_SQL = _with(LOOKUPS) + r"""
SELECT line, CAST(len(f) AS INTEGER) AS field_count,
  CASE WHEN s = '' THEN 'empty'
       WHEN len(f) <> 4 THEN 'field_count'
       ELSE 'bad_id' END AS reason
FROM terminal_split
WHERE s = '' OR len(f) <> 4
   OR TRY_CAST(f[1] AS INTEGER) IS NULL OR TRY_CAST(f[3] AS INTEGER) IS NULL
   OR NOT regexp_matches(f[1], '^[+-]?[0-9]+$') OR NOT regexp_matches(f[3], '^[+-]?[0-9]+$')
"""

MERCHANT_CITY_MISMATCH_SQL = r"""
WITH o AS (SELECT DISTINCT * FROM raw_orders),
m AS (SELECT DISTINCT poi_id, day_id, city_id FROM raw_merchants)
SELECT o.day_id,
  CAST(COUNT(*) FILTER (WHERE o.city_id IS NOT NULL AND EXISTS (
     SELECT 1 FROM m WHERE m.poi_id = o.poi_id AND m.day_id = o.day_id AND m.city_id IS NOT NULL)) AS BIGINT) AS compared,
  CAST(COUNT(*) FILTER (WHERE o.city_id IS NOT NULL AND EXISTS (
     SELECT 1 FROM m WHERE m.poi_id = o.poi_id AND m.day_id = o.day_id AND m.city_id IS NOT NULL)
     AND NOT EXISTS (SELECT 1 FROM m WHERE m.poi_id = o.poi_id AND m.day_id = o.day_id AND m.city_id = o.city_id)) AS BIGINT) AS mismatched,
  CAST(COUNT(*) FILTER (WHERE NOT EXISTS (
     SELECT 1 FROM m WHERE m.poi_id = o.poi_id AND m.day_id = o.day_id)) AS BIGINT) AS no_snapshot
FROM o GROUP BY o.day_id
"""

DAILY_KPIS_SQL = _with(LOOKUPS, FACTS) + r"""
SELECT day_id,
  CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
  CAST(COUNT(DISTINCT order_id) FILTER (WHERE status = 9) AS BIGINT) AS completed,
  CAST(COUNT(DISTINCT order_id) FILTER (WHERE status = 7) AS BIGINT) AS cancelled,
  CAST(COUNT(DISTINCT user_id) AS BIGINT) AS buyers,
  CAST(COUNT(DISTINCT user_id) FILTER (WHERE new_old_id = 1) AS BIGINT) AS new_buyers,
  CAST(COALESCE(SUM(fee) FILTER (WHERE status = 9), 0) AS DECIMAL(18,2)) AS gross,
  CAST(COALESCE(SUM(plat_charge_fee) FILTER (WHERE status = 9), 0) AS DECIMAL(18,2)) AS platform_subsidy,
  CAST(COALESCE(SUM(poi_charge_fee) FILTER (WHERE status = 9), 0) AS DECIMAL(18,2)) AS merchant_subsidy,
  COUNT(DISTINCT order_id) FILTER (WHERE status = 7) / COUNT(DISTINCT order_id) AS cancel_rate
FROM order_detail GROUP BY day_id
"""

ORDER_STATUS_BREAKDOWN_SQL = r"""
WITH c AS (SELECT day_id, status, COUNT(*) AS rows FROM (SELECT DISTINCT * FROM raw_orders) GROUP BY ALL)
SELECT c.day_id, c.status, (SELECT MIN(s.status_name) FROM order_statuses s WHERE s.status = c.status) AS status_name,
  CAST(c.rows AS BIGINT) AS rows, c.rows / SUM(c.rows) OVER (PARTITION BY c.day_id) AS share
FROM c
"""

CHANNEL_MIX_WEEKLY_SQL = _with(LOOKUPS, FACTS) + f"""
, w AS (
  SELECT {week_sql('day_id')} AS week_id, platform_id, platform_name,
         COUNT(*) AS orders, COUNT(*) FILTER (WHERE status = 9) AS completed
  FROM fact_orders GROUP BY ALL)
SELECT week_id, platform_id, platform_name, CAST(orders AS BIGINT) AS orders,
  CAST(completed AS BIGINT) AS completed, orders / SUM(orders) OVER (PARTITION BY week_id) AS share
FROM w
"""

HOURLY_ORDER_PROFILE_SQL = _with(LOOKUPS, FACTS) + r"""
SELECT city_id, CAST(hour(order_time) AS INTEGER) AS hour,
  CAST(COUNT(*) AS BIGINT) AS orders,
  CAST(COUNT(*) FILTER (WHERE status = 9) AS BIGINT) AS completed,
  CAST(AVG(fee) FILTER (WHERE status = 9) AS DOUBLE) AS avg_fee,
  CAST(COUNT(DISTINCT day_id) AS BIGINT) AS days
FROM fact_orders WHERE order_time IS NOT NULL GROUP BY ALL
"""

PROMOTION_USAGE_SUMMARY_SQL = _with(LOOKUPS, FACTS) + r"""
SELECT day_id, act_id, act_type_id, act_name,
  CAST(COUNT(*) AS BIGINT) AS uses, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
  CAST(SUM(charge_fee) AS DECIMAL(18,2)) AS total_charge
FROM fact_order_promotions GROUP BY ALL
"""

WEEKLY_RETENTION_COHORTS_SQL = _with(LOOKUPS, FACTS) + r"""
, c AS (
  SELECT user_id, CAST(date_trunc('week', strptime(day_id, '%Y%m%d')) AS DATE) AS monday
  FROM first_purchases WHERE user_id IS NOT NULL),
a AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', strptime(day_id, '%Y%m%d')) AS DATE) AS monday
  FROM fact_orders WHERE status = 9 AND user_id IS NOT NULL),
sizes AS (SELECT monday, COUNT(*) AS cohort_size FROM c GROUP BY monday),
act AS (
  SELECT c.monday, CAST(date_diff('day', c.monday, a.monday) / 7 AS INTEGER) AS week_offset, COUNT(*) AS active_users
  FROM c JOIN a ON a.user_id = c.user_id WHERE a.monday >= c.monday GROUP BY ALL)
SELECT strftime(act.monday, '%Y%m%d') || '-' || strftime(act.monday + INTERVAL 6 DAY, '%Y%m%d') AS cohort_week,
  act.week_offset, CAST(sizes.cohort_size AS BIGINT) AS cohort_size, CAST(act.active_users AS BIGINT) AS active_users,
  act.active_users / sizes.cohort_size AS retention
FROM act JOIN sizes ON act.monday = sizes.monday
"""

TOP_MERCHANTS_PER_CITY_DAY_SQL = _with(LOOKUPS, FACTS) + r"""
, c AS (
  SELECT day_id, city_id, poi_id, COUNT(*) AS completed_orders,
         CAST(COALESCE(SUM(fee), 0) AS DECIMAL(18,2)) AS gross
  FROM fact_orders WHERE status = 9 AND city_id IS NOT NULL GROUP BY ALL)
SELECT day_id, city_id, CAST(rnk AS INTEGER) AS rank, poi_id, CAST(completed_orders AS BIGINT) AS completed_orders, gross
FROM (SELECT *, row_number() OVER (PARTITION BY day_id, city_id
                                   ORDER BY completed_orders DESC, poi_id ASC NULLS FIRST) AS rnk FROM c)
WHERE rnk <= 10
"""

RIDER_DAILY_WORKLOAD_SQL = r"""
SELECT rider, day_id, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS deliveries,
  CAST(SUM(delivery_time) AS BIGINT) AS total_seconds, AVG(delivery_time) AS avg_seconds,
  MAX(delivery_time) AS max_seconds
FROM (SELECT DISTINCT * FROM raw_deliveries) WHERE rider IS NOT NULL GROUP BY ALL
"""

DELIVERY_TIME_PERCENTILES_SQL = r"""
WITH v AS (
  SELECT delivery_type_id, substr(day_id, 1, 6) AS month_id, delivery_time,
         row_number() OVER (PARTITION BY delivery_type_id, substr(day_id, 1, 6) ORDER BY delivery_time) AS k,
         COUNT(*) OVER (PARTITION BY delivery_type_id, substr(day_id, 1, 6)) AS n
  FROM (SELECT DISTINCT * FROM raw_deliveries) WHERE delivery_time IS NOT NULL)
SELECT delivery_type_id, month_id, CAST(MAX(n) AS BIGINT) AS n,
  MAX(delivery_time) FILTER (WHERE k = (50 * n + 99) // 100) AS p50,
  MAX(delivery_time) FILTER (WHERE k = (90 * n + 99) // 100) AS p90,
  MAX(delivery_time) FILTER (WHERE k = (99 * n + 99) // 100) AS p99
FROM v GROUP BY delivery_type_id, month_id
"""

USER_ORDER_SUMMARY_SQL = r"""
SELECT user_id, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
  CAST(COUNT(DISTINCT order_id) FILTER (WHERE status = 9) AS BIGINT) AS completed_orders,
  CAST(COALESCE(SUM(fee) FILTER (WHERE status = 9), 0) AS DECIMAL(18,2)) AS gross,
  MIN(day_id) AS first_day, MAX(day_id) AS last_day, CAST(COUNT(DISTINCT day_id) AS BIGINT) AS active_days,
  CASE WHEN COUNT(DISTINCT day_id) > 1 THEN
    date_diff('day', CAST(strptime(MIN(day_id), '%Y%m%d') AS DATE), CAST(strptime(MAX(day_id), '%Y%m%d') AS DATE))
      / (COUNT(DISTINCT day_id) - 1) END AS mean_gap_days
FROM (SELECT DISTINCT * FROM raw_orders) WHERE user_id IS NOT NULL GROUP BY user_id
"""

MERCHANT_REPEAT_BUYERS_SQL = _with(LOOKUPS, FACTS) + r"""
, b AS (SELECT poi_id, substr(day_id, 1, 6) AS month_id, user_id, COUNT(DISTINCT order_id) AS n
        FROM fact_orders WHERE status = 9 AND user_id IS NOT NULL GROUP BY ALL)
SELECT poi_id, month_id, CAST(COUNT(*) AS BIGINT) AS buyers,
  CAST(COUNT(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_buyers,
  COUNT(*) FILTER (WHERE n >= 2) / COUNT(*) AS repeat_rate
FROM b GROUP BY ALL
"""

IDLE_MERCHANT_DAYS_SQL = _with(LOOKUPS, FACTS) + r"""
SELECT DISTINCT poi_id, day_id FROM merchant_snapshot s
WHERE NOT EXISTS (SELECT 1 FROM fact_orders f WHERE f.poi_id = s.poi_id AND f.day_id = s.day_id AND f.status = 9)
"""

DORMANT_USERS_SQL = r"""
SELECT user_id, strftime(MIN(regist_time), '%Y%m%d') AS regist_day, MIN(day_id) AS first_seen_day
FROM raw_users u
WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.user_id = u.user_id)
GROUP BY user_id
"""

STACKED_SUBSIDY_ORDERS_SQL = _with(LOOKUPS, FACTS) + r"""
SELECT day_id, CAST(COUNT(*) AS BIGINT) AS promoted_orders,
  CAST(COUNT(*) FILTER (WHERE plat_charge_fee > 0 AND poi_charge_fee > 0) AS BIGINT) AS both,
  CAST(COUNT(*) FILTER (WHERE plat_charge_fee > 0 AND NOT COALESCE(poi_charge_fee > 0, false)) AS BIGINT) AS platform_only,
  CAST(COUNT(*) FILTER (WHERE poi_charge_fee > 0 AND NOT COALESCE(plat_charge_fee > 0, false)) AS BIGINT) AS merchant_only,
  COUNT(*) FILTER (WHERE plat_charge_fee > 0 AND poi_charge_fee > 0) / COUNT(*) AS both_share
FROM order_subsidies GROUP BY day_id
"""

MERCHANT_NEW_CUSTOMERS_WEEKLY_SQL = _with(LOOKUPS, FACTS) + f"""
SELECT poi_id, {week_sql('day_id')} AS week_id, CAST(COUNT(*) AS BIGINT) AS new_customers
FROM first_purchases GROUP BY ALL
"""

WAREHOUSE_RECONCILIATION_SQL = _with(LOOKUPS, FACTS, CALENDAR, REPORT) + r"""
, i AS (SELECT day_id, COUNT(*) AS orders_in FROM (SELECT DISTINCT * FROM raw_orders) GROUP BY day_id),
f AS (SELECT day_id, COUNT(*) AS n FROM fact_orders GROUP BY day_id),
d AS (SELECT day_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE status = 9) AS c,
             SUM(fee) FILTER (WHERE status = 9) AS g FROM order_detail GROUP BY day_id),
r AS (SELECT day_id, SUM(order_num_d) AS n, SUM(original_fee) AS g FROM merchant_report GROUP BY day_id)
SELECT i.day_id, CAST(i.orders_in AS BIGINT) AS orders_in,
  CAST(COALESCE(f.n, 0) AS BIGINT) AS fact_rows, CAST(COALESCE(d.n, 0) AS BIGINT) AS detail_rows,
  CAST(COALESCE(d.c, 0) AS BIGINT) AS completed_rows, CAST(COALESCE(r.n, 0) AS BIGINT) AS report_orders,
  CAST(COALESCE(d.g, 0) AS DECIMAL(18,2)) AS detail_gross, CAST(COALESCE(r.g, 0) AS DECIMAL(18,2)) AS report_gross,
  COALESCE(f.n, 0) = COALESCE(d.n, 0) AND COALESCE(d.c, 0) = COALESCE(r.n, 0)
    AND CAST(COALESCE(d.g, 0) AS DECIMAL(18,2)) = CAST(COALESCE(r.g, 0) AS DECIMAL(18,2)) AS balanced
FROM i LEFT JOIN f ON i.day_id = f.day_id LEFT JOIN d ON i.day_id = d.day_id LEFT JOIN r ON i.day_id = r.day_id
"""

PROMOTION_FUNDING_MISMATCH_SQL = _with(LOOKUPS) + r"""
, t AS (
  SELECT DISTINCT *, 'platform' AS feed FROM raw_platform_promotions
  UNION ALL
  SELECT DISTINCT *, 'merchant' AS feed FROM raw_merchant_promotions)
SELECT t.day_id, t.feed, t.act_id, CAST(COUNT(*) AS BIGINT) AS uses,
  CAST(COUNT(*) FILTER (WHERE p.act_type_id IS NULL) AS BIGINT) AS unknown_uses,
  CAST(COUNT(*) FILTER (WHERE p.act_type_id <> CASE WHEN t.feed = 'platform' THEN 1 ELSE 2 END) AS BIGINT)
    AS mismatched_uses
FROM t LEFT JOIN dim_promotion p ON t.act_id = p.act_id
GROUP BY t.day_id, t.feed, t.act_id
"""

MERCHANT_WEEKLY_REPORT_SQL = _with(LOOKUPS, FACTS) + f"""
SELECT poi_id, {week_sql('day_id')} AS week_id, CAST(COUNT(*) AS BIGINT) AS order_num,
  CAST(COUNT(DISTINCT user_id) AS BIGINT) AS user_num,
  CAST(SUM(poi_charge_fee) AS DECIMAL(18,2)) AS poi_charge_fee,
  CAST(SUM(fee) AS DECIMAL(18,2)) AS original_fee,
  CAST(SUM(fee - shipping_fee - poi_charge_fee) AS DECIMAL(18,2)) AS actual_fee
FROM order_detail WHERE status = 9 GROUP BY ALL
"""
