"""Reference SQL (DuckDB dialect) for the warehouse tables.

Each constant states, over the raw source tables registered as views under
their own names, what the matching Spark job returns. Tests run both and
compare; the SQL is written independently of the DataFrame code (plain joins,
windows and correlated sums) so the two check each other.
"""

from __future__ import annotations

# Lookup CTEs, as the lookup loads produce them.
LOOKUPS = r"""
dim_city AS (
  SELECT DISTINCT
    CASE WHEN regexp_matches(trim(p.province_id), '^[+-]?[0-9]+$')
         THEN TRY_CAST(trim(p.province_id) AS INTEGER) END AS province_id,
    p.province_name,
    CASE WHEN regexp_matches(trim(u.c.city_id), '^[+-]?[0-9]+$')
         THEN TRY_CAST(trim(u.c.city_id) AS INTEGER) END AS city_id,
    u.c.city_name AS city_name
  FROM raw_provinces p, unnest(p.citys) AS u(c)
),
terminal_split AS (
  SELECT line, rtrim(line, ' ') AS s,
         CASE WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS f
  FROM terminal_lines
),
dim_terminal AS (
  SELECT DISTINCT CAST(f[1] AS INTEGER) AS platform_id, f[2] AS platform_name,
         CAST(f[3] AS INTEGER) AS terminal_id, f[4] AS terminal_name
  FROM terminal_split WHERE len(f) = 4
),
dim_delivery_type AS (
  SELECT DISTINCT
    CASE WHEN regexp_matches(trim(delivery_id), '^[+-]?[0-9]+$')
         THEN TRY_CAST(trim(delivery_id) AS INTEGER) END AS delivery_id,
    delivery_name
  FROM delivery_types
),
dim_promotion AS (SELECT DISTINCT act_type_id, act_type_name, act_id, act_name FROM promotion_types),
dim_customer_type AS (SELECT DISTINCT new_old_id, new_old_name FROM customer_types)
"""

FACTS = r"""
orders_d AS (SELECT DISTINCT * FROM raw_orders),
deliveries_d AS (SELECT DISTINCT * FROM raw_deliveries),
fact_orders AS (
  SELECT o.order_id, g.province_id, g.province_name, o.city_id, g.city_name, o.poi_id, o.user_id,
         CASE WHEN t.terminal_id IS NULL THEN 0 ELSE t.platform_id END AS platform_id,
         CASE WHEN t.terminal_id IS NULL THEN '未知' ELSE t.platform_name END AS platform_name,
         o.terminal_id,
         CASE WHEN t.terminal_id IS NULL THEN '未知' ELSE t.terminal_name END AS terminal_name,
         o.fee, o.order_time, o.remark, d.shipping_fee, d.rider, d.delivery_type_id,
         d.delivery_name, d.delivery_time, o.status, o.day_id
  FROM orders_d o
  LEFT JOIN (
    SELECT dd.*, dt.delivery_name FROM deliveries_d dd
    LEFT JOIN dim_delivery_type dt ON dd.delivery_type_id = dt.delivery_id
  ) d ON o.order_id = d.order_id AND o.day_id = d.day_id
  LEFT JOIN dim_city g ON o.city_id = g.city_id
  LEFT JOIN dim_terminal t ON o.terminal_id = t.terminal_id
),
promotion_uses AS (
  SELECT DISTINCT order_id, act_id, charge_fee, day_id FROM (
    SELECT order_id, act_id, charge_fee, day_id FROM raw_platform_promotions
    UNION ALL
    SELECT order_id, act_id, charge_fee, day_id FROM raw_merchant_promotions)
),
fact_order_promotions AS (
  SELECT u.order_id, p.act_type_id, p.act_type_name, u.act_id, p.act_name, u.charge_fee, u.day_id
  FROM promotion_uses u LEFT JOIN dim_promotion p ON u.act_id = p.act_id
),
order_subsidies AS (
  SELECT order_id, day_id,
         CAST(SUM(CASE WHEN act_type_id = 1 THEN charge_fee ELSE 0 END) AS DECIMAL(18,2)) AS plat_charge_fee,
         CAST(SUM(CASE WHEN act_type_id = 2 THEN charge_fee ELSE 0 END) AS DECIMAL(18,2)) AS poi_charge_fee
  FROM fact_order_promotions GROUP BY order_id, day_id
),
merchant_snapshot AS (
  SELECT m.poi_id, m.poi_name, g.province_id, g.province_name, m.city_id, g.city_name,
         m.phone, m.address, m.day_id
  FROM (SELECT DISTINCT * FROM raw_merchants) m LEFT JOIN dim_city g ON m.city_id = g.city_id
),
user_snapshot AS (
  SELECT DISTINCT user_id, user_name, gender, regist_time, day_id FROM raw_users
),
first_purchases AS (
  SELECT order_id, user_id, poi_id, day_id FROM (
    SELECT order_id, user_id, poi_id, day_id,
           row_number() OVER (PARTITION BY user_id
                              ORDER BY day_id, order_time NULLS FIRST, order_id, poi_id NULLS FIRST) AS rn
    FROM raw_orders) WHERE rn = 1
),
order_detail AS (
  SELECT f.*, m.poi_name, m.phone, m.address, u.user_name, u.gender,
         CASE WHEN fp.user_id IS NOT NULL THEN 1 ELSE 0 END AS new_old_id,
         COALESCE(ct.new_old_name, '未知') AS new_old_name,
         s.plat_charge_fee, s.poi_charge_fee
  FROM fact_orders f
  LEFT JOIN order_subsidies s ON f.order_id = s.order_id AND f.day_id = s.day_id
  LEFT JOIN merchant_snapshot m ON f.poi_id = m.poi_id AND f.day_id = m.day_id
  LEFT JOIN user_snapshot u ON f.user_id = u.user_id AND f.day_id = u.day_id
  LEFT JOIN first_purchases fp ON f.user_id = fp.user_id AND f.day_id = fp.day_id
  LEFT JOIN dim_customer_type ct
         ON ct.new_old_id = CASE WHEN fp.user_id IS NOT NULL THEN 1 ELSE 0 END
)
"""

CALENDAR = r"""
calendar AS (
  SELECT strftime(d, '%Y%m%d') AS day_id,
         strftime(date_trunc('week', d), '%Y%m%d') || '-' ||
           strftime(date_trunc('week', d) + INTERVAL 6 DAY, '%Y%m%d') AS week_id,
         strftime(d, '%Y%m') AS month_id
  FROM (SELECT unnest(generate_series(
          (SELECT strptime(min(day_id), '%Y%m%d') FROM raw_orders),
          (SELECT strptime(max(day_id), '%Y%m%d') FROM raw_orders),
          INTERVAL 1 DAY))::DATE AS d)
)
"""

REPORT = r"""
report_daily AS (
  SELECT poi_id, poi_name, phone, address, day_id,
         COUNT(*) AS order_num_d, COUNT(DISTINCT user_id) AS user_num,
         CAST(SUM(poi_charge_fee) AS DECIMAL(18,2)) AS poi_charge_fee,
         CAST(SUM(fee) AS DECIMAL(18,2)) AS original_fee,
         CAST(SUM(fee - shipping_fee - poi_charge_fee) AS DECIMAL(18,2)) AS actual_fee
  FROM order_detail WHERE status = 9
  GROUP BY poi_id, poi_name, phone, address, day_id
),
report_per_day AS (
  SELECT r.poi_id, r.day_id, c.week_id, c.month_id, SUM(r.order_num_d) AS n
  FROM report_daily r JOIN calendar c ON r.day_id = c.day_id
  GROUP BY r.poi_id, r.day_id, c.week_id, c.month_id
),
merchant_report AS (
  SELECT r.poi_id, r.poi_name, r.phone, r.address,
         CAST((SELECT SUM(p.n) FROM report_per_day p
               WHERE p.poi_id IS NOT DISTINCT FROM r.poi_id AND p.day_id <= r.day_id) AS BIGINT) AS order_num_all,
         CAST(r.order_num_d AS BIGINT) AS order_num_d,
         CAST((SELECT SUM(p.n) FROM report_per_day p
               WHERE p.poi_id IS NOT DISTINCT FROM r.poi_id AND p.day_id <= r.day_id
                 AND p.week_id = c.week_id) AS BIGINT) AS order_num_w,
         CAST((SELECT SUM(p.n) FROM report_per_day p
               WHERE p.poi_id IS NOT DISTINCT FROM r.poi_id AND p.day_id <= r.day_id
                 AND p.month_id = c.month_id) AS BIGINT) AS order_num_m,
         CAST(r.user_num AS BIGINT) AS user_num,
         r.poi_charge_fee, r.original_fee, r.actual_fee, r.day_id
  FROM report_daily r JOIN calendar c ON r.day_id = c.day_id
)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


WAREHOUSE_CTES = _with(LOOKUPS, FACTS)
REPORT_CTES = _with(LOOKUPS, FACTS, CALENDAR, REPORT)

DIM_CITY_SQL = _with(LOOKUPS) + "SELECT * FROM dim_city"
DIM_TERMINAL_SQL = _with(LOOKUPS) + "SELECT * FROM dim_terminal"
DIM_DELIVERY_TYPE_SQL = _with(LOOKUPS) + "SELECT * FROM dim_delivery_type"
DIM_PROMOTION_SQL = _with(LOOKUPS) + "SELECT * FROM dim_promotion"
DIM_ORDER_STATUS_SQL = "SELECT DISTINCT status, status_name FROM order_statuses"
DIM_CUSTOMER_TYPE_SQL = _with(LOOKUPS) + "SELECT * FROM dim_customer_type"
DIM_CALENDAR_SQL = _with(CALENDAR) + "SELECT * FROM calendar"

FACT_ORDERS_SQL = WAREHOUSE_CTES + "SELECT * FROM fact_orders"
FACT_ORDER_PROMOTIONS_SQL = WAREHOUSE_CTES + "SELECT * FROM fact_order_promotions"
MERCHANT_SNAPSHOT_SQL = WAREHOUSE_CTES + "SELECT * FROM merchant_snapshot"
USER_SNAPSHOT_SQL = WAREHOUSE_CTES + "SELECT * FROM user_snapshot"
FIRST_PURCHASES_SQL = WAREHOUSE_CTES + "SELECT * FROM first_purchases"
ORDER_SUBSIDIES_SQL = WAREHOUSE_CTES + "SELECT * FROM order_subsidies"
ORDER_DETAIL_SQL = WAREHOUSE_CTES + "SELECT * FROM order_detail"
MERCHANT_REPORT_SQL = REPORT_CTES + "SELECT * FROM merchant_report"

FIRST_ORDER_PER_USER_DAY_SQL = r"""
SELECT user_id, day_id, order_id, poi_id, order_time FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, day_id
                               ORDER BY order_time NULLS FIRST, order_id, poi_id NULLS FIRST) AS rn
  FROM raw_orders) WHERE rn = 1
"""

_OVERVIEW_TAIL = r"""
  d.province_id, d.province_name, d.city_id, d.city_name, d.platform_id, d.platform_name,
  d.terminal_id, d.terminal_name,
  CAST(d.order_id AS BIGINT) AS order_num, CAST(d.user_id AS BIGINT) AS user_num,
  CAST(d.plat_charge_fee + d.poi_charge_fee AS DECIMAL(18,2)) AS charge_fee,
  CAST(d.fee AS DECIMAL(18,2)) AS original_fee,
  CAST(d.fee - d.shipping_fee - d.plat_charge_fee - d.poi_charge_fee AS DECIMAL(18,2)) AS actual_fee
"""

OVERVIEW_DAILY_SQL = WAREHOUSE_CTES + "SELECT d.day_id," + _OVERVIEW_TAIL + "FROM order_detail d"
OVERVIEW_WEEKLY_SQL = (
    _with(LOOKUPS, FACTS, CALENDAR)
    + "SELECT c.week_id," + _OVERVIEW_TAIL
    + "FROM order_detail d LEFT JOIN calendar c ON d.day_id = c.day_id"
)
OVERVIEW_MONTHLY_SQL = (
    _with(LOOKUPS, FACTS, CALENDAR)
    + "SELECT c.month_id," + _OVERVIEW_TAIL
    + "FROM order_detail d LEFT JOIN calendar c ON d.day_id = c.day_id"
)


def overview_rollup_sql(period_column: str = "day_id") -> str:
    """Rollup over overview rows, every geography x channel level per period."""
    source = {
        "day_id": "d.day_id",
        "week_id": "c.week_id",
        "month_id": "c.month_id",
    }[period_column]
    return (
        _with(LOOKUPS, FACTS, CALENDAR)
        + f"""
, ov AS (
  SELECT {source} AS period_id, {_OVERVIEW_TAIL}
  FROM order_detail d LEFT JOIN calendar c ON d.day_id = c.day_id
)
SELECT period_id,
  CAST((1 - GROUPING(province_id)) + (1 - GROUPING(city_id)) AS INTEGER) AS geo_level,
  CAST((1 - GROUPING(platform_id)) + (1 - GROUPING(terminal_id)) AS INTEGER) AS channel_level,
  province_id, province_name, city_id, city_name, platform_id, platform_name, terminal_id, terminal_name,
  CAST(COUNT(DISTINCT order_num) AS BIGINT) AS order_num,
  CAST(COUNT(DISTINCT user_num) AS BIGINT) AS user_num,
  CAST(SUM(charge_fee) AS DECIMAL(18,2)) AS charge_fee,
  CAST(SUM(original_fee) AS DECIMAL(18,2)) AS original_fee,
  CAST(SUM(actual_fee) AS DECIMAL(18,2)) AS actual_fee
FROM ov
GROUP BY GROUPING SETS (
  (period_id),
  (period_id, platform_id, platform_name),
  (period_id, platform_id, platform_name, terminal_id, terminal_name),
  (period_id, province_id, province_name),
  (period_id, province_id, province_name, platform_id, platform_name),
  (period_id, province_id, province_name, platform_id, platform_name, terminal_id, terminal_name),
  (period_id, province_id, province_name, city_id, city_name),
  (period_id, province_id, province_name, city_id, city_name, platform_id, platform_name),
  (period_id, province_id, province_name, city_id, city_name, platform_id, platform_name, terminal_id, terminal_name)
)
"""
    )


OVERVIEW_ROLLUP_SQL = overview_rollup_sql("day_id")
