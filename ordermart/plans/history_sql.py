"""Reference SQL (DuckDB dialect) for the current-state and history tables."""

from __future__ import annotations

ORDER_CURRENT_STATE_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM raw_orders),
best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY day_id DESC, status DESC NULLS LAST, city_id ASC NULLS FIRST, poi_id ASC NULLS FIRST,
               user_id ASC NULLS FIRST, terminal_id ASC NULLS FIRST, fee ASC NULLS FIRST,
               order_time ASC NULLS FIRST, remark ASC NULLS FIRST) AS rn
    FROM r) WHERE rn = 1),
s AS (SELECT order_id, MIN(day_id) AS first_day_id, COUNT(*) AS versions FROM r GROUP BY order_id)
SELECT b.order_id, b.city_id, b.poi_id, b.user_id, b.terminal_id, b.fee, b.order_time, b.status,
       b.remark, b.day_id, s.first_day_id, CAST(s.versions AS BIGINT) AS versions
FROM best b JOIN s ON b.order_id = s.order_id
"""

USER_LATEST_PROFILE_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM raw_users),
best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id
      ORDER BY day_id DESC, user_name ASC NULLS FIRST, gender ASC NULLS FIRST, regist_time ASC NULLS FIRST) AS rn
    FROM r) WHERE rn = 1),
s AS (SELECT user_id, MIN(day_id) AS first_seen_day, MAX(day_id) AS last_seen_day FROM r GROUP BY user_id)
SELECT b.user_id, b.user_name, b.gender, b.regist_time, s.first_seen_day, s.last_seen_day
FROM best b JOIN s ON b.user_id IS NOT DISTINCT FROM s.user_id
"""

MERCHANT_ATTRIBUTE_HISTORY_SQL = r"""
WITH d AS (SELECT DISTINCT poi_id, day_id, poi_name, city_id, phone, address FROM raw_merchants),
st AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY poi_id, day_id
      ORDER BY poi_name ASC NULLS FIRST, city_id ASC NULLS FIRST, phone ASC NULLS FIRST, address ASC NULLS FIRST) AS rn
    FROM d) WHERE rn = 1),
ch AS (
  SELECT *, lag(day_id) OVER w AS prev_day, lag(poi_name) OVER w AS pn, lag(city_id) OVER w AS pc,
         lag(phone) OVER w AS pp, lag(address) OVER w AS pa
  FROM st WINDOW w AS (PARTITION BY poi_id ORDER BY day_id)),
starts AS (
  SELECT poi_id, day_id, poi_name, city_id, phone, address FROM ch
  WHERE prev_day IS NULL OR poi_name IS DISTINCT FROM pn OR city_id IS DISTINCT FROM pc
     OR phone IS DISTINCT FROM pp OR address IS DISTINCT FROM pa)
SELECT poi_id, CAST(row_number() OVER w AS INTEGER) AS version, day_id AS valid_from,
       strftime(CAST(strptime(lead(day_id) OVER w, '%Y%m%d') AS DATE) - 1, '%Y%m%d') AS valid_to,
       lead(day_id) OVER w IS NULL AS is_current, poi_name, city_id, phone, address
FROM starts WINDOW w AS (PARTITION BY poi_id ORDER BY day_id)
"""
