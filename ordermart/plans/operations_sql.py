"""Reference SQL (DuckDB dialect) for deliveries, riders, payouts and the behaviour of orders."""

from __future__ import annotations

from ordermart.plans.warehouse_sql import WAREHOUSE_CTES

_STAGES = r"""
ev AS (
  SELECT DISTINCT order_id, status, event_time FROM raw_delivery_events
  WHERE status IS NOT NULL AND event_time IS NOT NULL),
picked AS (SELECT order_id, min(event_time) FILTER (WHERE status = 4) AS at FROM ev GROUP BY order_id),
placed AS (SELECT order_id, min(poi_id) AS poi_id, min(order_time) AS at FROM raw_orders GROUP BY order_id),
times AS (
  SELECT p.order_id, o.poi_id, o.at AS placed_at,
         (SELECT max(event_time) FROM ev e WHERE e.order_id = p.order_id AND status = 3 AND event_time <= p.at)
           AS arrived_at,
         p.at AS picked_up_at,
         (SELECT min(event_time) FROM ev e WHERE e.order_id = p.order_id AND status = 9
            AND (p.at IS NULL OR event_time >= p.at)) AS handed_over_at
  FROM picked p LEFT JOIN placed o ON o.order_id = p.order_id),
stages AS (
  SELECT *, date_diff('second', placed_at, arrived_at) AS to_shop_seconds,
         date_diff('second', arrived_at, picked_up_at) AS kitchen_seconds,
         date_diff('second', picked_up_at, handed_over_at) AS to_customer_seconds
  FROM times)
"""

DELIVERY_STAGE_TIMES_SQL = "WITH" + _STAGES + "SELECT * FROM stages"

DELIVERY_SLA_BREACHES_SQL = "WITH" + _STAGES + r""",
d AS (SELECT DISTINCT * FROM raw_deliveries WHERE delivery_time IS NOT NULL),
days AS (SELECT DISTINCT delivery_type_id, day_id FROM d),
limits AS (
  SELECT days.delivery_type_id, days.day_id, quantile_disc(d.delivery_time, 0.9) AS limit_seconds
  FROM days JOIN d ON d.delivery_type_id IS NOT DISTINCT FROM days.delivery_type_id
    AND d.day_id BETWEEN substr(days.day_id, 1, 6) || '01' AND days.day_id
  GROUP BY ALL),
r AS (
  SELECT d.*, p.poi_id, l.limit_seconds, d.delivery_time > l.limit_seconds AS slow
  FROM d JOIN limits l ON d.delivery_type_id IS NOT DISTINCT FROM l.delivery_type_id AND d.day_id = l.day_id
  LEFT JOIN placed p ON p.order_id = d.order_id),
late AS (
  SELECT s.day_id, s.poi_id, s.delivery_type_id, avg(kitchen_seconds) AS kitchen, avg(to_customer_seconds) AS customer
  FROM (SELECT DISTINCT order_id, day_id, poi_id, delivery_type_id FROM r WHERE slow) s
  LEFT JOIN stages USING (order_id) GROUP BY ALL)
SELECT r.day_id, r.poi_id, r.delivery_type_id, any_value(limit_seconds) AS limit_seconds,
       count(DISTINCT order_id) AS deliveries, count(DISTINCT order_id) FILTER (WHERE slow) AS slow_deliveries,
       max(delivery_time) AS worst_seconds, any_value(late.kitchen) AS avg_kitchen_seconds,
       any_value(late.customer) AS avg_to_customer_seconds
FROM r JOIN late ON late.day_id = r.day_id AND late.poi_id IS NOT DISTINCT FROM r.poi_id
  AND late.delivery_type_id IS NOT DISTINCT FROM r.delivery_type_id
GROUP BY r.day_id, r.poi_id, r.delivery_type_id
"""

# Counts the waiting orders anew at every moment at which one begins to wait.
KITCHEN_BACKLOG_PEAKS_SQL = "WITH" + _STAGES + r""",
w AS (SELECT order_id, poi_id, placed_at AS a, picked_up_at AS b FROM stages
      WHERE poi_id IS NOT NULL AND picked_up_at > placed_at),
on_day AS (
  SELECT poi_id, order_id, a, b, CAST(unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 MICROSECOND,
                                                             INTERVAL 1 DAY)) AS TIMESTAMP) AS midnight
  FROM w),
moments AS (SELECT DISTINCT poi_id, midnight, greatest(a, midnight) AS since FROM on_day),
waiting AS (
  SELECT m.poi_id, m.midnight, m.since, count(*) AS n
  FROM moments m JOIN on_day o ON o.poi_id = m.poi_id AND o.midnight = m.midnight AND o.a <= m.since AND m.since < o.b
  GROUP BY ALL),
orders AS (SELECT poi_id, midnight, count(*) AS orders FROM on_day GROUP BY ALL)
SELECT poi_id, strftime(midnight, '%Y%m%d') AS day, any_value(orders) AS orders, max(n) AS peak_waiting,
       min(since) FILTER (WHERE n = most) AS peak_at
FROM (SELECT *, max(n) OVER (PARTITION BY poi_id, midnight) AS most FROM waiting) JOIN orders USING (poi_id, midnight) GROUP BY poi_id, midnight
"""

_BEST = r"""row_number() OVER (
      PARTITION BY {keys}
      ORDER BY day_id DESC, status DESC NULLS LAST, city_id ASC NULLS FIRST, poi_id ASC NULLS FIRST,
               user_id ASC NULLS FIRST, terminal_id ASC NULLS FIRST, fee ASC NULLS FIRST,
               order_time ASC NULLS FIRST, remark ASC NULLS FIRST)"""


def _week(day: str) -> str:
    monday = f"date_trunc('week', strptime({day}, '%Y%m%d'))"
    return f"strftime({monday}, '%Y%m%d') || '-' || strftime({monday} + INTERVAL 6 DAY, '%Y%m%d')"


# Works out all payable orders anew at the end of every week.
MERCHANT_SETTLEMENT_SQL = WAREHOUSE_CTES + rf""",
weeks AS (
  SELECT week_id, right(week_id, 8) AS sunday, row_number() OVER (ORDER BY week_id) AS n
  FROM (SELECT DISTINCT {_week("day_id")} AS week_id FROM (
    SELECT day_id FROM raw_orders UNION SELECT day_id FROM raw_deliveries UNION SELECT day_id FROM order_subsidies))),
state AS (
  SELECT * FROM (
    SELECT w.n, o.*, {_BEST.format(keys="w.n, order_id")} AS rn
    FROM weeks w JOIN (SELECT DISTINCT * FROM raw_orders) o ON o.day_id <= w.sunday)
  WHERE rn = 1 AND status = 9),
shipping AS (
  SELECT w.n, order_id, max(shipping_fee) AS shipping FROM weeks w JOIN raw_deliveries d ON d.day_id <= w.sunday
  GROUP BY ALL),
charge AS (
  SELECT w.n, order_id, sum(poi_charge_fee) AS charge FROM weeks w JOIN order_subsidies s ON s.day_id <= w.sunday
  GROUP BY ALL),
due AS (
  SELECT s.n, s.order_id, s.poi_id, coalesce(fee, 0) - coalesce(shipping, 0) - coalesce(charge, 0) AS payout
  FROM state s LEFT JOIN shipping USING (n, order_id) LEFT JOIN charge USING (n, order_id)),
moves AS (
  SELECT coalesce(a.n, b.n + 1) AS n, CASE WHEN a.n IS NULL THEN b.poi_id ELSE a.poi_id END AS poi_id,
         b.n IS NULL AS is_new, a.n IS NULL AS is_gone, coalesce(a.payout, 0) - coalesce(b.payout, 0) AS amount
  FROM due a FULL JOIN due b ON a.n = b.n + 1 AND a.order_id = b.order_id AND a.poi_id IS NOT DISTINCT FROM b.poi_id),
statements AS (
  SELECT poi_id, n, count(*) FILTER (WHERE is_new) AS new_orders, count(*) FILTER (WHERE is_gone) AS withdrawn_orders,
         count(*) FILTER (WHERE NOT is_new AND NOT is_gone) AS changed_orders, sum(amount) AS amount
  FROM moves WHERE is_new OR is_gone OR amount <> 0 GROUP BY poi_id, n)
SELECT s.poi_id, w.week_id, new_orders, withdrawn_orders, changed_orders, amount,
       coalesce((SELECT sum(payout) FROM due d WHERE d.n = s.n AND d.poi_id IS NOT DISTINCT FROM s.poi_id), 0) AS balance
FROM statements s JOIN weeks w USING (n)
"""

PROMOTION_RETURN_ON_SUBSIDY_SQL = WAREHOUSE_CTES + rf""",
done AS (
  SELECT order_id, coalesce(fee, 0) AS fee FROM (
    SELECT *, {_BEST.format(keys="order_id")} AS rn FROM (SELECT DISTINCT * FROM raw_orders))
  WHERE rn = 1 AND status = 9),
uses AS (SELECT act_id, act_type_id, act_name, {_week("day_id")} AS week_id, order_id, charge_fee
         FROM fact_order_promotions WHERE order_id IN (SELECT order_id FROM done)),
spent AS (SELECT act_id, act_type_id, act_name, week_id, coalesce(sum(charge_fee), 0) AS subsidy FROM uses GROUP BY ALL),
funded AS (SELECT order_id, sum(plat_charge_fee) AS plat, sum(poi_charge_fee) AS poi FROM order_subsidies GROUP BY ALL),
shipping AS (SELECT order_id, max(shipping_fee) AS shipping FROM raw_deliveries GROUP BY ALL),
sums AS (
  SELECT act_id, act_type_id, act_name, week_id, count(*) AS orders, sum(fee) AS gross,
         sum(coalesce(plat, 0)) AS plat, sum(coalesce(poi, 0)) AS poi, sum(coalesce(shipping, 0)) AS shipping
  FROM (SELECT DISTINCT act_id, act_type_id, act_name, week_id, order_id FROM uses)
  JOIN done USING (order_id) LEFT JOIN funded USING (order_id) LEFT JOIN shipping USING (order_id) GROUP BY ALL)
SELECT s.act_id, s.act_type_id, s.act_name, s.week_id, orders, subsidy, gross, plat AS platform_subsidy,
       poi AS merchant_subsidy, gross - shipping - plat - poi AS net,
       CAST(gross AS DOUBLE) / nullif(CAST(subsidy AS DOUBLE), 0) AS gross_return,
       CAST(gross - shipping - plat - poi AS DOUBLE) / nullif(CAST(subsidy AS DOUBLE), 0) AS net_return
FROM sums s JOIN spent p ON s.act_id IS NOT DISTINCT FROM p.act_id AND s.week_id = p.week_id
  AND s.act_type_id IS NOT DISTINCT FROM p.act_type_id AND s.act_name IS NOT DISTINCT FROM p.act_name
"""

# A new trip starts where no earlier order is still carried.
RIDER_TRIPS_SQL = "WITH" + _STAGES + r""",
riders AS (
  SELECT order_id, rider FROM (
    SELECT order_id, rider, row_number() OVER (PARTITION BY order_id ORDER BY day_id DESC, rider) AS rn
    FROM raw_deliveries WHERE rider IS NOT NULL) WHERE rn = 1),
c AS (SELECT rider, order_id, picked_up_at AS a, handed_over_at AS b
      FROM stages JOIN riders USING (order_id) WHERE handed_over_at > picked_up_at),
carried AS (
  SELECT c.*, (SELECT count(*) FROM c o WHERE o.rider = c.rider AND o.a <= c.a AND o.b > c.a) AS carrying,
         max(b) OVER (PARTITION BY rider ORDER BY a, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until
  FROM c),
numbered AS (
  SELECT *, sum(CASE WHEN until IS NULL OR until < a THEN 1 ELSE 0 END)
              OVER (PARTITION BY rider ORDER BY a, order_id ROWS UNBOUNDED PRECEDING) AS trip
  FROM carried),
trips AS (SELECT rider, trip, min(a) AS started_at, max(b) AS ended_at, count(*) AS orders, max(carrying) AS most_carried
          FROM numbered GROUP BY ALL)
SELECT rider, CAST(trip AS INTEGER) AS trip, started_at, ended_at, orders, most_carried,
       date_diff('second', lag(ended_at) OVER (PARTITION BY rider ORDER BY trip), started_at) AS idle_seconds
FROM trips
"""

_STATE = rf"""
state AS (
  SELECT s.*, f.first_day_id FROM (
    SELECT *, {_BEST.format(keys="order_id")} AS rn FROM (SELECT DISTINCT * FROM raw_orders)) s
  JOIN (SELECT order_id, min(day_id) AS first_day_id FROM raw_orders GROUP BY ALL) f USING (order_id)
  WHERE rn = 1)
"""

ACQUISITION_PAYBACK_SQL = WAREHOUSE_CTES + "," + _STATE + rf""",
days AS (SELECT *, strptime(day_id, '%Y%m%d') AS won_on FROM first_purchases WHERE user_id IS NOT NULL),
won AS (SELECT * FROM days WHERE won_on + INTERVAL 28 DAY <= (SELECT strptime(max(day_id), '%Y%m%d') FROM raw_orders)),
later AS (
  SELECT w.user_id, sum(
    coalesce(s.fee, 0) - coalesce((SELECT max(shipping_fee) FROM raw_deliveries d WHERE d.order_id = s.order_id), 0)
    - coalesce((SELECT sum(plat_charge_fee) FROM order_subsidies p WHERE p.order_id = s.order_id), 0)
    - coalesce((SELECT sum(poi_charge_fee) FROM order_subsidies p WHERE p.order_id = s.order_id), 0)) AS net
  FROM won w JOIN state s ON s.user_id = w.user_id AND s.status = 9
   AND date_diff('day', w.won_on, strptime(s.first_day_id, '%Y%m%d')) BETWEEN 1 AND 28
  GROUP BY ALL),
spent AS (SELECT order_id, act_id, coalesce(sum(charge_fee), 0) AS subsidy FROM fact_order_promotions GROUP BY ALL)
SELECT act_id, {_week("day_id")} AS week_id, count(*) AS customers, coalesce(sum(subsidy), 0) AS subsidy,
       count(l.user_id) AS returned, coalesce(sum(net), 0) AS later_net,
       CAST(coalesce(sum(net), 0) AS DOUBLE) / nullif(CAST(sum(subsidy) AS DOUBLE), 0) AS payback
FROM won w LEFT JOIN spent USING (order_id) LEFT JOIN later l ON l.user_id = w.user_id GROUP BY ALL
"""

# Follows the definition channel by channel, with shares and mean fees.
SALES_CHANGE_DRIVERS_SQL = "WITH" + _STATE + rf""",
o AS (
  SELECT city_id, coalesce(terminal_id, -1) AS t, CAST(fee AS DOUBLE) AS fee, fee AS money,
         CAST(date_trunc('week', strptime(first_day_id, '%Y%m%d')) AS DATE) AS monday
  FROM state WHERE status = 9 AND fee IS NOT NULL),
span AS (SELECT CAST(strptime(min(day_id), '%Y%m%d') AS DATE) AS a, CAST(strptime(max(day_id), '%Y%m%d') AS DATE) AS b FROM raw_orders),
w AS (SELECT o.* FROM o, span WHERE monday >= a AND monday + 6 <= b),
city AS (SELECT city_id, monday, count(*) AS n, avg(fee) AS a, sum(money) AS gross FROM w GROUP BY ALL),
channel AS (SELECT city_id, monday, t, count(*) AS n, avg(fee) AS a FROM w GROUP BY ALL),
pairs AS (
  SELECT c1.city_id, c1.monday, c1.n AS n1, c0.n AS n0, c0.a AS a0, c1.gross - c0.gross AS gross_change
  FROM city c1 JOIN city c0 ON c1.city_id IS NOT DISTINCT FROM c0.city_id AND c0.monday = c1.monday - 7),
terms AS (
  SELECT p.*, coalesce(x1.n, 0) / p.n1 AS s1, coalesce(x0.n, 0) / p.n0 AS s0, x1.a AS ta1, coalesce(x0.a, p.a0) AS ta0
  FROM pairs p JOIN (SELECT DISTINCT t FROM o) x ON true
  LEFT JOIN channel x1 ON x1.city_id IS NOT DISTINCT FROM p.city_id AND x1.monday = p.monday AND x1.t = x.t
  LEFT JOIN channel x0 ON x0.city_id IS NOT DISTINCT FROM p.city_id AND x0.monday = p.monday - 7 AND x0.t = x.t),
effects AS (
  SELECT city_id, monday, gross_change, (n1 - n0) * a0 AS v, n1 * sum((s1 - s0) * ta0) AS m,
         n1 * sum(CASE WHEN s1 > 0 THEN s1 * (ta1 - ta0) ELSE 0 END) AS b
  FROM terms GROUP BY city_id, monday, gross_change, n1, n0, a0)
SELECT city_id, {_week("strftime(monday, '%Y%m%d')")} AS week_id, gross_change,
       CASE WHEN abs(v) < 0.001 THEN 0 ELSE v END AS volume_effect,
       CASE WHEN abs(m) < 0.001 THEN 0 ELSE m END AS mix_effect,
       CASE WHEN abs(b) < 0.001 THEN 0 ELSE b END AS basket_effect
FROM effects
"""

# Works out the state of all orders anew for every landing day.
ORDER_RISK_PROFILE_SQL = rf"""
WITH r AS (SELECT DISTINCT * FROM raw_orders),
firsts AS (SELECT order_id, min(day_id) AS first_day_id FROM r GROUP BY ALL),
mine AS (
  SELECT * FROM (
    SELECT r.*, first_day_id, {_BEST.format(keys="order_id")} AS rn
    FROM r JOIN firsts USING (order_id) WHERE day_id = first_day_id) WHERE rn = 1),
past AS (
  SELECT * FROM (
    SELECT d.until, r.*, {_BEST.format(keys="d.until, order_id")} AS rn
    FROM (SELECT DISTINCT first_day_id AS until FROM firsts) d JOIN r ON r.day_id < d.until
    JOIN firsts f USING (order_id)
    WHERE date_diff('day', strptime(f.first_day_id, '%Y%m%d'), strptime(d.until, '%Y%m%d')) <= 28) WHERE rn = 1),
u AS (SELECT until, user_id, count(*) AS n, count(*) FILTER (WHERE status = 7) AS c,
             sum(fee) FILTER (WHERE status = 9) AS s FROM past GROUP BY ALL),
m AS (SELECT until, poi_id, count(*) AS n, count(*) FILTER (WHERE status = 7) AS c FROM past GROUP BY ALL),
p AS (SELECT until, user_id, poi_id, count(*) AS n FROM past GROUP BY ALL)
SELECT o.order_id, o.first_day_id, o.user_id, o.poi_id, coalesce(u.n, 0) AS user_orders,
       coalesce(u.c, 0) AS user_cancelled, coalesce(u.s, 0) AS user_spent, coalesce(m.n, 0) AS merchant_orders,
       coalesce(m.c, 0) AS merchant_cancelled, coalesce(p.n, 0) AS pair_orders
FROM mine o
LEFT JOIN u ON u.until = o.first_day_id AND u.user_id = o.user_id
LEFT JOIN m ON m.until = o.first_day_id AND m.poi_id = o.poi_id
LEFT JOIN p ON p.until = o.first_day_id AND p.user_id = o.user_id AND p.poi_id = o.poi_id
"""

# Follows the links of every trio as far as they lead.
COLLUSION_RINGS_SQL = WAREHOUSE_CTES.replace("WITH", "WITH RECURSIVE", 1) + "," + _STATE + r""",
funded AS (SELECT order_id, sum(plat_charge_fee) AS platform FROM order_subsidies GROUP BY ALL HAVING platform > 0),
o AS (SELECT DISTINCT s.order_id, s.user_id, s.poi_id, d.rider, f.platform
      FROM state s JOIN funded f USING (order_id) JOIN raw_deliveries d USING (order_id)
      WHERE s.status = 9 AND s.user_id IS NOT NULL AND s.poi_id IS NOT NULL AND d.rider IS NOT NULL),
trios AS (SELECT user_id, poi_id, rider, count(*) AS orders, sum(platform) AS platform_subsidy, min(order_id) AS first_order,
                 row_number() OVER (ORDER BY user_id, poi_id, rider) AS id
          FROM o GROUP BY user_id, poi_id, rider HAVING count(*) >= 2),
links AS (SELECT a.id AS a, b.id AS b FROM trios a JOIN trios b
          ON (a.user_id = b.user_id)::int + (a.poi_id = b.poi_id)::int + (a.rider = b.rider)::int >= 2),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b)
SELECT min(other.first_order) AS ring_id, t.user_id, t.poi_id, t.rider, t.orders, t.platform_subsidy
FROM trios t JOIN reached r ON r.a = t.id JOIN trios other ON other.id = r.b
GROUP BY ALL
"""
