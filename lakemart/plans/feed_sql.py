"""DuckDB SQL stating what the status-feed queries return (over the raw feed)."""

from __future__ import annotations

from lakemart.plans.feed import STATUS_STEPS
from lakemart.plans.star_sql import HEADERS_FIRST_CTE, trim_sql

STEP_LIST = "[" + ", ".join(f"'{s}'" for s in STATUS_STEPS) + "]"

FEED_EVENT_DEDUP_SQL = """SELECT event_id, order_id, seller_id, order_status, status_ts, landed_ts
FROM order_updates QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_ts) = 1"""

CURRENT_STATUS_CTE = f"""
ev AS ({FEED_EVENT_DEDUP_SQL}),
e AS (SELECT order_id, event_id, seller_id, status_ts, lower({trim_sql('order_status')}) AS st,
             coalesce(list_position({STEP_LIST}, lower({trim_sql('order_status')})), 0) AS rk
      FROM ev),
w AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY status_ts DESC, rk DESC, event_id DESC) = 1),
s AS (SELECT order_id, seller_id FROM e WHERE seller_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY status_ts DESC, rk DESC, event_id DESC) = 1),
a AS (SELECT order_id, min(status_ts) AS first_ts, count(*) AS cnt FROM e GROUP BY 1),
cur AS (SELECT w.order_id, w.st AS order_status, w.status_ts, a.first_ts AS first_status_ts, a.cnt AS event_count,
               coalesce(w.seller_id, s.seller_id) AS seller_id
        FROM w JOIN a USING (order_id) LEFT JOIN s USING (order_id))"""

ORDER_FEED_UPSERT_SQL = f"WITH {CURRENT_STATUS_CTE}\nSELECT * FROM cur"

STATUS_LEAD_TIMES_SQL = f"""WITH e AS (SELECT order_id, lower({trim_sql('order_status')}) AS st, status_ts FROM order_updates),
g AS (SELECT order_id,
             min(status_ts) FILTER (WHERE st = 'created') AS c, min(status_ts) FILTER (WHERE st = 'approved') AS a,
             min(status_ts) FILTER (WHERE st = 'shipped') AS s, min(status_ts) FILTER (WHERE st = 'delivered') AS d
      FROM e GROUP BY 1)
SELECT order_id, (epoch_us(a) - epoch_us(c)) / 3600000000.0 AS hours_to_approve,
       (epoch_us(s) - epoch_us(a)) / 3600000000.0 AS hours_to_ship,
       (epoch_us(d) - epoch_us(s)) / 3600000000.0 AS hours_to_deliver
FROM g"""

LANDING_LAG_PROFILE_SQL = """SELECT CAST(landed_ts AS DATE) AS landing_date, count(*) AS row_count,
       count(*) FILTER (WHERE epoch_us(landed_ts) - epoch_us(status_ts) > 86400000000) AS late_rows,
       CAST(max(epoch_us(landed_ts) - epoch_us(status_ts)) AS DOUBLE) / 3600000000.0 AS max_lag_hours
FROM order_updates GROUP BY 1"""

EXPORT_FEED_RECONCILIATION_SQL = f"""WITH {HEADERS_FIRST_CTE},
{CURRENT_STATUS_CTE}
SELECT coalesce(h.order_id, c.order_id) AS order_id, lower(h.order_status) AS export_status,
       c.order_status AS feed_status
FROM hdr1 h FULL OUTER JOIN cur c ON h.order_id = c.order_id
WHERE lower(h.order_status) IS DISTINCT FROM c.order_status"""
