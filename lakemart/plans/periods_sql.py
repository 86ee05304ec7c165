"""DuckDB SQL stating the order backlog and the address periods, date by date and order by order."""

from __future__ import annotations

from lakemart.plans.feed_sql import FEED_EVENT_DEDUP_SQL, STEP_LIST
from lakemart.plans.star_sql import DIM_CUSTOMER_SQL, HEADERS_FIRST_CTE, trim_sql

DAILY_ORDER_BACKLOG_SQL = f"""WITH ev AS ({FEED_EVENT_DEDUP_SQL}),
e AS (SELECT order_id, event_id, status_ts, lower({trim_sql('order_status')}) AS st FROM ev),
days AS (SELECT CAST(unnest(generate_series(min(status_ts)::DATE, max(status_ts)::DATE, INTERVAL 1 DAY)) AS DATE) AS date FROM order_updates),
ends AS (SELECT order_id, CAST(status_ts AS DATE) AS d, st FROM e
         QUALIFY row_number() OVER (PARTITION BY order_id, CAST(status_ts AS DATE)
                                    ORDER BY status_ts DESC, coalesce(list_position({STEP_LIST}, st), 0) DESC, event_id DESC) = 1),
held AS (SELECT *, lead(d) OVER (PARTITION BY order_id ORDER BY d) AS until FROM ends),
steps AS (SELECT unnest(['created', 'approved', 'invoiced', 'shipped']) AS order_status)
SELECT days.date, s.order_status,
       (SELECT count(*) FROM held h WHERE h.st = s.order_status AND h.d <= days.date AND (h.until IS NULL OR h.until > days.date)) AS order_count
FROM days, steps s"""

PERSON_ADDRESS_HISTORY_SQL = f"""WITH {HEADERS_FIRST_CTE},
o AS (SELECT h.order_id, h.purchase_ts, c.customer_unique_id AS person, c.customer_zip_code_prefix AS zip
      FROM hdr1 h JOIN ({DIM_CUSTOMER_SQL}) c USING (customer_id) WHERE h.purchase_ts IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY person ORDER BY purchase_ts, order_id)
             - row_number() OVER (PARTITION BY person, zip ORDER BY purchase_ts, order_id) AS run FROM o),
p AS (SELECT person, zip, min(struct_pack(t := purchase_ts, o := order_id)) AS first, count(*) AS order_count FROM n GROUP BY person, zip, run)
SELECT person AS customer_unique_id, CAST(row_number() OVER w AS INTEGER) AS period_no, zip AS zip_code_prefix, first.t AS valid_from,
       lead(first.t) OVER w AS valid_to, lead(first.t) OVER w IS NULL AS is_current, order_count
FROM p WINDOW w AS (PARTITION BY person ORDER BY first)"""
