"""DuckDB SQL stating the share of orders that have arrived after so many days."""

from __future__ import annotations

from lakemart.plans.star_sql import HEADERS_FIRST_CTE

DELIVERY_COMPLETION_CURVE_SQL = f"""WITH {HEADERS_FIRST_CTE},
o AS (SELECT strftime(purchase_ts, '%Y-%m') AS ym, delivered_ts IS NOT NULL AS came,
             CAST(floor((epoch_us(coalesce(delivered_ts, TIMESTAMP '2018-10-01')) - epoch_us(purchase_ts)) / 86400000000.0) AS BIGINT) AS days
      FROM hdr1 WHERE purchase_ts IS NOT NULL AND lower(order_status) NOT IN ('canceled', 'unavailable')
        AND NOT (lower(order_status) = 'delivered' AND delivered_ts IS NULL)),
k AS (SELECT * FROM o WHERE days >= 0),
d AS (SELECT ym, days, count(*) AS delivered FROM k WHERE came GROUP BY ALL),
r AS (SELECT d.*, (SELECT count(*) FROM k WHERE k.ym = d.ym AND k.days >= d.days) AS at_risk FROM d)
SELECT ym AS year_month, days AS day_count, at_risk, delivered,
       1 - (SELECT product(1 - e.delivered / e.at_risk) FROM r e WHERE e.ym = r.ym AND e.days <= r.days) AS arrived_share
FROM r"""
