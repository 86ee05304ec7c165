"""DuckDB SQL stating how payments are spread over order lines."""

from __future__ import annotations

from lakemart.plans.star_sql import FACT_CTE

PAYMENT_ALLOCATION_SQL = f"""WITH {FACT_CTE},
w AS (SELECT f.order_id, l.order_item_id, l.product_id, l.seller_id, CAST(f.payment_value * 100 AS HUGEINT) AS cents,
             CAST(greatest(coalesce(l.price, 0), 0) * 100 + greatest(coalesce(l.freight_value, 0), 0) * 100 AS HUGEINT) AS w0
      FROM fact f JOIN lines l USING (order_id) WHERE f.payment_value IS NOT NULL),
t AS (SELECT *, CASE WHEN sum(w0) OVER o > 0 THEN w0 ELSE 1 END AS w,
             CAST(CASE WHEN sum(w0) OVER o > 0 THEN sum(w0) OVER o ELSE count(*) OVER o END AS HUGEINT) AS total
      FROM w WINDOW o AS (PARTITION BY order_id)),
r AS (SELECT *, ((cents * w) % total + total) % total AS rest FROM t),
f AS (SELECT *, (cents * w - rest) // total AS whole FROM r)
SELECT order_id, order_item_id, product_id, seller_id,
       CAST(CAST(whole + CASE WHEN row_number() OVER (PARTITION BY order_id ORDER BY rest DESC, order_item_id)
                              <= cents - sum(whole) OVER (PARTITION BY order_id) THEN 1 ELSE 0 END AS DECIMAL(20,0)) / 100
            AS DECIMAL(28,2)) AS allocated
FROM f"""
