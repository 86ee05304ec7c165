"""DuckDB SQL stating the way from raw payments to revenue by category."""

from __future__ import annotations

from lakemart.plans.star_sql import DIM_PRODUCT_SQL, FACT_CTE

REVENUE_RECONCILIATION_SQL = f"""WITH {FACT_CTE},
dp AS ({DIM_PRODUCT_SQL}),
known AS (SELECT p.payment_value, f.order_id, f.product_id FROM pays p JOIN fact f ON p.order_id = f.order_id),
by_category AS (SELECT k.payment_value FROM known k LEFT JOIN dp ON k.product_id = dp.product_id),
s AS (
  SELECT 1 AS step_no, 'raw' AS step, count(*) AS n, sum(payment_value) AS a FROM order_payments
  UNION ALL SELECT 2, 'repeated_rows', (SELECT count(*) FROM pays_d) - count(*), (SELECT sum(payment_value) FROM pays_d) - sum(payment_value) FROM order_payments
  UNION ALL SELECT 3, 'unknown_orders', -count(*), -sum(payment_value) FROM pays WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM fact WHERE order_id IS NOT NULL)
  UNION ALL SELECT 4, 'orders', (SELECT count(*) FROM known), sum(payment_value) FROM fact
  UNION ALL SELECT 5, 'double_categories', count(*) - (SELECT count(*) FROM known), sum(payment_value) - (SELECT sum(payment_value) FROM known) FROM by_category
  UNION ALL SELECT 6, 'categories', (SELECT count(*) FROM by_category), sum(f.payment_value) FROM fact f LEFT JOIN dp ON f.product_id = dp.product_id)
SELECT step_no, step, n AS payment_count, CAST(coalesce(a, 0) AS DECIMAL(28,2)) AS amount FROM s"""
