"""DuckDB SQL stating what each single-operator query returns (over the raw exports)."""

from __future__ import annotations

from lakemart.plans.star_sql import (
    FACT_CTE,
    HEADERS_FIRST_CTE,
    LINES_CTE,
    PAYMENTS_CTE,
    PRODUCTS_CTE,
    SHOPPERS_CTE,
    cents_sql,
    round2_sql,
    trim_sql,
)

LINEAGE_COLUMNS_SQL = """SELECT *, 'order_payments.parquet' AS _source_file, '20181001_000000' AS _ingestion_ts
FROM order_payments"""

SNAPSHOT_WRITE_SQL = "SELECT * FROM order_headers"

KEYED_OVERWRITE_SQL = """SELECT CAST(substr(date, 1, 4) AS INTEGER) AS year, count(*) AS row_count
FROM holidays GROUP BY 1"""

TABLE_SCAN_SQL = f"""WITH {LINES_CTE}
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value FROM lines"""

TABLE_OVERWRITE_SQL = """SELECT 'order_lines' AS table_name, count(*) AS rows_written, count(*) AS rows_read
FROM (SELECT DISTINCT * FROM order_lines)"""

DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM order_payments"

TRIM_STRINGS_SQL = f"""SELECT {trim_sql('customer_id')} AS customer_id, {trim_sql('customer_unique_id')} AS customer_unique_id,
       {trim_sql('customer_zip_code_prefix')} AS customer_zip_code_prefix, {trim_sql('customer_city')} AS customer_city,
       {trim_sql('customer_state')} AS customer_state
FROM shoppers"""

PROJECT_COLUMNS_SQL = """SELECT product_id, product_category_name, product_name_lenght, product_description_lenght,
       product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM products"""

DEDUP_BY_KEY_SQL = """SELECT * EXCLUDE (_ord) FROM (SELECT *, row_number() OVER () AS _ord FROM products)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _ord) = 1"""

FILTER_NOT_NULL_SQL = f"WITH {FACT_CTE}\nSELECT * FROM fact WHERE delivery_days IS NOT NULL"

LOOKUP_JOIN_SQL = f"""WITH {PRODUCTS_CTE},
pc AS (SELECT {trim_sql('product_id')} AS product_id, {trim_sql('product_category_name')} AS product_category_name,
              product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g,
              product_length_cm, product_height_cm, product_width_cm
       FROM (SELECT DISTINCT * FROM products))
SELECT pc.*, c.product_category_name_english
FROM pc LEFT JOIN cat_names c ON pc.product_category_name IS NOT DISTINCT FROM c.product_category_name"""

DIMENSION_JOIN_SQL = f"""WITH {FACT_CTE},
{SHOPPERS_CTE}
SELECT f.customer_id, f.order_id, f.payment_value, c.customer_unique_id, c.customer_city, c.customer_state
FROM fact f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id"""

SORTED_DISTINCT_LIST_SQL = f"""WITH {PAYMENTS_CTE}
SELECT order_id, coalesce(string_agg(DISTINCT payment_type, ', ' ORDER BY payment_type), '') AS payment_types
FROM pays GROUP BY 1"""

FIRST_NON_NULL_SQL = f"""WITH {LINES_CTE}
SELECT order_id, arg_min(product_id, _ord) FILTER (WHERE product_id IS NOT NULL) AS product_id,
       arg_min(seller_id, _ord) FILTER (WHERE seller_id IS NOT NULL) AS seller_id
FROM lines GROUP BY 1"""

DISTINCT_DATES_SQL = f"""WITH {HEADERS_FIRST_CTE}
SELECT DISTINCT CAST(purchase_ts AS DATE) AS date FROM hdr WHERE purchase_ts IS NOT NULL"""

COUNT_DISTINCT_SQL = f"""WITH {FACT_CTE}
SELECT strftime(order_date, '%Y-%m') AS year_month, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers, sum(payment_value) AS revenue
FROM fact GROUP BY 1"""

CONDITIONAL_COUNT_SQL = f"""WITH {FACT_CTE}
SELECT order_status, count(*) AS orders, sum(CASE WHEN is_late THEN 1 ELSE 0 END) AS late_orders,
       sum(CASE WHEN delivery_days IS NULL THEN 1 ELSE 0 END) AS undelivered
FROM fact GROUP BY 1"""

SORT_NULLS_LAST_SQL = f"""WITH {FACT_CTE}
SELECT order_id, delivery_days FROM fact ORDER BY delivery_days DESC NULLS LAST, order_id ASC"""

TRUNCATE_TO_DATE_SQL = f"""WITH {HEADERS_FIRST_CTE}
SELECT order_id, CAST(purchase_ts AS DATE) AS order_date FROM hdr1"""

YEAR_MONTH_SQL = f"""WITH {HEADERS_FIRST_CTE}
SELECT order_id, strftime(purchase_ts, '%Y-%m') AS year_month FROM hdr1"""

CALENDAR_PARTS_SQL = f"""WITH {HEADERS_FIRST_CTE},
d AS (SELECT order_id, CAST(purchase_ts AS DATE) AS dt FROM hdr1)
SELECT order_id, CAST(year(dt) AS INTEGER) AS year, CAST(month(dt) AS INTEGER) AS month,
       CAST(day(dt) AS INTEGER) AS day, strftime(dt, '%Y-%m') AS year_month, dayname(dt) AS day_name,
       CAST(quarter(dt) AS INTEGER) AS quarter
FROM d"""

LATE_FLAG_SQL = f"""WITH {HEADERS_FIRST_CTE}
SELECT order_id, coalesce(delivered_ts > estimated_ts, false) AS is_late FROM hdr1"""

ELAPSED_DAYS_SQL = f"""WITH {HEADERS_FIRST_CTE}
SELECT order_id,
       CAST(floor((epoch_us(delivered_ts) - epoch_us(purchase_ts)) / 86400000000.0) AS BIGINT) AS delivery_days
FROM hdr1"""

LABEL_FALLBACK_SQL = f"""WITH {PRODUCTS_CTE}
SELECT product_id, coalesce(product_category_name_english, product_category_name) AS category FROM dim_product"""

ROUNDED_RATIO_SQL = f"""WITH {FACT_CTE},
g AS (SELECT order_status, sum(payment_value) AS paid, count(payment_value) AS n,
             sum(freight_amount) AS fr, sum(product_amount) AS gd
      FROM fact GROUP BY 1)
SELECT order_status, {round2_sql(cents_sql('paid'), 'n', 0)} / 100.0 AS avg_payment,
       {round2_sql(f"100 * {cents_sql('fr')}", cents_sql('gd'))} AS freight_pct
FROM g"""
