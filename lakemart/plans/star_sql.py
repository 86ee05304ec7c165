"""DuckDB SQL stating what the star schema and the KPIs return.

These statements are an independent second implementation, used to check
the Spark plans. They run over the raw export tables registered as views
under their own names (``order_headers``, ``order_lines``, ...). File order
is the scan order, numbered with ``row_number() OVER ()``.
"""

from __future__ import annotations

from lakemart.functions.text import UNICODE_WHITESPACE

# The whitespace set as a DuckDB expression: chr(9) || chr(10) || ...
WS = " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE)


def trim_sql(col: str) -> str:
    return f"trim({col}, {WS})"


def ts_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?') "
        f"THEN try_cast({col} AS TIMESTAMP) END"
    )


def round2_sql(num: str, den: str, digits: int = 2) -> str:
    """Half-away-from-zero rounding of an integral ratio, as a double."""
    scale = 10**digits
    return (
        f"(CASE WHEN ({den}) <> 0 THEN sign({num}) * sign({den}) * "
        f"((2 * abs({num}) * {scale} + abs({den})) // (2 * abs({den}))) END) / {float(scale)}"
    )


def cents_sql(amount: str) -> str:
    return f"CAST(({amount}) * 100 AS BIGINT)"


HEADERS_FIRST_CTE = f"""
hdr_raw AS (SELECT *, row_number() OVER () AS _ord FROM order_headers),
hdr AS (
  SELECT {trim_sql('order_id')} AS order_id, {trim_sql('customer_id')} AS customer_id,
         {trim_sql('order_status')} AS order_status,
         {ts_sql('order_purchase_timestamp')} AS purchase_ts,
         {ts_sql('order_approved_at')} AS approved_ts,
         {ts_sql('order_delivered_carrier_date')} AS carrier_ts,
         {ts_sql('order_delivered_customer_date')} AS delivered_ts,
         {ts_sql('order_estimated_delivery_date')} AS estimated_ts,
         _ord
  FROM hdr_raw),
hdr1 AS (SELECT * FROM hdr QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ord) = 1)"""

LINES_CTE = f"""
lines_raw AS (SELECT *, row_number() OVER () AS _ord FROM order_lines),
lines_d AS (
  SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
         min(_ord) AS _ord
  FROM lines_raw GROUP BY ALL),
lines AS (
  SELECT {trim_sql('order_id')} AS order_id, order_item_id, {trim_sql('product_id')} AS product_id,
         {trim_sql('seller_id')} AS seller_id, {trim_sql('shipping_limit_date')} AS shipping_limit_date,
         price, freight_value, _ord
  FROM lines_d),
items_r AS (
  SELECT order_id,
         arg_min(product_id, _ord) FILTER (WHERE product_id IS NOT NULL) AS product_id,
         arg_min(seller_id, _ord) FILTER (WHERE seller_id IS NOT NULL) AS seller_id,
         count(order_item_id) AS item_count,
         coalesce(sum(price), 0) AS product_amount,
         coalesce(sum(freight_value), 0) AS freight_amount
  FROM lines WHERE order_id IS NOT NULL GROUP BY order_id)"""

PAYMENTS_CTE = f"""
pays_d AS (SELECT DISTINCT * FROM order_payments),
pays AS (
  SELECT {trim_sql('order_id')} AS order_id, payment_sequential, {trim_sql('payment_type')} AS payment_type,
         payment_installments, payment_value
  FROM pays_d),
pays_r AS (
  SELECT order_id,
         coalesce(sum(payment_value), 0) AS payment_value,
         max(payment_installments) AS payment_installments,
         coalesce(string_agg(DISTINCT payment_type, ', ' ORDER BY payment_type), '') AS payment_types,
         count(*) AS payment_count
  FROM pays WHERE order_id IS NOT NULL GROUP BY order_id)"""

REVIEWS_CTE = f"""
revs_d AS (SELECT DISTINCT * FROM order_reviews),
revs AS (
  SELECT {trim_sql('review_id')} AS review_id, {trim_sql('order_id')} AS order_id, review_score,
         {trim_sql('review_comment_title')} AS review_comment_title,
         {trim_sql('review_comment_message')} AS review_comment_message,
         {ts_sql('review_creation_date')} AS review_creation_date,
         {ts_sql('review_answer_timestamp')} AS review_answer_timestamp
  FROM revs_d),
revs_r AS (
  SELECT order_id, CAST(avg(review_score) AS DOUBLE) AS review_score, count(*) AS review_count
  FROM revs WHERE order_id IS NOT NULL GROUP BY order_id)"""

FACT_CTE = f"""{HEADERS_FIRST_CTE},
{LINES_CTE},
{PAYMENTS_CTE},
{REVIEWS_CTE},
fact AS (
  SELECT h.order_id, h.customer_id, i.product_id, i.seller_id,
         CAST(h.purchase_ts AS DATE) AS order_date, h.order_status,
         i.item_count,
         CAST(i.product_amount AS DECIMAL(28,2)) AS product_amount,
         CAST(i.freight_amount AS DECIMAL(28,2)) AS freight_amount,
         CAST(p.payment_value AS DECIMAL(28,2)) AS payment_value,
         p.payment_installments, p.payment_types, r.review_score,
         coalesce(h.delivered_ts > h.estimated_ts, false) AS is_late,
         CAST(floor((epoch_us(h.delivered_ts) - epoch_us(h.purchase_ts)) / 86400000000.0) AS BIGINT) AS delivery_days
  FROM hdr1 h
  LEFT JOIN items_r i ON i.order_id = h.order_id
  LEFT JOIN pays_r p ON p.order_id = h.order_id
  LEFT JOIN revs_r r ON r.order_id = h.order_id)"""

SHOPPERS_CTE = f"""
shop_raw AS (SELECT *, row_number() OVER () AS _ord FROM shoppers),
shop AS (
  SELECT {trim_sql('customer_id')} AS customer_id, {trim_sql('customer_unique_id')} AS customer_unique_id,
         {trim_sql('customer_zip_code_prefix')} AS customer_zip_code_prefix,
         {trim_sql('customer_city')} AS customer_city, {trim_sql('customer_state')} AS customer_state, _ord
  FROM shop_raw),
dim_customer AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
  FROM shop QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ord) = 1)"""

PRODUCTS_CTE = f"""
prod_raw AS (SELECT *, row_number() OVER () AS _ord FROM products),
prod AS (
  SELECT {trim_sql('product_id')} AS product_id, {trim_sql('product_category_name')} AS product_category_name,
         product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g,
         product_length_cm, product_height_cm, product_width_cm, _ord
  FROM prod_raw),
prod1 AS (SELECT * EXCLUDE (_ord) FROM prod QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _ord) = 1),
cat_names AS (
  SELECT {trim_sql('product_category_name')} AS product_category_name,
         {trim_sql('product_category_name_english')} AS product_category_name_english
  FROM (SELECT DISTINCT * FROM category_names)),
dim_product AS (
  SELECT p.*, c.product_category_name_english
  FROM prod1 p LEFT JOIN cat_names c
    ON p.product_category_name IS NOT DISTINCT FROM c.product_category_name)"""

DIM_CUSTOMER_SQL = f"WITH {SHOPPERS_CTE}\nSELECT * FROM dim_customer"

DIM_PRODUCT_SQL = f"WITH {PRODUCTS_CTE}\nSELECT * FROM dim_product"

DIM_DATE_SQL = f"""WITH {HEADERS_FIRST_CTE},
dates AS (SELECT DISTINCT CAST(purchase_ts AS DATE) AS date FROM hdr WHERE purchase_ts IS NOT NULL)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, strftime(date, '%Y-%m') AS year_month,
       dayname(date) AS day_name, CAST(quarter(date) AS INTEGER) AS quarter
FROM dates ORDER BY date"""

FACT_ORDERS_SQL = f"WITH {FACT_CTE}\nSELECT * FROM fact"

ORDER_ITEM_ROLLUP_SQL = f"""WITH {LINES_CTE}
SELECT order_id, product_id, seller_id, item_count,
       CAST(product_amount AS DECIMAL(28,2)) AS product_amount,
       CAST(freight_amount AS DECIMAL(28,2)) AS freight_amount
FROM items_r"""

ORDER_PAYMENT_ROLLUP_SQL = f"""WITH {PAYMENTS_CTE}
SELECT order_id, CAST(payment_value AS DECIMAL(28,2)) AS payment_value, payment_installments,
       payment_types, payment_count
FROM pays_r"""

ORDER_REVIEW_ROLLUP_SQL = f"WITH {REVIEWS_CTE}\nSELECT * FROM revs_r"

MONTHLY_REVENUE_SQL = f"""WITH {FACT_CTE},
m AS (
  SELECT strftime(order_date, '%Y-%m') AS year_month, sum(payment_value) AS rev,
         count(DISTINCT order_id) AS order_count
  FROM fact GROUP BY 1)
SELECT year_month, CAST(rev AS DOUBLE) AS revenue, order_count,
       {round2_sql(cents_sql('rev'), 'order_count', 0)} / 100.0 AS avg_ticket
FROM m ORDER BY year_month ASC NULLS LAST"""

CATEGORY_REVENUE_SQL = f"""WITH {FACT_CTE},
{PRODUCTS_CTE}
SELECT coalesce(p.product_category_name_english, p.product_category_name) AS category,
       CAST(sum(f.payment_value) AS DOUBLE) AS revenue,
       count(DISTINCT f.order_id) AS order_count
FROM fact f LEFT JOIN dim_product p ON f.product_id = p.product_id
GROUP BY 1
ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST"""

TOP_CATEGORIES_SQL = f"{CATEGORY_REVENUE_SQL}\nLIMIT 10"

DELIVERY_BY_STATE_SQL = f"""WITH {FACT_CTE},
{SHOPPERS_CTE},
g AS (
  SELECT c.customer_state AS state, sum(f.delivery_days) AS days, count(f.delivery_days) AS n,
         count(DISTINCT f.order_id) AS order_count
  FROM fact f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
  WHERE f.delivery_days IS NOT NULL GROUP BY 1)
SELECT state, {round2_sql('days', 'n')} AS avg_delivery_days, order_count
FROM g ORDER BY avg_delivery_days DESC NULLS LAST, state ASC NULLS LAST"""

LATE_ORDER_RATE_SQL = f"""WITH {FACT_CTE},
g AS (SELECT count(*) AS order_count, sum(CASE WHEN is_late THEN 1 ELSE 0 END) AS late_orders FROM fact)
SELECT {round2_sql('100 * late_orders', 'order_count')} AS late_pct, order_count,
       CAST(late_orders AS BIGINT) AS late_orders
FROM g"""

REVIEW_DISTRIBUTION_SQL = f"""WITH {FACT_CTE}
SELECT review_score, count(DISTINCT order_id) AS order_count
FROM fact WHERE review_score IS NOT NULL GROUP BY 1 ORDER BY 1"""
