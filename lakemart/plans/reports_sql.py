"""DuckDB SQL stating what the reports in :mod:`lakemart.plans.reports` return.

Built on the cleaned-table and fact CTEs of :mod:`lakemart.plans.star_sql`;
they run over the raw exports registered as views under their own names.
"""

from __future__ import annotations

from lakemart.functions.text import ACCENTED, UNACCENTED
from lakemart.plans.star_sql import (
    FACT_CTE,
    HEADERS_FIRST_CTE,
    LINES_CTE,
    PAYMENTS_CTE,
    PRODUCTS_CTE,
    REVIEWS_CTE,
    SHOPPERS_CTE,
    cents_sql,
    round2_sql,
    trim_sql,
    ts_sql,
)

MERCHANTS_CTE = f"""
merch_raw AS (SELECT *, row_number() OVER () AS _ord FROM merchants),
merch AS (
  SELECT {trim_sql('seller_id')} AS seller_id, {trim_sql('seller_zip_code_prefix')} AS seller_zip_code_prefix,
         {trim_sql('seller_city')} AS seller_city, {trim_sql('seller_state')} AS seller_state, _ord
  FROM merch_raw),
merch1 AS (SELECT * FROM merch QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY _ord) = 1)"""

GEO_CTE = f"""
geo AS (
  SELECT {trim_sql('geolocation_zip_code_prefix')} AS zip_code_prefix, geolocation_lat AS lat,
         geolocation_lng AS lng, {trim_sql('geolocation_city')} AS city, {trim_sql('geolocation_state')} AS state
  FROM (SELECT DISTINCT * FROM geo_points)),
kept AS (SELECT * FROM geo WHERE lat BETWEEN -35 AND 6 AND lng BETWEEN -75 AND -33),
zc_base AS (SELECT zip_code_prefix, count(*) AS point_count, avg(lat) AS lat, avg(lng) AS lng FROM kept GROUP BY 1),
zc_city AS (
  SELECT zip_code_prefix, city FROM (SELECT zip_code_prefix, city, count(*) AS n FROM kept GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY zip_code_prefix ORDER BY n DESC, city) = 1),
zc_state AS (
  SELECT zip_code_prefix, state FROM (SELECT zip_code_prefix, state, count(*) AS n FROM kept GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY zip_code_prefix ORDER BY n DESC, state) = 1),
zc AS (
  SELECT b.zip_code_prefix, b.point_count, b.lat, b.lng, c.city, s.state
  FROM zc_base b JOIN zc_city c USING (zip_code_prefix) JOIN zc_state s USING (zip_code_prefix))"""

HOLIDAYS_CTE = f"""
hol AS (
  SELECT {ts_sql('date')} AS date, {trim_sql('name')} AS name, {trim_sql('type')} AS type
  FROM (SELECT DISTINCT * FROM holidays))"""

STATE_MONTHLY_REVENUE_SQL = f"""WITH {FACT_CTE},
{SHOPPERS_CTE}
SELECT c.customer_state AS state, strftime(f.order_date, '%Y-%m') AS year_month,
       CAST(sum(f.payment_value) AS DOUBLE) AS revenue, count(DISTINCT f.order_id) AS order_count
FROM fact f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY 1, 2"""

RUNNING_MONTHLY_REVENUE_SQL = f"""WITH {FACT_CTE},
m AS (SELECT strftime(order_date, '%Y-%m') AS ym, sum(payment_value) AS rev
      FROM fact WHERE order_date IS NOT NULL GROUP BY 1),
w AS (SELECT ym, rev,
             sum(rev) OVER (ORDER BY ym ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             lag(rev) OVER (ORDER BY ym) AS prev
      FROM m)
SELECT ym AS year_month, CAST(rev AS DOUBLE) AS revenue, CAST(cum AS DOUBLE) AS cumulative_revenue,
       CASE WHEN prev <> 0 THEN {round2_sql(f"100 * ({cents_sql('rev')} - {cents_sql('prev')})", cents_sql('prev'))} END
         AS growth_pct
FROM w ORDER BY ym"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""WITH {FACT_CTE}
SELECT item_count, count(DISTINCT order_id) AS order_count, CAST(sum(payment_value) AS DOUBLE) AS revenue
FROM fact GROUP BY 1 ORDER BY 1 ASC NULLS LAST"""

ORDER_STATUS_FUNNEL_SQL = f"""WITH {FACT_CTE},
g AS (SELECT strftime(order_date, '%Y-%m') AS ym, lower(order_status) AS st, count(DISTINCT order_id) AS n
      FROM fact GROUP BY 1, 2)
SELECT ym AS year_month, st AS order_status, n AS order_count,
       CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY ym) AS DOUBLE) AS share
FROM g"""

WEEKDAY_HOUR_ORDERS_SQL = f"""WITH {HEADERS_FIRST_CTE}
SELECT dayname(purchase_ts) AS day_name, CAST(hour(purchase_ts) AS INTEGER) AS hour,
       count(DISTINCT order_id) AS order_count
FROM hdr1 WHERE purchase_ts IS NOT NULL GROUP BY 1, 2"""

DAILY_ORDERS_WITH_HOLIDAYS_SQL = f"""WITH {FACT_CTE},
{HOLIDAYS_CTE},
d AS (SELECT order_date AS date, count(DISTINCT order_id) AS n, sum(payment_value) AS rev
      FROM fact WHERE order_date IS NOT NULL GROUP BY 1),
h AS (SELECT CAST(date AS DATE) AS date, string_agg(DISTINCT name, ', ' ORDER BY name) AS names
      FROM hol WHERE date IS NOT NULL GROUP BY 1)
SELECT d.date, d.n AS order_count, CAST(d.rev AS DOUBLE) AS revenue, h.date IS NOT NULL AS is_holiday,
       h.names AS holiday_names
FROM d LEFT JOIN h ON d.date = h.date"""

LATE_RATE_BY_STATE_SQL = f"""WITH {FACT_CTE},
{SHOPPERS_CTE},
g AS (SELECT c.customer_state AS state, count(DISTINCT f.order_id) AS n,
             sum(CASE WHEN f.is_late THEN 1 ELSE 0 END) AS late
      FROM fact f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id GROUP BY 1)
SELECT state, n AS order_count, CAST(late AS BIGINT) AS late_orders, {round2_sql('100 * late', 'n')} AS late_pct
FROM g"""

CATEGORY_REVIEW_SCORES_SQL = f"""WITH {FACT_CTE},
{PRODUCTS_CTE},
j AS (SELECT DISTINCT coalesce(p.product_category_name_english, p.product_category_name) AS category,
             f.order_id, f.review_score
      FROM fact f LEFT JOIN dim_product p ON f.product_id = p.product_id
      WHERE f.review_score IS NOT NULL)
SELECT category, count(*) AS reviewed_orders, avg(review_score) AS avg_review,
       CAST(sum(CASE WHEN review_score <= 2 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS low_share
FROM j GROUP BY 1"""

PAYMENT_TYPE_MIX_SQL = f"""WITH {PAYMENTS_CTE},
g AS (SELECT payment_type, count(*) AS payment_count, count(DISTINCT order_id) AS order_count,
             CAST(coalesce(sum(payment_value), 0) AS DECIMAL(28,2)) AS total_value
      FROM pays GROUP BY 1)
SELECT *, CASE WHEN sum(total_value) OVER () <> 0
               THEN CAST(total_value AS DOUBLE) / CAST(sum(total_value) OVER () AS DOUBLE) END AS value_share
FROM g"""

INSTALLMENT_PROFILE_SQL = f"""WITH {PAYMENTS_CTE}
SELECT payment_installments, count(*) AS payment_count,
       CAST(coalesce(sum(payment_value), 0) AS DECIMAL(28,2)) AS total_value,
       avg(CAST(payment_value AS DOUBLE)) AS avg_value
FROM pays WHERE payment_type = 'credit_card' GROUP BY 1 ORDER BY 1 ASC NULLS LAST"""

REVIEW_RESPONSE_HOURS_SQL = f"""WITH {REVIEWS_CTE},
r AS (SELECT review_score, epoch_us(review_answer_timestamp) - epoch_us(review_creation_date) AS us
      FROM revs WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL)
SELECT review_score, count(*) AS review_count,
       CAST(sum(us) AS DOUBLE) / count(*) / 3600000000.0 AS avg_hours,
       CAST(max(us) AS DOUBLE) / 3600000000.0 AS max_hours
FROM r GROUP BY 1"""

SELLER_SCORECARD_CTE = f"""{FACT_CTE},
{MERCHANTS_CTE},
po AS (SELECT l.seller_id, l.order_id, count(*) AS nlines, sum(l.price) AS goods, sum(l.freight_value) AS freight,
              bool_or(f.is_late) AS late, max(f.review_score) AS score
       FROM lines l JOIN fact f ON l.order_id = f.order_id
       WHERE l.seller_id IS NOT NULL GROUP BY 1, 2),
ps AS (SELECT seller_id, sum(nlines) AS line_count, count(*) AS order_count,
              CAST(coalesce(sum(goods), 0) AS DECIMAL(28,2)) AS goods_value,
              CAST(coalesce(sum(freight), 0) AS DECIMAL(28,2)) AS freight_value,
              sum(CASE WHEN late THEN 1 ELSE 0 END) AS late_orders, avg(score) AS avg_review
       FROM po GROUP BY 1),
sc AS (SELECT ps.seller_id, m.seller_state, CAST(line_count AS BIGINT) AS line_count, order_count, goods_value,
              freight_value, CAST(late_orders AS BIGINT) AS late_orders,
              CAST(late_orders AS DOUBLE) / order_count AS late_share, avg_review
       FROM ps LEFT JOIN merch1 m ON ps.seller_id = m.seller_id)"""

SELLER_SCORECARD_SQL = f"WITH {SELLER_SCORECARD_CTE}\nSELECT * FROM sc"

TOP_SELLERS_SQL = f"""WITH {SELLER_SCORECARD_CTE}
SELECT CAST(row_number() OVER (ORDER BY goods_value DESC, seller_id) AS INTEGER) AS rank, seller_id, goods_value,
       order_count, late_share
FROM sc ORDER BY goods_value DESC, seller_id LIMIT 10"""

SELLER_MONTHLY_RANK_SQL = f"""WITH {FACT_CTE},
g AS (SELECT strftime(f.order_date, '%Y-%m') AS ym, l.seller_id,
             CAST(coalesce(sum(l.price), 0) AS DECIMAL(28,2)) AS goods_value
      FROM lines l JOIN fact f ON l.order_id = f.order_id
      WHERE l.seller_id IS NOT NULL AND f.order_date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT ym AS year_month, seller_id, goods_value,
             CAST(rank() OVER (PARTITION BY ym ORDER BY goods_value DESC) AS INTEGER) AS rank
      FROM g)
SELECT * FROM r WHERE rank <= 5"""

SELLER_CUSTOMER_STATE_FLOWS_SQL = f"""WITH {FACT_CTE},
{MERCHANTS_CTE},
{SHOPPERS_CTE}
SELECT m.seller_state, c.customer_state, count(DISTINCT f.order_id) AS order_count,
       avg(f.delivery_days) AS avg_delivery_days
FROM fact f LEFT JOIN merch1 m ON f.seller_id = m.seller_id
LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
WHERE f.seller_id IS NOT NULL GROUP BY 1, 2"""

FREIGHT_RATIO_BY_CATEGORY_SQL = f"""WITH {LINES_CTE},
{PRODUCTS_CTE},
j AS (SELECT p.product_category_name AS category, l.price, l.freight_value
      FROM lines l LEFT JOIN prod1 p ON l.product_id = p.product_id),
g AS (SELECT category, count(*) AS line_count,
             CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS goods_value,
             CAST(coalesce(sum(freight_value), 0) AS DECIMAL(28,2)) AS freight_value
      FROM j GROUP BY 1)
SELECT *, CASE WHEN goods_value <> 0 THEN CAST(freight_value AS DOUBLE) / CAST(goods_value AS DOUBLE) END
         AS freight_ratio
FROM g"""

REPEAT_BUYERS_SQL = f"""WITH {FACT_CTE},
{SHOPPERS_CTE},
j AS (SELECT f.*, c.customer_unique_id FROM fact f JOIN dim_customer c ON f.customer_id = c.customer_id)
SELECT customer_unique_id, count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(coalesce(sum(payment_value), 0) AS DECIMAL(28,2)) AS total_paid
FROM j GROUP BY 1 HAVING count(DISTINCT order_id) >= 2"""

CUSTOMER_COHORT_RETENTION_SQL = f"""WITH {FACT_CTE},
{SHOPPERS_CTE},
pm AS (SELECT DISTINCT c.customer_unique_id AS p, strftime(f.order_date, '%Y-%m') AS ym
       FROM fact f JOIN dim_customer c ON f.customer_id = c.customer_id WHERE f.order_date IS NOT NULL),
co AS (SELECT p, min(ym) AS cohort_month FROM pm GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM co GROUP BY 1),
a AS (SELECT co.cohort_month,
             CAST((CAST(substr(pm.ym, 1, 4) AS INTEGER) - CAST(substr(co.cohort_month, 1, 4) AS INTEGER)) * 12
                  + CAST(substr(pm.ym, 6, 2) AS INTEGER) - CAST(substr(co.cohort_month, 6, 2) AS INTEGER) AS INTEGER)
               AS month_offset,
             count(DISTINCT pm.p) AS active_people
      FROM pm JOIN co ON pm.p = co.p GROUP BY 1, 2)
SELECT a.cohort_month, a.month_offset, sz.cohort_size, a.active_people,
       CAST(a.active_people AS DOUBLE) / sz.cohort_size AS retention
FROM a JOIN sz ON a.cohort_month = sz.cohort_month"""

RFM_SCORES_SQL = f"""WITH {FACT_CTE},
{SHOPPERS_CTE},
pp AS (SELECT c.customer_unique_id, max(f.order_date) AS last, count(DISTINCT f.order_id) AS frequency,
              CAST(sum(coalesce(f.payment_value, 0)) AS DECIMAL(28,2)) AS monetary
       FROM fact f JOIN dim_customer c ON f.customer_id = c.customer_id
       WHERE f.order_date IS NOT NULL GROUP BY 1)
SELECT customer_unique_id, CAST(DATE '2018-10-01' - last AS INTEGER) AS recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY (DATE '2018-10-01' - last) DESC, customer_unique_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, customer_unique_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, customer_unique_id) AS INTEGER) AS m_score
FROM pp"""

BASKETS_CTE = f"""{LINES_CTE},
{PRODUCTS_CTE},
b AS (SELECT DISTINCT l.order_id, p.product_category_name AS cat
      FROM lines l JOIN prod1 p ON l.product_id = p.product_id
      WHERE p.product_category_name IS NOT NULL AND l.order_id IS NOT NULL)"""

CATEGORY_PAIRS_IN_ORDERS_SQL = f"""WITH {BASKETS_CTE}
SELECT x.cat AS category_a, y.cat AS category_b, count(*) AS order_count
FROM b x JOIN b y ON x.order_id = y.order_id AND x.cat < y.cat
GROUP BY 1, 2"""

ZIP_CENTROIDS_SQL = f"WITH {GEO_CTE}\nSELECT * FROM zc"

DELIVERY_DISTANCE_BY_STATE_SQL = f"""WITH {FACT_CTE},
{SHOPPERS_CTE},
{MERCHANTS_CTE},
{GEO_CTE},
j AS (SELECT c.customer_state, f.delivery_days, cz.lat AS clat, cz.lng AS clng, sz.lat AS slat, sz.lng AS slng
      FROM fact f JOIN dim_customer c ON f.customer_id = c.customer_id
      JOIN merch1 m ON f.seller_id = m.seller_id
      JOIN zc cz ON c.customer_zip_code_prefix = cz.zip_code_prefix
      JOIN zc sz ON m.seller_zip_code_prefix = sz.zip_code_prefix
      WHERE f.delivery_days IS NOT NULL AND f.seller_id IS NOT NULL),
d AS (SELECT customer_state, delivery_days,
             2 * 6371.0 * asin(sqrt(pow(sin((radians(clat) - radians(slat)) / 2), 2)
               + cos(radians(slat)) * cos(radians(clat)) * pow(sin((radians(clng) - radians(slng)) / 2), 2))) AS km
      FROM j)
SELECT customer_state AS state, count(*) AS order_count, avg(km) AS avg_distance_km,
       avg(delivery_days) AS avg_delivery_days
FROM d GROUP BY 1"""

HOLIDAY_SALES_LIFT_SQL = f"""WITH daily AS ({DAILY_ORDERS_WITH_HOLIDAYS_SQL}),
k AS (SELECT CAST(year(date) AS INTEGER) AS year, CASE WHEN is_holiday THEN 'holiday' ELSE 'other' END AS day_kind,
             count(*) AS days, avg(CAST(order_count AS DOUBLE)) AS mean_orders, avg(revenue) AS mean_revenue
      FROM daily GROUP BY 1, 2)
SELECT k.year, k.day_kind, k.days, k.mean_orders, k.mean_revenue,
       k.mean_orders / nullif(o.mean_orders, 0) AS orders_lift
FROM k LEFT JOIN (SELECT year, mean_orders FROM k WHERE day_kind = 'other') o ON k.year = o.year"""

SELLER_SHIPPING_BREACHES_SQL = f"""WITH {HEADERS_FIRST_CTE},
{LINES_CTE},
j AS (SELECT l.seller_id, {ts_sql('l.shipping_limit_date')} AS lim, h.carrier_ts AS carrier
      FROM lines l JOIN hdr1 h ON l.order_id = h.order_id WHERE l.seller_id IS NOT NULL)
SELECT seller_id, count(*) AS judged_lines, count(*) FILTER (WHERE carrier > lim) AS late_handover_lines,
       CAST(count(*) FILTER (WHERE carrier > lim) AS DOUBLE) / count(*) AS late_handover_share
FROM j WHERE carrier IS NOT NULL AND lim IS NOT NULL GROUP BY 1"""

PRODUCT_SIZE_FREIGHT_SQL = f"""WITH {LINES_CTE},
{PRODUCTS_CTE},
p AS (SELECT product_id, product_category_name AS category, CAST(product_weight_g AS DOUBLE) AS g,
             CAST(product_length_cm * product_height_cm * product_width_cm AS DOUBLE) AS cm3
      FROM prod1 WHERE product_weight_g > 0 AND product_length_cm * product_height_cm * product_width_cm > 0),
j AS (SELECT p.category, CAST(l.freight_value AS DOUBLE) AS f, p.g, p.cm3
      FROM lines l JOIN p ON l.product_id = p.product_id WHERE l.freight_value IS NOT NULL)
SELECT category, count(*) AS line_count, sum(f) / (sum(g) / 1000.0) AS freight_per_kg,
       sum(f) / (sum(cm3) / 1000.0) AS freight_per_litre
FROM j GROUP BY 1"""

GEO_SPELLING_VARIANTS_SQL = f"""WITH {GEO_CTE},
g AS (SELECT zip_code_prefix, translate(lower(city), '{ACCENTED}', '{UNACCENTED}') AS folded_city, city FROM geo)
SELECT zip_code_prefix, folded_city, count(*) AS point_count, count(DISTINCT city) AS spelling_count,
       string_agg(DISTINCT city, ' | ' ORDER BY city) AS spellings
FROM g GROUP BY 1, 2 HAVING count(DISTINCT city) > 1"""

SELLER_DELIVERY_PERFORMANCE_SQL = f"""WITH {HEADERS_FIRST_CTE},
{LINES_CTE},
j AS (SELECT l.seller_id, strftime(h.purchase_ts, '%Y-%m') AS year_month, l.order_id,
             {ts_sql('l.shipping_limit_date')} AS lim, h.carrier_ts AS carrier
      FROM lines l JOIN hdr1 h ON l.order_id = h.order_id
      WHERE l.seller_id IS NOT NULL AND h.purchase_ts IS NOT NULL),
o AS (SELECT seller_id, year_month, order_id, max(CAST(carrier > lim AS INTEGER)) AS late
      FROM j WHERE carrier IS NOT NULL AND lim IS NOT NULL GROUP BY 1, 2, 3)
SELECT seller_id, year_month, count(*) AS judged_orders, CAST(sum(late) AS BIGINT) AS late_orders,
       CAST(sum(late) AS DOUBLE) / count(*) AS late_share
FROM o GROUP BY 1, 2"""
