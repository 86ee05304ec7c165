"""DuckDB SQL stating the nearest sellers and the related products."""

from __future__ import annotations

from lakemart.plans.reports_sql import GEO_CTE, MERCHANTS_CTE
from lakemart.plans.star_sql import HEADERS_FIRST_CTE, LINES_CTE, SHOPPERS_CTE

NEAREST_SELLER_OFFERS_SQL = f"""WITH {HEADERS_FIRST_CTE},
{LINES_CTE},
{SHOPPERS_CTE},
{MERCHANTS_CTE},
{GEO_CTE},
offer AS (SELECT DISTINCT l.product_id, l.seller_id, z.lat, z.lng FROM lines l JOIN merch1 m ON l.seller_id = m.seller_id
          JOIN zc z ON m.seller_zip_code_prefix = z.zip_code_prefix WHERE l.product_id IS NOT NULL),
unit AS (SELECT l.*, z.lat AS clat, z.lng AS clng FROM lines l JOIN hdr1 h ON l.order_id = h.order_id
         JOIN dim_customer c ON h.customer_id = c.customer_id JOIN zc z ON c.customer_zip_code_prefix = z.zip_code_prefix),
d AS (SELECT u.order_id, u.order_item_id, u.seller_id, o.seller_id AS other,
             2 * 6371.0 * asin(sqrt(pow(sin((radians(clat) - radians(lat)) / 2), 2)
               + cos(radians(lat)) * cos(radians(clat)) * pow(sin((radians(clng) - radians(lng)) / 2), 2))) AS km
      FROM unit u JOIN offer o ON u.product_id = o.product_id),
best AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id, seller_id ORDER BY km, other != seller_id, other) = 1)
SELECT o.order_id, o.order_item_id, o.seller_id, o.km AS distance_km, b.other AS nearest_seller_id, b.km AS nearest_km
FROM d o JOIN best b ON o.order_id = b.order_id AND o.order_item_id = b.order_item_id AND o.seller_id = b.seller_id
WHERE o.other = o.seller_id"""

PRODUCT_RECOMMENDATIONS_SQL = f"""WITH {HEADERS_FIRST_CTE},
{LINES_CTE},
{SHOPPERS_CTE},
b AS (SELECT DISTINCT c.customer_unique_id AS person, l.product_id FROM lines l JOIN hdr1 h ON l.order_id = h.order_id
      JOIN dim_customer c ON h.customer_id = c.customer_id WHERE l.product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY 1),
p AS (SELECT x.product_id, y.product_id AS other, count(*) AS shared FROM b x JOIN b y ON x.person = y.person AND x.product_id != y.product_id
      GROUP BY ALL),
r AS (SELECT p.*, row_number() OVER (PARTITION BY p.product_id ORDER BY shared DESC, buyers, other) AS place FROM p JOIN n ON p.other = n.product_id)
SELECT product_id, CAST(place AS INTEGER) AS suggestion_rank, other AS suggested_product_id, shared AS shared_buyers FROM r WHERE place <= 5"""
