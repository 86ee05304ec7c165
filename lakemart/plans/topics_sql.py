"""DuckDB SQL stating the most frequent words of low and high reviews."""

from __future__ import annotations

from lakemart.plans.star_sql import DIM_PRODUCT_SQL, FACT_CTE

REVIEW_TEXT_TOPICS_SQL = f"""WITH {FACT_CTE},
p AS (SELECT product_id, coalesce(product_category_name_english, product_category_name) AS category FROM ({DIM_PRODUCT_SQL})),
t AS (SELECT p.category, CASE WHEN r.review_score <= 2 THEN 'low' ELSE 'high' END AS tone,
             unnest([r.review_comment_title, r.review_comment_message]) AS text
      FROM revs r JOIN fact f USING (order_id) LEFT JOIN p ON p.product_id = f.product_id WHERE r.review_score <= 2 OR r.review_score >= 4),
w AS (SELECT category, tone, unnest(regexp_extract_all(lower(strip_accents(text)), '\\p{{L}}+')) AS word FROM t),
c AS (SELECT category, tone, word, count(*) AS occurrences FROM w GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY category, tone ORDER BY occurrences DESC, word) AS INTEGER) AS word_rank
FROM c QUALIFY word_rank <= 20"""
