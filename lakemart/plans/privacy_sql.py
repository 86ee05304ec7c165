"""DuckDB SQL stating which orders outsiders see, and under which area."""

from __future__ import annotations

from lakemart.plans.star_sql import FACT_CTE, SHOPPERS_CTE

_AREAS = ("zip", "left(zip, 3) || '*'", "left(zip, 1) || '*'", "'*'")


def _round(n: int, area: str) -> str:
    """Orders left after round ``n``, those placed in it, and the people of each of its groups."""
    return f"""
g{n} AS (SELECT *, {area} AS area FROM left{n - 1}),
big{n} AS (SELECT month, area FROM g{n} GROUP BY ALL HAVING count(DISTINCT person) >= 5),
placed{n} AS (SELECT g.* FROM g{n} g JOIN big{n} b ON g.month IS NOT DISTINCT FROM b.month AND g.area = b.area),
left{n} AS (SELECT * EXCLUDE (area) FROM g{n} WHERE order_id NOT IN (SELECT order_id FROM placed{n}))"""


ANONYMOUS_ORDER_EXTRACT_SQL = f"""WITH {FACT_CTE},
{SHOPPERS_CTE},
left0 AS (SELECT f.*, strftime(f.order_date, '%Y-%m') AS month, c.customer_unique_id AS person, c.customer_zip_code_prefix AS zip
          FROM fact f JOIN dim_customer c ON f.customer_id = c.customer_id),{','.join(_round(n, a) for n, a in enumerate(_AREAS, 1))}
""" + "\nUNION ALL\n".join(
    f"SELECT month, area, order_status, payment_value, delivery_days, review_score FROM placed{n}" for n in range(1, 5)
)
