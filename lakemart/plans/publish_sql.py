"""DuckDB SQL stating what the publishing queries return (over the raw exports)."""

from __future__ import annotations

from lakemart.plans.star_sql import FACT_CTE, LATE_ORDER_RATE_SQL

FACT_ORDERS_BY_DATE_WRITE_SQL = f"""WITH {FACT_CTE}
SELECT order_date, count(*) AS row_count FROM fact GROUP BY 1"""

LATE_ORDER_PCT_BY_PATH_SQL = f"SELECT late_pct FROM ({LATE_ORDER_RATE_SQL})"
