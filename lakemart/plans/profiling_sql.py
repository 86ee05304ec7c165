"""DuckDB SQL stating what the profiling reports return (over the raw exports)."""

from __future__ import annotations

from lakemart.plans.profiling import NATURAL_KEYS, REFERENCES
from lakemart.plans.star_sql import REVIEWS_CTE, trim_sql, ts_sql
from lakemart.sources.tables import EXPORT_TABLES

DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, r AS row_count, d AS distinct_rows, r - d AS duplicate_rows
FROM (SELECT (SELECT count(*) FROM {t}) AS r, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS d)"""
    for t in EXPORT_TABLES
)

KEY_DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {t})) AS surplus_raw,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))
         - (SELECT count(*) FROM (SELECT DISTINCT {trim_sql(k)} FROM (SELECT DISTINCT * FROM {t}))) AS surplus_clean"""
    for t, k in NATURAL_KEYS
)


def _child_values(table: str, col: str) -> str:
    if table == "order_updates":
        return f"SELECT {col} AS v FROM {table}"
    return f"SELECT {trim_sql(col)} AS v FROM (SELECT DISTINCT * FROM {table})"


ORPHAN_REFERENCE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, '{pt}' AS ref_table,
       count(*) AS dangling_rows, count(DISTINCT v) AS dangling_values
FROM ({_child_values(t, c)}) x
WHERE v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {pt} p WHERE {trim_sql('p.' + pc)} = x.v)"""
    for t, c, pt, pc in REFERENCES
)

ORDER_TIMESTAMP_PARSE_SQL = f"""SELECT order_id,
       {ts_sql('order_purchase_timestamp')} AS order_purchase_timestamp,
       {ts_sql('order_approved_at')} AS order_approved_at,
       {ts_sql('order_delivered_carrier_date')} AS order_delivered_carrier_date,
       {ts_sql('order_delivered_customer_date')} AS order_delivered_customer_date,
       {ts_sql('order_estimated_delivery_date')} AS order_estimated_delivery_date
FROM order_headers"""

CLEAN_ORDER_REVIEWS_SQL = f"""WITH {REVIEWS_CTE}
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date,
       review_answer_timestamp
FROM revs"""


def _profile_sql(table: str, column: str, is_text: bool) -> str:
    blank = f"count(*) FILTER (WHERE {trim_sql(column)} = '')" if is_text else "0"
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
       CAST({blank} AS BIGINT) AS blank_count, count(DISTINCT {column}) AS distinct_count,
       coalesce((SELECT max(n) FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column})), 0) AS top_count FROM {table}"""


def column_profile_sql(columns: dict[str, dict[str, bool]]) -> str:
    """The statement for given tables, each with its columns and whether they hold text."""
    return "\nUNION ALL\n".join(_profile_sql(t, c, text) for t, cols in columns.items() for c, text in cols.items())
