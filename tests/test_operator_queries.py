"""Each single-operator query over whole export tables, against DuckDB SQL."""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql
from lakemart.plans import operator_queries as Q
from lakemart.plans import operator_queries_sql as S

NAMES = [
    "lineage_columns", "snapshot_write", "keyed_overwrite", "table_scan", "table_overwrite", "dedup_rows",
    "trim_strings", "project_columns", "dedup_by_key", "filter_not_null", "lookup_join", "dimension_join",
    "sorted_distinct_list", "first_non_null", "distinct_dates", "count_distinct", "conditional_count",
    "sort_nulls_last", "truncate_to_date", "year_month", "calendar_parts", "late_flag", "elapsed_days",
    "label_fallback", "rounded_ratio",
]
ORDERED = {"sort_nulls_last"}


@pytest.mark.parametrize("name", NAMES)
def test_operator_query(spark, duck, exports_dir, name):
    fn = getattr(Q, f"{name}_from")
    assert_matches_sql(fn(spark, exports_dir), duck, getattr(S, f"{name.upper()}_SQL"), ordered=name in ORDERED)
