"""Learning queries: held-out accuracy, structure, and the forecaster on known series."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from conftest import assert_matches_sql, sf_dir
from lakemart.plans import ml
from lakemart.plans.promises import NUMBERS, STATES, delivery_promises
from lakemart.plans.star_sql import FACT_CTE, REVIEWS_CTE
from lakemart.plans.topics import review_text_topics, review_text_topics_from
from lakemart.plans.topics_sql import REVIEW_TEXT_TOPICS_SQL
from lakemart.sources.tables import EXPORT_TABLES


@pytest.fixture(scope="module")
def many():
    """A folder with enough examples of each class, and its tables in DuckDB."""
    con = duckdb.connect()
    for t in EXPORT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir('0.1')}/{t}.parquet')")
    yield sf_dir("0.1"), con
    con.close()


def _check_auc(labels, scores, minimum):
    pos = sum(1 for x in labels if x)
    assert all(0.0 <= s <= 1.0 for s in scores) and pos >= 100 and len(labels) - pos >= 100
    assert ml.auc(labels, scores) >= minimum


def test_low_review_classifier_auc(spark, many):
    exports_dir, duck = many
    truth = dict(duck.sql(f"""WITH {FACT_CTE} SELECT order_id, review_score <= 2 FROM fact
        WHERE review_score IS NOT NULL AND order_date >= DATE '2018-05-01'""").fetchall())
    got = {r["order_id"]: r["p_low"] for r in ml.low_review_classifier_from(spark, exports_dir).collect()}
    assert set(got) == set(truth)
    ids = sorted(got)
    _check_auc([truth[i] for i in ids], [got[i] for i in ids], 0.60)


def test_review_text_sentiment_auc(spark, many):
    exports_dir, duck = many
    truth = {(a, b): c for a, b, c in duck.sql(f"""WITH {REVIEWS_CTE} SELECT review_id, order_id, review_score <= 2 FROM revs
        WHERE review_comment_message IS NOT NULL AND review_comment_message <> '' AND review_score IS NOT NULL
          AND review_score <> 3 AND review_creation_date >= TIMESTAMP '2018-05-01'""").fetchall()}
    got = {(r["review_id"], r["order_id"]): r["p_low"] for r in ml.review_text_sentiment_from(spark, exports_dir).collect()}
    assert set(got) == set(truth)
    keys = sorted(got)
    _check_auc([truth[k] for k in keys], [got[k] for k in keys], 0.90)


def test_classifier_scores_after_observed_counts(spark):
    # made-up reviews
    said = [(f"r{i}", "o", 1 if i % 2 else 5, None, "ruim" if i % 2 else "bom", dt.datetime(2018, 1 + i % 6, 1)) for i in range(60)]
    schema = "review_id string, order_id string, review_score long, review_comment_title string, review_comment_message string, review_creation_date timestamp_ntz"
    counted = Observation()
    reviews = spark.createDataFrame(said, schema)
    reviews.observe(counted, F.count(F.lit(1)).alias("rows")).collect()
    assert counted.get == {"rows": 60}
    got = {r["review_id"]: r["p_low"] for r in ml.review_text_sentiment(reviews, features=1 << 10).collect()}
    assert set(got) == {r[0] for r in said if r[5].month >= 5}
    assert all((p > 0.5) == (int(r[1:]) % 2 == 1) for r, p in got.items())


def test_kmeans_segments(spark, exports_dir):
    rows = ml.buyer_kmeans_segments_from(spark, exports_dir).collect()
    people = [r["customer_unique_id"] for r in rows]
    assert len(people) == len(set(people)) > 0
    assert {r["segment"] for r in rows} <= set(range(4))


def test_holt_continues_known_series():
    flat, _, _ = ml.holt_forecast([5.0] * 12, 3)
    assert all(abs(v - 5.0) < 1e-9 for v in flat)
    line, _, _ = ml.holt_forecast([2.0 * t + 1 for t in range(12)], 3)
    assert [round(v, 6) for v in line] == [25.0, 27.0, 29.0]
    assert ml.holt_forecast([], 2)[0] == [0.0, 0.0]


def test_demand_forecast_structure(spark, exports_dir):
    rows = ml.monthly_demand_forecast_from(spark, exports_dir).collect()
    by_cat = {}
    for r in rows:
        by_cat.setdefault(r["category"], []).append(r["year_month"])
        assert r["forecast_orders"] >= 0
    assert by_cat and all(sorted(v) == ["2018-10", "2018-11", "2018-12"] for v in by_cat.values())


def test_promises_are_kept_nine_times_in_ten(spark):
    # made up: far customers wait longer, and some orders haven't arrived
    rng = random.Random(8)
    rows = []
    for i in range(3000):
        km = rng.uniform(0, 2000)
        days = None if i % 50 == 0 else int(3 + km / 100 + rng.expovariate(0.3))
        values = [km if c == "distance_km" else 1.0 for c in NUMBERS]
        rows.append((f"o{i}", dt.date(2018, 1 + i % 6, 1), days, *values, 0.0, 0.0, "A", "new" if i % 6 > 3 else "old"))
    numbers = ", ".join(f"{c} double" for c in (*NUMBERS, "distance_km_missing", "item_count_missing"))
    features = spark.createDataFrame(rows, f"order_id string, order_date date, delivery_days long, {numbers}, {', '.join(f'{c} string' for c in STATES)}")
    promised = {r["order_id"]: r["promised_days"] for r in delivery_promises(features, "2018-05-01").collect()}
    assert set(promised) == {r[0] for r in rows if r[1].month >= 5}
    arrived = [r for r in rows if r[0] in promised and r[2] is not None]
    assert 0.85 <= sum(r[2] <= promised[r[0]] for r in arrived) / len(arrived) <= 0.95
    near, far = ([promised[r[0]] for r in arrived if low <= r[3] < low + 200] for low in (0, 1800))
    assert max(near) < min(far)
    with pytest.raises(ValueError, match="too few deliveries"):
        delivery_promises(features, "2018-01-01")


def test_topics_fold_case_and_accents(spark):
    # made-up reviews; the accents of the second are separate characters
    said = [("a", 1, "RÉPONSE", "réponse, été2été"), ("a", 2, None, "re\u0301ponse"), ("a", 5, "Ünd ß", None), ("a", 3, "neutral", None), ("b", 1, "x", "y"), ("z", 1, "x", None)]
    reviews = spark.createDataFrame(said, "order_id string, review_score long, review_comment_title string, review_comment_message string")
    fact = spark.createDataFrame([("a", "p"), ("b", None)], "order_id string, product_id string")
    products = spark.createDataFrame([("p", "one", "eins"), ("p", None, "zwei")], "product_id string, product_category_name_english string, product_category_name string")
    got = sorted(map(tuple, review_text_topics(reviews, fact, products, most=2).collect()), key=str)
    low = [("low", "reponse", 3, 1), ("low", "ete", 2, 2)]
    want = [(c, *r) for c in ("one", "zwei") for r in [*low, ("high", "und", 1, 1), ("high", "ß", 1, 2)]]
    assert got == sorted([*want, (None, "low", "x", 1, 1), (None, "low", "y", 1, 2)], key=str)


def test_topics_match_sql(spark, duck, exports_dir):
    assert_matches_sql(review_text_topics_from(spark, exports_dir), duck, REVIEW_TEXT_TOPICS_SQL)
