"""Learning on the star schema with Spark ML: review risk, review text, segments, demand.

Training and scoring are distributed (``pyspark.ml`` pipelines). Only the
demand forecast runs Python per group, and its groups are one category's
monthly series after aggregation: a few dozen numbers each.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    Bucketizer,
    HashingTF,
    IDF,
    OneHotEncoder,
    RegexTokenizer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from lakemart.functions.temporal import year_month
from lakemart.functions.text import fold_accents
from lakemart.session import scratch_dir, stored

SPLIT_DATE = "2018-05-01"


def _p_low(scored: DataFrame, *keys: str) -> DataFrame:
    return scored.select(*keys, vector_to_array("probability")[1].cast("double").alias("p_low"))


def _fit_classifier(stages: list, train: DataFrame) -> PipelineModel:
    """The fitted pipeline, whose last stage is a logistic regression.

    A fresh classifier keeps a summary of its training, and with it the session,
    which can't be sent to tasks once row counts were observed in it. A saved
    classifier has none.
    """
    *features, classifier = Pipeline(stages=stages).fit(train).stages
    path = scratch_dir(train.sparkSession, "classifier")
    classifier.save(path)
    return PipelineModel([*features, LogisticRegressionModel.load(path)])


# ---------------------------------------------------------------------------
# Low-review risk from order attributes
# ---------------------------------------------------------------------------

ORDER_NUMERIC = (
    "item_count",
    "product_amount",
    "freight_amount",
    "payment_value",
    "payment_installments",
    "delivery_days",
    "n_payment_types",
    "is_late_num",
    "product_weight_g",
    "product_photos_qty",
    "product_description_lenght",
)
ORDER_CATEGORICAL = ("customer_state", "product_category_name", "order_status")

# Delivery-day bands (undelivered orders fall in the first band), so the
# linear model can weigh very fast, normal and very slow deliveries apart.
DELIVERY_DAY_BANDS = [-float("inf"), -50.0, 0.0, 3.0, 6.0, 9.0, 12.0, 15.0, 20.0, 25.0, 30.0, 40.0, float("inf")]


def order_features(fact: DataFrame, dim_customer: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows with customer and product attributes; one row per order.

    ``products`` must be one row per product (first row per id), so the join
    cannot fan out. Missing numbers become 0 with a missing flag.
    """
    p = products.select(
        "product_id", "product_category_name", "product_weight_g", "product_photos_qty", "product_description_lenght"
    )
    base = fact.join(dim_customer.select("customer_id", "customer_state"), "customer_id", "left").join(p, "product_id", "left")
    base = base.withColumn(
        "n_payment_types",
        F.when(F.col("payment_types").isNull() | (F.col("payment_types") == ""), 0).otherwise(
            F.size(F.split("payment_types", ", "))
        ),
    ).withColumn("is_late_num", F.col("is_late").cast("double"))
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ORDER_NUMERIC]
    flags = [F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in ("delivery_days", "item_count", "payment_value")]
    cats = [F.coalesce(F.lower(F.col(c)), F.lit("unknown")).alias(c) for c in ORDER_CATEGORICAL]
    ratio = F.coalesce(
        F.when(F.col("product_amount") > 0, (F.col("freight_amount") / F.col("product_amount")).cast("double")), F.lit(0.0)
    ).alias("freight_ratio")
    band = F.coalesce(F.col("delivery_days").cast("double"), F.lit(-100.0)).alias("delivery_band_input")
    return base.select("order_id", "order_date", "review_score", *cols, *flags, *cats, ratio, band)


def low_review_classifier(fact: DataFrame, dim_customer: DataFrame, products: DataFrame, split_date: str = SPLIT_DATE) -> DataFrame:
    """Probability of a review score of 2 or less for every reviewed order from ``split_date`` on."""
    feats = order_features(fact, dim_customer, products).where(F.col("review_score").isNotNull())
    # every fitting step reads the features again
    feats = stored(feats.withColumn("label", (F.col("review_score") <= 2).cast("double")))
    train = feats.where(F.col("order_date") < F.lit(split_date).cast("date"))
    score = feats.where(F.col("order_date") >= F.lit(split_date).cast("date"))
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in ORDER_CATEGORICAL]
    bands = Bucketizer(splits=DELIVERY_DAY_BANDS, inputCol="delivery_band_input", outputCol="delivery_band")
    enc = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in ORDER_CATEGORICAL] + ["delivery_band"],
        outputCols=[f"{c}_vec" for c in ORDER_CATEGORICAL] + ["delivery_band_vec"],
        handleInvalid="keep",
    )
    numeric = list(ORDER_NUMERIC) + [f"{c}_missing" for c in ("delivery_days", "item_count", "payment_value")] + ["freight_ratio"]
    asm = VectorAssembler(inputCols=numeric + [f"{c}_vec" for c in ORDER_CATEGORICAL] + ["delivery_band_vec"], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.1, elasticNetParam=0.0)
    model = _fit_classifier([*idx, bands, enc, asm, scaler, lr], train)
    return _p_low(model.transform(score), "order_id")


# ---------------------------------------------------------------------------
# Negative review text
# ---------------------------------------------------------------------------


def review_text(reviews: DataFrame) -> DataFrame:
    """Title and message, lower-cased and with accents folded."""
    text = F.concat_ws(" ", F.coalesce("review_comment_title", F.lit("")), F.col("review_comment_message"))
    return reviews.withColumn("text", fold_accents(text))


def review_text_sentiment(reviews: DataFrame, split_date: str = SPLIT_DATE, features: int = 1 << 18) -> DataFrame:
    """Probability that a review is negative (score 1-2) from its words alone.

    Trained on reviews created before ``split_date``, scored on the rest;
    neutral (3) and unscored reviews and empty messages are left out.
    """
    r = reviews.where(
        F.col("review_comment_message").isNotNull()
        & (F.col("review_comment_message") != "")
        & F.col("review_score").isNotNull()
        & (F.col("review_score") != 3)
        & F.col("review_creation_date").isNotNull()
    )
    r = review_text(r).withColumn("label", (F.col("review_score") <= 2).cast("double"))
    cut = F.lit(split_date).cast("timestamp_ntz")
    train = r.where(F.col("review_creation_date") < cut)
    score = r.where(F.col("review_creation_date") >= cut)
    tok = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=features)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    model = _fit_classifier([tok, tf, idf, lr], train)
    return _p_low(model.transform(score), "review_id", "order_id")


# ---------------------------------------------------------------------------
# Buyer segments
# ---------------------------------------------------------------------------


def buyer_features(fact: DataFrame, dim_customer: DataFrame, as_of: str = "2018-10-01") -> DataFrame:
    """Recency (days), frequency (orders) and spend per person."""
    j = fact.where(F.col("order_date").isNotNull()).join(dim_customer.select("customer_id", "customer_unique_id"), "customer_id")
    return j.groupBy("customer_unique_id").agg(
        F.datediff(F.lit(as_of).cast("date"), F.max("order_date")).cast("int").alias("recency_days"),
        F.count("order_id").alias("frequency"),
        F.sum(F.coalesce("payment_value", F.lit(0))).cast("decimal(28,2)").alias("monetary"),
    )


def buyer_kmeans_segments(fact: DataFrame, dim_customer: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """People clustered into ``k`` segments on log-scaled, standardised RFM features."""
    people = buyer_features(fact, dim_customer)
    x = people.select(
        "*",
        F.log1p(F.greatest(F.col("recency_days"), F.lit(0)).cast("double")).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("_m"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    asm = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=50)
    model = Pipeline(stages=[asm, scaler, km]).fit(x)
    return model.transform(x).select(
        "customer_unique_id", F.col("segment").cast("int").alias("segment"), "recency_days", "frequency", "monetary"
    )


# ---------------------------------------------------------------------------
# Demand forecast
# ---------------------------------------------------------------------------

FORECAST_SCHEMA = "category string, year_month string, forecast_orders double, level double, trend double"


def holt_forecast(history: list[float], horizon: int) -> tuple[list[float], float, float]:
    """Damped-trend exponential smoothing; parameters by least one-step-ahead error.

    Returns the forecasts and the final level and trend. A constant series
    forecasts the constant; a straight line continues the line.
    """
    y = [float(v) for v in history]
    if not y:
        return [0.0] * horizon, 0.0, 0.0
    if len(y) == 1:
        return [max(y[0], 0.0)] * horizon, y[0], 0.0
    best = None
    grid = [0.1, 0.3, 0.5, 0.7, 0.9, 1.0]
    for a in grid:
        for b in [0.0, 0.1, 0.3, 0.5]:
            for phi in [0.8, 0.9, 1.0]:
                level, trend = y[0], y[1] - y[0]
                sse = 0.0
                for t in range(1, len(y)):
                    pred = level + phi * trend
                    sse += (y[t] - pred) ** 2
                    new_level = a * y[t] + (1 - a) * (level + phi * trend)
                    trend = b * (new_level - level) + (1 - b) * phi * trend
                    level = new_level
                if best is None or sse < best[0] - 1e-12:
                    best = (sse, phi, level, trend)
    _, phi, level, trend = best
    out, damp = [], 0.0
    for h in range(1, horizon + 1):
        damp += phi**h
        out.append(max(level + damp * trend, 0.0))
    return out, level, trend


def _next_months(last: str, n: int) -> list[str]:
    y, m = int(last[:4]), int(last[5:7])
    out = []
    for _ in range(n):
        m += 1
        if m > 12:
            y, m = y + 1, 1
        out.append(f"{y:04d}-{m:02d}")
    return out


def _month_range(first: str, last: str) -> list[str]:
    months, cur = [first], first
    while cur < last:
        cur = _next_months(cur, 1)[0]
        months.append(cur)
    return months


def monthly_category_orders(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Orders per (category of the main product, purchase month); NULL category kept."""
    j = fact.where(F.col("order_date").isNotNull()).join(
        products.select("product_id", F.col("product_category_name").alias("category")), "product_id", "left"
    )
    return j.groupBy("category", year_month("order_date").alias("year_month")).agg(F.count("order_id").alias("orders"))


def monthly_demand_forecast(fact: DataFrame, products: DataFrame, horizon: int = 3) -> DataFrame:
    """Orders per category for the ``horizon`` months after the last month with orders."""
    monthly = monthly_category_orders(fact, products)
    last = monthly.agg(F.max("year_month").alias("m")).first()["m"]
    if last is None:
        return fact.sparkSession.createDataFrame([], FORECAST_SCHEMA)

    def fit(pdf):
        import pandas as pd

        pdf = pdf.sort_values("year_month")
        counts = dict(zip(pdf["year_month"], pdf["orders"]))
        months = _month_range(pdf["year_month"].iloc[0], last)
        series = [float(counts.get(m, 0)) for m in months]
        preds, level, trend = holt_forecast(series, horizon)
        cat = pdf["category"].iloc[0]
        return pd.DataFrame(
            {
                "category": [cat] * horizon,
                "year_month": _next_months(last, horizon),
                "forecast_orders": preds,
                "level": [level] * horizon,
                "trend": [trend] * horizon,
            }
        )

    return monthly.groupBy("category").applyInPandas(fit, FORECAST_SCHEMA)


# ---------------------------------------------------------------------------
# Entry points over a folder of raw exports
# ---------------------------------------------------------------------------


def low_review_classifier_from(spark, export_dir: str) -> DataFrame:
    """:func:`low_review_classifier` over the raw exports in ``export_dir``."""
    from lakemart.plans.inputs import Inputs

    i = Inputs(spark, export_dir)
    return low_review_classifier(i.fact(), i.dim_customer(), i.first_products())


def review_text_sentiment_from(spark, export_dir: str) -> DataFrame:
    """:func:`review_text_sentiment` over the raw exports in ``export_dir``."""
    from lakemart.plans.inputs import Inputs

    return review_text_sentiment(Inputs(spark, export_dir).clean("order_reviews"))


def buyer_kmeans_segments_from(spark, export_dir: str) -> DataFrame:
    """:func:`buyer_kmeans_segments` over the raw exports in ``export_dir``."""
    from lakemart.plans.inputs import Inputs

    i = Inputs(spark, export_dir)
    return buyer_kmeans_segments(i.fact(), i.dim_customer())


def monthly_demand_forecast_from(spark, export_dir: str) -> DataFrame:
    """:func:`monthly_demand_forecast` over the raw exports in ``export_dir``."""
    from lakemart.plans.inputs import Inputs

    i = Inputs(spark, export_dir)
    return monthly_demand_forecast(i.fact(), i.first_products())


def auc(labels: list[float], scores: list[float]) -> float:
    """Area under the ROC curve (ties count half), for checking scored results."""
    pairs = sorted(zip(scores, labels))
    pos = sum(1 for _, l in pairs if l)
    neg = len(pairs) - pos
    if pos == 0 or neg == 0:
        return math.nan
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        avg_rank = (i + j + 1) / 2
        rank_sum += avg_rank * sum(1 for k in range(i, j) if pairs[k][1])
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)
