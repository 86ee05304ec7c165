"""Delivery promises: days within which a new order arrives nine times in ten."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.plans.inputs import Inputs
from lakemart.plans.reports import great_circle_km, zip_centroids
from lakemart.session import stored

STATES = ("customer_state", "seller_state")
NUMBERS = ("distance_km", "item_count", "product_amount", "freight_amount", "payment_value", "product_weight_g", "purchase_month", "purchase_weekday")
CALIBRATION_FOLDS = 4  # one in so many past orders calibrates, the others train


def purchase_features(fact: DataFrame, customers: DataFrame, merchants: DataFrame, products: DataFrame, centroids: DataFrame) -> DataFrame:
    """What is known of every order when it is placed, and its ``delivery_days`` if it has arrived.

    Every table but the fact has one row per key. Missing numbers become 0 and
    are flagged, missing states ``unknown``.
    """

    def placed(side: str) -> DataFrame:
        return centroids.select(F.col("zip_code_prefix").alias(f"{side}_zip_code_prefix"), F.col("lat").alias(f"{side}_lat"), F.col("lng").alias(f"{side}_lng"))

    rows = (
        fact.join(customers.select("customer_id", "customer_state", "customer_zip_code_prefix"), "customer_id", "left")
        .join(merchants.select("seller_id", "seller_state", "seller_zip_code_prefix"), "seller_id", "left")
        .join(products.select("product_id", "product_weight_g"), "product_id", "left")
        .join(placed("customer"), "customer_zip_code_prefix", "left")
        .join(placed("seller"), "seller_zip_code_prefix", "left")
    )
    known = {
        "distance_km": great_circle_km(*(F.col(c) for c in ("seller_lat", "seller_lng", "customer_lat", "customer_lng"))),
        "purchase_month": F.month("order_date"),
        "purchase_weekday": F.dayofweek("order_date"),
    }
    rows = rows.withColumns(known)
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMBERS]
    flags = [F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in ("distance_km", "item_count")]
    states = [F.coalesce(F.upper(c), F.lit("unknown")).alias(c) for c in STATES]
    return rows.select("order_id", "order_date", "delivery_days", *numbers, *flags, *states)


def delivery_promises(features: DataFrame, split_date: str, kept: float = 0.9) -> DataFrame:
    """``order_id, promised_days`` of every order placed on or after ``split_date``.

    A regression on three quarters of the earlier deliveries gives the expected
    days. By how much the remaining quarter exceeded its own expectation sets the
    margin that keeps the promise with probability ``kept``, whatever the
    regression is worth. Fails if nothing was delivered before ``split_date``.
    """
    cut = F.lit(split_date).cast("date")
    features = stored(features)
    past = features.where((F.col("order_date") < cut) & F.col("delivery_days").isNotNull())
    past = past.withColumn("aside", F.pmod(F.xxhash64("order_id"), F.lit(CALIBRATION_FOLDS)) == 0)
    if past.groupBy("aside").count().count() < 2:
        raise ValueError(f"too few deliveries before {split_date} to learn from")
    stages = [StringIndexer(inputCols=STATES, outputCols=[f"{c}_index" for c in STATES], handleInvalid="keep")]
    stages.append(OneHotEncoder(inputCols=[f"{c}_index" for c in STATES], outputCols=[f"{c}_vector" for c in STATES], handleInvalid="keep"))
    inputs = [*NUMBERS, "distance_km_missing", "item_count_missing", *(f"{c}_vector" for c in STATES)]
    stages += [VectorAssembler(inputCols=inputs, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="scaled")]
    stages.append(LinearRegression(featuresCol="scaled", labelCol="delivery_days", predictionCol="expected", regParam=1.0))
    model = Pipeline(stages=stages).fit(past.where("NOT aside"))
    over = model.transform(past.where("aside")).select((F.col("delivery_days") - F.col("expected")).alias("over"))
    margin = over.agg(F.percentile_approx("over", kept, 10_000)).first()[0]
    promised = F.greatest(F.ceil(F.col("expected") + F.lit(float(margin))), F.lit(0)).cast("int")
    return model.transform(features.where(F.col("order_date") >= cut)).select("order_id", promised.alias("promised_days"))


def delivery_promises_from(spark: SparkSession, export_dir: str) -> DataFrame:
    """Promises for all orders from May 2018 on, learnt from the deliveries before."""
    i = Inputs(spark, export_dir)
    centroids = zip_centroids(i.clean("geo_points"))
    features = purchase_features(i.fact(), i.dim_customer(), i.first_merchants(), i.first_products(), centroids)
    return delivery_promises(features, "2018-05-01")
