"""What else people could buy, and from whom: nearer sellers and related products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.plans.inputs import Inputs
from lakemart.plans.reports import great_circle_km, zip_centroids

MOST_SUGGESTIONS = 5


def nearest_seller_offers(
    lines: DataFrame, headers: DataFrame, customers: DataFrame, merchants: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Per unit sold, its seller and the nearest seller of the same product, with their distances.

    Units whose customer or seller has no known place are left out. At equal
    distance the unit's own seller wins, then the smaller ``seller_id``. Places
    are compared, not people: a product's customers and sellers are first
    reduced to their zip prefixes, so the pairs of a best-seller are bounded by
    the country's prefixes, however many units were sold.
    """
    sellers = merchants.select("seller_id", F.col("seller_zip_code_prefix").alias("zip_code_prefix")).join(
        centroids.select("zip_code_prefix", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")), "zip_code_prefix"
    ).withColumnRenamed("zip_code_prefix", "s_zip")
    buyers = headers.select("order_id", "customer_id").join(
        customers.select("customer_id", F.col("customer_zip_code_prefix").alias("zip_code_prefix")), "customer_id"
    ).join(centroids.select("zip_code_prefix", F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng")), "zip_code_prefix")
    buyers = buyers.select("order_id", F.col("zip_code_prefix").alias("c_zip"), "c_lat", "c_lng")
    km = great_circle_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))

    sold = lines.where("product_id IS NOT NULL").select("order_id", "order_item_id", "product_id", "seller_id")
    offers = sold.select("product_id", "seller_id").distinct().join(sellers, "seller_id")
    offers = offers.groupBy("product_id", "s_zip").agg(
        F.min("seller_id").alias("seller_id"), F.first("s_lat").alias("s_lat"), F.first("s_lng").alias("s_lng")
    )
    wanted = sold.join(buyers, "order_id").groupBy("product_id", "c_zip").agg(F.first("c_lat").alias("c_lat"), F.first("c_lng").alias("c_lng"))
    nearest = wanted.join(offers, "product_id").groupBy("product_id", "c_zip").agg(
        F.min(F.struct(km.alias("km"), "seller_id")).alias("nearest")
    )
    units = sold.join(sellers, "seller_id").join(buyers, "order_id").withColumn("distance_km", km)
    nearer = F.col("nearest.km") < F.col("distance_km")
    return units.join(nearest, ["product_id", "c_zip"]).select(
        "order_id",
        "order_item_id",
        "seller_id",
        "distance_km",
        F.when(nearer, F.col("nearest.seller_id")).otherwise(F.col("seller_id")).alias("nearest_seller_id"),
        F.least("nearest.km", "distance_km").alias("nearest_km"),
    )


def product_recommendations(purchases: DataFrame, most: int = MOST_SUGGESTIONS) -> DataFrame:
    """Up to ``most`` other products per product that the same people bought.

    ``purchases`` holds ``person, product_id``, repeats allowed. Products with
    more shared buyers come first, then those with fewer buyers of their own,
    which say more about this one, then the smaller ``product_id``. Each pair of
    products is counted once and read both ways.
    """
    bought = purchases.where("person IS NOT NULL AND product_id IS NOT NULL").select("person", "product_id").distinct()
    first = bought.select("person", F.col("product_id").alias("a"))
    second = bought.select("person", F.col("product_id").alias("b"))
    pairs = first.join(second, "person").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_buyers"))
    both = F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("suggested_product_id")),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("suggested_product_id")),
    )
    links = pairs.select(F.inline(both), "shared_buyers")
    buyers = bought.groupBy(F.col("product_id").alias("suggested_product_id")).agg(F.count(F.lit(1)).alias("buyers"))
    order = Window.partitionBy("product_id").orderBy(F.desc("shared_buyers"), "buyers", "suggested_product_id")
    ranked = links.join(buyers, "suggested_product_id").withColumn("suggestion_rank", F.row_number().over(order))
    return ranked.where(F.col("suggestion_rank") <= most).select("product_id", "suggestion_rank", "suggested_product_id", "shared_buyers")


def nearest_seller_offers_from(spark: SparkSession, export_dir: str) -> DataFrame:
    """:func:`nearest_seller_offers` over the cleaned exports."""
    i = Inputs(spark, export_dir)
    return nearest_seller_offers(
        i.clean("order_lines"), i.first_headers(), i.dim_customer(), i.first_merchants(), zip_centroids(i.clean("geo_points"))
    )


def product_recommendations_from(spark: SparkSession, export_dir: str) -> DataFrame:
    """:func:`product_recommendations` over the cleaned order lines, each bought by its order's customer."""
    i = Inputs(spark, export_dir)
    buyers = i.first_headers().select("order_id", "customer_id").join(i.dim_customer(), "customer_id")
    lines = i.clean("order_lines", dedup=False).select("order_id", "product_id")
    return product_recommendations(lines.join(buyers, "order_id").select(F.col("customer_unique_id").alias("person"), "product_id"))
