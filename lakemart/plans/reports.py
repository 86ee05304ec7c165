"""Operational, seller, customer and basket reports over the star schema.

Every report is a lazy DataFrame plan built from cleaned tables, the order
fact and the dimensions. Aggregations run before joins wherever the grain
allows, per-key work is partially aggregated before each shuffle, and
windows only run over already-aggregated, small inputs or by partition.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.aggregates import count_true, sorted_distinct_list, sum_or_zero
from lakemart.functions.numeric import money_to_double, percent, rounded_quotient, safe_ratio, to_cents
from lakemart.functions.temporal import day_name, elapsed_micros, months_between_calendar, year_month
from lakemart.operators.ranking import ntile_by
from lakemart.plans.inputs import Inputs
from lakemart.plans.kpis import category_label

MONEY = "decimal(28,2)"

# ---------------------------------------------------------------------------
# Revenue and orders
# ---------------------------------------------------------------------------


def state_monthly_revenue(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Revenue and orders per (customer state, purchase month); NULL groups kept."""
    j = fact.select("order_id", "customer_id", "order_date", "payment_value").join(
        dim_customer.select("customer_id", "customer_state"), "customer_id", "left"
    )
    agg = j.groupBy(F.col("customer_state").alias("state"), year_month("order_date").alias("year_month")).agg(
        F.sum("payment_value").alias("_rev"), F.count("order_id").alias("order_count")
    )
    return agg.select("state", "year_month", money_to_double("_rev").alias("revenue"), "order_count")


def running_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Monthly revenue with its running total and month-over-month growth.

    The window runs over one row per month, after aggregation.
    """
    monthly = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(year_month("order_date").alias("year_month"))
        .agg(F.sum("payment_value").alias("_rev"))
    )
    w = Window.orderBy("year_month")
    cum = F.sum("_rev").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prev = F.lag("_rev").over(w)
    growth = F.when(prev != 0, rounded_quotient((to_cents(F.col("_rev")) - to_cents(prev)) * F.lit(100), to_cents(prev)))
    return monthly.select(
        "year_month",
        money_to_double("_rev").alias("revenue"),
        money_to_double(cum).alias("cumulative_revenue"),
        growth.alias("growth_pct"),
    ).orderBy("year_month")


def basket_size_distribution(fact: DataFrame) -> DataFrame:
    """Orders and revenue per number of items; orders without lines form the NULL group."""
    return (
        fact.groupBy("item_count")
        .agg(F.count("order_id").alias("order_count"), F.sum("payment_value").alias("_rev"))
        .select("item_count", "order_count", money_to_double("_rev").alias("revenue"))
        .orderBy(F.col("item_count").asc_nulls_last())
    )


def order_status_funnel(fact: DataFrame) -> DataFrame:
    """Orders per purchase month and lower-cased status, with the status share of the month."""
    agg = fact.groupBy(year_month("order_date").alias("year_month"), F.lower("order_status").alias("order_status")).agg(
        F.count("order_id").alias("order_count")
    )
    month_total = F.sum("order_count").over(Window.partitionBy("year_month"))
    return agg.select("year_month", "order_status", "order_count", safe_ratio(F.col("order_count"), month_total).alias("share"))


def weekday_hour_orders(first_headers: DataFrame) -> DataFrame:
    """Orders by weekday name and hour of purchase, as written (no zone shift)."""
    ts = F.col("order_purchase_timestamp")
    return (
        first_headers.where(ts.isNotNull())
        .groupBy(day_name(ts).alias("day_name"), F.hour(ts).cast("int").alias("hour"))
        .agg(F.count("order_id").alias("order_count"))
    )


def daily_orders_with_holidays(fact: DataFrame, holidays: DataFrame) -> DataFrame:
    """Daily orders and revenue, flagged with the national holidays of that day."""
    daily = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(F.col("order_date").alias("date"))
        .agg(F.count("order_id").alias("order_count"), F.sum("payment_value").alias("_rev"))
    )
    hol = (
        holidays.where(F.col("date").isNotNull())
        .groupBy(F.to_date("date").alias("date"))
        .agg(sorted_distinct_list("name").alias("holiday_names"))
    )
    j = daily.join(hol, "date", "left")
    return j.select(
        "date",
        "order_count",
        money_to_double("_rev").alias("revenue"),
        F.col("holiday_names").isNotNull().alias("is_holiday"),
        F.when(F.col("holiday_names") != "", F.col("holiday_names")).alias("holiday_names"),
    )


def late_rate_by_state(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Late-delivery share per customer state; unknown customers form the NULL state."""
    j = fact.select("order_id", "customer_id", "is_late").join(
        dim_customer.select("customer_id", "customer_state"), "customer_id", "left"
    )
    agg = j.groupBy(F.col("customer_state").alias("state")).agg(
        F.count("order_id").alias("order_count"), count_true(F.col("is_late")).alias("late_orders")
    )
    return agg.select("state", "order_count", "late_orders", percent("late_orders", "order_count").alias("late_pct"))


def category_review_scores(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Mean review and low-review share per display category, each order once."""
    f = fact.where(F.col("review_score").isNotNull()).select("order_id", "product_id", "review_score")
    j = f.join(category_label(dim_product), "product_id", "left")
    per_order = j.select("category", "order_id", "review_score").distinct()
    agg = per_order.groupBy("category").agg(
        F.count("order_id").alias("reviewed_orders"),
        F.avg("review_score").cast("double").alias("avg_review"),
        count_true(F.col("review_score") <= 2).alias("_low"),
    )
    return agg.select("category", "reviewed_orders", "avg_review", safe_ratio("_low", "reviewed_orders").alias("low_share"))


# ---------------------------------------------------------------------------
# Payments and reviews
# ---------------------------------------------------------------------------


def payment_type_mix(payments: DataFrame) -> DataFrame:
    """Payments, orders and value per payment type, with each type's value share."""
    agg = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.count_distinct("order_id").alias("order_count"),
        sum_or_zero("payment_value").cast(MONEY).alias("total_value"),
    )
    grand = F.sum("total_value").over(Window.partitionBy())
    share = F.when(grand != 0, F.col("total_value").cast("double") / grand.cast("double"))
    return agg.select("payment_type", "payment_count", "order_count", "total_value", share.alias("value_share"))


def installment_profile(payments: DataFrame) -> DataFrame:
    """Credit-card payments per installment count: how many, total and mean value."""
    return (
        payments.where(F.col("payment_type") == "credit_card")
        .groupBy("payment_installments")
        .agg(
            F.count(F.lit(1)).alias("payment_count"),
            sum_or_zero("payment_value").cast(MONEY).alias("total_value"),
            F.avg(F.col("payment_value").cast("double")).alias("avg_value"),
        )
        .orderBy(F.col("payment_installments").asc_nulls_last())
    )


def review_response_hours(reviews: DataFrame) -> DataFrame:
    """Review count, mean and longest answer time in hours per review score."""
    micros = elapsed_micros("review_creation_date", "review_answer_timestamp")
    r = reviews.where(F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull())
    agg = r.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("review_count"), F.sum(micros.cast("decimal(20,0)")).alias("_sum"), F.max(micros).alias("_max")
    )
    hour = F.lit(3_600_000_000.0)
    return agg.select(
        "review_score",
        "review_count",
        (F.col("_sum").cast("double") / F.col("review_count") / hour).alias("avg_hours"),
        (F.col("_max").cast("double") / hour).alias("max_hours"),
    )


# ---------------------------------------------------------------------------
# Sellers
# ---------------------------------------------------------------------------


def seller_scorecard(lines: DataFrame, fact: DataFrame, merchants: DataFrame) -> DataFrame:
    """Lines, orders, goods, freight, late share and mean review per seller.

    Aggregated first per (seller, order) and then per seller, so a seller
    holding a large share of all lines is combined map-side at both steps.
    """
    l = lines.where(F.col("seller_id").isNotNull()).select("seller_id", "order_id", "price", "freight_value")
    per_order = (
        l.join(fact.select("order_id", "is_late", "review_score"), "order_id")
        .groupBy("seller_id", "order_id")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.sum("price").alias("_goods"),
            F.sum("freight_value").alias("_freight"),
            F.max("is_late").alias("_late"),
            F.max("review_score").alias("_score"),
        )
    )
    per_seller = per_order.groupBy("seller_id").agg(
        F.sum("_lines").alias("line_count"),
        F.count(F.lit(1)).alias("order_count"),
        sum_or_zero("_goods").cast(MONEY).alias("goods_value"),
        sum_or_zero("_freight").cast(MONEY).alias("freight_value"),
        count_true(F.col("_late")).alias("late_orders"),
        F.avg("_score").cast("double").alias("avg_review"),
    )
    states = merchants.select("seller_id", "seller_state")
    return per_seller.join(states, "seller_id", "left").select(
        "seller_id",
        "seller_state",
        "line_count",
        "order_count",
        "goods_value",
        "freight_value",
        "late_orders",
        safe_ratio("late_orders", "order_count").alias("late_share"),
        "avg_review",
    )


def top_sellers(scorecard: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the largest goods value, ranked 1..k (ties by id)."""
    top = scorecard.orderBy(F.col("goods_value").desc_nulls_last(), F.col("seller_id").asc()).limit(k)
    w = Window.orderBy(F.col("goods_value").desc_nulls_last(), F.col("seller_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "seller_id", "goods_value", "order_count", "late_share"
    )


def seller_monthly_rank(lines: DataFrame, fact: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` sellers per purchase month by goods value; ties at rank k all kept."""
    dated = fact.where(F.col("order_date").isNotNull()).select("order_id", year_month("order_date").alias("year_month"))
    goods = (
        lines.where(F.col("seller_id").isNotNull())
        .select("order_id", "seller_id", "price")
        .join(dated, "order_id")
        .groupBy("year_month", "seller_id")
        .agg(sum_or_zero("price").cast(MONEY).alias("goods_value"))
    )
    w = Window.partitionBy("year_month").orderBy(F.col("goods_value").desc())
    ranked = goods.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k)


def seller_customer_state_flows(fact: DataFrame, merchants: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Orders and mean delivery days per (seller state, customer state)."""
    f = fact.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id", "customer_id", "delivery_days")
    j = f.join(merchants.select("seller_id", "seller_state"), "seller_id", "left").join(
        dim_customer.select("customer_id", "customer_state"), "customer_id", "left"
    )
    return j.groupBy("seller_state", "customer_state").agg(
        F.count("order_id").alias("order_count"), F.avg("delivery_days").cast("double").alias("avg_delivery_days")
    )


def freight_ratio_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, goods, freight and freight/goods ratio per original category name."""
    cats = products.select("product_id", F.col("product_category_name").alias("category"))
    j = lines.select("product_id", "price", "freight_value").join(cats, "product_id", "left")
    agg = j.groupBy("category").agg(
        F.count(F.lit(1)).alias("line_count"),
        sum_or_zero("price").cast(MONEY).alias("goods_value"),
        sum_or_zero("freight_value").cast(MONEY).alias("freight_value"),
    )
    ratio = F.when(F.col("goods_value") != 0, F.col("freight_value").cast("double") / F.col("goods_value").cast("double"))
    return agg.select("category", "line_count", "goods_value", "freight_value", ratio.alias("freight_ratio"))


# ---------------------------------------------------------------------------
# Customers
# ---------------------------------------------------------------------------


def _people_orders(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Fact rows of known customers with their person id (no fan-out: the dimension is unique)."""
    return fact.join(dim_customer.select("customer_id", "customer_unique_id"), "customer_id")


def repeat_buyers(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """People with two or more orders, their first and last dates and total paid."""
    agg = _people_orders(fact, dim_customer).groupBy("customer_unique_id").agg(
        F.count("order_id").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        sum_or_zero("payment_value").cast(MONEY).alias("total_paid"),
    )
    return agg.where(F.col("order_count") >= 2)


def customer_cohort_retention(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Active people per (first-purchase month, months since), with cohort size and retention."""
    pm = (
        _people_orders(fact.where(F.col("order_date").isNotNull()), dim_customer)
        .select("customer_unique_id", year_month("order_date").alias("ym"))
        .distinct()
    )
    cohort = pm.groupBy("customer_unique_id").agg(F.min("ym").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        pm.join(cohort, "customer_unique_id")
        .groupBy("cohort_month", months_between_calendar(F.col("cohort_month"), F.col("ym")).alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("active_people"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_people",
        safe_ratio("active_people", "cohort_size").alias("retention"),
    )


def rfm_scores(fact: DataFrame, dim_customer: DataFrame, as_of: str = "2018-10-01") -> DataFrame:
    """Recency, frequency and money per person, each scored 1-5 in equal groups.

    Scores come from a distributed global ordering (range partitioning plus
    per-partition offsets), never from a single-partition window.
    """
    people = (
        _people_orders(fact.where(F.col("order_date").isNotNull()), dim_customer)
        .groupBy("customer_unique_id")
        .agg(
            F.max("order_date").alias("_last"),
            F.count("order_id").alias("frequency"),
            F.sum(F.coalesce(F.col("payment_value"), F.lit(0))).cast(MONEY).alias("monetary"),
        )
        .select(
            "customer_unique_id",
            F.datediff(F.lit(as_of).cast("date"), F.col("_last")).cast("int").alias("recency_days"),
            "frequency",
            "monetary",
        )
    )
    tie = F.col("customer_unique_id").asc()
    scored = ntile_by(people, [F.col("recency_days").desc(), tie], 5, "r_score")
    scored = ntile_by(scored, [F.col("frequency").asc(), tie], 5, "f_score")
    scored = ntile_by(scored, [F.col("monetary").asc(), tie], 5, "m_score")
    return scored.select("customer_unique_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


# ---------------------------------------------------------------------------
# Baskets
# ---------------------------------------------------------------------------


def order_categories(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each order's basket: its distinct non-NULL categories, sorted by code point.

    A basket holds at most one entry per category, so it is bounded by the
    category vocabulary however many lines the order has.
    """
    cats = products.select("product_id", F.col("product_category_name").alias("category"))
    j = lines.where(F.col("order_id").isNotNull()).select("order_id", "product_id").join(cats, "product_id")
    return (
        j.where(F.col("category").isNotNull())
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("category")).alias("items"))
    )


def category_pairs_in_orders(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Baskets holding each unordered pair of different categories.

    Pairs are generated inside each (bounded) basket and counted with
    map-side partial aggregation, so only distinct pairs per task shuffle.
    """
    baskets = order_categories(lines, products)
    pairs = baskets.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(0), F.size("items") - 1),
                    lambda i: F.transform(
                        F.slice("items", i + 2, F.size("items")),
                        lambda b: F.struct(F.element_at("items", i + 1).alias("a"), b.alias("b")),
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b")).agg(
        F.count(F.lit(1)).alias("order_count")
    )


def frequent_category_sets(lines: DataFrame, products: DataFrame, min_share: float = 0.0005, min_baskets: int = 2) -> DataFrame:
    """Every category set held by enough baskets, mined with distributed FP-growth."""
    from pyspark.ml.fpm import FPGrowth

    from pyspark.storagelevel import StorageLevel

    baskets = order_categories(lines, products).select("items").persist(StorageLevel.MEMORY_AND_DISK)
    n = baskets.count()
    threshold = max(min_baskets, math.ceil(min_share * n - 1e-9))
    if threshold > n:
        baskets.unpersist()
        schema = "items array<string>, size int, support_count bigint, support double"
        return baskets.sparkSession.createDataFrame([], schema)
    # FP-growth keeps sets with count >= ceil(minSupport * n); aim between
    # threshold-1 and threshold so float rounding cannot shift the cut.
    model = FPGrowth(itemsCol="items", minSupport=(threshold - 0.5) / n, minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("support_count"),
        (F.col("freq") / F.lit(float(n))).alias("support"),
    )


# ---------------------------------------------------------------------------
# Geography
# ---------------------------------------------------------------------------

# Bounding box of the country's map points: latitude and longitude ranges.
LAT_RANGE = (-35.0, 6.0)
LNG_RANGE = (-75.0, -33.0)
EARTH_RADIUS_KM = 6371.0


def _mode(df: DataFrame, key: str, value: str) -> DataFrame:
    """Most frequent ``value`` per ``key``; ties go to the smallest value."""
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(key).agg(F.min_by(value, F.struct((-F.col("_n")).alias("n"), F.col(value).alias("v"))).alias(value))


def zip_centroids(geo: DataFrame) -> DataFrame:
    """Mean position, point count and usual city/state per zip prefix, in-country points only."""
    pts = geo.where(
        F.col("geolocation_lat").between(*LAT_RANGE) & F.col("geolocation_lng").between(*LNG_RANGE)
    ).withColumnRenamed("geolocation_zip_code_prefix", "zip_code_prefix")
    base = pts.groupBy("zip_code_prefix").agg(
        F.count(F.lit(1)).alias("point_count"),
        F.avg("geolocation_lat").alias("lat"),
        F.avg("geolocation_lng").alias("lng"),
    )
    city = _mode(pts, "zip_code_prefix", "geolocation_city").withColumnRenamed("geolocation_city", "city")
    state = _mode(pts, "zip_code_prefix", "geolocation_state").withColumnRenamed("geolocation_state", "state")
    return base.join(city, "zip_code_prefix").join(state, "zip_code_prefix").select(
        "zip_code_prefix", "point_count", "lat", "lng", "city", "state"
    )


def great_circle_km(lat1, lng1, lat2, lng2) -> "F.Column":
    """Haversine distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lng2) - F.radians(lng1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))


def delivery_distance_by_state(
    fact: DataFrame, dim_customer: DataFrame, merchants: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Mean seller-to-customer distance and delivery days per customer state."""
    f = fact.where(F.col("delivery_days").isNotNull() & F.col("seller_id").isNotNull()).select(
        "order_id", "customer_id", "seller_id", "delivery_days"
    )
    cust = dim_customer.select("customer_id", "customer_state", F.col("customer_zip_code_prefix").alias("_czip"))
    sell = merchants.select("seller_id", F.col("seller_zip_code_prefix").alias("_szip"))
    cz = centroids.select(F.col("zip_code_prefix").alias("_czip"), F.col("lat").alias("_clat"), F.col("lng").alias("_clng"))
    sz = centroids.select(F.col("zip_code_prefix").alias("_szip"), F.col("lat").alias("_slat"), F.col("lng").alias("_slng"))
    j = f.join(cust, "customer_id").join(sell, "seller_id").join(cz, "_czip").join(sz, "_szip")
    dist = great_circle_km(F.col("_slat"), F.col("_slng"), F.col("_clat"), F.col("_clng"))
    return j.groupBy(F.col("customer_state").alias("state")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.avg(dist).alias("avg_distance_km"),
        F.avg("delivery_days").cast("double").alias("avg_delivery_days"),
    )


# ---------------------------------------------------------------------------
# Entry points over a folder of raw exports
# ---------------------------------------------------------------------------


def state_monthly_revenue_from(spark, export_dir: str) -> DataFrame:
    """:func:`state_monthly_revenue` over the raw exports in ``export_dir``."""
    i = Inputs(spark, export_dir)
    return state_monthly_revenue(i.fact(), i.dim_customer())


def running_monthly_revenue_from(spark, export_dir: str) -> DataFrame:
    """:func:`running_monthly_revenue` over the raw exports in ``export_dir``."""
    return running_monthly_revenue(Inputs(spark, export_dir).fact())


def basket_size_distribution_from(spark, export_dir: str) -> DataFrame:
    """:func:`basket_size_distribution` over the raw exports in ``export_dir``."""
    return basket_size_distribution(Inputs(spark, export_dir).fact())


def order_status_funnel_from(spark, export_dir: str) -> DataFrame:
    """:func:`order_status_funnel` over the raw exports in ``export_dir``."""
    return order_status_funnel(Inputs(spark, export_dir).fact())


def weekday_hour_orders_from(spark, export_dir: str) -> DataFrame:
    """:func:`weekday_hour_orders` over the raw exports in ``export_dir``."""
    return weekday_hour_orders(Inputs(spark, export_dir).first_headers())


def daily_orders_with_holidays_from(spark, export_dir: str) -> DataFrame:
    """:func:`daily_orders_with_holidays` over the raw exports in ``export_dir``."""
    i = Inputs(spark, export_dir)
    return daily_orders_with_holidays(i.fact(), i.clean("holidays"))


def late_rate_by_state_from(spark, export_dir: str) -> DataFrame:
    """:func:`late_rate_by_state` over the raw exports in ``export_dir``."""
    i = Inputs(spark, export_dir)
    return late_rate_by_state(i.fact(), i.dim_customer())


def category_review_scores_from(spark, export_dir: str) -> DataFrame:
    """:func:`category_review_scores` over the raw exports in ``export_dir``."""
    i = Inputs(spark, export_dir)
    return category_review_scores(i.fact(), i.dim_product())


def payment_type_mix_from(spark, export_dir: str) -> DataFrame:
    """:func:`payment_type_mix` over the raw exports in ``export_dir``."""
    return payment_type_mix(Inputs(spark, export_dir).clean("order_payments"))


def installment_profile_from(spark, export_dir: str) -> DataFrame:
    """:func:`installment_profile` over the raw exports in ``export_dir``."""
    return installment_profile(Inputs(spark, export_dir).clean("order_payments"))


def review_response_hours_from(spark, export_dir: str) -> DataFrame:
    """:func:`review_response_hours` over the raw exports in ``export_dir``."""
    return review_response_hours(Inputs(spark, export_dir).clean("order_reviews"))


def seller_scorecard_from(spark, export_dir: str) -> DataFrame:
    """:func:`seller_scorecard` over the raw exports in ``export_dir``."""
    i = Inputs(spark, export_dir)
    return seller_scorecard(i.clean("order_lines"), i.fact(), i.first_merchants())


def top_sellers_from(spark, export_dir: str) -> DataFrame:
    """:func:`top_sellers` over the raw exports in ``export_dir``."""
    return top_sellers(seller_scorecard_from(spark, export_dir))


def seller_monthly_rank_from(spark, export_dir: str) -> DataFrame:
    """:func:`seller_monthly_rank` over the raw exports in ``export_dir``."""
    i = Inputs(spark, export_dir)
    return seller_monthly_rank(i.clean("order_lines"), i.fact())


def seller_customer_state_flows_from(spark, export_dir: str) -> DataFrame:
    """:func:`seller_customer_state_flows` over the raw exports in ``export_dir``."""
    i = Inputs(spark, export_dir)
    return seller_customer_state_flows(i.fact(), i.first_merchants(), i.dim_customer())


def freight_ratio_by_category_from(spark, export_dir: str) -> DataFrame:
    """:func:`freight_ratio_by_category` over the raw exports in ``export_dir``."""
    i = Inputs(spark, export_dir)
    return freight_ratio_by_category(i.clean("order_lines"), i.first_products())


def repeat_buyers_from(spark, export_dir: str) -> DataFrame:
    """:func:`repeat_buyers` over the raw exports in ``export_dir``."""
    i = Inputs(spark, export_dir)
    return repeat_buyers(i.fact(), i.dim_customer())


def customer_cohort_retention_from(spark, export_dir: str) -> DataFrame:
    """:func:`customer_cohort_retention` over the raw exports in ``export_dir``."""
    i = Inputs(spark, export_dir)
    return customer_cohort_retention(i.fact(), i.dim_customer())


def rfm_scores_from(spark, export_dir: str) -> DataFrame:
    """:func:`rfm_scores` over the raw exports in ``export_dir``."""
    i = Inputs(spark, export_dir)
    return rfm_scores(i.fact(), i.dim_customer())


def category_pairs_in_orders_from(spark, export_dir: str) -> DataFrame:
    """:func:`category_pairs_in_orders` over the raw exports in ``export_dir``."""
    i = Inputs(spark, export_dir)
    return category_pairs_in_orders(i.clean("order_lines"), i.first_products())


def frequent_category_sets_from(spark, export_dir: str) -> DataFrame:
    """:func:`frequent_category_sets` over the raw exports in ``export_dir``."""
    i = Inputs(spark, export_dir)
    return frequent_category_sets(i.clean("order_lines"), i.first_products())


def zip_centroids_from(spark, export_dir: str) -> DataFrame:
    """:func:`zip_centroids` over the raw exports in ``export_dir``."""
    return zip_centroids(Inputs(spark, export_dir).clean("geo_points"))


def delivery_distance_by_state_from(spark, export_dir: str) -> DataFrame:
    """:func:`delivery_distance_by_state` over the raw exports in ``export_dir``."""
    i = Inputs(spark, export_dir)
    return delivery_distance_by_state(i.fact(), i.dim_customer(), i.first_merchants(), zip_centroids(i.clean("geo_points")))


# ---------------------------------------------------------------------------
# Holiday effect and shipping promises
# ---------------------------------------------------------------------------


def holiday_sales_lift(fact: DataFrame, holidays: DataFrame) -> DataFrame:
    """Mean orders and revenue per order day on holidays versus other days, per year.

    Days are the purchase dates with at least one order. The lift is the
    holiday mean over the ordinary-day mean of the same year.
    """
    daily = daily_orders_with_holidays(fact, holidays)
    per_kind = daily.groupBy(
        F.year("date").cast("int").alias("year"),
        F.when(F.col("is_holiday"), F.lit("holiday")).otherwise(F.lit("other")).alias("day_kind"),
    ).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.col("order_count").cast("double")).alias("mean_orders"),
        F.avg(F.col("revenue")).alias("mean_revenue"),
    )
    other = per_kind.where(F.col("day_kind") == "other").select(
        "year", F.col("mean_orders").alias("_base_orders")
    )
    return per_kind.join(other, "year", "left").select(
        "year", "day_kind", "days", "mean_orders", "mean_revenue",
        safe_ratio("mean_orders", "_base_orders").alias("orders_lift"),
    )


def seller_shipping_breaches(lines: DataFrame, first_headers: DataFrame) -> DataFrame:
    """Per seller: lines with a known carrier handover and those handed over after the line's limit.

    A line breaches when its order reached the carrier strictly after the
    line's shipping limit. Lines whose order has no handover time are not judged.
    """
    from lakemart.functions.temporal import parse_timestamp

    l = lines.where(F.col("seller_id").isNotNull()).select(
        "seller_id", "order_id", parse_timestamp("shipping_limit_date").alias("_limit")
    )
    h = first_headers.select("order_id", F.col("order_delivered_carrier_date").alias("_carrier"))
    j = l.join(h, "order_id").where(F.col("_carrier").isNotNull() & F.col("_limit").isNotNull())
    agg = j.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("judged_lines"),
        count_true(F.col("_carrier") > F.col("_limit")).alias("late_handover_lines"),
    )
    return agg.select(
        "seller_id", "judged_lines", "late_handover_lines",
        safe_ratio("late_handover_lines", "judged_lines").alias("late_handover_share"),
    )


def seller_delivery_performance(lines: DataFrame, first_headers: DataFrame) -> DataFrame:
    """Per seller and purchase month: orders judged and the share handed to the carrier late.

    An order counts for a seller when it has a line of that seller with a
    shipping limit and a known carrier handover; it is late for the seller
    when the handover came after any of that seller's line limits.
    """
    from lakemart.functions.temporal import parse_timestamp

    l = lines.where(F.col("seller_id").isNotNull()).select(
        "seller_id", "order_id", parse_timestamp("shipping_limit_date").alias("_limit")
    )
    h = first_headers.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id",
        year_month("order_purchase_timestamp").alias("year_month"),
        F.col("order_delivered_carrier_date").alias("_carrier"),
    )
    j = l.join(h, "order_id").where(F.col("_carrier").isNotNull() & F.col("_limit").isNotNull())
    per_order = j.groupBy("seller_id", "year_month", "order_id").agg(
        F.max((F.col("_carrier") > F.col("_limit")).cast("int")).alias("_late")
    )
    agg = per_order.groupBy("seller_id", "year_month").agg(
        F.count(F.lit(1)).alias("judged_orders"), F.sum("_late").cast("bigint").alias("late_orders")
    )
    return agg.select("seller_id", "year_month", "judged_orders", "late_orders",
                      safe_ratio("late_orders", "judged_orders").alias("late_share"))


def seller_delivery_performance_from(spark, export_dir: str) -> DataFrame:
    """:func:`seller_delivery_performance` over the raw exports in ``export_dir``."""
    i = Inputs(spark, export_dir)
    return seller_delivery_performance(i.clean("order_lines"), i.first_headers())


def holiday_sales_lift_from(spark, export_dir: str) -> DataFrame:
    """:func:`holiday_sales_lift` over the raw exports in ``export_dir``."""
    i = Inputs(spark, export_dir)
    return holiday_sales_lift(i.fact(), i.clean("holidays"))


def seller_shipping_breaches_from(spark, export_dir: str) -> DataFrame:
    """:func:`seller_shipping_breaches` over the raw exports in ``export_dir``."""
    i = Inputs(spark, export_dir)
    return seller_shipping_breaches(i.clean("order_lines"), i.first_headers())


# ---------------------------------------------------------------------------
# Freight pricing and place-name spellings
# ---------------------------------------------------------------------------


def product_size_freight(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Freight per kilogram and per litre of parcel volume, per original category.

    Only lines whose product has a positive weight and all three sizes count,
    and whose freight is known.
    """
    p = products.select(
        "product_id",
        F.col("product_category_name").alias("category"),
        F.col("product_weight_g").cast("double").alias("_g"),
        (F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")).cast("double").alias("_cm3"),
    ).where((F.col("_g") > 0) & (F.col("_cm3") > 0))
    j = lines.where(F.col("freight_value").isNotNull()).select("product_id", "freight_value").join(p, "product_id")
    agg = j.groupBy("category").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("freight_value").cast("double")).alias("_f"),
        F.sum("_g").alias("_g"),
        F.sum("_cm3").alias("_cm3"),
    )
    return agg.select(
        "category",
        "line_count",
        (F.col("_f") / (F.col("_g") / F.lit(1000.0))).alias("freight_per_kg"),
        (F.col("_f") / (F.col("_cm3") / F.lit(1000.0))).alias("freight_per_litre"),
    )


def geo_spelling_variants(geo: DataFrame) -> DataFrame:
    """Zip prefixes whose city is written in more than one way that folds to the same name.

    Spellings are compared after lower-casing and stripping accents; each
    group lists its distinct spellings and the map points carrying them.
    """
    from lakemart.functions.text import fold_accents

    g = geo.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        fold_accents("geolocation_city").alias("folded_city"),
        F.col("geolocation_city").alias("city"),
    )
    agg = g.groupBy("zip_code_prefix", "folded_city").agg(
        F.count(F.lit(1)).alias("point_count"),
        F.count_distinct("city").alias("spelling_count"),
        sorted_distinct_list("city", " | ").alias("spellings"),
    )
    return agg.where(F.col("spelling_count") > 1)


def product_size_freight_from(spark, export_dir: str) -> DataFrame:
    """:func:`product_size_freight` over the raw exports in ``export_dir``."""
    i = Inputs(spark, export_dir)
    return product_size_freight(i.clean("order_lines"), i.first_products())


def geo_spelling_variants_from(spark, export_dir: str) -> DataFrame:
    """:func:`geo_spelling_variants` over the raw exports in ``export_dir``."""
    return geo_spelling_variants(Inputs(spark, export_dir).clean("geo_points"))
