"""Words that stand out in the low and the high reviews of each product category."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.plans.inputs import Inputs
from lakemart.plans.kpis import category_label


def decomposed(text: Column | str) -> Column:
    """Text in canonical decomposition, which Spark has no function for."""

    def decompose(values: pd.Series) -> pd.Series:
        return values.map(lambda t: unicodedata.normalize("NFD", t), na_action="ignore")

    return F.pandas_udf(decompose, "string")(text)


def words(text: Column | str) -> Column:
    """The runs of letters in a text, without accents and in lower case; none in NULL."""
    folded = F.lower(F.regexp_replace(decomposed(text), r"\p{M}", ""))
    return F.coalesce(F.regexp_extract_all(folded, F.lit(r"\p{L}+"), F.lit(0)), F.array())


def review_text_topics(reviews: DataFrame, fact: DataFrame, dim_product: DataFrame, most: int = 20) -> DataFrame:
    """``category, tone, word, occurrences, word_rank`` of the ``most`` frequent words.

    ``tone`` is ``low`` for a score of at most 2 and ``high`` from 4. A review
    counts under its order's category as in the category revenue, so under both
    if a product has two English names. Equally frequent words go by code point.
    """
    score = F.col("review_score")
    tone = F.when(score <= 2, "low").when(score >= 4, "high")
    judged = reviews.select("order_id", tone.alias("tone"), "review_comment_title", "review_comment_message").where(
        "tone IS NOT NULL AND (review_comment_title IS NOT NULL OR review_comment_message IS NOT NULL)"
    )
    labelled = judged.join(fact.select("order_id", "product_id"), "order_id").join(category_label(dim_product), "product_id", "left")
    said = F.concat(words("review_comment_title"), words("review_comment_message"))
    counts = labelled.select("category", "tone", F.explode(said).alias("word")).groupBy("category", "tone", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    rank = F.row_number().over(Window.partitionBy("category", "tone").orderBy(F.desc("occurrences"), "word"))
    return counts.withColumn("word_rank", rank).where(F.col("word_rank") <= most)


def review_text_topics_from(spark: SparkSession, export_dir: str) -> DataFrame:
    """:func:`review_text_topics` over the cleaned exports."""
    i = Inputs(spark, export_dir)
    return review_text_topics(i.clean("order_reviews"), i.fact(), i.dim_product())
