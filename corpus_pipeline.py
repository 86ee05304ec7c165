"""From raw documents to packed training sequences, stage by stage.

Every stage but the last returns the columns of the documents table. Each
stage's result is written as Parquet to the shared work folder and read again,
so a lost executor or a later failure never repeats the stages before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.mixing import mixed_documents
from lakemart.llm.near_duplicates import near_duplicates
from lakemart.llm.packing import MOST_ATTENTION, MOST_DOCUMENTS, filled_sequences
from lakemart.llm.passages import remove_repeated_passages
from lakemart.llm.quality import keep_good, train_quality
from lakemart.llm.storage import saved
from lakemart.llm.tokens import read_tokenizer

LEAST_QUALITY = 0.25  # well below the even score of 0.5, so that doubtful documents stay


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return keep_good(docs, model, LEAST_QUALITY)


def near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the passages that repeat earlier ones; ``n_chars`` follows the text."""
    cut = remove_repeated_passages(docs, text_if_whole=True)
    cut = cut.select("doc_id", F.col("kept_text").alias("text"), F.length("kept_text").cast("long").alias("n_chars"))
    return docs.drop("text", "n_chars").join(cut, "doc_id").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences: their token ids, and which pieces of documents they hold."""
    return filled_sequences(docs, read_tokenizer(), most_documents=MOST_DOCUMENTS, most_attention=MOST_ATTENTION)


STAGES = [
    ("quality classifier", quality),
    ("near duplicates", near_duplicate),
    ("repeated passages", passages),
    ("source mix", mix),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the filled sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
