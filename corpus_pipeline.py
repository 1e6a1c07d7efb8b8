"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growlake.llm.encoding import tokenizer_file
from growlake.llm.lines import drop_repeated_lines
from growlake.llm.packing import pack_documents
from growlake.llm.quality import graded, site_ratings, train_grades
from growlake.llm.repeats import drop_repeats, numbered
from growlake.llm.simhash import near_duplicates
from growlake.llm.staging import staged


def with_text(docs: DataFrame, like: DataFrame) -> DataFrame:
    """`docs` with the columns of `like`; `n_chars` is counted anew."""
    if "n_chars" in like.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(like.schema["n_chars"].dataType))
    return docs.select(like.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are more likely good than poor or toxic."""
    model = train_grades(docs, site_ratings(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    found = docs.withColumn("_grade", graded(F.col("text"), model))
    return found.where("_grade.top_probability >= 0.5").select(docs.columns)


def keep_new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that another place already has, in the same or a similar form."""
    return with_text(drop_repeated_lines(numbered(docs), "_row", counts=False), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates, and so one of several equal rows."""
    rows = numbered(docs)
    kept = near_duplicates(rows, "_row").where("_row = component_id").select("_row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def readable(data: pd.Series) -> pd.Series:
    """Text of cut UTF-8 bytes, without characters that lost a part."""
    return data.map(lambda one: bytes(one).decode("utf-8", "ignore"))


def keep_new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages of 100 bytes and more that an earlier place already has."""
    rows = numbered(docs)
    texts = drop_repeats(rows, "_row").select("_row", F.pandas_udf(readable, "string")("kept").alias("text"))
    return with_text(rows.drop("text").join(texts, "_row"), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", keep_new_lines),
    ("near-duplicate documents", keep_one_of_each),
    ("repeated passages", keep_new_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every stage over the documents, each on what the one before it kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "corpus-stage")
    return docs
