"""Turn a folder of raw documents into training sequences.

``STAGES`` lists the steps in order. Each takes the documents that the step before it kept and
returns documents again, the last one training sequences. Between steps the documents are written
to the shared work folder, so a lost executor never costs more than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorpanel.llm import line_quality, near_duplicates, packing, repeats, secrets
from factorpanel.llm.jobs import END_OF_DOCUMENT, tokenizer_file
from factorpanel.llm.text import stored

LEAST_QUALITY = 0.5
REPEATED_BYTES = 250  # a passage of about 40 words


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely good than bad, as the labelled ones show."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = line_quality.with_quality(docs, line_quality.train(docs, labels), name="_score")
    return scored.where(F.col("_score") >= LEAST_QUALITY).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of ``REPEATED_BYTES`` or more that stand elsewhere too."""
    kept = repeats.remove_repeats(docs, min_bytes=REPEATED_BYTES, as_text=True).withColumn(
        "text", F.col("kept"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a mark in the place of every credential that is not a copied example."""
    return secrets.redact(docs).withColumn(
        "n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of power-of-two length."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json").decode(), END_OF_DOCUMENT)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", drop_repeats),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
