"""The corpus operators applied to whole tables: ``job(spark, folder of tables)``.

Each job reads ``<folder>/<table>.parquet`` and returns one row per result with the figures that
identify it. The operators themselves return texts, spans and token ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorpanel.llm import (bit_sliced, hashed_neighbours, licences, line_quality,
                             near_duplicates, packing, periodic_runs, personal_data, pieces,
                             repeats, secrets, spelling, toxicity)

THRESHOLD = 0.7
END_OF_DOCUMENT = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fixed part of the documents for each id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def tokenizer_file(name: str) -> bytes:
    """A public tokenizer file from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 rows nearest to every twentieth vector by inner product, approximately."""
    return hashed_neighbours.nearest(_table(spark, folder, "embeddings"), "id % 20 = 0", 20)


def top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 rows with the largest integer inner product with every hundredth vector, exactly."""
    return bit_sliced.top_rows(_table(spark, folder, "embeddings"), "id % 100 = 0", 10, 1024)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind and where they stand."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    base = F.filter("found", lambda x: x["kind"].isin(*secrets.ALWAYS))

    def count(keep: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("found", keep)).cast("long")

    def of_kind(kind: str) -> Column:
        return count(lambda x: x["kind"] == kind).alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(of_kind, secrets.ALWAYS),
        F.sha2(secrets.listed(base), 256).alias("base_sha256"),
        secrets.listed(F.col("found")).alias("spans"),
        count(lambda x: x["live"]).alias("n_live"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and where it stands."""
    found = personal_data.find_personal_data(
        _table(spark, folder, "documents").select("doc_id", "text"))
    base = personal_data.KINDS[:4]

    def of_kind(kind: str) -> Column:
        here = F.filter("found", lambda x: x["kind"] == kind)
        return F.size(here).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(of_kind, base),
        F.sha2(secrets.listed(F.filter("found", lambda x: x["kind"].isin(*base))), 256)
        .alias("base_sha256"), secrets.listed(F.col("found")).alias("spans"))


def periodic_runs_of(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the most repetitive one and digests."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))

    def higher(best: Column, run: Column) -> Column:
        # The runs come by start and period, so the first of equal ones stays.
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    best = F.aggregate("runs", F.lit(None).cast(periodic_runs.RUN_TYPE[6:-1]), higher)
    lines = F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"].cast("string"), run["length"].cast("string"),
                    run["period"].cast("string")), F.lit("\n")))
    return (found.withColumn("_best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_best.*",
        F.floor(1000 * F.col("_best.length") / F.col("_best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every frequent long word of the documents with the form it is a variant of."""
    return spelling.group_variants(spelling.count_words(docs))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices in every document."""
    return licences.find_licences(_table(spark, folder, "documents").select("doc_id", "text"))


def _scored(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labelled ones."""
    docs, labels = (_table(spark, folder, name) for name in ("documents", "labels"))
    field = line_quality.train(docs, labels.where(_fold(4) != 2))
    return _scored(line_quality.with_quality(docs, field), _fold(4) == 2)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs, labels = (_table(spark, folder, name) for name in ("documents", "labels"))
    ratios = toxicity.train(docs, labels.where(_fold(3) != 1))
    return _scored(toxicity.with_toxicity(docs, ratios), _fold(3) == 1)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur elsewhere too."""
    kept = repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed",
        "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document, and how many documents it is linked to."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as training sequences of power-of-two length, at most 4096 tokens."""
    packed = packing.pack(_table(spark, folder, "documents").select("doc_id", "text"),
                          tokenizer_file("word_bpe_49k.json").decode(), END_OF_DOCUMENT)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, decoded again to show that nothing is lost."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = pieces.encode(docs.withColumn("expected", F.xxhash64(F.coalesce("text", F.lit("")))),
                            model)
    return pieces.decode(encoded, model).select(
        "doc_id", F.size("ids").alias("n_tokens"), "ids",
        (F.xxhash64("text") == F.col("expected")).alias("round_trip"))
