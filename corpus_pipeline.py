"""Turn raw documents into packed training sequences.

Each stage works on all documents that the one before it kept. Its result is written as
Parquet and read again, so a failure costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.language import UNKNOWN, learn_languages, predict_languages
from gridcast.llm.packing import pack_documents, word_tokenizer_file
from gridcast.llm.passages import remove_repeated_passages
from gridcast.llm.personal_data import mask_personal_data
from gridcast.llm.simhash import one_of_each_group
from gridcast.session import run_dir

LEAST_SCORE = 0.35  # mean probability of the likeliest language


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought up to date, if there is such a column."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else docs


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those that are like no language of ``lang``.

    If no document has a language, only the likeness is not judged.
    """
    net = learn_languages(docs)
    found = predict_languages(docs, net, lang="__lang", score="__score")
    known = ((F.col("__lang") != UNKNOWN) & (F.col("__score") >= LEAST_SCORE) if net
             else F.col("text").rlike(r"\p{L}"))
    return found.where(known).select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Different texts with the same id are different documents. Rows without an id all stay.
    """
    return one_of_each_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages out of all documents but the first that has them."""
    return _with_length(remove_repeated_passages(docs, removed="__removed").drop("__removed"))


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of personal data in its place."""
    return _with_length(mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of at most 4,096; one row per piece of a document."""
    return pack_documents(docs, word_tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("personal_data", mask_private),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns what the last one wrote."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
