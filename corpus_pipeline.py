"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)`` and returns
what it keeps, with the columns of ``docs``; its result is written as Parquet and read
again as the next step's ``docs``, so a step never repeats the work before it and a
lost executor costs one step at most.  The last step returns the places of token
pieces in sequences instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import jobs, language, lines, quality, simhash
from strata.sources.tables import read_table, run_folder

LEAST_SURE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones hold; those without a letter,
    or like no language in particular, go.  Without labelled documents all stay."""
    model = language.fit_languages(docs, "text", "lang")
    if not model.languages:
        return docs
    found = language.with_language(docs, "text", model)
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_SURE)).select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.judge_quality(docs, "text", lang_col="lang").where("kept").select(docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that earlier ones hold, and ``n_chars`` to match."""
    kept = lines.drop_repeated_lines(docs, "doc_id", "text")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    return simhash.one_of_each_group(docs, "doc_id", "text", shingle_words=3, radius=3)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of the documents and their places in sequences of 4096."""
    return jobs.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("line_dedup", own_lines),
    ("near_duplicates", one_of_each_group),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``."""
    docs, root = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
