"""Prepare a training corpus: five stages, each working on all documents that the one before kept.

``run`` reads ``documents`` and ``benchmark`` from a folder of tables. Every stage is
written to the shared scratch folder and read again, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.decontaminate import benchmark_overlap, contaminated
from quotelake.llm.language import UNDETERMINED, fit_languages, language_column
from quotelake.llm.line_dedup import drop_repeated_lines
from quotelake.llm.mixing import mix_sources
from quotelake.llm.simhash import near_duplicates
from quotelake.session import write_once
from quotelake.sources.tables import read_table


def _identity() -> Column:
    """Tells documents apart even if their ids are null or repeated; equal rows are one document."""
    return F.struct("doc_id", F.xxhash64("text").alias("version"))


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without text or without a letter."""
    found = language_column(spark, fit_languages(spark, docs))
    return docs.where(found["lang"] != UNDETERMINED)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that at least three documents hold, except in the last of them."""
    kept = drop_repeated_lines(spark, docs, min_length=20, min_documents=3)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicates(spark, docs.select(_identity().alias("doc_id"), "text"), shingle=4, most_bits=4)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_identity")).distinct()
    return docs.withColumn("_identity", _identity()).join(first, "_identity", "left_semi").dropDuplicates(["_identity"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which at least 5% of the words lie in passages of the benchmark."""
    overlap = benchmark_overlap(spark, docs.select(_identity().alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    found = overlap.where(contaminated(F.col("n_words"), F.col("n_hit"))).select(F.col("doc_id").alias("_identity"))
    return docs.withColumn("_identity", _identity()).join(found, "_identity", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of the mix with how often each enters it: sources weigh 3, 1, 2 in turn and share 150% of all words."""
    drawn = mix_sources(spark, docs.select(_identity().alias("doc_id"), "source", "text"), weights=(3, 1, 2), share=1.5, most_repeats=2)
    copies = drawn.where("copies > 0").drop("source").withColumnRenamed("doc_id", "_identity")
    added = [c for c in copies.columns if c != "_identity"]
    return docs.drop(*added).withColumn("_identity", _identity()).join(copies, "_identity").drop("_identity")


STAGES = [
    ("language", keep_languages),
    ("line_dedup", drop_common_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_once(spark, stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
