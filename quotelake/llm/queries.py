"""Corpus jobs over a folder of tables: each reads whole tables and returns one row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.columns import crc_remainder
from quotelake.llm.decontaminate import benchmark_overlap, contaminated
from quotelake.llm.language import fit_languages, language_column
from quotelake.llm.line_dedup import drop_repeated_lines
from quotelake.llm.lm_scoring import score_documents
from quotelake.llm.minhash import near_duplicate_sets
from quotelake.llm.mixing import mix_sources
from quotelake.llm.phrases import mine_phrases
from quotelake.llm.quality_rules import first_rule, fit_quality_rules, text_statistics
from quotelake.llm.secret_scan import PATTERNS, scan_secrets
from quotelake.llm.simhash import near_duplicates
from quotelake.llm.substring_dedup import remove_copied_passages
from quotelake.llm.toxicity import fit_toxicity, score_toxicity
from quotelake.session import write_once
from quotelake.sources.tables import read_table


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines before and after dropping those that at least 3 documents hold, with a digest of what stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = drop_repeated_lines(spark, docs, min_length=20, min_documents=3)
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    groups = near_duplicates(spark, read_table(spark, tables_dir, "documents"), shingle=4, most_bits=4)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document whose sets of 5-word shingles overlap by at least 85%; the first of a group is kept."""
    groups = near_duplicate_sets(spark, read_table(spark, tables_dir, "documents"), shingle=5, percent=85)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of 2 or 3 words in each language that belong together most."""
    return mine_phrases(spark, read_table(spark, tables_dir, "documents"), longest=3, least=10, covered=50, most=2000)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document gives to a mix of 150% of the corpus, its sources weighing 3, 1, 2 in turn."""
    return mix_sources(spark, read_table(spark, tables_dir, "documents"), weights=(3, 1, 2), share=1.5, most_repeats=2)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in 13-word passages of the benchmark, and whether they are at least 5% of it."""
    found = benchmark_overlap(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), _sha256(names).alias("items_sha256"),
                        contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"))


def copied_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document before and after removing 13-word passages of earlier documents, with a digest of the rest."""
    kept = remove_copied_passages(spark, read_table(spark, tables_dir, "documents"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", _sha256(F.col("text")).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; the model learns from the labels outside a fifth that is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = crc_remainder(F.col("doc_id"), 5) == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "toxic")
    scored = score_toxicity(spark, docs, fit_toxicity(spark, docs.join(labels, "doc_id")))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; the model learns from the labels outside a third that is held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = crc_remainder(F.col("doc_id"), 3) == 1
    model = fit_languages(spark, docs.where(~held_out))
    found = docs.select("doc_id", language_column(spark, model).alias("found"))
    return found.select("doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept: not too short or repetitive, and dropped by no learned rule."""
    counts = write_once(spark, text_statistics(read_table(spark, tables_dir, "documents")), "text-statistics")
    rules = fit_quality_rules(counts, read_table(spark, tables_dir, "labels"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (counts.withColumn("base_failed", failed).withColumn("rule", first_rule(rules))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.col("rule") == 0)).alias("kept"), "rule"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document by kind, with a digest of the certain ones and all spans as ``kind:start:end``."""
    found = scan_secrets(spark, read_table(spark, tables_dir, "documents"))
    names, extra = F.array(*map(F.lit, PATTERNS)), len(PATTERNS) - 1

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")

    def count(number: int) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == number)).cast("long")

    return found.select("doc_id", *(count(k).alias(f"n_{name}") for k, name in enumerate(PATTERNS) if k < extra),
                        _sha256(listed(F.filter("spans", lambda s: s.kind < extra))).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s.live)).cast("long").alias("n_live"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; the model learns from all documents outside a seventh that is held out."""
    held_out = crc_remainder(F.col("doc_id"), 7) == 2
    scored = score_documents(spark, read_table(spark, tables_dir, "documents"), training=~held_out)
    return scored.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
