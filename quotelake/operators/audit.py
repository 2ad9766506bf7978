"""Run audits: missing and unknown symbols, retries and outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.universe import SUPPORTED_PROVIDERS
from quotelake.operators.vendor import resolve_symbols


def carried_symbols(vendor: DataFrame, chunks: DataFrame) -> DataFrame:
    """Distinct (run_id, chunk_id, symbol) carried by any provider row, empty rows included."""
    resolved = resolve_symbols(vendor.select("run_id", "chunk_id", "shape", "symbol"), chunks)
    return resolved.where(F.col("symbol").isNotNull()).select("run_id", "chunk_id", "symbol").distinct()


def missing_symbols(chunks: DataFrame, vendor: DataFrame) -> DataFrame:
    """Requested symbols that no provider row of their run and chunk carries."""
    return (chunks.join(carried_symbols(vendor, chunks), ["run_id", "chunk_id", "symbol"], "left_anti")
            .select("run_id", "chunk_id", "symbol", "started_at"))


def missing_symbol_frequency(chunks: DataFrame, missing: DataFrame) -> DataFrame:
    """Per symbol missing at least once: runs requesting it, runs missing it, last miss.

    Chunk rows are unique per (run, symbol), so counting rows counts runs.
    """
    requested = chunks.groupBy("symbol").agg(F.count(F.lit(1)).alias("requested"))
    missed = (missing.groupBy("symbol")
              .agg(F.count(F.lit(1)).alias("missing"), F.max("started_at").alias("last_missing")))
    return missed.join(requested, "symbol").select("symbol", "requested", "missing", "last_missing")


def trim_upper(c: F.Column) -> F.Column:
    """Upper case without surrounding white space."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def unknown_requested_symbols(distinct: DataFrame, listings: DataFrame) -> DataFrame:
    """Distinct universe symbols that match no listed symbol exactly, with the near spelling if any."""
    listed = listings.select("symbol").distinct()
    unknown = distinct.select("run_id", "symbol").join(listed, "symbol", "left_anti")
    near = listed.select(F.col("symbol").alias("candidate"), F.col("symbol").alias("_k"))
    return (unknown.withColumn("_k", trim_upper(F.col("symbol")))
            .join(near, "_k", "left").select("run_id", "symbol", "candidate"))


def run_retries(runs: DataFrame) -> DataFrame:
    """Schedule slots held by two or more runs, with the runs in ascending order."""
    return (runs.groupBy("scheduled_for")
            .agg(F.count(F.lit(1)).alias("runs"), F.array_sort(F.collect_list("run_id")).alias("run_ids"),
                 F.max("attempt").alias("max_attempt"))
            .where(F.col("runs") >= 2))


def run_outcomes(runs: DataFrame, distinct: DataFrame, missing: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per run: outcome, requested and missing symbols, messages published."""
    requested = distinct.groupBy("run_id").agg(F.count(F.lit(1)).alias("requested"))
    missed = missing.groupBy("run_id").agg(F.count(F.lit(1)).alias("missing"))
    sent = messages.groupBy("run_id").agg(F.count(F.lit(1)).alias("messages"))
    supported = F.col("api_name").isin(*SUPPORTED_PROVIDERS)
    joined = (runs.select("run_id", "api_name")
              .join(requested, "run_id", "left").join(missed, "run_id", "left").join(sent, "run_id", "left"))
    req = F.coalesce("requested", F.lit(0))
    msgs = F.when(supported, F.coalesce("messages", F.lit(0))).otherwise(0)
    outcome = (F.when(~supported, "unsupported_provider").when(req == 0, "empty_universe")
               .when(msgs == 0, "no_data").otherwise("published"))
    return joined.select("run_id", outcome.alias("outcome"), req.cast("bigint").alias("requested"),
                         F.when(supported, F.coalesce("missing", F.lit(0))).otherwise(0).cast("bigint").alias("missing"),
                         msgs.cast("bigint").alias("messages"))
