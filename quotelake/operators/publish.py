"""Snapshot publishing: from runs and provider rows to one JSON message per bar.

For every supported run: resolve the universe, cut it into chunks, keep the
provider rows the chunk asked for, keep only the latest fetch per symbol,
limit to the lookback, drop empty bars, keep one row per bar and encode it.
The latest fetch per symbol is a combined maximum joined back, so a run with
very many rows is not gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.codec import bar_message
from quotelake.operators.universe import chunks_of_runs, supported_runs
from quotelake.operators.vendor import drop_empty_bars, latest_fetch, period_rows, requested_rows
from quotelake.schemas import MEASURES

RUN_CARRY = ["started_at", "period", "topic"]


def snapshot_bars(runs: DataFrame, page_symbols: DataFrame, vendor: DataFrame,
                  chunks: DataFrame | None = None) -> DataFrame:
    """The bars each supported run publishes: one row per (run_id, symbol, bar_ts).

    ``chunks`` may pass the runs' request chunks when the caller already has
    them; only those of supported runs are used.
    """
    chunks = supported_runs(chunks if chunks is not None else chunks_of_runs(runs, page_symbols))
    rows = requested_rows(vendor.select("fetch_id", "run_id", "chunk_id", "shape", "symbol", "bar_ts", *MEASURES),
                          chunks, carry=RUN_CARRY)
    latest = latest_fetch(rows, keys=("run_id", "symbol"))
    kept = drop_empty_bars(period_rows(latest))
    one = (kept.groupBy("run_id", "symbol", "bar_ts", "chunk_id", *RUN_CARRY)
           .agg(F.max(F.struct(*MEASURES)).alias("_m")))
    return one.select("run_id", "chunk_id", "symbol", "bar_ts", *RUN_CARRY,
                      *[F.col("_m")[m].alias(m) for m in MEASURES])


def encode_snapshot(bars: DataFrame) -> DataFrame:
    """Attach the JSON message ``value`` of each published bar."""
    value = bar_message(F.col("open"), F.col("high"), F.col("low"), F.col("close"), F.col("adj_close"),
                        F.col("volume"), F.col("symbol"), F.col("started_at"), F.col("bar_ts"))
    return bars.withColumn("value", value)


def snapshot_messages(runs: DataFrame, page_symbols: DataFrame, vendor: DataFrame,
                      chunks: DataFrame | None = None) -> DataFrame:
    """``run_id, topic, symbol, bar_ts, value`` plus the chunk, clock and sent close of each message."""
    return encode_snapshot(snapshot_bars(runs, page_symbols, vendor, chunks))


def batch_counts(chunks: DataFrame, vendor: DataFrame, messages: DataFrame) -> DataFrame:
    """Per run and chunk: provider rows returned (all fetches and repeats) and messages sent."""
    keys = chunks.select("run_id", "chunk_id").distinct()
    fetched = vendor.groupBy("run_id", "chunk_id").agg(F.count(F.lit(1)).alias("fetched"))
    sent = messages.groupBy("run_id", "chunk_id").agg(F.count(F.lit(1)).alias("sent"))
    return (keys.join(fetched, ["run_id", "chunk_id"], "left").join(sent, ["run_id", "chunk_id"], "left")
            .select("run_id", "chunk_id", F.coalesce("fetched", F.lit(0)).alias("fetched"),
                    F.coalesce("sent", F.lit(0)).alias("sent")))


def publish_overlap(messages: DataFrame) -> DataFrame:
    """How many runs published each bar, when first and last, and how many distinct closes were sent.

    A run publishes a bar at most once, so counting rows counts runs.
    """
    return (messages.groupBy("symbol", "bar_ts")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.min("started_at").alias("first_run_at"), F.max("started_at").alias("last_run_at"),
                 F.count_distinct(F.when(~F.isnan("close"), F.col("close"))).alias("closes")))
