"""Jobs over provider responses."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.codec import bar_message
from quotelake.operators import audit, publish, vendor
from quotelake.operators.fetch import TableProvider, fetch_bars
from quotelake.operators.universe import distinct_symbols, universe_entries
from quotelake.plans.universe import _read, page_symbol_table, run_chunks
from quotelake.schemas import MEASURES

# Vendor rows in which at least one measure is present (null and NaN are missing).
DROP_EMPTY_BARS_SQL = """
SELECT fetch_id, run_id, chunk_id, symbol, bar_ts, open, high, low, close, adj_close, volume
FROM vendor_responses
WHERE (open IS NOT NULL AND NOT isnan(open)) OR (high IS NOT NULL AND NOT isnan(high))
   OR (low IS NOT NULL AND NOT isnan(low)) OR (close IS NOT NULL AND NOT isnan(close))
   OR (adj_close IS NOT NULL AND NOT isnan(adj_close)) OR (volume IS NOT NULL AND NOT isnan(volume))
"""

# Vendor rows inside their run's lookback ending at the run's start.
PERIOD_FILTER_SQL = """
SELECT v.fetch_id, v.run_id, v.chunk_id, v.symbol, v.bar_ts, v.open, v.high, v.low, v.close, v.adj_close, v.volume
FROM vendor_responses v JOIN publish_runs r USING (run_id)
WHERE v.bar_ts < r.started_at
  AND timezone('UTC', v.bar_ts) >= CASE r.period WHEN '1d' THEN timezone('UTC', r.started_at) - INTERVAL 24 HOUR
                                                 WHEN '5d' THEN timezone('UTC', r.started_at) - INTERVAL 120 HOUR
                                                 WHEN '1mo' THEN timezone('UTC', r.started_at) - INTERVAL 1 MONTH END
"""

# Bars whose prices contradict each other, repeats collapsed.
OHLC_VIOLATIONS_SQL = """
WITH f AS (
  SELECT *, CASE
    WHEN high IS NOT NULL AND NOT isnan(high) AND low IS NOT NULL AND NOT isnan(low) AND high < low THEN 'high_below_low'
    WHEN high IS NOT NULL AND NOT isnan(high) AND low IS NOT NULL AND NOT isnan(low)
     AND ((open IS NOT NULL AND NOT isnan(open) AND (open < low OR open > high))
       OR (close IS NOT NULL AND NOT isnan(close) AND (close < low OR close > high))) THEN 'outside_range'
  END AS violation
  FROM vendor_responses)
SELECT fetch_id, symbol, bar_ts, violation, count(*)::BIGINT AS copies
FROM f WHERE violation IS NOT NULL
GROUP BY fetch_id, run_id, chunk_id, shape, symbol, bar_ts, open, high, low, close, adj_close, volume, fetched_at, violation
"""

# Ingest time of every vendor row: its run's start in epoch seconds.
STAMP_INGEST_TIME_SQL = """
SELECT v.fetch_id, v.symbol, v.bar_ts, (epoch_us(r.started_at)::DECIMAL(20,0) / 1000000)::DECIMAL(16,6) AS timestamp
FROM vendor_responses v JOIN publish_runs r USING (run_id)
"""

# Bar start of every vendor row as UTC ISO-8601 text.
ISO_BAR_TIME_SQL = """
SELECT fetch_id, symbol, bar_ts, strftime(timezone('UTC', bar_ts), '%Y-%m-%dT%H:%M:%S') || '+00:00' AS datetime
FROM vendor_responses
"""

log = logging.getLogger(__name__)
OUT = ["fetch_id", "run_id", "chunk_id", "symbol", "bar_ts", *MEASURES]


def _vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "vendor_responses")


def requested_vendor_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor rows for symbols their run's chunk requested, symbol resolved."""
    return vendor.requested_rows(_vendor(spark, tables_dir), run_chunks(spark, tables_dir)).select(*OUT)


def latest_fetch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor rows of the latest fetch per run, chunk and resolved symbol."""
    chunks = run_chunks(spark, tables_dir)
    resolved = vendor.resolve_symbols(_vendor(spark, tables_dir), chunks)
    return vendor.latest_fetch(resolved).select(*OUT)


def non_empty_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor rows with at least one measure present."""
    return vendor.drop_empty_bars(_vendor(spark, tables_dir)).select(*OUT)


def tagged_flat_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat responses labelled with their chunk's first symbol; empty rows kept."""
    flat = _vendor(spark, tables_dir).where(vendor.is_flat())
    return vendor.tag_symbols(flat, run_chunks(spark, tables_dir)).select(*OUT)


def union_of_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned wide series and labelled flat series as one record set, columns matched by name."""
    v = _vendor(spark, tables_dir)
    cols = ["fetch_id", "symbol", "bar_ts", *MEASURES]
    wide = vendor.drop_empty_bars(v.where(~vendor.is_flat())).select(*cols)
    flat = (vendor.tag_symbols(v.where(vendor.is_flat()), run_chunks(spark, tables_dir))
            .select(*cols).withColumn("source_shape", F.lit("flat")))
    return wide.unionByName(flat, allowMissingColumns=True)


def lookback_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor rows inside their run's lookback period."""
    runs = _read(spark, tables_dir, "publish_runs").select("run_id", "started_at", "period")
    return vendor.period_rows(_vendor(spark, tables_dir).join(runs, "run_id")).select(*OUT)


def ingest_stamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vendor row stamped with its run's ingest time in epoch seconds."""
    runs = _read(spark, tables_dir, "publish_runs").select("run_id", "started_at")
    rows = vendor.stamp_ingest_time(_vendor(spark, tables_dir).join(runs, "run_id"))
    return rows.select("fetch_id", "symbol", "bar_ts", "timestamp")


def iso_bar_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vendor row's bar start as ISO-8601 text."""
    return vendor.iso_bar_time(_vendor(spark, tables_dir)).select("fetch_id", "symbol", "bar_ts", "datetime")


def encoded_vendor_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vendor row encoded as a JSON bar message with its resolved symbol."""
    runs = _read(spark, tables_dir, "publish_runs").select("run_id", "started_at")
    resolved = vendor.resolve_symbols(_vendor(spark, tables_dir), run_chunks(spark, tables_dir)).join(runs, "run_id", "left")
    value = bar_message(F.col("open"), F.col("high"), F.col("low"), F.col("close"), F.col("adj_close"),
                        F.col("volume"), F.col("symbol"), F.col("started_at"), F.col("bar_ts"))
    return resolved.select("fetch_id", "symbol", "bar_ts", value.alias("value"))


def price_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor bars whose high, low, open and close contradict each other."""
    return vendor.ohlc_violations(_vendor(spark, tables_dir))


def symbol_bars(spark: SparkSession, tables_dir: str, symbol: str = "qzx") -> DataFrame:
    """All vendor bars of one symbol; the argument is upper-cased, stored symbols match exactly."""
    target = symbol.upper()
    v = _vendor(spark, tables_dir)
    chunks = run_chunks(spark, tables_dir)
    wide = v.where(~vendor.is_flat() & (F.col("symbol") == F.lit(target)))
    flat = vendor.resolve_symbols(v.where(vendor.is_flat()), chunks).where(F.col("symbol") == F.lit(target))
    return wide.unionByName(flat).select("fetch_id", "run_id", "bar_ts", *MEASURES)


def fetched_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of every supported run's chunks from the vendor table used as provider.

    Runs with another provider give no bars; each is logged as failed.
    """
    runs = _read(spark, tables_dir, "publish_runs")
    result = fetch_bars(runs, page_symbol_table(spark, tables_dir), TableProvider(_vendor(spark, tables_dir)))
    for run in result.report.where("status = 'failed'").toLocalIterator():
        log.warning("run %s failed: %s", run.run_id, run.reason)
    return result.bars


def missing_requested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested symbols absent from their chunk's responses."""
    chunks = run_chunks(spark, tables_dir, supported_only=True)
    return audit.missing_symbols(chunks, _vendor(spark, tables_dir)).select("run_id", "chunk_id", "symbol")


def missing_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each requested symbol went missing across runs."""
    chunks = run_chunks(spark, tables_dir, supported_only=True)
    missing = audit.missing_symbols(chunks, _vendor(spark, tables_dir))
    return audit.missing_symbol_frequency(chunks, missing)


def _snapshot(spark: SparkSession, tables_dir: str, chunks: DataFrame | None = None) -> DataFrame:
    runs = _read(spark, tables_dir, "publish_runs")
    if chunks is None:
        chunks = run_chunks(spark, tables_dir, supported_only=True)
    return publish.snapshot_messages(runs, None, _vendor(spark, tables_dir), chunks)


def chunk_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and chunk: rows the provider returned and messages sent, zeros included."""
    chunks = run_chunks(spark, tables_dir, supported_only=True)
    return publish.batch_counts(chunks, _vendor(spark, tables_dir), _snapshot(spark, tables_dir, chunks))


def overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many runs published each bar."""
    return publish.publish_overlap(_snapshot(spark, tables_dir))


def outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of every publish run: outcome, requested and missing symbols, messages."""
    runs = _read(spark, tables_dir, "publish_runs")
    page_syms = page_symbol_table(spark, tables_dir)
    distinct = distinct_symbols(universe_entries(runs, page_syms))
    chunks = run_chunks(spark, tables_dir, supported_only=True, page_syms=page_syms)
    missing = audit.missing_symbols(chunks, _vendor(spark, tables_dir))
    return audit.run_outcomes(runs, distinct, missing, _snapshot(spark, tables_dir, chunks))

