"""Jobs over the trade tick feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators.bars import latest_trades, tick_bars, tick_latency_quantiles, top_tickers
from quotelake.session import use_utc
from quotelake.sources.tables import read_table

TICK_DEDUP_COLUMNS = ["ticker", "ts", "price", "size", "venue", "conditions"]

# Hourly bars over the deduplicated feed, stated in SQL (DuckDB dialect).
HOURLY_BARS_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY trade_id
           ORDER BY received_at DESC, price DESC NULLS LAST, size DESC NULLS LAST,
                    ts DESC NULLS LAST, ticker DESC NULLS LAST, venue DESC NULLS LAST, conditions DESC NULLS LAST) AS rn
  FROM ticks),
t AS (SELECT * FROM v WHERE rn = 1 AND price IS NOT NULL)
SELECT ticker, timezone('UTC', time_bucket(INTERVAL 60 MINUTE, timezone('UTC', ts))) AS bar_ts,
       arg_min(price, (ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, trade_id)) AS close,
       coalesce(sum(size), 0)::BIGINT AS volume, count(*)::BIGINT AS trades
FROM t GROUP BY ALL
"""

MINUTE_BARS_SQL = HOURLY_BARS_SQL.replace("INTERVAL 60 MINUTE", "INTERVAL 1 MINUTE")
DAILY_BARS_SQL = HOURLY_BARS_SQL.replace("INTERVAL 60 MINUTE", "INTERVAL 1 DAY")

# One row per trade: its latest received version and the number of versions
# (rows tied on the version order are told apart by their other columns).
TICK_DEDUP_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY trade_id
           ORDER BY received_at DESC, price DESC NULLS LAST, size DESC NULLS LAST,
                    ts DESC NULLS LAST, ticker DESC NULLS LAST, venue DESC NULLS LAST, conditions DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY trade_id) AS versions
  FROM ticks)
SELECT trade_id, ticker, ts, price, size, venue, conditions, received_at, versions::BIGINT AS versions
FROM v WHERE rn = 1
"""

# The twenty tickers with the most distinct trades.
TOP_TICKERS_SQL = """
WITH c AS (SELECT ticker, count(DISTINCT trade_id)::BIGINT AS trades FROM ticks GROUP BY ticker),
r AS (SELECT row_number() OVER (ORDER BY trades DESC, ticker ASC)::INT AS rank, ticker, trades FROM c)
SELECT rank, ticker, trades, trades / (SELECT count(DISTINCT trade_id) FROM ticks)::DOUBLE AS share
FROM r WHERE rank <= 20
"""


def _ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "ticks")


def hourly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """60-minute OHLCV bars per ticker, the default bar width."""
    return tick_bars(_ticks(spark, tables_dir), "60m")


def minute_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute OHLCV bars per ticker."""
    return tick_bars(_ticks(spark, tables_dir), "1m")


def daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily (UTC calendar day) OHLCV bars per ticker, as used by the monthly lookback."""
    return tick_bars(_ticks(spark, tables_dir), "1d")


def deduplicated_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trade: its latest received version, with the number of versions seen."""
    return latest_trades(_ticks(spark, tables_dir), TICK_DEDUP_COLUMNS, versions=True)


def most_traded_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 tickers with the most distinct trades and their share of all trades."""
    return top_tickers(_ticks(spark, tables_dir), 20)


def tick_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per venue: approximate median and 99th percentile of arrival delay, exact count and max."""
    return tick_latency_quantiles(_ticks(spark, tables_dir))
