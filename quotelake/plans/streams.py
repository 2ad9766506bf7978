"""Streaming and publishing jobs over the tables.

Each job takes its scratch space (topic folders, lake, checkpoints) from a
new folder under the session's checkpoint root, runs its stream until the
input is drained and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.codec import bar_message, tick_message, typed_bar_columns
from quotelake.functions.timefmt import in_lookback, width_micros
from quotelake.operators.bars import latest_trades, ohlcv_bars
from quotelake.operators.messages import BAR_TOPICS, TICK_TOPICS
from quotelake.operators.fetch import ProviderError, fetch_bars, run_report
from quotelake.operators.publish import batch_counts, snapshot_messages
from quotelake.operators.pages import page_symbols
from quotelake.operators.universe import RUN_DEFAULTS, SUPPORTED_PROVIDERS, chunks_of_runs, supported_runs
from quotelake.schemas import BAR_MESSAGE_SCHEMA, FULL_BAR_SCHEMA, MEASURES, TICK_MESSAGE_SCHEMA
from quotelake.session import job_folder, use_utc
from quotelake.sources.folders import names_in
from quotelake.sources.tables import read_table, table_path
from quotelake.sources.topics import Transport, publish, stream_topics
from quotelake.streaming.jobs import LakeStream, bar_lake_stream, tick_lake_stream
from quotelake.streaming.lake import read_lake, read_lake_formats, read_status
from quotelake.streaming.stateful import (
    FirstArrivals, LandingLags, LatestBarsTable, LiveBars, QuietSymbols, TypedLanding, UpdateLog, drain_aggregation, drain_into,
    stream_parquet_table, tick_bars_stream, topic_counts_stream)

LANDED_TOPIC = "bars-landed"

# Hourly bars of listed symbols over March 2024, as they should land (DuckDB dialect).
LANDED_HOURLY_BARS_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY trade_id
           ORDER BY received_at DESC, price DESC NULLS LAST, size DESC NULLS LAST,
                    ts DESC NULLS LAST, ticker DESC NULLS LAST, venue DESC NULLS LAST, conditions DESC NULLS LAST) AS rn
  FROM ticks),
t AS (SELECT * FROM v WHERE rn = 1 AND price IS NOT NULL),
b AS (
  SELECT ticker, timezone('UTC', time_bucket(INTERVAL 60 MINUTE, timezone('UTC', ts))) AS bar_ts,
         arg_min(price, (ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
         arg_max(price, (ts, trade_id)) AS close, coalesce(sum(size), 0)::BIGINT AS volume
  FROM t GROUP BY ALL)
SELECT ticker AS symbol, bar_ts, open, high, low, close, volume FROM b
WHERE ticker IN (SELECT symbol FROM listings)
  AND bar_ts >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND bar_ts < TIMESTAMPTZ '2024-04-01 00:00:00+00'
"""

# First arrival of every trade: earliest received_at, then least price and size, nulls last
# (rows still tied are told apart by their other columns).
FIRST_TRADE_ARRIVALS_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY trade_id
           ORDER BY received_at ASC, price ASC NULLS LAST, size ASC NULLS LAST,
                    ticker ASC NULLS FIRST, ts ASC NULLS FIRST, venue ASC NULLS FIRST,
                    conditions ASC NULLS FIRST) AS rn
  FROM ticks)
SELECT trade_id, ticker, ts, price, size, venue, conditions, received_at FROM v WHERE rn = 1
"""

# Records, null values and value bytes per topic and broker hour.
TOPIC_HOURLY_COUNTS_SQL = """
SELECT topic, timezone('UTC', time_bucket(INTERVAL 1 HOUR, timezone('UTC', "timestamp"))) AS hour, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS null_values,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS bytes
FROM topic_messages GROUP BY ALL
"""


def table_topics(tables_dir: str) -> Transport:
    """The recorded topic table used as a topic source."""
    return Transport.files(table_path(tables_dir, "topic_messages"))


# ------------------------------------------------------------------ lake landing

def bar_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the bar topics from the earliest offset as JSON and Parquet; rows read back per format."""
    use_utc(spark)
    work = job_folder(spark, "bar-lake")
    stream = bar_lake_stream(spark, table_topics(tables_dir), f"{work}/lake", f"{work}/checkpoint")
    stream.drain()
    return read_lake_formats(spark, f"{work}/lake")


def tick_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the tick topic as JSON and Parquet; rows read back per format."""
    use_utc(spark)
    work = job_folder(spark, "tick-lake")
    stream = tick_lake_stream(spark, table_topics(tables_dir), f"{work}/lake", f"{work}/checkpoint")
    stream.drain()
    return read_lake_formats(spark, f"{work}/lake", schema=TICK_MESSAGE_SCHEMA)


def rows_added(spark: SparkSession, root: str, runs: list[str], formats=("json", "parquet")) -> DataFrame:
    """Rows each run added to each format, counted in the folders that it landed (0 when it wrote nothing)."""
    landed = {}
    if names_in(spark, f"{root}/_status"):
        for r in read_status(spark, root).where("ok").select("run", "format", "path").distinct().collect():
            landed.setdefault((r["format"], r["run"]), []).append(r["path"])
    counts = [(fmt, number, label, spark.read.schema(BAR_MESSAGE_SCHEMA).format(fmt).load(landed[fmt, label]).count() if (fmt, label) in landed else 0)
              for number, label in enumerate(runs, 1) for fmt in formats]
    return spark.createDataFrame(counts, "format string, number int, run string, rows bigint")


def drain_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the bar topics in one run-once stream, then run again on the same checkpoint.

    The second run finds nothing pending and lands nothing.
    """
    use_utc(spark)
    work = job_folder(spark, "drain")
    stream = bar_lake_stream(spark, table_topics(tables_dir), f"{work}/lake", f"{work}/checkpoint")
    stream.drain("first")
    stream.drain("second")
    return rows_added(spark, f"{work}/lake", ["first", "second"]).select("format", F.col("number").alias("run"), "rows")


def both_layouts_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land one bar topic in the plain wall-clock layout and the other by ingest date; read the whole lake back per format."""
    use_utc(spark)
    work = job_folder(spark, "mixed-lake")
    for topic, layout in zip(BAR_TOPICS, ("plain", "partitioned")):
        bar_lake_stream(spark, table_topics(tables_dir), f"{work}/lake", f"{work}/checkpoint-{layout}", topics=(topic,), layout=layout).drain()
    return read_lake_formats(spark, f"{work}/lake")


def fields_beyond_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the bar topics with every field that was sent; list those beyond the bar schema, one row each."""
    use_utc(spark)
    work = job_folder(spark, "full-lake")
    bar_lake_stream(spark, table_topics(tables_dir), f"{work}/lake", f"{work}/checkpoint", formats=("parquet",), every_field=True).drain()
    landed = read_lake(spark, f"{work}/lake", "parquet", FULL_BAR_SCHEMA)
    return landed.select("topic", "partition", "offset", F.explode("other_fields").alias("field", "_value")).select("topic", "partition", "offset", "field", "_value.*")


# ------------------------------------------------------------------ publishing

def landed_hourly_bars(spark: SparkSession, tables_dir: str, as_of: str = "2024-04-01 00:00:00",
                       period: str = "1mo") -> DataFrame:
    """Hourly bars of the listed symbols over the last month: built from ticks, published as
    JSON messages, landed through the stream and read back from the landed Parquet."""
    use_utc(spark)
    work = job_folder(spark, "landed-bars")
    ticks = read_table(spark, tables_dir, "ticks")
    listed = read_table(spark, tables_dir, "listings").select(F.col("symbol").alias("ticker")).distinct()
    trades = latest_trades(ticks, ["ticker", "ts", "price", "size"]).where(F.col("price").isNotNull())
    clock = F.to_timestamp(F.lit(as_of))
    bars = (ohlcv_bars(trades, width_micros("60m"))
            .join(listed, "ticker", "left_semi")
            .where(in_lookback(F.col("bar_ts"), clock, F.lit(period))))
    messages = bars.select(F.lit(LANDED_TOPIC).alias("topic"),
                           bar_message(F.col("open"), F.col("high"), F.col("low"), F.col("close"), None,
                                       F.col("volume"), F.col("ticker"), clock, F.col("bar_ts")).alias("value"))
    topics = Transport.files(f"{work}/topics")
    publish(messages, topics)
    LakeStream(spark, topics, (LANDED_TOPIC,), f"{work}/lake", f"{work}/checkpoint").drain()
    landed = read_lake(spark, f"{work}/lake", "parquet")
    typed = landed.select(*typed_bar_columns())
    return typed.select("symbol", "bar_ts", "open", "high", "low", "close", "volume")


def published_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every publish run: publish one JSON bar message per bar to the run's topic.

    The messages are written once to an outbox table, then appended to the
    topics from it and counted per chunk, so the provider rows are read once
    for all three.  Returns the outbox rows.
    """
    use_utc(spark)
    work = job_folder(spark, "snapshot")
    runs = read_table(spark, tables_dir, "publish_runs")
    pages = page_symbols(read_table(spark, tables_dir, "index_pages"))
    vendor = read_table(spark, tables_dir, "vendor_responses")
    return publish_runs(spark, runs, pages, vendor, Transport.files(f"{work}/topics"), f"{work}/outbox")


def publish_runs(spark: SparkSession, runs: DataFrame, page_syms: DataFrame, vendor: DataFrame,
                 transport: Transport, outbox: str) -> DataFrame:
    """Publish the snapshot of ``runs`` through ``transport``.

    Writes the outbox (``messages``), the per-chunk fetched and sent counts
    (``batch_counts``) and each run's acceptance (``runs``: runs with an
    unsupported provider are rejected and publish nothing).
    """
    supported = F.col("api_name").isin(*SUPPORTED_PROVIDERS)
    (runs.select("run_id", "api_name", F.when(supported, "accepted").otherwise("rejected").alias("status"),
                 F.when(~supported, F.concat(F.lit("unsupported provider "), F.col("api_name"))).alias("reason"))
     .write.mode("overwrite").parquet(f"{outbox}/runs"))
    chunks_of_all = chunks_of_runs(supported_runs(runs), page_syms)
    chunks_of_all.write.mode("overwrite").parquet(f"{outbox}/chunks")
    chunks = spark.read.parquet(f"{outbox}/chunks")
    messages = snapshot_messages(runs, page_syms, vendor, chunks)
    messages.write.mode("overwrite").parquet(f"{outbox}/messages")
    written = spark.read.parquet(f"{outbox}/messages")
    publish(written.select("topic", "value"), transport)
    batch_counts(chunks, vendor, written).write.mode("overwrite").parquet(f"{outbox}/batch_counts")
    return written.select("run_id", "topic", "symbol", "bar_ts", "value")


def publish_one_run(spark: SparkSession, *, run_id: int, as_of: str, transport: Transport, outbox: str,
                    vendor: DataFrame | None = None, provider=None, period: str = RUN_DEFAULTS["period"],
                    interval: str = RUN_DEFAULTS["interval"], batch_size: int = RUN_DEFAULTS["batch_size"], topic: str = "bars-live",
                    symbols: list[str] | None = None, page_id: int | None = None,
                    pages: DataFrame | None = None, api_name: str = "quotes_v1") -> DataFrame:
    """Entry point for one run's parameters and clock (``as_of``), as a scheduler calls it.

    Bars come from ``vendor``, a table of recorded responses, or are fetched from
    ``provider`` first: once per chunk, whatever is published and counted from them.
    An unsupported provider or a chunk that no call answers raises ProviderError and
    nothing is published.
    """
    if (vendor is None) == (provider is None):
        raise ValueError("pass either recorded responses (vendor) or a provider")
    if api_name not in ((provider.name,) if provider else SUPPORTED_PROVIDERS):
        raise ProviderError(f"run {run_id}: unsupported provider {api_name}")
    use_utc(spark)
    row = [(run_id, as_of, as_of, 1, api_name, topic, period, interval, batch_size, symbols is not None,
            symbols, page_id)]
    runs = spark.createDataFrame(
        row, "run_id bigint, scheduled_for string, started_at string, attempt int, api_name string, topic string, "
             "period string, interval string, batch_size int, use_explicit boolean, symbols array<string>, page_id bigint")
    runs = runs.withColumn("started_at", F.to_timestamp("started_at")).withColumn("scheduled_for", F.to_timestamp("scheduled_for"))
    page_syms = page_symbols(pages) if pages is not None else spark.createDataFrame([], "page_id bigint, pos int, symbol string")
    if provider:
        result = fetch_bars(runs, page_syms, provider)
        failed = run_report(runs, result).where("status = 'failed'").first()
        if failed:
            raise ProviderError(f"run {run_id}: {failed.reason}")
        vendor = result.bars.select("run_id", "chunk_id", F.lit(1).cast("long").alias("fetch_id"), F.lit("wide").alias("shape"), "symbol", "bar_ts", *MEASURES)
        vendor = vendor.where("bar_ts is not null")
    return publish_runs(spark, runs, page_syms, vendor, transport, outbox)


def encoded_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tick encoded as a tick-topic message and appended to the tick topic."""
    use_utc(spark)
    work = job_folder(spark, "tick-publish")
    ticks = read_table(spark, tables_dir, "ticks")
    encoded = ticks.select("trade_id", "received_at",
                           tick_message(F.col("price"), F.col("ticker"), F.col("ts")).alias("value"))
    encoded.write.mode("overwrite").parquet(f"{work}/outbox")
    written = spark.read.parquet(f"{work}/outbox")
    publish(written.select(F.lit(TICK_TOPICS[0]).alias("topic"), "value"), Transport.files(f"{work}/topics"))
    return written


# ------------------------------------------------------------------ stateful streams

def live_hourly_bars(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Hourly bars maintained from the tick feed read as a stream."""
    use_utc(spark)
    work = job_folder(spark, "live-bars")
    job = LiveBars(spark, f"{work}/state")
    drain_into(stream_parquet_table(spark, table_path(tables_dir, "ticks"), max_files), job, f"{work}/checkpoint")
    return job.result()


def first_trade_arrivals(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """The tick stream with repeated trades dropped: first arrival of each trade_id."""
    use_utc(spark)
    work = job_folder(spark, "tick-dedup")
    job = FirstArrivals(spark, f"{work}/state")
    drain_into(stream_parquet_table(spark, table_path(tables_dir, "ticks"), max_files), job, f"{work}/checkpoint")
    return job.result()


def typed_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the bar topics into a typed table and a quarantine table; returns the typed table."""
    use_utc(spark)
    work = job_folder(spark, "typed-landing")
    job = TypedLanding(spark, f"{work}/tables")
    drain_into(stream_topics(spark, table_topics(tables_dir), BAR_TOPICS), job, f"{work}/checkpoint")
    return job.typed.rows()


def latest_bars_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the latest observation per bar up to date from the bar topics read as a stream."""
    use_utc(spark)
    work = job_folder(spark, "latest-bars")
    job = LatestBarsTable(spark, f"{work}/tables")
    drain_into(stream_topics(spark, table_topics(tables_dir), BAR_TOPICS), job, f"{work}/checkpoint")
    return job.result()


def landing_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes from a bar's end to its first landing, per topic and hour, from the bar topics read as a stream."""
    use_utc(spark)
    work = job_folder(spark, "landing-lags")
    job = LandingLags(spark, f"{work}/tables")
    drain_into(stream_topics(spark, table_topics(tables_dir), BAR_TOPICS), job, f"{work}/checkpoint")
    return job.result()


def quiet_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed symbols that went silent for a whole feed day, from the tick feed read as a stream."""
    use_utc(spark)
    work = job_folder(spark, "quiet-symbols")
    job = QuietSymbols(spark, f"{work}/tables", read_table(spark, tables_dir, "listings"))
    drain_into(stream_parquet_table(spark, table_path(tables_dir, "ticks")), job, f"{work}/checkpoint")
    return job.result()


def topic_hourly_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and bytes per topic and broker hour from all topics read as a stream."""
    use_utc(spark)
    work = job_folder(spark, "topic-counts")
    log = UpdateLog(spark, f"{work}/counts", ("topic", "hour"))
    drain_aggregation(topic_counts_stream(spark, table_topics(tables_dir)), log, f"{work}/checkpoint")
    return log.result()


def tick_message_hourly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly bars from the tick topic read as a stream, decoded with the tick schema."""
    use_utc(spark)
    work = job_folder(spark, "tick-message-bars")
    log = UpdateLog(spark, f"{work}/bars", ("ticker", "bar_ts"))
    drain_aggregation(tick_bars_stream(spark, table_topics(tables_dir)), log, f"{work}/checkpoint")
    return log.result().select("ticker", "bar_ts", "open", "high", "low", "close", "volume", "trades")
