"""Topic records: decoding, typed views, quarantine, observations and topic audits.

Decoding and typing are column expressions, so the same functions serve the
batch queries here and the streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.codec import decode, decode_columns, quarantine_reason, typed_bar_columns, typed_tick_columns
from quotelake.functions.timefmt import bucket_start, width_micros
from quotelake.schemas import BAR_MESSAGE_SCHEMA, TICK_MESSAGE_SCHEMA

BAR_TOPICS = ("bars-live", "bars-scheduled")
TICK_TOPICS = ("ticks-live",)
COORDINATES = ["topic", "partition", "offset"]


def of_topics(records: DataFrame, topics) -> DataFrame:
    return records.where(F.col("topic").isin(*topics))


def decode_bar_records(records: DataFrame) -> DataFrame:
    """Record coordinates plus the eight bar fields as strings."""
    return decode_columns(records, BAR_MESSAGE_SCHEMA, keep=COORDINATES)


def decode_tick_records(records: DataFrame) -> DataFrame:
    """Record coordinates plus the three tick fields as strings."""
    return decode_columns(records, TICK_MESSAGE_SCHEMA, keep=COORDINATES)


def typed_ticks(records: DataFrame) -> DataFrame:
    """Tick records with price as a double and ts as an instant; every record kept."""
    msg = records.select(*COORDINATES, decode(F.col("value"), TICK_MESSAGE_SCHEMA).alias("m"))
    return msg.select(*COORDINATES, *typed_tick_columns("m."))


def typed_bars(records: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Bar records cast to typed columns; every record kept, rows of nulls included.

    ``extra`` names record columns to keep (for example the broker ``timestamp``).
    """
    extra = extra or []
    msg = records.select(*COORDINATES, *extra, decode(F.col("value"), BAR_MESSAGE_SCHEMA).alias("m"))
    return msg.select(*COORDINATES, *extra, *typed_bar_columns("m."))


def quarantine(records: DataFrame) -> DataFrame:
    """Records with their quarantine reason (null for good records) and original bytes."""
    return records.withColumn("reason", quarantine_reason(F.col("value")))


# Winner order among observations of one bar: latest ingest clock, then the
# latest broker time, then the record coordinates.
def observation_order(prefix: str = "") -> F.Column:
    return F.struct(*[F.col(prefix + c) for c in ("ingest_ts", "broker_ts", "topic", "partition", "offset")])


VALUE_COLUMNS = ["open", "high", "low", "close", "volume", "ingest_ts"]


def keyed_observations(records: DataFrame) -> DataFrame:
    """Typed bar rows with a symbol and bar time, with the broker time as ``broker_ts``."""
    typed = typed_bars(records.withColumnRenamed("timestamp", "broker_ts"), extra=["broker_ts"])
    return typed.where(F.col("symbol").isNotNull() & F.col("bar_ts").isNotNull())


def latest_observations(observations: DataFrame, count: bool = True) -> DataFrame:
    """One row per (symbol, bar_ts): the values of the winning observation.

    ``max`` over (order, values) keeps one bounded buffer per key and is
    partially aggregated map-side, so a symbol with a tenth of all messages
    is not collected in one task.
    """
    best = F.max(F.struct(observation_order(), F.struct(*VALUE_COLUMNS).alias("v")))
    aggs = [best.alias("_w")]
    if count:
        aggs.append(F.count(F.lit(1)).alias("observations"))
    out = observations.groupBy("symbol", "bar_ts").agg(*aggs)
    cols = ["symbol", "bar_ts"] + [F.col("_w")["v"][c].alias(c) for c in VALUE_COLUMNS]
    if count:
        cols.append("observations")
    return out.select(*cols)


def bar_revisions(observations: DataFrame) -> DataFrame:
    """Bars whose close changed between observations (at least two distinct closes)."""
    rows = observations.where(F.col("close").isNotNull())
    order = observation_order()
    return (rows.groupBy("symbol", "bar_ts")
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.count_distinct("close").alias("closes"),
                 F.min("close").alias("min_close"), F.max("close").alias("max_close"),
                 F.min_by("close", order).alias("first_close"),
                 F.max_by("close", order).alias("last_close"))
            .where(F.col("closes") >= 2))


def topic_offset_ranges(records: DataFrame) -> DataFrame:
    """Per topic partition: record count, offset range, gaps, broker time range and null values."""
    return (records.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
                 F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"))
            .select("topic", "partition", "records", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("gaps"),
                    "first_ts", "last_ts", "null_values"))


def duplicate_messages(records: DataFrame) -> DataFrame:
    """Messages with identical bytes sent two or more times to the same topic.

    One grouping by the exact bytes, combined before the shuffle: a hot message
    (such as a probe sent by every run) is one row per task, and each distinct
    payload moves once. The partition set per value is bounded by the topic's
    partition count.
    """
    return (records.where(F.col("value").isNotNull()).groupBy("topic", "value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_ts"),
                 F.size(F.collect_set("partition")).cast("bigint").alias("partitions"))
            .where(F.col("copies") >= 2))


def topic_hourly_counts(records: DataFrame) -> DataFrame:
    """Records, null values and value bytes per topic and broker hour."""
    return (records.withColumn("hour", bucket_start(F.col("timestamp"), width_micros("1h")))
            .groupBy("topic", "hour")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
                 F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("bytes")))


def approx_symbols_per_hour(observations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct symbols per bar hour (HyperLogLog, relative error ``rsd``) and exact rows."""
    return (observations.withColumn("hour", bucket_start(F.col("bar_ts"), width_micros("1h")))
            .groupBy("hour")
            .agg(F.approx_count_distinct("symbol", rsd).cast("double").alias("symbols_estimate"),
                 F.count(F.lit(1)).alias("rows")))


def tick_message_bars(typed: DataFrame, interval: str = "60m") -> DataFrame:
    """Bars from typed tick messages; ties broken by (partition, offset); volume = trades = rows."""
    usable = typed.where(F.col("price").isNotNull() & F.col("ticker").isNotNull() & F.col("ts").isNotNull())
    when = F.struct("ts", "partition", "offset")
    return (usable.withColumn("bar_ts", bucket_start(F.col("ts"), width_micros(interval)))
            .groupBy("ticker", "bar_ts")
            .agg(F.min_by("price", when).alias("open"), F.max("price").alias("high"),
                 F.min("price").alias("low"), F.max_by("price", when).alias("close"),
                 F.count(F.lit(1)).alias("volume"), F.count(F.lit(1)).alias("trades")))
