"""Streaming jobs over topic records and ticks.

Every job reads a stream, keeps its progress in a checkpoint and writes
through ``foreachBatch`` with writes that are safe to replay: a micro-batch
that is run again after a failure rewrites its own output instead of adding
to it.  ``drain`` runs with ``availableNow``: it processes everything pending
at start, in micro-batches, and stops by itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.codec import decode, other_fields
from quotelake.schemas import BAR_MESSAGE_SCHEMA, TICK_MESSAGE_SCHEMA
from quotelake.session import STATE_ON_DISK, STATE_STORE_KEY, use_utc
from quotelake.sources.topics import Transport, stream_topics
from quotelake.streaming.lake import CLOCK_COLUMN, DEFAULT_FORMATS, LakeSink


def decoded_stream(records: DataFrame, schema, every_field: bool = False) -> DataFrame:
    """Decoded fields in schema order plus the micro-batch clock used for folder names.

    With ``every_field`` the record's place in the topic comes first, and the fields that
    the schema doesn't name follow as the map ``other_fields``.
    """
    place = ["topic", "partition", "offset"] if every_field else []
    msg = records.select(*place, "value", decode(F.col("value"), schema).alias("_msg"), F.current_timestamp().alias(CLOCK_COLUMN))
    others = [F.when(F.col("_msg").isNotNull(), other_fields(F.col("value"), schema.fieldNames())).alias("other_fields")] if every_field else []
    return msg.select(*place, *[F.col("_msg")[f.name].alias(f.name) for f in schema.fields], *others, CLOCK_COLUMN)


def run_stream(stream: DataFrame, handler, checkpoint: str, drain: bool = True,
               trigger_interval: str | None = None, name: str | None = None,
               output_mode: str = "append") -> StreamingQuery:
    """Start ``stream`` into ``handler`` (a foreachBatch callable) with a checkpoint.

    With ``drain`` the query runs once over what is pending and the call
    returns after it stopped (raising its error, if any); otherwise it keeps
    running with the default or given trigger and the handle is returned.
    """
    # The default store copies all of its state in memory for every micro-batch.
    conf = stream.sparkSession.conf
    conf.set(STATE_STORE_KEY, conf.get(STATE_STORE_KEY, None) or STATE_ON_DISK)
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if drain:
        writer = writer.trigger(availableNow=True)
    elif trigger_interval:
        writer = writer.trigger(processingTime=trigger_interval)
    query = writer.start()
    if drain:
        query.awaitTermination()
    return query


@dataclass
class LakeStream:
    """Topic -> decode -> lake, with one checkpoint across runs.

    ``topics`` are read from the earliest offset; ``schema`` is the message
    schema (bar or tick); ``formats`` are written in order for every batch.
    ``every_field`` also lands what the schema doesn't name (see ``decoded_stream``).
    """

    spark: SparkSession
    transport: Transport
    topics: tuple
    lake_root: str
    checkpoint: str
    schema: object = BAR_MESSAGE_SCHEMA
    formats: tuple = DEFAULT_FORMATS
    layout: str = "partitioned"
    format_options: dict | None = None
    continue_on_error: bool = False
    max_per_trigger: int | None = None
    every_field: bool = False

    def sink(self, run: str, keep_statuses: bool = True) -> LakeSink:
        return LakeSink(self.lake_root, tuple(self.formats), self.layout, dict(self.format_options or {}),
                        self.continue_on_error, run, keep_statuses)

    def stream(self) -> DataFrame:
        use_utc(self.spark)
        records = stream_topics(self.spark, self.transport, self.topics, self.max_per_trigger)
        return decoded_stream(records, self.schema, self.every_field)

    def drain(self, run: str = "run") -> LakeSink:
        """Land everything pending, then stop; returns the sink with this run's write statuses."""
        sink = self.sink(run)
        run_stream(self.stream(), sink, self.checkpoint, drain=True)
        return sink

    def start(self, run: str = "run", trigger_interval: str | None = None) -> StreamingQuery:
        """Land continuously; returns the running query."""
        return run_stream(self.stream(), self.sink(run, keep_statuses=False), self.checkpoint, drain=False,
                          trigger_interval=trigger_interval)


def bar_lake_stream(spark: SparkSession, transport: Transport, lake_root: str, checkpoint: str,
                    topics=("bars-live", "bars-scheduled"), **kwargs) -> LakeStream:
    """The bar topics landed with the eight-string bar schema."""
    return LakeStream(spark, transport, tuple(topics), lake_root, checkpoint, BAR_MESSAGE_SCHEMA, **kwargs)


def tick_lake_stream(spark: SparkSession, transport: Transport, lake_root: str, checkpoint: str,
                     topics=("ticks-live",), **kwargs) -> LakeStream:
    """The tick topic landed with the three-string tick schema."""
    return LakeStream(spark, transport, tuple(topics), lake_root, checkpoint, TICK_MESSAGE_SCHEMA, **kwargs)
