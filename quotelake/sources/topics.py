"""Topic transport: Kafka, or a folder of Parquet topic records.

A deployment uses Kafka (``Transport.kafka``).  Without a broker, topics live
in a folder (or one file) of Parquet records with the Kafka source columns
(``Transport.files``): publishing appends files, reading streams new files.
Both give the same columns, so every downstream operator is shared.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.schemas import TOPIC_RECORD_SCHEMA


# Most offsets or files in one micro-batch unless a stream says otherwise.
BATCH_BOUNDS = {"kafka": 5_000_000, "files": 500}


@dataclass(frozen=True)
class Transport:
    kind: str
    servers: str | None = None
    path: str | None = None
    options: dict = field(default_factory=dict)

    @staticmethod
    def kafka(servers: str, **options: str) -> "Transport":
        """Kafka brokers (``host:port,...``); options pass through with the ``kafka.`` prefix kept."""
        return Transport("kafka", servers=servers, options=dict(options))

    @staticmethod
    def files(path: str, **options: str) -> "Transport":
        """A folder (or a single file) of Parquet topic records."""
        return Transport("files", path=path, options=dict(options))


def kafka_source_options(transport: Transport, topics) -> dict:
    """Options of the Kafka source for ``topics`` (None: all), reading from the earliest offset."""
    chosen = {"subscribePattern": ".*"} if topics is None else {"subscribe": ",".join(topics)}
    opts = {"kafka.bootstrap.servers": transport.servers, **chosen,
            "startingOffsets": "earliest", "failOnDataLoss": "true"}
    opts.update(transport.options)
    return opts


def kafka_sink_options(transport: Transport) -> dict:
    opts = {"kafka.bootstrap.servers": transport.servers}
    opts.update(transport.options)
    return opts


def _of(records: DataFrame, topics) -> DataFrame:
    return records if topics is None else records.where(F.col("topic").isin(*topics))


def read_topics(spark: SparkSession, transport: Transport, topics=None) -> DataFrame:
    """All records of ``topics`` (None: of every topic) as a batch."""
    if transport.kind == "kafka":
        opts = kafka_source_options(transport, topics)
        opts.setdefault("endingOffsets", "latest")
        df = spark.read.format("kafka").options(**opts).load()
        return df.withColumnRenamed("timestampType", "timestamp_type")
    df = spark.read.schema(TOPIC_RECORD_SCHEMA).option("recursiveFileLookup", "true").parquet(transport.path)
    return _of(df, topics)


def stream_topics(spark: SparkSession, transport: Transport, topics=None, max_per_trigger: int | None = None) -> DataFrame:
    """Records of ``topics`` (None: of every topic) as a stream from the earliest offset.

    ``max_per_trigger`` bounds a micro-batch (offsets for Kafka, files for
    the folder transport) so a backlog is drained in pieces that fit memory;
    BATCH_BOUNDS holds otherwise.
    """
    max_per_trigger = max_per_trigger or BATCH_BOUNDS[transport.kind]
    if transport.kind == "kafka":
        opts = kafka_source_options(transport, topics)
        opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
        df = spark.readStream.format("kafka").options(**opts).load()
        return df.withColumnRenamed("timestampType", "timestamp_type")
    reader = (spark.readStream.schema(TOPIC_RECORD_SCHEMA).option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", str(max_per_trigger)))
    return _of(reader.parquet(transport.path), topics)


def publish(messages: DataFrame, transport: Transport) -> None:
    """Append messages (``topic``, ``value`` and optionally ``key``) to their topics.

    Kafka gets one unkeyed record per row; the folder transport gets Parquet
    files with the topic record columns and the publish time as broker time.
    Either write completes or raises.
    """
    key = F.col("key") if "key" in messages.columns else F.lit(None).cast("binary")
    if transport.kind == "kafka":
        (messages.select("topic", key.alias("key"), "value")
         .write.format("kafka").options(**kafka_sink_options(transport)).save())
        return
    records = messages.select(
        "topic", F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestamp_type"),
        key.alias("key"), F.col("value"))
    records.write.mode("append").parquet(transport.path)
