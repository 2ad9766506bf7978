"""Schemas of messages, landed rows and provider answers."""

from pyspark.sql import types as T

# Bar message fields, in landing order: five measures, the symbol, the ingest
# clock in epoch seconds and the bar start as ISO-8601 text.
BAR_FIELDS = ["Open", "High", "Low", "Close", "Volume", "symbol", "timestamp", "datetime"]

# Tick message fields, in landing order.
TICK_FIELDS = ["price", "ticker", "ts"]

# Every landed field is a nullable string: the lake keeps what was sent.
BAR_MESSAGE_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in BAR_FIELDS])
TICK_MESSAGE_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in TICK_FIELDS])

# Provider measures of a vendor bar, in response order.
MEASURES = ["open", "high", "low", "close", "adj_close", "volume"]

# Fields of a message that its schema doesn't name, as they land.
OTHER_FIELDS_TYPE = T.MapType(T.StringType(), T.StructType([T.StructField("number", T.DoubleType()), T.StructField("text", T.StringType())]))

# Columns of a record as a topic source delivers it.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestamp_type", T.IntegerType(), True),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])

# Long-form provider answer: one row per (symbol, bar) of one call.
PROVIDER_BAR_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType(), True),
    T.StructField("bar_ts", T.TimestampType(), True),
    T.StructField("open", T.DoubleType(), True),
    T.StructField("high", T.DoubleType(), True),
    T.StructField("low", T.DoubleType(), True),
    T.StructField("close", T.DoubleType(), True),
    T.StructField("adj_close", T.DoubleType(), True),
    T.StructField("volume", T.DoubleType(), True),
])

# Landed bar messages with their place in the topic and every field that was sent.
FULL_BAR_SCHEMA = T.StructType([*TOPIC_RECORD_SCHEMA.fields[:3], *BAR_MESSAGE_SCHEMA.fields, T.StructField("other_fields", OTHER_FIELDS_TYPE)])

# Typed view of a landed bar message.
TYPED_BAR_COLUMNS = ["symbol", "bar_ts", "open", "high", "low", "close", "volume", "ingest_ts"]
