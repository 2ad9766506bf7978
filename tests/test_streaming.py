"""Streaming jobs over several micro-batches, and the lake sink scenarios."""

import os
from collections import Counter

from pyspark.sql import functions as F
from quotelake.plans import streams
from quotelake.schemas import BAR_MESSAGE_SCHEMA, FULL_BAR_SCHEMA
from quotelake.sources.tables import read_table
from quotelake.sources.topics import Transport
from quotelake.streaming.jobs import bar_lake_stream
from quotelake.streaming.lake import LakeWriteError, read_lake, read_lake_formats, read_status, take_over
from tests.compare import norm


def rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def split_by_arrival(spark, df, column, folder, parts=4):
    """Write ``df`` as ``parts`` files in arrival order, so a stream reads them as separate batches."""
    bounds = df.select(F.percentile_approx(column, [i / parts for i in range(1, parts)])).first()[0]
    edges = [None, *bounds, None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(column) >= F.lit(edges[i]))
        if edges[i + 1] is not None:
            cond = cond & (F.col(column) < F.lit(edges[i + 1]))
        df.where(cond).coalesce(1).write.mode("append").parquet(folder)
    return folder


# Made-up messages for the test: good bars, junk bytes and an empty batch.
GOOD = b'{"Open": 1.5, "High": 2, "Low": 1, "Close": 1.75, "Volume": 10, "symbol": "AB", "timestamp": 1710000000.5, "datetime": "2024-03-09T16:00:00"}'
JUNK = [b"nope", b'{"probe": "startup"}', None]


def write_records(spark, values, folder, topic="bars-live"):
    df = spark.createDataFrame([(topic, 0, i, None, 0, None, v) for i, v in enumerate(values)],
                               "topic string, partition int, offset bigint, timestamp timestamp, "
                               "timestamp_type int, key binary, value binary")
    df.withColumn("timestamp", F.current_timestamp()).coalesce(1).write.mode("append").parquet(folder)


def test_lake_sink_scenarios(spark, tmp_path):
    topic = str(tmp_path / "topic")
    lake = str(tmp_path / "lake")
    write_records(spark, [GOOD, GOOD], topic)
    write_records(spark, JUNK, topic)
    stream = bar_lake_stream(spark, Transport.files(topic), lake, str(tmp_path / "ckpt"), max_per_trigger=1)
    stream.drain("one")
    landed = read_lake_formats(spark, lake)
    assert landed.count() == 10
    assert rows(landed.where("format = 'json'").drop("format")) == rows(landed.where("format = 'parquet'").drop("format"))
    json_lines = [line for root, _, files in os.walk(os.path.join(lake, "json")) for f in files if f.endswith(".json")
                  for line in open(os.path.join(root, f))]
    assert sum(1 for line in json_lines if line.strip() == "{}") == 3
    batches = {os.path.basename(p) for p, _, _ in os.walk(os.path.join(lake, "parquet")) if "batch=" in p}
    assert len(batches) == 2 and all(b.startswith("batch=") for b in batches)
    again = stream.drain("two")
    assert again.statuses == []
    assert read_lake(spark, lake, "parquet").count() == 5


def test_failed_format_recovers_without_duplicates(spark, tmp_path):
    topic = str(tmp_path / "topic")
    lake = str(tmp_path / "lake")
    write_records(spark, [GOOD, GOOD, GOOD], topic)
    broken = bar_lake_stream(spark, Transport.files(topic), lake, str(tmp_path / "ckpt"),
                             format_options={"json": {"compression": "no-such-codec"}})
    try:
        broken.drain("broken")
        raised = False
    except Exception as exc:
        raised = "LakeWriteError" in str(exc) or isinstance(exc, LakeWriteError)
    assert raised
    status = {(r["run"], r["format"]): r["ok"] for r in read_status(spark, lake).collect()}
    assert status == {("broken", "json"): False, ("broken", "parquet"): True}
    bar_lake_stream(spark, Transport.files(topic), lake, str(tmp_path / "ckpt")).drain("restart")
    assert read_lake(spark, lake, "json").count() == 3
    assert read_lake(spark, lake, "parquet").count() == 3


def test_plain_layout_reads_back(spark, tmp_path):
    topic = str(tmp_path / "topic")
    lake = str(tmp_path / "lake")
    write_records(spark, [GOOD, b"nope"], topic)
    bar_lake_stream(spark, Transport.files(topic), lake, str(tmp_path / "ckpt"), layout="plain").drain()
    dirs = [p for p, _, _ in os.walk(os.path.join(lake, "parquet"))]
    assert any(os.path.basename(p).startswith("batch_") for p in dirs)
    back = read_lake(spark, lake, "parquet", BAR_MESSAGE_SCHEMA)
    assert back.columns == BAR_MESSAGE_SCHEMA.fieldNames() and back.count() == 2


def test_drain_then_nothing(spark, sf0001):
    got = {(r["format"], r["run"]): r["rows"] for r in streams.drain_twice(spark, sf0001).collect()}
    n = read_table(spark, sf0001, "topic_messages").where("topic like 'bars-%'").count()
    assert got == {("json", 1): n, ("parquet", 1): n, ("json", 2): 0, ("parquet", 2): 0}


def test_streams_over_empty_tables(spark, sf0001, tmp_path):
    """Empty inputs give empty results with the usual columns, not errors."""
    empty = str(tmp_path / "tables")
    for t in ("ticks", "topic_messages"):
        read_table(spark, sf0001, t).limit(0).write.parquet(f"{empty}/{t}.parquet")
    for fn, first in ((streams.live_hourly_bars, "ticker"), (streams.first_trade_arrivals, "trade_id"),
                      (streams.typed_landing, "topic"), (streams.latest_bars_upsert, "symbol"),
                      (streams.topic_hourly_monitor, "topic"), (streams.bar_lake, "format")):
        df = fn(spark, empty)
        assert df.count() == 0 and df.columns[0] == first


def test_kafka_options():
    from quotelake.sources.topics import kafka_sink_options, kafka_source_options
    t = Transport.kafka("b1:9092,b2:9092", **{"kafka.security.protocol": "SSL"})
    src = kafka_source_options(t, ["bars-live", "bars-scheduled"])
    assert src["kafka.bootstrap.servers"] == "b1:9092,b2:9092"
    assert src["subscribe"] == "bars-live,bars-scheduled" and src["startingOffsets"] == "earliest"
    assert src["kafka.security.protocol"] == "SSL"
    assert kafka_sink_options(t) == {"kafka.bootstrap.servers": "b1:9092,b2:9092", "kafka.security.protocol": "SSL"}


def test_sink_writes_any_format(spark, tmp_path):
    topic = str(tmp_path / "topic")
    lake = str(tmp_path / "lake")
    write_records(spark, [GOOD, b"nope", GOOD], topic)
    formats = ("json", "parquet", "orc", "csv")
    bar_lake_stream(spark, Transport.files(topic), lake, str(tmp_path / "ckpt"), formats=formats,
                    format_options={"csv": {"header": "true"}}).drain()
    parquet = rows(read_lake(spark, lake, "parquet"))
    assert rows(read_lake(spark, lake, "orc")) == parquet
    assert rows(read_lake(spark, lake, "json")) == parquet
    csv = spark.read.schema(BAR_MESSAGE_SCHEMA).option("header", "true").option("recursiveFileLookup", "true").csv(f"{lake}/csv")
    assert csv.count() == 3


def test_every_field_lands(spark, tmp_path):
    # Made-up messages with fields outside the bar schema.
    messages = [
        '{"Open": 1.5, "symbol": "A", "Adj Close": 2.25, "open": 3, "note": "12", "flag": true, "none": null, "gone": NaN}',
        '{"symbol": "B", "nested": {"z": [1, "x"], "a": {}}, "list": [ ], "quoted": "\\"NaN\\"", "plain": "NaN", "big": 12345678901234567890123}',
        '{"twice": 1, "twice": 1, "deep": {"k": 1, "k": 1}}',
        '{"symbol": "C"}', '{"extra": 1} junk', 'null', None, '{}']
    records = [("t", 0, i, None, 0, None, m and bytearray(m.encode())) for i, m in enumerate(messages)]
    source = str(tmp_path / "topic")
    spark.createDataFrame(records, "topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int, key binary, value binary").write.parquet(source)
    root = str(tmp_path / "lake")
    bar_lake_stream(spark, Transport.files(source), root, str(tmp_path / "ckpt"), topics=("t",), every_field=True).drain()
    expected = {
        0: {"Adj Close": (2.25, None), "open": (3.0, None), "note": (None, "12"), "flag": (None, "true"), "none": (None, None), "gone": (None, None)},
        1: {"nested": (None, '{"z":[1,"x"],"a":{}}'), "list": (None, "[]"), "quoted": (None, '"NaN"'), "plain": (None, "NaN"), "big": (12345678901234567890123.0, None)},
        2: {"twice": (1.0, None), "deep": (None, '{"k":1,"k":1}')},
        3: {}, 4: None, 5: None, 6: None, 7: {}}
    for fmt in ("json", "parquet"):
        landed = read_lake(spark, root, fmt, FULL_BAR_SCHEMA).collect()
        assert {r.offset: r.other_fields and {k: tuple(v) for k, v in r.other_fields.items()} for r in landed} == expected
        assert sorted(r.symbol or "" for r in read_lake(spark, root, fmt).collect()) == [""] * 5 + ["A", "B", "C"]


def test_old_lake_becomes_one_typed_table(spark, tmp_path):
    def bar(symbol, close, at="2024-03-04T10:00:00"):
        return ("1", "2", "1", close, "10.0", symbol, "1709546400.5", at)

    old, nothing = str(tmp_path / "old"), (None,) * 8
    landings = {"json/2024/03/04/10/batch_1": [bar("A", "1.5"), bar("A", "1.5"), bar("B", "NaN"), nothing],
                "parquet/2024/03/04/10/batch_1": [bar("A", "1.50"), bar("", "1")],
                "parquet/2024/03/05/11/batch_2": [bar("A", "1.5"), bar("A", "1.75"), bar("C", "2", "soon"), nothing]}
    for folder, rows_of in landings.items():
        spark.createDataFrame(rows_of, BAR_MESSAGE_SCHEMA).write.format(folder.split("/")[0]).save(f"{old}/{folder}")
    before = sorted(os.walk(old))
    bars, aside = take_over(spark, old, str(tmp_path / "new"))
    assert bars.columns == ["symbol", "bar_ts", "open", "high", "low", "close", "volume", "ingest_ts"]
    assert sorted((r.symbol, r.close or 0, r.volume) for r in bars.collect()) == [("A", 1.5, 10), ("A", 1.75, 10), ("B", 0, 10)]
    assert sorted((r.landed.symbol or "-", r.landed.datetime) for r in aside.where("landed.symbol is not null").collect()) == [("-", "2024-03-04T10:00:00"), ("C", "soon")]
    assert aside.count() == 3 and sorted(os.walk(old)) == before
    empty, none = take_over(spark, str(tmp_path / "missing"), str(tmp_path / "empty"))
    assert empty.count() == none.count() == 0
