"""Message codec rules on small made-up messages, and encode/decode round trips."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quotelake.functions.codec import (
    bar_message, decode, decode_ticks, quarantine_reason, tick_message, typed_bar_columns, typed_tick_columns)
from quotelake.functions.timefmt import bucket_start, epoch_seconds, in_lookback, iso_seconds_utc, width_micros
from quotelake.schemas import BAR_FIELDS
from quotelake.session import use_utc

# Made-up messages for the test, with the fields each lands as (others null).
DECODE_CASES = [
    (b'{"Open": 1.50, "Volume": 1200.0}', {"Open": "1.5", "Volume": "1200.0"}),
    (b'{"Volume": 12345678.0}', {"Volume": "1.2345678E7"}),
    (b'{"Open": NaN, "symbol": "A"}', {"Open": '"NaN"', "symbol": "A"}),
    (b'{"Open": "NaN"}', {"Open": "NaN"}),
    (b'{"open": 1, "symbol": "A"}', {"symbol": "A"}),
    (b'{"symbol": "A", "extra": 2}', {"symbol": "A"}),
    (b'{"Open": {"a": 1}}', {"Open": '{"a":1}'}),
    (b' {"Open": [1, {"a": "]"}], "symbol": "A]"} ', {"Open": '[1,{"a":"]"}]', "symbol": "A]"}),
    (b'{"ping": "x"}', {}),
    (b'{"Open": 1, "symbol":', {}),
    (b'[{"symbol": "A"}]', {}),
    (b"nope", {}),
    (b"", {}),
    (None, {}),
    (b"\xff\xfe\x00junk", {}),
]


def test_decoder_edge_cases(spark):
    df = spark.createDataFrame([(v,) for v, _ in DECODE_CASES], "value binary")
    got = df.select(decode(F.col("value")).alias("m")).select("m.*").collect()
    for (_, want), row in zip(DECODE_CASES, got):
        assert {k: v for k, v in row.asDict().items() if v is not None} == want


# Made-up messages for the test, with the quarantine reason each gets.
QUARANTINE_CASES = [
    (None, "null_value"),
    (b"", "null_value"),
    (b"\xff\xfe", "not_object"),
    (b"nope", "not_object"),
    (b'{"Open": 1', "not_object"),
    (b"[1, 2]", "not_object"),
    (b"42", "not_object"),
    (b"null", "not_object"),
    (b"{}", "no_bar_fields"),
    (b'{"probe": "startup"}', "no_bar_fields"),
    (b'{"Open": 1, "datetime": "2024-03-04T13:30:00"}', "bad_bar"),
    (b'{"symbol": "", "datetime": "2024-03-04T13:30:00"}', "bad_bar"),
    (b'{"symbol": "A", "datetime": "yesterday"}', "bad_bar"),
    (b'{"symbol": "A", "datetime": "2024-03-04T13:30:00", "Open": "1.5"}', "bad_bar"),
    (b'{"symbol": "A", "datetime": "2024-03-04T13:30:00", "Close": {"v": 1}}', "bad_bar"),
    (b'{"symbol": "A", "datetime": "2024-03-04T13:30:00-05:00", "Open": NaN, "Volume": null}', None),
    (b'{"symbol": "A", "datetime": "2024-03-04T13:30:00+00:00", "Open": 1.5, "Volume": 1200.0}', None),
]


def test_quarantine_reasons(spark):
    df = spark.createDataFrame([(v,) for v, _ in QUARANTINE_CASES], "value binary")
    got = [r[0] for r in df.select(quarantine_reason(F.col("value"))).collect()]
    assert got == [want for _, want in QUARANTINE_CASES]


def test_typed_bar_view(spark):
    msgs = [(b'{"Open": 1.50, "High": NaN, "Low": "x", "Close": "2.5", "Volume": 12345678.0, "symbol": " a",'
             b' "timestamp": 1709562629.771350, "datetime": "2024-03-04T08:30:00-05:00"}',)]
    df = spark.createDataFrame(msgs, "value binary").select(decode(F.col("value")).alias("m"))
    r = df.select(*typed_bar_columns("m.")).first()
    assert r["symbol"] == " a"
    assert r["bar_ts"] == dt.datetime(2024, 3, 4, 13, 30)
    assert (r["open"], r["high"], r["low"], r["close"], r["volume"]) == (1.5, None, None, 2.5, 12345678)
    assert r["ingest_ts"] == dt.datetime(2024, 3, 4, 14, 30, 29, 771350)


def test_typed_tick_view(spark):
    msgs = [(b'{"price": "185.52", "ticker": "QZX", "ts": "2024-03-04T09:43:13.374179"}',),
            (b'{"price": 20.99, "ticker": "F", "ts": "2024-03-04T09:16:04.325820Z"}',),
            (b'{"ticker": "K", "price": "64.87", "ts": 1709561794.933687}',),
            (b'{"price": null, "ticker": "Q", "ts": "2024-03-04T09:16:04+01:00"}',)]
    df = spark.createDataFrame(msgs, "value binary").select(decode_ticks(F.col("value")).alias("m"))
    got = [tuple(r) for r in df.select(*typed_tick_columns("m.")).collect()]
    assert got == [(185.52, "QZX", dt.datetime(2024, 3, 4, 9, 43, 13, 374179)),
                   (20.99, "F", dt.datetime(2024, 3, 4, 9, 16, 4, 325820)),
                   (64.87, "K", dt.datetime(2024, 3, 4, 14, 16, 34, 933687)),
                   (None, "Q", None)]


def test_bar_message_round_trip(spark):
    rows = [(1.25, float("nan"), None, 3.0, 2.5, 1200.0, "AB.C", "2024-03-04 13:30:00", "2024-03-04 14:00:01.5")]
    df = spark.createDataFrame(rows, "o double, h double, l double, c double, a double, v double, s string, "
                                     "b string, t string")
    df = df.withColumn("b", F.to_timestamp("b")).withColumn("t", F.to_timestamp("t"))
    enc = df.select(bar_message(F.col("o"), F.col("h"), F.col("l"), F.col("c"), F.col("a"), F.col("v"),
                                F.col("s"), F.col("t"), F.col("b")).alias("value"))
    text = bytes(enc.first()["value"]).decode("utf-8")
    msg = json.loads(text)
    assert "NaN" not in text
    assert list(msg) == ["Open", "High", "Low", "Close", "Adj Close", "Volume", "symbol", "timestamp", "datetime"]
    assert msg["High"] is None and msg["Low"] is None and msg["Volume"] == 1200
    assert msg["timestamp"] == 1709560801.5 and msg["datetime"] == "2024-03-04T13:30:00+00:00"
    back = enc.select(decode(F.col("value")).alias("m")).select(*typed_bar_columns("m.")).first()
    assert (back["open"], back["close"], back["volume"], back["symbol"]) == (1.25, 3.0, 1200, "AB.C")
    assert back["bar_ts"] == dt.datetime(2024, 3, 4, 13, 30) and back["ingest_ts"] == dt.datetime(2024, 3, 4, 14, 0, 1, 500000)


def test_tick_message_round_trip(spark, sf0001):
    from quotelake.sources.tables import read_table
    ticks = read_table(spark, sf0001, "ticks").select(
        F.col("price").alias("p0"), F.col("ticker").alias("k0"), F.col("ts").alias("t0"))
    enc = ticks.withColumn("v", tick_message(F.col("p0"), F.col("k0"), F.col("t0")))
    back = enc.select("p0", "k0", "t0", decode_ticks(F.col("v")).alias("m")).select(
        "p0", "k0", "t0", *typed_tick_columns("m."))
    same = F.col("p0").eqNullSafe(F.col("price")) & F.col("k0").eqNullSafe(F.col("ticker")) & F.col("t0").eqNullSafe(F.col("ts"))
    assert back.where(~same).count() == 0
    msg = json.loads(bytes(enc.first()["v"]).decode("utf-8"))
    assert list(msg) == ["price", "ticker", "ts"] and all(isinstance(v, (str, type(None))) for v in msg.values())


@pytest.mark.parametrize("as_of,period,start", [
    ("2024-03-31 10:00:00", "1mo", "2024-02-29 10:00:00"),
    ("2024-03-15 10:00:00", "1mo", "2024-02-15 10:00:00"),
    ("2024-03-15 10:00:00", "5d", "2024-03-10 10:00:00"),
    ("2024-03-15 10:00:00", "1d", "2024-03-14 10:00:00"),
])
def test_lookback(spark, as_of, period, start):
    df = spark.createDataFrame([(as_of, start)], "a string, s string").select(
        F.to_timestamp("a").alias("a"), F.to_timestamp("s").alias("s"))
    r = df.select(in_lookback(F.col("s"), F.col("a"), F.lit(period)).alias("at_start"),
                  in_lookback(F.col("s") - F.expr("interval 1 microsecond"), F.col("a"), F.lit(period)).alias("before"),
                  in_lookback(F.col("a"), F.col("a"), F.lit(period)).alias("at_end")).first()
    assert (r["at_start"], r["before"], r["at_end"]) == (True, False, False)


def test_buckets_and_stamps(spark):
    df = spark.createDataFrame([("2024-03-04 13:00:00",), ("2024-03-04 13:59:59.999999",)], "t string").select(
        F.to_timestamp("t").alias("t"))
    got = df.select(bucket_start(F.col("t"), width_micros("60m")).alias("b"), epoch_seconds(F.col("t")).alias("e"),
                    iso_seconds_utc(F.col("t")).alias("i")).collect()
    assert got[0]["b"] == got[1]["b"] == dt.datetime(2024, 3, 4, 13)
    assert str(got[1]["e"]) == "1709560799.999999"
    assert got[0]["i"] == "2024-03-04T13:00:00+00:00"
    assert BAR_FIELDS[-2:] == ["timestamp", "datetime"]


@pytest.mark.parametrize("period,start", [
    ("6h", "2024-03-15 04:00:00"),
    ("2wk", "2024-03-01 10:00:00"),
    ("1y", "2023-03-15 10:00:00"),
    ("ytd", "2024-01-01 00:00:00"),
])
def test_other_lookbacks(spark, period, start):
    from quotelake.functions.timefmt import lookback_start
    df = spark.createDataFrame([("2024-03-15 10:00:00",)], "a string").select(F.to_timestamp("a").alias("a"))
    got = df.select(lookback_start(F.col("a"), F.lit(period)).alias("s")).first()["s"]
    assert got == dt.datetime.fromisoformat(start)


def test_max_period_keeps_all_and_unknown_ones_raise(spark):
    df = spark.createDataFrame([("2024-03-15 10:00:00", "2000-01-01 00:00:00")], "a string, b string").select(
        F.to_timestamp("a").alias("a"), F.to_timestamp("b").alias("b"))
    assert df.select(in_lookback(F.col("b"), F.col("a"), F.lit("max"))).first()[0] is True
    with pytest.raises(Exception, match="unknown lookback period 2weeks"):
        df.select(in_lookback(F.col("b"), F.col("a"), F.lit("2weeks"))).collect()


# Made-up messages: what decodes to nulls must also be quarantined as no object.
NOT_OBJECTS = ["{'symbol':'A'}", '{"symbol":"A"} junk', '{"symbol":"A"}{"symbol":"B"}', '{"symbol":"A"},{"symbol":"B"}', '{"symbol":"A","Open":Infinity}',
               '{"symbol":"A","Open":-INF}', '[{"symbol":"A"}]', '{"symbol":"A"', "null", "5", "nope", "[]", "{symbol:1}",
               '{"symbol":"A"}] junk {}', '{"symbol":"A"}]}', '{"symbol":"A"}],[{}', '{"symbol":"A"},"end":1,"x":{}', '{"symbol":"A"},"end":1}]{}', '{"symbol":"A"}}',
               '{"symbol":"A"}],"end":1,"x":[{}']


@pytest.mark.parametrize("text", NOT_OBJECTS)
def test_decoding_and_quarantine_refuse_the_same_messages(spark, text):
    row = spark.createDataFrame([(text.encode(),)], "value binary").select(
        decode(F.col("value")).alias("m"), quarantine_reason(F.col("value")).alias("reason")).select("m.symbol", "m.Open", "reason").first()
    assert tuple(row) == (None, None, "not_object")


def test_usable_messages_with_unusual_text(spark):
    """Made-up bars: repeated keys, a nested object with repeated keys, short times, and infinity inside a string."""
    start = '{"symbol":"A","datetime":"%s","Open":NaN,"Volume":1.0,%s}'
    texts = [start % (time, '"note":{"a":1,"a":2},"Close":2,"Close":3,"about":"INF: Infinity, \\"quoted\\""')
             for time in ("2024-03-04T13:30", "2024-03-04T13:30:00+0000", "2024-03-04T08:30:00.000-05:00")]
    rows = spark.createDataFrame([(t.encode(),) for t in texts], "value binary").select(
        decode(F.col("value")).alias("m"), quarantine_reason(F.col("value")).alias("reason")).select("reason", "m.symbol", "m.Close", *typed_bar_columns("m.")[1:2]).collect()
    assert [(r.reason, r.symbol, r.Close, r.bar_ts.isoformat()) for r in rows] == [(None, "A", "3", "2024-03-04T13:30:00")] * 3


def test_measure_with_repeated_keys_is_a_bad_bar(spark):
    # A made-up message whose price is an object.
    text = '{"symbol": "A", "datetime": "2024-03-04T10:00:00", "Open": {"a": 1, "a": 2}}'
    use_utc(spark)
    row = spark.createDataFrame([(bytearray(text.encode()),)], "value binary").select(quarantine_reason(F.col("value"))).first()
    assert row[0] == "bad_bar"
