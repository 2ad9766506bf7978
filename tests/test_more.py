"""Further checks: quantile bounds, unknown symbols, encoding, overlap, lake round trips, quarantine accounting."""

import json
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from quotelake.operators.messages import BAR_TOPICS, decode_bar_records, decode_tick_records, quarantine
from quotelake.plans import streams, ticks, universe, vendor
from quotelake.sources.tables import read_table
from tests import brute
from tests.compare import norm


def rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def test_latency_quantiles_within_rank_error(spark, sf001):
    delays = defaultdict(list)
    for r in read_table(spark, sf001, "ticks").select("venue", "ts", "received_at").collect():
        delays[r[0]].append((r[2] - r[1]).total_seconds())
    got = {r["venue"]: r for r in ticks.tick_latency(spark, sf001).collect()}
    assert set(got) == set(delays)
    for venue, ds in delays.items():
        ds.sort()
        n = len(ds)
        r = got[venue]
        assert r["rows"] == n and math.isclose(r["max_delay"], ds[-1], abs_tol=1e-6)
        for q, v in ((0.5, r["p50"]), (0.99, r["p99"])):
            lo = ds[max(0, math.ceil((q - 0.01) * n) - 1)]
            hi = ds[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
            assert lo - 1e-6 <= v <= hi + 1e-6


def test_unknown_symbols(spark, sf001):
    runs = [r.asDict() for r in read_table(spark, sf001, "publish_runs").collect()]
    pages = read_table(spark, sf001, "index_pages").select("page_id", "html").collect()
    uni = brute.universes(runs, brute.page_symbols([(r[0], r[1]) for r in pages]))
    listed = {r[0] for r in read_table(spark, sf001, "listings").select("symbol").collect()}
    by_key = {s.strip().upper(): s for s in listed}
    expected = Counter()
    for run_id, syms in uni.items():
        for s in brute.distinct_in_order(syms):
            if s not in listed:
                expected[(run_id, s, by_key.get(s.strip().upper()))] += 1
    assert rows(universe.unknown_symbols(spark, sf001)) == expected


def test_json_encode_values(spark, sf001):
    starts = {r[0]: r[1] for r in read_table(spark, sf001, "publish_runs").select("run_id", "started_at").collect()}
    enc = vendor.encoded_vendor_rows(spark, sf001)
    src = {(r["fetch_id"], r["bar_ts"], r["symbol"]): r for r in vendor.latest_fetch_rows(spark, sf001).collect()}
    n = 0
    for r in enc.collect():
        msg = json.loads(bytes(r["value"]).decode("utf-8"))
        assert list(msg) == ["Open", "High", "Low", "Close", "Adj Close", "Volume", "symbol", "timestamp", "datetime"]
        assert msg["symbol"] == r["symbol"]
        assert msg["datetime"] == r["bar_ts"].strftime("%Y-%m-%dT%H:%M:%S+00:00")
        s = src.get((r["fetch_id"], r["bar_ts"], r["symbol"]))
        if s is not None:
            n += 1
            for key, col in (("Open", "open"), ("Close", "close"), ("Adj Close", "adj_close")):
                assert (msg[key] is None) if brute.missing(s[col]) else msg[key] == s[col]
            assert (msg["Volume"] is None) if brute.missing(s["volume"]) else msg["Volume"] == round(s["volume"])
            assert abs(msg["timestamp"] - starts[s["run_id"]].timestamp()) < 1e-6
    assert n > 0 and enc.count() == read_table(spark, sf001, "vendor_responses").count()


def test_publish_overlap(spark, sf001):
    snap = vendor._snapshot(spark, sf001).select("run_id", "symbol", "bar_ts", "started_at", "value").collect()
    groups = defaultdict(list)
    for r in snap:
        groups[(r["symbol"], r["bar_ts"])].append(r)
    expected = Counter()
    for key, rs in groups.items():
        closes = {json.loads(bytes(r["value"]))["Close"] for r in rs} - {None}
        expected[tuple(norm(x) for x in (*key, len({r["run_id"] for r in rs}), min(r["started_at"] for r in rs),
                                          max(r["started_at"] for r in rs), len(closes)))] += 1
    assert rows(vendor.overlap(spark, sf001)) == expected


def test_lakes_hold_every_record_per_format(spark, sf0001):
    recs = read_table(spark, sf0001, "topic_messages")
    decoded = decode_bar_records(recs.where(F.col("topic").isin(*BAR_TOPICS))).drop("topic", "partition", "offset")
    expected = rows(decoded)
    for fn in (streams.bar_lake, streams.both_layouts_readback):
        landed = fn(spark, sf0001)
        for fmt in ("json", "parquet"):
            assert rows(landed.where(F.col("format") == fmt).drop("format")) == expected
    ticks_decoded = decode_tick_records(recs.where("topic = 'ticks-live'")).drop("topic", "partition", "offset")
    tick_landed = streams.tick_lake(spark, sf0001)
    for fmt in ("json", "parquet"):
        assert rows(tick_landed.where(F.col("format") == fmt).drop("format")) == rows(ticks_decoded)
