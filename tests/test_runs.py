"""Universes, chunks, provider-row shaping and publishing against brute-force Python."""

import datetime as dt
import json
import math
from collections import Counter

import pytest

from quotelake.plans import streams, universe, vendor
from quotelake.sources.tables import read_table
from tests import brute
from tests.compare import norm

MEASURES = ["open", "high", "low", "close", "adj_close", "volume"]


@pytest.fixture(scope="module")
def world(spark, sf001):
    runs = [r.asDict() for r in read_table(spark, sf001, "publish_runs").collect()]
    pages = read_table(spark, sf001, "index_pages").select("page_id", "html").collect()
    page_syms = brute.page_symbols([(r[0], r[1]) for r in pages])
    uni = brute.universes(runs, page_syms)
    chunks = {}
    for r in runs:
        for rank, s in enumerate(brute.distinct_in_order(uni[r["run_id"]])):
            chunks[(r["run_id"], s)] = (rank, rank // r["batch_size"])
    members = {}
    for (run_id, s), (rank, chunk) in chunks.items():
        members.setdefault((run_id, chunk), []).append((rank, s))
    heads = {k: min(v)[1] for k, v in members.items()}
    vendor_rows = [r.asDict() for r in read_table(spark, sf001, "vendor_responses").collect()]
    for v in vendor_rows:
        v["resolved"] = v["symbol"] if v["shape"] == "wide" else heads.get((v["run_id"], v["chunk_id"]))
    return dict(runs={r["run_id"]: r for r in runs}, uni=uni, chunks=chunks, members=members, heads=heads,
                vendor=vendor_rows)


def rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def vrow(v, symbol_key="resolved"):
    return (v["fetch_id"], v["run_id"], v["chunk_id"], v[symbol_key], v["bar_ts"], *[v[m] for m in MEASURES])


def test_universe_select(spark, sf001, world):
    expected = Counter((run_id, pos, s) for run_id, syms in world["uni"].items() for pos, s in enumerate(syms))
    assert rows(universe.run_universes(spark, sf001)) == Counter({norm_row(k): n for k, n in expected.items()})


def norm_row(t):
    return tuple(norm(x) for x in t)


def test_symbols_distinct_and_chunks(spark, sf001, world):
    first = {}
    for run_id, syms in world["uni"].items():
        for pos, s in enumerate(syms):
            if s is not None:
                first.setdefault((run_id, s), pos)
    assert rows(universe.distinct_run_symbols(spark, sf001)) == Counter((k[0], k[1], p) for k, p in first.items())
    expected = Counter((k[0], k[1], rank, chunk) for k, (rank, chunk) in world["chunks"].items())
    assert rows(universe.request_chunks(spark, sf001)) == expected


def test_chunk_request(spark, sf001, world):
    expected = Counter((k[0], k[1], " ".join(s for _, s in sorted(v)), len(v)) for k, v in world["members"].items())
    assert rows(universe.chunk_request_strings(spark, sf001)) == expected


def test_requested_bars(spark, sf001, world):
    expected = Counter(norm_row(vrow(v)) for v in world["vendor"]
                       if v["resolved"] is not None
                       and world["chunks"].get((v["run_id"], v["resolved"]), (None, None))[1] == v["chunk_id"])
    assert rows(vendor.requested_vendor_rows(spark, sf001)) == expected


def test_latest_fetch(spark, sf001, world):
    best = {}
    for v in world["vendor"]:
        k = (v["run_id"], v["chunk_id"], v["resolved"])
        best[k] = max(best.get(k, -1), v["fetch_id"])
    expected = Counter(norm_row(vrow(v)) for v in world["vendor"]
                       if v["fetch_id"] == best[(v["run_id"], v["chunk_id"], v["resolved"])])
    assert rows(vendor.latest_fetch_rows(spark, sf001)) == expected


def test_tag_symbol_and_lookup(spark, sf001, world):
    flat = Counter(norm_row(vrow(v)) for v in world["vendor"] if v["shape"] == "flat")
    assert rows(vendor.tagged_flat_rows(spark, sf001)) == flat
    qzx = Counter(norm_row((v["fetch_id"], v["run_id"], v["bar_ts"], *[v[m] for m in MEASURES]))
                  for v in world["vendor"] if v["resolved"] == "QZX")
    assert rows(vendor.symbol_bars(spark, sf001)) == qzx


def test_union_records(spark, sf001, world):
    expected = Counter()
    for v in world["vendor"]:
        base = (v["fetch_id"], v["resolved"], v["bar_ts"], *[v[m] for m in MEASURES])
        if v["shape"] == "flat":
            expected[norm_row(base + ("flat",))] += 1
        elif not all(brute.missing(v[m]) for m in MEASURES):
            expected[norm_row(base + (None,))] += 1
    assert rows(vendor.union_of_series(spark, sf001)) == expected


def test_bar_fetch(spark, sf001, world):
    chunk_ids = set(world["members"])
    expected = Counter(
        norm_row((v["run_id"], v["chunk_id"], v["fetch_id"], v["resolved"], v["bar_ts"], *[v[m] for m in MEASURES]))
        for v in world["vendor"]
        if world["runs"][v["run_id"]]["api_name"] == "quotes_v1" and (v["run_id"], v["chunk_id"]) in chunk_ids)
    assert rows(vendor.fetched_bars(spark, sf001)) == expected


def missing_pairs(world):
    carried = {(v["run_id"], v["chunk_id"], v["resolved"]) for v in world["vendor"]}
    out = set()
    for (run_id, s), (rank, chunk) in world["chunks"].items():
        if world["runs"][run_id]["api_name"] == "quotes_v1" and (run_id, chunk, s) not in carried:
            out.add((run_id, chunk, s))
    return out


def test_missing_symbols(spark, sf001, world):
    assert rows(vendor.missing_requested(spark, sf001)) == Counter(missing_pairs(world))


def test_missing_frequency(spark, sf001, world):
    miss = missing_pairs(world)
    expected = Counter()
    for sym in {m[2] for m in miss}:
        req = {r for (r, s) in world["chunks"] if s == sym and world["runs"][r]["api_name"] == "quotes_v1"}
        mis = {m[0] for m in miss if m[2] == sym}
        last = max(world["runs"][r]["started_at"] for r in mis)
        expected[norm_row((sym, len(req), len(mis), last))] += 1
    assert rows(vendor.missing_frequency(spark, sf001)) == expected


def expected_snapshot(world):
    """{(run_id, symbol, bar_ts): (topic, measures)} by the publish rules."""
    out = {}
    months = {"1d": None, "5d": None, "1mo": 1}
    for run_id, run in world["runs"].items():
        if run["api_name"] != "quotes_v1":
            continue
        as_of = run["started_at"]
        if run["period"] == "1mo":
            y, m = (as_of.year, as_of.month - 1) if as_of.month > 1 else (as_of.year - 1, 12)
            import calendar
            day = min(as_of.day, calendar.monthrange(y, m)[1])
            start = as_of.replace(year=y, month=m, day=day)
        else:
            start = as_of - dt.timedelta(hours=24 if run["period"] == "1d" else 120)
        assert run["period"] in months
        rows_ = [v for v in world["vendor"] if v["run_id"] == run_id and v["resolved"] is not None
                 and world["chunks"].get((run_id, v["resolved"]), (None, None))[1] == v["chunk_id"]]
        best = {}
        for v in rows_:
            best[v["resolved"]] = max(best.get(v["resolved"], -1), v["fetch_id"])
        for v in rows_:
            if v["fetch_id"] != best[v["resolved"]] or not (start <= v["bar_ts"] < as_of):
                continue
            if all(brute.missing(v[m]) for m in MEASURES):
                continue
            out[(run_id, v["resolved"], v["bar_ts"])] = (run["topic"], as_of, tuple(v[m] for m in MEASURES))
    return out


def test_snapshot_publish(spark, sf001, world):
    expected = expected_snapshot(world)
    got = streams.published_snapshots(spark, sf001).collect()
    assert len(got) == len(expected)
    for r in got:
        topic, as_of, values = expected[(r["run_id"], r["symbol"], r["bar_ts"])]
        assert r["topic"] == topic
        msg = json.loads(bytes(r["value"]).decode("utf-8"))
        assert list(msg) == ["Open", "High", "Low", "Close", "Adj Close", "Volume", "symbol", "timestamp", "datetime"]
        for key, v in zip(["Open", "High", "Low", "Close", "Adj Close", "Volume"], values):
            if brute.missing(v):
                assert msg[key] is None
            elif key == "Volume":
                assert msg[key] == round(v)
            else:
                assert math.isclose(msg[key], v, rel_tol=0, abs_tol=0)
        assert msg["symbol"] == r["symbol"]
        assert msg["datetime"] == r["bar_ts"].strftime("%Y-%m-%dT%H:%M:%S") + "+00:00"
        assert abs(msg["timestamp"] - as_of.replace(tzinfo=dt.timezone.utc).timestamp()) < 1e-6


def test_publish_counts(spark, sf001, world):
    snap = expected_snapshot(world)
    sent = Counter((run_id, world["chunks"][(run_id, s)][1]) for (run_id, s, _) in snap)
    fetched = Counter((v["run_id"], v["chunk_id"]) for v in world["vendor"])
    expected = Counter((k[0], k[1], fetched.get(k, 0), sent.get(k, 0)) for k in world["members"]
                       if world["runs"][k[0]]["api_name"] == "quotes_v1")
    assert rows(vendor.chunk_counts(spark, sf001)) == expected
    per_run = Counter(k[0] for k in snap)
    miss = Counter(m[0] for m in missing_pairs(world))
    outcomes = Counter()
    for run_id, run in world["runs"].items():
        requested = len(brute.distinct_in_order(world["uni"][run_id]))
        ok = run["api_name"] == "quotes_v1"
        msgs = per_run.get(run_id, 0) if ok else 0
        outcome = ("unsupported_provider" if not ok else "empty_universe" if requested == 0
                   else "no_data" if msgs == 0 else "published")
        outcomes[(run_id, outcome, requested, miss.get(run_id, 0) if ok else 0, msgs)] += 1
    assert rows(vendor.outcomes(spark, sf001)) == outcomes


def test_publish_one_run(spark, sf001, world, tmp_path):
    """A scheduler call with one run's parameters and clock publishes the same messages as the batch job."""
    from quotelake.sources.topics import Transport, read_topics

    run = next(r for r in world["runs"].values() if r["api_name"] == "quotes_v1" and r["use_explicit"]
               and len(r["symbols"]) > 3)
    out = streams.publish_one_run(
        spark, run_id=run["run_id"], as_of=run["started_at"].strftime("%Y-%m-%d %H:%M:%S.%f"),
        period=run["period"], interval=run["interval"], batch_size=run["batch_size"], topic=run["topic"],
        vendor=read_table(spark, sf001, "vendor_responses"), transport=Transport.files(str(tmp_path / "topics")),
        outbox=str(tmp_path / "outbox"), symbols=list(run["symbols"]))
    expected = {k for k in expected_snapshot(world) if k[0] == run["run_id"]}
    got = {(r["run_id"], r["symbol"], r["bar_ts"]) for r in out.collect()}
    assert got == expected
    published = read_topics(spark, Transport.files(str(tmp_path / "topics")), [run["topic"]])
    assert published.count() == len(expected)
