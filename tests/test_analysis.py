"""Jobs over landed bars, trades and provider calls, against plain-Python versions of the same rules."""

import datetime as dt
import math
import re
from collections import defaultdict

import pytest

from quotelake.operators.messages import BAR_TOPICS, keyed_observations, of_topics
from quotelake.operators.pages import html_table_extract
from quotelake.plans import analysis, provider, ticks
from quotelake.plans.universe import run_chunks
from quotelake.sources.stores import object_store_options
from quotelake.sources.tables import read_table

HOUR = dt.timedelta(hours=1)


def order(r):
    """Rank of an observation of one bar; nulls are least."""
    return tuple((x is not None, x) for x in (r.ingest_ts, r.broker_ts, r.topic, r.partition, r.offset))


@pytest.fixture(scope="module")
def world(spark, sf0001):
    observations = keyed_observations(of_topics(read_table(spark, sf0001, "topic_messages"), BAR_TOPICS)).collect()
    latest = {}
    for r in observations:
        if (key := (r.symbol, r.bar_ts)) not in latest or order(r) > order(latest[key]):
            latest[key] = r
    trades = [r for r in ticks.deduplicated_ticks(spark, sf0001).collect() if r.price is not None]
    return {"observations": observations, "latest": latest, "trades": trades}


def near(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9))


def test_trades_know_only_earlier_observations(spark, sf0001, world):
    by_symbol = defaultdict(list)
    for r in world["observations"]:
        if r.close is not None and r.ingest_ts is not None:
            by_symbol[r.symbol].append(r)
    found = {r.trade_id: r for r in analysis.trades_with_known_bar(spark, sf0001).collect()}
    assert len(found) == len(world["trades"])
    known = 0
    for t in world["trades"]:
        best = max((r for r in by_symbol[t.ticker] if r.ingest_ts <= t.ts), key=lambda r: (r.bar_ts, order(r)), default=None)
        r = found[t.trade_id]
        known += best is not None
        assert (r.ticker, r.ts, r.price) == (t.ticker, t.ts, t.price)
        assert (r.bar_ts, r.ingest_ts, r.known_close) == ((best.bar_ts, best.ingest_ts, best.close) if best else (None, None, None))
        assert near(r.ratio, t.price / best.close if best and best.close else None)
    assert known > 50


def test_bars_meet_the_trades_of_their_hour(spark, sf0001, world):
    found = {(r.symbol, r.bar_ts): r for r in analysis.bars_against_trades(spark, sf0001).collect()}
    assert found.keys() == world["latest"].keys()
    by_ticker = defaultdict(list)
    for t in world["trades"]:
        by_ticker[t.ticker].append(t)
    for key, bar in world["latest"].items():
        own = [t for t in by_ticker[bar.symbol] if bar.bar_ts <= t.ts < bar.bar_ts + HOUR]
        outside = sum((bar.low is not None and t.price < bar.low) or (bar.high is not None and t.price > bar.high) for t in own)
        last = max(own, key=lambda t: (t.ts, t.trade_id)).price if own else None
        r = found[key]
        assert (r.trades, r.outside, r.trade_close, r.trade_volume) == (len(own), outside, last, sum(t.size or 0 for t in own))
        assert near(r.close_ratio, last / bar.close if own and bar.close else None)


def test_gaps_cover_exactly_the_missing_bars(spark, sf0001, world):
    listings = read_table(spark, sf0001, "listings").collect()
    landed = {key for key in world["latest"] if key[0] in {r.symbol for r in listings}}
    times = sorted({t for _, t in landed})
    expected = set()
    for symbol in {r.symbol for r in listings}:
        own = [r for r in listings if r.symbol == symbol]
        gap = []
        for t in [*times, None]:
            due = t and any(r.listed_on <= t.date() and (r.delisted_on is None or r.delisted_on > t.date()) for r in own)
            if due and (symbol, t) not in landed:
                gap.append(t)
            elif gap:
                expected.add((symbol, gap[0], gap[-1], len(gap)))
                gap = []
    assert {tuple(r) for r in analysis.bar_gaps(spark, sf0001).collect()} == expected


def test_list_returns(spark, sf0001, world):
    closes = defaultdict(dict)
    for (symbol, at), r in sorted(world["latest"].items()):
        if r.close is not None and r.close > 0:
            closes[symbol][at.date()] = r.close
    weights = defaultdict(dict)
    for r in html_table_extract(read_table(spark, sf0001, "index_pages")).orderBy("page_id", "row_no").collect():
        if r.cells.get("Symbol") and re.fullmatch(r"(\d+(\.\d+)?|\.\d+)%", r.cells.get("Weight") or ""):
            weights[r.page_id].setdefault(r.cells["Symbol"], float(r.cells["Weight"][:-1]))
    expected = defaultdict(list)
    for page, members in weights.items():
        for symbol, weight in members.items():
            days = sorted(closes.get(symbol, {}))
            for before, day in zip(days, days[1:]):
                expected[page, day].append((weight, closes[symbol][day] / closes[symbol][before] - 1))
    found = {(r.page_id, r.day): r for r in analysis.list_returns(spark, sf0001).collect()}
    assert found.keys() == expected.keys()
    for key, parts in expected.items():
        total = sum(w for w, _ in parts)
        assert found[key].members == len(parts)
        assert near(found[key].weighted_return, sum(w * g for w, g in parts) / total if total else None) or abs(found[key].weighted_return) < 1e-9


def test_call_report_and_flow_to_the_lake(spark, sf0001):
    calls, responses = (read_table(spark, sf0001, t).collect() for t in ("provider_calls", "vendor_responses"))
    runs = {r.run_id: r for r in read_table(spark, sf0001, "publish_runs").collect()}
    chunks = defaultdict(set)
    for r in run_chunks(spark, sf0001, supported_only=True).collect():
        chunks[r.run_id, r.chunk_id].add(r.symbol)
    log, rows = defaultdict(list), defaultdict(list)
    for c in sorted(calls, key=lambda c: (c.attempt, c.call_id)):
        log[c.run_id, c.chunk_id].append(c)
    for r in responses:
        rows[r.run_id, r.chunk_id, r.fetch_id].append(r)
    found = {(r.run_id, r.chunk_id): tuple(r)[2:] for r in provider.call_report(spark, sf0001).collect()}
    assert found.keys() == chunks.keys() | log.keys()
    for key, report in found.items():
        own, errors = log[key], [c.error for c in log[key] if c.error is not None]
        n = sum(len(rows[*key, c.fetch_id]) for c in own if c.error is None)
        outcome = "not_called" if not own else "failed" if len(errors) == len(own) else "ok" if n else "empty"
        assert report == (outcome, len(own), len(errors), n, errors[-1] if errors else None)
    lookback = {"1d": 1, "5d": 5}
    expected = set()
    for run_id in {k[0] for k in chunks}:
        own = [k for k in chunks if k[0] == run_id]
        first = {k: next((c for c in log[k] if c.error is None), None) for k in own}
        if None in first.values():
            continue
        run = runs[run_id]
        start = run.started_at - dt.timedelta(days=lookback[run.period]) if run.period in lookback else run.started_at.replace(month=run.started_at.month - 1, day=min(run.started_at.day, 29))
        for k in own:
            for r in rows[*k, first[k].fetch_id]:
                symbol = r.symbol if r.shape == "wide" else next(iter(chunks[k])) if len(chunks[k]) == 1 else None
                measures = [None if x is None or math.isnan(x) else x for x in (r.open, r.high, r.low, r.close, r.adj_close, r.volume)]
                if symbol in chunks[k] and start <= r.bar_ts < run.started_at and any(x is not None for x in measures):
                    expected.add((run_id, symbol, r.bar_ts, *measures))
    landed = provider.provider_to_lake(spark, sf0001).collect()
    assert sorted((r.symbol, r.bar_ts, r.close or 0) for r in landed) == sorted((x[1], x[2], x[6] or 0) for x in expected)
    assert {(r.symbol, r.ingest_ts) for r in landed} == {(x[1], runs[x[0]].started_at) for x in expected}


def test_object_store_options():
    options = object_store_options("http://store:9000", "id", "word")
    assert options["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000" and options["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert options["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false" and options["spark.hadoop.fs.s3a.access.key"] == "id"
    assert "spark.hadoop.fs.s3a.secret.key" not in object_store_options("https://store", path_style=False)
