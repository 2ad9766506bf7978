"""Universe, chunk and request rules on small made-up runs."""

import datetime as dt

from quotelake.operators.universe import chunk_requests, chunks_of_runs, distinct_symbols, universe_entries

RUNS = "run_id bigint, started_at timestamp, api_name string, topic string, period string, interval string, " \
       "batch_size int, use_explicit boolean, symbols array<string>, page_id bigint"


def runs(spark, rows):
    t = dt.datetime(2024, 3, 4, 15, 0)
    return spark.createDataFrame([(i, t, "quotes_v1", "bars-live", "1d", "60m", b, True, s, None)
                                  for i, (b, s) in enumerate(rows)], RUNS)


def pages(spark):
    return spark.createDataFrame([], "page_id bigint, pos int, symbol string")


def test_requests_and_chunks(spark):
    df = runs(spark, [(2, ["CLICK", "VIEW", "CLICK", "PURCHASE", "NODATA", "ERROR", "VIEW"]),
                      (50, ["ABC", "abc", " ABC", "BRK.B"]),
                      (3, [])])
    reqs = {(r["run_id"], r["chunk_id"]): (r["request"], r["n_symbols"])
            for r in chunk_requests(chunks_of_runs(df, pages(spark))).collect()}
    assert reqs == {(0, 0): ("CLICK VIEW", 2), (0, 1): ("PURCHASE NODATA", 2), (0, 2): ("ERROR", 1),
                    (1, 0): ("ABC abc  ABC BRK.B", 4)}


def test_first_positions_keep_first_seen_order(spark):
    df = runs(spark, [(2, ["B", "A", "B", None, "C", "A"])])
    got = sorted((r["first_pos"], r["symbol"]) for r in distinct_symbols(universe_entries(df, pages(spark))).collect())
    assert got == [(0, "B"), (1, "A"), (4, "C")]
