"""Publishing one run from a provider, and output tables that must not lose days."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotelake.operators.fetch import ProviderError, RemoteProvider
from quotelake.operators.vendor import slotted_wide_to_long
from quotelake.plans.streams import publish_one_run
from quotelake.sources.topics import Transport, read_topics


def answers(folder, fail=()):
    """A made-up provider that notes each call as a file; it leaves out the symbol if one was asked for."""

    def call(request):
        names = request["request"].split(" ")
        with open(os.path.join(folder, f"{request['chunk_id']}-{len(os.listdir(folder))}"), "w"):
            pass
        if set(names) & set(fail):
            raise ValueError("out of order: " + "x" * 600)
        return pd.DataFrame([{"symbol": n if len(names) > 1 else None, "bar_ts": pd.Timestamp("2024-03-04 14:00:00"), "open": 1.0, "high": 2.0,
                              "low": 1.0, "close": 1.5, "adj_close": 1.5, "volume": 10.0} for n in names])

    return call


def test_provider_is_called_once_per_chunk(spark, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()
    topics = Transport.files(str(tmp_path / "topics"))
    args = {"as_of": "2024-03-04 16:00:00", "batch_size": 2, "symbols": ["A", "B", "C"], "transport": topics}
    sent = publish_one_run(spark, run_id=1, provider=RemoteProvider(answers(str(calls))), outbox=str(tmp_path / "out"), **args)
    assert sorted(r.symbol for r in sent.collect()) == ["A", "B", "C"] and read_topics(spark, topics).count() == 3
    assert len(os.listdir(calls)) == 2
    with pytest.raises(ProviderError, match="chunk 1: ValueError: out of order: x{600}"):
        publish_one_run(spark, run_id=2, provider=RemoteProvider(answers(str(calls), fail=["C"]), retries=1, backoff=0), outbox=str(tmp_path / "out2"), **args)
    with pytest.raises(ProviderError, match="unsupported provider other"):
        publish_one_run(spark, run_id=3, api_name="other", vendor=spark.range(1), outbox=str(tmp_path / "out3"), **args)
    assert read_topics(spark, topics).count() == 3


def test_more_symbols_than_column_groups_raises(spark):
    wide = spark.createDataFrame([(1, "t", ["A", "B"], 1.0)], "fetch_id long, bar_ts string, symbols array<string>, `0|open` double")
    with pytest.raises(Exception, match="more symbols than the 1 column groups"):
        slotted_wide_to_long(wide, fields=["open"]).collect()
