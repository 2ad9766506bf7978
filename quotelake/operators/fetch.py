"""Bar fetching: one provider call per request chunk.

A provider turns chunk requests into long provider rows.  ``TableProvider``
answers from a table of recorded responses with one join on
(run_id, chunk_id).  ``RemoteProvider`` calls a user function once per chunk
inside ``mapInPandas``, so calls run on executors, in parallel across
partitions, and no bar passes through the driver.  Runs whose provider is not
registered are not fetched and are reported as failed.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.operators.universe import RUN_COLUMNS, chunk_requests, chunks_of_runs
from quotelake.operators.vendor import resolve_symbols
from quotelake.schemas import MEASURES, PROVIDER_BAR_SCHEMA
from quotelake.session import write_once

FETCHED_COLUMNS = ["run_id", "chunk_id", "fetch_id", "symbol", "bar_ts", *MEASURES]


@dataclass
class FetchResult:
    bars: DataFrame
    report: DataFrame


class TableProvider:
    """Answers each chunk with the recorded provider rows of that run and chunk (all fetches, repeats kept)."""

    name = "quotes_v1"

    def __init__(self, responses: DataFrame):
        self.responses = responses

    def fetch(self, requests: DataFrame, chunks: DataFrame) -> DataFrame:
        rows = self.responses.join(requests.select("run_id", "chunk_id"), ["run_id", "chunk_id"], "left_semi")
        return resolve_symbols(rows, chunks).select(*FETCHED_COLUMNS)


REMOTE_RESULT_SCHEMA = T.StructType(
    [T.StructField("run_id", T.LongType()), T.StructField("chunk_id", T.IntegerType()),
     T.StructField("attempts", T.IntegerType()), T.StructField("error", T.StringType())]
    + list(PROVIDER_BAR_SCHEMA.fields))


def _call_chunks(call: Callable[[dict], pd.DataFrame], retries: int, backoff: float):
    columns = [f.name for f in REMOTE_RESULT_SCHEMA.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request in batch.to_dict("records"):
                error, answer, attempt = None, None, 0
                while attempt <= retries:
                    attempt += 1
                    try:
                        answer = call(request)
                        error = None
                        break
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                        time.sleep(backoff * attempt)
                if answer is None or len(answer) == 0:
                    row = {c: None for c in columns}
                    row.update(run_id=request["run_id"], chunk_id=request["chunk_id"], attempts=attempt, error=error)
                    yield pd.DataFrame([row], columns=columns)
                    continue
                out = answer.reindex(columns=[f.name for f in PROVIDER_BAR_SCHEMA.fields])
                out.insert(0, "error", None)
                out.insert(0, "attempts", attempt)
                out.insert(0, "chunk_id", request["chunk_id"])
                out.insert(0, "run_id", request["run_id"])
                yield out[columns]
    return run


@dataclass
class RemoteProvider:
    """Calls ``call(request) -> pandas.DataFrame`` once per chunk on the executors.

    ``request`` holds run_id, chunk_id, request (space-joined symbols),
    symbols, period, interval and started_at.  The answer is long form with
    the columns of ``PROVIDER_BAR_SCHEMA``; a missing ``symbol`` means the
    chunk's symbol if it asked for only one, and stays missing otherwise.
    Failed calls are retried ``retries`` times and then reported as a row with
    ``error`` set.  The answers are written once, so however often they are
    used, each chunk is called no more.  A NaN in an answer arrives as null
    (pandas and Arrow do not keep the difference); both mean a missing measure.
    """

    call: Callable[[dict], pd.DataFrame]
    name: str = "quotes_v1"
    parallelism: int | None = None
    retries: int = 2
    backoff: float = 0.5

    def fetch(self, requests: DataFrame, chunks: DataFrame) -> DataFrame:
        spark = requests.sparkSession
        n = self.parallelism or spark.sparkContext.defaultParallelism
        answers = write_once(spark, requests.repartition(n).mapInPandas(
            _call_chunks(self.call, self.retries, self.backoff), REMOTE_RESULT_SCHEMA), "provider-answers")
        only = requests.where(F.size("symbols") == 1).select("run_id", "chunk_id", F.col("symbols")[0].alias("_only"))
        answered = F.col("error").isNull() & F.col("bar_ts").isNotNull()
        return (answers.join(only, ["run_id", "chunk_id"], "left")
                .withColumn("symbol", F.coalesce("symbol", F.when(answered, F.col("_only")))).drop("_only"))


class CallLogProvider:
    """Replays a log of provider calls: each chunk gets the answer of its first successful call.

    ``calls`` has a row per call (run_id, chunk_id, attempt, call_id, fetch_id, error) and
    ``responses`` the rows that the calls brought. The result has the same columns
    as a remote provider's, an error row for a chunk whose calls all failed or that was never called.
    """

    name = "quotes_v1"

    def __init__(self, calls: DataFrame, responses: DataFrame):
        self.calls, self.responses = calls, responses

    def fetch(self, requests: DataFrame, chunks: DataFrame) -> DataFrame:
        order = F.struct("attempt", "call_id")
        good = F.col("error").isNull()
        first = self.calls.groupBy("run_id", "chunk_id").agg(
            F.min(F.when(good, order)).alias("_first"), F.min_by("fetch_id", F.when(good, order)).alias("fetch_id"),
            F.max_by("error", F.when(~good, order)).alias("_error"), F.count("*").alias("_calls"))
        # A chunk is called until one call succeeds, so calls after that are not counted.
        used = (self.calls.join(first.select("run_id", "chunk_id", "_first"), ["run_id", "chunk_id"])
                .where(F.col("_first").isNull() | (order <= F.col("_first"))).groupBy("run_id", "chunk_id").agg(F.count("*").cast("int").alias("attempts")))
        outcome = (requests.select("run_id", "chunk_id", "symbols").join(first, ["run_id", "chunk_id"], "left").join(used, ["run_id", "chunk_id"], "left")
                   .withColumn("error", F.when(F.col("_calls").isNull(), "no call was logged").when(F.col("_first").isNull(), F.col("_error"))))
        rows = self.responses.select("run_id", "chunk_id", "fetch_id", "shape", "symbol", "bar_ts", *MEASURES)
        flat = F.col("shape") == "flat"
        only = F.when(F.size("symbols") == 1, F.col("symbols")[0])
        return (outcome.join(rows, ["run_id", "chunk_id", "fetch_id"], "left")
                .select("run_id", "chunk_id", F.coalesce("attempts", F.lit(0)).alias("attempts"), "error",
                        F.when(flat, only).otherwise(F.col("symbol")).alias("symbol"), "bar_ts", *MEASURES))


def chunk_request_rows(runs: DataFrame, page_symbols: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Chunks and their request rows (with symbols and run parameters) for supported runs."""
    chunks = chunks_of_runs(runs, page_symbols)
    requests = chunk_requests(chunks)
    symbols = (chunks.groupBy("run_id", "chunk_id")
               .agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "symbol"))), lambda x: x["symbol"])
                    .alias("symbols")))
    params = chunks.select(*RUN_COLUMNS).distinct()
    req = (requests.join(symbols, ["run_id", "chunk_id"]).join(params, "run_id")
           .select("run_id", "chunk_id", "request", "symbols", "period", "interval", "started_at", "api_name"))
    return chunks, req


def fetch_bars(runs: DataFrame, page_symbols: DataFrame, providers) -> FetchResult:
    """Fetch bars for every run with a registered provider; other runs are reported as failed.

    ``providers`` is one provider or a list; each serves the runs whose
    ``api_name`` equals its ``name``.
    """
    providers = list(providers) if isinstance(providers, (list, tuple)) else [providers]
    names = [p.name for p in providers]
    parts = []
    for provider in providers:
        chunks, requests = chunk_request_rows(runs.where(F.col("api_name") == provider.name), page_symbols)
        parts.append(provider.fetch(requests, chunks))
    bars = parts[0]
    for p in parts[1:]:
        bars = bars.unionByName(p, allowMissingColumns=True)
    supported = F.col("api_name").isin(*names)
    report = runs.select("run_id", "api_name",
                         F.when(supported, "fetched").otherwise("failed").alias("status"),
                         F.when(~supported, F.concat(F.lit("unsupported provider "), F.col("api_name"))).alias("reason"))
    return FetchResult(bars, report)


class ProviderError(RuntimeError):
    """A run could not get its bars."""


def run_report(runs: DataFrame, result: FetchResult) -> DataFrame:
    """Per run: ``fetched`` or ``failed`` with the whole reason.

    A run fails if its provider is unsupported or if any of its chunks has no successful call.
    """
    errors = (result.bars.where(F.col("error").isNotNull()).groupBy("run_id")
              .agg(F.array_join(F.array_sort(F.collect_set(F.concat(F.lit("chunk "), F.col("chunk_id"), F.lit(": "), F.col("error")))), "\n").alias("_error")))
    reason = F.coalesce("reason", "_error")
    return (result.report.join(errors, "run_id", "left")
            .select("run_id", "api_name", F.when(reason.isNull(), "fetched").otherwise("failed").alias("status"), reason.alias("reason")))
