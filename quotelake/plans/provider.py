"""Jobs that fetch from a provider: the whole flow to the lake, and how the calls went."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions.codec import bar_message, typed_bar_columns
from quotelake.functions.measures import finite_or_null
from quotelake.functions.timefmt import lookback_start
from quotelake.operators.fetch import CallLogProvider, fetch_bars, run_report
from quotelake.operators.universe import RUN_DEFAULTS, supported_runs, with_defaults
from quotelake.operators.vendor import drop_empty_bars, period_rows
from quotelake.plans.analysis import bar_gaps, daily_gaps
from quotelake.plans.universe import _read, page_symbol_table, run_chunks
from quotelake.schemas import MEASURES
from quotelake.session import job_folder, write_once
from quotelake.sources.topics import Transport, publish
from quotelake.streaming.jobs import LakeStream
from quotelake.streaming.lake import read_lake


@dataclass
class Answers:
    """What the provider's log answers for every run: ``runs``, their ``chunks``, the fetched ``bars`` and a ``report`` per run."""

    runs: DataFrame
    chunks: DataFrame
    bars: DataFrame
    report: DataFrame

    def published(self) -> DataFrame:
        """One row per distinct bar that a run asked for and got within its period, of runs that got all their chunks."""
        fetched = self.report.where(F.col("status") == "fetched").select("run_id")
        asked = self.chunks.select("run_id", "chunk_id", "symbol")
        clocks = self.runs.join(fetched, "run_id").select("run_id", "started_at", "period", "interval", "topic")
        answered = self.bars.where(F.col("error").isNull())
        rows = drop_empty_bars(period_rows(answered.join(asked, ["run_id", "chunk_id", "symbol"]).join(clocks, "run_id")))
        return rows.select("run_id", "topic", "interval", "started_at", "symbol", "bar_ts", *MEASURES).distinct()


def recorded_answers(spark: SparkSession, tables_dir: str) -> Answers:
    """Replay the provider's log for every run; the answers are written once."""
    runs = with_defaults(_read(spark, tables_dir, "publish_runs"))
    provider = CallLogProvider(_read(spark, tables_dir, "provider_calls"), _read(spark, tables_dir, "vendor_responses"))
    result = fetch_bars(runs, page_symbol_table(spark, tables_dir), provider)
    result.bars = write_once(spark, result.bars, "answers")
    report = write_once(spark, run_report(runs, result), "run-report")
    return Answers(runs, supported_runs(run_chunks(spark, tables_dir)), result.bars, report)


def messages(bars: DataFrame) -> DataFrame:
    """Published bars as ``topic`` and ``value``."""
    whole = F.when(F.col("volume") == F.floor("volume"), F.col("volume"))
    return bars.select("topic", bar_message(F.col("open"), F.col("high"), F.col("low"), F.col("close"), F.col("adj_close"),
                                            whole, F.col("symbol"), F.col("started_at"), F.col("bar_ts")).alias("value"))


def provider_to_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch every run's bars, publish them to the runs' topics, land them and read the typed lake back.

    A run with a chunk that no call answered publishes nothing. Which runs failed, and why,
    is written as ``runs`` beside the lake.
    """
    work = job_folder(spark, "provider-to-lake")
    answers = recorded_answers(spark, tables_dir)
    answers.report.write.parquet(f"{work}/runs")
    topics = Transport.files(f"{work}/topics")
    publish(messages(answers.published()), topics)
    LakeStream(spark, topics, None, f"{work}/lake", f"{work}/checkpoint").drain()
    return read_lake(spark, f"{work}/lake", "parquet").select(*typed_bar_columns())


BACKFILL_TOPIC = "bars-backfill"


def fill_gaps(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Publish and land the missing hourly bars that the provider's answers have; returns those landed by this call.

    ``work`` keeps the topic, the lake and its checkpoint. Called again with the same
    folder, it fills only what is still missing. The ranges that no answer covers are written to
    ``still-missing`` there. Of several answers for a bar, that of the latest run counts.
    """
    work = work or job_folder(spark, "backfill")
    landed = write_once(spark, read_lake(spark, f"{work}/lake", "parquet").select(*typed_bar_columns()), "filled-before")
    times, gaps = daily_gaps(spark, tables_dir, landed)
    offered = recorded_answers(spark, tables_dir).published().where(F.col("interval") == RUN_DEFAULTS["interval"])
    cleaned = [finite_or_null(F.col(c)).alias(c) for c in ("open", "high", "low", "close")]
    whole = F.when(F.col("volume") == F.floor("volume"), F.col("volume")).alias("volume")
    best = F.max(F.struct("started_at", *cleaned, whole)).alias("bar")
    fill = (offered.join(times, "bar_ts").join(gaps.toDF("symbol", "day", "first", "last"), ["symbol", "day"]).where("n between first and last")
            .select("symbol", "bar_ts", "started_at", "open", "high", "low", "close", "volume").groupBy("symbol", "bar_ts").agg(best)
            .select(F.lit(BACKFILL_TOPIC).alias("topic"), "symbol", "bar_ts", "bar.*", F.lit(None).cast("double").alias("adj_close")))
    topic = Transport.files(f"{work}/topic")
    publish(messages(fill), topic)
    LakeStream(spark, topic, None, f"{work}/lake", f"{work}/checkpoint").drain()
    now = read_lake(spark, f"{work}/lake", "parquet").select(*typed_bar_columns())
    bar_gaps(spark, tables_dir, now).write.mode("overwrite").parquet(f"{work}/still-missing")
    return now.join(landed, ["symbol", "bar_ts"], "left_anti")


#: A run of letters, digits, dots, underscores and hyphens with a digit in it: an id, a number or an address.
VARYING_WORD = r"(?<![A-Za-z0-9._-])[A-Za-z._-]*+[0-9][A-Za-z0-9._-]*+"


def failures_by_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kinds of provider error that made runs fail, with the listed bars that those runs alone should have brought.

    Errors that differ only in ids and numbers are one kind. A bar is missing if other
    symbols of the same bar width have that time, but no run ever published it.
    """
    answers = recorded_answers(spark, tables_dir)
    order = F.struct("attempt", "call_id")
    broken = (_read(spark, tables_dir, "provider_calls").groupBy("run_id", "chunk_id")
              .agg(F.max_by("error", order).alias("error"), F.count_if(F.col("error").isNull()).alias("good")).where("good = 0")
              .join(answers.chunks.select("run_id", "chunk_id").distinct(), ["run_id", "chunk_id"])
              .select("run_id", "chunk_id", F.regexp_replace("error", VARYING_WORD, "#").alias("kind")))
    published = write_once(spark, answers.published().select("interval", "symbol", "bar_ts").distinct(), "published-bars")
    listed = _read(spark, tables_dir, "listings").select("symbol").distinct()
    begin = F.coalesce(lookback_start(F.col("started_at"), F.col("period")), F.lit("0001-01-01").cast("timestamp"))
    wanted = (broken.select("kind", "run_id").distinct()
              .join(answers.runs.select("run_id", "interval", begin.alias("begin"), F.col("started_at").alias("end")), "run_id")
              .join(answers.chunks.select("run_id", "symbol").distinct().join(listed, "symbol", "left_semi"), "run_id"))
    # Runs ask for overlapping periods, which are joined before they meet the bar times.
    names = ["kind", "interval", "symbol"]
    by_begin = Window.partitionBy(*names).orderBy("begin", "end")
    apart = F.coalesce(F.col("begin") > F.max("end").over(by_begin.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    periods = (wanted.withColumn("apart", apart.cast("int")).withColumn("period", F.sum("apart").over(by_begin.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy(*names, "period").agg(F.min("begin").alias("begin"), F.max("end").alias("end")))
    missing = (periods.join(published.select("interval", "bar_ts").distinct(), "interval").where("bar_ts >= begin and bar_ts < end")
               .join(published, ["interval", "symbol", "bar_ts"], "left_anti").groupBy("kind").agg(F.count("*").alias("missing_bars")))
    return (broken.groupBy("kind").agg(F.count_distinct("run_id").alias("failed_runs"), F.count("*").alias("failed_chunks")).join(missing, "kind", "left")
            .select("kind", "failed_runs", "failed_chunks", F.coalesce("missing_bars", F.lit(0)).alias("missing_bars")))


def call_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and chunk: outcome, number of calls, failures, rows of successful calls and the last error."""
    calls = _read(spark, tables_dir, "provider_calls")
    failed = F.col("error").isNotNull()
    logged = calls.groupBy("run_id", "chunk_id").agg(
        F.count("*").alias("attempts"), F.count_if(failed).alias("failed"),
        F.max_by("error", F.when(failed, F.struct("attempt", "call_id"))).alias("last_error"))
    answers = calls.where(~failed).select("run_id", "chunk_id", "fetch_id")
    rows = (_read(spark, tables_dir, "vendor_responses").select("run_id", "chunk_id", "fetch_id")
            .join(answers, ["run_id", "chunk_id", "fetch_id"]).groupBy("run_id", "chunk_id").agg(F.count("*").alias("rows")))
    chunks = run_chunks(spark, tables_dir, supported_only=True).select("run_id", "chunk_id").distinct()
    attempts, failures, brought = (F.coalesce(c, F.lit(0)) for c in ("attempts", "failed", "rows"))
    outcome = (F.when(attempts == 0, "not_called").when(attempts == failures, "failed").when(brought == 0, "empty").otherwise("ok"))
    return (chunks.join(logged, ["run_id", "chunk_id"], "full").join(rows, ["run_id", "chunk_id"], "left")
            .select("run_id", "chunk_id", outcome.alias("outcome"), attempts.alias("attempts"), failures.alias("failed"), brought.alias("rows"), "last_error"))
