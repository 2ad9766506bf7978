"""Questions that analysts ask of the landed bars, together with trades, listings and constituents lists."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.operators.bars import latest_trades
from quotelake.operators.messages import BAR_TOPICS, keyed_observations, latest_observations, of_topics, typed_bars
from quotelake.operators.pages import html_table_extract, page_symbols
from quotelake.operators.universe import RUN_DEFAULTS
from quotelake.session import job_folder, use_utc, write_once
from quotelake.sources.tables import read_table
from quotelake.streaming.lake import read_since, write_by_date


DATED_BAR_SCHEMA = ("topic string, partition int, offset bigint, broker_ts timestamp, symbol string, bar_ts timestamp, "
                    "open double, high double, low double, close double, volume bigint, ingest_ts timestamp")


def _observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return keyed_observations(of_topics(read_table(spark, tables_dir, "topic_messages"), BAR_TOPICS))


def _trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_trades(read_table(spark, tables_dir, "ticks"), ["ticker", "ts", "price", "size"]).where(F.col("price").isNotNull())


def lake_range(spark: SparkSession, tables_dir: str, symbol: str = "qzx",
               start: str = "2024-03-11 00:00:00", end: str = "2024-03-16 00:00:00") -> DataFrame:
    """One symbol's latest bars within a bar-time range, from a lake of all bar records by ingest date.

    No bar lands before it starts, so only ingest dates from the range's first day on are opened.
    """
    use_utc(spark)
    lake = f"{job_folder(spark, 'dated-lake')}/bars"
    records = of_topics(read_table(spark, tables_dir, "topic_messages"), BAR_TOPICS).withColumnRenamed("timestamp", "broker_ts")
    write_by_date(typed_bars(records, extra=["broker_ts"]), lake, F.to_date("broker_ts"), ["symbol", "bar_ts"])
    return range_in_lake(spark, lake, symbol, start, end)


def range_in_lake(spark: SparkSession, lake: str, symbol: str, start: str, end: str) -> DataFrame:
    """The lookup itself, over typed bar records landed in either folder layout."""
    rows = read_since(spark, lake, start[:10], DATED_BAR_SCHEMA)
    wanted = rows.where((F.col("symbol") == symbol.upper()) & (F.col("bar_ts") >= F.lit(start).cast("timestamp")) & (F.col("bar_ts") < F.lit(end).cast("timestamp")))
    return latest_observations(wanted)


def bars_against_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed hourly bar beside the trades of its hour: how many, how many outside its range, their last price and volume.

    A bar may start at any minute, so it meets the trades of the two clock hours it touches;
    the join is on ticker and clock hour, which spreads a busy ticker over many tasks.
    """
    bars = latest_observations(_observations(spark, tables_dir), count=False)
    hours = F.array_distinct(F.array(F.date_trunc("hour", "bar_ts"), F.date_trunc("hour", F.col("bar_ts") + F.expr("INTERVAL 59 MINUTES 59.999999 SECONDS"))))
    spread = bars.select("symbol", "bar_ts", "low", "high", F.explode(hours).alias("hour"))
    trades = _trades(spark, tables_dir).withColumn("hour", F.date_trunc("hour", "ts")).withColumnRenamed("ticker", "symbol")
    outside = F.coalesce(F.col("price") < F.col("low"), F.lit(False)) | F.coalesce(F.col("price") > F.col("high"), F.lit(False))
    met = (spread.join(trades, ["symbol", "hour"]).where((F.col("ts") >= F.col("bar_ts")) & (F.col("ts") < F.col("bar_ts") + F.expr("INTERVAL 1 HOUR")))
           .groupBy("symbol", "bar_ts").agg(F.count("*").alias("trades"), F.count_if(outside).alias("outside"),
                                            F.max_by("price", F.struct("ts", "trade_id")).alias("trade_close"), F.sum("size").alias("trade_volume")))
    none = F.lit(0).cast("long")
    return bars.join(met, ["symbol", "bar_ts"], "left").select(
        "symbol", "bar_ts", "close", "volume", F.coalesce("trades", none).alias("trades"), F.coalesce("outside", none).alias("outside"), "trade_close",
        F.coalesce("trade_volume", none).alias("trade_volume"), F.when(F.col("close") != 0, F.col("trade_close") / F.col("close")).alias("close_ratio"))


def trades_with_known_bar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trade with the newest bar already ingested when it happened, for backtests that never look ahead.

    The best observation so far is a running maximum by time. It runs within a ticker's day,
    and starts from the best of all days before, so a busy ticker is never one task.
    """
    order = ["bar_ts", "ingest_ts", "broker_ts", "topic", "partition", "offset"]
    known = _observations(spark, tables_dir).where("close is not null and ingest_ts is not null")
    observations = known.select(F.col("symbol").alias("ticker"), F.col("ingest_ts").alias("at"), F.lit(0).alias("kind"), F.struct(*order, "close").alias("seen"))
    trades = _trades(spark, tables_dir).select("ticker", F.col("ts").alias("at"), F.lit(1).alias("kind"), "trade_id", "price")
    both = observations.unionByName(trades, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    before = Window.partitionBy("ticker").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = both.groupBy("ticker", "day").agg(F.max("seen").alias("best")).select("ticker", "day", F.max("best").over(before).alias("earlier"))
    so_far = Window.partitionBy("ticker", "day").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    best = F.greatest("today", "earlier")
    return (both.withColumn("today", F.max("seen").over(so_far)).where("kind = 1").join(earlier, ["ticker", "day"]).withColumn("best", best)
            .select("trade_id", "ticker", F.col("at").alias("ts"), "price", "best.bar_ts", "best.ingest_ts", F.col("best.close").alias("known_close"),
                    F.when(F.col("best.close") != 0, F.col("price") / F.col("best.close")).alias("ratio")))


def _daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gain of each symbol's last close of a day over that of the day before it that has one (``since``)."""
    closes = (latest_observations(_observations(spark, tables_dir), count=False).where("close > 0")
              .groupBy("symbol", F.to_date("bar_ts").alias("day")).agg(F.max_by("close", "bar_ts").alias("close")))
    by_day = Window.partitionBy("symbol").orderBy("day")
    return (closes.withColumn("gain", F.col("close") / F.lag("close").over(by_day) - 1).withColumn("since", F.lag("day").over(by_day))
            .where("gain is not null").select("symbol", "day", "since", "gain"))


def list_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted daily return of each constituents list, over the members that have one that day."""
    weight = F.regexp_extract(F.col("cells")["Weight"], r"^(\d+(?:\.\d+)?|\.\d+)%$", 1)
    members = (html_table_extract(read_table(spark, tables_dir, "index_pages"))
               .select("page_id", "row_no", F.col("cells")["Symbol"].alias("symbol"), weight.alias("weight")).where("symbol <> '' and weight <> ''")
               .groupBy("page_id", "symbol").agg(F.min_by(F.col("weight").cast("double"), "row_no").alias("weight")))
    total = F.sum("weight")
    return (members.join(_daily_returns(spark, tables_dir), "symbol").groupBy("page_id", "day")
            .agg(F.count("*").alias("members"), F.when(total != 0, F.sum(F.col("weight") * F.col("gain")) / total).alias("weighted_return")))


def _correlate(returns: pd.DataFrame) -> pd.DataFrame:
    """Shared days and correlation of every pair of symbols of two blocks (or of one block with itself)."""
    def matrix(side: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row, symbols = pd.factorize(side["symbol"])
        gains = np.zeros((returns["span"].max() + 1, len(symbols)))
        has = np.zeros(gains.shape, bool)
        gains[side["span"], row], has[side["span"], row] = side["gain"], True
        return np.asarray(symbols, object), gains, has

    one_block = returns["low"].iat[0] == returns["high"].iat[0]
    returns = returns.assign(span=pd.factorize(returns["span"])[0])
    a, x, has_x = matrix(returns[returns["block"] == returns["low"]])
    b, y, has_y = matrix(returns[returns["block"] == returns["high"]])
    # Gains are counted from those of the pair's first shared day: equal ones give exactly zero, and no digits are lost.
    n, first_x, first_y, sx, sy, sxx, syy, sxy = np.zeros((8, len(a), len(b)))
    for k in range(len(x)):
        i, j = np.flatnonzero(has_x[k]), np.flatnonzero(has_y[k])
        if not len(i) or not len(j):
            continue
        at = np.ix_(i, j) if len(i) < len(a) or len(j) < len(b) else np.s_[:, :]
        gx, gy, new = x[k, i][:, None], y[k, j][None, :], n[at] == 0
        first_x[at], first_y[at] = np.where(new, gx, first_x[at]), np.where(new, gy, first_y[at])
        dx, dy = gx - first_x[at], gy - first_y[at]
        for total, more in ((n, 1), (sx, dx), (sy, dy), (sxx, dx * dx), (syy, dy * dy), (sxy, dx * dy)):
            total[at] += more
    kept = (n >= returns["least_days"].iat[0]) & (sxx != 0) & (syy != 0)
    i, j = np.nonzero(np.triu(kept, 1) if one_block else kept)
    n, sx, sy, sxx, syy, sxy = (m[i, j] for m in (n, sx, sy, sxx, syy, sxy))
    r = (sxy - sx * sy / n) / (np.sqrt(sxx - sx * sx / n) * np.sqrt(syy - sy * sy / n))
    return pd.DataFrame({"one": a[i], "other": b[j], "days": n.astype("int64"), "r": r})


def return_correlations(spark: SparkSession, tables_dir: str, least_days: int = 3, block_size: int = 512) -> DataFrame:
    """Correlation of the daily returns of every pair of symbols, over the days that both have one from the same earlier day.

    Symbols are dealt into blocks of about ``block_size``, and each two blocks are compared by
    themselves. So a task holds the pairs of two blocks, however many symbols there are, and pairs are never shuffled.
    """
    returns = write_once(spark, _daily_returns(spark, tables_dir).where("symbol is not null"), "returns")
    blocks = -(-returns.select("symbol").distinct().count() // block_size) or 1
    span = F.unix_date("day").cast("long") * (1 << 32) + F.unix_date("since")
    dealt = returns.select("symbol", span.alias("span"), "gain", F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int").alias("block"), F.lit(least_days).alias("least_days"))
    met = dealt.withColumn("met", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumns({"low": F.least("block", "met"), "high": F.greatest("block", "met")})
    pairs = (met.drop("met").repartition(blocks * (blocks + 1) // 2, "low", "high").groupBy("low", "high")
             .applyInPandas(_correlate, "one string, other string, days long, r double"))
    # Rounding can carry a full correlation past 1.
    return pairs.select(F.least("one", "other").alias("symbol_a"), F.greatest("one", "other").alias("symbol_b"), "days",
                        F.least(F.greatest("r", F.lit(-1.0)), F.lit(1.0)).alias("correlation"))


def membership_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each symbol was a member of each constituents list, from the pages fetched over time.

    Pages of one address, without its query, are snapshots of one list. A page without
    symbols says nothing about members.
    """
    pages = read_table(spark, tables_dir, "index_pages")
    symbols = page_symbols(pages).where("symbol <> ''").select("page_id", "symbol").distinct()
    taken = (pages.join(symbols, "page_id", "left_semi").groupBy(F.regexp_extract("url", "^[^?#]*", 0).alias("list"), "fetched_at")
             .agg(F.max("page_id").alias("page_id")))
    by_time = Window.partitionBy("list").orderBy("fetched_at")
    snapshots = taken.withColumn("n", F.row_number().over(by_time)).withColumn("next_at", F.lead("fetched_at").over(by_time))
    own = F.col("n") - F.row_number().over(Window.partitionBy("list", "symbol").orderBy("n"))
    return (snapshots.join(symbols, "page_id").withColumn("stay", own).groupBy("list", "symbol", "stay")
            .agg(F.min("fetched_at").alias("member_from"), F.max_by("next_at", "n").alias("member_to"), F.count("*").alias("snapshots")).drop("stay"))


def daily_gaps(spark: SparkSession, tables_dir: str, filled: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Market times by number, and the ranges of numbers that each listed symbol lacks per day.

    Within a day a symbol's gaps lie between its landed numbers, so no row is made per missing bar.
    ``filled`` has ``symbol`` and ``bar_ts`` of bars that landed later, at times that others have.
    """
    listings = read_table(spark, tables_dir, "listings").select("symbol", "listed_on", "delisted_on")
    landed = latest_observations(_observations(spark, tables_dir), count=False).select("symbol", "bar_ts")
    landed = ((landed if filled is None else landed.union(filled.select("symbol", "bar_ts")).distinct())
              .join(listings.select("symbol").distinct(), "symbol", "left_semi"))
    # One row per market time: few, so numbering them in one task is no burden.
    times = landed.select("bar_ts").distinct().select("bar_ts", F.row_number().over(Window.orderBy("bar_ts")).alias("n"), F.to_date("bar_ts").alias("day"))
    days = times.groupBy("day").agg(F.min("n").alias("first"), F.max("n").alias("last"))
    due = (listings.join(days, (F.col("day") >= F.col("listed_on")) & (F.col("delisted_on").isNull() | (F.col("day") < F.col("delisted_on"))))
           .select("symbol", "day", "first", "last").distinct())
    have = landed.join(times, "bar_ts").groupBy("symbol", "day").agg(F.collect_list("n").alias("have"))
    marks = F.array_sort(F.concat(F.array(F.col("first") - 1, F.col("last") + 1), F.coalesce("have", F.array().cast("array<int>"))))
    between = F.transform(F.slice("marks", F.lit(1), F.size("marks") - 1), lambda low, i: F.struct((low + 1).alias("low"), (F.get("marks", i + 1) - 1).alias("high")))
    return times, due.join(have, ["symbol", "day"], "left").withColumn("marks", marks).select("symbol", "day", F.inline(between)).where("low <= high")


def refetch_requests(spark: SparkSession, tables_dir: str, batch_size: int = RUN_DEFAULTS["batch_size"]) -> DataFrame:
    """Provider requests that fetch every missing bar: one day and up to ``batch_size`` symbols each."""
    times, gaps = daily_gaps(spark, tables_dir)
    lacking = gaps.groupBy("day", "symbol").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum(F.col("high") - F.col("low") + 1).alias("missing"))
    place = F.row_number().over(Window.partitionBy("day").orderBy("symbol")) - 1
    requests = (lacking.withColumn("request_no", F.floor(place / batch_size).cast("int")).groupBy("day", "request_no")
                .agg(F.array_sort(F.collect_list("symbol")).alias("symbols"), F.min("low").alias("low"), F.max("high").alias("high"), F.sum("missing").alias("missing")))
    return (requests.join(times.select(F.col("n").alias("low"), F.col("bar_ts").alias("from_ts")), "low")
            .join(times.select(F.col("n").alias("high"), F.col("bar_ts").alias("to_ts")), "high")
            .select("day", "request_no", "symbols", "from_ts", "to_ts", "missing"))


def bar_gaps(spark: SparkSession, tables_dir: str, filled: DataFrame | None = None) -> DataFrame:
    """Bars that never landed for listed symbols, as ranges of consecutive market times."""
    times, gaps = daily_gaps(spark, tables_dir, filled)
    # Gaps that touch across days are joined.
    by_time = Window.partitionBy("symbol").orderBy("low")
    new = F.coalesce(F.lag("high").over(by_time) + 1 != F.col("low"), F.lit(True)).cast("int")
    joined = (gaps.withColumn("new", new).withColumn("gap", F.sum("new").over(by_time)).groupBy("symbol", "gap")
              .agg(F.min("low").alias("low"), F.max("high").alias("high")))
    return (joined.join(times.select(F.col("n").alias("low"), F.col("bar_ts").alias("gap_start")), "low")
            .join(times.select(F.col("n").alias("high"), F.col("bar_ts").alias("gap_end")), "high")
            .select("symbol", "gap_start", "gap_end", (F.col("high") - F.col("low") + 1).cast("long").alias("missing")))
