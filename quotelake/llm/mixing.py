"""Mix document sources to target weights by balanced sampling (the cube method)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.columns import word_count
from quotelake.session import write_once

#: Documents that one flight balances together.
BLOCK_ROWS = 8192
#: Documents of a source that are rounded together at the end.
LANDING = 12


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words that each source should give, with its size and number of documents.

    Sources sorted by code point, null last, take the weights in turn and split
    ``share`` times all words. A target stops at ``most`` times the source's size,
    and the rest is split again by weight. One row per source, so the windows over
    the whole table stay small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
               .withColumn("number", F.row_number().over(by_name) - 1)
               .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("number") % len(weights) + 1).cast("int")))
               .withColumn("most", F.col("source_size") * float(most)))
    everything, filling = Window.partitionBy(), Window.orderBy(F.col("most") / F.col("weight"), "number")
    # Sources fill up in the order of size for weight. The level is what one unit of weight gets once the full ones are set aside.
    rest = (F.sum("source_size").over(everything) * float(share)
            - F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    level = rest / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level"))).over(everything))
            .withColumn("target", F.least("most", F.col("level") * F.col("weight")))
            .select("source", "number", "source_size", "documents", "target"))


def balance(p: np.ndarray, size: np.ndarray, land: bool, rng: np.random.Generator) -> np.ndarray:
    """Move fractions ``p`` to 0 or 1 while their sum and their sum weighted by ``size`` stay the same.

    Three open fractions at a time move along the direction that changes neither
    sum, until one of them reaches 0 or 1. At most two stay open. With ``land``,
    LANDING more are held back, and all open ones are then rounded together in the
    way that keeps the weighted sum best, the plain sum next.
    """
    waiting = rng.permutation(np.flatnonzero((p > 0) & (p < 1))).tolist()
    kept = waiting[:LANDING] if land else []
    waiting = waiting[len(kept):]
    p, sizes, draws = p.tolist(), size.tolist(), rng.random(len(waiting)).tolist()
    hand: list[int] = []
    while waiting and len(waiting) + len(hand) > 2:
        while len(hand) < 3:
            hand.append(waiting.pop())
        a, b, c = (sizes[i] for i in hand)
        move = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
        up = min(((1 - p[i]) / m if m > 0 else -p[i] / m) for i, m in zip(hand, move) if m)
        down = min((p[i] / m if m > 0 else (p[i] - 1) / m) for i, m in zip(hand, move) if m)
        step = up if draws.pop() * (up + down) < down else -down
        for i, m in zip(hand, move):
            x = p[i] + step * m
            p[i] = 0.0 if x < 1e-9 else 1.0 if x > 1 - 1e-9 else x
        hand = [i for i in hand if 0 < p[i] < 1]
    p = np.array(p)
    if land:
        last = np.array(kept + hand + waiting, dtype=np.int64)
        ways = np.arange(1 << len(last))[:, None] >> np.arange(len(last)) & 1
        off = ways - p[last]
        p[last] = ways[np.argmin(np.abs(off @ size[last].astype(float)) + np.abs(off.sum(axis=1)))]
    return p


def _flight(seed: int):
    def fly(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "size", "row"], ignore_index=True)
        rng = np.random.default_rng([seed, int(rows.number[0]), int(rows.block[0])])
        rows["open"] = balance(rows.open.to_numpy(), rows["size"].to_numpy(), bool(rows.blocks[0] == 1), rng)
        return rows

    return fly


def mix_sources(spark: SparkSession, docs: DataFrame, weights: Sequence[float], share: float = 1.0,
                most_repeats: int = 2, seed: int = 0) -> DataFrame:
    """How often each document enters a mix whose sources have the given weights.

    The mix holds ``share`` times the words of ``docs``. Each document of a source
    gets the same expected number of copies, target over size; the whole part is
    certain and the fraction is drawn by balanced sampling, which keeps both the
    words and the documents of a source at their expected totals. Blocks of a
    source fly apart, and what they leave open (two documents at most) flies
    again together, so no task sees a whole source. The last few of a source are
    rounded to fit its words.

    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``size`` in words,
    ``source_size``, ``target``, ``copies`` (0 to ``most_repeats``) and ``taken``
    (copies times size). The same rows give the same mix again. A null text has
    size 0, a null source is a source, and rows that share an id are drawn apart.
    """
    sized = write_once(spark, docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                          F.monotonically_increasing_id().alias("row")), "mix-sizes")
    targets = write_once(spark, source_targets(sized, weights, share, most_repeats), "mix-targets")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(F.col("expected") + 1e-9)
    blocks = F.ceil(F.col("documents") / BLOCK_ROWS)
    rows = (sized.join(targets, sized.source.eqNullSafe(targets.source)).drop(targets.source)
            .withColumn("expected", expected).withColumn("whole", whole)
            .withColumn("open", F.greatest(F.col("expected") - F.col("whole"), F.lit(0.0)))
            .withColumn("blocks", blocks).withColumn("order", F.xxhash64("doc_id")).withColumn("block", F.pmod("order", "blocks"))
            .select("row", "order", "number", "size", "whole", "open", "blocks", "block"))
    most_blocks = targets.agg(F.max(blocks)).first()[0] or 1
    decided: list[DataFrame] = []
    while True:
        flown = write_once(spark, rows.groupBy("number", "block").applyInPandas(_flight(seed), rows.schema), "mix-flight")
        settled: Column = F.col("open").isin(0.0, 1.0)
        decided.append(flown.where(settled))
        if most_blocks == 1:
            break
        merged = BLOCK_ROWS // 2
        most_blocks = -(-most_blocks // merged)
        rows = (flown.where(~settled).withColumn("blocks", F.ceil(F.col("blocks") / merged))
                .withColumn("block", F.pmod("block", "blocks")))
    drawn = decided[0]
    for more in decided[1:]:
        drawn = drawn.unionByName(more)
    copies = drawn.select("row", "number", (F.col("whole") + F.col("open")).cast("long").alias("copies"))
    return (sized.join(copies, "row").join(targets.select("number", "source_size", "target"), "number")
            .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))
