"""Provider responses: symbol resolution, request matching, repeated fetches,
cleaning, reshaping and the simple per-row audits.

Vendor rows come in two shapes.  A wide response (several symbols requested)
carries a ``symbol`` per row; a flat response (one symbol requested) carries
none and belongs to the only symbol of its chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.measures import any_present, present
from quotelake.functions.timefmt import epoch_seconds, in_lookback, iso_seconds_utc
from quotelake.operators.universe import chunk_heads, only_symbols
from quotelake.schemas import MEASURES

VENDOR_COLUMNS = ["fetch_id", "run_id", "chunk_id", "symbol", "bar_ts", *MEASURES]


def is_flat() -> F.Column:
    return F.col("shape") == "flat"


def resolve_symbols(vendor: DataFrame, chunks: DataFrame) -> DataFrame:
    """Every vendor row with its symbol resolved; flat rows take their chunk's only symbol.

    A flat row keeps a null symbol if its chunk is unknown or has several.
    """
    return _label_flat_rows(vendor, only_symbols(chunks))


def tag_symbols(vendor: DataFrame, chunks: DataFrame) -> DataFrame:
    """Every vendor row, flat ones labelled with the first symbol of their chunk."""
    return _label_flat_rows(vendor, chunk_heads(chunks))


def _label_flat_rows(vendor: DataFrame, labels: DataFrame) -> DataFrame:
    """One scan: the join with the chunks' labels matches flat rows only."""
    heads = labels.withColumn("_flat", F.lit(True))
    return (vendor.withColumn("_flat", is_flat()).join(heads, ["run_id", "chunk_id", "_flat"], "left")
            .withColumn("symbol", F.when(F.col("_flat"), F.col("head_symbol")).otherwise(F.col("symbol")))
            .select(*vendor.columns))


def requested_rows(vendor: DataFrame, chunks: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Vendor rows whose resolved symbol was requested by the same run and chunk.

    ``carry`` names chunk columns (run attributes) to attach to each row. Wide
    rows match on (run_id, chunk_id, symbol), flat rows on (run_id, chunk_id)
    and take the chunk's only symbol; both matches are one join over one
    scan. Repeats and empty rows stay.
    """
    carry = carry or []
    asked = (chunks.select("run_id", "chunk_id", F.lit(False).alias("_flat"), F.col("symbol").alias("_answer"), "symbol", *carry)
             .unionByName(only_symbols(chunks, carry).select("run_id", "chunk_id", F.lit(True).alias("_flat"), F.lit("").alias("_answer"),
                                                            F.col("head_symbol").alias("symbol"), *carry)))
    answers = vendor.withColumn("_flat", is_flat()).withColumn("_answer", F.when(F.col("_flat"), "").otherwise(F.col("symbol"))).drop("symbol")
    return answers.join(asked, ["run_id", "chunk_id", "_flat", "_answer"]).select(*vendor.columns, *carry)


def latest_fetch(rows: DataFrame, keys: tuple[str, ...] = ("run_id", "chunk_id", "symbol")) -> DataFrame:
    """Keep, per key, only the rows of the greatest ``fetch_id`` that has any row for it.

    A later fetch replaces a symbol's whole series; symbols absent from it
    keep the earlier one.  Empty rows count as rows.  The greatest fetch
    per key is a partially aggregated maximum (one small row per key), and
    rows are kept by an equi-join on (keys, fetch_id): the planner can
    broadcast the small side, and adaptive execution splits a hot key of a
    shuffled join, where a window would put all of one key's rows in one task.
    A null symbol is a key of its own.
    """
    null_safe = [k for k in keys if k == "symbol"]
    latest = rows.groupBy(*keys).agg(F.max("fetch_id").alias("fetch_id"))
    if not null_safe:
        return rows.join(latest, [*keys, "fetch_id"], "left_semi")
    cond = [rows[k].eqNullSafe(latest[k]) if k in null_safe else rows[k] == latest[k] for k in keys]
    cond.append(rows["fetch_id"] == latest["fetch_id"])
    return rows.join(latest, cond, "left_semi")


def drop_empty_bars(rows: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """Drop rows in which every measure is null or NaN; zeros are values."""
    return rows.where(any_present([F.col(m) for m in measures]))


def period_rows(rows: DataFrame) -> DataFrame:
    """Rows inside their run's lookback: ``as_of - period <= bar_ts < as_of`` with ``as_of = started_at``."""
    return rows.where(in_lookback(F.col("bar_ts"), F.col("started_at"), F.col("period")))


def stamp_ingest_time(rows: DataFrame, clock: str = "started_at") -> DataFrame:
    """Add ``timestamp``: the run's clock in epoch seconds with six decimals."""
    return rows.withColumn("timestamp", epoch_seconds(F.col(clock)))


def iso_bar_time(rows: DataFrame) -> DataFrame:
    """Add ``datetime``: the bar start as UTC ISO-8601 text ending in ``+00:00``."""
    return rows.withColumn("datetime", iso_seconds_utc(F.col("bar_ts")))


def ohlc_violations(vendor: DataFrame) -> DataFrame:
    """Rows whose prices contradict each other, exact repeats collapsed with ``copies``.

    ``high_below_low`` when high and low are present and high < low; else
    ``outside_range`` when open or close is present and outside [low, high]
    with both bounds present.  Missing values are never flagged.
    """
    o, h, l, c = (F.col(x) for x in ("open", "high", "low", "close"))
    bounds = present(h) & present(l)

    def outside(x: F.Column) -> F.Column:
        return present(x) & ((x < l) | (x > h))

    violation = (F.when(bounds & (h < l), "high_below_low")
                 .when(bounds & (outside(o) | outside(c)), "outside_range"))
    flagged = vendor.withColumn("violation", violation).where(F.col("violation").isNotNull())
    return (flagged.groupBy(*vendor.columns, "violation").agg(F.count(F.lit(1)).alias("copies"))
            .select("fetch_id", "symbol", "bar_ts", "violation", "copies"))


def wide_column(symbol: str, field: str, sep: str = "|") -> str:
    """Name of the (symbol, field) column of a wide response."""
    return f"{symbol}{sep}{field}"


def wide_to_long(wide: DataFrame, symbols: list[str], fields: list[str] = MEASURES,
                 id_cols: tuple[str, ...] = ("fetch_id", "bar_ts"), members: str | None = "symbols",
                 sep: str = "|") -> DataFrame:
    """Split a wide response into one row per (ids, symbol), every field passing through.

    ``wide`` has one column per (symbol, field), named ``<symbol><sep><field>``
    (symbols may hold dots).  ``members`` names an array column listing the
    symbol groups each row's response actually has, so one frame can hold
    responses with different symbol sets; rows are produced for every group
    of the row's response, empty ones included (all fields null).  The
    unpivot is a single generator (one Expand-like projection), no shuffle.
    """
    groups = F.array(*[
        F.struct(F.lit(s).alias("symbol"),
                 *[F.col(f"`{wide_column(s, f, sep)}`").alias(f) for f in fields])
        for s in symbols])
    keep = list(id_cols) + ([members] if members else [])
    long = wide.select(*keep, F.inline(groups))
    if members:
        long = long.where(F.array_contains(F.col(members), F.col("symbol")))
    return long.select(*id_cols, "symbol", *fields)


def slot_column(slot: int, field: str, sep: str = "|") -> str:
    """Name of field ``field`` of column group ``slot`` in a stacked wide response."""
    return f"{slot}{sep}{field}"


def slotted_wide_to_long(wide: DataFrame, fields: list[str] = MEASURES,
                         id_cols: tuple[str, ...] = ("fetch_id", "bar_ts"), names: str = "symbols",
                         sep: str = "|") -> DataFrame:
    """Split stacked wide responses into one row per (ids, symbol).

    Responses to different requests have different symbol sets, so when many
    are stacked in one table each keeps its symbols in request order in the
    array column ``names`` and column group ``i`` (``<i><sep><field>``)
    holds the fields of ``names[i]``.  Only the groups a row's response has
    are generated, empty ones included with null fields.  A row that names more
    symbols than the table has groups fails the query.  One generator, no shuffle.
    """
    slots = 0
    while slot_column(slots, fields[0], sep) in wide.columns:
        slots += 1
    if not slots:
        raise ValueError(f"no column group such as {slot_column(0, fields[0], sep)!r}")
    groups = F.array(*[
        F.struct(F.lit(i).alias("_slot"), *[F.col(f"`{slot_column(i, f, sep)}`").alias(f) for f in fields])
        for i in range(slots)])
    fits = F.when(F.size(names) > slots, F.raise_error(F.lit(f"a response has more symbols than the {slots} column groups")).cast("int"))
    present = F.slice(groups, 1, F.coalesce(fits, F.size(names)))
    long = wide.select(*id_cols, names, F.inline(present))
    return long.select(*id_cols, F.element_at(names, F.col("_slot") + 1).alias("symbol"), *fields)
