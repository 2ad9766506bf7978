"""Symbol universes of publish runs: entries, distinct symbols, request chunks.

A run's universe is its explicit symbol list, or the Symbol column of its
constituents page.  Symbols are compared exactly (case and spaces matter);
repeats are removed before chunking, so no symbol is requested twice in one
run.  Universes are bounded by the size of a list or page, so the per-run
window that numbers the chunks holds one universe at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Run attributes carried next to each universe entry.
RUN_COLUMNS = ["run_id", "started_at", "api_name", "topic", "period", "interval", "batch_size"]

# Providers this library can fetch from.
SUPPORTED_PROVIDERS = ("quotes_v1",)

# What a run uses where it does not say.
RUN_DEFAULTS = {"period": "1d", "interval": "60m", "batch_size": 50}


def with_defaults(runs: DataFrame) -> DataFrame:
    """Fill parameters that runs leave out."""
    return runs.withColumns({name: F.coalesce(name, F.lit(value)) for name, value in RUN_DEFAULTS.items()})


def universe_entries(runs: DataFrame, page_symbols: DataFrame) -> DataFrame:
    """One row per universe entry: run attributes, ``pos`` (0-based) and ``symbol``.

    Explicit lists keep list order, pages keep row order; repeats, case
    variants and null page cells are kept. Parameters that a run leaves out take their defaults.
    """
    runs = with_defaults(runs)
    explicit = (runs.where(F.col("use_explicit"))
                .select(*RUN_COLUMNS, F.posexplode("symbols").alias("pos", "symbol")))
    paged = (runs.where(~F.col("use_explicit"))
             .join(page_symbols, "page_id")
             .select(*RUN_COLUMNS, "pos", "symbol"))
    return explicit.unionByName(paged).withColumn("pos", F.col("pos").cast("int"))


def distinct_symbols(entries: DataFrame) -> DataFrame:
    """One row per run and distinct non-null symbol with its first position ``first_pos``."""
    keys = [c for c in RUN_COLUMNS if c in entries.columns] + ["symbol"]
    return (entries.where(F.col("symbol").isNotNull())
            .groupBy(*keys).agg(F.min("pos").cast("int").alias("first_pos")))


def symbol_chunks(distinct: DataFrame) -> DataFrame:
    """Number each run's distinct symbols (``rank``) and cut them into chunks of ``batch_size``."""
    w = Window.partitionBy("run_id").orderBy("first_pos")
    ranked = distinct.withColumn("rank", (F.row_number().over(w) - 1).cast("int"))
    return ranked.withColumn("chunk_id", F.floor(F.col("rank") / F.col("batch_size")).cast("int"))


def chunks_of_runs(runs: DataFrame, page_symbols: DataFrame) -> DataFrame:
    """Universe -> distinct -> chunks, in one step."""
    return symbol_chunks(distinct_symbols(universe_entries(runs, page_symbols)))


def chunk_requests(chunks: DataFrame) -> DataFrame:
    """Provider request of each chunk: its symbols in rank order joined by single spaces."""
    ordered = F.array_sort(F.collect_list(F.struct("rank", "symbol")))
    return (chunks.groupBy("run_id", "chunk_id")
            .agg(F.array_join(F.transform(ordered, lambda x: x["symbol"]), " ").alias("request"),
                 F.count(F.lit(1)).cast("int").alias("n_symbols")))


def chunk_heads(chunks: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The first symbol of each chunk, which labels a flat response."""
    extra = extra or []
    return (chunks.where(F.col("rank") == F.col("chunk_id") * F.col("batch_size"))
            .select("run_id", "chunk_id", *extra, F.col("symbol").alias("head_symbol")))


def only_symbols(chunks: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The symbol of each chunk that has just one. A flat response to such a chunk is about it."""
    extra = extra or []
    return (chunks.groupBy("run_id", "chunk_id", *extra).agg(F.count("*").alias("_n"), F.max("symbol").alias("head_symbol"))
            .where("_n = 1").drop("_n"))


def supported_runs(runs: DataFrame) -> DataFrame:
    """Runs whose provider this library supports."""
    return runs.where(F.col("api_name").isin(*SUPPORTED_PROVIDERS))
