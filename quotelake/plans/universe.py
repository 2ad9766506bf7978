"""Jobs over constituents pages and run universes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import audit, pages, universe
from quotelake.session import use_utc, write_once
from quotelake.sources.tables import read_table

# Schedule slots that ran more than once.
RUN_RETRIES_SQL = """
SELECT scheduled_for, count(*)::BIGINT AS runs, list_sort(list(run_id)) AS run_ids, max(attempt)::INT AS max_attempt
FROM publish_runs GROUP BY scheduled_for HAVING count(*) >= 2
"""


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def page_symbol_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols of every constituents page, extracted once per job (written, then read)."""
    return write_once(spark, pages.page_symbols(_read(spark, tables_dir, "index_pages")), "page-symbols")


def run_chunks(spark: SparkSession, tables_dir: str, supported_only: bool = False,
               page_syms: DataFrame | None = None) -> DataFrame:
    """Request chunks of every run (or of supported runs), built once per job (written, then read)."""
    runs = _read(spark, tables_dir, "publish_runs")
    if page_syms is None:
        page_syms = page_symbol_table(spark, tables_dir)
    chunks = write_once(spark, universe.chunks_of_runs(runs, page_syms), "run-chunks")
    return universe.supported_runs(chunks) if supported_only else chunks


def table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each page's first table as header -> cell maps."""
    return pages.html_table_extract(_read(spark, tables_dir, "index_pages"))


def universes_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Symbol column of each page's first table, in row order."""
    return pages.page_symbols(_read(spark, tables_dir, "index_pages"))


def page_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: whether a symbol table could be extracted and how many rows it gave."""
    return pages.page_extract_report(_read(spark, tables_dir, "index_pages"))


def run_universes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's requested symbols with positions, from its list or its page."""
    runs = _read(spark, tables_dir, "publish_runs")
    return universe.universe_entries(runs, page_symbol_table(spark, tables_dir)).select("run_id", "pos", "symbol")


def distinct_run_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's distinct symbols with their first position."""
    runs = _read(spark, tables_dir, "publish_runs")
    entries = universe.universe_entries(runs, page_symbol_table(spark, tables_dir))
    return universe.distinct_symbols(entries).select("run_id", "symbol", "first_pos")


def request_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's distinct symbols cut into request chunks of the run's batch size."""
    return run_chunks(spark, tables_dir).select("run_id", "symbol", "rank", "chunk_id")


def chunk_request_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider request of each chunk: symbols in order joined by single spaces."""
    return universe.chunk_requests(run_chunks(spark, tables_dir))


def unknown_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested symbols matching no listed symbol, with the near spelling when only case or spaces differ."""
    runs = _read(spark, tables_dir, "publish_runs")
    distinct = universe.distinct_symbols(universe.universe_entries(runs, page_symbol_table(spark, tables_dir)))
    return audit.unknown_requested_symbols(distinct, _read(spark, tables_dir, "listings"))


def retried_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedule slots that ran more than once, with their runs."""
    return audit.run_retries(_read(spark, tables_dir, "publish_runs"))

