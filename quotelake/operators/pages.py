"""Constituents pages: first-table extraction, symbol universes, extraction report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.html import cell_texts, first_table, is_header_row, row_cells, table_rows

SYMBOL_HEADER = "Symbol"


def page_tables(pages: DataFrame) -> DataFrame:
    """One row per page with the parsed first table.

    Columns: ``page_id``, ``status``, ``has_html``, ``has_table``, ``header``
    (cell texts of the first row), ``body`` (raw cells of each data row, in
    document order) and ``repeated_headers`` (header-only rows after the
    first, which are skipped).  Narrow: no shuffle.
    """
    table = first_table(F.col("html"))
    rows = table_rows(table)
    parsed = pages.select(
        "page_id", "status",
        F.col("html").isNotNull().alias("has_html"),
        table.isNotNull().alias("has_table"),
        F.transform(rows, lambda r: F.struct(row_cells(r).alias("cells"), is_header_row(r).alias("is_header"))).alias("rows"),
    )
    later = F.filter("rows", lambda r, i: i > 0)
    first = F.try_element_at("rows", F.lit(1))
    return parsed.select(
        "page_id", "status", "has_html", "has_table",
        F.coalesce(cell_texts(first["cells"]), F.array().cast("array<string>")).alias("header"),
        F.filter(later, lambda r: ~r["is_header"]).alias("body"),
        F.size(F.filter(later, lambda r: r["is_header"])).alias("repeated_headers"),
    )


def table_data_rows(pages: DataFrame) -> DataFrame:
    """One row per data row of each page's first table.

    Columns: ``page_id``, ``pos`` (0-based in document order), ``header``
    and ``cells`` (cell texts).  Pages without html, table or data rows give
    no rows.
    """
    tables = page_tables(pages).where(F.col("has_table"))
    rows = tables.select("page_id", "header", F.posexplode("body").alias("pos", "row"))
    return rows.select("page_id", "pos", "header", cell_texts(F.col("row")["cells"]).alias("cells"))


def html_table_extract(pages: DataFrame) -> DataFrame:
    """Rows of each page's first table as maps from header text to cell text.

    ``row_no`` counts data rows from 1.  A short row has keys only for the
    cells it has; cells beyond the header are dropped.
    """
    rows = table_data_rows(pages)
    n = F.least(F.size("header"), F.size("cells"))
    # One entry per header position the row reaches; a repeated header text
    # keeps its first column, so the map never holds a key twice.
    entries = F.transform(F.slice("header", 1, n), lambda k, i: F.struct(
        k.alias("key"), F.element_at("cells", i + 1).alias("value"),
        (F.array_position("header", k) == i + 1).alias("first")))
    kept = F.transform(F.filter(entries, lambda e: e["first"]),
                       lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))
    return rows.select(
        "page_id",
        (F.col("pos") + 1).cast("int").alias("row_no"),
        F.map_from_entries(kept).alias("cells"),
    )


def page_symbols(pages: DataFrame) -> DataFrame:
    """The Symbol column of each page's first table: ``page_id, pos, symbol``.

    A row too short to reach the Symbol column gives a null symbol; pages
    without a Symbol header give no rows.  Case is kept.
    """
    rows = table_data_rows(pages)
    idx = F.array_position("header", SYMBOL_HEADER)
    return (rows.where(idx > 0)
            .select("page_id", F.col("pos").cast("int").alias("pos"),
                    F.try_element_at("cells", idx.cast("int")).alias("symbol")))


def page_extract_report(pages: DataFrame) -> DataFrame:
    """Per page: whether a symbol table could be extracted and how many rows it gave."""
    t = page_tables(pages)
    idx = F.array_position("header", SYMBOL_HEADER)
    rows = F.size("body")
    short = F.size(F.filter("body", lambda r: F.size(r["cells"]) < idx))
    result = (F.when(~F.col("has_html"), "no_html")
              .when(~F.col("has_table"), "no_table")
              .when(idx == 0, "no_symbol_header")
              .when(rows == 0, "no_rows")
              .otherwise("ok"))
    return t.select(
        "page_id", "status", result.alias("result"),
        F.when(F.col("has_table"), rows).otherwise(0).cast("bigint").alias("rows"),
        F.when(~F.col("has_table"), 0).when(idx == 0, rows).otherwise(short).cast("bigint").alias("null_symbols"),
        F.when(F.col("has_table"), F.col("repeated_headers")).otherwise(0).cast("bigint").alias("repeated_headers"),
    )
