"""HTML table expressions for constituents pages.

Structure (first table, rows, cells, header rows) is found with JVM regular
expressions.  Only HTML entity decoding runs in Python, as an Arrow-batched
helper over whole cell arrays, because Spark has no built-in for it.
"""

from __future__ import annotations

import html as _html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# First table element of a page, its rows and its cells; tag names in any case. Closing tags may be
# left out: a row ends at the next row and a cell at the next cell or row at the latest.
COMMENT_PATTERN = r"(?s)<!--.*?(?:-->|\z)"
TABLE_PATTERN = r"(?is)<table\b[^>]*>(.*?)(?:</table\s*>|\z)"
TABLE_OPEN_PATTERN = r"(?is)<table\b"
ROW_PATTERN = r"(?is)<tr\b[^>]*>(.*?)(?=</?tr\b|\z)"
CELL_PATTERN = r"(?is)<t[dh]\b[^>]*>(.*?)(?=</?t[dhr]\b|\z)"
CELL_KIND_PATTERN = r"(?is)<(t[dh])\b"
TAG_PATTERN = r"<[^>]*>"
SPACE_RUN_PATTERN = r"(?U)\s+"


def _entity_decoder():
    # Built in a closure so executors need only pandas and the standard library.
    unescape = _html.unescape

    def decode_all(cells: pd.Series) -> pd.Series:
        def one(arr):
            if arr is None:
                return None
            return [None if c is None else (unescape(c) if "&" in c else c) for c in arr]
        return cells.map(one)

    return F.pandas_udf(decode_all, T.ArrayType(T.StringType()))


decode_entities = _entity_decoder()
decode_entities.__doc__ = "Decode HTML entities (named and numeric) in every string of each array."


def first_table(html: Column) -> Column:
    """Inner HTML of the first table element outside comments, or null when the page has none."""
    html = F.regexp_replace(html, COMMENT_PATTERN, "")
    return F.when(html.rlike(TABLE_OPEN_PATTERN), F.regexp_extract(html, TABLE_PATTERN, 1))


def table_rows(table: Column) -> Column:
    """Inner HTML of every row of a table, in document order."""
    return F.regexp_extract_all(table, F.lit(ROW_PATTERN), F.lit(1))


def row_cells(row: Column) -> Column:
    """Raw inner HTML of every cell of a row."""
    return F.regexp_extract_all(row, F.lit(CELL_PATTERN), F.lit(1))


def is_header_row(row: Column) -> Column:
    """True when a row has cells and all of them are header cells."""
    kinds = F.regexp_extract_all(row, F.lit(CELL_KIND_PATTERN), F.lit(1))
    return (F.size(kinds) > 0) & F.forall(kinds, lambda k: F.lower(k) == F.lit("th"))


def strip_tags(cells: Column) -> Column:
    """Remove tags from every cell, keeping their text."""
    return F.transform(cells, lambda c: F.regexp_replace(c, TAG_PATTERN, ""))


def squeeze_spaces(cells: Column) -> Column:
    """Collapse white space runs to one space and trim every cell."""
    return F.transform(cells, lambda c: F.trim(F.regexp_replace(c, SPACE_RUN_PATTERN, " ")))


def cell_texts(cells: Column) -> Column:
    """Text of every cell: tags removed, entities decoded, white space squeezed."""
    return squeeze_spaces(decode_entities(strip_tags(cells)))
