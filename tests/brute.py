"""Brute-force Python versions of the jobs, written independently of the Spark code."""

from __future__ import annotations

import math
from html.parser import HTMLParser


class FirstTable(HTMLParser):
    """Collect the rows of the first table: a list of (cell kinds, cell texts)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth = 0
        self.done = False
        self.found = False
        self.rows: list[tuple[list[str], list[str]]] = []
        self.cell: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            self.depth += 1
            self.found = True
        elif self.depth == 1 and tag == "tr":
            self.rows.append(([], []))
        elif self.depth == 1 and tag in ("td", "th") and self.rows:
            self.rows[-1][0].append(tag)
            self.cell = []

    def handle_endtag(self, tag):
        if self.done:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self.done = True
        elif tag in ("td", "th") and self.cell is not None:
            self.rows[-1][1].append(" ".join("".join(self.cell).split()))
            self.cell = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)


def parse_page(html: str | None):
    """(has_html, has_table, header, body rows, repeated header rows)."""
    if html is None:
        return False, False, [], [], 0
    p = FirstTable()
    p.feed(html)
    p.close()
    if not p.found:
        return True, False, [], [], 0
    if not p.rows:
        return True, True, [], [], 0
    header = p.rows[0][1]
    body, repeated = [], 0
    for kinds, cells in p.rows[1:]:
        if kinds and all(k == "th" for k in kinds):
            repeated += 1
        else:
            body.append(cells)
    return True, True, header, body, repeated


def page_symbols(pages):
    """[(page_id, pos, symbol)] from (page_id, html) pairs."""
    out = []
    for page_id, html in pages:
        _, has_table, header, body, _ = parse_page(html)
        if not has_table or "Symbol" not in header:
            continue
        idx = header.index("Symbol")
        for pos, cells in enumerate(body):
            out.append((page_id, pos, cells[idx] if idx < len(cells) else None))
    return out


def universes(runs, page_syms):
    """{run_id: [symbols in order]} from run rows and page symbols."""
    by_page: dict = {}
    for page_id, pos, sym in sorted(page_syms, key=lambda r: (r[0], r[1])):
        by_page.setdefault(page_id, []).append(sym)
    out = {}
    for r in runs:
        if r["use_explicit"]:
            out[r["run_id"]] = list(r["symbols"] or [])
        else:
            out[r["run_id"]] = list(by_page.get(r["page_id"], []))
    return out


def distinct_in_order(symbols):
    seen, out = set(), []
    for s in symbols:
        if s is None or s in seen:
            continue
        seen.add(s)
        out.append(s)
    return out


def missing(x) -> bool:
    return x is None or (isinstance(x, float) and math.isnan(x))
