"""First-table extraction, page universes and the page report."""

from collections import Counter

from quotelake.operators.pages import html_table_extract, page_extract_report, page_symbols
from quotelake.plans import universe
from quotelake.sources.tables import read_table
from tests import brute

# Made-up pages for the test: upper-case tags, entities, a short row, a
# repeated header, a link with a footnote mark, and pages without rows or tables.
EDGE_PAGES = [
    (1, 200, "<html><TABLE><TR><TH> Symbol </TH><TH>Security</TH></TR>"
             "<TR><TD><a href='x'>AB.C</a><sup>[1]</sup></TD><TD>Smith &amp; Sons&mdash;Ltd</TD></TR>"
             "<tr><th>Symbol</th><th>Security</th></tr>"
             "<tr><td>  lower  case </td></tr>"
             "<tr><td>ZZ</td><td>Z&#39;s</td><td>extra</td></tr></TABLE>"
             "<table><tr><th>Symbol</th></tr><tr><td>IGNORED</td></tr></table></html>"),
    (2, 200, "<p>no table here</p>"),
    (3, 200, "<table><thead><tr><th>Symbol</th></tr></thead><tbody></tbody></table>"),
    (4, 503, None),
    (5, 200, "<table><tr><th>Name</th></tr><tr><td>x</td></tr></table>"),
    (6, 200, "<table><tr><th>Security</th><th>Symbol</th></tr><tr><td>short</td></tr><tr><td>A</td><td>B</td></tr></table>"),
    (7, 200, "<table><tr><th>Symbol</th><th>Note</th><th>Note</th></tr><tr><td>Q</td><td>n1</td><td>n2</td></tr></table>"),
]


def edge_frame(spark):
    return spark.createDataFrame(EDGE_PAGES, "page_id bigint, status int, html string")


def test_edge_page_symbols(spark):
    got = sorted(page_symbols(edge_frame(spark)).collect())
    assert [tuple(r) for r in got] == [(1, 0, "AB.C[1]"), (1, 1, "lower case"), (1, 2, "ZZ"),
                                       (6, 0, None), (6, 1, "B"), (7, 0, "Q")]


def test_edge_table_rows(spark):
    rows = {r["row_no"]: r["cells"] for r in html_table_extract(edge_frame(spark)).where("page_id = 1").collect()}
    assert rows[1] == {"Symbol": "AB.C[1]", "Security": "Smith & Sons—Ltd"}
    assert rows[2] == {"Symbol": "lower case"}
    assert rows[3] == {"Symbol": "ZZ", "Security": "Z's"}
    repeated = html_table_extract(edge_frame(spark)).where("page_id = 7").first()["cells"]
    assert repeated == {"Symbol": "Q", "Note": "n1"}


def test_edge_report(spark):
    got = {r["page_id"]: tuple(r)[2:] for r in page_extract_report(edge_frame(spark)).collect()}
    assert got[1] == ("ok", 3, 0, 1)
    assert got[6] == ("ok", 2, 1, 0)
    assert got[2] == ("no_table", 0, 0, 0)
    assert got[3] == ("no_rows", 0, 0, 0)
    assert got[4] == ("no_html", 0, 0, 0)
    assert got[5][0] == "no_symbol_header"


def test_comments_and_left_out_closing_tags(spark):
    """Made-up pages: a table in a comment is no table, and rows and cells may end where the next begins."""
    html = ("<html><!-- <table><tr><th>Symbol<tr><td>OLD</table> --><table border=1><thead><tr><th>Symbol<th>Name</thead>"
            "<tbody><tr><td>AB<td>Alpha &amp; Beta<tr><td>CD</td><td>Gamma</tbody></table><table><tr><td>Z</table>")
    pages = spark.createDataFrame([(1, 200, html), (2, 200, html.replace("</table><table><tr><td>Z</table>", ""))], "page_id bigint, status int, html string")
    rows = html_table_extract(pages).orderBy("page_id", "row_no").collect()
    assert [r.cells for r in rows] == [{"Symbol": "AB", "Name": "Alpha & Beta"}, {"Symbol": "CD", "Name": "Gamma"}] * 2


def test_page_symbols_match_html_parser(spark, sf001):
    pages = read_table(spark, sf001, "index_pages").select("page_id", "html").collect()
    expected = Counter(brute.page_symbols([(r[0], r[1]) for r in pages]))
    got = Counter(tuple(r) for r in universe.universes_from_pages(spark, sf001).collect())
    assert got == expected


def test_table_rows_match_html_parser(spark, sf001):
    pages = read_table(spark, sf001, "index_pages").select("page_id", "html").collect()
    expected = Counter()
    for page_id, html in pages:
        _, has_table, header, body, _ = brute.parse_page(html)
        for i, cells in enumerate(body):
            n = min(len(header), len(cells))
            expected[(page_id, i + 1, tuple(sorted(zip(header[:n], cells[:n]))))] += 1
    got = Counter((r[0], r[1], tuple(sorted(r[2].items()))) for r in universe.table_rows(spark, sf001).collect())
    assert got == expected


def test_report_matches_html_parser(spark, sf001):
    pages = read_table(spark, sf001, "index_pages").select("page_id", "status", "html").collect()
    expected = {}
    for page_id, status, html in pages:
        has_html, has_table, header, body, repeated = brute.parse_page(html)
        result = ("no_html" if not has_html else "no_table" if not has_table
                  else "no_symbol_header" if "Symbol" not in header else "no_rows" if not body else "ok")
        idx = header.index("Symbol") if "Symbol" in header else None
        short = sum(1 for b in body if idx is None or idx >= len(b))
        expected[page_id] = (status, result, len(body), short, repeated)
    got = {r[0]: tuple(r)[1:] for r in universe.page_report(spark, sf001).collect()}
    assert got == expected
