"""Whole corpus jobs over a small folder of tables, digests included, against plain versions."""

import hashlib
import re
import zlib

import pytest

from quotelake.llm import queries
from tests.llm.rows import LOWER, by_id, documents, table, words

SPACE = " \t\n\v\f\r"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def texts():
    made = documents()
    long = made[5].split()
    # Made-up credentials, in the forms that the scan looks for.
    made[200] = 'Password = "hunter22x" and token:abc é API_KEY=' + "k" * 30 + " AKIA" + "Q7" * 10 + " then " + "0f" * 14
    made[201] = "secret='short' passwd: longer.value=1 " + "AKIA" + "Z" * 12
    made[202] = " ".join(["before", *long, "after"])
    return made


ITEMS = {0: 5, 1: 8, 2: None, 3: "two words", 4: " ", 5: 61}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    made = texts()
    table(spark, made).write.parquet(f"{root}/documents.parquet")
    items = [(k, made[t] if isinstance(t, int) else t) for k, t in ITEMS.items()]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, int(i % 9 == 0)) for i in made], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_repeated_lines(spark, folder):
    holders = {}
    for i, text in texts().items():
        for line in (text or "").split("\n"):
            holders.setdefault(line.strip(SPACE).translate(LOWER), set()).add(i)
    expected = {}
    for i, text in texts().items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(k := x.strip(SPACE).translate(LOWER)) < 20 or len(holders[k]) < 3 or max(holders[k]) == i]
        expected[i] = (len(lines), len(lines) - len(kept), sha256("\n".join(kept)))
    assert by_id(queries.repeated_lines(spark, folder), "n_lines", "n_dropped", "kept_sha256") == expected


def test_copied_passages(spark, folder):
    first, expected = {}, {}
    lists = {i: words(t, fold=False) for i, t in sorted(texts().items())}
    for i, own in lists.items():
        for k in range(len(own) - 12):
            first.setdefault(tuple(own[k:k + 13]), i)
        gone = {k + j for k in range(len(own) - 12) if first[tuple(own[k:k + 13])] < i for j in range(13)}
        expected[i] = (len(own), len(gone), sha256(" ".join(w for k, w in enumerate(own) if k not in gone)))
    assert by_id(queries.copied_passages(spark, folder), "n_words", "n_removed", "kept_sha256") == expected


def test_benchmark_passages(spark, folder):
    def runs(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    made, passages = texts(), {}
    for item, text in ITEMS.items():
        own = runs(made[text] if isinstance(text, int) else text)
        for k in range(max(1, len(own) - 12) if own else 0):
            passages.setdefault(tuple(own[k:k + 13]), set()).add(item)
    expected = {}
    for i, text in made.items():
        own, hit, items = runs(text), set(), set()
        for size in {len(p) for p in passages}:
            for k in range(len(own) - size + 1):
                if found := passages.get(tuple(own[k:k + size])):
                    items |= found
                    hit |= set(range(k, k + size))
        expected[i] = (len(own), len(hit), len(items), sha256(",".join(sorted(map(str, items)))), bool(hit) and 20 * len(hit) >= len(own))
    found = by_id(queries.benchmark_passages(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert found == expected and sum(x[4] for x in expected.values()) >= 5


def test_secret_spans(spark, folder):
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    expected = {}
    for i, text in texts().items():
        text = text or ""
        spans = [("assign", m.span()) for m in assign.finditer(text) if len(m[1]) >= 6]
        spans += [("access", m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [("hex", m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        order = sorted(spans, key=lambda s: (s[1][0], ["assign", "access", "hex"].index(s[0])))
        counts = [sum(kind == s[0] for s in spans) for kind in ("assign", "access", "hex")]
        expected[i] = (*counts, sha256(",".join(f"{kind}:{a}:{b}" for kind, (a, b) in order)))
    assert by_id(queries.secret_spans(spark, folder), "n_assign", "n_access", "n_hex", "base_sha256") == expected
    assert expected[200][:3] == (2, 1, 1)


def test_groups_keep_their_first_document(spark, folder):
    groups = by_id(queries.shingle_groups(spark, folder), "n_shingles", "component_id", "kept")
    assert groups.keys() == texts().keys()
    assert all(kept == (i == first) and groups[first][1] == first for i, (_, first, kept) in groups.items())
    prints = by_id(queries.simhash_groups(spark, folder), "fingerprint", "component_id")
    assert prints.keys() == texts().keys()
    assert all(re.fullmatch("[0-9a-f]{16}", p) and prints[first][1] == first <= i for i, (p, first) in prints.items())


def test_base_quality_and_held_out_documents(spark, folder):
    found = by_id(queries.quality_verdicts(spark, folder), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    for i, text in texts().items():
        own, seen, repeated, lines, copies = words(text, fold=False), {}, set(), set(), 0
        for k in range(len(own) - 7):
            seen.setdefault(tuple(own[k:k + 8]), []).append(k)
        for places in seen.values():
            if len(places) > 1:
                repeated |= {k + j for k in places for j in range(8)}
        for line in (text or "").split("\n"):
            copies += line in lines and bool(words(line))
            lines.add(line)
        failed = len(own) < 20 or 100 * len(repeated) > 30 * len(own)
        assert found[i][:6] == (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(repeated), failed)
        assert not (failed and found[i][6])
    for job, divisor, rest in ((queries.language_model_scores, 7, 2), (queries.toxicity_scores, 5, 0), (queries.document_languages, 3, 1)):
        held_out = {i: r[0] for i, r in by_id(job(spark, folder), "held_out").items()}
        assert held_out == {i: zlib.crc32(str(i).encode()) % divisor == rest for i in texts()}
