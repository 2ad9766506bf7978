"""Benchmark passages and source mixing."""

import re
from collections import defaultdict

import numpy as np
import pytest

from quotelake.llm.decontaminate import benchmark_overlap
from quotelake.llm.mixing import balance, mix_sources
from tests.llm.rows import LOWER, by_id, documents, table, words

PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text):
    return PLAIN.findall((text or "").translate(LOWER))


def test_overlap_equals_a_search_for_every_window(spark):
    texts = documents()
    items = [(1, " ".join(plain(texts[5])[3:30])), (2, texts[6]), (3, "two, WORDS!"), (4, None), (5, "..."), (6, texts[6]), (None, texts[7]), (7, "one")]
    windows = defaultdict(set)
    for item, text in items:
        own = plain(text)
        for k in range(max(1, len(own) - 12) if own else 0):
            windows[tuple(own[k:k + 13])].add(item)
    expected = {}
    for i, text in texts.items():
        own, hit, found = plain(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(own[k:k + size])]
        expected[i] = (len(own), len(hit), found - {None})
    result = by_id(benchmark_overlap(spark, table(spark, texts), spark.createDataFrame(items, "item_id long, text string")), "n_words", "n_hit", "items")
    assert {i: (n, hit, set(found)) for i, (n, hit, found) in result.items()} == expected
    assert sum(x[1] > 0 for x in expected.values()) >= 5


def test_sources_come_near_their_targets_and_reruns_agree(spark):
    texts = {i: t for i, t in documents().items() if i < 75} | {100: None, 101: ""}
    docs = table(spark, texts, source=lambda i: None if i % 5 == 0 else f"s{i % 3}")
    rows = mix_sources(spark, docs, weights=(3, 1, 2), share=1.5).collect()
    sizes, targets, taken = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert r["size"] == len(words(texts[r.doc_id])) and 0 <= r.taken <= 2 * r["size"]
        sizes[r.source] += r["size"]
        targets[r.source] = r.target
        taken[r.source] += r.taken
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = dict(zip(order, (3, 1, 2, 3)))
    left, full = 1.5 * sum(sizes.values()), set()
    while over := {s for s in order if s not in full and left * weight[s] / sum(weight[x] for x in order if x not in full) > 2 * sizes[s]}:
        left -= sum(2 * sizes[s] for s in over)
        full |= over
    for s in order:
        expected = 2 * sizes[s] if s in full else left * weight[s] / sum(weight[x] for x in order if x not in full)
        assert targets[s] == pytest.approx(expected) and taken[s] == pytest.approx(expected, rel=0.02)
    again = mix_sources(spark, docs.repartition(5), weights=(3, 1, 2), share=1.5)
    assert {r.doc_id: r.taken for r in rows} == {i: r[0] for i, r in by_id(again, "taken").items()}


def test_balancing_keeps_both_sums():
    rng = np.random.default_rng(5)
    size, p = rng.integers(1, 1000, 500), np.full(500, 0.3)
    open_left = balance(p, size, land=False, rng=np.random.default_rng(1))
    assert ((open_left > 0) & (open_left < 1)).sum() <= 2
    assert open_left.sum() == pytest.approx(p.sum()) and open_left @ size == pytest.approx(p @ size)
    landed = balance(p, size, land=True, rng=np.random.default_rng(1))
    assert set(landed) <= {0, 1} and abs(landed @ size - p @ size) < 50
    drawn = np.mean([balance(np.full(30, 0.4), size[:30], False, np.random.default_rng(k)) for k in range(400)], axis=0)
    assert np.abs(drawn - 0.4).max() < 0.12
