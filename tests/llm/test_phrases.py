"""Phrase mining against plain counting."""

import random
import re
from collections import Counter, defaultdict

import pytest

from quotelake.llm.phrases import mine_phrases
from tests.llm.rows import LOWER, documents

SCHEMA = "doc_id long, lang string, text string, phrase string, n string"


def best_phrases(rows, longest, least, covered, most):
    """All phrases of each language, counted and ranked without chunks."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(zip(*(words[k:] for k in range(size))))
    found = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in phrases.items():
            for size in range(2, len(p)):
                for k in range(len(p) - size + 1):
                    longer[p[k:k + size]] = max(longer[p[k:k + size]], a)
        ranked = []
        for p, a in phrases.items():
            if 100 * longer[p] < covered * a:
                score, k = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, le, r, total[lang], -s) for i, (s, a, p, le, r) in enumerate(sorted(ranked)[:most])]
    return sorted(found)


def corpus():
    rng = random.Random(7)
    vocabulary = ["the", "of", "new", "york", "City", "stock", "exchange", "é", "a\x1cb", "ß", "loop"] + [f"w{k}" for k in range(30)]
    made = [" ".join(rng.choice(vocabulary) + rng.choice(["", "", "", ", ", ".\n", "\t", ":"]) for _ in range(rng.randint(0, 90))) for _ in range(150)]
    made += [f"{rng.choice(made)} New York stock exchange {k % 3}!" for k in range(60)]
    return [(lang, text) for lang, text in zip(["en", "de", None, "und"] * 200, made + list(documents().values()))]


@pytest.mark.parametrize("longest, least, covered, most", [(3, 10, 50, 2000), (2, 3, 50, 40), (5, 4, 80, 500)])
def test_phrases_equal_plain_counting(spark, longest, least, covered, most):
    rows = corpus()
    docs = spark.createDataFrame([(k, lang, text, "x", "y") for k, (lang, text) in enumerate(rows)], SCHEMA).repartition(4)
    found = mine_phrases(spark, docs, longest, least, covered, most)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = best_phrases(rows, longest, least, covered, most)
    assert sorted(map(tuple, found.collect())) == expected
    assert len(expected) > 10


def test_no_phrases_in_an_empty_table(spark):
    assert mine_phrases(spark, spark.createDataFrame([], SCHEMA)).count() == 0
    assert mine_phrases(spark, spark.createDataFrame([(1, "en", None, "", "")], SCHEMA)).count() == 0
