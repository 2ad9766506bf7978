"""Learned operators: held-out accuracy on made-up text, and their parts against plain versions."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotelake.llm import lm_scoring
from quotelake.llm.context_mixing import END, ORDERS, Lesson, count_contexts, grams, mixing_model, totals, whole_contexts
from quotelake.llm.language import build_model, fit_languages, language_column, suffix_automaton
from quotelake.llm.lm_scoring import score_documents
from quotelake.llm.quality_rules import learn_rules, text_counts
from quotelake.llm.text import LETTER_OR_DIGIT, LOWER, Words
from quotelake.llm.toxicity import build_lexicon, find_terms, fit_toxicity, score_toxicity
from tests.llm.rows import by_id, documents, table, words

SYLLABLES = {"aa": ["the", "ing", "wh", "er", "on"], "bb": ["que", "lle", "eau", "é", "on"], "cc": ["sch", "ung", "ä", "ein", "er"]}


def prose(rng, language, n):
    return " ".join("".join(rng.choice(SYLLABLES[language]) for _ in range(rng.randint(1, 3))) for _ in range(n)).capitalize() + "."


def test_automaton_accepts_exactly_the_substrings():
    text = np.array([3, 4, 3, 3, 4, 5, 3, 4, 3, 4, 4])
    moves = suffix_automaton(text)
    known = {tuple(text[i:j]) for i in range(len(text)) for j in range(i + 1, len(text) + 1)}

    def reads(letters):
        state = 0
        for letter in letters:
            if letter not in moves[state]:
                return False
            state = moves[state][letter]
        return True

    rng = random.Random(0)
    tries = known | {tuple(rng.choice((3, 4, 5)) for _ in range(rng.randint(1, 6))) for _ in range(500)}
    assert {t for t in tries if reads(t)} == known


def test_language_of_held_out_text(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, lang := rng.choice(list(SYLLABLES)), rng.randint(8, 200)), lang) for i in range(240)]
    model = fit_languages(spark, spark.createDataFrame(rows[:120] + [(998, None, "aa"), (999, "text", None)], "doc_id long, text string, lang string"))
    odd = [(500, None, None), (501, "", None), (502, "12 ?! 34", None), (503, "x" * 300_000, None), (None, rows[0][1], None)]
    docs = spark.createDataFrame(rows[120:] + odd, "doc_id long, text string, lang string")
    found = by_id(docs.select("doc_id", language_column(spark, model).alias("f")).select("doc_id", "f.lang", "f.score"), "lang", "score")
    assert np.mean([found[i][0] == lang for i, _, lang in rows[120:]]) > 0.98
    assert [found[i] for i in (500, 501, 502)] == [("und", 0.0)] * 3
    assert found[503][0] in SYLLABLES and found[None][0] == rows[0][2] and all(0 <= s <= 1 for _, s in found.values())


def test_every_text_teaches_its_language():
    rng = random.Random(2)
    texts = ["".join(rng.choice("abcdefgh") for _ in range(1500)) for _ in range(64)]
    model = build_model({"aa": texts}, 20_000)
    needed = model.phrases(*model.encode([t[:200] for t in texts]))[0]
    assert (needed <= 3).sum() == 51


def test_no_labelled_language_gives_undetermined():
    assert build_model({}, 100).predict(["text", None])[0] == ["und", "und"]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_lexicon_finds_terms_with_one_edit():
    terms, rng = ["grumble", "grump", "snort", "oaf"], random.Random(4)
    letters = "grumblesnotaf"
    tries = set(terms)
    for term in terms:
        for _ in range(300):
            k = rng.randrange(len(term))
            tries.add(rng.choice([term[:k] + term[k + 1:], term[:k] + rng.choice(letters) + term[k:], term[:k] + rng.choice(letters) + term[k + 1:],
                                  term[:k] + rng.choice(letters) + rng.choice(letters) + term[k + 1:]]))
    tries = sorted(t for t in tries if t)
    text = Words.of(pa.array([" ".join(tries)]), LETTER_OR_DIGIT, LOWER)
    found = {tries[at]: e for at, _, e in zip(*find_terms(text, build_lexicon(terms)))}
    expected = {t: min(d for term in terms if (d := edits(t, term)) == 0 or (d == 1 and len(term) >= 5)) for t in tries
                if any((d := edits(t, term)) == 0 or (d == 1 and len(term) >= 5) for term in terms)}
    assert found == expected


def test_toxicity_of_held_out_text(spark):
    """The insults are made up for this test."""
    rng = random.Random(6)
    insults = ["blorkhead", "snirfling", "gromplet"]

    def row(i):
        own = prose(rng, "aa", rng.randint(30, 80)).split()
        toxic = int(i % 4 == 0)
        for _ in range(4 * toxic):
            own.insert(rng.randrange(len(own)), rng.choice(insults))
        return i, " ".join(own), toxic

    rows = [row(i) for i in range(400)]
    model = fit_toxicity(spark, spark.createDataFrame(rows[:300] + [(998, None, 1), (999, "blorkhead", None)], "doc_id long, text string, toxic int"))
    assert set(insults) <= set(model.terms)
    calm = prose(rng, "aa", 40)
    new = [(900, f"{calm} you blorkhaed blorkhezd snirflling blorkhead", 1), (901, calm, 0), (902, None, 0), (903, "", 0)]
    found = by_id(score_toxicity(spark, spark.createDataFrame(rows[300:] + new, "doc_id long, text string, toxic int"), model), "score")
    assert all((found[i][0] >= 0.5) == bool(toxic) for i, _, toxic in rows[300:] + new)
    quoted = model.score(pa.array([f"{calm} a blorkhead and gromplet {calm}", f'{calm} a "blorkhead" and "gromplet" {calm}']))
    assert quoted[1] < quoted[0]


def test_terms_are_found_where_toxic_text_is_rare(spark):
    """The insult is made up for this test. Clean texts quote it, in all a third as often as toxic ones use it."""
    rng = random.Random(8)
    rows = [(prose(rng, "aa", 30) + " blorkhead " * (i < 30 or i % 200 == 0) + prose(rng, "aa", 30), int(i < 40)) for i in range(2000)]
    assert fit_toxicity(spark, spark.createDataFrame(rows, "text string, toxic int")).terms == ["blorkhead"]


def test_counts_of_a_text():
    texts = list(documents().values())
    found = text_counts(pa.array(texts))
    for k, text in enumerate(texts):
        own = words(text, fold=False)
        lines = [line for line in (text or "").split("\n") if words(line)]
        windows = Counter(tuple(own[i:i + 8]) for i in range(len(own) - 7))
        repeated = {i + j for i in range(len(own) - 7) if windows[tuple(own[i:i + 8])] > 1 for j in range(8)}
        expected = {"n_words": len(own), "word_chars": sum(map(len, own)), "n_symbols": sum((text or "").count(c) for c in "#*$%&|<>"), "n_lines": len(lines),
                    "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated), "n_distinct_words": len(set(own))}
        assert {c: int(found[c][k]) for c in expected} == expected, repr(text)[:80]


def test_rules_recover_thresholds():
    rng = np.random.default_rng(7)
    x = {"symbols_per_word": rng.random(3000), "upper_case": rng.random(3000), "digits": rng.random(3000)}
    bad = (x["symbols_per_word"] > 0.8) | ((x["upper_case"] > 0.7) & (x["digits"] < 0.3))
    rules = learn_rules({k: v[:2000] for k, v in x.items()}, bad[:2000])
    found = np.logical_or.reduce([r.covers({k: v[2000:] for k, v in x.items()}) for r in rules])
    assert (found == bad[2000:]).mean() > 0.97 and "n_symbols" in rules[0].sql()
    assert learn_rules(x, np.zeros(3000, dtype=bool)) == []


def test_base_scores_equal_word_frequencies_and_the_model_learns(spark):
    texts = documents()
    counts = Counter(w for i, t in texts.items() if i % 4 for w in [*words(t), None])
    total = sum(counts.values())
    result = by_id(score_documents(spark, table(spark, texts), training=F.col("doc_id") % 4 != 0),
                   "n_tokens", "n_known", "train_tokens", "base_score", "score")
    for i, text in texts.items():
        own = [*words(text), None]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert result[i][:3] == (len(own), sum(counts[w] > 0 for w in own), total) and result[i][3] == pytest.approx(base)
    held_out = [i for i, t in texts.items() if i % 4 == 0 and len(words(t)) > 20 and i < 60]
    letters = sum(len(" ".join(words(texts[i])).encode()) + 1 for i in held_out)
    assert -sum(result[i][4] for i in held_out) / math.log10(2) / letters < 4


def test_byte_probabilities_add_up_to_one():
    codes, offsets = grams(Words.of(pa.array(["the cat and the hat", None, "the bat"]), fold=LOWER))
    assert list(np.diff(offsets)) == [20, 1, 8] and codes[20] & 255 == END
    keys, n = np.unique(codes, return_counts=True)
    tables = count_contexts(keys, n, range(ORDERS))
    lesson = Lesson()
    lesson.learn(keys, totals(keys, tables, range(ORDERS)), n)
    model = mixing_model(lesson.state())
    for context in codes[:5]:
        every = (context & ~np.uint64(255)) | np.arange(256, dtype=np.uint64)
        assert (2.0 ** -model.cost(every, totals(every, tables, range(ORDERS)))).sum() == pytest.approx(1, abs=1e-4)


def test_no_context_reads_counts_of_another_in_a_large_corpus():
    rng = np.random.default_rng(9)
    codes = np.unique(rng.integers(0, 1 << 48, 2_000_000, dtype=np.uint64))
    inside, outside = codes[::2], codes[1::2][:1000]
    batches = ((inside[k:k + 10_000],) for k in range(0, len(inside), 10_000))
    parts = [part for part, in whole_contexts(batches)]
    assert np.array_equal(np.concatenate(parts), inside)
    assert all(a[-1] >> np.uint64(24) != b[0] >> np.uint64(24) for a, b in zip(parts, parts[1:]))
    tables = count_contexts(inside, np.ones(len(inside), np.int64), range(ORDERS))
    new = ~np.isin(outside >> np.uint64(8), inside >> np.uint64(8))
    assert new.sum() > 900 and not totals(outside[new], tables, range(ORDERS))[-1].any()
    assert (totals(inside[:1000], tables, range(ORDERS))[-1] > 0).all()


def test_scores_of_unusual_corpora(spark):
    """Two scripts in one text, words that occur once, no text at all, and no row."""
    def scored(texts):
        return score_documents(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.lit(True)).collect()

    mixed = [f"the quick brown fox number {i} " * 5 + "".join(chr(0x4E00 + i * k * 7 % 2000) for k in range(300)) for i in range(10)]
    for texts in (mixed, ["hello world"], [None, ""], []):
        found = scored(texts)
        assert len(found) == len(texts) and all(r.score < 0 and math.isfinite(r.score) and r.n_known == r.n_tokens for r in found)
    repeated = {r.score for r in scored(["one two three"] * 5)}
    assert len(repeated) == 1


def test_joined_costs_equal_those_at_hand(spark, monkeypatch):
    docs, training = table(spark, documents()), F.col("doc_id") % 4 != 0
    found = by_id(score_documents(spark, docs, training), "score", "bits_per_byte")
    monkeypatch.setattr(lm_scoring, "MOST_CODES", 100)
    joined = by_id(score_documents(spark, docs, training), "score", "bits_per_byte")
    assert all(joined[i] == pytest.approx(found[i], rel=1e-5) for i in found)
