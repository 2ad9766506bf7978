"""Score toxicity by abusive terms, their misspellings and the words around them.

The lexicon is learned: words that toxic documents use in many different contexts
and clean ones hardly use. A trie of the terms is intersected with a Levenshtein
automaton of one edit. The result is one table of states that reads every word of
a text once, and stops at the first letter no term allows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.columns import lower_ascii
from quotelake.llm.text import LETTER_OR_DIGIT, LOWER, Words, pieces
from quotelake.session import write_once

#: Words before and after a term in which quotation marks count.
CONTEXT_WORDS = 4
#: Bytes that start or end a quotation: the straight mark and the last bytes of curly and angle ones.
QUOTES = [b'"', "“".encode(), "”".encode(), "„".encode(), "«".encode(), "»".encode()]
#: Terms shorter than this match only as they are spelled.
FUZZY_LENGTH = 5
FEATURES = 6
#: A word that is no term passes for one with a chance of at most e to the minus this.
CHANCE = 9


@dataclass
class Lexicon:
    """State table of all terms with up to one edit; state 0 is dead and state 1 the start."""

    moves: np.ndarray
    letters: np.ndarray
    term: np.ndarray
    edits: np.ndarray


def build_lexicon(terms: list[str], edits: int = 1) -> Lexicon:
    """Intersect the trie of the terms with a Levenshtein automaton, working on UTF-8 bytes."""
    children: list[dict[int, int]] = [{}]
    ends, fuzzy = [-1], [False]
    for number, word in enumerate(terms):
        node = 0
        for byte in word.encode():
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                ends.append(-1)
                fuzzy.append(False)
            node = children[node][byte]
            fuzzy[node] |= len(word) >= FUZZY_LENGTH
        ends[node] = number
    fuzzy[0] = any(fuzzy)
    alphabet = sorted({byte for child in children for byte in child})
    letters = np.zeros(256, np.uint8)
    letters[alphabet] = np.arange(1, len(alphabet) + 1)

    def closed(found: dict[int, int]) -> tuple[tuple[int, int], ...]:
        """Add the nodes that a left-out letter leads to; each node keeps its fewest edits."""
        queue = list(found.items())
        while queue:
            node, spent = queue.pop()
            if spent < edits:
                for child in children[node].values():
                    if fuzzy[child] and found.get(child, edits + 1) > spent + 1:
                        found[child] = spent + 1
                        queue.append((child, spent + 1))
        return tuple(sorted(found.items()))

    start = closed({0: 0})
    states, moves = {(): 0, start: 1}, [[0] * (len(alphabet) + 1)]
    order = [(), start]
    while len(moves) < len(order):
        state, row = order[len(moves)], []
        for byte in [-1, *alphabet]:
            found: dict[int, int] = {}
            for node, spent in state:
                for letter, child in children[node].items():
                    cost = spent + (letter != byte)
                    if cost <= edits and (letter == byte or fuzzy[child]):
                        found[child] = min(found.get(child, cost), cost)
                if spent < edits and fuzzy[node]:
                    found[node] = min(found.get(node, spent + 1), spent + 1)
            after = closed(found)
            if after not in states:
                states[after] = len(order)
                order.append(after)
            row.append(states[after])
        moves.append(row)
    best = [min(((spent, ends[node]) for node, spent in state
                 if ends[node] >= 0 and (not spent or len(terms[ends[node]]) >= FUZZY_LENGTH)), default=(0, -1)) for state in order]
    return Lexicon(np.array(moves, np.int32), letters, np.array([x[1] for x in best]), np.array([x[0] for x in best]))


def find_terms(words: Words, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the words that are terms, the terms, and the edits between them."""
    at, state = np.arange(len(words.starts)), np.ones(len(words.starts), np.int32)
    length, step = words.ends - words.starts, 0
    hits, ends = [at[:0]], [state[:0]]
    while len(at):
        state = lexicon.moves[state, lexicon.letters[words.data[words.starts[at] + step]]]
        step += 1
        alive = state > 0
        done = alive & (length[at] == step)
        done[done] = lexicon.term[state[done]] >= 0
        hits.append(at[done])
        ends.append(state[done])
        on = alive & (length[at] > step)
        at, state = at[on], state[on]
    at, state = np.concatenate(hits), np.concatenate(ends)
    order = np.argsort(at)
    return at[order], lexicon.term[state[order]], lexicon.edits[state[order]]


def _marks(data: np.ndarray) -> np.ndarray:
    """Number of quotation marks before each byte."""
    found = np.zeros(len(data) + 1, np.int32)
    for mark in QUOTES:
        here = np.ones(max(len(data) - len(mark) + 1, 0), dtype=bool)
        for k, byte in enumerate(mark):
            here &= data[k:k + len(here)] == byte
        found[1:len(here) + 1] += here
    return np.cumsum(found, dtype=np.int32)


def features(column: pa.Array, lexicon: Lexicon, strength: np.ndarray) -> np.ndarray:
    """What the score of each text is made of.

    ``strength`` has the evidence of each term as spelled and with an edit. A term is
    quoted if there are quotation marks both before and after it, a few words away at most.
    """
    words = Words.of(column, LETTER_OR_DIGIT, LOWER)
    at, term, edits = find_terms(words, lexicon)
    doc = np.searchsorted(words.first, at, side="right") - 1
    marks = _marks(words.data)
    low = words.ends[np.maximum(at - CONTEXT_WORDS, words.first[doc])]
    high = words.starts[np.minimum(at + CONTEXT_WORDS, words.first[doc + 1] - 1)]
    low, high = np.minimum(low, words.starts[at]), np.maximum(high, words.ends[at])
    quoted = (marks[words.starts[at]] > marks[low]) & (marks[high] > marks[words.ends[at]])
    n, evidence = len(column), strength[term, edits]
    out = np.zeros((n, FEATURES))
    for k, chosen in enumerate((~quoted & (edits == 0), ~quoted & (edits > 0), quoted & (edits == 0), quoted & (edits > 0))):
        out[:, k] = np.log1p(np.bincount(doc[chosen], np.maximum(evidence[chosen], 0), minlength=n))
    np.maximum.at(out[:, 4], doc[~quoted], evidence[~quoted])
    out[:, 5] = np.bincount(doc[~quoted], evidence[~quoted], minlength=n) / np.maximum(words.counts(), 20) * 20
    return out


@dataclass
class ToxicityModel:
    """A learned lexicon with the evidence of its terms and the weights of the features; the last weight stands alone."""

    terms: list[str]
    lexicon: Lexicon
    strength: np.ndarray
    weights: np.ndarray

    def score(self, column: pa.Array) -> np.ndarray:
        x = features(column, self.lexicon, self.strength)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


def _fit_weights(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Logistic regression by Newton's method, drawn towards terms that count and quoted ones that count less."""
    x = np.column_stack([x, np.ones(len(x))])
    prior = np.array([1.0, 0.7, 0.2, 0.1, 0.3, 0.0, -2.0])
    pull = np.array([1.0] * FEATURES + [0.01])
    w = prior.copy()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), x.T @ (y - p) - pull * (w - prior))
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_toxicity(spark: SparkSession, labelled: DataFrame, sample_rows: int = 20_000) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` (0 or 1) of about ``sample_rows`` rows; equal texts count once.

    A word becomes a term if toxic documents use it at least nine times as often as clean ones,
    for the number of documents of each kind, and chance would hardly make it look so. Its contexts,
    the words on both sides, must say the same and be at least 4 different ones in toxic documents.
    Copies of one toxic document therefore add no terms.
    """
    known = labelled.where("text is not null and toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
    share = sample_rows / max(1, known.count())
    order = F.pmod(F.xxhash64("text"), F.lit(1 << 20))
    sample = write_once(spark, known.where(order < int(share * (1 << 20)) + 1).dropDuplicates(["text"]), "toxicity-sample")
    words = F.filter(F.split(lower_ascii(F.col("text")), r"[^0-9a-z\x{80}-\x{10FFFF}]+"), lambda w: w != "")
    listed = sample.select("toxic", words.alias("words"))
    toxic, clean = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    n_toxic, n = (x or 0 for x in sample.agg(F.sum("toxic"), F.count("*")).first())
    base = (n_toxic + 1) / (n - n_toxic + 1)
    # Toxic uses that a word would have if toxic documents used it as often as clean ones.
    usual = (F.col("c") + 0.5) * base

    def telling(counts: DataFrame) -> DataFrame:
        # Chernoff's bound on so many uses by chance.
        unlikely = F.col("t") * F.log(F.col("t") / usual) - F.col("t") + usual > CHANCE
        return counts.where((F.col("t") >= 4) & (F.col("t") + 0.5 * base > 9 * usual) & unlikely)

    by_document = telling(listed.select("toxic", F.explode(F.array_distinct("words")).alias("word")).groupBy("word")
                          .agg(toxic.alias("t"), clean.alias("c"))).select("word")
    uses = F.transform("words", lambda word, at: F.struct(word.alias("word"), F.xxhash64(F.get("words", at - 1), F.get("words", at + 1)).alias("context")))
    near = listed.select("toxic", F.inline(uses)).join(by_document, "word").distinct()
    # The bounded sample bounds the terms.
    found = telling(near.groupBy("word").agg(toxic.alias("t"), clean.alias("c"))).collect()
    terms = sorted(r.word for r in found)
    lexicon = build_lexicon(terms)
    shared = spark.sparkContext.broadcast(lexicon)

    def usage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                words = Words.of(piece.column("text"), LETTER_OR_DIGIT, LOWER)
                at, term, edits = find_terms(words, shared.value)
                doc = np.searchsorted(words.first, at, side="right") - 1
                seen = np.unique(np.column_stack([doc, term, edits]), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(seen[:, 1]), pa.array(seen[:, 2]), piece.column("toxic").take(pa.array(seen[:, 0]))],
                                                 ["term", "edits", "toxic"])

    strength = np.full((len(terms) + 1, 2), np.nan)
    for r in sample.mapInArrow(usage, "term long, edits long, toxic int").groupBy("term", "edits").agg(toxic.alias("t"), clean.alias("c")).collect():
        strength[r.term, r.edits] = max(0.0, np.log((r.t + 0.5 * base) / (r.c + 0.5) / base))
    # A spelling that was never seen counts half as much as the term.
    strength[:, 1] = np.where(np.isnan(strength[:, 1]), strength[:, 0] / 2, strength[:, 1])
    strength = np.nan_to_num(strength)
    evidence = spark.sparkContext.broadcast(strength)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                x = features(piece.column("text"), shared.value, evidence.value)
                yield pa.RecordBatch.from_arrays([piece.column("toxic"), *map(pa.array, x.T.copy())], ["toxic", *(f"x{k}" for k in range(FEATURES))])

    rows = sample.mapInArrow(describe, "toxic int, " + ", ".join(f"x{k} double" for k in range(FEATURES))).toPandas().to_numpy(dtype=float)
    return ToxicityModel(terms, lexicon, strength, _fit_weights(rows[:, 1:], rows[:, 0]))


def score_toxicity(spark: SparkSession, docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``, from its text alone; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(shared.value.score(piece.column("text")))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
