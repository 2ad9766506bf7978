"""Tell the language of a text by how few phrases of known text it can be pieced together from.

For each language a suffix automaton holds every substring of some labelled text.
A text is parsed greedily: a phrase is the longest match from where the last one
ended. Text in the same language needs few phrases. The counts are divided by what
other labelled text of the language needs, so languages compare fairly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.text import pieces

UNDETERMINED = "und"
#: Characters that are parsed in one go. A phrase ends there too, in every language alike.
STRETCH = 256
PAD, UNKNOWN, GAP = 0, 1, 2


def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def suffix_automaton(text: np.ndarray) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for letter in text.tolist():
        new, at = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and letter not in moves[at]:
            moves[at][letter] = new
            at = link[at]
        if at >= 0:
            target = moves[at][letter]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while at >= 0 and moves[at].get(letter) == target:
                    moves[at][letter] = copy
                    at = link[at]
        last = new
    return moves


@dataclass
class LanguageModel:
    """Automata of all languages in one table, and the phrases per character that each needs for itself.

    A negative entry ends a phrase and names the state in which the next one goes on.
    """

    languages: list[str]
    classes: np.ndarray
    moves: np.ndarray
    starts: np.ndarray
    usual: np.ndarray
    phrase_cost: float

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Letter classes of all texts, runs of other characters as one gap, and the offsets of the texts.

        Each text starts with a gap, as its first word begins there.
        """
        texts = [" " + t for t in texts]
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = self.classes[points]
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        keep = np.ones(len(letters), dtype=bool)
        keep[1:] = (letters[1:] != GAP) | (letters[:-1] != GAP)
        keep[offsets[:-1]] = True
        return letters[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]

    def phrases(self, letters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Phrases that each text needs in each language (languages by texts)."""
        sizes = np.diff(offsets)
        lanes = -(-sizes // STRETCH)
        text = np.repeat(np.arange(len(sizes)), lanes)
        first = np.repeat(offsets[:-1] - STRETCH * (np.cumsum(lanes) - lanes), lanes) + STRETCH * np.arange(len(text))
        at = first + np.arange(STRETCH)[:, None]
        grid = np.where(at < offsets[1:][text], letters[np.minimum(at, max(len(letters) - 1, 0))] if len(letters) else PAD, PAD)
        width = self.moves.shape[1]
        table = self.moves.ravel()
        state = np.repeat(self.starts[:, None], len(text), axis=1)
        count = np.ones(state.shape, np.int32)
        for column in grid:
            state = table[state * width + column]
            count += state < 0
            np.abs(state, out=state)
        out = np.zeros((len(self.languages), len(sizes)))
        for k, row in enumerate(count):
            out[k] = np.bincount(text, row, minlength=len(sizes))
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language of each text and how sure it is."""
        letters, offsets = self.encode([(t or "").lower() for t in texts])
        found = np.concatenate([[0], np.cumsum(letters > GAP) + np.cumsum(letters == UNKNOWN)])
        none = found[offsets[1:]] == found[offsets[:-1]]
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        cost = self.phrases(letters, offsets) / self.usual[:, None] * self.usual.mean()
        best = cost.argmin(axis=0)
        likely = np.exp(-self.phrase_cost * (cost - cost.min(axis=0)))
        score = np.where(none, 0.0, 1 / likely.sum(axis=0))
        return [UNDETERMINED if x else self.languages[k] for k, x in zip(best, none)], score


def _equal_shares(texts: list[np.ndarray], total: int) -> list[np.ndarray]:
    """The start of each text, all equally long; what short texts leave goes to the longer ones."""
    sizes = np.array([len(t) for t in texts])
    taken = np.zeros(len(texts), np.int64)
    for done, k in enumerate(np.argsort(sizes, kind="stable")):
        taken[k] = min(sizes[k], -(-total // (len(texts) - done)))
        total -= taken[k]
    return [t[:n] for t, n in zip(texts, taken)]


def build_model(samples: dict[str, list[str]], letters_per_language: int) -> LanguageModel:
    """Automata over equal shares of most of each language's texts.

    Every fifth text is left out and shows how many phrases the language usually needs.
    """
    languages = sorted(samples)
    texts = {name: [t.lower() for t in samples[name]] for name in languages}
    classes = np.where(_is_letter(), UNKNOWN, GAP).astype(np.uint16)
    common = sorted({c for own in texts.values() for c in "".join(own) if c.isalpha()})
    classes[[ord(c) for c in common]] = np.arange(3, 3 + len(common))
    model = LanguageModel(languages, classes, np.zeros((1, 3 + len(common)), np.int32), np.zeros(0, np.int32), np.ones(len(languages)),
                          float(np.log(max(letters_per_language, 2))))
    tables, starts, held, offset = [model.moves], [], [], 1
    for name in languages:
        own = texts[name]
        rest = own[::-5]
        known = [t for k, t in enumerate(own, 1) if (len(own) - k) % 5] or own
        held.append(rest)
        moves = suffix_automaton(np.concatenate(_equal_shares([model.encode([t])[0] for t in known], letters_per_language)))
        begin = np.full(3 + len(common), -offset, np.int32)
        for letter, state in moves[0].items():
            begin[letter] = -(state + offset)
        table = np.tile(begin, (len(moves), 1))
        for state, row in enumerate(moves):
            table[state, list(row)] = [x + offset for x in row.values()]
        table[:, PAD] = np.arange(len(moves)) + offset
        tables.append(table)
        starts.append(offset)
        offset += len(moves)
    model.moves, model.starts = np.concatenate(tables), np.array(starts, np.int32)
    for k, rest in enumerate(held):
        letters, offsets = model.encode([" ".join(rest)])
        model.usual[k] = model.phrases(letters, offsets)[k, 0] / max(len(letters), 1) if len(letters) else 1.0
    return model


def fit_languages(spark: SparkSession, labelled: DataFrame, texts_per_language: int = 64, letters_per_language: int = 20_000) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang`` of at most ``texts_per_language`` rows of each language.

    The rows are those with the least hash of the id in each of that many parts. Each gives an equal
    share of ``letters_per_language`` and a quarter more for the usual phrase counts.
    Rows without a language or text teach nothing.
    """
    order = F.xxhash64("doc_id")
    picked = (labelled.where("lang is not null and length(text) > 0").groupBy("lang", F.pmod(order, F.lit(texts_per_language)).alias("part"))
              .agg(F.min_by("doc_id", order).alias("picked")))
    ids = [r.picked for r in picked.select("picked").collect()]
    share = -(-letters_per_language * 5 // (4 * max(1, min(texts_per_language, 16))))
    rows = labelled.where(F.col("doc_id").isin(ids)).where("lang is not null and length(text) > 0").select(
        "doc_id", "lang", F.substring("text", 1, share).alias("text")).orderBy("doc_id").collect()
    samples: dict[str, list[str]] = {}
    for r in rows:
        samples.setdefault(r.lang, []).append(r.text)
    return build_model(samples, letters_per_language)


def language_column(spark: SparkSession, model: LanguageModel, text: str = "text") -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for each text.

    The whole text counts. Null and texts without a letter give ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang string, score double>")
    def detect(column: pa.Array) -> pa.Array:
        languages, scores = [], [np.zeros(0)]
        for piece in pieces(pa.record_batch([column], ["text"])):
            names, sure = shared.value.predict(piece.column("text").to_pylist())
            languages += names
            scores.append(sure)
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(np.concatenate(scores))], ["lang", "score"])

    return detect(F.col(text))
