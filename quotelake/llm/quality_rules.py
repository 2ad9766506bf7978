"""Keep or drop documents by a learned list of readable rules over text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.text import NOT_SPACE, Words, cover, hash_ranges, mix, pieces, text_bytes, whole_windows, window_hashes

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper", "n_digits", "n_marks", "n_distinct_words")

#: What rules may ask about: name and Spark SQL expression over the counts.
MEASURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "upper_case": "n_upper / greatest(word_chars, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "distinct_words": "n_distinct_words / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}


def _table(characters: bytes) -> np.ndarray:
    found = np.zeros(256, dtype=bool)
    found[list(characters)] = True
    return found


_UPPER, _DIGITS, _SYMBOLS, _MARKS = map(_table, (bytes(range(65, 91)), b"0123456789", SYMBOLS, b"!?.,;:"))


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between consecutive bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def _repeats(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, whether its document has it again, and whether this is its first place there."""
    own = mix(hashes + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    new = np.ones(len(own), dtype=bool)
    new[1:] = own[order][1:] != own[order][:-1]
    twice = ~new
    twice[:-1] |= ~new[1:]
    again, first = np.empty_like(new), np.empty_like(new)
    again[order], first[order] = twice, new
    return again, first


def text_counts(column: pa.Array, window: int = 8) -> dict[str, np.ndarray]:
    """Counts of each text. Repeated words lie in ``window``-word runs that the text has twice or more."""
    data, offsets = text_bytes(column)
    words = Words(data, offsets)
    hashes, doc = words.hashes(), words.documents()
    at = np.flatnonzero(whole_windows(words.first, window))
    again, _ = _repeats(window_hashes(hashes, window)[at], doc[at])
    repeated = cover(len(doc), at[again], window)
    breaks = data == 10
    ends = np.sort(np.concatenate([np.flatnonzero(breaks), offsets[1:]]), kind="stable")
    line_doc = np.repeat(np.arange(len(column)), _sums(breaks, offsets) + 1)
    starts = np.concatenate([[0], ends[:-1] + 1])
    new_doc = np.diff(line_doc, prepend=-1) > 0
    starts[new_doc] = offsets[:-1]
    with_word = np.diff(np.concatenate([[0], np.cumsum(NOT_SPACE[data])])[np.column_stack([starts, np.maximum(ends, starts)])], axis=1).ravel() > 0
    starts, ends, line_doc = starts[with_word], ends[with_word], line_doc[with_word]
    _, first_line = _repeats(hash_ranges(data, starts, ends), line_doc)
    _, first_word = _repeats(hashes, doc)
    n = len(column)
    return {
        "n_words": words.counts(), "word_chars": _sums(NOT_SPACE[data] & (data & 0xC0 != 0x80), offsets), "n_symbols": _sums(_SYMBOLS[data], offsets),
        "n_lines": np.bincount(line_doc, minlength=n), "n_dup_lines": np.bincount(line_doc[~first_line], minlength=n),
        "n_repeat_words": _sums(repeated, words.first), "n_upper": _sums(_UPPER[data], offsets), "n_digits": _sums(_DIGITS[data], offsets),
        "n_marks": _sums(_MARKS[data], offsets), "n_distinct_words": np.bincount(doc[first_word], minlength=n),
    }


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of every row's whole text; null has no words and no lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                counts = text_counts(piece.column("text"))
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)], ["doc_id", *COUNTS])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in COUNTS))


@dataclass
class Rule:
    """Drop a document if every condition holds: (measure, whether above, threshold)."""

    conditions: list[tuple[str, bool, float]]

    def covers(self, x: dict[str, np.ndarray]) -> np.ndarray:
        n = len(next(iter(x.values())))
        return np.logical_and.reduce([np.ones(n, dtype=bool), *(x[m] > t if above else x[m] <= t for m, above, t in self.conditions)])

    def sql(self) -> str:
        return " AND ".join(f"{MEASURES[m]} {'>' if above else '<='} {t!r}D" for m, above, t in self.conditions)


def _grow(x: dict[str, np.ndarray], bad: np.ndarray, steps: int) -> Rule:
    """Add the condition with the best information gain until only bad rows are left or none helps."""
    rule, inside = Rule([]), np.ones(len(bad), dtype=bool)
    while len(rule.conditions) < 4 and (~bad[inside]).any():
        p0, n0 = bad[inside].sum(), (~bad[inside]).sum()
        best = (1e-9, None)
        for measure, values in x.items():
            own = values[inside]
            cuts = np.unique(np.quantile(own, np.linspace(0, 1, steps)))
            cuts = (cuts[1:] + cuts[:-1]) / 2
            if not len(cuts):
                continue
            place = np.searchsorted(cuts, own, side="left")
            p, n = (np.cumsum(np.bincount(place[b], minlength=len(cuts) + 1))[:-1] for b in (bad[inside], ~bad[inside]))
            for above, pp, nn in ((False, p, n), (True, p0 - p, n0 - n)):
                gain = pp * (np.log2((pp + 1e-9) / (pp + nn + 1e-9) + 1e-12) - np.log2(p0 / (p0 + n0)))
                k = int(np.argmax(gain))
                if gain[k] > best[0]:
                    best = (gain[k], (measure, above, float(cuts[k])))
        if best[1] is None:
            break
        rule.conditions.append(best[1])
        inside &= Rule([best[1]]).covers(x)
    return rule


def learn_rules(measures: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, most_rules: int = 12, steps: int = 64) -> list[Rule]:
    """Sequential covering: grow a rule on two thirds of the rows, prune it on the rest, set aside what it covers, repeat.

    Pruning drops final conditions while that does not lower the rule's worth on the rows it
    was not grown on. Learning ends when a rule is not at least ``precision`` right on all rows left.
    """
    rules: list[Rule] = []
    left = np.ones(len(bad), dtype=bool)
    part = np.random.default_rng(0).random(len(bad)) < 2 / 3
    while len(rules) < most_rules and (bad & left & part).any():
        rule = _grow({m: v[left & part] for m, v in measures.items()}, bad[left & part], steps)

        def worth(conditions: list) -> float:
            inside = Rule(conditions).covers(measures) & left & ~part
            p, n = (bad & inside).sum(), (~bad & inside).sum()
            return (p - n) / (p + n + 1)

        choices = [rule.conditions[:k] for k in range(len(rule.conditions), 0, -1)]
        if not choices:
            break
        rule = Rule(max(choices, key=worth))
        inside = rule.covers(measures) & left
        if inside.sum() < 3 or (bad & inside).sum() < precision * inside.sum():
            break
        rules.append(rule)
        left &= ~inside
    return rules


def fit_quality_rules(statistics: DataFrame, labels: DataFrame, sample_rows: int = 50_000) -> list[Rule]:
    """Learn when a document is bad from ``quality`` (0 is bad) of about ``sample_rows`` labelled rows."""
    known = statistics.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
    share = sample_rows / max(1, known.count())
    rows = (known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).orderBy("doc_id", *COUNTS)
            .select("quality", *(F.expr(e).cast("double").alias(m) for m, e in MEASURES.items())).toPandas())
    return learn_rules({m: rows[m].to_numpy() for m in MEASURES}, rows["quality"].to_numpy() == 0) if len(rows) else []


def first_rule(rules: list[Rule]) -> Column:
    """Number of the first rule that drops a document, from 1; 0 keeps it."""
    found = F.when(F.lit(False), 0)
    for number, rule in enumerate(rules, 1):
        found = found.when(F.expr(rule.sql()), number)
    return found.otherwise(0)
