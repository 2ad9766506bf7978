"""A byte-level language model that mixes the predictions of several contexts.

Text is predicted bit by bit. For each of the last 0 to 5 bytes the corpus tells how
often the next bit was 1 after these bytes and the bits of the current byte so far. These
predictions are combined in the logistic domain by weights that are learned online;
which weights apply depends on the bit's place and on the longest context that was seen
before. A last table refines the mixed prediction by what really happened after similar ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from quotelake.llm.text import Words, join_words, mix, ranges

ORDERS = 6
#: Contexts of fewer bytes than this are so few that every task can hold the counts of all.
SHORT = 3
#: Bits of a byte code that tell its bytes but the last SHORT before the predicted one.
LOCAL_BITS = 8 * (ORDERS - SHORT)
#: The bits of a byte code that short contexts and the predicted byte take.
SHORT_MASK = (1 << 48) - (1 << 8 * (ORDERS - SHORT + 1)) | 255
END = 10
BINS = 33
PRIOR = 0.1
#: Slots of each process's memory of byte costs.
CACHE_BITS = 20


def grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Every byte to predict with the five before it, as 48-bit numbers, and the offsets of the documents.

    The predicted byte is the lowest and the one before it the highest, so sorted numbers
    have those with an equal context of any length together. A document is its words
    with one space between them and an end mark, and starts after end marks only, so it
    depends on no other.
    """
    joined, offsets, _, _ = join_words(words)
    sizes = np.diff(offsets)
    lead = ORDERS - 1
    text = np.full(len(joined) + (lead + 1) * len(sizes), END, np.uint8)
    starts = offsets[:-1] + (lead + 1) * np.arange(len(sizes)) + lead
    text[ranges(starts, sizes)] = joined
    code = text.astype(np.uint64)
    for back in range(1, ORDERS):
        code[back:] |= text[:len(text) - back].astype(np.uint64) << np.uint64(8 * (ORDERS - back))
    return code[ranges(starts, sizes + 1)], np.concatenate([[0], np.cumsum(sizes + 1)])


def _own(codes: np.ndarray, order: int) -> np.ndarray:
    """The context of ``order`` bytes and the byte after it."""
    return (codes >> np.uint64(8 * (ORDERS - order)) << np.uint64(8)) | (codes & np.uint64(255))


def count_contexts(codes: np.ndarray, counts: np.ndarray, orders: Iterable[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each order the sorted contexts with their next byte, and how often those before each occur."""
    tables = []
    for order in orders:
        keys = _own(codes, order)
        at = np.argsort(keys, kind="stable")
        keys, sums = keys[at], np.concatenate([[0], np.cumsum(counts[at], dtype=np.int64)])
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        tables.append((keys[first], sums[np.append(first, len(keys))]))
    return tables


def totals(codes: np.ndarray, tables: list[tuple[np.ndarray, np.ndarray]], orders: Sequence[int]) -> np.ndarray:
    """How often a byte followed each context that shares its first 0 to 8 bits with the code's (orders by 9 by codes)."""
    out = np.zeros((len(orders), 9, len(codes)), np.int64)
    for level, order, (keys, sums) in zip(out, orders, tables):
        own, place = np.unique(_own(codes, order), return_inverse=True)
        for free in range(8, -1, -1):
            low = own >> np.uint64(free) << np.uint64(free)
            level[8 - free] = (sums[np.searchsorted(keys, low + np.uint64(1 << free))] - sums[np.searchsorted(keys, low)])[place]
    return out


def whole_contexts(batches: Iterable[tuple[np.ndarray, ...]], least: int = 1 << 16) -> Iterator[tuple[np.ndarray, ...]]:
    """Join batches of sorted codes (first column) so that codes with the same last SHORT bytes stay together."""
    held: list[tuple[np.ndarray, ...]] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += len(batch[0])
        if size < least:
            continue
        columns = [np.concatenate(c) for c in zip(*held)]
        context = columns[0] >> np.uint64(LOCAL_BITS)
        cut = int(np.searchsorted(context, context[-1]))
        if cut:
            yield tuple(c[:cut] for c in columns)
        held, size = [tuple(c[cut:] for c in columns)], len(context) - cut
    if size:
        yield tuple(np.concatenate(c) for c in zip(*held))


def _bits(codes: np.ndarray) -> np.ndarray:
    return np.stack([(codes >> np.uint64(7 - bit)) & np.uint64(1) for bit in range(8)]).astype(bool)


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -15, 15)))


def _inputs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How much each order speaks for the right bit (orders by bits by codes) and the weight set of each bit."""
    right, every = counts[:, 1:], counts[:, :-1]
    inputs = np.log((right + PRIOR) / (every - right + PRIOR)).astype(np.float32)
    longest = ((every > 0) * np.arange(ORDERS)[:, None, None]).max(axis=0)
    return inputs, longest * 8 + np.arange(8)[:, None]


def _refinement(mixed: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the refinement of each mixed prediction stands."""
    nodes = np.stack([((codes & np.uint64(255)) | np.uint64(256)) >> np.uint64(8 - bit) for bit in range(8)]).astype(np.int64)
    return nodes, np.rint((np.clip(mixed, -8, 8) + 8) * (BINS - 1) / 16).astype(np.int64)


@dataclass
class MixingModel:
    """The mixing weights by bit and longest known context, and the refinement."""

    weights: np.ndarray
    refined: np.ndarray

    def cost(self, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Bits that each byte costs after its context, from the ``totals`` of all orders."""
        inputs, chosen = _inputs(counts)
        sign = np.where(_bits(codes), 1, -1)
        mixed = sign * np.einsum("obn,bno->bn", inputs, self.weights[chosen])
        final = (mixed + self.refined[_refinement(mixed, codes)]) / 2
        return np.log2(1 + np.exp(-sign * final)).sum(axis=0)


@dataclass
class KnownCosts:
    """Costs of some byte codes, which are sorted."""

    codes: np.ndarray
    bits: np.ndarray
    #: Codes that were asked for last, by hash, and their costs. Each process fills its own.
    recent: tuple[np.ndarray, np.ndarray] | None = None

    def find(self, codes: np.ndarray) -> np.ndarray:
        """The cost of each code, NaN for those that aren't held. Text repeats most of its byte contexts."""
        if self.recent is None:
            self.recent = np.full(1 << CACHE_BITS, ~np.uint64(0)), np.zeros(1 << CACHE_BITS, np.float32)
        seen, cost = self.recent
        slot = (mix(codes) >> np.uint64(64 - CACHE_BITS)).astype(np.int64)
        out = cost[slot]
        new = np.flatnonzero(seen[slot] != codes)
        if len(new):
            fresh, place = np.unique(codes[new], return_inverse=True)
            at = np.searchsorted(self.codes, fresh)
            bits = np.full(len(fresh), np.nan, np.float32)
            held = np.flatnonzero(at < len(self.codes))
            held = held[self.codes[at[held]] == fresh[held]]
            bits[held] = self.bits[at[held]]
            out[new] = bits[place]
            # Of new codes that share a slot, one is remembered.
            at, chosen = np.unique(slot[new], return_index=True)
            seen[at], cost[at] = codes[new][chosen], out[new][chosen]
        return out


class Lesson:
    """Learns mixing weights and refinement online from byte codes with their numbers of occurrences.

    The counts that predict a code hold its own occurrences too, so one is taken out first.
    Each weight's steps shrink with what it has moved before, so a frequent context can't upset it.
    """

    def __init__(self, rate: float = 0.02):
        self.rate, self.mass = rate, 0.0
        self.weights, self.moved = np.full((ORDERS * 8, ORDERS), 0.3), np.zeros((ORDERS * 8, ORDERS))
        self.seen, self.total = np.zeros((256, BINS)), np.zeros((256, BINS))

    def learn(self, codes: np.ndarray, counts: np.ndarray, times: np.ndarray, batch: int = 2048) -> None:
        """Learn from the ``totals`` of codes that occur ``times`` in the text, in an order that mixes all contexts."""
        order = np.argsort(mix(codes))
        for start in range(0, len(order), batch):
            at = order[start:start + batch]
            own, weight = codes[at], times[at].astype(float)
            inputs, chosen = _inputs(counts[:, :, at] - 1)
            bits = _bits(own)
            mixed = np.einsum("obn,bno->bn", inputs, self.weights[chosen])
            error = (1 - _squash(mixed)) * weight
            for k in range(ORDERS):
                pull = np.bincount(chosen.ravel(), (error * inputs[k]).ravel(), minlength=ORDERS * 8)
                self.moved[:, k] += pull ** 2
                self.weights[:, k] += self.rate * pull / np.sqrt(self.moved[:, k] + 1e-9)
            place = _refinement(np.where(bits, mixed, -mixed), own)
            each = np.broadcast_to(weight, bits.shape)
            np.add.at(self.total, place, each)
            np.add.at(self.seen, place, each * bits)
            self.mass += weight.sum()

    def state(self) -> np.ndarray:
        """What has been learned, so that the states of several lessons can be added."""
        return np.concatenate([[self.mass], (self.weights * self.mass).ravel(), self.seen.ravel(), self.total.ravel()])


def mixing_model(state: np.ndarray) -> MixingModel:
    """The model of a sum of lessons: their weights averaged by the text each saw, and the refinement over all of it."""
    mass, weights, seen, total = np.split(state, np.cumsum([1, ORDERS * 8 * ORDERS, 256 * BINS]))
    usual = _squash(np.linspace(-8, 8, BINS))
    p = (seen.reshape(256, BINS) + 20 * usual) / (total.reshape(256, BINS) + 20)
    weights = weights.reshape(ORDERS * 8, ORDERS) / mass[0] if mass[0] else np.full((ORDERS * 8, ORDERS), 0.3)
    return MixingModel(weights.astype(np.float32), np.log(p / (1 - p)))
