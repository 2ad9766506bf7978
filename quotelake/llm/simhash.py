"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing.

A fingerprint has 64 bits, cut into three segments of at most 23 bits. The
perfect binary Golay code puts every 23-bit word within 3 bits of exactly one
codeword. A segment's Golay keys are the codewords within 4 bits of it (one or
six), and two segments that differ in at most 2 bits always share one of them.

Let two fingerprints differ in at most 4 bits, a <= b <= c of them per segment.
Either a = 0 and b <= 2: one segment is equal and another shares a Golay key.
Or a = b = 1 and c <= 2: two segments have an equal half each and the third
shares a Golay key. Joining on these two kinds of key therefore finds every
such pair, and each key fixes about 33 bits, so unrelated documents rarely meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.components import component_roots
from quotelake.llm.text import LOWER, Words, join_words, mix, pieces, ranges
from quotelake.session import write_once

MOST_BITS = 4
#: First bit and width of each segment, and the generator polynomial of the Golay code.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
GENERATOR = 0b110001110101
#: Fingerprints of one key that are compared within one task; more are compared block by block.
BLOCK = 1 << 15


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit polynomials by the generator: 0 for codewords."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


def _golay_errors() -> tuple[np.ndarray, np.ndarray]:
    """For each remainder, the error patterns of up to 4 bits that lead to a codeword reachable through
    one flipped bit and 3 corrected ones: 6 columns, and how many of them are in use."""
    patterns = np.array([sum(1 << i for i in c) for k in range(4) for c in combinations(range(23), k)], dtype=np.int64)
    correct = np.zeros(2048, np.int64)
    correct[_remainders(patterns)] = patterns
    flips = np.array([0, *(1 << i for i in range(23))], dtype=np.int64)
    rest = _remainders(flips)
    errors, used = np.zeros((2048, 6), np.int64), np.zeros(2048, np.int64)
    for r in range(2048):
        found = np.unique(flips ^ correct[r ^ rest])
        used[r] = len(found)
        errors[r, :len(found)] = found
    return errors, used


def golay_keys(segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the codewords near each segment, and the position of the segment each belongs to."""
    errors, used = _golay_errors()
    segment = segment.astype(np.int64)
    rest = _remainders(segment)
    at = np.repeat(np.arange(len(segment)), used[rest])
    column = np.arange(len(at)) - np.repeat(np.cumsum(used[rest]) - used[rest], used[rest])
    return (segment[at] ^ errors[rest[at], column]) >> 11, at


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All join keys of each fingerprint, and the position of the fingerprint each belongs to."""
    parts = [(fingerprints >> np.uint64(low)) & np.uint64((1 << width) - 1) for low, width in SEGMENTS]
    golay = [golay_keys(part) for part in parts]
    keys, owners = [], []

    def add(kind: int, exact: np.ndarray, third: int) -> None:
        code, at = golay[third]
        keys.append(mix((exact[at] << np.uint64(18)) | (code.astype(np.uint64) << np.uint64(6)) | np.uint64(kind)))
        owners.append(at)

    for kind, (same, near) in enumerate(permutations(range(3), 2)):
        add(kind, parts[same], near)
    for kind, (i, j, near) in enumerate(((0, 1, 2), (0, 2, 1), (1, 2, 0))):
        for half in range(4):
            left = parts[i] >> np.uint64(11) if half & 1 else parts[i] & np.uint64(0x7FF)
            right = parts[j] >> np.uint64(11) if half & 2 else parts[j] & np.uint64(0x7FF)
            add(8 + 4 * kind + half, left << np.uint64(11) | right, near)
    return np.concatenate(keys), np.concatenate(owners)


def fingerprints(column: pa.Array, shingle: int) -> np.ndarray:
    """SimHash of each text: a bit is set where more than half of the shingles' XXH64 hashes have it set."""
    words = Words.of(column, fold=LOWER)
    joined, _, starts, ends = join_words(words)
    text = joined.tobytes()
    counts = words.counts()
    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    first = ranges(words.first[:-1], shingles)
    last = first + np.repeat(np.minimum(counts, shingle), shingles) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], 42) for a, b in zip(starts[first].tolist(), ends[last].tolist())),
                         np.uint64, len(first))
    out = np.zeros(len(counts), np.uint64)
    if not len(hashes):
        return out
    # Bits are counted in eight byte-wide counters at a time, over runs of at most 255 hashes.
    runs_of = -(-shingles // 255)
    run_doc = np.repeat(np.arange(len(counts)), runs_of)
    run_start = (np.repeat(np.cumsum(shingles) - shingles, runs_of)
                 + 255 * (np.arange(len(run_doc)) - np.repeat(np.cumsum(runs_of) - runs_of, runs_of)))
    full = np.flatnonzero(shingles)
    doc_start = (np.cumsum(runs_of) - runs_of)[full]
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101), run_start)
        ones = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), doc_start, axis=0)
        for byte in range(8):
            out[full] |= (2 * ones[:, byte] > shingles[full]).astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def _fingerprint_rows(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(fingerprints(piece.column("text"), shingle).view(np.int64))],
                                                 ["doc_id", "fingerprint"])

    return run


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            own = batch.column("fingerprint").slice(start, 4096).to_numpy(zero_copy_only=False)
            keys, at = fuzzy_keys(own.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(own[at])], ["key", "fingerprint"])


def nearby(group: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the group's fingerprints exactly as all pairs within ``most_bits`` would.

    Each reached fingerprint looks only at those not reached yet, so a tight group
    of n costs about n comparisons and gives n - 1 links.
    """
    left, right = [], []
    rest = group
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            at = frontier.pop()
            near = np.bitwise_count(rest ^ at) <= most_bits
            if near.any():
                found = rest[near]
                left.append(np.full(len(found), at))
                right.append(found)
                frontier.extend(found)
                rest = rest[~near]
    return (np.concatenate(left), np.concatenate(right)) if left else (group[:0], group[:0])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int, bool]]:
    """Rows sorted by key, as (keys, fingerprints, group bounds, number, last).

    Whole groups come many at a time with number 0. A group of more than BLOCK
    rows comes alone, in numbered parts.
    """
    keys, prints, number = np.zeros(0, np.int64), np.zeros(0, np.uint64), 0
    for batch in batches:
        keys = np.concatenate([keys, batch.column("key").to_numpy(zero_copy_only=False)])
        prints = np.concatenate([prints, batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)])
        bounds = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1])
        if number and len(bounds) > 1:
            yield keys[:bounds[1]], prints[:bounds[1]], np.array([0, bounds[1]]), number, True
            keys, prints, bounds, number = keys[bounds[1]:], prints[bounds[1]:], bounds[1:] - bounds[1], 0
        if len(bounds) > 1:
            yield keys[:bounds[-1]], prints[:bounds[-1]], bounds, 0, True
            keys, prints = keys[bounds[-1]:], prints[bounds[-1]:]
        while len(keys) > BLOCK:
            yield keys[:BLOCK], prints[:BLOCK], np.array([0, BLOCK]), number, False
            keys, prints, number = keys[BLOCK:], prints[BLOCK:], number + 1
    if len(keys):
        yield keys, prints, np.array([0, len(keys)]), number, True


LINKS = "a long, b long, key long, block long, members array<long>"


def _link_rows(most_bits: int):
    """Links between the fingerprints of each key, and the parts of keys that came in parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, prints, bounds, number, last in _groups(batches):
            sizes = np.diff(bounds)
            first = np.repeat(prints[bounds[:-1]], sizes)
            near = np.bitwise_count(prints ^ first) <= most_bits
            linked = near & (prints != first)
            left, right = [first[linked]], [prints[linked]]
            for k in np.flatnonzero((np.add.reduceat(~near, bounds[:-1]) > 0) & (sizes > 2)):
                for side, found in zip((left, right), nearby(np.unique(prints[bounds[k]:bounds[k + 1]]), most_bits)):
                    side.append(found)
            a, b = (np.concatenate(side).view(np.int64) for side in (left, right))
            part = number > 0 or not last
            blanks = pa.nulls(len(a), pa.int64())
            yield _link_batch(a, b, blanks, blanks, pa.nulls(len(a), pa.list_(pa.int64())))
            if part:
                none = pa.nulls(1, pa.int64())
                yield _link_batch(none, none, keys[:1], [number], pa.array([prints.view(np.int64)], pa.list_(pa.int64())))

    return run


def _link_batch(*columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x, pa.int64()) for x in columns],
                                      ["a", "b", "key", "block", "members"])


def _block_pairs(most_bits: int):
    """Links between two parts of one key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one, two = (batch.column(c)[row].values.to_numpy(zero_copy_only=False).view(np.uint64) for c in ("members", "others"))
                for at in one:
                    found = two[np.bitwise_count(two ^ at) <= most_bits]
                    if len(found):
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), at).view(np.int64)), pa.array(found.view(np.int64))], ["a", "b"])

    return run


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 5, most_bits: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``most_bits`` (0 to 4) of 64 bits.

    Returns ``doc_id``, ``fingerprint`` (as a long) and ``component_id``, the
    smallest id that links lead to, one row per row of ``docs``. Text is compared
    as words between whitespace, A-Z in lower case, in runs of ``shingle`` words;
    a shorter text is one run. Texts without words, null ones too, have
    fingerprint 0 and are linked like any other. A null id takes part, but names a
    group only if all its ids are null.

    Equal fingerprints become one before the search, so exact copies cost
    nothing there. Within a key, links form a tree instead of all pairs.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must lie between 0 and {MOST_BITS}")
    marked = write_once(spark, docs.select("doc_id", "text").mapInArrow(
        _fingerprint_rows(shingle), docs.select("doc_id", F.lit(0).cast("long").alias("fingerprint")).schema), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    keys = distinct.select("fingerprint").mapInArrow(_key_rows, "key long, fingerprint long")
    found = write_once(spark, keys.repartition("key").sortWithinPartitions("key", "fingerprint")
                       .mapInArrow(_link_rows(most_bits), LINKS), "fingerprint-links")
    parts = found.where("members is not null")
    pairs = (parts.select("key", "block", "members")
             .join(parts.select("key", F.col("block").alias("other"), F.col("members").alias("others")), "key")
             .where("block < other").select("members", "others").mapInArrow(_block_pairs(most_bits), "a long, b long"))
    roots = component_roots(spark, found.where("a is not null").select("a", "b").unionByName(pairs))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(rooted.join(names, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
