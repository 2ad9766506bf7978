"""Near-duplicate documents by MinHash with tensored banding, confirmed on whole shingle sets.

A table of banded MinHash needs a key of several minhashes, and finding nearly
every similar pair takes many tables. Here the keys come from 14 small
collections of 3 minhashes each: every pair of collections is a table, whose key
joins the two. So 42 minhashes serve 91 tables, which would otherwise take 546.

Two sets with similarity s share a collection with probability s^3, and meet in a
table if they share two. At s = 0.85, one pair in 26,000 is missed, and far fewer above.

Sets that meet in a table are chained into groups. The members of a group are
then compared as whole sets, so only true links join documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.components import component_roots
from quotelake.llm.text import LOWER, Words, mix, pieces, ranges, whole_windows, window_hashes
from quotelake.session import write_once

COLLECTIONS, PER_COLLECTION = 14, 3
#: Shingles of the sets that are compared within one task. A larger group is compared block against block.
BLOCK = 1 << 18


def shingle_sets(column: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as sorted hashes, and the offsets of the texts in them."""
    words = Words.of(column, fold=LOWER)
    hashes, counts = words.hashes(), words.counts()
    at = np.flatnonzero(whole_windows(words.first, shingle))
    found = [window_hashes(hashes, shingle)[at]]
    docs = [np.searchsorted(words.first, at, side="right") - 1]
    for size in range(1, shingle):
        short = np.flatnonzero(counts == size)
        found.append(window_hashes(hashes[words.first[short][:, None] + np.arange(size)].ravel(), size)[::size])
        docs.append(short)
    docs, found = np.concatenate(docs), np.concatenate(found)
    order = np.lexsort((found, docs))
    docs, found = docs[order], found[order]
    first = np.ones(len(found), dtype=bool)
    first[1:] = (found[1:] != found[:-1]) | (docs[1:] != docs[:-1])
    return found[first], np.searchsorted(docs[first], np.arange(len(counts) + 1))


def _digests(sets: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """128 bits that stand for each whole set."""
    data = sets.tobytes()
    return [hashlib.blake2b(data[8 * a:8 * b], digest_size=16).digest() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]


def sketches_of(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash of each collection's minhashes, for every set that isn't empty."""
    full = offsets[:-1][np.diff(offsets) > 0]
    draws = np.random.default_rng(1).integers(0, 1 << 63, (COLLECTIONS, PER_COLLECTION, 2), dtype=np.uint64)
    out = np.zeros((len(full), COLLECTIONS), np.uint64)
    if len(full):
        for c, hashes in enumerate(draws):
            for factor, shift in hashes:
                out[:, c] = mix(out[:, c] + np.minimum.reduceat(sets * (factor | np.uint64(1)) + shift, full))
    return out


def _marked_rows(shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                sets, offsets = shingle_sets(piece.column("text"), shingle)
                sizes, sketches = np.diff(offsets), np.full(piece.num_rows, None, dtype=object)
                sketches[sizes > 0] = [row.tobytes() for row in sketches_of(sets, offsets)]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(sizes.astype(np.int64)), pa.array(_digests(sets, offsets), pa.binary()), pa.array(sketches, pa.binary())],
                    ["doc_id", "n_shingles", "digest", "sketch"])

    return run


def _chain(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each key with its first node, and links from the other nodes of a key to that one."""
    order = np.argsort(keys, kind="stable")
    keys, nodes = keys[order], nodes[order]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    leader = np.repeat(nodes[starts], np.diff(starts, append=len(keys)))
    left, right = leader[leader != nodes], nodes[leader != nodes]
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    fresh = (np.diff(left, prepend=-1) != 0) | (np.diff(right, prepend=-1) != 0)
    return keys[starts], nodes[starts], left[fresh], right[fresh]


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Table keys of a batch, each with one node, and links between the nodes that met here already."""
    one, two = (np.array(side) for side in zip(*combinations(range(COLLECTIONS), 2)))
    for batch in batches:
        sketches = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint64).reshape(-1, COLLECTIONS)
        tables = mix(mix(sketches[:, one] + np.arange(len(one), dtype=np.uint64)) + sketches[:, two])
        keys, nodes, left, right = _chain(tables.ravel(), np.repeat(batch.column("node").to_numpy(), len(one)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([keys, mix(right.astype(np.uint64))]).view(np.int64)), pa.array(np.concatenate([nodes, left])),
             pa.concat_arrays([pa.nulls(len(nodes), pa.int64()), pa.array(right)])], ["key", "node", "other"])


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the nodes of each key, for rows sorted by key. Ready links pass through."""
    key = leader = None
    for batch in batches:
        ready = batch.filter(batch.column("other").is_valid())
        fresh = batch.filter(batch.column("other").is_null())
        left, right = [ready.column("node").to_numpy()], [ready.column("other").to_numpy(zero_copy_only=False)]
        if fresh.num_rows:
            keys, nodes = fresh.column("key").to_numpy(), fresh.column("node").to_numpy()
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            leaders = nodes[starts]
            if keys[0] == key:
                leaders[0] = leader
            key, leader = keys[-1], leaders[-1]
            leaders = np.repeat(leaders, np.diff(starts, append=len(keys)))
            left.append(leaders[leaders != nodes])
            right.append(nodes[leaders != nodes])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in (left, right)], ["a", "b"])


def links(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the sets exactly as all pairs with ``100 * common >= percent * union`` would.

    Each set is compared once, through an index of shingles, with all sets that
    share one with it, and links only to sets that weren't reached before.
    """
    sizes = np.array([len(s) for s in sets])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    _, shingles, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sets)), sizes)[np.argsort(shingles, kind="stable")]
    starts = np.cumsum(counts) - counts
    fresh = np.ones(len(sets), dtype=bool)
    left, right = [], []
    for root in range(len(sets)):
        if not fresh[root]:
            continue
        fresh[root], frontier = False, [root]
        while frontier:
            at = frontier.pop()
            own = shingles[offsets[at]:offsets[at + 1]]
            own = own[counts[own] > 1]
            common = np.bincount(owners[ranges(starts[own], counts[own])], minlength=len(sets))
            found = np.flatnonzero(fresh & (100 * common >= percent * (sizes[at] + sizes - common)))
            fresh[found] = False
            frontier.extend(found.tolist())
            left.extend([at] * len(found))
            right.extend(found.tolist())
    return np.array(left, np.int64), np.array(right, np.int64)


def _set_rows(shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                sets, offsets = shingle_sets(piece.column("text"), shingle)
                whole = [part.tobytes() for part in np.split(sets, offsets[1:-1])]
                yield pa.RecordBatch.from_arrays([pa.array(_digests(sets, offsets), pa.binary()), pa.array(whole, pa.binary())], ["digest", "shingles"])

    return run


def _confirm(percent: int) -> Callable[[pa.Table], pa.Table]:
    def run(members: pa.Table) -> pa.Table:
        nodes = members.column("node").to_numpy()
        left, right = links([np.frombuffer(s.as_buffer(), np.uint64) for s in members.column("shingles")], percent)
        return pa.table({"a": nodes[left], "b": nodes[right]})

    return run


def near_duplicate_sets(spark: SparkSession, docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    A document's set holds its distinct runs of ``shingle`` words, A-Z in lower
    case; a text with fewer words is one run. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id that links lead to, one row per row of
    ``docs``. A document without words has an empty set and is alone. Equal sets are
    always linked, so rows that share an id or a text are no special case. A null id
    takes part, but names a group only if all its ids are null.

    Equal sets become one before the search. A table key that very many sets share
    costs each task one row, and gives one link per set instead of all pairs. A
    group of more than BLOCK shingles is compared block against block, so a task
    holds two blocks at most; its work grows with the square of such a group.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    marked = write_once(spark, docs.select("doc_id", "text").mapInArrow(
        _marked_rows(shingle), f"doc_id {id_type}, n_shingles long, digest binary, sketch binary"), "shingle-sets")
    # A number per set: written once, so that it never changes.
    sets = write_once(spark, marked.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("least"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
        .withColumn("node", F.monotonically_increasing_id()), "distinct-sets")
    keys = sets.select("node", "sketch").mapInArrow(_key_rows, "key long, node long, other long")
    meetings = keys.repartition("key").sortWithinPartitions("key", "node").mapInArrow(_meetings, "a long, b long").distinct()
    roots = component_roots(spark, meetings)
    members = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    groups = write_once(spark, members.join(sets.drop("sketch"), "node"), "candidate-groups")
    sizes = groups.groupBy("root").agg(F.sum("n_shingles").alias("size")).withColumn("blocks", F.ceil(F.col("size") / BLOCK))
    units = max(1, (groups.agg(F.sum("n_shingles")).first()[0] or 0) // BLOCK)
    # Small groups share units of work; a large one has a unit for each pair of its blocks.
    placed = (groups.join(sizes, "root").withColumn("large", F.col("blocks") > 1)
              .withColumn("own", F.pmod(F.xxhash64("node"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("node", "digest", "large", F.when(F.col("large"), F.col("root")).otherwise(F.pmod(F.xxhash64("root"), F.lit(units))).alias("unit"),
                      F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    texts = docs.select("doc_id", "text").join(groups.select("least").distinct(), F.col("doc_id").eqNullSafe(F.col("least")), "left_semi")
    whole = texts.mapInArrow(_set_rows(shingle), "digest binary, shingles binary").groupBy("digest").agg(F.first("shingles").alias("shingles"))
    confirmed = (placed.join(whole, "digest").groupBy("large", "unit", "low", "high")
                 .applyInArrow(_confirm(percent), "a long, b long"))
    rooted = sets.join(component_roots(spark, confirmed), "node", "left").select("digest", "least", F.coalesce("root", "node").alias("root"))
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = marked.join(rooted.join(names, "root").select("digest", "component_id"), "digest", "left")
    return named.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
