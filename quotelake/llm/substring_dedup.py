"""Remove passages that earlier documents hold, by relative Lempel-Ziv parsing.

Every document is factored against all documents with a smaller id. The reference
is indexed in blocks: each block holds the word windows whose hash falls into its
range, with the smallest document that has them. A factor starts at a window of
the index and grows while the next window comes from the same document. Windows
across the end of a factor are looked up as well, so a passage that is pieced
together from two neighbouring factors is not missed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.text import FACTORS, Words, join_words, ranges, strings, text_bytes, whole_windows, window_hashes

#: Bytes of text of the documents that are parsed together, and of the text that one index block covers.
GROUP_BYTES, BLOCK_BYTES = 4 << 20, 16 << 20
NO_SOURCE = np.iinfo(np.int64).max
#: Seven bytes of a window's hash go to the index; the block number stands for the eighth.
HASH_BYTES = 7


def check_bytes(text_size: int) -> int:
    """Bytes of a second hash that leave about one chance in 250 of a single confusion in ``text_size`` bytes of text.

    N windows make N * N / 2 pairs, and a window takes about six bytes of text.
    """
    pair_bits = 2 * (text_size.bit_length() - 3)
    return min(8, max(0, -(-(pair_bits - 8 * HASH_BYTES) // 8)))


def _windows(group: pa.Table, size: int) -> tuple[pa.Table, Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted documents, their words, where whole windows start, two hashes of each, and the first window equal to each."""
    group = group.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    words = Words(*text_bytes(pc.fill_null(group.column("text"), "").combine_chunks()))
    at = np.flatnonzero(whole_windows(words.first, size))
    word_hashes = words.hashes()
    hashes, second = (window_hashes(word_hashes, size, factor)[at] for factor in FACTORS)
    _, first, same = np.unique(hashes, return_index=True, return_inverse=True)
    return group, words, at, hashes, second, first[same]


def _by_block(hashes: np.ndarray, first: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct windows by index block, in text order within one, and where each block starts among them."""
    distinct = np.flatnonzero(first == np.arange(len(first)))
    block = ((hashes[distinct] >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(block, kind="stable")
    return distinct[order], np.searchsorted(block[order], np.arange(blocks + 1))


def _doc_ids(group: pa.Table) -> np.ndarray:
    """Ids for comparison; null ranks first."""
    return pc.fill_null(group.column("doc_id").cast(pa.int64()), np.iinfo(np.int64).min).to_numpy()


def _index_entries(size: int, blocks: int, check: int) -> Callable[[pa.Table], pa.Table]:
    """For each index block, the hashes of a group's distinct windows and the smallest document of the group with each."""

    def run(group: pa.Table) -> pa.Table:
        number = group.column("group")[0].as_py()
        group, words, at, hashes, second, first = _windows(group, size)
        sent, bounds = _by_block(hashes, first, blocks)
        used = np.flatnonzero(np.diff(bounds))
        doc = np.searchsorted(words.first, at[sent], side="right") - 1
        keys = np.concatenate([_bytes(hashes[sent])[:, :HASH_BYTES], _bytes(second[sent])[:, :check]], axis=1)
        # A block's windows from one document are a run: its id and its length are enough.
        new = np.diff(doc, prepend=-1) != 0
        new[bounds[used]] = True
        runs = np.flatnonzero(new)
        run_ids, run_sizes = _doc_ids(group)[doc[runs]], np.diff(runs, append=len(doc))
        run_bounds = np.searchsorted(runs, bounds)
        return pa.table({
            "block": pa.array(used, pa.int32()), "group": pa.array(np.full(len(used), number), pa.int32()),
            "hashes": pa.array([keys[bounds[b]:bounds[b + 1]].tobytes() for b in used], pa.binary()),
            "docs": pa.array([run_ids[run_bounds[b]:run_bounds[b + 1]].tobytes() for b in used], pa.binary()),
            "sizes": pa.array([run_sizes[run_bounds[b]:run_bounds[b + 1]].astype(np.int32).tobytes() for b in used], pa.binary())})

    return run


def _bytes(hashes: np.ndarray) -> np.ndarray:
    """The eight bytes of each hash, lowest first."""
    return np.ascontiguousarray(hashes, "<u8").view(np.uint8).reshape(-1, 8)


def _numbers(parts: np.ndarray) -> np.ndarray:
    """Hashes from their lowest bytes; missing bytes are zero."""
    whole = np.zeros((len(parts), 8), np.uint8)
    whole[:, :parts.shape[1]] = parts
    return whole.view("<u8").ravel()


def _sources(check: int) -> Callable[[pa.Table], pa.Table]:
    """For each group's windows in a block, the smallest document that holds them, where that is outside the group."""

    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        hashes, second, docs, counts = [], [], [], []
        for row in range(block.num_rows):
            parts = np.frombuffer(block.column("hashes")[row].as_buffer(), np.uint8).reshape(-1, HASH_BYTES + check)
            hashes.append(_numbers(parts[:, :HASH_BYTES]))
            second.append(_numbers(parts[:, HASH_BYTES:]) if check else parts[:0, 0])
            docs.append(np.repeat(np.frombuffer(block.column("docs")[row].as_buffer(), np.int64),
                                  np.frombuffer(block.column("sizes")[row].as_buffer(), np.int32)))
            counts.append(len(parts))
        source = least_documents(np.concatenate(hashes), np.concatenate(second), np.concatenate(docs))
        found = [part if (part != NO_SOURCE).any() else part[:0] for part in np.split(source, np.cumsum(counts)[:-1])]
        return pa.table({"group": block.column("group"), "block": block.column("block"), "sources": pa.array([x.tobytes() for x in found], pa.binary())})

    return run


def least_documents(hashes: np.ndarray, second: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The smallest document with the same window, for each window; NO_SOURCE where it has none smaller than its own.

    Windows are equal if both hashes are; ``second`` may be empty.
    """
    order = np.argsort(hashes)
    new = np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0
    if len(second) and (np.diff(second[order], prepend=second[order[:1]])[~new] != 0).any():
        order = np.lexsort((second, hashes))
        new = (np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0) | (np.diff(second[order], prepend=second[order[:1]]) != 0)
    starts = np.flatnonzero(new)
    least = np.repeat(np.minimum.reduceat(docs[order], starts), np.diff(starts, append=len(order)))
    source = np.empty(len(docs), np.int64)
    source[order] = least
    source[source >= docs] = NO_SOURCE
    return source


def _parse(size: int, blocks: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Factors of each document, and its text without them."""

    def run(group: pa.Table, answers: pa.Table) -> pa.Table:
        group, words, at, hashes, _, first = _windows(group, size)
        sent, bounds = _by_block(hashes, first, blocks)
        doc = np.searchsorted(words.first, at, side="right") - 1
        own = _doc_ids(group)[doc]
        source = own.copy()
        for b, found in zip(answers.column("block").to_pylist(), answers.column("sources")):
            if len(found.as_buffer() or b""):
                windows = sent[bounds[b]:bounds[b + 1]]
                source[windows] = np.minimum(own[windows], np.frombuffer(found.as_buffer(), np.int64))
        source = source[first]
        known = source < own
        at, source, doc = at[known], source[known], doc[known]
        starts = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(source, prepend=NO_SOURCE) != 0) | (np.diff(doc, prepend=-1) != 0))
        begin, end = at[starts], at[np.append(starts[1:], len(at)) - 1] + size if len(at) else at
        keep = np.ones(len(words.starts), dtype=bool)
        keep[ranges(begin, end - begin)] = False
        data, offsets, _, _ = join_words(words, keep)
        factors = pa.StructArray.from_arrays([pa.array(x) for x in (begin - words.first[doc[starts]], end - words.first[doc[starts]], source[starts])],
                                             ["start", "end", "source"])
        removed = words.counts() - np.diff(np.concatenate([[0], np.cumsum(keep)])[words.first])
        return pa.table({"doc_id": group.column("doc_id"), "n_words": words.counts().astype(np.int64), "n_removed": removed.astype(np.int64),
                         "text": strings(data, offsets),
                         "factors": pa.ListArray.from_arrays(pa.array(np.searchsorted(doc[starts], np.arange(len(words.counts()) + 1)), pa.int32()), factors)})

    return run


def remove_copied_passages(spark: SparkSession, docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word in a run of ``window`` words that a document with a smaller id also holds.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``, the
    remaining words joined by single spaces as ``text``, and ``factors``: the copied
    passages as word positions (``end`` exclusive) with their source document.

    Windows are judged on the text as it came, not on what is left. Rows that share an
    id keep what only they have in common; a null id counts as the smallest. A null
    text has no words and becomes empty; a table without rows gives none. Ids must be
    integers.

    Text moves between machines once. Each group of documents sends a window to the index
    once, with its smallest document, so a passage that very many documents share adds no
    more to an index block than there are groups. Windows are compared by hashes that grow
    with the corpus (see ``check_bytes``).
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups, blocks = max(least, -(-size // GROUP_BYTES)), max(least, -(-size // BLOCK_BYTES))
    check = check_bytes(size)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", F.substring("text", 1, 64)), F.lit(groups)).cast("int").alias("group"))
    entries = dealt.groupBy("group").applyInArrow(_index_entries(window, blocks, check), "block int, group int, hashes binary, docs binary, sizes binary")
    answers = entries.groupBy("block").applyInArrow(_sources(check), "group int, block int, sources binary").where("length(sources) > 0")
    return dealt.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(
        _parse(window, blocks),
        f"doc_id {id_type}, n_words long, n_removed long, text string, factors array<struct<start long, end long, source long>>")
