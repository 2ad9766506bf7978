"""Phrases whose words occur together far more often than chance, by prefix-free parsing.

Texts are parsed into chunks: a chunk starts at every word whose hash ends in
four zero bits, and reaches a few words into the next one. Where a chunk starts
depends on the text alone, so repeated passages give the same chunks, and these
form a dictionary with frequencies. Phrases are counted inside the distinct
chunks, weighted by frequency. A phrase belongs to the chunk that its first word
belongs to; the overlap is only read on from there, so nothing counts twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotelake.llm.text import LOWER, NOT_SPACE, Words, join_words, mix, pieces, strings, text_bytes
from quotelake.session import write_once

#: One word in so many starts a chunk, on average.
CHUNK_WORDS = 16
#: Marks in a chunk: the next word is in the same piece of text, starts the next chunk, or starts a new piece.
SAME, OVERLAP, BREAK = b" \t\n"
#: True for the characters that end a piece of text, and for those of a word.
ENDS_PIECE = np.zeros(256, dtype=bool)
ENDS_PIECE[list(b".,;:!?\n\v\f\r")] = True
IN_WORD = ~ENDS_PIECE
IN_WORD[[SAME, OVERLAP]] = False
#: Phrases that a task sums up before it sends them on, and bytes of text whose phrases are counted together.
FLUSH_ROWS, PART_BYTES = 1 << 20, 8 << 20
#: Phrases of a language are ranked in so many shares first.
SHARES = 64


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Byte ranges of the data as strings; ranges may overlap."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    small = np.int32 if max(len(data), offsets[-1]) < 1 << 31 else np.int64
    at = np.repeat((starts - offsets[:-1]).astype(small), lengths)
    at += np.arange(len(at), dtype=small)
    return strings(data[at], offsets)


def _reach(breaks: np.ndarray, last: np.ndarray, at: np.ndarray, longest: int) -> np.ndarray:
    """How many words from each position on, ``longest`` at most, come before the next break and before ``last``."""
    reach = np.minimum(last - at, 1)
    for _ in range(longest - 1):
        then = np.minimum(at + reach, len(breaks) - 1)
        reach += (reach > 0) & (at + reach < last) & ~breaks[then] & (reach < longest)
    return reach


def _chunk_rows(longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Parse texts into chunks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                words = Words(*text_bytes(piece.column("text")), IN_WORD, LOWER)
                n = len(words.starts)
                if not n:
                    continue
                joined, _, starts, ends = join_words(words)
                ended = np.concatenate([[0], np.cumsum(ENDS_PIECE[words.data])])
                opens = np.zeros(n, dtype=bool)
                opens[words.first[:-1][words.counts() > 0]] = True
                breaks = opens.copy()
                breaks[1:] |= ended[words.starts[1:]] > ended[words.ends[:-1]]
                opens |= words.hashes() % np.uint64(CHUNK_WORDS) == 0
                joined[ends[:-1][starts[1:] > ends[:-1]]] = np.where(breaks[1:], BREAK, np.where(opens[1:], OVERLAP, SAME))[starts[1:] > ends[:-1]]
                first = np.flatnonzero(opens)
                last = np.append(first[1:], n)
                overlap = np.where(last < n, _overlap(breaks, last, longest), 0)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("lang").take(pa.array(words.documents()[first])), _slices(joined, starts[first], ends[last + overlap - 1])], ["lang", "chunk"])

    return run


def _overlap(breaks: np.ndarray, at: np.ndarray, longest: int) -> np.ndarray:
    """Words that a chunk takes over from the next one, which starts at ``at``."""
    n = len(breaks)
    inside = (at < n) & ~breaks[np.minimum(at, n - 1)]
    return np.where(inside, _reach(breaks, np.full(len(at), n), at, longest - 1), 0)


def _phrase_rows(longest: int, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Weighted words and longest phrases of the distinct chunks, packed by the part they are counted in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for piece in pieces(batch, "chunk"):
                held.append(_phrases(piece, longest, parts))
                size += held[-1].num_rows
                if size > FLUSH_ROWS:
                    yield from _packed(held)
                    held, size = [], 0
        if size:
            yield from _packed(held)

    return run


def _phrases(piece: pa.RecordBatch, longest: int, parts: int) -> pa.Table:
    data, offsets = text_bytes(piece.column("chunk"))
    words, marks = Words(data, offsets, NOT_SPACE), np.concatenate([[0], np.cumsum(data == OVERLAP)])
    breaks = np.zeros(len(words.starts), dtype=bool)
    breaks[1:] = data[words.starts[1:] - 1] == BREAK
    chunk, hashes = words.documents(), words.hashes()
    own = np.flatnonzero(marks[words.starts] == marks[offsets[chunk]])
    reach = _reach(breaks, words.first[chunk[own] + 1], own, longest)
    more = own[reach > 1]
    data = np.where(data == OVERLAP, np.uint8(SAME), data)
    texts = pa.concat_arrays([_slices(data, words.starts[own], words.ends[own]), _slices(data, words.starts[more], words.ends[more + reach[reach > 1] - 1])])
    part = np.concatenate([mix(hashes[own]), mix(hashes[more] * np.uint64(3) + hashes[np.minimum(more + 1, len(hashes) - 1)])]) % np.uint64(parts)
    owner = pa.array(chunk[np.concatenate([own, more])])
    return pa.table({"part": part.astype(np.int32), "lang": piece.column("lang").take(owner), "phrase": texts, "n": piece.column("n").take(owner)})


def _summed(table: pa.Table, *keys: str) -> pa.Table:
    return table.group_by([*keys, "phrase"]).aggregate([("n", "sum")]).rename_columns([*keys, "phrase", "n"])


def _packed(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    """One row per part and language, with its phrases as compressed lines."""
    table = _summed(pa.concat_tables(tables), "part", "lang").combine_chunks()
    langs = table.column("lang").combine_chunks().dictionary_encode()
    place = table.column("part").to_numpy().astype(np.int64) * len(langs.dictionary) + langs.indices.to_numpy()
    order = np.argsort(place, kind="stable")
    place, table = place[order], table.select(["phrase", "n"]).take(pa.array(order)).combine_chunks()
    starts = np.flatnonzero(np.diff(place, prepend=-1))
    bounds = pa.array(np.append(starts, len(place)), pa.int32())
    lines = pc.binary_join(pa.ListArray.from_arrays(bounds, table.column("phrase").combine_chunks()), "\n")
    counts = np.split(table.column("n").to_numpy(), starts[1:])
    yield pa.RecordBatch.from_arrays(
        [pa.array((place[starts] // len(langs.dictionary)).astype(np.int32)), langs.dictionary.take(pa.array(place[starts] % len(langs.dictionary))),
         pa.array([_compressed(x.as_buffer()) for x in lines], pa.binary()), pa.array([_compressed(x.tobytes()) for x in counts], pa.binary())],
        ["part", "lang", "phrases", "counts"])


def _compressed(data: pa.Buffer | bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _restored(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def _starts_of(table: pa.Table, size: int) -> pa.Table:
    """The first ``size`` words of phrases that have more."""
    data, offsets = text_bytes(table.column("phrase").combine_chunks())
    spaces = np.flatnonzero(data == SAME)
    ends = spaces[np.searchsorted(spaces, offsets[:-1]) + size - 1]
    return table.set_column(table.schema.get_field_index("phrase"), "phrase", _slices(data, offsets[:-1], ends))


def _count(longest: int, least: int) -> Callable[[pa.Table], pa.Table]:
    """Frequent phrases of one part, and per language the number of all its words as the empty phrase."""

    def run(packed: pa.Table) -> pa.Table:
        tables = []
        for row in packed.to_pylist():
            phrases = pc.split_pattern(pa.array([_restored(row["phrases"]).decode()]), "\n").flatten()
            tables.append(pa.table({"lang": pa.repeat(pa.scalar(row["lang"]), len(phrases)), "phrase": phrases, "n": np.frombuffer(_restored(row["counts"]), np.int64)}))
        table = _summed(pa.concat_tables(tables), "lang")
        sizes = pc.add(pc.count_substring(table.column("phrase"), " "), 1)
        single = table.filter(pc.equal(sizes, 1))
        words = single.group_by("lang").aggregate([("n", "sum")])
        found = [pa.table({"lang": words.column("lang"), "phrase": pa.repeat("", len(words)), "words": np.zeros(len(words), np.int32), "n": words.column("n_sum")})]
        for size in range(1, longest + 1):
            whole = single if size == 1 else table.filter(pc.equal(sizes, size))
            if 1 < size < longest:
                whole = _summed(pa.concat_tables([whole, _starts_of(table.filter(pc.greater(sizes, size)), size)]), "lang")
            whole = whole.filter(pc.greater_equal(whole.column("n"), least)).select(["lang", "phrase", "n"])
            found.append(whole.add_column(2, "words", pa.array(np.full(len(whole), size, np.int32))))
        return pa.concat_tables(found)

    return run


def count_phrases(spark: SparkSession, docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """Words and phrases that occur at least ``least`` times in a language, as ``lang``, ``phrase``, ``words`` and ``n``.

    The empty phrase, with 0 words, has the number of all words of the language.
    Every occurrence within a piece of text counts, overlapping ones too.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES)
    chunks = (docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(_chunk_rows(longest), "lang string, chunk string")
              .groupBy("lang", "chunk").agg(F.count("*").alias("n")))
    packed = chunks.mapInArrow(_phrase_rows(longest, parts), "part int, lang string, phrases binary, counts binary")
    return packed.groupBy("part").applyInArrow(_count(longest, least), "lang string, phrase string, words int, n long")


def _joined(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def mine_phrases(spark: SparkSession, docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, most: int = 2000) -> DataFrame:
    """The phrases of each language whose parts belong together most.

    Text is compared with A-Z in lower case. It is split into pieces at ``.,;:!?``
    and line ends, and those into words at spaces and tabs. A phrase has 2 to
    ``longest`` words within one piece and occurs at least ``least`` times (``a``). Cut
    in two, with ``l`` and ``r`` occurrences of the parts, it scores a million times
    ``a * a / (l * r)``, rounded down; the weakest cut counts. A phrase is left out if
    a longer one that contains it has at least ``covered`` percent of its occurrences.

    Returns the ``most`` best phrases of each ``lang`` by score, then frequency, then
    bytes: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and
    ``score``. A null ``lang`` counts as ``und``; null and empty texts have no words.
    Rows are counted as they come, repeated ones too. An empty table gives an empty one.
    """
    counted = write_once(spark, count_phrases(spark, docs, longest, least), "phrases")
    frequent = counted.where("words > 0").select("lang", "phrase", "n")
    phrases = counted.where("words > 1").withColumn("w", F.split("phrase", " "))
    cuts = (phrases.select("lang", "phrase", "words", F.col("n").alias("a"), "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .withColumn("head", _joined(F.col("w"), 1, F.col("k"))).withColumn("tail", _joined(F.col("w"), F.col("k") + 1, F.col("words"))))
    a, l, r = (F.col(c).cast("decimal(18,0)") for c in "alr")
    scored = (cuts.join(frequent.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
              .join(frequent.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
              .withColumn("above", a * a * 1_000_000).withColumn("below", l * r).withColumn("score", F.expr("above div below"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inside = (phrases.where("words > 2").select("lang", "w", "words", "n", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
              .select("lang", "w", "n", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("at"))
              .groupBy("lang", _joined(F.col("w"), F.col("at"), F.col("size")).alias("phrase")).agg(F.max("n").alias("longer")))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    totals = counted.where("words = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    order = (F.desc("cut.score"), F.desc("a"), "phrase")
    # The best of a language are among the best of its shares, so no task sees all phrases of a language.
    first = (kept.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)))
             .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= most))
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
