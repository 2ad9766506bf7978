"""Find documents that hold passages of a benchmark, by a prefix-filtered join on word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.text import LETTER_OR_DIGIT, LOWER, Words, pieces, ranges, whole_windows, window_hashes
from quotelake.session import write_once

#: Bits of the filter that documents are read against, for each passage and at most (64 MB in each process).
BITS_PER_PASSAGE, MOST_BITS = 64, 1 << 29


def _longs(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Lists of longs of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values.view(np.int64)))


def _benchmark_windows(size: int, shingle: int):
    """One row per window of an item: its word hashes and its shingle hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, limit=1 << 17):
                words = Words.of(piece.column("text"), LETTER_OR_DIGIT, LOWER)
                hashes, counts = words.hashes(), words.counts()
                windows = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
                item = np.repeat(np.arange(len(counts)), windows)
                starts = ranges(words.first[:-1], windows)
                length = np.minimum(counts, size)[item]
                own = np.minimum(length, shingle)
                shingles = np.zeros(int((length - own + 1).sum()), np.uint64)
                at, size_of = ranges(starts, length - own + 1), np.repeat(own, length - own + 1)
                for k in np.unique(own):
                    chosen = size_of == k
                    shingles[chosen] = window_hashes(hashes, int(k))[at[chosen]]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("item_id").take(pa.array(item)), pa.array(own, pa.int32()),
                     _longs(hashes[ranges(starts, length)], length), _longs(shingles, length - own + 1)],
                    ["item_id", "shingle_words", "words", "shingles"])

    return run


def _candidates(filter_bits, lengths: list[int], size: int):
    """Word count of each document and the shingles that pass the filter, with the words around them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(filter_bits.value, np.uint64)
        for batch in batches:
            for piece in pieces(batch):
                words = Words.of(piece.column("text"), LETTER_OR_DIGIT, LOWER)
                hashes, found, shingles = words.hashes(), [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
                for k in lengths:
                    own = window_hashes(hashes, k)
                    slot = own % np.uint64(64 * len(bits))
                    hit = np.flatnonzero((bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool) & whole_windows(words.first, k))
                    found.append(hit)
                    shingles.append(own[hit])
                at, shingle = np.concatenate(found), np.concatenate(shingles)
                order = np.argsort(at, kind="stable")
                at, shingle = at[order], shingle[order]
                bounds = np.searchsorted(at, words.first)
                start, end = (np.repeat(x, np.diff(bounds)) for x in (words.first[:-1], words.first[1:]))
                low, high = np.maximum(at - size + 1, start), np.minimum(at + size, end)
                around = _longs(hashes[ranges(low, high - low)], high - low)
                candidates = pa.StructArray.from_arrays(
                    [pa.array(shingle.view(np.int64)), pa.array(at - start), pa.array(low - start), around], ["shingle", "at", "low", "around"])
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(words.counts().astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), candidates)], ["doc_id", "n_words", "candidates"])

    return run


def benchmark_overlap(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = 13, shingle: int = 5) -> DataFrame:
    """Words of each document that lie in a passage of the benchmark.

    A passage is ``window`` consecutive words of an item; an item with fewer words is
    one passage. Words are runs of digits, letters A-Z in either case and non-ASCII
    characters. Returns one row per row of ``docs``: ``doc_id``, ``n_words``,
    ``n_hit`` and ``items``, the ids of the items whose passages occur.

    A document can hold a passage only if it holds the passage's rarest shingle. So
    that shingle alone is joined; its place in the passage bounds where the passage
    can start and end, and the words there are then compared. Rarity counts the
    benchmark's own passages, and affects speed only. Documents meet the join only with
    shingles that pass a bit filter, which grows with the number of passages up to MOST_BITS;
    beyond some 8 million passages more shingles pass it and meet the join.

    Null or wordless texts hold nothing and null or wordless items are in nothing. Repeated
    items each count; a null ``item_id`` marks words but names no item.
    """
    columns = "item_id {}, shingle_words int, words array<long>, shingles array<long>".format(benchmark.schema["item_id"].dataType.simpleString())
    passages = write_once(spark, benchmark.select("item_id", "text").mapInArrow(_benchmark_windows(window, shingle), columns)
                          .withColumn("passage", F.xxhash64("words")), "benchmark-passages")
    tokens = (passages.dropDuplicates(["passage"])
              .select("passage", "words", "shingle_words", F.posexplode("shingles").alias("offset", "shingle")))
    rarity = tokens.groupBy("shingle").agg(F.count("*").alias("n"))
    prefix = write_once(spark, tokens.join(rarity, "shingle").groupBy("passage").agg(
        F.min_by(F.struct("shingle", "offset", "words", "shingle_words"), F.struct("n", "shingle", "offset")).alias("least"))
        .select("passage", "least.*"), "benchmark-prefixes")
    size = min(MOST_BITS, 1 << max(16, (BITS_PER_PASSAGE * prefix.count()).bit_length()))
    slot = F.col("shingle").bitwiseAND(F.lit(size - 1))
    filled = (prefix.select(F.shiftright(slot, 6).cast("int").alias("at"), F.expr("shiftleft(1L, int(shingle & 63))").alias("bits"))
              .groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow())
    bits = np.zeros(size // 64, np.int64)
    bits[filled.column("at").to_numpy()] = filled.column("bits").to_numpy()
    lengths = sorted(r[0] for r in prefix.select("shingle_words").distinct().collect())
    scanned = write_once(spark, docs.select("doc_id", "text").mapInArrow(
        _candidates(spark.sparkContext.broadcast(bits.tobytes()), lengths, window),
        "doc_id {}, n_words long, candidates array<struct<shingle long, at long, low long, around array<long>>>".format(
            docs.schema["doc_id"].dataType.simpleString())).withColumn("row", F.monotonically_increasing_id()), "benchmark-candidates")
    start = F.col("at") - F.col("offset")
    found = write_once(spark, scanned.select("row", "n_words", F.inline("candidates")).join(prefix, "shingle")
                       .withColumn("start", start).withColumn("end", start + F.size("words"))
                       .where((F.col("start") >= 0) & (F.col("end") <= F.col("n_words")))
                       .where(F.slice("around", (F.col("start") - F.col("low") + 1).cast("int"), F.size("words")) == F.col("words"))
                       .select("row", "start", "end", "passage"), "benchmark-hits")
    spans = found.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    covered = F.aggregate("spans", zero, lambda s, x: F.struct(
        (s.n + F.greatest(x.end - F.greatest(x.start, s.end), F.lit(0))).alias("n"), F.greatest(s.end, x.end).alias("end")), lambda s: s.n)
    items = (found.select("row", "passage").distinct().join(passages.select("passage", "item_id").distinct(), "passage")
             .groupBy("row").agg(F.collect_set("item_id").alias("items")))
    hits = spans.select("row", covered.alias("n_hit")).join(items, "row")
    return scanned.select("row", "doc_id", "n_words").join(hits, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast(items.schema["items"].dataType)).alias("items"))


def contaminated(n_words, n_hit, least_share: int = 20):
    """True where at least one word in ``least_share`` lies in a passage of the benchmark."""
    return (n_hit > 0) & (least_share * n_hit >= n_words)
