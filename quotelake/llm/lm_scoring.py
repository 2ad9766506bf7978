"""Score documents by how likely a language model of the corpus finds them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.context_mixing import (
    LOCAL_BITS, ORDERS, SHORT, SHORT_MASK, KnownCosts, Lesson, count_contexts, grams, mixing_model, totals, whole_contexts)
from quotelake.llm.text import LOWER, Words, pieces
from quotelake.session import write_once

WORD, GRAM = 0, 1
#: Words that make up at least this share of all tokens go to every task: at most as many as the number says.
MOST_SHARED = 1 << 19
#: As many of the most frequent byte contexts go to every task with their costs.
MOST_CODES = 1 << 20
#: Text whose counts a task merges before it sends them on.
COUNTED_BYTES = 12 << 20
#: Byte contexts that are priced at a time.
STEP = 1 << 14


class _Tally:
    """Counts of 64-bit keys, merged whenever many have come in."""

    def __init__(self, limit: int = 1 << 20):
        self.keys, self.counts, self.size, self.limit = [], [], 0, limit

    def add(self, values: np.ndarray) -> None:
        found = pc.value_counts(pa.array(values))
        self.keys.append(found.field(0).to_numpy())
        self.counts.append(found.field(1).to_numpy())
        self.size += len(found)
        if self.size > self.limit:
            self.merge()
            self.limit = max(self.limit, 2 * self.size)

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.keys:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        keys = np.concatenate(self.keys)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        keys, counts = keys[first], np.add.reduceat(np.concatenate(self.counts)[order], first) if len(first) else np.zeros(0, np.int64)
        self.keys, self.counts, self.size = [keys], [counts], len(keys)
        return keys, counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of the training texts and byte contexts of all texts, with their counts in training texts and in all."""
    for part in (part for batch in batches for part in pieces(batch, limit=COUNTED_BYTES)):
        tallies = {(WORD, True): _Tally(), (GRAM, True): _Tally(), (GRAM, False): _Tally()}
        for piece in pieces(part):
            learned = piece.column("learned")
            for training, chosen in ((True, learned), (False, pc.invert(learned))):
                words = Words.of(piece.filter(chosen).column("text"), fold=LOWER)
                tallies[GRAM, training].add(grams(words)[0])
                if training:
                    tallies[WORD, True].add(words.hashes())
        for (kind, training), tally in tallies.items():
            keys, counts = tally.merge()
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind), pa.int32()), pa.array(keys.view(np.int64)), pa.array(counts * training),
                                              pa.array(counts)], ["kind", "key", "n", "uses"])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Sorted codes with their counts, and the counts of all their long contexts."""
    columns = ([batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "n", "uses")] for batch in batches)
    for codes, n, uses in whole_contexts((key.view(np.uint64), n, uses) for key, n, uses in columns):
        yield codes, n, uses, count_contexts(codes, n, range(SHORT, ORDERS))


def _byte_costs(spark: SparkSession, contexts: DataFrame) -> DataFrame:
    """What each byte of the corpus costs after its context: ``code``, its ``uses`` and ``bits``.

    How to mix the counts is learned from every byte of the training texts: each task
    learns from the contexts it holds, and the weights are averaged.
    """
    few = contexts.where("n > 0").groupBy(F.col("key").bitwiseAND(F.lit(SHORT_MASK)).alias("key")).agg(F.sum("n").alias("n")).toArrow()
    counted = spark.sparkContext.broadcast(count_contexts(few.column("key").to_numpy().view(np.uint64), few.column("n").to_numpy(), range(SHORT)))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lesson = Lesson()
        for codes, n, _, long in _contexts(batches):
            known = np.flatnonzero(n)
            for start in range(0, len(known), STEP):
                own = known[start:start + STEP]
                lesson.learn(codes[own], totals(codes[own], counted.value + long, range(ORDERS)), n[own])
        yield pa.RecordBatch.from_arrays([pa.array([lesson.state().tobytes()], pa.binary())], ["state"])

    ordered = contexts.select("key", "n", "uses").repartition(F.shiftright("key", LOCAL_BITS)).sortWithinPartitions("key")
    # One small state per task.
    model = mixing_model(sum((np.frombuffer(r.state) for r in ordered.mapInArrow(learn, "state binary").toLocalIterator()), Lesson().state()))
    learned = spark.sparkContext.broadcast(model)

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, _, uses, long in _contexts(batches):
            for start in range(0, len(codes), STEP):
                own = codes[start:start + STEP]
                bits = learned.value.cost(own, totals(own, counted.value + long, range(ORDERS)))
                yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(uses[start:start + STEP]), pa.array(bits.astype(np.float32))],
                                                 ["code", "uses", "bits"])

    return write_once(spark, ordered.mapInArrow(price, "code long, uses long, bits float"), "byte-costs")


def _least_uses(costs: DataFrame) -> int:
    """At most MOST_CODES codes are used more often than this."""
    sizes = costs.groupBy("uses").count().toPandas().sort_values("uses", ascending=False)
    beyond = sizes["uses"][sizes["count"].cumsum() > MOST_CODES]
    return int(beyond.iloc[0]) if len(beyond) else 0


def _score(costs, shared_words):
    """What the frequent bytes of each text cost and its frequent words add to the base score, and its other bytes and words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words, logs = shared_words.value
        for batch in batches:
            for piece in pieces(batch):
                words = Words.of(piece.column("text"), fold=LOWER)
                codes, offsets = grams(words)
                hashes = words.hashes()
                at = np.searchsorted(known_words, hashes)
                rare = known_words[at] != hashes
                known = np.concatenate([[0.0], np.cumsum(np.where(rare, 0.0, logs[at]))])[words.first]
                rare_first = np.concatenate([[0], np.cumsum(rare)])[words.first]
                bits = costs.value.find(codes).astype(float)
                other = np.isnan(bits)
                other_first = np.concatenate([[0], np.cumsum(other)])[offsets]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(words.counts().astype(np.int64)), pa.array(np.diff(offsets)),
                     pa.array(np.add.reduceat(np.where(other, 0.0, bits), offsets[:-1])), pa.array(np.diff(known)),
                     pa.ListArray.from_arrays(pa.array(rare_first, pa.int32()), pa.array(hashes[rare].view(np.int64))),
                     pa.ListArray.from_arrays(pa.array(other_first, pa.int32()), pa.array(codes[other].view(np.int64)))],
                    ["doc_id", "n_words", "n_bytes", "bits", "shared", "rare", "codes"])

    return run


def score_documents(spark: SparkSession, docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of each text under context mixing and under word frequencies alone.

    ``training`` says which rows of ``docs`` the models learn from. Text counts as its words
    between whitespace, A-Z in lower case, and an end. Returns one row per row of ``docs``:
    ``doc_id``; ``n_tokens``, words and the end; ``n_known``, those that training rows hold;
    ``train_tokens``; ``base_score``, from the words' frequencies with one added to each count;
    ``score``, from the context-mixing model; and ``bits_per_byte`` of that.

    Counts and mixing weights cover all training rows, repeated ones too. Null counts as an empty text.
    Without any training row no byte is likelier than another. An empty table gives an empty one. Frequent words and byte contexts are looked up in every
    task, at most MOST_SHARED and MOST_CODES of them; the others are joined.
    """
    learned = docs.where(training)
    counts = write_once(spark, docs.select("text", F.coalesce(training, F.lit(False)).alias("learned")).mapInArrow(_count, "kind int, key long, n long, uses long")
                        .groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")), "corpus-counts")
    words = counts.where(F.col("kind") == WORD).select(F.col("key").alias("word"), "n")
    ends = learned.count()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + (ends > 0)
    least = max(1, total // MOST_SHARED)
    frequent = words.where(F.col("n") > least).toArrow()
    hashes = frequent.column("word").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    # The last entry is for words beyond all others; none has that hash.
    shared = (np.append(hashes[order], ~np.uint64(0)), np.append(np.log10(frequent.column("n").to_numpy() + 1.0)[order], 0.0))
    costs = _byte_costs(spark, counts.where(F.col("kind") == GRAM))
    few_uses = _least_uses(costs)
    often = costs.where(F.col("uses") > few_uses).select("code", "bits").toArrow().sort_by("code")
    known = KnownCosts(often.column("code").to_numpy().view(np.uint64), often.column("bits").to_numpy())
    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = write_once(spark, docs.select("doc_id", "text").mapInArrow(
        _score(spark.sparkContext.broadcast(known), spark.sparkContext.broadcast(shared)),
        f"doc_id {id_type}, n_words long, n_bytes long, bits double, shared double, rare array<long>, codes array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "document-scores")
    rare_words = (scored.select("row", F.explode("rare").alias("word")).join(words.where(F.col("n") <= least), "word", "left")
                  .select("row", F.log10(F.coalesce("n", F.lit(0)) + 1.0).alias("rare"), F.col("n").isNull().cast("long").alias("unknown"), F.lit(0.0).alias("rare_bits")))
    rare_codes = (scored.select("row", F.explode("codes").alias("code")).join(costs.where(F.col("uses") <= few_uses), "code")
                  .select("row", F.lit(0.0).alias("rare"), F.lit(0).cast("long").alias("unknown"), F.col("bits").cast("double").alias("rare_bits")))
    rare = rare_words.union(rare_codes).groupBy("row").agg(*(F.sum(c).alias(c) for c in ("rare", "unknown", "rare_bits")))
    unit = float(np.log10(total + distinct + 1))
    tokens = F.col("n_words") + 1
    bits = F.col("bits") + F.coalesce("rare_bits", F.lit(0.0))
    return scored.drop("rare", "codes").join(rare, "row", "left").select(
        "doc_id", tokens.alias("n_tokens"), (tokens - F.coalesce("unknown", F.lit(0)) - int(not ends)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("shared") + F.coalesce("rare", F.lit(0.0)) + float(np.log10(ends + 1)) - tokens * unit).alias("base_score"),
        (-bits * float(np.log10(2))).alias("score"), (bits / F.col("n_bytes")).alias("bits_per_byte"))
