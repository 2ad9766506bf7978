"""Repair the structure of conversations with the cheapest edits.

A well-formed conversation is empty, or has an optional system turn and then
pairs of a user and an assistant turn. The edits are: keep a turn (K, free),
give it the role that the place needs (R, 1), delete it (D, 2), or insert an
empty turn (I, 5). Blank turns and repeats must go; a truncated turn that stays
costs 5 more.

What an edit costs depends only on the roles and faults of the turns, so each
conversation is reduced to a signature of one letter per turn. Signatures of
all conversations form one automaton that shares their endings: a node stands
for everything that may follow a turn. Sorted from the end, each ending comes
once, and its cost to go and best edits are computed once per grammar state.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import Window

from quotelake.llm.columns import WHITESPACE
from quotelake.session import write_once

#: What may follow each state of the grammar: the start, and after a system, a user and an assistant turn.
GRAMMAR = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = ("su", "ua", "au")
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Faults of a turn, and the signature's letter for a turn that must go.
SOUND, BLANK, DUPLICATE, CUT_OFF = range(4)
MUST_GO = "x"
FLUSH_BYTES = 4 << 20


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(records: Iterable[tuple], schema: pa.Schema, size: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """Record batches of about FLUSH_BYTES, so that long texts don't pile up."""
    rows, held = [], 0

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)

    for record in records:
        rows.append(record)
        held += 64 + size(record)
        if held > FLUSH_BYTES:
            yield packed()
            rows, held = [], 0
    if rows:
        yield packed()


def _letter(initial: str, fault: int) -> str:
    if fault in (BLANK, DUPLICATE):
        return MUST_GO
    letter = initial if initial in ("s", "u", "a") else "o"
    return letter.upper() if fault == CUT_OFF else letter


def _sign(schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per conversation: its counts and its signature. Turns come in order, and none is held."""

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, turns in groupby(_records(batches), key=lambda turn: turn[0]):
            signature, faults, illegal = [], [0] * 4, 0
            first = last = before = None
            distinct = 0
            for _, turn, initial, fault in turns:
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
                illegal += before is not None and before + initial not in LEGAL_PAIRS
                before = initial
                faults[fault] += 1
                signature.append(_letter(initial, fault))
            gaps = last - first + 1 - distinct if distinct else 0
            yield conv_id, gaps, faults[BLANK], faults[DUPLICATE], faults[CUT_OFF], illegal, "".join(signature)

    return lambda batches: _batches(conversations(batches), schema, lambda record: len(record[-1]))


def _with_inserts(costs: list[float], edits: list[str], states: list[int]) -> tuple[tuple[float, ...], tuple[tuple[str, int], ...]]:
    """Let every state insert turns first where that is cheaper, or as cheap and alphabetically earlier."""
    ahead = [next((following[r] for r in ROLES if r in following), None) for following in GRAMMAR]
    for _ in GRAMMAR:
        for state, after in enumerate(ahead):
            if (INSERT + costs[after], "I") < (costs[state], edits[state][:1]):
                costs[state], edits[state], states[state] = INSERT + costs[after], "I" + edits[after], states[after]
    return tuple(costs), tuple(zip(edits, states))


@cache
def _step(letter: str, after: tuple[float, ...]) -> tuple[float, tuple[float, ...], tuple[tuple[str, int], ...]]:
    """Cost to go from each grammar state in front of a turn, and the edits up to and including that turn.

    ``after`` holds the costs behind the turn, less their least value. The result
    is scaled in the same way, so the few patterns of costs that exist are
    computed once; its first part is what was taken off.
    """
    costs, edits, states = [], [], []
    extra = TRUNCATED if letter.isupper() else 0
    for state, following in enumerate(GRAMMAR):
        ways = [(DELETE + after[state], "D", state)]
        if letter != MUST_GO:
            if letter.lower() in following:
                ways.append((extra + after[following[letter.lower()]], "K", following[letter.lower()]))
            ways += [(REROLE + extra + after[following[role]], "R", following[role]) for role in ROLES if role in following]
        cost, edit, then = min(ways)
        costs.append(cost), edits.append(edit), states.append(then)
    costs, moves = _with_inserts(costs, edits, states)
    least = min(costs)
    return least, tuple(cost - least for cost in costs), moves


class Endings:
    """The automaton's nodes on the way from the end of the latest signature to its start."""

    def __init__(self):
        costs, moves = _with_inserts([0 if s in ENDS else float("inf") for s in range(len(GRAMMAR))], [""] * len(GRAMMAR), list(range(len(GRAMMAR))))
        self.backward, self.nodes = "", [(0, costs, moves)]

    def cheapest(self, backward: str) -> tuple[int, str]:
        """Cost and edits of a signature given backward. In sorted order, each shared ending is computed once."""
        shared = next((k for k, (a, b) in enumerate(zip(backward, self.backward)) if a != b), min(len(backward), len(self.backward)))
        del self.nodes[shared + 1:]
        for letter in backward[shared:]:
            base, costs, _ = self.nodes[-1]
            least, costs, moves = _step(letter, costs)
            self.nodes.append((base + least, costs, moves))
        self.backward = backward
        state, edits = 0, []
        for _, _, moves in reversed(self.nodes):
            edit, state = moves[state]
            edits.append(edit)
        base, costs, _ = self.nodes[-1]
        return int(base + costs[0]), "".join(edits)


def _plan(schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endings = Endings()
        plans = ((backward[::-1], *endings.cheapest(backward)) for backward, in _records(batches))
        return _batches(plans, schema, lambda record: 2 * len(record[0]))

    return run


def _turns(turns: DataFrame) -> DataFrame:
    """The columns that matter, null roles and texts as empty ones."""
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))


def plan_repairs(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Faults of every conversation and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are read by ``turn`` (nulls first), then role and text. A turn has
    one fault at most: it is blank, or repeats the role and text of an earlier turn,
    or doesn't end with ``.``, ``!`` or ``?`` (truncated).

    Returns one row per ``conv_id``: ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles can't follow
    each other), ``cost``, and ``audit``, one letter per edit. Of equally cheap
    audits, the alphabetically first is taken. Null roles and texts count as empty, a
    null ``conv_id`` is a conversation of its own, and an empty table gives an empty one.

    A conversation passes through one task as a stream: a task holds a letter per
    turn. Text only moves to find repeats.
    """
    ended = F.rtrim("text", F.lit(WHITESPACE))
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (F.when(ended == "", BLANK).when(F.col("copy") > 1, DUPLICATE)
             .when(~F.right(ended, F.lit(1)).isin(".", "!", "?"), CUT_OFF).otherwise(SOUND))
    marked = (_turns(turns).repartition("conv_id").withColumn("copy", F.row_number().over(copies)).withColumn("fault", fault)
              .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal"]
    schema = T.StructType([turns.schema["conv_id"], *(T.StructField(c, T.LongType()) for c in counts), T.StructField("signature", T.StringType())])
    signed = write_once(spark, marked.mapInArrow(_sign(to_arrow_schema(schema)), schema), "conversation-signatures")
    plan = T.StructType([T.StructField("signature", T.StringType()), T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType())])
    plans = (signed.select(F.reverse("signature").alias("backward")).distinct()
             .repartitionByRange("backward").sortWithinPartitions("backward").mapInArrow(_plan(to_arrow_schema(plan)), plan))
    return signed.join(plans, "signature").select("conv_id", *counts, "cost", "audit")


def _edit(schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Carry out each conversation's audit, which comes in front of its turns."""

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(_records(batches), key=lambda row: row[0]):
            state, position = 0, 0
            for edit in next(rows)[1]:
                role, text = ("", "") if edit == "I" else next(rows)[2:]
                if edit == "D":
                    continue
                letter = role[0] if edit == "K" else next(r for r in ROLES if r in GRAMMAR[state])
                state, position = GRAMMAR[state][letter], position + 1
                yield conv_id, position, edit, role if edit == "K" else ROLES[letter], text

    return lambda batches: _batches(repaired(batches), schema, lambda record: len(record[-1]))


def repair_conversations(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that are left after the edits of ``plan_repairs``.

    Returns ``conv_id``, ``position`` (from 1), ``edit`` (K, R or I), ``role`` and
    ``text``. The rows of a conversation come one after the other, in order.
    """
    audits = plans.select("conv_id", "audit", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"))
    rows = _turns(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text").unionByName(audits)
    schema = T.StructType([turns.schema["conv_id"], T.StructField("position", T.LongType()),
                           *(T.StructField(c, T.StringType()) for c in ("edit", "role", "text"))])
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text")
            .select("conv_id", "audit", "role", "text").mapInArrow(_edit(to_arrow_schema(schema)), schema))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``, for the rows of ``repair_conversations`` as they come."""
    schema = T.StructType([repaired.schema["conv_id"], T.StructField("sha256", T.StringType())])
    arrow = to_arrow_schema(schema)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(_records(batches), key=lambda row: row[0]):
            digest, between = hashlib.sha256(), ""
            for _, role, text in rows:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield conv_id, digest.hexdigest()

    return repaired.select("conv_id", "role", "text").mapInArrow(lambda batches: _batches(digests(batches), arrow, lambda _: 64), schema)
