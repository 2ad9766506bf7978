"""Conversation repair against a search over all edits. The turns are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from quotelake.llm.conversations import conversation_digests, plan_repairs, repair_conversations

SPACE = " \t\n\v\f\r"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def faults(turns):
    seen, found = set(), []
    for turn in turns:
        text = (turn[1] or "").strip(SPACE)
        found.append("blank" if not text else "duplicate" if turn in seen else "truncated" if text[-1] not in ".!?" else "")
        seen.add(turn)
    return found


def cheapest_repair(turns):
    """Cost, edits and turns of the cheapest repair, by trying edits in order of cost."""
    found = faults(turns)
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, kept = heapq.heappop(queue)
        if at == len(turns) and last in ("", "a"):
            return cost, audit, kept
        if (at, last) in done:
            continue
        done.add((at, last))
        ways = [(5, "I", at, (NAMES[r], "")) for r in NAMES if r in FOLLOWS[last]]
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, last, kept))
            if found[at] not in ("blank", "duplicate"):
                extra = 5 * (found[at] == "truncated")
                ways += [(1 + extra, "R", at + 1, (NAMES[r], text)) for r in NAMES if r in FOLLOWS[last]]
                if role and role[0] in FOLLOWS[last]:
                    ways.append((extra, "K", at + 1, turns[at]))
        for more, edit, then, turn in ways:
            heapq.heappush(queue, (cost + more, audit + edit, then, turn[0][0], (*kept, turn)))


def conversations():
    rng = random.Random(5)
    roles = ["system", "user", "user", "user", "assistant", "assistant", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "It was cut", "", " \n", None, "Fine. \t"]
    made = {i: [(rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"Line {rng.random()}.") for _ in range(rng.randint(1, 9))]
            for i in range(300)}
    made[300] = [("user", "a."), ("assistant", "b.")]
    made[301] = [("user", f"{k}.") for k in range(400)]
    made[None] = [("system", "s.")]
    return made


@pytest.fixture(scope="module")
def repaired(spark):
    rows = [(c, k, role, text, "x") for c, turns in conversations().items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(5)
    plans = plan_repairs(spark, turns).cache()
    return plans, repair_conversations(turns, plans).cache()


def test_repairs_are_the_cheapest_and_alphabetically_first(repaired):
    plans = {r.conv_id: r for r in repaired[0].collect()}
    made = conversations()
    assert set(plans) == set(made)
    for conv_id, turns in made.items():
        turns = [(role or "", text or "") for role, text in turns]
        found, plan = faults(turns), plans[conv_id]
        assert (plan.cost, plan.audit) == cheapest_repair(turns)[:2]
        assert [plan.blank, plan.duplicate, plan.truncated] == [found.count(f) for f in ("blank", "duplicate", "truncated")]
        assert plan.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_repaired_turns_and_digests(repaired):
    made = {c: [(role or "", text or "") for role, text in turns] for c, turns in conversations().items()}
    left, digests = {c: [] for c in made}, {}
    for row in repaired[1].orderBy("conv_id", "position").collect():
        left[row.conv_id].append((row.role, row.text))
    for row in conversation_digests(repaired[1]).collect():
        digests[row.conv_id] = row.sha256
    for conv_id, turns in made.items():
        expected = list(cheapest_repair(turns)[2])
        assert left[conv_id] == expected
        if expected:
            assert digests[conv_id] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in expected).encode()).hexdigest()
        else:
            assert conv_id not in digests


def test_missing_turn_numbers_and_empty_tables(spark):
    schema = "conv_id string, turn int, role string, text string"
    rows = [("a", 2, "user", "x."), ("a", 5, "assistant", "y."), ("a", None, "system", "s."), ("b", None, "user", "x."), ("a", 5, "assistant", "y.")]
    found = {r.conv_id: (r.gaps, r.duplicate, r.audit) for r in plan_repairs(spark, spark.createDataFrame(rows, schema)).collect()}
    assert found == {"a": (2, 1, "KKKD"), "b": (0, 0, "D")}
    empty = spark.createDataFrame([], schema)
    assert plan_repairs(spark, empty).count() == 0
    assert repair_conversations(empty, plan_repairs(spark, empty)).count() == 0
