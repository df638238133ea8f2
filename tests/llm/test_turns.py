"""Repaired conversations against a search over all edits. The chat turns are made up for the tests."""

import heapq
import random
import re

from deskdata.llm.turns import repair_conversations

TURNS = "conv_id long, turn long, role string, text string, place string"
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def _faults(turns):
    seen = set()
    for role, text in turns:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        if not visible:
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield None if visible[-1] in ".!?" else "truncated"
        seen.add((role, text))


def _cheapest(turns):
    """The edits, what is left, and their cost, by trying all in order of cost and letters."""
    faults = list(_faults(turns))
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, last, kept = heapq.heappop(waiting)
        if i == len(turns) and last in ("", "a"):
            return edits, list(kept)
        if (i, last) in done:
            continue
        done.add((i, last))
        due = DUE[last]
        heapq.heappush(waiting, (cost + 2, edits + "I", i, due, (*kept, (NAMES[due], ""))))
        if i < len(turns):
            role, text = turns[i]
            more = cost + (faults[i] == "truncated")
            heapq.heappush(waiting, (cost + 3, edits + "D", i + 1, last, kept))
            if faults[i] not in ("blank", "duplicate"):
                initial = (role or "")[:1]
                if initial and (initial == due or initial == "s" and not last):
                    heapq.heappush(waiting, (more, edits + "K", i + 1, initial, (*kept, (role, text))))
                heapq.heappush(waiting, (more + 2, edits + "R", i + 1, due, (*kept, (NAMES[due], text))))


def _compare(spark, conversations):
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    found = repair_conversations(spark.createDataFrame(rows, TURNS)).orderBy("place").collect()
    for c, turns in conversations.items():
        own = [r for r in found if r.conv_id == c]
        edits, kept = _cheapest(turns)
        assert "".join(r.edit for r in own) == edits, turns
        assert [(r.role, r.text) for r in own if r.edit != "D"] == kept
        given = [r for r in own if r.edit != "I"]
        assert [r.fault for r in given] == list(_faults(turns))
        pairs = [(a[0] or "")[:1] + (b[0] or "-")[:1] for a, b in zip(turns, turns[1:], strict=False)]
        assert [r.misplaced for r in given] == [False, *(p not in ("su", "ua", "au") for p in pairs)][: len(turns)]


def _turns(rng, n):
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None]
    texts = ["Yes.", "no", "", None, " \n", "Why?", "é…", "Go on! "]
    return [(rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"Line {rng.random()}.") for _ in range(n)]


def test_short_conversations(spark):
    rng = random.Random(7)
    sound = [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.")]
    _compare(spark, {1: sound, 2: sound[:1], 3: [("user", "")], None: sound[1:], **{i: _turns(rng, rng.randint(1, 9)) for i in range(10, 150)}})


def test_conversations_longer_than_a_chunk(spark):
    rng = random.Random(8)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "6")
    try:
        _compare(spark, {i: _turns(rng, n) for i, n in enumerate([90, 3, 55, 7, 1, 120])})
    finally:
        spark.conf.set(size, before)


def test_no_turns(spark):
    assert repair_conversations(spark.createDataFrame([], TURNS)).count() == 0
