"""Conversation repair equals a search through all edits, also where conversations lie in many parts."""

import hashlib
import heapq
import random

import pytest

from tardy.llm import conversations, turn_paths
from tardy.llm.conversations import digest_conversations, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, part int"
# Turns made up for the test.
TEXTS = ["Yes.", "No!", "Why?", "and then", "so", "", " \n", None, "It is. ", "Later on, ?", "One more.", "Fine!", "Go on."]


def search_edits(turns):
    """Cheapest and then least edits, trying all of them in order of cost; returns cost, audit and kept turns."""
    seen, facts = set(), []
    for role, text in turns:
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        facts.append(fault)
    heap, closed = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, made, kept = heapq.heappop(heap)
        last = made[-1:]
        if i == len(turns) and last in ("", "a"):
            return cost, audit, list(kept), facts
        if (i, last) in closed:
            continue
        closed.add((i, last))
        turn = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 5, audit + "I", i, made + turn[0], (*kept, (turn, ""))))
        if i < len(turns):
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, made, kept))
            if facts[i] not in ("blank", "duplicate"):
                (role, text), more = turns[i], 5 if facts[i] else 0
                if role and last + role[0] in ("s", "u", "su", "ua", "au"):
                    heapq.heappush(heap, (cost + more, audit + "K", i + 1, made + role[:1], (*kept, (role, text))))
                heapq.heappush(heap, (cost + more + 1, audit + "R", i + 1, made + turn[0], (*kept, (turn, text))))


@pytest.mark.parametrize("bits", [2, 16])
def test_same_as_search(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "PART_BITS", bits)
    rng = random.Random(bits)
    rows = []
    for conv_id in [None, *range(60)]:
        turn = 0
        for _ in range(rng.choice([1, 2, 4, 9, 40])):
            rows.append((conv_id, turn if turn or conv_id else None, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]),
                         rng.choice(TEXTS + [f"{turn}."] * 20), 0))
            turn += rng.choice([1, 1, 1, 2])
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    report, edits = repair_conversations(table)
    found = {r.conv_id: r for r in report.collect()}
    digests = {r.conv_id: r.repaired_sha256 for r in digest_conversations(edits).collect()}
    for conv_id in [None, *range(60)]:
        mine = [row for row in rows if row[0] == conv_id]
        turns = [(" " if role is None else role, " " if text is None else text) for _, _, role, text, _ in mine]
        cost, audit, kept, facts = search_edits(turns)
        r = found.pop(conv_id)
        assert (r.cost, r.audit) == (cost, audit)
        assert [r.blank, r.duplicate, r.truncated] == [facts.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
        numbers = {row[1] for row in mine} - {None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        text = "\n".join(f"{role}:{text}" for role, text in kept)
        assert digests.get(conv_id, hashlib.sha256().hexdigest()) == hashlib.sha256(text.encode()).hexdigest()
    assert not found


def test_equal_ranks_share_an_audit():
    paths = turn_paths.Paths(["ua$", "ua$", "us$", "$"], [(0,) * 4] * 4)
    assert paths.audits([0] * 4) == ["KK", "KK", "KR", ""]


def test_empty_table(spark):
    report, edits = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == edits.count() == digest_conversations(edits).count() == 0
