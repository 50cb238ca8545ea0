"""Conversation repair, against a search through all edits in order of cost."""

from __future__ import annotations

import hashlib
import heapq
import random

from lodgeline.llm import conversations as chats


def cheapest_by_hand(rows: str) -> tuple[int, str]:
    """Dijkstra's search over (rows done, last role)."""
    follow, heap, done = {"": "su", "s": "u", "u": "a", "a": "u"}, [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return cost, edits
        if (at, last) in done:
            continue
        done.add((at, last))
        given = follow[last].replace("s", "")
        heapq.heappush(heap, (cost + 5, edits + "I", at, given))
        if at < len(rows):
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, last))
            if rows[at] not in "0123":
                more = 5 if rows[at].isupper() else 0
                heapq.heappush(heap, (cost + more + 1, edits + "R", at + 1, given))
                if rows[at].lower() in follow[last]:
                    heapq.heappush(heap, (cost + more, edits + "K", at + 1, rows[at].lower()))


def test_edits_are_the_cheapest_and_the_least_of_equals():
    choice = random.Random(4)
    for _ in range(600):
        rows = "".join(choice.choices("suauauaxSUAX0123", k=choice.randint(0, 40)))
        assert chats.cheapest_edits(rows) == cheapest_by_hand(rows), rows


def test_faults_and_repaired_messages(spark):
    # Chats made up for the test: sound, disordered, repeated, blank, without turns, and long.
    long = [(5, turn, ("user", "assistant")[turn % 2], f"Message {turn}.") for turn in range(700)]
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
            (2, 0, "assistant", "Hi."), (2, 3, "user", "One."), (2, 3, "user", "One."), (2, 4, "assistant", "cut o"),
            (3, 0, "user", " \n"), (3, None, None, None), (4, None, "user", "A?"), (4, None, "user", "A?"), *long]
    frame = spark.createDataFrame([(*row, "extra") for row in rows], "conv_id long, turn long, role string, text string, edits string")
    plans = {r.conv_id: r for r in chats.plan_repairs(frame).collect()}
    found = {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.edits) for i, r in plans.items()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 1, 1, *cheapest_by_hand("au1A")),
                     3: (0, 2, 0, 0, 1, 4, "DD"), 4: (0, 0, 1, 0, 1, 4, "DD"), 5: (0, 0, 0, 0, 0, 0, "K" * 700)}

    plan = chats.plan_repairs(frame)
    repaired = chats.repair(frame, plan).collect()
    assert [(r.turn, r.role, r.text) for r in sorted(repaired) if r.conv_id == 1] == [row[1:] for row in rows[:3]]
    assert [r.text for r in sorted(repaired) if r.conv_id == 5] == [row[3] for row in long]
    hashes = {r.conv_id: r.sha256 for r in chats.digests(frame, plan).collect()}
    for conv_id in plans:
        lines = "\n".join(f"{r.role}:{r.text}" for r in sorted(repaired) if r.conv_id == conv_id)
        assert hashes[conv_id] == hashlib.sha256(lines.encode()).hexdigest()


def test_an_empty_table_gives_no_rows(spark):
    assert chats.repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()
