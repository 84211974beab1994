"""Conversation repair against a plain solver that compares all cheapest edits."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from boxwright.llm.conversations import repair_conversations, report_repairs

FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def plain(rows):
    """Report of ``(turn, role, text)`` rows in order; keeps the best edits for every last role."""
    seen, faults = set(), []
    for _, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text or "")
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen
                      else "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))
    best = {"": (0, "", ())}

    def offer(table, last, value):
        if last not in table or value[:2] < table[last][:2]:
            table[last] = value

    def insert():
        for _ in range(4):
            for last, (cost, edits, lines) in list(best.items()):
                offer(best, FOLLOWS[last], (cost + 2, edits + "I", (*lines, NAMES[FOLLOWS[last]] + ":")))

    for (_, role, text), fault in zip(rows, faults):
        insert()
        after, extra = {}, fault == "truncated"
        for last, (cost, edits, lines) in best.items():
            offer(after, last, (cost + 3, edits + "D", lines))
            if fault in ("blank", "duplicate"):
                continue
            initial = (role or "")[:1]
            if initial == FOLLOWS[last] or (initial, last) == ("s", ""):
                offer(after, initial, (cost + extra, edits + "K", (*lines, f"{role}:{text}")))
            offer(after, FOLLOWS[last], (cost + 2 + extra, edits + "R", (*lines, f"{NAMES[FOLLOWS[last]]}:{text}")))
        best = after
    insert()
    cost, edits, lines = min((best[last] for last in ("", "a") if last in best), key=lambda v: v[:2])
    turns, count = {t for t, _, _ in rows if t is not None}, Counter(faults)
    pairs = [((a[1] or "")[:1] + (b[1] or "")[:1]) for a, b in zip(rows, rows[1:])]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, count["blank"], count["duplicate"],
            count["truncated"], sum(p not in ("su", "ua", "au") for p in pairs), cost, edits,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_cheapest_edits_of_random_and_very_long_conversations(spark):
    # Made-up turns for this test only.
    draw, rows = random.Random(3), []
    for conv in range(400):
        size = 3000 if conv == 7 else draw.randrange(1, 14)
        turn = 0
        for i in range(size):
            turn += draw.choice((1, 1, 1, 2))
            role = draw.choice(("user", "assistant", "user", "assistant", "system", "tool", None))
            rows.append((conv, turn, role, draw.choice((f"text {i}.", f"text {i}.", f"cut {i}", "Yes!", " ", None))))
    rows += [(None, 1, "user", "Hello?"), (None, 2, "assistant", "Hi.")]
    rows += [(1000, None, "user", "Same.")] * 500  # one turn repeated many times
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns(
        {"key": F.lit(1), "place": F.lit("x"), "edit": F.lit(None)}).repartition(5)
    groups = defaultdict(list)
    for conv, *row in rows:
        groups[conv].append(tuple(row))
    reported = {r[0]: tuple(r[1:]) for r in report_repairs(repair_conversations(table)).collect()}
    assert reported.keys() == groups.keys()
    for conv, own in groups.items():
        assert reported[conv] == plain(own), conv


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert report_repairs(repair_conversations(none)).count() == 0
