"""Conversation repair against a search over all edits. The turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from runlake.llm import conversations

SPACE = " \t\n\r\x0b\x0c"


def search(turns: list[tuple[str, str]], faults: list[str | None]) -> tuple[int, str, str]:
    """Cost, audit and repaired text of the best repair, by trying all edits."""
    best = (4 * len(turns) + 1, "", "")

    def go(k, lines, cost, audit, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if k == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(x[:1] for x in lines)):
            best = min(best, (cost, audit, "\n".join(lines)))
        if k < len(turns):
            role, text = turns[k]
            go(k + 1, lines, cost + 4, audit + "D", inserted)
            if faults[k] in (None, "truncated"):
                more = 3 * (faults[k] == "truncated")
                go(k + 1, [*lines, f"{role}:{text}"], cost + more, audit + "K", inserted)
                for new in ("user", "assistant"):
                    go(k + 1, [*lines, f"{new}:{text}"], cost + more + 3, audit + "R", inserted)
        if inserted < 3:
            for new in ("user", "assistant"):
                go(k, [*lines, f"{new}:"], cost + 3, audit + "I", inserted + 1)

    go(0, [], 0, "", 0)
    return best


def report(turns):
    """The expected row of one conversation, from (turn, role, text) rows."""
    turns = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns), key=lambda x: (x[0] is not None, x))
    faults, seen = [], set()
    for _, role, text in turns:
        said = text.strip(SPACE)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    numbers = {t for t, *_ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    starts = [r[:1] for _, r, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(starts, starts[1:], strict=False))
    cost, audit, text = search([x[1:] for x in turns], faults)
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()


def test_repairs_are_the_cheapest_with_the_least_audit(spark):
    r = random.Random(3)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", None], ["Yes.", "No!", "Why?", "and", " \n", "", None, "Über é. "]
    rows = []
    for conv_id in [None, *range(120)]:
        turn = 0
        for _ in range(r.randint(1, 5)):
            turn += r.choice([0, 1, 1, 1, 2])
            rows.append((conv_id, r.choice([turn] * 9 + [None]), r.choice(roles), r.choice(texts), 1))
    r.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, step int")
    found = {x[0]: tuple(x[1:]) for x in conversations.repair_report(frame).collect()}
    by = defaultdict(list)
    for conv_id, *turn, _ in rows:
        by[conv_id].append(tuple(turn))
    assert found == {k: report(v) for k, v in by.items()}


def test_conversations_without_turns_are_reported_when_named(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair_report(none).count() == 0
    [row] = conversations.repair_report(none, spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert tuple(row) == (4, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_repaired_turns_alternate_also_in_a_very_long_conversation(spark):
    r = random.Random(4)
    rows = [(1, k, r.choice(["user", "assistant", "system"]), f"Turn {k}.") for k in range(5000)]
    got = conversations.repaired_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("step").collect()
    assert re.fullmatch("s?(ua)+", "".join(x.role[0] for x in got if x.role))
    assert [x.text for x in got if x.edit in "KR"] == [rows[x.place][3] for x in got if x.edit in "KR"]
