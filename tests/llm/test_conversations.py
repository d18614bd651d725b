"""Repair of made-up conversations against every edit that could be made."""

import hashlib
import random
import re
from functools import cache

import pytest

from cartwheel.llm.conversations import conversation_digests, repair_conversations

AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Cost and edits, by trying them all; turns are (initial, fault)."""
    @cache
    def rest(i, last, inserts=3):
        options = [(0, "")] if i == len(turns) and last in ("", "a") else []
        def add(cost, edit, then):
            if then:
                options.append((cost + then[0], edit + then[1]))
        if i < len(turns):
            role, fault = turns[i]
            add(3, "D", rest(i + 1, last))
            if fault not in ("blank", "duplicate"):
                left = fault == "truncated"
                add(2 + left, "R", rest(i + 1, AFTER[last]))
                if role == AFTER[last] or role == "s" and not last:
                    add(left, "K", rest(i + 1, role))
        if inserts:
            add(2, "I", rest(i, AFTER[last], inserts - 1))
        return min(options, default=None)

    return rest(0, "")


def expected(conv_id, rows):
    rows = sorted(((t, r or "", x or "") for _, t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, faults = set(), []
    for _, role, text in rows:
        said = re.sub("[\x20\x09-\x0d]", "", text)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = [r[0] for r in rows if r[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit = cheapest(tuple((r[1][:1], f) for r, f in zip(rows, faults)))
    last, left, lines = "", list(rows), []
    for edit in audit:
        _, role, text = left.pop(0) if edit != "I" else (0, "", "")
        if edit != "D":
            last = role[0] if edit == "K" else AFTER[last]
            lines.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[last]}:{text}")
    return (conv_id, gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def repaired(spark, rows):
    repair = repair_conversations(spark.createDataFrame([(*r, 7) for r in rows], "conv_id long, turn long, role string, text string, place int"))
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repair.turns).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    return sorted((*r, digests.get(r.conv_id, nothing)) for r in repair.conversations.collect())


@pytest.mark.parametrize("spread", [False, True])
def test_matches_all_possible_edits(spark, spread):
    draw = random.Random(4)
    roles, texts = ["user", "assistant", "system", "tool", None, ""], ["Hi.", "So", "Why? ", "", None, " \n", "Well!\t", "née"]
    rows = [(c, draw.choice([None, *range(9)]), draw.choices(roles, [6, 6, 2, 1, 1, 1])[0], draw.choice(texts) if draw.random() < 0.3 else f"{draw.random()}.")
            for c in range(150) for _ in range(draw.randrange(1, 12))]
    rows += [(900, t, draw.choices(roles, [6, 6, 2, 1, 1, 1])[0], f"{t % 70}" + ".!"[t % 2:]) for t in range(0, 900, 2)]
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, str(not spread).lower())
    try:
        got = repaired(spark, rows)
    finally:
        spark.conf.set(coalesce, "true")
    by_id = {}
    for row in rows:
        by_id.setdefault(row[0], []).append(row)
    assert got == [expected(c, by_id[c]) for c in sorted(by_id)]


def test_left_and_new_turns(spark):
    rows = [(1, 1, "assistant", "Hello."), (1, 2, "user", "Hello?"), (1, 3, "user", "Hello?")]
    turns = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).turns
    assert [tuple(r) for r in turns.orderBy("place", "step").select("edit", "role", "text").collect()] == [
        ("I", "user", ""), ("K", "assistant", "Hello."), ("K", "user", "Hello?"), ("I", "assistant", "")]
    none = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert none.conversations.count() == none.turns.count() == conversation_digests(none.turns).count() == 0
