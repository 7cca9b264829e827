"""The repair against a search over all edits, on made-up conversations."""

import hashlib
import heapq
import random
import re

import pytest

from reelstats.llm.conversation_repair import Parse, plan_repairs, repair_report, repaired_turns

SPACE = " \t\n\x0b\x0c\r"


def cheapest(rows):
    """(cost, audit, turns) of the best repair, by searching over all edits in order of cost."""
    heap, seen = [(0, "", 0, "")], set()
    best = None
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if best and cost > best[0]:
            break
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            best = best or (cost, audit)
        tail = roles[-1:] if len(roles) > 1 or roles != "s" else "s"
        if (cost, audit, at, tail) in seen or len(roles) > 2 * len(rows) + 2:
            continue
        seen.add((cost, audit, at, tail))
        options = [(5, "I", at, r) for r in "ua"]
        if at < len(rows):
            role, fault = rows[at]
            options.append((2, "D", at + 1, ""))
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                options += [(more, "K", at + 1, role[:1])] + [(1 + more, "R", at + 1, r) for r in "ua"]
        for price, edit, then, r in options:
            if re.fullmatch("(s?(ua)*u?)?", roles + r):
                heapq.heappush(heap, (cost + price, audit + edit, then, roles + r))
    return best


def judged(rows):
    """Faults of (turn, role, text) rows in order."""
    seen, out = set(), []
    for _, role, text in rows:
        end = text.strip(SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        seen.add((role, text))
        out.append((role, fault))
    return out


def test_parse_finds_the_cheapest_repair():
    rng = random.Random(5)
    roles, faults = ["system", "user", "assistant", "tool", " "], [None, None, None, "blank", "duplicate", "truncated"]
    for _ in range(300):
        rows = [(rng.choice(roles[:3] if rng.random() < 0.9 else roles), rng.choice(faults)) for _ in range(rng.randint(0, 5))]
        parse = Parse()
        for role, fault in rows:
            parse.add(role, fault)
        assert parse.result() == cheapest(rows), rows


@pytest.fixture(scope="module")
def conversations():
    """Made-up turns: some blank, repeated, cut off, without number or out of turn."""
    rng = random.Random(11)
    texts = ["Yes.", "No!", "Cut off", " ", "", "Why?", "Ends.\n ", "x" * 5000 + "."]
    rows = {conv: sorted({(rng.choice([None, *range(9)]), rng.choice(["system", "user", "assistant"]), rng.choice(texts))
                          for _ in range(rng.randint(1, 6))}, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
            for conv in range(40)}
    for conv in (1, 5):
        rows[conv] += [rows[conv][-1]] * 2
    return rows


def test_report_matches_plain_python(spark, conversations):
    rows = [(conv, *row) for conv, turns in conversations.items() for row in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    got = {r.conv_id: r.asDict() for r in repair_report(turns).collect()}
    assert set(got) == set(conversations)
    for conv, turns in conversations.items():
        faults = judged(turns)
        numbers = [t for t, _, _ in turns if t is not None]
        cost, audit = cheapest(faults)
        assert (got[conv]["cost"], got[conv]["audit"]) == (cost, audit)
        assert got[conv]["gaps"] == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        for fault in ("blank", "duplicate", "truncated"):
            assert got[conv][fault] == sum(f == fault for _, f in faults)
        initials = [r[:1] for r, _ in faults]
        assert got[conv]["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        kept, left = [], iter(turns)
        number = len(audit) - audit.count("D")
        for edit in audit:
            row = next(left) if edit != "I" else None
            if edit != "D":
                role = "user" if (len(kept) - number % 2) % 2 == 0 else "assistant"
                kept.append(f"{row[1] if edit == 'K' else role}:{row[2] if row else ''}")
        assert got[conv]["repaired_sha256"] == hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_odd_turns(spark):
    rows = [(None, 1, "user", "No id."), (1, None, None, None), (2, 3, "system", "Alone."), (3, 0, "user", "Hi."), (3, 1, "assistant", "Hello.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "'x' AS audit", "7 AS place")
    plans = plan_repairs(turns)
    assert {r.conv_id: (r.cost, r.audit) for r in plans.collect()} == {None: (2, "D"), 1: (2, "D"), 2: (2, "D"), 3: (0, "KK")}
    fixed = repaired_turns(turns, plans).collect()
    assert [(r.conv_id, r.place, r.edit, r.turn, r.role, r.text) for r in fixed] == [
        (3, 0, "K", 0, "user", "Hi."), (3, 1, "K", 1, "assistant", "Hello.")]
    assert repair_report(turns.limit(0)).count() == 0
