"""Repairing the structure of conversations by generalised LR parsing.

A sound conversation is empty, or has an optional system turn followed by pairs of a user and an
assistant turn.  The parser reads a conversation's turns once and follows all ways to repair them
side by side: it may keep a turn, give it another role, delete it, or insert empty turns before
it.  The ways share one graph-structured stack.  Stacks with the same top accept the same turns
from there on, so of these only the one with the smallest (cost, audit) goes on, and a turn costs
the same however many repairs there are.  The audit lists the edits by their initials.

Turns are read in the order of ``turn`` (null first), then role and text.  The first fault of a
turn counts: blank, duplicate (role and text appeared earlier in the conversation), truncated
(doesn't end in a full stop, question or exclamation mark).  A null role or text counts as one
space.  A null conv_id is a conversation like any other.  An empty table gives no rows.

Both passes stream the turns of a conversation through one task in order; they keep no texts,
and one small reference a turn, so a very long conversation fits.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.shared import written
from reelstats.session import ship_package

SPACES = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5  # costs of a new role, of the others, and of a truncated turn that stays

# conversation: nothing | system pairs | pairs;  pairs: user assistant | pairs user assistant.
# States of the LR automaton by what lies on top of the stack.
START, SYSTEM, PAIRS, FIRST_USER, NEXT_USER, FIRST_PAIR, NEXT_PAIR = range(7)
SHIFTS = {START: {"s": SYSTEM, "u": FIRST_USER}, SYSTEM: {"u": FIRST_USER}, PAIRS: {"u": NEXT_USER},
          FIRST_USER: {"a": FIRST_PAIR}, NEXT_USER: {"a": NEXT_PAIR}}
REDUCED = {FIRST_PAIR: 2, NEXT_PAIR: 3}  # symbols that become pairs
COMPLETE = (START, PAIRS)

Stack = tuple[int, ...]
Front = tuple[tuple[Stack, int, int], ...]  # stack, cost above the cheapest, place among all audits
Steps = tuple[tuple[int, str], ...]         # for each stack: the one it continues, and its new edits


def shifted(stack: Stack, role: str) -> Stack | None:
    state = SHIFTS[stack[-1]].get(role)
    if state is None:
        return None
    stack += (state,)
    return stack[:-REDUCED[state]] + (PAIRS,) if state in REDUCED else stack


def with_inserts(stack: Stack) -> list[Stack]:
    """The stack itself and after one and two inserted turns; more never help."""
    stacks = [stack]
    for _ in range(2):
        stacks.append(shifted(stacks[-1], "u") or shifted(stacks[-1], "a"))
    return stacks


@functools.lru_cache(maxsize=None)
def advance(front: Front, role: str, fault: str | None) -> tuple[Front, int, Steps]:
    """All best stacks after one more turn, the cost they share, and how each came about.

    Costs and audits only count relative to each other, so there are few different fronts.
    """
    best: dict[int, tuple[tuple[int, int, str], int, Stack]] = {}

    def offer(stack: Stack | None, cost: int, audit: int, edits: str, origin: int) -> None:
        if stack and (stack[-1] not in best or (cost, audit, edits) < best[stack[-1]][0]):
            best[stack[-1]] = (cost, audit, edits), origin, stack

    for origin, (stack, cost, audit) in enumerate(front):
        offer(stack, cost + DELETE, audit, "D", origin)
        if fault in ("blank", "duplicate"):
            continue
        stays = cost + (UNFINISHED if fault == "truncated" else 0)
        for inserted, before in enumerate(with_inserts(stack)):
            price, edits = stays + INSERT * inserted, "I" * inserted
            offer(shifted(before, role), price, audit, edits + "K", origin)
            for other in "ua":
                offer(shifted(before, other), price + REROLE, audit, edits + "R", origin)
    found = [best[top] for top in sorted(best)]
    audits = sorted({key[1:] for key, _, _ in found})
    least = min(key[0] for key, _, _ in found)
    return (tuple((stack, key[0] - least, audits.index(key[1:])) for key, _, stack in found), least,
            tuple((origin, key[2]) for key, origin, _ in found))


class Parse:
    """The parse of one conversation, fed turn by turn."""

    def __init__(self) -> None:
        self.front: Front = (((START,), 0, 0),)
        self.cost = 0
        self.steps: list[Steps] = []

    def add(self, role: str, fault: str | None) -> None:
        self.front, more, steps = advance(self.front, role[:1] if role[:1] in "sua" else "", fault)
        self.cost += more
        self.steps.append(steps)

    def result(self) -> tuple[int, str]:
        """(cost, audit) of the cheapest repair."""
        (cost, _, edits), at = min(((cost + INSERT * n, audit, "I" * n), k)
                                   for k, (stack, cost, audit) in enumerate(self.front)
                                   for n, after in enumerate(with_inserts(stack)) if after[-1] in COMPLETE)
        audit = [edits]
        for steps in reversed(self.steps):
            at, edits = steps[at]
            audit.append(edits)
        return self.cost + cost, "".join(reversed(audit))


def prepared(turns: DataFrame) -> DataFrame:
    """The turns without nulls in role and text, and what their order needs beside them."""
    filled = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                          F.coalesce("text", F.lit(" ")).alias("text"))
    return filled.select("*", F.left("text", F.lit(64)).alias("opening"), F.unhex(F.sha2("text", 256)).alias("digest"))


ORDER = ["conv_id", "turn", "role", "opening", "digest"]  # ascending, nulls first
PLAN = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of turns (conv_id, turn, role, text): its faults and cheapest repair.

    Columns: conv_id, gaps (turn numbers missing between the first and the last), the number of
    blank, duplicate, truncated turns and of illegal neighbours, cost and audit.
    """
    ship_package(turns.sparkSession)
    rows = prepared(turns)
    end = F.rtrim("text", F.lit(SPACES))
    fault = F.when(end == "", "blank").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    light = rows.select(*ORDER, fault.alias("fault"), F.lit(True).alias("is_turn"))
    # A mark sorts just before the first turn with this role and text; later ones are duplicates.
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    marks = (light.groupBy("conv_id", "role", "opening", "digest").agg(F.min(place).alias("first"))
             .select("conv_id", F.col("first.turn").alias("turn"), "role", "opening", "digest",
                     F.lit(None).cast("string").alias("fault"), F.lit(False).alias("is_turn")))
    dealt = light.unionByName(marks).repartition("conv_id").sortWithinPartitions(*ORDER, "is_turn")

    conv_type = turns.schema["conv_id"].dataType.simpleString()

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse, conv, names = None, None, None
        done: list[dict] = []

        def close() -> None:
            numbers["cost"], numbers["audit"] = parse.result()
            span = 0 if first is None else last - first + 1 - different
            done.append({"conv_id": conv, "gaps": span, **numbers})

        for batch in batches:
            names = batch.schema.field("conv_id").type
            for conv_id, turn, role, fault, is_turn in zip(*(batch.column(c).to_pylist() for c in (
                    "conv_id", "turn", "role", "fault", "is_turn"))):
                if parse is None or conv_id != conv:
                    if parse:
                        close()
                    parse, conv, before, new = Parse(), conv_id, None, False
                    first = last = None
                    different = 0
                    numbers = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
                if not is_turn:
                    new = True
                    continue
                if turn is not None and turn != last:
                    first, last, different = turn if first is None else first, turn, different + 1
                if fault != "blank" and not new:
                    fault = "duplicate"
                new = False
                if fault:
                    numbers[fault] += 1
                if before is not None and before + role[:1] not in ("su", "ua", "au"):
                    numbers["illegal"] += 1
                before = role[:1]
                parse.add(role, fault)
            if done:
                yield as_batch(done, names)
                done.clear()
        if parse:
            close()
            yield as_batch(done, names)

    def as_batch(rows: list[dict], conv: pa.DataType) -> pa.RecordBatch:
        counts = [pa.field(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
        return pa.RecordBatch.from_pylist(rows, pa.schema([("conv_id", conv), *counts, ("audit", pa.string())]))

    return dealt.mapInArrow(plan, f"conv_id {conv_type}, {PLAN}")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: conv_id, place (from 0), edit, turn, role, text.

    ``plans`` comes from ``plan_repairs`` of the same turns.  Inserted turns have no number and an
    empty text.  The turns of a conversation come from one task in their order.
    """
    ship_package(turns.sparkSession)
    rows = prepared(turns).withColumn("audit", F.lit(None).cast("string"))
    heads = plans.select("conv_id", *(F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns[1:-1]), "audit")
    dealt = (rows.unionByName(heads).repartition("conv_id")
             .sortWithinPartitions("conv_id", F.desc_nulls_last("audit"), *ORDER[1:]).drop("opening", "digest"))
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place long, edit string, turn long, role string, text string"

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, opens = "", 0, 0, 0
        for batch in batches:
            out: list[tuple] = []
            for conv_id, turn, role, text, plan in zip(*(batch.column(c).to_pylist() for c in (
                    "conv_id", "turn", "role", "text", "audit"))):
                head = plan is not None
                if head:
                    audit, at, place = plan, 0, 0
                    opens = (len(audit) - audit.count("D")) % 2  # an odd number begins with a system turn
                expected = lambda: "user" if (place - opens) % 2 == 0 else "assistant"
                edit = None
                if not head:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        out.append((conv_id, place, edit, turn, role if edit == "K" else expected(), text))
                        place += 1
                while at < len(audit) and audit[at] == "I":
                    out.append((conv_id, place, "I", None, expected(), ""))
                    place, at = place + 1, at + 1
            columns = list(zip(*out)) or [[]] * 6
            types = (batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["conv_id", "place", "edit", "turn", "role", "text"])

    return dealt.mapInArrow(apply, schema)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of ``repaired_turns``: role:text of all turns, joined by line breaks."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, kind = None, None, None
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            ids, digests = [], []
            for conv_id, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))):
                if place == 0:
                    if state:
                        ids.append(conv)
                        digests.append(state.hexdigest())
                    conv, state = conv_id, hashlib.sha256()
                state.update(f"{chr(10) if place else ''}{role}:{text}".encode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests, pa.string())], names=["conv_id", "repaired_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([state.hexdigest()])],
                                             names=["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """The plan of every conversation with the digest of its repaired turns."""
    plans = written(plan_repairs(turns), "repair-plans")
    digests = conversation_digests(repaired_turns(turns, plans)).withColumnRenamed("conv_id", "id")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return (plans.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left")
            .select(*plans.columns, F.coalesce("repaired_sha256", nothing).alias("repaired_sha256")))
