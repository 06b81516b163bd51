"""Repair the structure of conversations by the cheapest edits.

A sound conversation has the roles system (optional), user, assistant, user,
assistant and so on, and ends with the assistant. Turns can be kept, given
another role, deleted, or inserted without text; blank and repeated turns have
to go. Edits form a lattice: a node is a number of turns read and the role that
was written last, an edge is an edit with its cost.

The cheapest way through comes from a bidirectional Dijkstra search. One heap
runs from the first turn, the other from the end; once they have met, both go on
until no crossing of the same cost is left. Among all cheapest ways the one with
the least audit, the initials of its edits, is taken, so that reruns agree.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RETYPE_COST, INSERT_COST, DELETE_COST, TRUNCATED_COST = 2, 2, 3, 1
WHITE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
#: Role written last, initial of the next role, role written then. Writing may stop at "" and "a".
STEPS = (("", "s", "s"), ("", "u", "u"), ("s", "u", "u"), ("u", "a", "a"), ("a", "u", "u"))
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

Node = tuple[int, str]


def _edits(turns: str, node: Node, ahead: bool) -> Iterator[tuple[Node, int, str]]:
    """Edges out of a node (into it if not `ahead`): the node at the other end, the cost and the edit."""
    at, last = node
    row = at if ahead else at - 1
    here = 2 * row < len(turns) and row >= 0
    role, fault = (turns[2 * row], turns[2 * row + 1]) if here else ("", "")
    beyond = row + 1 if ahead else row
    extra = TRUNCATED_COST if fault == "t" else 0
    if here:
        yield (beyond, last), DELETE_COST, "D"
    for before, initial, after in STEPS:
        if last != (before if ahead else after):
            continue
        other = after if ahead else before
        if initial in ROLES:
            yield (at, other), INSERT_COST, "I"
        if here and fault != "x":
            if initial == role:
                yield (beyond, other), extra, "K"
            if initial in ROLES:
                yield (beyond, other), RETYPE_COST + extra, "R"


@lru_cache(maxsize=50_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair.

    `turns` has two characters for each turn: its role's initial, and "x" if it
    has to go, "t" if it is truncated, "." otherwise. The audit holds K (keep),
    R (another role), D (delete) and I (insert).
    """
    count = len(turns) // 2
    start, ends = (0, ""), [(count, last) for last in ENDS]
    reached = ({start: 0}, {end: 0 for end in ends})
    heaps = ([(0, 0, "")], sorted((0, -count, last) for last in ENDS))
    settled: tuple[dict[Node, int], dict[Node, int]] = ({}, {})
    best = float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, place, last = heapq.heappop(heaps[side])
        node = (abs(place), last)
        if node in settled[side]:
            continue
        settled[side][node] = cost
        if node in reached[1 - side]:
            best = min(best, cost + reached[1 - side][node])
        for other, step, _ in _edits(turns, node, side == 0):
            if cost + step < reached[side].get(other, float("inf")):
                reached[side][other] = cost + step
                # Of equal costs the node nearer to the side's start comes first: edits may cost nothing.
                heapq.heappush(heaps[side], (cost + step, -other[0] if side else other[0], other[1]))
    # The ends count as reached from behind even if the first heap did all the work.
    return int(best), _least_audit(turns, start, ends, settled[0], {end: 0 for end in ends} | settled[1], int(best))


def _least_audit(turns: str, start: Node, ends: list[Node], ahead: dict[Node, int], back: dict[Node, int],
                 best: int) -> str:
    """The least audit of all ways of cost `best`, each of which crosses from `ahead` to `back`."""
    onward: dict[Node, list[tuple[str, Node]]] = {}

    def ways(node: Node) -> list[tuple[str, Node]]:
        if node not in onward:  # settled from the end: every edge that keeps the distance leads there
            onward[node] = [(edit, other) for other, step, edit in _edits(turns, node, True)
                            if back.get(other, -1) + step == back[node] and other in back]
        return onward[node]

    for node, cost in reversed(ahead.items()):
        if node not in back:
            onward[node] = [(edit, other) for other, step, edit in _edits(turns, node, True)
                            if (cost + step + back[other] == best if other in back
                                else ahead.get(other) == cost + step and bool(onward.get(other)))]
    audit, nodes = [], {start}
    while not nodes.intersection(ends):
        found = [way for node in nodes for way in ways(node)]
        edit = min(edit for edit, _ in found)
        audit.append(edit)
        nodes = {other for step, other in found if step == edit}
    return "".join(audit)


def apply_audit(audit: str, turns: list[tuple[str | None, str | None]]) -> list[tuple[str | None, str | None]]:
    """The turns (role, text) after the edits of an audit."""
    rest, last, result = iter(turns), "", []
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES["a" if last == "u" else "u"]
        last = role[0]
        result.append((role, text))
    return result


def _repair(turns: list[tuple[int | None, str | None, str | None]]) -> dict:
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    seen, marks, initials = set(), [], [(role or " ")[0] for _, role, _ in turns]
    for initial, (_, role, text) in zip(initials, turns, strict=True):
        end = (text or "").rstrip(WHITE)
        fault = ("blank" if not end else "duplicate" if (role, text) in seen
                 else "truncated" if end[-1] not in SENTENCE_ENDS else None)
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        marks.append(initial + {None: ".", "truncated": "t"}.get(fault, "x"))
    cost, audit = cheapest_edits("".join(marks))
    numbers = {turn for turn, _, _ in turns if turn is not None}
    return counts | {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        "cost": cost, "audit": audit,
        "repaired": [{"role": r, "text": t} for r, t in apply_audit(audit, [(r, t) for _, r, t in turns])]}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of `turns` (conv_id, turn, role, text): its faults, edits and repaired turns.

    Turns are read by number, nulls first, then by role and text. A turn counts
    with its first fault: blank (no text but white space), duplicate (role and
    text of an earlier turn) or truncated (ends without . ! or ?). gaps counts
    missing turn numbers, illegal the neighbours whose roles don't follow each
    other. repaired holds the turns after the edits. Rows without conv_id are one
    conversation; other columns are ignored; an empty table gives an empty result.
    """
    schema = pa.schema([
        ("conv_id", pa.int64()), *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        ("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, turns, done, size = None, [], [], 0
        for batch in batches:
            for conv_id, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if turns and conv_id != current:
                    done.append({"conv_id": current, **_repair(turns)})
                    turns = []
                    if size > 1 << 22:
                        yield pa.RecordBatch.from_pylist(done, schema)
                        done, size = [], 0
                current = conv_id
                size += len(text or "")
                turns.append((turn, role, text))
        if turns:
            done.append({"conv_id": current, **_repair(turns)})
        yield pa.RecordBatch.from_pylist(done, schema)

    return (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(run, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                             "cost long, audit string, repaired array<struct<role: string, text: string>>"))
