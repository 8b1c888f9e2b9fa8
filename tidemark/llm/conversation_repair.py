"""Repairs the turn structure of conversations with the cheapest edits.

A good conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Rows can be kept, given another role, deleted, and
empty turns can be inserted; each edit has a cost. The possible edits form a
lattice: a node is the number of rows done and what the last turn was, an edge is
one edit. The cheapest path is found by a bidirectional Dijkstra search.

Spark brings the rows of each conversation together in order. They pass through
the task as a stream: a long conversation is searched in sections, from every state
that the section before can end in, so its texts are never all in memory. The rows
of one conversation stay together in one task, since a row can be a duplicate of any
earlier one and the digest of the repaired text depends on all of it in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that are searched and held at once.
SECTION_ROWS = 512

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3

# What the last turn was. A conversation may end at START or ASSISTANT.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
#: The state that a turn with this initial leads to, by the state before it.
STEPS = {(START, "s"): SYSTEM, (USER, "a"): ASSISTANT} | {(state, "u"): USER for state in (START, SYSTEM, ASSISTANT)}
#: The one role that an inserted turn, or one given another role, can have in each state.
NEXT_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
#: What having ended in one state instead of another can save later, at most: a turn
#: inserted and a system turn deleted make up for it. Dearer paths are dropped.
SLACK = INSERT + DELETE

BLANKS = " \t\n\v\f\r"

REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
TURNS = "position long, role string, text string, edit string"


class Row(NamedTuple):
    """A turn with its first fault: blank, duplicate, truncated or none."""

    role: str
    text: str
    fault: str


def edits(row: Row, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a row after ``state``: edit, cost and next state."""
    found = [("D", DELETE, state)]
    if row.fault in ("blank", "duplicate"):
        return found
    extra = TRUNCATED if row.fault == "truncated" else 0
    if (state, row.role[:1]) in STEPS:
        found.append(("K", KEEP + extra, STEPS[state, row.role[:1]]))
    role = NEXT_ROLE[state]
    if row.role != role:
        found.append(("R", REROLE + extra, STEPS[state, role[0]]))
    return found


def cheapest_edits(rows: list[Row], start: int, ends: tuple[int, ...], last: bool = True) -> tuple[int, str] | None:
    """Least cost and its audit for ``rows``, from a state to one of ``ends``.

    The audit has an initial for each edit in order (Keep, Rerole, Delete, Insert);
    of equally cheap ones, the least in ASCII order is returned. Turns are inserted
    before a row, and behind the last one only if ``last``. None: there is no way.

    Two searches run towards each other. They end once no path through unvisited
    nodes can cost as little as the best crossing; all crossings of that cost are
    then compared. A free edit always moves on by a row, so taking nodes in the order
    of cost and rows makes a node's audit final before the search goes on from it.
    """
    count = len(rows)
    steps = [{state: edits(row, state) for state in range(4)} for row in rows]
    back: list[list[tuple[str, int, int]]] = [[] for _ in range(4)]
    before = [[[] for _ in range(4)] for _ in rows]
    for state in range(4):
        back[STEPS[state, NEXT_ROLE[state][0]]].append(("I", INSERT, state))
        for at, choices in enumerate(steps):
            for name, cost, after in choices[state]:
                before[at][after].append((name, cost, state))

    def onward(at: int, state: int):
        if at < count or last:
            yield at, STEPS[state, NEXT_ROLE[state][0]], INSERT, "I"
        if at < count:
            for name, cost, after in steps[at][state]:
                yield at + 1, after, cost, name

    def backward(at: int, state: int):
        if at < count or last:
            for name, cost, earlier in back[state]:
                yield at, earlier, cost, name
        if at:
            for name, cost, earlier in before[at - 1][state]:
                yield at - 1, earlier, cost, name

    ahead, behind = {(0, start): (0, "")}, {(count, end): (0, "") for end in ends}
    heaps = [(0, 0, start)], [(0, -count, end) for end in sorted(ends)]
    done = set(), set()
    best = None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best):
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, at, state = heappop(heaps[side])
        node = (abs(at), state)
        if node in done[side]:
            continue
        done[side].add(node)
        labels, others = (behind, ahead) if side else (ahead, behind)
        audit = labels[node][1]
        for next_at, after, step, name in backward(*node) if side else onward(*node):
            label = (cost + step, name + audit if side else audit + name)
            if (next_at, after) not in labels or label < labels[next_at, after]:
                if (next_at, after) not in labels or label[0] < labels[next_at, after][0]:
                    heappush(heaps[side], (label[0], -next_at if side else next_at, after))
                labels[next_at, after] = label
                if (next_at, after) in others:
                    total = label[0] + others[next_at, after][0]
                    best = total if best is None else min(best, total)
        if node in others:
            total = cost + others[node][0]
            best = total if best is None else min(best, total)
    crossings = ((ahead[node][0] + behind[node][0], ahead[node][1] + behind[node][1]) for node in ahead.keys() & behind.keys())
    return min(crossings, default=None)


def repaired_turns(rows: list[Row], audit: str, state: int) -> Iterator[tuple[str, str, str]]:
    """Role, text and edit of each turn that an audit leaves, beginning after ``state``."""
    left = iter(rows)
    for edit in audit:
        row = Row(NEXT_ROLE[state], "", "") if edit == "I" else next(left)
        if edit != "D":
            role = NEXT_ROLE[state] if edit == "R" else row.role
            state = STEPS[state, role[0]]
            yield role, row.text, edit


class Path(NamedTuple):
    """The cheapest way to a state so far, with what it has made of the rows."""

    cost: int
    audit: str
    digest: object
    turns: list


class Conversation:
    """Takes a conversation's rows in order and repairs them section by section."""

    def __init__(self, keep_turns: bool):
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.least_turn = self.most_turn = self.last_turn = self.last_role = None
        self.distinct_turns = 0
        self.seen: set[bytes] = set()
        self.section: list[Row] = []
        self.keep_turns = keep_turns
        self.settled: list[tuple[str, str, str]] = []  # turns that all paths have in common
        self.paths = {START: Path(0, "", hashlib.sha256(), [])}

    def add(self, turn: int | None, role: str | None, text: str | None) -> None:
        role, text = role or "", text or ""
        if turn is not None and turn != self.last_turn:
            self.least_turn = turn if self.least_turn is None else self.least_turn
            self.most_turn = self.last_turn = turn
            self.distinct_turns += 1
        if self.last_role is not None and self.last_role[:1] + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.last_role = role
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        end = text.rstrip(BLANKS)[-1:]
        fault = "blank" if not end else "duplicate" if key in self.seen else "" if end in ".!?" else "truncated"
        self.seen.add(key)
        if fault:
            self.counts[fault] += 1
        if len(self.section) == SECTION_ROWS:
            self._search(last=False)
        self.section.append(Row(role, text, fault))

    def _search(self, last: bool) -> None:
        """Extend the paths by the section: to every state, or to a good end."""
        found: dict[int, tuple] = {}
        for end in ((ENDS,) if last else ((state,) for state in range(4))):
            for start, path in self.paths.items():
                way = cheapest_edits(self.section, start, end, last)
                if way and (end[0] not in found or (path.cost + way[0], path.audit + way[1]) < found[end[0]][:2]):
                    found[end[0]] = (path.cost + way[0], path.audit + way[1], start, way[1])
        least = min(cost for cost, *_ in found.values())
        found = {end: way for end, way in found.items() if way[0] <= least + SLACK}
        if len(starts := {start for _, _, start, _ in found.values()}) == 1:
            common = self.paths[starts.pop()].turns
            self.settled.extend(common)
            common.clear()
        paths = {}
        for end, (cost, audit, start, added) in found.items():
            digest, turns = self.paths[start].digest.copy(), list(self.paths[start].turns)
            first = not self.paths[start].audit.strip("D")
            for role, text, edit in repaired_turns(self.section, added, start):
                digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                first = False
                if self.keep_turns:
                    turns.append((role, text, edit))
            paths[end] = Path(cost, audit, digest, turns)
        self.paths, self.section = paths, []

    def finish(self) -> dict:
        self._search(last=True)
        (path,) = self.paths.values()
        self.settled.extend(path.turns)
        gaps = 0 if self.least_turn is None else self.most_turn - self.least_turn + 1 - self.distinct_turns
        return {"gaps": gaps, **self.counts, "cost": path.cost, "audit": path.audit, "repaired_sha256": path.digest.hexdigest()}


def _conversations(rows: DataFrame, schema: str, keep_turns: bool) -> DataFrame:
    """Give each conversation's rows in order to :class:`Conversation`."""
    fields = [field.split() for field in schema.split(", ")]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready: list[dict] = []
        current, conversation, position = None, None, 0

        def collect(finished: bool) -> None:
            nonlocal position
            report = conversation.finish() if finished else None
            for role, text, edit in conversation.settled:
                ready.append({"conv_id": current, "position": position, "role": role, "text": text, "edit": edit})
                position += 1
            conversation.settled.clear()
            if finished and not keep_turns:
                ready.append({"conv_id": current, **report})

        def flush(id_type: pa.DataType) -> list[pa.RecordBatch]:
            types = [("conv_id", id_type), *((name, pa.int64() if kind == "long" else pa.string()) for name, kind in fields)]
            made = pa.Table.from_pylist(ready, pa.schema(types)).to_batches()
            ready.clear()
            return made

        for batch in batches:
            for conv_id, turn, role, text in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "turn", "role", "text"))):
                if conversation is None or conv_id != current:
                    if conversation is not None:
                        collect(finished=True)
                    current, conversation, position = conv_id, Conversation(keep_turns), 0
                conversation.add(turn, role, text)
            if conversation is not None:
                collect(finished=False)
            yield from flush(batch.schema.field("conv_id").type)
        if conversation is not None:
            collect(finished=True)
            yield from flush(batch.schema.field("conv_id").type)

    order = ["conv_id", *(F.col(name).asc_nulls_first() for name in ("turn", "role", "text"))]
    together = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").repartition("conv_id")
    kind = rows.schema["conv_id"].dataType.simpleString()
    return together.sortWithinPartitions(*order).mapInArrow(repair, f"conv_id {kind}, {schema}")


def repair_report(rows: DataFrame) -> DataFrame:
    """Faults of each conversation and the cheapest repair.

    ``rows`` has conv_id, turn, role and text; other columns are ignored. Rows are
    ordered by turn (null first), then role and text. Each row's first fault counts:
    ``blank`` (no visible character), ``duplicate`` (role and text of an earlier row)
    or ``truncated`` (no full stop, exclamation or question mark at the end).
    ``gaps`` counts the turn numbers missing between the first and the last one and
    ``illegal`` the neighbouring rows whose roles may not follow each other. ``cost``
    and ``audit`` describe the edits, ``repaired_sha256`` the text they leave, as
    lines of ``role:text``.

    A null role or text counts as an empty one. Repeated rows are duplicates. A null
    conv_id is a conversation of its own. A table without rows gives none.
    """
    return _conversations(rows, REPORT, keep_turns=False)


def repaired_conversations(rows: DataFrame) -> DataFrame:
    """The turns that :func:`repair_report` leaves: conv_id, position from 0, role,
    text and the edit that made the turn (K, R or I). A conversation of which
    nothing is left has no rows."""
    return _conversations(rows, TURNS, keep_turns=True)
