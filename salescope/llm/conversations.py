"""Repairing the turns of conversations by the cheapest edits that give them a proper structure.

A proper conversation is an optional system turn, then user and assistant turns in alternation that
end with the assistant; an empty one is proper too.  Turns are kept, given another role or deleted,
and empty ones are inserted.  The cheapest edits are found by dynamic programming from the end: the
cost of finishing from each state is known behind a turn before it is known ahead of it.  Only
the cost vectors at every square root of the number of turns are stored.  The forward walk that
picks the edits computes the vectors between two of them again when it gets there.

Conversations lie in order over the partitions, and a huge one spans several.  Its parts are solved side by
side: each tells what it makes of any costs behind it, which settles the vectors at the
borders, and then where a walk from each state ends.  The driver sees a few numbers for every border.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.session import ensure_checkpoint_dir

REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5

#: States: nothing yet, after the system turn, after a user's and after an assistant's.  The turn that each state calls for
#: leads to the state in ``_NEXT``; at the start a system turn may come as well.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = ("user", "user", "assistant", "user")
_NEVER = math.inf
_END = (0, 2 * INSERT, INSERT, 0)

_SPACE = r"' \t\n\u000b\f\r'"
_LINES_AT_ONCE = 1 << 20

_REPORT = ("conv_id bigint, part bigint, piece bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
           "first_turn bigint, last_turn bigint, turns bigint, cost bigint, audit string, repaired string, repaired_sha256 string")
_COUNTS = ("blank", "duplicate", "truncated", "illegal", "turns", "cost")


def _kept(state: int, initial: str) -> int | None:
    """The state after a turn that keeps its role, if it may."""
    if state == _START and initial == "s":
        return _SYSTEM
    return _NEXT[state] if initial == _ROLES[state][0] else None


def _options(state: int, turn: str) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn with their cost and the state after them.

    ``turn`` is the role's initial and the turn's fault: ``b``\\ lank, ``d``\\ uplicate, ``t``\\ runcated or ``-``.
    """
    yield "D", DELETE, state
    if turn[1] not in "bd":
        extra = UNFINISHED if turn[1] == "t" else 0
        if (after := _kept(state, turn[0])) is not None:
            yield "K", extra, after
        yield "R", REROLE + extra, _NEXT[state]


@functools.cache
def _before(turn: str, behind: tuple) -> tuple[tuple, float]:
    """Costs of finishing from each state ahead of a turn, given those behind it; as what exceeds the least, and the least."""
    own = [min(cost + behind[after] for _, cost, after in _options(state, turn)) for state in range(4)]
    costs = [min(own[s], INSERT + own[_NEXT[s]], 2 * INSERT + own[_NEXT[_NEXT[s]]]) for s in range(4)]
    least = min(costs)
    return tuple(c - least for c in costs), least


@functools.cache
def _edit(turn: str, state: int, behind: tuple) -> tuple[str, int, int]:
    """The edit, first by letter, that starts a cheapest way to finish, with its cost and the state after it."""
    ahead, least = _before(turn, behind)
    best = ahead[state] + least
    ways = [(edit, cost, after, behind[after]) for edit, cost, after in _options(state, turn)]
    ways.append(("I", INSERT, _NEXT[state], ahead[_NEXT[state]] + least))
    return min((edit, cost, after) for edit, cost, after, rest in ways if cost + rest == best)


def costs_before(turns: list[str], behind: tuple) -> tuple[tuple, float]:
    """:func:`_before` for a run of turns."""
    total = 0.0
    for turn in reversed(turns):
        behind, least = _before(turn, behind)
        total += least
    return behind, total


def cheapest_edits(turns: list[str], state: int = _START, behind: tuple = _END, last: bool = True) -> tuple[str, int, int]:
    """The ASCII-least cheapest edits of ``turns``, their cost and the state after them.

    ``behind`` are the costs of finishing after these turns; if they are the ``last``, the edits finish.
    """
    size = math.isqrt(len(turns)) + 1
    starts = range(0, len(turns), size)
    stored = {}
    for start in reversed(starts):
        stored[start] = behind
        behind, _ = costs_before(turns[start:start + size], behind)
    edits, total = [], 0
    for start in starts:
        block = turns[start:start + size]
        vectors = [stored[start]]
        for turn in reversed(block[1:]):
            vectors.append(_before(turn, vectors[-1])[0])
        for turn, behind in zip(block, reversed(vectors)):
            edit = "I"
            while edit == "I":
                edit, cost, state = _edit(turn, state, behind)
                edits.append(edit)
                total += cost
    while last and _END[state]:
        edits.append("I")
        total += INSERT
        state = _NEXT[state]
    return "".join(edits), total, state


def repaired(roles: list[str], texts: list[str], edits: str, state: int = _START) -> Iterator[tuple[str, str | None, str | None]]:
    """Each edit with the role and text that it leaves, null for deleted turns."""
    turns = zip(roles, texts)
    for edit in edits:
        role, text = (None, "") if edit == "I" else next(turns)
        if edit == "D":
            yield edit, None, None
            continue
        after = _kept(state, role[:1]) if edit == "K" else _NEXT[state]
        yield edit, role if edit == "K" else _ROLES[state], text
        state = after


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns by conversation, turn, role and text, with their initial and fault as ``kind``; stored, so that partitions stay."""
    ensure_checkpoint_dir(turns.sparkSession)
    rows = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumns({"h1": F.xxhash64("role", "text"), "h2": F.xxhash64(F.lit(1), "role", "text")})
    again = rows.groupBy(F.col("conv_id").alias("_id"), F.col("h1").alias("_h1"), F.col("h2").alias("_h2")).agg(
        F.min(F.struct("turn"))["turn"].alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    rows = rows.join(again, F.col("conv_id").eqNullSafe(F.col("_id")) & (F.col("h1") == F.col("_h1")) & (F.col("h2") == F.col("_h2")), "left")
    body = F.expr(rf"trim(TRAILING {_SPACE} FROM text)")
    later = F.col("_n").isNotNull() & ~F.col("turn").eqNullSafe(F.col("_first"))
    fault = F.when(body == "", "b").when(later, "d").when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-")
    kind = F.concat(F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("x"), fault)
    rows = rows.select("conv_id", "turn", "role", "text", kind.alias("kind"))
    return rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32)).sortWithinPartitions(
        "conv_id", "turn", "role", "text").checkpoint()


class _Part:
    """The turns of one conversation in one partition."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns: list[int | None] = []
        self.roles: list[str] = []
        self.texts: list[str] = []
        self.kinds: list[str] = []

    def add(self, turn: int | None, role: str, text: str, kind: str) -> None:
        if self.turns and kind[1] != "b" and (turn, role, text) == (self.turns[-1], self.roles[-1], self.texts[-1]):
            kind = kind[0] + "d"  # equal turns with one number are neighbours
        self.turns.append(turn)
        self.roles.append(role)
        self.texts.append(text)
        self.kinds.append(kind)


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[_Part]:
    part = None
    for batch in batches:
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if part is None or part.conv_id != conv_id:
                if part:
                    yield part
                part = _Part(conv_id)
            part.add(*turn)
    if part:
        yield part


def _report(part: _Part, number: int, border: dict | None) -> Iterator[dict]:
    """What is wrong with a part and how it is repaired; the repaired turns themselves only if other parts follow or precede."""
    at = border or {"state": _START, "behind": _END, "last": True, "initial": None, "turn": None}
    edits, cost, _ = cheapest_edits(part.kinds, at["state"], at["behind"], at["last"])
    initials = [at["initial"], *(r[:1] for r in part.roles)] if border and at["initial"] is not None else [r[:1] for r in part.roles]
    known = [t for t in part.turns if t is not None]
    row = {"conv_id": part.conv_id, "part": number, "piece": 0, "cost": cost, "audit": edits,
           **{name: sum(k[1] == name[0] for k in part.kinds) for name in ("blank", "duplicate", "truncated")},
           "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
           "first_turn": min(known, default=None), "last_turn": max(known, default=None),
           "turns": len(set(known)) - (at["turn"] is not None and at["turn"] in known[:1])}
    lines = (f"{role}:{text}" for _, role, text in repaired(part.roles, part.texts, edits, at["state"]) if role is not None)
    if border is None:
        yield {**row, "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()}
        return
    held, size = [], 0
    for line in lines:
        held.append(line)
        size += len(line)
        if size > _LINES_AT_ONCE:
            yield {**row, "repaired": "\n".join(held)}
            row = {**dict.fromkeys(row, 0), "conv_id": part.conv_id, "part": number, "piece": row["piece"] + 1,
                   "audit": "", "first_turn": None, "last_turn": None}
            held, size = [], 0
    yield {**row, "repaired": "\n".join(held) if held else None}


def _rows(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row.get("repaired") or "") + 100
        if size > 4 * _LINES_AT_ONCE:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


_REPORT_ARROW = pa.schema([(n, pa.string() if t == "string" else pa.int64()) for n, t in (c.split() for c in _REPORT.split(", "))])


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Reports of whole conversations from those of their parts in order; the repaired turns stream through a checksum."""
    row = digest = None
    for batch in batches:
        for part in batch.to_pylist():
            if row is None or part["conv_id"] != row["conv_id"]:
                if row:
                    yield {**row, "audit": "".join(row["audit"]), "repaired_sha256": digest.hexdigest()}
                row, digest, begun = {**part, "audit": [part["audit"]], "repaired": None}, hashlib.sha256(), False
            else:
                row.update({name: row[name] + part[name] for name in _COUNTS})
                row["audit"].append(part["audit"])
                row["first_turn"] = part["first_turn"] if row["first_turn"] is None else row["first_turn"]
                row["last_turn"] = row["last_turn"] if part["last_turn"] is None else part["last_turn"]
            if part["repaired"] is not None:
                digest.update((("\n" if begun else "") + part["repaired"]).encode())
                begun = True
    if row:
        yield {**row, "audit": "".join(row["audit"]), "repaired_sha256": digest.hexdigest()}


def _borders(rows: DataFrame) -> tuple[Column, dict]:
    """Which conversations span partitions, and for each of their parts what precedes and follows it.

    A partition has two such parts at most, its first and its last.
    """
    edges = rows.groupBy(F.spark_partition_id().alias("part")).agg(
        F.min(F.struct("conv_id")).alias("low"), F.max(F.struct("conv_id")).alias("high")).orderBy("part").collect()
    torn = {a["high"][0] for a, b in zip(edges, edges[1:]) if a["high"][0] == b["low"][0]}
    own = F.coalesce(F.col("conv_id").isin([c for c in torn if c is not None]), F.lit(None in torn))
    if not torn:
        return own, {}

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            made = []
            for state in range(4):
                costs, total = costs_before(part.kinds, tuple(0 if s == state else _NEVER for s in range(4)))
                made += [c + total for c in costs]
            known = [t for t in part.turns if t is not None]
            yield pa.RecordBatch.from_pylist([{"conv_id": part.conv_id, "part": TaskContext.get().partitionId(), "made": made,
                                               "initial": part.roles[-1][:1], "turn": known[-1] if known else None}])

    def exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            number = TaskContext.get().partitionId()
            at = borders[part.conv_id, number]
            ends = [cheapest_edits(part.kinds, s, at["behind"], False)[2] if at["ahead"][s] < _NEVER else s for s in range(4)]
            yield pa.RecordBatch.from_pylist([{"conv_id": part.conv_id, "part": number, "ends": ends}])

    some = rows.where(own).select("conv_id", "turn", "role", "text", "kind")
    found = some.mapInArrow(transfer, "conv_id bigint, part bigint, made array<double>, initial string, turn bigint").collect()
    borders: dict = {}
    parts: dict = {}
    for row in sorted(found, key=lambda r: r["part"]):
        parts.setdefault(row["conv_id"], []).append(row)
    for conv_id, own_parts in parts.items():
        behind = _END
        for row in reversed(own_parts):
            ahead = [min(row["made"][4 * end + s] + behind[end] for end in range(4)) for s in range(4)]
            borders[conv_id, row["part"]] = {"behind": behind, "ahead": ahead, "last": row is own_parts[-1]}
            behind = tuple(c - min(ahead) for c in ahead)
    ends = {(r["conv_id"], r["part"]): r["ends"] for r in some.mapInArrow(
        exits, "conv_id bigint, part bigint, ends array<bigint>").collect()}
    for conv_id, own_parts in parts.items():
        state, initial, turn = _START, None, None
        for row in own_parts:
            borders[conv_id, row["part"]].update(state=state, initial=initial, turn=turn)
            state, initial = ends[conv_id, row["part"]][state], row["initial"]
            turn = turn if row["turn"] is None else row["turn"]
    return own, borders


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """For every conversation in ``turns (conv_id, turn, role, text)``, its faults and its cheapest repair.

    Turns are taken by number, nulls first, and by role and text where numbers repeat.  A turn's first
    fault counts: it is ``blank``, a ``duplicate`` of an earlier turn's role and text, or ``truncated``,
    that is, without a full stop, exclamation or question mark at its end.  ``gaps`` are missing turn numbers
    and ``illegal`` counts neighbours whose roles do not follow each other.  ``audit`` has a letter for
    each edit: D(elete), I(nsert), K(eep) and R(erole).  ``repaired_sha256`` is the checksum of the repaired
    turns.  Null roles and texts count as empty.  Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored.
    """
    rows = _ordered(turns)
    torn, borders = _borders(rows)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        reports = (row for part in _parts(batches) for row in _report(part, number, borders.get((part.conv_id, number))))
        yield from _rows(reports, _REPORT_ARROW)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _rows(_joined(batches), _REPORT_ARROW)

    reports = rows.where(~torn).mapInArrow(report, _REPORT)
    if borders:
        parts = rows.where(torn).mapInArrow(report, _REPORT).repartition("conv_id").sortWithinPartitions("conv_id", "part", "piece")
        reports = reports.union(parts.mapInArrow(join, _REPORT))
    gaps = F.coalesce(F.col("last_turn") - F.col("first_turn") + 1 - F.col("turns"), F.lit(0).cast("bigint"))
    return reports.select("conv_id", gaps.alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, part, place, edit, role, text)``: the turns after the edits of :func:`conversation_repairs`, in order.

    Deleted turns are left out.
    """
    rows = _ordered(turns)
    _, borders = _borders(rows)
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("place", pa.int64()), ("edit", pa.string()),
                        ("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        for part in _parts(batches):
            at = borders.get((part.conv_id, number), {"state": _START, "behind": _END, "last": True})
            edits, _, _ = cheapest_edits(part.kinds, at["state"], at["behind"], at["last"])
            made = (dict(zip(schema.names, (part.conv_id, number, place, *turn)))
                    for place, turn in enumerate(repaired(part.roles, part.texts, edits, at["state"])) if turn[1] is not None)
            yield from _rows(made, schema)

    return rows.mapInArrow(run, "conv_id bigint, part bigint, place bigint, edit string, role string, text string")
