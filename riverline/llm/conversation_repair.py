"""Repair of broken conversations at the least cost.

A sound conversation is an optional system turn, then user and assistant in turn,
ending with the assistant.  Turns may be kept, given another role, deleted or
inserted, each at a cost; the cheapest edits win, then the first in ASCII order of
their initials.

The edits are found by depth-first branch and bound.  Conversations are searched in
pieces, for every role that may stand before and after a piece, and the pieces'
results are chained.  A conversation of any length so spreads over many tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from riverline.llm.text_arrays import few_rows, saved

PIECE_TURNS, PIECE_CHARS = 200, 4_000_000
NONE = 1 << 60  # the cost of what can't be done
# What was said last: nothing yet, or system, user or assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEXT = (USER, USER, ASSISTANT, USER)
PIECE_SCHEMA = (
    "conv_id {kind}, piece long, roles array<string>, texts array<string>, blank long, duplicate long, truncated long, illegal long, "
    "first string, last string, enter array<int>, leave array<int>, cost array<long>, audit array<string>"
)


@dataclass(frozen=True)
class Costs:
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5  # for a truncated turn that stays


def speaker(role: str, before: int) -> int | None:
    """Who speaks in a turn with this role, if that may follow ``before``."""
    initial = role[:1]
    if initial == "s":
        return SYSTEM if before == NOTHING else None
    return NEXT[before] if initial == {USER: "u", ASSISTANT: "a"}[NEXT[before]] else None


def moves(turn: tuple[str, str | None], before: int, costs: Costs) -> Iterator[tuple[str, int, int]]:
    """Ways to deal with a turn (role, fault) after ``before``: letter, cost, and who spoke last then.
    They come in the order of their letters; inserting leaves the turn itself for later."""
    role, fault = turn
    yield "D", costs.delete, before
    yield "I", costs.insert, NEXT[before]
    if fault not in ("blank", "duplicate"):
        extra, kept = costs.truncated * (fault == "truncated"), speaker(role, before)
        if kept is not None:
            yield "K", extra, kept
        if kept != NEXT[before]:
            yield "R", costs.rerole + extra, NEXT[before]


def suffix_bounds(turns: Sequence[tuple[str, str | None]], leave: int, costs: Costs) -> list[list[int]]:
    """What the turns from each place on cost at least, by who spoke before, if ``leave`` is to speak last."""
    bounds = [[0 if s == leave else NONE for s in range(4)]]
    for turn in reversed(turns):
        after, here = bounds[-1], [NONE] * 4
        for s in range(4):
            here[s] = min(cost + after[to] for letter, cost, to in moves(turn, s, costs) if letter != "I")
        for _ in range(2):  # more than two turns inserted in a row change nothing
            here = [min(here[s], costs.insert + here[NEXT[s]]) for s in range(4)]
        bounds.append(here)
    return bounds[::-1]


def search(turns: Sequence[tuple[str, str | None]], enter: int, leave: int, costs: Costs, bounds: list[list[int]] | None = None) -> tuple[int, str] | None:
    """The cheapest edits of the turns (role, fault) between two speakers: cost and letters.
    A prefix is dropped when what must follow makes it worse than the best way found, or
    when its place was reached as cheaply before.  Letters are tried in ASCII order, so of
    two equally cheap ways to one place the first is the one to keep."""
    bounds = bounds or suffix_bounds(turns, leave, costs)
    best = (bounds[0][enter], "~")  # no way is cheaper; any letters come before "~"
    if best[0] >= NONE:
        return None
    reached: dict[tuple[int, int], int] = {}
    stack = [(0, enter, 0, "")]
    while stack:
        at, before, cost, audit = stack.pop()
        if (cost + bounds[at][before], audit) >= best or reached.get((at, before), NONE) <= cost:
            continue
        reached[at, before] = cost
        if at == len(turns):
            best = (cost, audit)
            continue
        ways = [(at + (letter != "I"), to, cost + more, audit + letter) for letter, more, to in moves(turns[at], before, costs)]
        stack.extend(reversed(ways))
    return best


def _illegal(before: str, after: str) -> bool:
    return before[:1] + after[:1] not in ("su", "ua", "au")


def _piece(conv_id, number: int, rows: list[tuple], costs: Costs) -> tuple:
    turns = [(role, fault) for role, _, fault in rows]
    found = []
    for leave in range(4):
        bounds = suffix_bounds(turns, leave, costs)
        found += [(enter, leave, *way) for enter in range(4) if (way := search(turns, enter, leave, costs, bounds))]
    faults, roles = [f for _, f in turns], [r for r, _ in turns]
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    illegal = sum(_illegal(a, b) for a, b in zip(roles[:-1], roles[1:], strict=True))
    return (conv_id, number, roles, [text for _, text, _ in rows], *counts, illegal, roles[0], roles[-1], *map(list, zip(*found, strict=True)))


def _with_faults(turns: DataFrame) -> DataFrame:
    """The turns with nulls as one space, and ``blank``, ``truncated`` and ``again``:
    whether role and text were seen in an earlier turn number."""
    rows = turns.where("conv_id is not null").select("conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = rows.withColumn("said_a", F.xxhash64("role", "text")).withColumn("said_b", F.xxhash64(F.lit(1), "text", "role"))
    said = ["conv_id", "said_a", "said_b"]
    first = rows.groupBy(*said).agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return rows.join(first, said, "left").select(
        "conv_id", "turn", "role", "text", (last == "").alias("blank"), (~last.isin(".", "!", "?")).alias("truncated"),
        (F.col("first").isNotNull() & ~F.col("first.turn").eqNullSafe(F.col("turn"))).alias("again"),
    )


def pieces(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Runs of a conversation's turns in order, with their faults and the cheapest edits between any two speakers."""
    order = ["conv_id", "turn", "role", "text"]
    ranged = _with_faults(turns).repartitionByRange(*order).sortWithinPartitions(*order)
    schema = PIECE_SCHEMA.format(kind=turns.schema["conv_id"].dataType.simpleString())

    def ordered(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        before = None
        for batch in batches:
            for conv_id, turn, role, text, blank, truncated, again in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                # Equal turns are neighbours and never parted by the ranges.
                same = before == (conv_id, turn, role, text)
                before = (conv_id, turn, role, text)
                yield conv_id, (role, text, "blank" if blank else "duplicate" if again or same else "truncated" if truncated else None)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, out, chars = TaskContext.get().partitionId() << 40, [], 0
        for conv_id, of in groupby(ordered(batches), key=lambda r: r[0]):
            rows, size = [], 0
            for _, row in of:
                rows.append(row)
                size += len(row[1])
                if len(rows) == PIECE_TURNS or size >= PIECE_CHARS:
                    out.append(_piece(conv_id, number, rows, costs))
                    number, rows, chars, size = number + 1, [], chars + size, 0
            if rows:
                out.append(_piece(conv_id, number, rows, costs))
                number, chars = number + 1, chars + size
            if chars >= PIECE_CHARS or len(out) >= 1000:
                yield batch_of(out)
                out, chars = [], 0
        if out:
            yield batch_of(out)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(dict(zip(arrow.names, zip(*rows, strict=True), strict=True)), arrow)

    arrow = to_arrow_schema(T.StructType.fromDDL(schema))
    few_rows(turns.sparkSession)
    return ranged.mapInArrow(run, schema)


def chain(found: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """For each of the ``pieces``, the speakers between whom its edits are taken
    (``enter``, ``leave``), the number of repaired turns before it (``place``), the letters
    that end the conversation (``closing``), and ``joint``: whether it follows illegally
    on the piece before."""
    kind = found.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, piece long, enter int, leave int, place long, closing string, joint long"
    # Letters at the end of a conversation, where no turn is left: what they cost and who speaks last then.
    closings = {NOTHING: (0, ""), ASSISTANT: (0, ""), USER: (costs.insert, "I"), SYSTEM: (2 * costs.insert, "II")}

    def best_way(conv_id, rows: Iterable[dict]) -> Iterator[tuple]:
        """Ways to one place take up the same turns, so none is the beginning of another, and
        their order is that of the first pieces in which they differ."""
        ways, steps, last = {NOTHING: (0, 0)}, [], None
        for r in rows:
            options: dict[int, tuple] = {}
            for enter, leave, cost, audit in zip(r["enter"], r["leave"], r["cost"], r["audit"], strict=True):
                if enter in ways:
                    option = (ways[enter][0] + cost, ways[enter][1], audit, enter)
                    options[leave] = min(options.get(leave, option), option)
            rank = {x: k for k, x in enumerate(sorted({o[1:3] for o in options.values()}))}
            ways = {leave: (o[0], rank[o[1:3]]) for leave, o in options.items()}
            steps.append((r["piece"], int(last is not None and _illegal(last, r["first"])), {leave: (o[3], len(o[2]) - o[2].count("D")) for leave, o in options.items()}))
            last = r["last"]
        state = min(ways, key=lambda s: (ways[s][0] + closings[s][0], ways[s][1], closings[s][1]))
        closing, path = closings[state][1], []
        for piece, joint, back in reversed(steps):
            enter, length = back[state]
            path.append((piece, enter, state, length, joint))
            state = enter
        place = 0
        for k, (piece, enter, leave, length, joint) in enumerate(reversed(path)):
            yield conv_id, piece, enter, leave, place, closing if k == len(path) - 1 else "", joint
            place += length

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in batch.to_pylist())
        out = []
        for conv_id, of in groupby(rows, key=lambda r: r["conv_id"]):
            for row in best_way(conv_id, of):
                out.append(row)
                if len(out) == 10_000:
                    yield pa.RecordBatch.from_pydict(dict(zip(arrow.names, zip(*out, strict=True), strict=True)), arrow)
                    out = []
        if out:
            yield pa.RecordBatch.from_pydict(dict(zip(arrow.names, zip(*out, strict=True), strict=True)), arrow)

    arrow = to_arrow_schema(T.StructType.fromDDL(schema))
    narrow = found.select("conv_id", "piece", "first", "last", "enter", "leave", "cost", "audit")
    return narrow.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(run, schema)


def _edited(roles: list[str], texts: list[str], enter: int, audit: str) -> Iterator[tuple[str, str]]:
    """The turns that the letters leave, with their roles."""
    before, at = enter, 0
    for letter in audit:
        if letter == "K":
            before = speaker(roles[at], before)
            yield roles[at], texts[at]
        elif letter != "D":
            before = NEXT[before]
            yield ROLES[before], texts[at] if letter == "R" else ""
        at += letter != "I"


def repair(turns: DataFrame, costs: Costs = Costs()) -> tuple[DataFrame, DataFrame]:
    """Repair the conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    First a row per conversation: ``gaps`` (turn numbers missing between the first and the
    last), ``blank``, ``duplicate`` and ``truncated`` (turns by their first fault),
    ``illegal`` (neighbours whose roles may not follow each other), the ``cost`` of the
    cheapest edits and their initials, ``audit``: Delete, Insert, Keep, Rerole.  Second the
    repaired turns: ``conv_id``, ``place`` (from 0), ``role`` and ``text``.

    Turns are taken by number, nulls first, those with one number by role and text.  Null
    roles and texts are one space; a role counts by its initial.  A turn is blank without a
    visible character, a duplicate if role and text came before, truncated if its last
    visible character is none of ``.!?``.  Blank and duplicate turns must go.  Turns without
    ``conv_id`` are left out; other columns are not read."""
    found = saved(pieces(turns, costs))
    way = saved(chain(found, costs))
    picked = found.drop("enter", "leave", "cost", "audit").join(
        found.select("conv_id", "piece", F.explode(F.arrays_zip("enter", "leave", "cost", "audit")).alias("x")).select("conv_id", "piece", "x.*").join(way, ["conv_id", "piece", "enter", "leave"]),
        ["conv_id", "piece"],
    )
    closing = costs.insert * F.length("closing")
    numbers = turns.where("conv_id is not null").select("conv_id", "turn").distinct().groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    letters = F.sort_array(F.collect_list(F.struct("piece", F.concat("audit", "closing").alias("part"))))
    report = picked.groupBy("conv_id").agg(
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")], F.sum(F.col("illegal") + F.col("joint")).alias("illegal"),
        F.sum(F.col("cost") + closing).alias("cost"), F.array_join(F.transform(letters, lambda x: x["part"]), "").alias("audit"),
    )
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place long, role string, text string"
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def edit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                rows = [(r["conv_id"], r["place"] + k, *turn) for k, turn in enumerate(_edited(r["roles"], r["texts"], r["enter"], r["audit"] + r["closing"]))]
                if rows:
                    yield pa.RecordBatch.from_pydict(dict(zip(arrow.names, zip(*rows, strict=True), strict=True)), arrow)

    return numbers.join(report, "conv_id"), picked.select("conv_id", "place", "enter", "roles", "texts", "audit", "closing").mapInArrow(edit, schema)
