"""Minimum-cost repair of speaker roles in conversations.

A legal conversation may begin with a system turn; then user and assistant take turns,
the user first. Any sequence of turns can be made legal by merging a turn into the one
before, giving it another role, or inserting an empty turn. Dynamic programming over the
four states of that automaton (nothing said yet, or who spoke last) finds the cheapest way.

What a stretch of turns can do is a table of costs from each state before it to each state
after it. Turns are sorted and cut into chunks of bounded size. A conversation that runs
over several chunks is first solved over their tables, which fixes the states at the cuts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import new_folder, stored

ROLES = ("system", "user", "assistant")
#: States that may follow each state; 0 is the beginning, others are numbers of roles from 1.
FOLLOWS = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
MERGE, RELABEL, NAME_UNKNOWN, INSERT = 1.0, 2.0, 1.0, 3.0
CHUNK_TURNS = 1024

TURN = "conv_id long, turn long, role string, text string, part int, place long"
REPAIRED = "conv_id long, part int, place long, turn long, original_role string, role string, action string, text string, rendered string"


def _moves() -> tuple[np.ndarray, dict[tuple[int, int], int]]:
    """Cost to go from state to state with one turn, before its label counts, and the role
    that is inserted on the way, where that is needed."""
    cost, inserted = np.full((4, 4), np.inf), {}
    for before in range(4):
        for after in range(1, 4):
            if after in FOLLOWS[before]:
                cost[before, after] = 0
            elif before == after:
                cost[before, after] = MERGE
            elif between := [x for x in FOLLOWS[before] if after in FOLLOWS[x]]:
                cost[before, after], inserted[before, after] = INSERT, between[-1]
    return cost, inserted


MOVES, INSERTED = _moves()
_LABELS = np.array([[0.0, *(0.0 if k == own else NAME_UNKNOWN if own is None else RELABEL for k in range(3))] for own in (None, 0, 1, 2)])
STEPS = MOVES[None] + _LABELS[:, None, :]


def _number(role: str | None) -> int:
    """1 to 3 for a known role in any case and spacing, else 0."""
    role = (role or "").strip().lower()
    return ROLES.index(role) + 1 if role in ROLES else 0


def cost_table(roles: list[int]) -> np.ndarray:
    """Least cost of these turns from each state before them to each state after."""
    table = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        table = (table[:, :, None] + STEPS[role][None]).min(axis=1)
    return table


def best_path(steps: list[np.ndarray], first: int, last: int | None) -> list[int]:
    """States after each step, for the cheapest path from ``first`` (to ``last``, if given)."""
    cost, back = np.where(np.arange(4) == first, 0.0, np.inf), []
    for step in steps:
        every = cost[:, None] + step
        back.append(every.argmin(axis=0))
        cost = every.min(axis=0)
    state = int(cost.argmin()) if last is None else last
    path = [state]
    for chosen in reversed(back[1:]):
        path.append(state := int(chosen[state]))
    return path[::-1]


def _number_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = 0
    for batch in batches:
        places = np.arange(place, place + batch.num_rows)
        place += batch.num_rows
        part = np.full(batch.num_rows, TaskContext.get().partitionId(), np.int32)
        yield batch.append_column("part", pa.array(part)).append_column("place", pa.array(places))


def _stretches(ids: list) -> list[tuple[int, int]]:
    """Begin and end of each run of equal ids."""
    cuts = [k for k in range(len(ids)) if not k or ids[k] != ids[k - 1]]
    return list(zip(cuts, [*cuts[1:], len(ids)], strict=True))


def _outer_tables(chunk: pa.Table) -> pa.Table:
    """Cost tables of the first and last conversation of a chunk, which may go on outside."""
    chunk = chunk.sort_by("place")
    ids, roles = chunk.column("conv_id").to_pylist(), [_number(r) for r in chunk.column("role").to_pylist()]
    part, places = chunk.column("part")[0].as_py(), chunk.column("place").to_pylist()
    runs = _stretches(ids)
    outer = [runs[0]] if len(runs) == 1 else [runs[0], runs[-1]]
    return pa.table(
        {
            "conv_id": pa.array([ids[a] for a, _ in outer], pa.int64()),
            "part": pa.array([part] * len(outer), pa.int32()),
            "place": pa.array([places[a] for a, _ in outer], pa.int64()),
            "costs": pa.array([cost_table(roles[a:b]).reshape(-1).tolist() for a, b in outer], pa.list_(pa.float64())),
        }
    )


def _states_at_cuts(tables: pa.Table) -> pa.Table:
    tables = tables.sort_by([("part", "ascending"), ("place", "ascending")])
    path = best_path([np.array(c).reshape(4, 4) for c in tables.column("costs").to_pylist()], 0, None)
    columns = {"before": pa.array([0, *path[:-1]], pa.int32()), "after": pa.array(path, pa.int32())}
    return pa.table({"part": tables.column("part"), "place": tables.column("place"), **columns})


def _repair(chunk: pa.Table, cuts: pa.Table) -> pa.Table:
    chunk = chunk.sort_by("place")
    fixed = {p: (a, b) for p, a, b in zip(*(cuts.column(c).to_pylist() for c in ("place", "before", "after")), strict=True)}
    rows, out = chunk.to_pylist(), []
    for begin, end in _stretches(chunk.column("conv_id").to_pylist()):
        own = rows[begin:end]
        before, last = fixed.get(own[0]["place"], (0, None))
        roles = [_number(r["role"]) for r in own]
        for row, number, state in zip(own, roles, best_path([STEPS[r] for r in roles], before, last), strict=True):
            head = (row["conv_id"], row["part"])
            opening = lambda role, first: f"{'' if first else '\n'}<|{role}|>\n"
            if (before, state) in INSERTED:
                role = ROLES[INSERTED[before, state] - 1]
                out.append((*head, 2 * row["place"], None, None, role, "insert", "", opening(role, before == 0)))
                before = INSERTED[before, state]
            merged, role = before == state, ROLES[state - 1]
            action = ("merge" if merged else "keep") if number == state else ("relabel and merge" if merged else "relabel")
            text = row["text"] or ""
            rendered = "\n" + text if merged else opening(role, before == 0) + text
            out.append((*head, 2 * row["place"] + 1, row["turn"], row["role"], role, action, text, rendered))
            before = state
    fields = [x.split() for x in REPAIRED.split(", ")]
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    return pa.table({name: pa.array([r[k] for r in out], kinds[kind]) for k, (name, kind) in enumerate(fields)})


def repair_roles(conversations: DataFrame) -> DataFrame:
    """Make every conversation legal at the least cost, and render it.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. One row comes back per turn and per inserted empty turn, with ``action`` (keep,
    merge, relabel, relabel and merge, insert), the new ``role`` and ``rendered``. In the
    order of ``part`` and ``place``, the rendered pieces of a conversation join up to its
    text, so that a conversation of any length stays spread over tasks.

    Turns come in the order of ``turn`` (null last), then role and text; repeated turns all
    count. Null or unknown roles are named at a lower cost than known ones are changed. Null
    texts are empty. Turns without ``conv_id`` form one conversation.
    """
    folder = new_folder(conversations.sparkSession, "roles")
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    order = [F.col("conv_id").asc(), F.col("turn").asc_nulls_last(), F.col("role").asc(), F.xxhash64("text").asc()]
    ordered = turns.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(ordered.mapInArrow(_number_turns, TURN), f"{folder}/turns")
    chunk = F.floor(F.col("place") / CHUNK_TURNS)
    chunks = placed.groupBy("part", chunk.alias("chunk"))
    tables = chunks.applyInArrow(lambda x: _outer_tables(x), "conv_id long, part int, place long, costs array<double>")
    cuts = stored(tables.groupBy("conv_id").applyInArrow(lambda x: _states_at_cuts(x), "part int, place long, before int, after int"), f"{folder}/cuts")
    return chunks.cogroup(cuts.groupBy("part", chunk.alias("chunk"))).applyInArrow(lambda x, y: _repair(x, y), REPAIRED)
