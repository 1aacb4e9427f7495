"""Repair of damaged conversations at the least cost, by Hirschberg's divide and conquer.

A sound conversation is an optional system turn and then user and assistant turns in pairs.  What the turns so far allow
next is one of four states.  The least cost of reaching each state from the beginning and the least cost of going on from
it to the end meet in the middle of a conversation: where their sum is least, the best repair crosses.  Both halves are
then solved alike, so only vectors of four costs are kept, however long the conversation.

Among repairs of equal cost, the one whose list of edits comes first in ASCII order is chosen.  Beside its cost, each
state therefore carries the place of its list among those of the other states.

Long conversations are cut into blocks.  A block acts like a single turn with more ways through it, so the same search
runs first over blocks and then inside each of them, all blocks of a batch in step.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lathe.llm.storage import stored
from lathe.llm.streams import joined_in_order, whole_groups
from lathe.llm.turns import with_positions

BLOCK = 256
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: States: at the start, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Edits of one turn in ASCII order; an inserted turn comes before a kept or rewritten one.
EDITS = ["D", "IK", "IR", "K", "R"]
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
#: Turns to insert after the last one, by state.
CLOSING = ["", "II", "I", ""]
FAR = 1 << 40


def _after(state: int, initial: str) -> int | None:
    """The state after a turn of that role, if it may follow."""
    if initial == "s":
        return SYSTEM if state == START else None
    if initial == "u":
        return USER if state != USER else None
    return ASSISTANT if initial == "a" and state == USER else None


def _turn_tables() -> tuple[np.ndarray, np.ndarray]:
    """Cost and edit (index in ``EDITS``) from state to state, for every kind of turn.

    A kind is ``4 * role + 2 * must_go + truncated`` with roles s, u, a and other.
    """
    cost, edit = np.full((16, 4, 4), FAR), np.zeros((16, 4, 4), np.int64)
    for role, must_go, truncated in product(range(4), range(2), range(2)):
        kind = 4 * role + 2 * must_go + truncated
        for state in range(4):
            ways = [(state, DELETE_COST, "D")]
            for inserted in range(0 if must_go else 2):
                at = (ASSISTANT if state == USER else USER) if inserted else state
                price, name = INSERT_COST * inserted + TRUNCATED_COST * truncated, "I" * inserted
                ways += [(_after(at, "sua "[role]), price, name + "K"),
                         (ASSISTANT if at == USER else USER, price + REROLE_COST, name + "R")]
            for to, price, name in ways:
                if to is not None and (price, EDITS.index(name)) < (cost[kind, state, to], edit[kind, state, to]):
                    cost[kind, state, to], edit[kind, state, to] = price, EDITS.index(name)
    return cost, edit


TURN_COST, TURN_EDIT = _turn_tables()


def _forward(cost: np.ndarray, rank: np.ndarray, step_cost: np.ndarray, step_order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least cost of each state, and the order of the states' edit lists, after one more step of every row."""
    lists = (rank[:, :, None] * 8 + step_order)
    total = (cost[:, :, None] + step_cost) * 64 + lists
    best = total.argmin(axis=1)[:, None]
    least = np.minimum(np.take_along_axis(total, best, 1)[:, 0] // 64, FAR)
    lists = np.where(least < FAR, np.take_along_axis(lists, best, 1)[:, 0], 64)
    return least, lists.argsort(axis=1, kind="stable").argsort(axis=1, kind="stable")


def _run(cost: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``_forward`` from the state ``start`` through the steps ``low`` to ``high`` of every row."""
    at = np.where(np.arange(4) == start[:, None], 0, FAR)
    rank = np.zeros_like(at)
    for k in range(int((high - low).max(initial=0))):
        live = np.flatnonzero(low + k < high)
        at[live], rank[live] = _forward(at[live], rank[live], cost[low[live] + k], order[low[live] + k])
    return at, rank


def through(cost: np.ndarray, order: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each stretch between ``edges`` as one step: cost and order from state to state."""
    low, high = (np.repeat(e, 4) for e in (edges[:-1], edges[1:]))
    at, rank = _run(cost, order, low, high, np.tile(np.arange(4), len(edges) - 1))
    return at.reshape(-1, 4, 4), rank.reshape(-1, 4, 4)


def last_states(cost: np.ndarray, order: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The state in which each stretch, a whole conversation, is best closed."""
    at, rank = _run(cost, order, edges[:-1], edges[1:], np.zeros(len(edges) - 1, np.int64))
    return ((at + [INSERT_COST * len(c) for c in CLOSING]) * 8 + rank).argmin(axis=1)


def crossings(cost: np.ndarray, order: np.ndarray, edges: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The state after every step of the best way from ``start`` to ``end`` through each stretch between ``edges``."""
    states = np.zeros(len(cost), np.int64)
    low, high = edges[:-1], edges[1:]
    while len(low):
        states[high - 1] = end
        more = high - low > 1
        low, high, start, end = low[more], high[more], start[more], end[more]
        middle = (low + high) // 2
        at, rank = _run(cost, order, low, middle, start)
        to_go = np.where(np.arange(4) == end[:, None], 0, FAR)
        for k in range(int((high - middle).max(initial=0))):
            live = np.flatnonzero(high - 1 - k >= middle)
            to_go[live] = np.minimum((cost[high[live] - 1 - k] + to_go[live][:, None]).min(axis=2), FAR)
        cross = ((at + to_go) * 8 + rank).argmin(axis=1)
        low, high, start, end = (np.concatenate(x) for x in ((low, middle), (middle, high), (start, cross), (cross, end)))
    return states


def _faults(rows: DataFrame) -> DataFrame:
    """``conv_id, position, turn, initial, fault, kind`` of every turn; its first fault counts."""
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    seen = [F.xxhash64(F.lit(salt), "role", "text").alias(f"seen_{salt}") for salt in (1, 2)]
    rows = stored(rows.select(
        "conv_id", "position", "turn", F.substring("role", 1, 1).alias("initial"), (trimmed == "").alias("blank"),
        (~F.substring(trimmed, -1, 1).isin(".", "!", "?")).alias("cut"), *seen), "turn_marks")
    first = rows.groupBy("conv_id", "seen_1", "seen_2").agg(F.min("position").alias("position")).select(
        "conv_id", "position", F.lit(True).alias("is_first"))
    fault = (F.when(F.col("blank"), "blank").when(F.col("is_first").isNull(), "duplicate").when(F.col("cut"), "truncated"))
    role = F.when(F.col("initial") == "s", 0).when(F.col("initial") == "u", 1).when(F.col("initial") == "a", 2).otherwise(3)
    must_go = F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False))
    truncated = F.coalesce(F.col("fault") == "truncated", F.lit(False))
    return (rows.join(first, ["conv_id", "position"], "left").withColumn("fault", fault)
            .select("conv_id", "position", "turn", "initial", "fault",
                    (4 * role + 2 * must_go.cast("long") + truncated.cast("long")).cast("long").alias("kind")))


def _edits(turns: DataFrame) -> DataFrame:
    """``conv_id, position, before, after, is_last`` of every turn of ``turns`` (``conv_id, position, kind``).

    ``before`` and ``after`` are the states around the turn in the best repair.
    """
    block = F.floor((F.col("position") - 1) / BLOCK).alias("block")
    turns = turns.select("conv_id", block, "position", "kind")

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, edges in whole_groups(batches, ["conv_id", "block"]):
            kind = rows.column("kind").to_numpy()
            cost, order = through(TURN_COST[kind], TURN_EDIT[kind], edges)
            heads = rows.select(["conv_id", "block"]).take(pa.array(edges[:-1])).combine_chunks()
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, 16, np.int32)), pa.array(x.ravel())) for x in (cost, order)]
            yield pa.RecordBatch.from_arrays([*(c.combine_chunks() for c in heads.columns), *lists], ["conv_id", "block", "cost", "order"])

    def cross(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, edges in whole_groups(batches, ["conv_id"]):
            rows = rows.combine_chunks()
            cost, order = (rows.column(c).combine_chunks().flatten().to_numpy().reshape(-1, 4, 4) for c in ("cost", "order"))
            states = crossings(cost, order, edges, np.zeros(len(edges) - 1, np.int64), last_states(cost, order, edges))
            before = np.concatenate([[START], states[:-1]])
            before[edges[:-1]] = START
            last = np.isin(np.arange(len(states)), edges[1:] - 1)
            yield pa.RecordBatch.from_arrays([*(rows.column(c).combine_chunks() for c in ("conv_id", "block")), *map(pa.array, (before, states, last))],
                                             ["conv_id", "block", "before", "after", "is_last"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, edges in whole_groups(batches, ["conv_id", "block"]):
            kind, start, end, last = (rows.column(c).to_numpy() for c in ("kind", "before", "after", "is_last"))
            states = crossings(TURN_COST[kind], TURN_EDIT[kind], edges, start[edges[:-1]], end[edges[:-1]])
            before = np.concatenate([[START], states[:-1]])
            before[edges[:-1]] = start[edges[:-1]]
            last = last & np.isin(np.arange(len(kind)), edges[1:] - 1)
            yield pa.RecordBatch.from_arrays([*(rows.column(c).combine_chunks() for c in ("conv_id", "position")), *map(pa.array, (before, states, last))],
                                             ["conv_id", "position", "before", "after", "is_last"])

    states = "before long, after long, is_last boolean"
    blocks = (turns.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "position")
              .mapInArrow(sum_up, "conv_id long, block long, cost array<long>, order array<long>")
              .repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(cross, f"conv_id long, block long, {states}"))
    return (turns.join(blocks, ["conv_id", "block"]).repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "position")
            .mapInArrow(solve, f"conv_id long, position long, {states}"))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of ``turns`` (``conv_id, turn, role, text``) and those inserted, with the edit that each one needs.

    Returns ``conv_id, position, part, turn, initial, fault, edit, cost, role, text``, in order of ``position`` and
    ``part``.  ``edit`` is K (keep), R (new role), D (delete) or I (inserted, with an empty text); ``role`` and ``text`` are those
    after the repair, null for deleted turns.  ``fault`` is the first of: ``blank`` (white space only), ``duplicate`` (role
    and text came before in the conversation), ``truncated`` (no closing ``.``, ``!`` or ``?``).  Blank and duplicate turns
    are always deleted.  Afterwards a conversation is empty, or has an optional system turn and then pairs of user and
    assistant turns.

    Turns are taken by ``turn`` (nulls first), ``role`` and ``text``; null roles and texts are empty; rows with a null
    ``conv_id`` are left out.
    """
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = stored(with_positions(turns.select("conv_id", "turn", *texts)), "turns")
    marks = stored(_faults(rows), "faults")

    def by_kind(table: np.ndarray) -> F.Column:
        flat = F.lit([int(x) for x in table.ravel()])
        return F.get(flat, (F.col("kind") * 16 + F.col("before") * 4 + F.col("after")).cast("int"))

    edit = F.get(F.lit(EDITS), by_kind(TURN_EDIT))
    next_role = F.when(F.col("before") == USER, "assistant").otherwise("user")
    inserted = edit.startswith("I")
    new_role = F.when(F.col("after") == USER, "user").otherwise("assistant")

    def turn(part: int, name: F.Column, cost: F.Column, role: F.Column) -> F.Column:
        return F.struct(F.lit(part).alias("part"), name.alias("edit"), cost.cast("long").alias("cost"), role.alias("new_role"))

    insert, price = F.lit("I"), F.lit(INSERT_COST)
    own = turn(1, F.substring(edit, -1, 1), by_kind(TURN_COST) - F.when(inserted, INSERT_COST).otherwise(0),
               F.when(edit.endswith("R"), new_role))
    parts = F.array(
        F.when(inserted, turn(0, insert, price, next_role)), own,
        F.when(F.col("is_last") & (F.col("after") == SYSTEM), turn(2, insert, price, F.lit("user"))),
        F.when(F.col("is_last") & F.col("after").isin(SYSTEM, USER), turn(3, insert, price, F.lit("assistant"))))
    edits = (marks.join(_edits(marks), ["conv_id", "position"])
             .select("conv_id", "position", "turn", "initial", "fault", F.explode(F.array_compact(parts)).alias("p"))
             .select("conv_id", "position", "turn", "initial", "fault", "p.*"))
    stays = F.col("edit") != "D"
    own_only = [F.when(F.col("part") == 1, F.col(c)).alias(c) for c in ("turn", "initial", "fault")]
    return edits.join(rows.drop("turn"), ["conv_id", "position"]).select(
        "conv_id", "position", "part", *own_only, "edit", "cost", F.when(stays, F.coalesce("new_role", "role")).alias("role"),
        F.when(stays, F.when(F.col("part") == 1, F.col("text")).otherwise("")).alias("text"))


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cost and list of the cheapest edits, and a digest of the result.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` turns by their first fault, ``illegal``
    neighbours whose roles don't follow each other.  ``audit`` lists the edits in order; ``repaired_sha256`` digests the
    repaired ``role:text`` lines.  ``conversations`` (``conv_id``) names conversations that may have no turns: zeros, no
    edits and the digest of nothing.
    """
    fixed = stored(repaired_turns(turns), "repaired")
    faults = ["blank", "duplicate", "truncated"]
    counts = fixed.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1).alias("span"), *(F.count_if(F.col("fault") == f).alias(f) for f in faults),
        F.sum("cost").alias("cost"))
    numbers = fixed.where("turn is not null").groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id").agg(F.count("*").alias("numbers"))
    own = F.col("part") == 1
    # An empty role keeps its place among the initials.
    initial = F.when(own, F.when(F.col("initial") == "", "-").otherwise(F.col("initial"))).otherwise("")
    lines = joined_in_order(
        fixed.withColumn("line", F.concat("role", F.lit(":"), "text")).withColumn("audit", F.col("edit")).withColumn("roles", initial),
        ["conv_id"], ["position", "part"], "line", "\n", ["audit", "roles"])
    legal = F.regexp_count("roles", F.lit("s(?=u)|u(?=a)|a(?=u)"))
    found = counts.join(numbers, "conv_id", "left").join(lines, "conv_id").withColumn("illegal", F.length("roles") - 1 - legal)
    if conversations is not None:
        found = conversations.where("conv_id is not null").select("conv_id").distinct().join(found, "conv_id", "left")
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return found.select(
        "conv_id", number(F.col("span") - F.col("numbers")).alias("gaps"), *(number(F.col(c)).alias(c) for c in [*faults, "illegal", "cost"]),
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
