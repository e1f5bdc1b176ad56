"""Repairing conversations so that user and assistant take turns.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn. Each turn
may be kept, given another role or deleted, and empty turns may be inserted; the cheapest set of edits wins. It is found
as a lightest derivation: an item states that a span of turns can be repaired while the order of roles goes from one
state to another, and neighbouring items combine into longer spans. An agenda finalises items in order of cost, then of
the edits' letters (Knuth's generalisation of Dijkstra's algorithm), and stops at the item for the whole conversation.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklens.llm.tables import stored

SPACE = " \t\n\v\f\r"
LEGAL_NEIGHBOURS = ("su", "ua", "au")
NEW_ROLE = {"u": "user", "a": "assistant"}

# States of the order of roles: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLE = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

# Turns between pieces of a conversation's pattern; bounds what one aggregate collects.
PATTERN_PIECE = 10_000
EDITS = "conv_id {conv}, step long, edit string, position long, new_role string, cost long"


def judge_turns(turns: DataFrame) -> DataFrame:
    """Numbers each conversation's turns and names their faults.

    Reads conv_id, turn, role and text; NULL roles and texts count as one space. Turns are ordered by ``turn``, NULLs
    first, then by role and text. ``fault`` is the first that applies: ``blank`` (no visible character), ``duplicate``
    (role and text occurred earlier in the conversation), ``truncated`` (does not end in ``.``, ``!`` or ``?``), else
    NULL. ``illegal`` marks a turn whose role may not follow the one before it. Rows stream through the windows, so a
    conversation may be longer than memory.
    """
    order = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    said = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    in_order = Window.partitionBy("conv_id").orderBy(*order)
    equal = Window.partitionBy("conv_id", "said").orderBy("position")
    initial = F.substring("role", 1, 1)
    last = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    numbered = said.repartition("conv_id").select(
        "*", F.row_number().over(in_order).cast("long").alias("position"), F.lag(initial).over(in_order).alias("before"),
        F.sha2(F.concat_ws(":", F.length("role").cast("string"), "role", "text"), 256).alias("said"),
    )
    fault = (
        F.when(last == "", "blank")
        .when(F.row_number().over(equal) > 1, "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated")
    )
    illegal = F.coalesce(~F.concat("before", initial).isin(*LEGAL_NEIGHBOURS), F.lit(False))
    return numbered.select("conv_id", "turn", "position", "role", "text", fault.alias("fault"), illegal.alias("illegal"))


def _symbol() -> Column:
    """One letter per turn: its role's initial, upper case if truncated; x for other roles; d if it must go."""
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)


def _inserted(state: int) -> Iterator[tuple[int, int, str]]:
    """What up to two inserted turns lead to from a state; more would only return to a state reached before."""
    cost, edits = 0, ""
    for _ in range(3):
        yield state, cost, edits
        state, cost, edits = AFTER[NEXT_ROLE[state]], cost + COST[INSERT], edits + INSERT


@lru_cache(maxsize=None)
def _turn_items(symbol: str) -> tuple[tuple[int, int, int, str], ...]:
    """Ways to repair one turn, perhaps after insertions: (state before, state after, cost, edits)."""
    role, extra = symbol.lower(), TRUNCATED_COST if symbol.isupper() else 0
    found = []
    for first in range(4):
        for state, cost, edits in _inserted(first):
            if symbol == "":  # the end of the conversation
                found.append((first, state, cost, edits))
                continue
            found.append((first, state, cost + COST[DELETE], edits + DELETE))
            if role == "d":
                continue
            found.append((first, AFTER[NEXT_ROLE[state]], cost + COST[REROLE] + extra, edits + REROLE))
            if role == NEXT_ROLE[state] or (role == "s" and state == START):
                found.append((first, AFTER[role], cost + extra, edits + KEEP))
    return tuple(found)


def lightest_repair(pattern: str) -> str:
    """Letters of the cheapest edits of a conversation; of equally cheap ones the first in ASCII order.

    ``pattern`` has one letter per turn (see ``_symbol``). Spans of turns form a balanced binary tree: node 1 is the whole
    conversation, and node i joins nodes 2i and 2i + 1. Joining two items never costs less than either. Of equal costs
    shorter spans leave the agenda first, then the lesser edits, so an item is final once it leaves the agenda.
    """
    leaves = [*pattern, ""]
    deepest = 1 << (len(leaves) - 1).bit_length()
    agenda = []
    for i, symbol in enumerate(leaves):
        node = deepest + i if deepest + i < 2 * len(leaves) else deepest + i - len(leaves)
        agenda += [(cost, -node, edits, first, last) for first, last, cost, edits in _turn_items(symbol)]
    heapq.heapify(agenda)
    final: dict[int, dict[tuple[int, int], tuple[int, str]]] = {}
    while agenda:
        cost, node, edits, first, last = heapq.heappop(agenda)
        node = -node
        items = final.setdefault(node, {})
        if (first, last) in items:
            continue
        items[first, last] = cost, edits
        if node == 1:
            if first == START and last in (START, ASSISTANT):
                return edits
            continue
        for (other_first, other_last), (more, other) in final.get(node ^ 1, {}).items():
            if node % 2 == 0 and last == other_first:
                heapq.heappush(agenda, (cost + more, -(node // 2), edits + other, first, other_last))
            elif node % 2 == 1 and other_last == first:
                heapq.heappush(agenda, (cost + more, -(node // 2), other + edits, other_first, last))
    raise AssertionError("deleting every turn is always possible")


_repair_of_short = lru_cache(maxsize=50_000)(lightest_repair)


def _edit_rows(pattern: str) -> Iterator[tuple[str, int, str | None, int]]:
    """The edits of a conversation: letter, the turn it concerns (or precedes), new role and cost."""
    edits = _repair_of_short(pattern) if len(pattern) < 100 else lightest_repair(pattern)
    state, position = START, 1
    for edit in edits:
        role = None
        if edit == KEEP:
            state = AFTER[pattern[position - 1].lower()]
        elif edit != DELETE:
            role = NEXT_ROLE[state]
            state = AFTER[role]
        truncated = edit in (KEEP, REROLE) and pattern[position - 1].isupper()
        yield edit, position, NEW_ROLE.get(role), COST[edit] + (TRUNCATED_COST if truncated else 0)
        position += edit != INSERT


def _plan_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, pattern in enumerate(batch.column("pattern").to_pylist()):
            rows = list(_edit_rows(pattern))
            for start in range(0, len(rows), PATTERN_PIECE):
                piece = rows[start:start + PATTERN_PIECE]
                edits, positions, roles, costs = zip(*piece)
                ids = batch.column("conv_id").take(pa.array([i] * len(piece)))
                steps = pa.array(range(start + 1, start + 1 + len(piece)), pa.int64())
                columns = [ids, steps, pa.array(edits), pa.array(positions, pa.int64()), pa.array(roles, pa.string()), pa.array(costs, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["conv_id", "step", "edit", "position", "new_role", "cost"])


def _patterns(judged: DataFrame) -> DataFrame:
    """One letter per turn of each conversation, joined in order: first within pieces, then the pieces."""

    def joined(position: str, value: str) -> Column:
        pairs = F.array_sort(F.collect_list(F.struct(F.col(position).alias("at"), F.col(value).alias("value"))))
        return F.array_join(F.transform(pairs, lambda pair: pair["value"]), "")

    letters = judged.select("conv_id", "position", _symbol().alias("symbol"), F.floor(F.col("position") / PATTERN_PIECE).alias("piece"))
    pieces = letters.groupBy("conv_id", "piece").agg(joined("position", "symbol").alias("letters"))
    return pieces.groupBy("conv_id").agg(joined("piece", "letters").alias("pattern"))


def repair_conversations(judged: DataFrame) -> DataFrame:
    """The edits that repair each conversation, with the text each leaves.

    ``judged`` comes from ``judge_turns``. One row per edit: conv_id, ``step`` (from 1), ``edit`` (K keep, R give another
    role, D delete, I insert an empty turn), ``cost``, and the ``role`` and ``text`` of the repaired turn, NULL for a
    deleted one. Only one letter per turn is gathered per conversation; texts stay spread over the tasks.
    """
    conv = judged.schema["conv_id"].dataType.simpleString()
    edits = _patterns(judged).mapInArrow(_plan_edits, EDITS.format(conv=conv))
    turns = judged.select(F.col("conv_id").alias("_conv"), F.col("position").alias("_position"), "role", "text")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("position") == F.col("_position"))
    kept, gone = F.col("edit") == KEEP, F.col("edit") == DELETE
    return edits.join(turns, same, "left").select(
        "conv_id", "step", "edit", "cost",
        F.when(kept, F.col("role")).otherwise(F.col("new_role")).alias("role"),
        F.when(~gone, F.when(F.col("edit") == INSERT, "").otherwise(F.col("text"))).alias("text"),
    )


def _digest_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost, edit letters and hash of each conversation from its edits in order; holds one batch at a time."""
    conv, cost, audit, digest, empty = None, 0, [], None, True

    def row(ids: pa.Array) -> pa.RecordBatch:
        columns = [ids, pa.array([cost], pa.int64()), pa.array(["".join(audit)]), pa.array([digest.hexdigest()])]
        return pa.RecordBatch.from_arrays(columns, ["conv_id", "cost", "audit", "repaired_sha256"])

    for batch in batches:
        ids = batch.column("conv_id")
        values = zip(ids.to_pylist(), *[batch.column(c).to_pylist() for c in ("edit", "cost", "role", "text")])
        for i, (this, edit, more, role, text) in enumerate(values):
            if digest is None or this != conv[0].as_py():
                if digest is not None:
                    yield row(conv)
                conv, cost, audit, digest, empty = ids.slice(i, 1), 0, [], hashlib.sha256(), True
            cost += more
            audit.append(edit)
            if edit != DELETE:
                digest.update(("" if empty else "\n").encode() + f"{role}:{text}".encode())
                empty = False
    if digest is not None:
        yield row(conv)


def conversation_summary(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """Per conversation of ``conversations``: faults of its ``turns``, and cost, edits and hash of the repaired text.

    ``gaps`` counts turn numbers missing between the first and the last. ``repaired_sha256`` hashes the repaired turns as
    ``role:text``, one a line; a conversation's lines pass through one task in order, since a hash needs them so, but are
    not held there. A conversation without turns has no faults, no edits and the hash of the empty text.
    """
    judged = stored(judge_turns(turns), "turns")

    def number(condition: Column) -> Column:
        return F.count(F.when(condition, 1))

    turn, fault = F.col("turn"), F.col("fault")
    distinct = judged.groupBy("conv_id", "turn").agg(
        *[number(fault == name).alias(name) for name in ("blank", "duplicate", "truncated")], number(F.col("illegal")).alias("illegal")
    )
    faults = distinct.groupBy("conv_id").agg(
        F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count(turn), F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal")],
    )
    conv = judged.schema["conv_id"].dataType.simpleString()
    repaired = repair_conversations(judged).repartition("conv_id").sortWithinPartitions("conv_id", "step")
    digests = repaired.mapInArrow(_digest_conversations, f"conv_id {conv}, cost long, audit string, repaired_sha256 string")
    found = conversations.select("conv_id").distinct()
    for part in (faults, digests):
        renamed = part.withColumnRenamed("conv_id", "_conv")
        found = found.join(renamed, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return found.select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
