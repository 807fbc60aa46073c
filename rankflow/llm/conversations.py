"""Repairs the turns of conversations with the cheapest edits.

A whole conversation is an optional system turn and then pairs of a user and an assistant
turn; an empty one is whole too.  Every turn is kept (``K``), given another role (``R``, cost 3)
or deleted (``D``, 4), and an empty turn can be inserted anywhere (``I``, 3).  Blank and repeated
turns must go; a cut-off turn that stays costs 3 more.  Of equally cheap repairs, the one whose
letters sort first is taken.

The turns of a conversation lie in one partition.  They are first read from the last to
the first: for each turn, the best edit in each of four states is all that is needed to find the
way back, and it fits in one byte, which travels with the turn.  They are then read from the
first to the last, and the bytes say what to do.  Both passes carry their state from
one Arrow batch to the next, and Spark's sorts between them spill to disk, so memory does not grow
with a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\n\v\f\r"
EDITS = "DIKR"
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
CUT_OFF = 3  # what it costs to leave a cut-off turn

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLE = ["user", "user", "assistant", "user"]
NEXT_STATE = [USER, USER, ASSISTANT, USER]
#: What is left to pay at the end: a lone system turn lacks two turns, a user turn one.
AT_END = (0, 6, 3, 0)
LEGAL_PAIRS = {"su", "ua", "au"}

ID_TYPES = {"bigint": pa.int64(), "string": pa.string()}
REPAIRED = {
    "place": pa.int64(), "edit": pa.string(), "turn": pa.int64(), "role": pa.string(), "text": pa.string(), "was": pa.string(), "fault": pa.string(),
}
SUMMARY = {c: pa.int64() for c in ("turns", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")} | {"audit": pa.string(), "repaired_sha256": pa.string()}


def _after_keeping(state: int, initial: str) -> int | None:
    """The state after a turn that keeps its role; none if the role cannot stand there."""
    return SYSTEM if state == EMPTY and initial == "s" else NEXT_STATE[state] if initial == NEXT_ROLE[state][0] else None


@cache
def best_edits(later: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """The least cost from each state on, from this turn to the end, and the first edit of each, two bits a state.

    ``later`` holds the costs after this turn.  Costs are given above the least of them, so few different ones occur.
    """
    extra = CUT_OFF if fault == "truncated" else 0
    best = []
    for state in range(4):
        ways = [(COSTS["D"] + later[state], "D")]
        if fault not in ("blank", "duplicate"):
            kept = _after_keeping(state, initial)
            ways += [] if kept is None else [(extra + later[kept], "K")]
            ways.append((COSTS["R"] + extra + later[NEXT_STATE[state]], "R"))
        best.append(min(ways))
    for state in (USER, ASSISTANT, EMPTY, SYSTEM):  # a turn may be inserted first; two in a row lead back to the same state
        best[state] = min(best[state], (COSTS["I"] + best[NEXT_STATE[state]][0], "I"))
    least = min(cost for cost, _ in best)
    return tuple(cost - least for cost, _ in best), sum(EDITS.index(edit) << 2 * state for state, (_, edit) in enumerate(best))


def _with_best_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the best edits to turns that come from the last to the first of each conversation."""
    current, later = object(), AT_END
    for batch in batches:
        found = []
        for key, was, fault in zip(*(batch.column(c).to_pylist() for c in ("id", "was", "fault")), strict=True):
            if key != current:
                current, later = key, AT_END
            later, edits = best_edits(later, was[:1], fault)
            found.append(edits)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int16())], [*batch.schema.names, "edits"])


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The edits of each batch of turns, which come from the first to the last of each conversation."""
    current, state, place = None, EMPTY, 0
    out: list[dict] = []
    started = False

    def insert() -> None:
        nonlocal state, place
        out.append({"id": current, "place": place, "edit": "I", "turn": None, "role": NEXT_ROLE[state], "text": "", "was": None, "fault": None})
        state, place = NEXT_STATE[state], place + 1

    for batch in batches:
        for turn in batch.to_pylist():
            if not started or turn["id"] != current:
                while state in (SYSTEM, USER):
                    insert()
                started, current, state, place = True, turn["id"], EMPTY, 0
            edits = turn.pop("edits")
            while (edit := EDITS[edits >> 2 * state & 3]) == "I":
                insert()
            role = NEXT_ROLE[state] if edit == "R" else turn["was"]
            out.append({"place": place, "edit": edit, "role": role, **turn})
            place += 1
            if edit != "D":
                state = NEXT_STATE[state] if edit == "R" else _after_keeping(state, role[:1])
        yield out
        out = []
    while state in (SYSTEM, USER):
        insert()
    yield out


class _Summary:
    """Figures of one conversation, brought up to date edit by edit."""

    def __init__(self, key: object) -> None:
        self.key, self.audit, self.digest = key, bytearray(), hashlib.sha256()
        self.turns = self.illegal = self.cost = self.different = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = self.initial = None
        self.any_left = False

    def add(self, row: dict) -> None:
        edit, fault = row["edit"], row["fault"]
        self.audit += edit.encode()
        self.cost += COSTS[edit] + (CUT_OFF if fault == "truncated" and edit != "D" else 0)
        if edit != "D":
            self.digest.update(f"{chr(10) if self.any_left else ''}{row['role']}:{row['text']}".encode())
            self.any_left = True
        if edit == "I":
            return
        if fault:
            self.faults[fault] += 1
        initial = row["was"][:1]
        self.illegal += self.turns > 0 and self.initial + initial not in LEGAL_PAIRS
        self.turns, self.initial = self.turns + 1, initial
        if row["turn"] is not None:
            self.different += row["turn"] != self.last
            self.first, self.last = row["turn"] if self.first is None else self.first, row["turn"]

    def row(self) -> dict:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.different
        return {
            "id": self.key, "turns": self.turns, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": self.cost,
            "audit": self.audit.decode(), "repaired_sha256": self.digest.hexdigest(),
        }


def _summarised(edits: Iterable[list[dict]]) -> Iterator[list[dict]]:
    summary = None
    for rows in edits:
        done = []
        for row in rows:
            if summary is None or row["id"] != summary.key:
                done += [] if summary is None else [summary.row()]
                summary = _Summary(row["id"])
            summary.add(row)
        yield done
    yield [] if summary is None else [summary.row()]


def _fault(repeated: Column) -> Column:
    """The first fault of a turn: ``blank``, ``duplicate`` or ``truncated``."""
    said = F.rtrim("text", F.lit(WHITE))
    return F.when(said == "", "blank").when(repeated, "duplicate").when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")


def _turns(conversations: DataFrame, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    """Turns with their faults and best edits, from the first to the last of each conversation."""
    space, key = F.lit(" "), F.col(id_column)
    id_type = "string" if conversations.select(key).dtypes[0][1] == "string" else "bigint"
    rows = conversations.select(
        key.cast(id_type).alias("id"), F.col(turn_column).cast("long").alias("turn"),
        F.coalesce(role_column, space).alias("was"), F.coalesce(text_column, space).alias("text"),
    )
    copy = F.row_number().over(Window.partitionBy("id", "was", "text").orderBy("turn"))
    rows = rows.repartition("id").withColumn("copy", copy).withColumn("fault", _fault(F.col("copy") > 1))
    order = ["id", "turn", "was", "text", "copy"]
    backwards = rows.sortWithinPartitions(*map(F.desc, order))
    schema = f"id {id_type}, turn long, was string, text string, copy int, fault string, edits short"
    return backwards.mapInArrow(_with_best_edits, schema).sortWithinPartitions(*order).drop("copy")


def _as_table(turns: DataFrame, rows_of: Callable[[Iterator[pa.RecordBatch]], Iterator[list[dict]]], columns: dict[str, pa.DataType]) -> DataFrame:
    """What ``rows_of`` makes of the turns, with their id and ``columns``."""
    id_type = turns.dtypes[0][1]
    schema = pa.schema({"id": ID_TYPES[id_type], **columns})

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rows_of(batches):
            yield pa.RecordBatch.from_pylist(rows, schema)

    types = ", ".join(f"{name} {'string' if kind == pa.string() else 'long'}" for name, kind in columns.items())
    return turns.mapInArrow(of_batches, f"id {id_type}, {types}")


def repaired(
    conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """``id, place, edit, turn, role, text, was, fault``: every edit of every conversation, in order of ``place``.

    The repaired conversation is what remains without edit ``D``; ``role`` is the repaired
    role and ``was`` the one before.  Inserted turns have no ``turn`` and no ``was``.  ``fault`` is the first
    that applies: ``blank``, ``duplicate`` (same role and text as an earlier turn) or
    ``truncated`` (does not end in a full stop, question mark or exclamation mark).

    Turns without a number come first; equal numbers are ordered by role and text.  A null role or text
    counts as one space, so such turns are blank or get a role.  Rows without an id form one
    conversation.  Roles are told apart by their first letter.  An empty table gives no rows.
    """
    return _as_table(_turns(conversations, id_column, turn_column, role_column, text_column), _edited, REPAIRED)


def summaries(
    conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """One row per conversation on what ``repaired`` finds and does there.

    ``turns`` and ``gaps`` (numbers missing between the first and the last turn) describe the
    conversation as it came, as do the three faults and ``illegal``, the neighbours whose roles cannot
    follow each other.  ``cost`` and ``audit`` are the price and the letters of its edits, and
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    """
    return _as_table(
        _turns(conversations, id_column, turn_column, role_column, text_column), lambda batches: _summarised(_edited(batches)), SUMMARY
    )
