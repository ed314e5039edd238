"""Repair of damaged conversations: the cheapest edits after which the roles take turns.

A repaired conversation is empty, or an optional system turn and then user and assistant in turn,
ending with the assistant. Edits are named by an initial:

- K keeps a turn, for free;
- R gives it the role user or assistant, for 3;
- D deletes it, for 4; a turn without visible text, or one that repeats an earlier turn's role and text, must go;
- I inserts a turn without text, for 3.

A turn that stays although its text breaks off adds 3. Of equally cheap repairs, the one whose initials come
first in ASCII order is taken.

Turns are read in order. For each state that the roles can be in, only the best way to reach it survives. Its
edits form a tree with those of the other states, where each edit counts what builds on it. As soon as all
survivors share an ancestor, the edits up to it are final and leave memory. What is not final yet is only held
in the tree, and ties are still decided by all of it: survivors keep their order from turn to turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain, groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
RENAME, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3
#: From any state, what is cheapest from any other state costs at most one deletion and one insertion more.
SPREAD = DELETE + INSERT
#: Initials of the roles that may follow each initial; the empty string stands for the start.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
#: The roles that an edit can give a turn.
ROLES = {"u": "user", "a": "assistant"}
#: Insertions worth trying before a turn: each leads to another state.
INSERTIONS = {"": ("", "u", "ua"), "s": ("", "u", "ua"), "u": ("", "a"), "a": ("", "u")}
#: Rows of edits in a batch.
BATCH_ROWS = 4096
ARROW_TYPES = {"long": pa.int64(), "string": pa.string()}


class Turn(NamedTuple):
    conversation: object
    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit:
    """One edit of a surviving path; ``users`` counts the later edits and the survivors that build on it."""

    __slots__ = ("before", "name", "role", "turn", "users")

    def __init__(self, before: Edit | None, name: str, role: str | None, turn: Turn | None):
        self.before, self.name, self.role, self.turn, self.users = before, name, role, turn, 0
        if before:
            before.users += 1

    def release(self) -> None:
        """Take away one user; edits that nothing builds on go."""
        edit = self
        edit.users -= 1
        while not edit.users and edit.before:
            edit = edit.before
            edit.users -= 1


class Repair:
    """Finds the edits of one conversation while its turns arrive."""

    def __init__(self) -> None:
        self._root = Edit(None, "", None, None)
        self._root.users = 1
        self._paths = {"": (0, 0, self._root)}  # for each state: cost, place in the order of initials, last edit

    def add(self, turn: Turn) -> Iterator[Edit]:
        """Take the next turn; returns the edits that have become final."""
        ways: dict[str, tuple] = {}
        for state, (cost, order, last) in self._paths.items():
            for inserted in INSERTIONS[state]:
                at, spent = (inserted or state)[-1:], cost + INSERT * len(inserted)
                for name, role, after, price in _edits_of(turn, at):
                    way = (spent + price, order, "I" * len(inserted) + name, inserted, role, last)
                    if after not in ways or way[:3] < ways[after][:3]:
                        ways[after] = way
        limit = min(way[0] for way in ways.values()) + SPREAD
        ways = {state: way for state, way in ways.items() if way[0] <= limit}
        ranks = {key: rank for rank, key in enumerate(sorted({way[1:3] for way in ways.values()}))}
        paths = {}
        for state, (cost, order, names, inserted, role, last) in ways.items():
            edit = Edit(_inserted(last, inserted), names[-1], role, turn)
            edit.users = 1
            paths[state] = cost, ranks[order, names], edit
        return self._settle(paths)

    def end(self) -> Iterator[Edit]:
        """The last edits, once no turn follows."""
        ends = [(cost + INSERT * len(inserted), order, inserted, last) for state, (cost, order, last) in self._paths.items()
                for inserted in INSERTIONS[state] if (inserted or state)[-1:] in ("", "a")]
        _, _, inserted, last = min(ends, key=lambda end: end[:2])
        edit = _inserted(last, inserted)
        edit.users += 1
        return self._settle({"": (0, 0, edit)})

    def _settle(self, paths: dict[str, tuple[int, int, Edit]]) -> Iterator[Edit]:
        for _, _, last in self._paths.values():
            last.release()
        self._paths = paths
        if self._root.users > 1:
            return iter(())
        edit, line = next(iter(paths.values()))[2], []
        while edit is not self._root:
            line.append(edit)
            edit = edit.before
        final = []
        while line and self._root.users == 1:
            self._root = line.pop()
            self._root.before = None
            final.append(self._root)
        return iter(final)


def _inserted(last: Edit, initials: str) -> Edit:
    for initial in initials:
        last = Edit(last, "I", ROLES[initial], None)
    return last


def _edits_of(turn: Turn, state: str) -> Iterator[tuple[str, str | None, str, int]]:
    """What can happen to a turn in a state: name, new role, next state and cost."""
    yield "D", None, state, DELETE
    if turn.fault in ("blank", "duplicate"):
        return
    extra = BROKEN_OFF if turn.fault else 0
    for initial in FOLLOWING[state]:
        if turn.role[:1] == initial:
            yield "K", turn.role, initial, extra
        elif initial in ROLES:
            yield "R", ROLES[initial], initial, RENAME + extra


def _fault(text: str, copy: int) -> str | None:
    """The first fault of a turn; ``copy`` counts the turns with its role and text, from 1."""
    seen = text.rstrip(SPACES)
    return "blank" if not seen else "duplicate" if copy > 1 else "truncated" if seen[-1] not in ".!?" else None


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[Turn]:
    for batch in batches:
        for conversation, turn, role, text, copy in zip(*[column.to_pylist() for column in batch.columns], strict=True):
            yield Turn(conversation, turn, role, text, _fault(text, copy))


def _edits(turns: Iterator[Turn]) -> Iterator[Edit]:
    """All edits of one conversation, in order."""
    repair = Repair()
    for turn in turns:
        yield from repair.add(turn)
    yield from repair.end()


def _by_conversation(turns: DataFrame, conversation_col: str, rows_of: Callable[[Iterator[Turn]], Iterator[tuple]],
                     columns: dict[str, str]) -> DataFrame:
    """Rows that ``rows_of`` makes from each conversation and its turns in order.

    A conversation's turns pass through one task, since each edit depends on those before it. They are
    sorted there and read in batches, so a long conversation takes time but no memory.
    """
    kind = turns.schema[conversation_col].dataType.simpleString()
    same = Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("turn"))
    ordered = turns.select(turns[conversation_col].alias("conversation"), turns["turn"].cast("long").alias("turn"),
                           *[F.coalesce(turns[name].cast("string"), F.lit(" ")).alias(name) for name in ("role", "text")]) \
        .repartition("conversation").withColumn("copy", F.row_number().over(same)) \
        .sortWithinPartitions("conversation", F.asc_nulls_first("turn"), "role", "text", "copy")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:  # it tells the type of the conversations' ids
            types = [first.column(0).type, *map(ARROW_TYPES.__getitem__, columns.values())]
            rows = ((conversation, *row) for conversation, own in groupby(_turns(chain([first], batches)), lambda turn: turn.conversation)
                    for row in rows_of(own))
            while some := [*islice(rows, BATCH_ROWS)]:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*some, strict=True), types)], ["conversation", *columns])

    schema = ", ".join(f"{name} {type_name}" for name, type_name in {"conversation": kind, **columns}.items())
    return ordered.mapInArrow(read, schema).withColumnRenamed("conversation", conversation_col)


def repair_turns(turns: DataFrame, conversation_col: str = "conv_id") -> DataFrame:
    """Every edit of every conversation.

    ``turns`` has the columns turn, role and text; turns are taken in the order of these, missing numbers
    first. Missing roles and texts count as a space. Returns conversation_col, place (from 0), edit,
    turn, old_role, fault (blank, duplicate, truncated or null), role (null if the turn goes) and text.
    """
    def rows_of(own: Iterator[Turn]) -> Iterator[tuple]:
        for place, edit in enumerate(_edits(own)):
            turn = edit.turn
            yield (place, edit.name, turn and turn.turn, turn and turn.role, turn and turn.fault, edit.role, turn.text if turn else "")

    return _by_conversation(turns, conversation_col, rows_of, {
        "place": "long", "edit": "string", "turn": "long", "old_role": "string", "fault": "string", "role": "string", "text": "string"})


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None, conversation_col: str = "conv_id") -> DataFrame:
    """What is wrong with every conversation, and what its repair costs and gives.

    Takes turns like ``repair_turns``. Returns conversation_col, gaps (numbers missing between the first
    and the last turn), blank, duplicate and truncated (turns by their first fault), illegal (neighbours whose
    roles cannot follow each other), cost, audit (the initials of the edits) and repaired_sha256 (of the
    repaired turns as ``role:text``, joined by line feeds). Conversations without turns have no row, unless
    ``conversations``, a table with their ids, lists them: they are intact and empty.
    """
    def rows_of(own: Iterator[Turn]) -> Iterator[tuple]:
        faults, numbers, illegal, cost = dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0, 0
        first = last = previous = None
        names, repaired, between = [], hashlib.sha256(), ""
        for edit in _edits(own):
            names.append(edit.name)
            if turn := edit.turn:
                if turn.fault:
                    faults[turn.fault] += 1
                if turn.turn is not None and turn.turn != last:
                    first, last, numbers = turn.turn if first is None else first, turn.turn, numbers + 1
                illegal += previous is not None and previous + turn.role[:1] not in ("su", "ua", "au")
                previous = turn.role[:1]
            if edit.role is not None:
                repaired.update(f"{between}{edit.role}:{turn.text if turn else ''}".encode())
                between = "\n"
                cost += BROKEN_OFF if turn and turn.fault else 0
            cost += {"K": 0, "R": RENAME, "D": DELETE, "I": INSERT}[edit.name]
        gaps = 0 if first is None else last - first + 1 - numbers
        yield gaps, *faults.values(), illegal, cost, "".join(names), repaired.hexdigest()

    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    found = _by_conversation(turns, conversation_col, rows_of,
                             {**dict.fromkeys(counts, "long"), "audit": "string", "repaired_sha256": "string"})
    if conversations is None:
        return found
    none = {**dict.fromkeys(counts, 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    listed = conversations.select(conversations[conversation_col].alias("listed")).distinct()
    return listed.join(found, F.col("listed").eqNullSafe(F.col(conversation_col)), "left").select(
        F.col("listed").alias(conversation_col), *[F.coalesce(name, F.lit(value)).cast(found.schema[name].dataType).alias(name)
                                                   for name, value in none.items()])
