"""Conversation repair against trying every edit. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from rangebreak.llm.turn_repair import Turn, _edits, audit_conversations, repair_turns

TURNS = "conv_id long, turn long, role string, text string, conversation int, copy int"


def cheapest(turns: list[Turn]) -> tuple[int, str, tuple]:
    """Cost, initials and repaired turns of the best of all ways to edit a few turns."""
    best = 4 * len(turns), "D" * len(turns), ()

    def go(at: int, cost: int, names: str, kept: tuple, inserted: int) -> None:
        nonlocal best
        if cost > best[0]:
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in kept)):
            best = min(best, (cost, names, kept))
        if inserted < 2:
            for role in ("user", "assistant"):
                go(at, cost + 3, names + "I", (*kept, (role, "")), inserted + 1)
        if at < len(turns):
            turn = turns[at]
            go(at + 1, cost + 4, names + "D", kept, 0)
            if turn.fault not in ("blank", "duplicate"):
                more = 3 if turn.fault else 0
                if turn.role:
                    go(at + 1, cost + more, names + "K", (*kept, (turn.role, turn.text)), 0)
                for role in ("user", "assistant"):
                    go(at + 1, cost + 3 + more, names + "R", (*kept, (role, turn.text)), 0)

    go(0, 0, "", (), 0)
    return best


def test_edits_are_the_cheapest_and_first_in_order():
    draw = random.Random(7)
    for _ in range(250):
        turns = [Turn(1, at, draw.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), f"text {at}",
                      draw.choice([None, None, None, "blank", "duplicate", "truncated"])) for at in range(draw.randint(0, 5))]
        edits = [*_edits(iter(turns))]
        repaired = tuple((edit.role, edit.turn.text if edit.turn else "") for edit in edits if edit.role is not None)
        assert ("".join(edit.name for edit in edits), repaired) == cheapest(turns)[1:]


def test_final_edits_leave_memory_while_turns_arrive():
    given = 0

    def turns():
        nonlocal given
        for at in range(10_000):
            given += 1
            yield Turn(1, at, "assistant" if at % 2 else "user", "text", "duplicate" if at % 7 == 0 else None)

    assert all(edit.turn is None or given - edit.turn.turn < 20 for edit in _edits(turns()))


def rows(conversation, *turns):
    return [(conversation, number, role, text, 0, 0) for number, role, text in turns]


def test_audit_names_each_fault_once_and_lists_conversations_without_turns(spark):
    turns = spark.createDataFrame(
        rows(1, (0, "system", "Rules."), (1, "user", "Hi!"), (1, "user", "Hi!"), (4, "assistant", "Yes and"), (5, "user", " \t"))
        + rows(2, (None, "user", "One."), (3, "user", "Two.")) + rows(3, (None, None, None)) + rows(None, (0, "user", "No id.")), TURNS)
    listed = spark.createDataFrame([(n,) for n in (1, 1, 2, 3, 4, None)], "conv_id long")
    got = {row.conv_id: row for row in audit_conversations(turns, listed).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(got[1])[1:] == (2, 1, 1, 1, 1, 4 + 3 + 4, "KKDKD", digest("system:Rules.\nuser:Hi!\nassistant:Yes and"))
    assert tuple(got[2])[1:] == (0, 0, 0, 0, 1, 3, "KR", digest("user:One.\nassistant:Two."))
    assert tuple(got[3])[1:] == (0, 1, 0, 0, 0, 4, "D", digest(""))
    assert tuple(got[4])[1:] == (0, 0, 0, 0, 0, 0, "", digest(""))
    assert got[None].audit == "KI" and len(got) == 5


def test_a_long_conversation_is_repaired_in_order(spark):
    turns = spark.createDataFrame([(1, at, "assistant" if at % 2 else "user", f"Text {at}.", 0, 0) for at in range(9_999)], TURNS)
    edits = repair_turns(turns.repartition(7)).orderBy("place").collect()
    assert [edit.turn for edit in edits] == [*range(9_999), None] and edits[-1].role == "assistant"
    assert repair_turns(turns.limit(0)).count() == 0
