"""Conversation repair against plain versions, on made-up chat turns."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from tidemark.llm import conversation_repair as repair

GOOD = re.compile(r"(s?(ua)+)?")


def cheapest_by_trying_all(rows):
    """(cost, audit) over every way to keep, change or delete rows and add turns."""
    found = []

    def onward(at, roles, cost, audit, added):
        if at == len(rows) and GOOD.fullmatch(roles):
            found.append((cost, audit))
        if added < 3 and cost < 4 * len(rows) + 3:
            for role in "ua":
                onward(at, roles + role, cost + 3, audit + "I", added + 1)
        if at == len(rows):
            return
        role, _, fault = rows[at]
        onward(at + 1, roles, cost + 4, audit + "D", added)
        if fault not in ("blank", "duplicate"):
            extra = 3 if fault == "truncated" else 0
            onward(at + 1, roles + (role[:1] or "-"), cost + extra, audit + "K", added)
            for new in "ua":
                onward(at + 1, roles + new, cost + 3 + extra, audit + "R", added)

    onward(0, "", 0, "", 0)
    return min(found)


def repaired(rows):
    conversation = repair.Conversation(keep_turns=True)
    for row in rows:
        conversation.add(*row)
    return conversation.finish(), conversation.settled


def test_cheapest_edits_equal_all_edits_tried():
    draw = random.Random(3)
    for _ in range(80):
        rows = [
            repair.Row(draw.choice(["system", "user", "assistant", "tool", ""]), "x.", draw.choice(["", "", "", "blank", "duplicate", "truncated"]))
            for _ in range(draw.randint(0, 4))
        ]
        assert repair.cheapest_edits(rows, repair.START, repair.ENDS) == cheapest_by_trying_all(rows), rows


@pytest.mark.parametrize("section", [1, 2, 3, 7])
def test_sections_give_what_one_search_gives(section, monkeypatch):
    draw = random.Random(section)
    for _ in range(60):
        texts = ["Hello.", "cut off", " ", "What?", "Yes!", "Fine. "] + [f"Number {i}." for i in range(20)]
        rows = [
            (draw.choice([None, *range(9)]), draw.choice(["system", "user", "user", "assistant", "assistant", None]), draw.choice(texts))
            for _ in range(draw.randint(0, 25))
        ]
        rows.sort(key=lambda row: (row[0] is not None, row[0]))
        monkeypatch.setattr(repair, "SECTION_ROWS", 1000)
        whole = repaired(rows)
        monkeypatch.setattr(repair, "SECTION_ROWS", section)
        assert repaired(rows) == whole
        report, turns = whole
        assert GOOD.fullmatch("".join(role[0] for role, _, _ in turns))
        text = "\n".join(f"{role}:{text}" for role, text, _ in turns)
        assert report["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert len(turns) == len(report["audit"].replace("D", ""))


def test_reports_and_turns_of_a_table(spark):
    rows = [
        (1, 0, "user", "Hi there.", "x"),
        (1, 1, "assistant", "Hello!", "x"),
        (2, 5, "assistant", "Cut", None),  # no question before it
        (2, 5, "assistant", "Cut", None),
        (2, 9, "user", " ", None),
        (3, None, None, None, None),
        (None, 0, "system", "Be kind.", None),
        (None, 1, "user", "Why?", None),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    found = {row["conv_id"]: row for row in repair.repair_report(table).collect()}
    assert found[1].audit == "KK" and found[1].cost == 0
    # Deleting all three rows costs 12, a question before the answer 3 + 3 + 8.
    assert tuple(found[2])[1:8] == (3, 1, 1, 1, 1, 12, "DDD")
    assert found[2].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert tuple(found[3])[1:8] == (0, 1, 0, 0, 0, 4, "D")
    assert found[None].audit == "KKI"
    turns = [tuple(row) for row in repair.repaired_conversations(table).orderBy("conv_id", "position").collect()]
    assert turns == [
        (None, 0, "system", "Be kind.", "K"),
        (None, 1, "user", "Why?", "K"),
        (None, 2, "assistant", "", "I"),
        (1, 0, "user", "Hi there.", "K"),
        (1, 1, "assistant", "Hello!", "K"),
    ]
    assert repair.repair_report(table.limit(0)).collect() == []


def test_a_long_conversation(spark):
    """Longer than a section, with one turn missing in the middle."""
    pairs = itertools.chain.from_iterable([(2 * i, "user", f"Question {i}?"), (2 * i + 1, "assistant", f"Answer {i}.")] for i in range(900))
    rows = [(7, *row) for row in pairs if row[0] != 901]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    (report,) = repair.repair_report(table).collect()
    assert (report.gaps, report.illegal, report.cost, report.audit) == (1, 1, 3, "K" * 901 + "I" + "K" * 898)
    assert repair.repaired_conversations(table).count() == 1800
