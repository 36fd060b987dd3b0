"""Repair of conversations against a plain search over every edit. The turns are made up for the tests."""

from __future__ import annotations

from functools import lru_cache
from itertools import product

import pytest

from gridjobs.llm.digests import joined_digests
from gridjobs.llm.turn_repair import cheapest_repair, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, no int, cost string"


def _every_edit(codes: str) -> tuple[int, str]:
    """Cheapest repair and its alphabetically first edits, without a table of targets."""

    @lru_cache(None)
    def best(i: int, last: str, inserted: int) -> tuple[int, str]:
        found = [(0, "")] if i == len(codes) and last in ("", "a") else []
        role = "a" if last == "u" else "u"
        if i < len(codes):
            found.append((3, "D", i + 1, last, 0))
            cut = codes[i].isupper()
            if codes[i] != "x":
                found.append((cut, "K", i + 1, role, 0) if codes[i].lower() == role else (cut + 2, "R", i + 1, role, 0))
            if codes[i] in "sS" and not last:
                found.append((cut, "K", i + 1, "s", 0))
        if inserted < 4:
            found.append((2, "I", i, role, inserted + 1))
        ends = []
        for edit in found:
            cost, letters = best(*edit[2:]) if len(edit) > 2 else (0, "")
            ends.append((edit[0] + cost, edit[1] + letters))
        return min(ends, default=(1 << 40, ""))

    return best(0, "", 0)


def test_every_short_conversation():
    for n in range(5):
        for codes in map("".join, product("xsuaoSUA", repeat=n)):
            assert cheapest_repair(codes)[:2] == _every_edit(codes), codes


@pytest.mark.parametrize("codes", ["uauaxuUaasuoAx" * 3, "aaaaaaaa", "u" * 30, "s" * 9, "x" * 20, "ua" * 200, "sxuaUxaouuaa" * 4])
def test_longer_conversations(codes):
    assert cheapest_repair(codes)[:2] == _every_edit(codes)


@pytest.fixture(scope="module")
def repaired(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."),
        (2, 0, "user", "Hello."), (2, 0, "user", "Hello."), (2, 3, "user", " \t"), (2, 5, "assistant", "Well, I\n"),
        (3, None, None, None), (4, 7, "assistant", "Yes!"), (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."),
        (5, 1, "tool", "42."), (5, 2, "assistant", "It is 42."),
    ]
    found = repair_conversations(spark.createDataFrame([(*r, 9, "clash") for r in rows], SCHEMA))
    turns: dict = {}
    for t in sorted(found.turns.collect(), key=lambda t: t.place):
        turns.setdefault(t.conv_id, []).append((t.role, t.text))
    return {r.conv_id: tuple(r)[1:] for r in found.report.collect()}, turns


def test_reports(repaired):
    assert repaired[0] == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 1, 1, 1, 2, 7, "KDDK"), 3: (0, 1, 0, 0, 0, 3, "D"), 4: (0, 0, 0, 0, 0, 2, "IK"),
        None: (0, 0, 0, 0, 0, 0, "KK"), 5: (0, 0, 0, 0, 1, 2, "RK")}


def test_repaired_turns(repaired):
    assert repaired[1] == {
        1: [("system", "Be kind."), ("user", "Why?"), ("assistant", "Because.")], 2: [("user", "Hello."), ("assistant", "Well, I\n")],
        4: [("user", ""), ("assistant", "Yes!")], None: [("user", "Who?"), ("assistant", "Me.")], 5: [("user", "42."), ("assistant", "It is 42.")]}


def test_no_conversations(spark):
    found = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert found.report.count() == found.turns.count() == 0


def test_digests_of_joined_pieces(spark):
    from hashlib import sha256

    parts = [(k, i, None if i == 3 else f"ä{i}") for k in (1, 2, None) for i in range(50 * (k or 3))]
    got = dict(joined_digests(spark.createDataFrame(parts[::-1], "key int, place int, piece string"), "\n").collect())
    assert got == {k: sha256("\n".join(p or "" for key, _, p in parts if key == k).encode()).hexdigest() for k in (1, 2, None)}
