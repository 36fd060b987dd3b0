"""Repairs the turn structure of conversations at the least cost.

A sound conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant. Blank and repeated turns have to
go. Each conversation is aligned with the sound sequences of every length by
Wagner and Fischer's edit distance; Ukkonen's band, as wide as the cost of a
simple repair allows, keeps the table narrow.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, functions as F

ROLES = {"u": "user", "a": "assistant"}
RENAME, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
_NEVER = 1 << 60

REPAIR = "struct<cost: bigint, audit: string, steps: array<struct<turn: int, role: string>>>"


class RepairedConversations(NamedTuple):
    """report: one row per conversation; turns: the repaired turns in order."""

    report: DataFrame
    turns: DataFrame


def repair_conversations(conversations: DataFrame) -> RepairedConversations:
    """Finds the faults of every conversation and its cheapest repair.

    `conversations` has the columns conv_id, turn, role and text; others are
    ignored. Turns are read in the order of turn (null first), then role, then text.

    report: conv_id, gaps (missing turn numbers), blank (turns without a word),
    duplicate (role and text seen earlier), truncated (last visible character is
    not . ! or ?), illegal (neighbours whose roles may not follow each other), cost
    and audit. A turn counts for its first fault only. The audit spells the edits in
    order: Keep, Rerole to user or assistant (2), Delete (3), Insert an empty turn
    (2); a truncated turn that stays adds 1. Of equally cheap repairs the
    alphabetically first is taken.
    turns: conv_id, place (from 0), role, text of the repaired conversation.

    A null role or text counts as empty, a null conv_id as a conversation of its
    own. Rows that repeat are duplicates. An empty table gives empty results. Only
    one character a turn is gathered per conversation; texts stay in their rows."""
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    again = Window.partitionBy("conv_id", "role", "text").orderBy("no")
    turns = (conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
             .withColumn("no", F.row_number().over(in_order) - 1)
             .withColumn("before", F.lag(F.substring("role", 1, 1)).over(in_order))
             .withColumn("counts", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order)))
             .withColumn("seen", F.row_number().over(again) > 1))
    initial = F.substring("role", 1, 1)
    judged = turns.select(
        "conv_id", "turn", "no", "counts", _fault(F.col("text"), F.col("seen")).alias("fault"), initial.alias("initial"),
        F.concat("before", initial).isin("su", "ua", "au").alias("legal"))
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    found = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("counts"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        F.count_if(~F.col("legal")).alias("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("no", code.alias("code")))), lambda t: t["code"]), "").alias("codes"))
    repaired = found.withColumn("repair", F.udf(_repair, REPAIR, useArrow=True)("codes"))
    report = repaired.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "repair.cost", "repair.audit")

    steps = repaired.select("conv_id", F.posexplode("repair.steps").alias("place", "step")).select(
        F.col("conv_id").alias("of"), "place", F.col("step.turn").alias("source"), F.col("step.role").alias("new_role"))
    kept = steps.join(turns, steps["of"].eqNullSafe(turns["conv_id"]) & (steps["source"] == turns["no"]), "left")
    return RepairedConversations(report, kept.select(
        F.col("of").alias("conv_id"), "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))


def _fault(text: Column, seen: Column) -> Column:
    last = F.right(F.rtrim(text, F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    return F.when(last == "", "blank").when(seen, "duplicate").when(~last.isin(".", "!", "?"), "truncated")


def _repair(codes: str):
    cost, audit, roles = cheapest_repair(codes)
    steps, turn, place = [], 0, 0
    for edit in audit:
        if edit != "D":
            steps.append((None if edit == "I" else turn, None if edit == "K" else ROLES[roles[place]]))
            place += 1
        turn += edit != "I"
    return cost, audit, steps


@lru_cache(maxsize=4096)
def cheapest_repair(codes: str) -> tuple[int, str, str]:
    """(cost, audit, role initials) of the cheapest repair of a conversation.

    `codes` has one letter a turn: x must go, s, u and a are known roles, o any
    other role; a capital letter marks a truncated turn."""
    n = len(codes)
    bound = _simple_repair(codes)
    alive = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        alive[i] = alive[i + 1] + (codes[i] != "x")
    # What any repair costs: its deletions of blank turns, and 1 for a truncated turn.
    slack = bound - DELETE * (n - alive[0]) - CUT_OFF * sum(c.isupper() for c in codes)

    # Shorter targets end like longer ones, so one table serves all lengths:
    # rest[i][left] is the cost of turning codes[i:] into the last `left` roles.
    # A deleted turn that is truncated saves the 1 already taken from the slack.
    lows = [max(0, a - slack // (DELETE - CUT_OFF)) for a in alive]
    rest: list[list[int]] = [[]] * (n + 1)
    for i in range(n, -1, -1):
        row: list[int] = []
        for left in range(lows[i], alive[i] + slack // INSERT + 1):
            costs = [cost for _, cost, _, _ in _edits(codes, i, left, rest, lows, row)]
            row.append(min(costs, default=_NEVER) if i < n or left else 0)
        rest[i] = row

    ends = []
    for length in range(lows[0], lows[0] + len(rest[0])):
        if length % 2 == 0:
            ends.append((_at(rest, lows, 0, length), 0, length, ""))
    for i, c in enumerate(codes):
        if c in "sS":
            stay = DELETE * i + CUT_OFF * c.isupper()
            for left in range(lows[i + 1], lows[i + 1] + len(rest[i + 1])):
                if left and left % 2 == 0:
                    ends.append((stay + _at(rest, lows, i + 1, left), i + 1, left, "D" * i + "K"))
    cost = min(end[0] for end in ends)
    audit, length, opening = min((opening + _audit(codes, i, left, rest, lows), left, opening) for c, i, left, opening in ends if c == cost)
    return cost, audit, ("s" if opening else "") + "ua" * (length // 2)


def _simple_repair(codes: str) -> int:
    """Cost of a valid repair: inserts what is missing between neighbours."""
    cost, system, roles = 0, False, ""
    for c in codes:
        if c == "x":
            cost += DELETE
            continue
        role, expected = c.lower(), "a" if roles.endswith("u") else "u"
        cost += CUT_OFF * c.isupper()
        if role == "s" and not roles and not system:
            system = True
        elif role == expected:
            roles += role
        elif role in ROLES:
            cost += INSERT
            roles += expected + role
        else:
            cost += RENAME
            roles += expected
    if roles.endswith("u"):
        cost += INSERT
    return cost + 2 * INSERT * (system and not roles)


def _at(rest: list[list[int]], lows: list[int], i: int, left: int) -> int:
    k = left - lows[i]
    return rest[i][k] if 0 <= k < len(rest[i]) else _NEVER


def _edits(codes: str, i: int, left: int, rest: list[list[int]], lows: list[int], row: list[int]):
    """(letter, cost to the end, next i, next left) of the edits possible here, by
    letter. `row` holds the costs at i of shorter rests."""
    if i < len(codes):
        yield "D", DELETE + _at(rest, lows, i + 1, left), i + 1, left
    k = left - 1 - lows[i]
    if left and 0 <= k < len(row):
        yield "I", INSERT + row[k], i, left - 1
    if left and i < len(codes) and codes[i] != "x":
        stay = CUT_OFF * codes[i].isupper() + _at(rest, lows, i + 1, left - 1)
        if codes[i].lower() == "ua"[left % 2]:
            yield "K", stay, i + 1, left - 1
        else:
            yield "R", RENAME + stay, i + 1, left - 1


def _audit(codes: str, i: int, left: int, rest: list[list[int]], lows: list[int]) -> str:
    """The alphabetically first of the cheapest edits from here on."""
    letters = []
    while i < len(codes) or left:
        here = _at(rest, lows, i, left)
        letter, _, i, left = next(edit for edit in _edits(codes, i, left, rest, lows, rest[i]) if edit[1] == here)
        letters.append(letter)
    return "".join(letters)
