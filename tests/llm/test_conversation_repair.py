"""Conversation repair against an exhaustive search, on made-up chat turns."""

import hashlib
import itertools
import random
import re

from lodestar.llm.conversation_repair import apply_repairs, cheapest_repairs, plan_repairs, repaired_digests

COLUMNS = "conv_id long, turn long, role string, text string, audit string"


def by_search(signature: str) -> tuple[int, str]:
    """The cheapest edits among all that give a sound conversation, with up to three inserts in a row."""
    found = []

    def go_on(at: int, roles: str, edits: str, cost: int, inserts: int) -> None:
        if cost > 3 * len(signature):  # deleting all is cheaper
            return
        if at == len(signature) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, edits))
        if inserts < 3:
            for role in "ua":
                go_on(at, roles + role, edits + "I", cost + 2, inserts + 1)
        if at < len(signature):
            letter = signature[at]
            go_on(at + 1, roles, edits + "D", cost + 3, 0)
            if letter != "x":
                go_on(at + 1, roles + letter.lower(), edits + "K", cost + letter.isupper(), 0)
                for role in "ua":
                    go_on(at + 1, roles + role, edits + "R", cost + 2 + letter.isupper(), 0)

    go_on(0, "", "", 0, 0)
    return min(found)


def test_repairs_are_the_cheapest():
    signatures = ["".join(s) for n in range(4) for s in itertools.product("suoxA", repeat=n)]
    draw = random.Random(3)
    signatures += ["".join(draw.choices("suaxUA", k=4)) for _ in range(40)]
    endings = sorted(s[::-1] for s in signatures)
    assert list(cheapest_repairs(endings)) == [by_search(s[::-1]) for s in endings]


def test_very_long_conversation():
    assert list(cheapest_repairs(["au" * 100_000 + "a"])) == [(2, "I" + "K" * 200_001)]


def repair(spark, rows):
    turns = spark.createDataFrame(rows, COLUMNS)  # "audit" clashes with a column that is added
    plans = plan_repairs(turns)
    plan = {r["conv_id"]: r.asDict() for r in plans.collect()}
    lines: dict = {}
    for r in sorted(apply_repairs(turns, plans).collect(), key=lambda r: r["place"]):
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    digests = {r["conv_id"]: r["repaired_sha256"] for r in repaired_digests(turns, plans).collect()}
    assert digests == {c: hashlib.sha256("\n".join(lines.get(c, [])).encode()).hexdigest() for c in plan}
    return plan, lines


def test_faults_and_repaired_turns(spark):
    plan, lines = repair(spark, [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hi!", "x"), (1, 2, "assistant", "Hello. \n", "x"),
        (2, 0, "user", "One?", None), (2, 0, "user", "One?", None), (2, 3, "assistant", "and then", None), (2, 4, "user", " \t", None),
        (3, 5, "assistant", "Yes.", None), (3, None, "user", "Well?", None),
        (None, None, None, None, None), (None, 7, "tool", "ok.", None), (None, 8, "assistant", "ok.", None),
        (4, None, None, None, None)])
    facts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert {c: tuple(p[f] for f in facts) for c, p in plan.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 1, 7, "KDKD"), 3: (0, 0, 0, 0, 0, 0, "KK"),
        None: (0, 1, 0, 0, 2, 5, "DRK"), 4: (0, 1, 0, 0, 0, 3, "D")}
    assert lines[2] == ["user:One?", "assistant:and then"]
    assert lines[3] == ["user:Well?", "assistant:Yes."]
    assert lines[None] == ["user:ok.", "assistant:ok."]
    assert 4 not in lines


def test_no_conversations(spark):
    assert repair(spark, []) == ({}, {})
