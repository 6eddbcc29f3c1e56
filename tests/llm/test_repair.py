"""Repair of conversation structure. All chat turns are made up for these tests."""

import random
import re
from functools import cache

from kairos.llm.repair import COSTS, cheapest_edits, diagnose, mark_turns, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string"


def exhaustive(turns: str) -> tuple[int, str]:
    """Least cost and audit over all plans with up to two insertions in a row."""
    n = len(turns) // 2

    @cache
    def plans(read, roles, inserted):
        found = [(0, "")] if read == n and re.fullmatch("(s?(ua)+)?", roles) else []
        add = lambda edit, extra, *rest: found.extend((COSTS[edit] + extra + cost, edit + audit) for cost, audit in plans(*rest))
        for role in "ua":
            if re.fullmatch("(s?(ua)*u?)?", roles + role):
                if inserted < 2:
                    add("I", 0, read, roles + role, inserted + 1)
                if read < n and turns[2 * read + 1] != "x":
                    add("R", turns[2 * read + 1] == "t", read + 1, roles + role, 0)
        if read < n:
            initial, fault = turns[2 * read:2 * read + 2]
            add("D", 0, read + 1, roles, 0)
            if fault != "x" and re.fullmatch("(s?(ua)*u?)?", roles + initial):
                add("K", fault == "t", read + 1, roles + initial, 0)
        return [min(found)] if found else []

    return min(plans(0, "", 0))


def test_edits_are_cheapest_and_alphabetically_least():
    rng = random.Random(5)
    for _ in range(600):
        turns = "".join(rng.choice("suaua-") + rng.choice("---xt") for _ in range(rng.randint(0, 7)))
        assert cheapest_edits(turns) == exhaustive(turns), turns


def test_long_conversation():
    cost, audit = cheapest_edits("u-a-" * 4000 + "u-")
    assert (cost, len(audit)) == (2, 8002) and audit.count("I") == 1


def repaired(spark, rows, schema=SCHEMA):
    marked = mark_turns(spark.createDataFrame(rows, schema))
    plans = diagnose(marked)
    turns = {}
    for row in repaired_turns(marked, plans).orderBy("conv_id", "turn").collect():
        turns.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    return {row["conv_id"]: row for row in plans.collect()}, turns


def test_faults_and_repairs(spark):
    rows = [(1, 1, "user", "Hello."), (1, 2, "user", "Hello."), (1, 4, "assistant", "Good day"), (1, 5, "assistant", " \t"),
            (2, None, "system", "Be kind."), (2, 0, "assistant", "What is it?"), (3, 7, "user", "")]
    plans, turns = repaired(spark, rows)
    assert tuple(plans[1])[1:8] == (1, 1, 1, 1, 2, 7, "KDKD")
    assert turns[1] == [("user", "Hello."), ("assistant", "Good day")]
    assert plans[2]["audit"] == "KIK" and turns[2] == [("system", "Be kind."), ("user", ""), ("assistant", "What is it?")]
    assert (plans[3]["audit"], plans[3]["cost"], plans[3]["gaps"]) == ("D", 3, 0) and 3 not in turns


def test_odd_rows(spark):
    rows = [(None, None, None, None, 1), (None, 3, "user", "Yes.", 2), (5, 1, "user", "word " * 100_000 + "end.", 3), (5, 2, "assistant", "No!", 4)]
    plans, turns = repaired(spark, rows, SCHEMA + ", place int")
    assert plans[None]["audit"] == "DKI" and turns[None] == [("user", "Yes."), ("assistant", "")]
    assert plans[5]["cost"] == 0 and len(turns[5][0][1]) == 500_004
    marked = mark_turns(spark.createDataFrame([], SCHEMA))
    assert diagnose(marked).count() == repaired_turns(marked, diagnose(marked)).count() == 0
