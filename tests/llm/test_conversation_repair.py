"""Repairs against the best of all repairs, found layer by layer; conversations are made up for the tests."""

import random
import re
from itertools import product

import pytest

from paysentinel.llm import conversation_repair as cr


def all_repairs(roles, found, most_insertions=3):
    """Every way to edit a short conversation that ends well."""
    for places in product(range(most_insertions + 1), repeat=len(roles) + 1):
        if sum(places) > most_insertions:
            continue
        for kinds in product("DKR", repeat=len(roles)):
            edits = "".join("I" * n + k for n, k in zip(places, (*kinds, "")))
            if any(k != "D" and f in ("blank", "duplicate") for k, f in zip(kinds, found)):
                continue
            for given in product("ua", repeat=edits.count("I") + edits.count("R")):
                new, rest = iter(given), iter(roles)
                initials = ""
                for e in edits:
                    role = next(rest) if e != "I" else ""
                    initials += "" if e == "D" else role[:1] if e == "K" else next(new)
                if re.fullmatch("(s?(ua)+)?", initials):
                    yield sum({"K": 0, "R": 1, "D": 2, "I": 5}[e] for e in edits) + sum(5 for k, f in zip(kinds, found) if k != "D" and f == "truncated"), edits


@pytest.mark.parametrize("seed", range(25))
def test_cheapest_edits_of_short_conversations(seed):
    rng = random.Random(seed)
    roles = [rng.choice(["system", "user", "assistant", "user", "assistant", " "]) for _ in range(rng.randrange(5))]
    found = [rng.choice([None, None, None, "blank", "duplicate", "truncated"]) for _ in roles]
    assert cr.cheapest_edits(roles, found) == min(all_repairs(roles, found))


def test_long_conversation_is_repaired_at_once():
    rng = random.Random(3)
    roles = [rng.choice(["user", "assistant"]) for _ in range(5000)]
    cost, edits = cr.cheapest_edits(roles, [None] * len(roles))
    left = "".join(role[0] for role, _ in cr.repaired_messages([(r, "") for r in roles], edits))
    assert re.fullmatch("(ua)+", left) and cost == edits.count("R") + 2 * edits.count("D") + 5 * edits.count("I")


def test_faults_and_repair_of_conversations(spark):
    turns = [
        (1, 2, "assistant", "Fine."),
        (1, 1, "user", "How are you?"),
        (1, 4, "user", "cut of"),
        (1, 5, "assistant", "What?"),
        (1, 5, "assistant", "What?"),
        (1, 9, "user", "Bye.\n"),
        (2, None, None, None),
        (2, None, "user", "Hi."),
        (None, 1, "user", "Alone."),
        (None, 1, "user", "Alone."),
    ]
    table = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn int, role string, text string, cost int")
    found = {r.conv_id: r for r in cr.repair_conversations(table).collect()}
    one, two, none = found[1], found[2], found[None]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (4, 0, 1, 1, 1)
    assert (one.cost, one.audit) == (6, "KKDRDR")
    assert [tuple(m) for m in one.repaired] == [("user", "How are you?"), ("assistant", "Fine."), ("user", "What?"), ("assistant", "Bye.\n")]
    assert (two.gaps, two.blank, two.cost, two.audit, two.repaired) == (0, 1, 4, "DD", [])
    assert (none.duplicate, none.cost, none.audit) == (1, 4, "DD")
    ids = spark.createDataFrame([(1,), (1,), (7,), (None,)], "conv_id long")
    report = {r.conv_id: r for r in cr.repair_report(table, ids).collect()}
    assert report.keys() == {1, 7, None} and (report[7].cost, report[7].audit) == (0, "") and report[None].audit == "DD"
