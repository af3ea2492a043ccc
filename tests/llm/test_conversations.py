"""All chat turns here are made up for the tests."""

import hashlib
import random
import re
from itertools import product

import pytest

from gridmetrics.llm.conversations import assess_conversations, conversation_digests, parse, repaired_turns

WELL_FORMED = re.compile("(s?(ua)+)?")


def cheapest(kinds, most_inserts=3):
    """Tries every edit of every turn and every place for inserted turns."""
    best = None
    choices = [["D"] if k == "-" else ["D", "K", "Ru", "Ra"] for k in kinds]
    gaps = [[""] + [("I", *roles) for n in range(1, most_inserts + 1) for roles in product("ua", repeat=n)]] * (len(kinds) + 1)
    for edits in product(*choices):
        for inserts in product(*gaps):
            if sum(len(i) - 1 for i in inserts if i) > most_inserts:
                continue
            cost, audit, roles = 0, "", ""
            for k in range(len(kinds) + 1):
                if inserts[k]:
                    added = "".join(inserts[k][1:])
                    cost, audit, roles = cost + 5 * len(added), audit + "I" * len(added), roles + added
                if k < len(kinds):
                    edit, kind = edits[k], kinds[k]
                    audit += edit[0]
                    cost += {"D": 2, "K": 0, "R": 1}[edit[0]] + (5 if edit != "D" and kind.isupper() else 0)
                    roles += {"D": "", "K": kind.lower()}.get(edit[0], edit[1:])
            if WELL_FORMED.fullmatch(roles) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def test_parse_equals_all_edits():
    for kinds in ["", *map("".join, product("suaxUA-", repeat=1)), *map("".join, product("suaUS-", repeat=2))]:
        assert parse(kinds) == cheapest(kinds), kinds
    chance = random.Random(5)
    for _ in range(12):
        kinds = "".join(chance.choices("suaxUAX-", k=3))
        assert parse(kinds) == cheapest(kinds, 2), kinds


def test_long_conversations_are_parsed():
    assert parse("s" + "ua" * 50_000) == (0, "K" * 100_001)
    cost, audit = parse("uaU" * 9_999)
    assert len(audit) - audit.count("I") == 29_997 and cost <= 2 * 9_999 + 5


def table(spark, rows):
    return spark.createDataFrame([(*row, "other") for row in rows], "conv_id long, turn long, role string, text string, audit string")


def repaired(turns):
    audits = assess_conversations(turns)
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(repaired_turns(turns, audits)).collect()}
    rows = sorted(repaired_turns(turns, audits).collect(), key=lambda r: (r["conv_id"] or 0, r["place"]))
    lines = {}
    for r in rows:
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert digests == {key: hashlib.sha256("\n".join(own).encode()).hexdigest() for key, own in lines.items()}
    return {r["conv_id"]: tuple(r)[1:] for r in audits.collect()}, lines


def test_faults_and_repairs(spark):
    turns = table(
        spark,
        [
            (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
            (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "assistant", " \t"), (2, 4, "assistant", "Two."),
            (3, 5, "assistant", "Alone."),
            (4, 1, "user", "cut"), (4, 2, "assistant", "Fine."),
            (5, 1, "user", None), (5, None, None, "No role."),
            (None, 1, "user", "Who?"), (None, 2, "user", "Me."),
        ],
    )
    found, lines = repaired(turns)
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 0, 2, 4, "KDDK"),
        3: (0, 0, 0, 0, 0, 2, "D"),
        4: (0, 0, 0, 1, 0, 4, "DD"),
        5: (0, 1, 0, 0, 1, 4, "DD"),
        None: (0, 0, 0, 0, 1, 1, "KR"),
    }
    assert lines == {
        1: ["system:Be kind.", "user:Hello?", "assistant:Hi."],
        2: ["user:One.", "assistant:Two."],
        None: ["user:Who?", "assistant:Me."],
    }
    assert repaired(turns.limit(0)) == ({}, {})


@pytest.mark.parametrize("seed", range(3))
def test_repaired_conversations_are_well_formed(spark, seed):
    chance = random.Random(seed)
    rows = [
        (conv, turn, chance.choice(["system", "user", "assistant", "tool"]), chance.choice(["Yes.", "No", "", f"Number {turn}!"]))
        for conv in range(60)
        for turn in range(chance.randrange(1, 30))
    ]
    _, lines = repaired(table(spark, rows))
    assert all(WELL_FORMED.fullmatch("".join(line[0] for line in own)) for own in lines.values())
