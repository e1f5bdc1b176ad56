"""Repair of conversations against an exhaustive search. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from stocklens.llm import conversations as c

GRAMMAR = re.compile(r"(s?(ua)+)?")


def roles_after(pattern, edits):
    """Role initials that the edits give, or None if they do not fit; also their cost."""
    options, cost, at = [""], 0, 0
    for edit in edits:
        cost += {"K": 0, "R": 3, "D": 4, "I": 3}[edit]
        if edit != "I":
            if at == len(pattern) or (pattern[at] == "d" and edit != "D"):
                return [], cost
            cost += 3 if pattern[at].isupper() and edit != "D" else 0
        if edit in "RI":
            options = [o + r for o in options for r in "ua"]
        elif edit == "K":
            options = [o + pattern[at].lower() for o in options]
        at += edit != "I"
    return (options if at == len(pattern) else []), cost


def exhaustive_repair(pattern):
    best = None
    for n in range(len(pattern), len(pattern) * 7 // 3 + 1):  # deleting all costs 4 a turn, so more insertions never pay
        for edits in itertools.product("DIKR", repeat=n):
            options, cost = roles_after(pattern, edits)
            if any(GRAMMAR.fullmatch(o) for o in options):
                best = min(best or (cost, "".join(edits)), (cost, "".join(edits)))
    return best


@pytest.mark.parametrize("length", [1, 2, 3])
def test_repair_equals_exhaustive_search(length):
    patterns = ["".join(p) for p in itertools.product("suaxSUAXd", repeat=length)]
    for pattern in patterns if length < 3 else random.Random(5).sample(patterns, 60):
        edits = c.lightest_repair(pattern)
        assert (roles_after(pattern, edits)[1], edits) == exhaustive_repair(pattern), pattern


def forward_repair(pattern):
    """The lightest edits turn by turn, for longer conversations."""
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    def with_insertions(labels):
        for _ in range(2):
            for state, (cost, edits) in list(labels.items()):
                for role in "ua":
                    new = after.get((state, role))
                    if new:
                        labels[new] = min(labels.get(new, (10**9, "")), (cost + 3, edits + "I"))
        return labels

    labels = with_insertions({"": (0, "")})
    for symbol in pattern:
        new, extra = {}, 3 if symbol.isupper() else 0
        for state, (cost, edits) in labels.items():
            choices = [(state, cost + 4, edits + "D")]
            if symbol != "d":
                choices += [(after.get((state, r)), cost + 3 + extra, edits + "R") for r in "ua"]
                choices.append((after.get((state, symbol.lower())), cost + extra, edits + "K"))
            for to, price, letters in choices:
                if to is not None:
                    new[to] = min(new.get(to, (10**9, "")), (price, letters))
        labels = with_insertions(new)
    return min(labels[state] for state in ("", "a") if state in labels)[1]


def test_long_conversations():
    chance = random.Random(3)
    for length in (10, 33, 64, 257):
        for letters in ("uuuuuuuuad", "ua", "u", "suaxSUAXd"):
            pattern = "".join(chance.choices(letters, k=length))
            assert c.lightest_repair(pattern) == forward_repair(pattern)


SCHEMA = "conv_id long, turn int, role string, text string, position string, _conv string"


def summary(spark, *turns, ids=None):
    rows = spark.createDataFrame([(*t, "x", None) for t in turns], SCHEMA)
    known = spark.createDataFrame([(i, "x") for i in ids], "conv_id long, edit string") if ids else rows
    return {r["conv_id"]: r.asDict() for r in c.conversation_summary(known, rows).collect()}


def sha(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_and_edits(spark):
    found = summary(
        spark,
        (1, 1, "user", "Hi."), (1, 2, "assistant", "Yes? \n"), (1, 2, "assistant", "Yes? \n"), (1, 5, "user", "cut off"), (1, 6, "tool", "Done!"),
        (2, None, None, None), (2, None, "user", " \t"),
        (None, 3, "system", "Be kind."), (None, 4, "assistant", "Hello é."),
        ids=[1, 2, 3, None],
    )
    one = found[1]
    assert [one[k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")] == [2, 0, 1, 1, 2, 10, "KKDKR"]
    assert one["repaired_sha256"] == sha("user:Hi.", "assistant:Yes? \n", "user:cut off", "assistant:Done!")
    assert [found[2][k] for k in ("gaps", "blank", "illegal", "cost", "audit")] == [0, 2, 1, 8, "DD"]
    assert [found[None][k] for k in ("cost", "audit")] == [3, "KIK"]
    assert found[None]["repaired_sha256"] == sha("system:Be kind.", "user:", "assistant:Hello é.")
    assert found[3] == {
        "conv_id": 3, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": "", "repaired_sha256": sha(""),
    }


def test_empty_table_and_one_very_long_conversation(spark):
    assert summary(spark) == {}
    turns = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(25_000)]
    found = summary(spark, *turns)[7]
    assert (found["cost"], set(found["audit"]), len(found["audit"])) == (0, {"K"}, 25_000)
    assert found["repaired_sha256"] == sha(*[f"{role}:{text}" for _, _, role, text in turns])
