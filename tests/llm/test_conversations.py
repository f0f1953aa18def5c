"""Repair of conversations with long runs and odd rows. The turns are made up for these tests."""

import hashlib
import random
from itertools import groupby

from docpulse.llm.conversations import ASSISTANT, MUST_GO, NEXT, START, SYSTEM, USER, _edits, audits, cheapest_edits, repair_report, repaired

SCHEMA = "conv_id string, turn int, role string, text string, kind string, place int"


def one_by_one(symbols):
    """The same choice by costs of every state after every turn."""
    never = 10**9
    closed = lambda end: [min(end[s], 5 + end[NEXT[s]], 10 + end[NEXT[NEXT[s]]]) for s in range(4)]
    left = [closed([0, never, never, 0])]
    for x in reversed(symbols):
        left.append(closed([min(c + left[-1][t] for _, c, t in _edits(x, s)) for s in range(4)]))
    left.reverse()
    state, at, letters = START, 0, ""
    while at < len(symbols) or state not in (START, ASSISTANT):
        choices = [("I", 5, NEXT[state], at)]
        if at < len(symbols):
            choices += [(x, c, t, at + 1) for x, c, t in _edits(symbols[at], state)]
        letter, _, state, at = min(x for x in choices if x[1] + left[x[3]][x[2]] == left[at][state])
        letters += letter
    return left[0][START], letters.encode()


def test_runs_cost_what_their_turns_cost():
    rng = random.Random(2)
    for _ in range(300):
        symbols = [s for _ in range(rng.randint(0, 6)) for s in [rng.choice([0, SYSTEM, USER, ASSISTANT, 4, 6, 7, MUST_GO])] * rng.choice([1, 1, 2, 3, 37])]
        runs = [(s, len(list(g))) for s, g in groupby(symbols)]
        assert cheapest_edits(runs) == one_by_one(symbols)
    cost, letters = cheapest_edits([(USER, 300_001)])
    assert cost == 150_002 and len(letters) == 300_001


def test_odd_conversations(spark):
    rows = [("sound", 0, "system", "Be kind."), ("sound", 1, "user", "Hi."), ("sound", 4, "assistant", "Hello!"),
            ("nulls", None, None, None), ("nulls", 2, "user", "So?"), ("nulls", 2, "user", "So?"), ("nulls", 2, "assistant", "So."),
            ("empty role", 0, "", "Yes."), ("long", 0, "user", "w " * 200_000), ("long", 1, "assistant", "Good."),
            (None, 0, "user", "Who?"), (None, 1, "assistant", "Nobody.")]
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(3)
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(table).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got["sound"] == (2, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi.", "assistant:Hello!"))
    # the assistant's turn comes first by role, then the user's two
    assert got["nulls"] == (0, 1, 1, 0, 2, 2 + 2 + 2, "DRRD", digest("user:So.", "assistant:So?"))
    assert got["empty role"] == (0, 0, 0, 0, 0, 2, "D", digest())
    assert got["long"] == (0, 0, 0, 1, 0, 4, "DD", digest())
    assert got[None] == (0, 0, 0, 0, 0, 0, "KK", digest("user:Who?", "assistant:Nobody."))
    turns = repaired(table, audits(table)).where("conv_id = 'nulls'").orderBy("place").collect()
    assert [tuple(t)[1:] for t in turns] == [(0, "R", "user", "So."), (1, "R", "assistant", "So?")]
    assert repair_report(table.limit(0)).collect() == []
