"""Repairs the structure of conversations with the fewest, cheapest edits.

A sound conversation is empty, or has turns of user and assistant in alternation, ending
with the assistant, after at most one system turn.  The edits, by the letter that the audit
shows: ``D`` deletes a turn (2), ``I`` inserts an empty one of user or assistant (5), ``K``
keeps one (0), and ``R`` gives one the role of user or assistant (1).  Blank turns and
repetitions must go; a truncated turn that stays costs 5 more.

Turns with the same role and fault look the same to this choice, so a run of them is one
symbol with a count.  A symbol's transition holds the least cost between any two states of
the conversation; the cost over a whole run comes from the transition's powers of two,
which are kept.  The choices are then unrolled turn by turn, always the alphabetically first
of the cheapest.

Only roles, faults and digests are needed to choose the edits; the texts are read once, to
apply them.  Both steps take the turns of a conversation as a sorted stream, so that a very
long conversation takes some 50 bytes of memory a turn and no more.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from docpulse.llm.common import stored

DELETE, INSERT, RENAME, TRUNCATED = 2, 5, 1, 5
#: States: nothing yet, after system, after user, after assistant; a conversation may end in the first and last.
START, SYSTEM, USER, ASSISTANT = range(4)
NEVER = 1 << 60
AT_END = (0, NEVER, NEVER, 0)
#: A symbol is a turn's role (0: one that fits nowhere) plus 4 if it is truncated, or this if it must go.
MUST_GO = 8
#: In which state a turn of user or assistant follows another state, and that role.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}

BLANK, DUPLICATE, CUT = 1, 2, 3


def _edits(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """The letter, cost and next state of all edits that use up a turn."""
    found = [("D", DELETE, state)]
    if symbol != MUST_GO:
        role, extra = symbol % 4, TRUNCATED * (symbol // 4)
        if role == SYSTEM and state == START or role == NEXT[state]:
            found.append(("K", extra, role))
        found.append(("R", RENAME + extra, NEXT[state]))
    return found


def _product(a: tuple, b: tuple) -> tuple:
    return tuple(tuple(min(x + b[k][j] for k, x in enumerate(row)) for j in range(4)) for row in a)


@lru_cache(maxsize=None)  # 9 symbols, and as many powers as a length has binary digits
def _power(symbol: int, exponent: int) -> tuple:
    """Least costs between states over 2**exponent turns, insertions before each turn included."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return _product(half, half)
    turn = [[min([c for _, c, s in _edits(symbol, a) if s == b], default=NEVER) for b in range(4)] for a in range(4)]
    return _product(_INSERTIONS, turn)


def _insertions() -> tuple:
    cost = [[0 if a == b else NEVER for b in range(4)] for a in range(4)]
    for a in range(4):
        state = a
        for n in range(1, 4):
            state = NEXT[state]
            cost[a][state] = min(cost[a][state], n * INSERT)
    return tuple(map(tuple, cost))


_INSERTIONS = _insertions()


def _before(transition: tuple, after: tuple) -> tuple:
    """Least costs to the end from before some turns, given those from after them."""
    return tuple(min(x + y for x, y in zip(row, after)) for row in transition)


def _across(symbol: int, length: int, after: tuple) -> tuple:
    for exponent in range(length.bit_length()):
        if length >> exponent & 1:
            after = _before(_power(symbol, exponent), after)
    return after


def cheapest_edits(runs: list[tuple[int, int]]) -> tuple[int, bytes]:
    """The least cost for turns given as runs (symbol, length), and the letters of its edits."""
    after = [_before(_INSERTIONS, AT_END)]
    for symbol, length in reversed(runs):
        after.append(_across(symbol, length, after[-1]))
    total, state, letters = after[-1][START], START, bytearray()

    def insert(left: tuple) -> None:
        nonlocal state
        letters.append(ord("I"))
        state = NEXT[state]

    for (symbol, length), end in zip(runs, after[-2::-1]):
        parts = [(length, end)]
        while parts:  # halved until one turn is left, so that few costs are held at a time
            n, end = parts.pop()
            if n > 1:
                parts += [(n - n // 2, end), (n // 2, _across(symbol, n - n // 2, end))]
                continue
            left = _before(_power(symbol, 0), end)
            while True:
                best = min([(x, s) for x, c, s in _edits(symbol, state) if c + end[s] == left[state]], default=("Z", 0))
                if best[0] != "D" and INSERT + left[NEXT[state]] == left[state]:
                    insert(left)
                    continue
                letters.append(ord(best[0]))
                state = best[1]
                break
    while AT_END[state]:
        insert(AT_END)
    return total, bytes(letters)


@lru_cache(maxsize=100_000)
def _short(symbols: bytes) -> tuple[int, bytes]:
    return cheapest_edits([(s, len(list(g))) for s, g in groupby(symbols)])


def _edits_of(symbols: np.ndarray) -> tuple[int, bytes]:
    if len(symbols) <= 64:
        return _short(symbols.tobytes())
    starts = np.flatnonzero(np.diff(symbols, prepend=-1))
    return cheapest_edits(list(zip(symbols[starts].tolist(), np.diff(starts, append=len(symbols)).tolist())))


def _ordered(turns: DataFrame) -> DataFrame:
    """All rows of a conversation in one partition, one after another; see ``_turns``."""
    return turns.repartition("conv").sortWithinPartitions("conv", "kind", "turn", "role", "head", "digest")


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns and what orders them: by number, and those of one number by role, the text's beginning, and a digest."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    return conversations.select(F.col("conv_id").alias("conv"), F.lit(1).alias("kind"), F.col("turn").cast("long").alias("turn"),
                                role.alias("role"), F.substring(text, 1, 20).alias("head"),
                                F.unhex(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256)).alias("digest"),
                                text.alias("text"))


def audits(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it.

    ``conversations`` has a row for each turn: ``conv_id``, ``turn`` (its number), ``role`` and
    ``text``; other columns play no part.  Returns ``conv_id``, ``gaps`` (numbers missing
    between the first and last turn), ``blank``, ``duplicate`` and ``truncated`` (turns by
    their first fault), ``illegal`` (neighbours whose roles do not follow each other),
    ``cost`` and ``audit`` (the edits' letters in order).

    Turns without a number come first.  A null role or text counts as one space, so such a
    turn is blank or fits nowhere.  Rows without a conversation's id are one conversation.  An
    empty table gives no rows.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    bare = F.rtrim("text", F.lit(" \t\n\x0b\f\r"))
    fault = F.when(bare == "", BLANK).when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), CUT).otherwise(0)
    turns = _ordered(_turns(conversations).withColumns({
        "fault": fault.cast("tinyint"), "place": F.when(F.col("role") == "", 0).otherwise(F.position(F.left("role", F.lit(1)), F.lit("sua"))).cast("tinyint")}).drop("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            ids = batch.column("conv").to_pylist()
            cuts = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)] if ids else []
            found = []
            for a, b in zip(cuts, cuts[1:]):
                if held and held[0].column("conv")[0].as_py() != ids[a]:
                    found.append(_audit(held))
                    held = []
                held.append(batch.slice(a, b - a))
            if found:
                yield pa.RecordBatch.from_pylist(found, schema)
        if held:
            yield pa.RecordBatch.from_pylist([_audit(held)], schema)

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", to_arrow_type(conversations.schema["conv_id"].dataType)), *((c, pa.int64()) for c in counts),
                        ("audit", pa.string())])
    return turns.select("conv", "turn", "digest", "fault", "place").mapInArrow(
        run, f"conv_id {kind}, {', '.join(f'{c} long' for c in counts)}, audit string")


def _audit(parts: list[pa.RecordBatch]) -> dict:
    """The audit of one conversation, given as its turns in order."""
    fault, place = (np.concatenate([p.column(c).to_numpy() for p in parts]) for c in ("fault", "place"))
    digests = np.concatenate([np.array(p.column("digest").to_pylist(), "S32") for p in parts])
    again = np.ones(len(fault), bool)
    again[np.unique(digests, return_index=True)[1]] = False
    fault = np.where(again & (fault != BLANK), DUPLICATE, fault)
    numbers = np.concatenate([p.column("turn").drop_null().to_numpy() for p in parts])
    gaps = int(numbers[-1]) - int(numbers[0]) + 1 - len(np.unique(numbers)) if len(numbers) else 0
    follows = np.isin(4 * place[:-1] + place[1:], [4 * SYSTEM + USER, 4 * USER + ASSISTANT, 4 * ASSISTANT + USER])
    symbols = np.where((fault == BLANK) | (fault == DUPLICATE), MUST_GO, place + 4 * (fault == CUT)).astype(np.int8)
    cost, letters = _edits_of(symbols)
    blank, duplicate, truncated = (int((fault == f).sum()) for f in (BLANK, DUPLICATE, CUT))
    return {"conv_id": parts[0].column("conv")[0].as_py(), "gaps": gaps, "blank": blank, "duplicate": duplicate,
            "truncated": truncated, "illegal": int((~follows).sum()), "cost": cost, "audit": letters.decode()}


def repaired(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """The turns of all conversations after the edits that ``audits`` found for them.

    Returns ``conv_id``, ``place`` (from 0), ``edit`` (the letter), ``role`` and ``text``.  The turns
    of a conversation lie in one partition, in order.  One that loses all its turns has no row.
    """
    turns = _turns(conversations)
    plans = found.select(F.col("conv_id").alias("conv"), F.lit(0).alias("kind"), *(
        F.lit(None).cast(turns.schema[c].dataType).alias(c) for c in ("turn", "role", "head", "digest")), F.col("audit").alias("text"))
    kind = conversations.schema["conv_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, letters, at, state, place = None, "", 0, START, 0

        def turn(letter: str, role: str, text: str) -> tuple:
            nonlocal state, place
            state = NEXT[state] if letter != "K" else " sua".index(role[0])
            place += 1
            return conv, place - 1, letter, role if letter == "K" else ROLES[state], text

        def inserted() -> Iterator[tuple]:
            nonlocal at
            while letters[at:at + 1] == "I":
                at += 1
                yield turn("I", "", "")

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            out = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("conv", "kind", "role", "text"))):
                if row[1] == 0:  # the plan for the turns that follow
                    out += inserted()
                    conv, letters, at, state, place = row[0], row[3], 0, START, 0
                    continue
                out += inserted()
                letter = letters[at]
                at += 1
                if letter != "D":
                    out.append(turn(letter, row[2], row[3]))
            if out:
                yield table(out)
        if out := list(inserted()):
            yield table(out)

    schema = pa.schema([("conv_id", to_arrow_type(kind)), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
                        ("text", pa.string())])
    return _ordered(plans.unionByName(turns)).select("conv", "kind", "role", "text").mapInArrow(
        run, f"conv_id {kind.simpleString()}, place long, edit string, role string, text string")


def digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of each repaired conversation's lines ``role:text``, joined by line ends.

    ``turns`` must be as ``repaired`` returns it; the texts pass through one at a time.
    """
    kind = turns.schema["conv_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv = digest = None
        for batch in batches:
            done = []
            for i, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))):
                if place == 0:
                    if digest:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = i, sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            if done:
                yield table(done)
        if digest:
            yield table([(conv, digest.hexdigest())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    schema = pa.schema([("conv_id", to_arrow_type(kind)), ("repaired_sha256", pa.string())])
    return turns.mapInArrow(run, f"conv_id {kind.simpleString()}, repaired_sha256 string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """The audit of every conversation with the digest of what it is after the edits."""
    found = stored(audits(conversations), "conversation-audits")
    after = digests(repaired(conversations, found)).withColumnRenamed("conv_id", "_conv")
    return found.join(after, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
