"""Repair the role order of conversations at the lowest cost.

A repaired conversation is empty, or an optional system message followed by pairs of a
user's and an assistant's message.  Blank and repeated messages must go; others may stay,
change their role or go, and empty ones may be put in.  The cheapest edits are a shortest
path through the messages.  One integer weighs a path: its high digits are the cost, its
low digits the letters of its edits, first letter highest and zeros after the last, so the
smaller integer is the cheaper path or, at equal cost, the first in alphabetical order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.llm.corpus import stored

#: What an edit costs; keeping a message is free, but a truncated one that stays costs extra.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Delete, insert, keep and rerole in alphabetical order; zero is no letter.
LETTERS = "-DIKR"
DIGIT = 3
#: Messages that one integer weighs; their letters, and those of four messages put in, follow its cost.
BLOCK = 64
WIDTH = (BLOCK + 4) * DIGIT
#: What may follow: first letters of roles, and what may come after them.
NEXT = {
    "anything": {"s": "user", "u": "assistant"},
    "user": {"u": "assistant"},
    "assistant": {"a": "user or end"},
    "user or end": {"u": "assistant"},
}
ROLES = {"u": "user", "a": "assistant"}
ENDS = (("anything", 0), ("user or end", 0))
SPACE = " \t\n\v\f\r"
#: Conversations that a task returns at once.
BATCH = 5000

EDIT = pa.struct([("edit", pa.string()), ("place", pa.int64()), ("role", pa.string())])
REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
AUDIT_COLUMNS = (
    f"conv_id long, {' long, '.join(REPORT)} long, audit string, edits array<struct<edit: string, place: long, role: string>>"
)
AUDITS = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in REPORT), ("audit", pa.string()), ("edits", pa.list_(EDIT))])


def _prepend(path: int, cost: int, letter: str) -> int:
    """The weight of a path with one more edit before it."""
    paid, letters, end = path >> (WIDTH + DIGIT), (path >> DIGIT) & ((1 << WIDTH) - 1), path & 7
    letters = (LETTERS.index(letter) << (WIDTH - DIGIT)) | (letters >> DIGIT)
    return ((paid + cost) << (WIDTH + DIGIT)) | (letters << DIGIT) | end


def _put_in(best: dict[str, int]) -> None:
    """Let empty messages come next, at most one of each role."""
    for _ in ROLES:
        for expected, follows in NEXT.items():
            for role, after in follows.items():
                if role in ROLES and after in best:
                    path = _prepend(best[after], INSERT, "I")
                    best[expected] = min(best.get(expected, path), path)


@lru_cache(maxsize=100_000)
def block_paths(roles: str, faults: str, ends: tuple[tuple[str, int], ...]) -> tuple[tuple[str, int, str, str], ...]:
    """The cheapest edits of a block for each role that may be expected at its start.

    ``ends`` holds what may be expected after the block and the cost from there, in the
    order of the letters that follow.  Gives, in the same order, what is expected at the
    start, the cost, the block's letters and the end they lead to.
    """
    best = {expected: (cost << (WIDTH + DIGIT)) | i for i, (expected, cost) in enumerate(ends)}
    _put_in(best)
    for role, fault in zip(reversed(roles), reversed(faults), strict=True):
        before = {}
        for expected, follows in NEXT.items():
            paths = [_prepend(best[expected], DELETE, "D")]
            if fault in "-t":
                extra = TRUNCATED if fault == "t" else 0
                for wanted, after in follows.items():
                    if wanted == role:
                        paths.append(_prepend(best[after], extra, "K"))
                    elif wanted in ROLES:
                        paths.append(_prepend(best[after], extra + REROLE, "R"))
            before[expected] = min(paths)
        best = before
        _put_in(best)
    low = (1 << (WIDTH + DIGIT)) - 1
    found = []
    for expected in sorted(best, key=lambda e: best[e] & low):
        letters = (LETTERS[(best[expected] >> shift) & 7] for shift in range(WIDTH, 0, -DIGIT))
        found.append((expected, best[expected] >> (WIDTH + DIGIT), "".join(letters).rstrip("-"), ends[best[expected] & 7][0]))
    return tuple(found)


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the best edits of messages with these first letters of roles and faults.

    Goes from the last block of messages to the first.  A message put in costs more than
    dropping two, which repairs as much, so the best edits never have one and letters of
    different blocks stay in step.
    """
    ends, after, paid = ENDS, {expected: None for expected, _ in ENDS}, 0
    for last in range(len(roles), 0, -BLOCK):
        first = max(0, last - BLOCK)
        found = block_paths(roles[first:last], faults[first:last], ends)
        least = min(cost for _, cost, _, _ in found)
        after = {expected: (letters, after[end]) for expected, _, letters, end in found}
        ends, paid = tuple((expected, cost - least) for expected, cost, _, _ in found), paid + least
    parts, rest = [], after["anything"]
    while rest is not None:
        part, rest = rest
        parts.append(part)
    return paid + dict(ends)["anything"], "".join(parts)


def _edits(audit: str, roles: str) -> Iterator[tuple[str, int | None, str | None]]:
    """Each edit with the place of its message (none if put in) and its new role (none if unchanged)."""
    expected, place = "anything", 0
    for letter in audit:
        role = next(r for r in NEXT[expected] if r in ROLES)
        if letter == "K":
            role = roles[place]
        yield letter, None if letter == "I" else place, ROLES[role] if letter in "IR" else None
        expected = expected if letter == "D" else NEXT[expected][role]
        place += letter != "I"


def _audited(conv_id: int | None, turns: list[int], distinct: int, roles: str, faults: str) -> tuple:
    illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
    cost, audit = cheapest_edits(roles, faults)
    gaps = turns[1] - turns[0] + 1 - distinct if turns else 0
    return conv_id, gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit, list(_edits(audit, roles))


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Audit conversations whose messages come in order, holding two letters for each."""
    done, own, turns, distinct, roles, faults = [], None, [], 0, [], []

    def batch() -> pa.RecordBatch:
        columns = zip(*done, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, AUDITS, strict=True)], schema=AUDITS)

    for rows in batches:
        for conv_id, turn, role, fault in zip(*(rows.column(c).to_pylist() for c in ("conv_id", "turn", "role", "fault")), strict=True):
            if roles and conv_id != own:
                done.append(_audited(own, turns, distinct, "".join(roles), "".join(faults)))
                turns, distinct, roles, faults = [], 0, [], []
                if len(done) == BATCH:
                    yield batch()
                    done.clear()
            own = conv_id
            if turn is not None:
                distinct += not turns or turn != turns[1]
                turns = [turns[0] if turns else turn, turn]
            roles.append(role)
            faults.append(fault)
    if roles:
        done.append(_audited(own, turns, distinct, "".join(roles), "".join(faults)))
        yield batch()


def faulty_turns(conversations: DataFrame) -> DataFrame:
    """Number each conversation's messages from 0 and name the first fault of each.

    Faults are ``b`` (blank), ``d`` (role and text were there before), ``t`` (does not end
    like a sentence) and ``-`` (none).
    """
    rows = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = rows.withColumn("place", F.row_number().over(order).cast("long") - 1)
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place"))
    ending = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(ending == "", "b").when(nth > 1, "d").when(~ending.isin(".", "!", "?"), "t").otherwise("-")
    return rows.withColumn("fault", fault)


class Repair(NamedTuple):
    """``turns``: conv_id, step, edit, fault, turn, role, text.  ``report``: a row per conversation."""

    turns: DataFrame
    report: DataFrame


def repair_conversations(conversations: DataFrame) -> Repair:
    """Find each conversation's cheapest edits and apply them.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Messages are taken by turn (missing ones first), then role and text.  A null
    role or text counts as one space, rows without a conv_id as one conversation.  Repeated
    rows are duplicates.  Long texts pass whole; an empty table gives empty ones.

    ``report`` has the number of ``gaps`` in turns, of ``blank``, ``duplicate`` and
    ``truncated`` messages and of ``illegal`` neighbours, the ``cost`` and the ``audit``:
    one letter for each edit (Delete, Insert, Keep, Rerole).  ``turns`` has one row per edit,
    in the order of ``step``; the repaired conversation is all of them but deleted ones.
    """
    rows = stored(faulty_turns(conversations), "conversation-turns")
    letter = F.left("role", F.lit(1))
    light = rows.select("conv_id", "place", "turn", F.when(letter.isin("s", "u", "a"), letter).otherwise("x").alias("role"), "fault")
    light = light.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    audits = stored(light.mapInArrow(_audits, AUDIT_COLUMNS), "conversation-edits")
    edits = audits.select(F.col("conv_id").alias("conv"), F.posexplode("edits").alias("step", "own"))
    edits = edits.select("conv", "step", "own.edit", F.col("own.place").alias("at"), F.col("own.role").alias("new_role"))
    turns = edits.join(rows, F.col("conv").eqNullSafe(F.col("conv_id")) & (F.col("at") == F.col("place")), "left").select(
        F.col("conv").alias("conv_id"), "step", "edit", "fault", "turn",
        F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    return Repair(turns, audits.drop("edits"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    own, digest, empty, done = None, None, True, []
    for rows in batches:
        for conv_id, said in zip(rows.column("conv_id").to_pylist(), rows.column("said"), strict=True):
            if digest is None or conv_id != own:
                if digest is not None:
                    done.append((own, digest.hexdigest()))
                own, digest, empty = conv_id, hashlib.sha256(), True
            if said.is_valid:
                digest.update((b"" if empty else b"\n") + said.as_py().encode())
                empty = False
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (pa.int64(), pa.string()))], ["conv_id", "sha256"])
            done = []
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([own], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation as lines of ``role:text``, read message by message."""
    said = F.when(F.col("edit") != "D", F.concat_ws(":", "role", "text")).alias("said")
    rows = turns.select("conv_id", "step", said).repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return rows.select("conv_id", "said").mapInArrow(_digests, "conv_id long, sha256 string")
