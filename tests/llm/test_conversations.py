"""The cheapest repair, compared with a search through all edits."""

from __future__ import annotations

import hashlib
import random
import re

from rebuy.llm import conversations
from rebuy.llm.conversations import cheapest_edits, conversation_digests, repair_conversations

SCHEMA = "place int, conv_id long, turn long, role string, text string, edit string"
VALID = re.compile("(s?(ua)+)?")


def every_repair(roles: str, faults: str, cost: int = 0, audit: str = "", said: str = "", put_in: int = 0):
    """Cost and letters of all edits that give a valid order, with at most two messages put in."""
    if not roles and VALID.fullmatch(said):
        yield cost, audit
    if put_in < 2:
        for role in "ua":
            yield from every_repair(roles, faults, cost + 5, audit + "I", said + role, put_in + 1)
    if roles:
        rest, extra = (roles[1:], faults[1:]), 5 * (faults[0] == "t")
        yield from every_repair(*rest, cost + 2, audit + "D", said, put_in)
        if faults[0] in "-t":
            yield from every_repair(*rest, cost + extra, audit + "K", said + roles[0], put_in)
            for role in "ua":
                yield from every_repair(*rest, cost + extra + 1, audit + "R", said + role, put_in)


def _messages(rng: random.Random, most: int) -> tuple[str, str]:
    n = rng.randrange(most)
    return "".join(rng.choices("suax", (1, 3, 3, 1), k=n)), "".join(rng.choices("-tbd", (5, 1, 1, 1), k=n))


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    rng = random.Random(1)
    for roles, faults in [("", ""), ("u", "-"), ("s", "-"), ("a", "t"), *(_messages(rng, 6) for _ in range(150))]:
        assert cheapest_edits(roles, faults) == min(every_repair(roles, faults)), (roles, faults)


def test_blocks_give_what_one_block_gives(monkeypatch):
    rng = random.Random(2)
    cases = [_messages(rng, 60) for _ in range(200)]
    whole = [cheapest_edits(*case) for case in cases]
    monkeypatch.setattr(conversations, "BLOCK", 3)
    conversations.block_paths.cache_clear()
    assert [cheapest_edits(*case) for case in cases] == whole
    conversations.block_paths.cache_clear()


def test_repaired_conversations(spark):
    # Chat turns made up for this test.
    chats = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi."), (2, "assistant", "Hello!")],
        2: [(4, "user", "Hi."), (7, "user", "Hi."), (7, "assistant", "  \t"), (9, "user", "Bye.")],
        3: [(None, None, None), (None, "tool", "Found."), (1, "assistant", "Done. \n")],
        None: [(1, "user", "Hi."), (2, "assistant", "x" * 100_000 + "."), (3, "user", "cut off in the")],
    }
    rows = [(9, conv, turn, role, text, "") for conv, turns in chats.items() for turn, role, text in turns]
    turns, report = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 1, 1, 0, 1, 5, "KDDR"),
        3: (0, 1, 0, 0, 2, 3, "DRK"),
        None: (0, 0, 0, 1, 0, 2, "KKD"),
    }
    said = {1: "system:Be kind.\nuser:Hi.\nassistant:Hello!", 2: "user:Hi.\nassistant:Bye.", 3: "user:Found.\nassistant:Done. \n"}
    said[None] = f"user:Hi.\nassistant:{'x' * 100_000}."
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(turns).collect()}
    assert digests == {c: hashlib.sha256(t.encode()).hexdigest() for c, t in said.items()}


def test_long_conversation_and_empty_table(spark):
    # Made-up turns: one conversation that spans many Arrow batches.
    rows = [(0, 5, i, "user" if i % 2 == 0 else "assistant", f"Number {i}.", "") for i in range(30_000)]
    turns, report = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert tuple(report.first()) == (5, 0, 0, 0, 0, 0, 0, "K" * len(rows))
    text = "\n".join(f"{r[3]}:{r[4]}" for r in rows)
    assert conversation_digests(turns).first()["sha256"] == hashlib.sha256(text.encode()).hexdigest()
    turns, report = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert turns.collect() == report.collect() == conversation_digests(turns).collect() == []
