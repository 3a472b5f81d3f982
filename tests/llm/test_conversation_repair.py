"""Conversation repair against every possible edit script of short, made-up conversations."""

import hashlib
import itertools
import random
import re

from tallyhall.llm import conversation_repair
from tallyhall.llm.conversation_repair import repair_conversations, repair_report

IN_ORDER = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string"


def plain_repair(messages):
    """All edits of (role, text) messages, tried one by one: fault counts, cost, edits, repaired lines."""
    faults, seen = [], set()
    for role, text in messages:
        seen_before = (role, text) in seen
        seen.add((role, text))
        visible = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not visible else "duplicate" if seen_before else "" if visible[-1] in ".!?" else "truncated")
    best = None
    added = [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]
    for gaps in itertools.product(added, repeat=len(messages) + 1):
        for kinds in itertools.product(["K", "D", "user", "assistant"], repeat=len(messages)):
            if any(f in ("blank", "duplicate") and k != "D" for f, k in zip(faults, kinds)):
                continue
            lines, edits, cost = [], "", 0
            for i in range(len(messages) + 1):
                lines += [(r, "") for r in gaps[i]]
                edits += "I" * len(gaps[i])
                cost += 2 * len(gaps[i])
                if i < len(messages):
                    k = kinds[i]
                    edits += k if k in "KD" else "R"
                    cost += {"K": 0, "D": 3}.get(k, 2) + (faults[i] == "truncated" and k != "D")
                    if k != "D":
                        lines.append((messages[i][0] if k == "K" else k, messages[i][1]))
            if IN_ORDER.fullmatch("".join(r[:1] or "?" for r, _ in lines)) and (best is None or (cost, edits) < best[:2]):
                best = cost, edits, "\n".join(f"{r}:{t}" for r, t in lines)
    return {f: faults.count(f) for f in ("blank", "duplicate", "truncated")}, best


def test_repairs_equal_the_best_of_all_edits(spark):
    draw = random.Random(3)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", " "], ["Well.", "Yes!", "So", "", " \n", "Why? "]
    talks = {i: [(draw.choice(roles), draw.choice(texts) + "." * draw.randrange(3)) for _ in range(draw.randrange(1, 4))] for i in range(60)}
    rows = [(i, t, *m) for i, talk in talks.items() for t, m in enumerate(talk)]
    draw.shuffle(rows)
    found = {r["conv_id"]: r for r in repair_report(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert found.keys() == talks.keys()
    for i, talk in talks.items():
        faults, (cost, edits, text) = plain_repair(talk)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(talk, talk[1:])]
        r = found[i].asDict()
        assert {f: r[f] for f in faults} == faults, talk
        assert (r["cost"], r["audit"], r["repaired_sha256"]) == (cost, edits, hashlib.sha256(text.encode()).hexdigest()), talk
        assert r["gaps"] == 0 and r["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)


def test_odd_rows(spark):
    rows = [
        (None, 1, "user", "Hi."), (None, 2, "assistant", "Ho."),
        (1, None, "user", "First."), (1, 5, "assistant", "Last."), (1, 9, None, None), (1, 9, None, None),
        (2, None, "system", "Alone."),
        (2**60 + 1, 1, "user", "Big id."), (2**60 + 1, 4, "assistant", "Big too."),
    ]
    table = spark.createDataFrame([(*r, 7) for r in rows], SCHEMA + ", cost int")
    edits = repair_conversations(table)
    found = {r["conv_id"]: (r["gaps"], r["blank"], r["duplicate"], r["cost"], r["audit"]) for r in repair_report(edits).collect()}
    assert found == {None: (0, 0, 0, 0, "KK"), 1: (3, 2, 0, 6, "KKDD"), 2: (0, 0, 0, 3, "D"), 2**60 + 1: (2, 0, 0, 0, "KK")}
    assert [r["text"] for r in edits.where("conv_id = 1").orderBy("step").collect()] == ["First.", "Last.", None, None]
    assert repair_report(repair_conversations(table.limit(0))).collect() == []


def test_long_conversations_wait_in_files(monkeypatch):
    """Results don't depend on how much is held in memory."""
    draw = random.Random(5)
    messages = [(str(t), draw.choice(["user", "assistant", "system"]), f"Part {t}.", None) for t in range(3000)]

    def edits():
        held = conversation_repair.LongList(conversation_repair.HELD_CHARS)
        for m in messages:
            held.append(m, len(m[2]))
        return list(conversation_repair.edited("a", held, conversation_repair.Steps()))

    at_once = edits()
    monkeypatch.setattr(conversation_repair, "HELD_CHARS", 500)
    monkeypatch.setattr(conversation_repair, "HELD_STEPS", 70)
    assert edits() == at_once
