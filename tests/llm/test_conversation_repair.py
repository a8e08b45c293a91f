"""All conversations here are made up for the tests."""

import hashlib
import heapq
import random
import re

from brewlake.llm.conversation_repair import FAULTS, Automaton, audit_conversations, repair_conversations, repair_summary, turn_code

WHOLE, PART = re.compile(r"(s?(ua)+)?\Z"), re.compile(r"(s?(ua)*u?)?\Z")


def cheapest(turns):
    """Search all edits of (role, text, fault) turns by cost, then by edit string: cost, edits, repaired turns."""
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, roles, out = heapq.heappop(heap)
        if (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))
        if at == len(turns) and WHOLE.match(roles):
            return cost, edits, out
        ways = [(2, "I", 0, r, "") for r in ("user", "assistant")]
        if at < len(turns):
            role, text, fault = turns[at]
            ways.append((3, "D", 1, None, None))
            if fault in ("none", "truncated"):
                cut = int(fault == "truncated")
                ways += [(cut, "K", 1, role, text), *[(2 + cut, "R", 1, r, text) for r in ("user", "assistant")]]
        for more, edit, step, role, text in ways:
            new = roles + role[:1] if role else roles
            if PART.match(new):
                heapq.heappush(heap, (cost + more, edits + edit, at + step, new, out + (((role, text),) if role else ())))


def expected(rows):
    """The summary of each conversation, turn by turn in plain Python."""
    out, conversations = {}, {}
    for conv, turn, role, text in rows:
        conversations.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    for conv, turns in conversations.items():
        digest = lambda t: hashlib.sha256(f"{len(t[1])}:{t[1]}{t[2]}".encode()).hexdigest()
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], digest(t)))
        seen, judged = set(), []
        for _, role, text in turns:
            ending = text.rstrip(" \t\n\x0b\x0c\r")
            fault = "blank" if not ending else "duplicate" if (role, text) in seen else "none" if ending[-1] in ".!?" else "truncated"
            seen.add((role, text))
            judged.append((role, text, fault))
        numbers = [t for t, _, _ in turns if t is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        count = [sum(f == fault for _, _, f in judged) for fault in ("blank", "duplicate", "truncated")]
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        cost, edits, repaired = cheapest(judged)
        text = "\n".join(f"{role}:{text}" for role, text in repaired)
        out[conv] = (gaps, *count, illegal, cost, edits, hashlib.sha256(text.encode()).hexdigest())
    return out


def test_automaton_equals_a_search_of_all_edits():
    rng, automaton = random.Random(4), Automaton()
    for _ in range(3000):
        turns = [(rng.choice(["system", "user", "assistant", "tool"]), "x", rng.choice(FAULTS)) for _ in range(rng.randint(0, 8))]
        codes = bytes(turn_code(FAULTS.index(fault), "sua".find(role[0]) % 4) for role, _, fault in turns)
        assert automaton.repair(codes) == cheapest(turns)[:2]
    assert len(automaton.rows) < 100


def test_very_long_conversation():
    automaton = Automaton()
    ends = [turn_code(0, 1), turn_code(0, 2)]
    assert automaton.repair(bytes([turn_code(0, 0)] + ends * 200_000)) == (0, "K" * 400_001)


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Hi!"), (1, 9, "assistant", "cut of"),
    (2, None, "user", "no number."), (2, None, None, None), (2, 5, "assistant", " \t\x0b"), (2, 5, "assistant", "two\nlines. \n"),
    (3, None, "assistant", "alone."), (4, 0, "user", ""), (5, -2, "tool", "result."), (5, 2**40, "", "no role."), (None, 1, "user", "who?"),
    (6, 0, "user", "a."), (6, 1, "assistant", "b."), (6, 2, "user", "a."), (6, 3, "assistant", "b" + "é" * 70_000 + "."), (6, 4, "system", "a."),
]


def test_faults_and_repairs_equal_a_plain_replay(spark):
    rows = [r for r in ROWS if r[2] != ""]
    turns = spark.createDataFrame([(*r, "x", 0) for r in rows], "conv_id long, turn long, role string, text string, audit string, kind int")
    got = {r[0]: tuple(r[1:]) for r in repair_summary(turns).collect()}
    assert got == expected(rows)


def test_conversations_without_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a?")], "conv_id long, turn long, role string, text string")
    named = spark.createDataFrame([(1,), (2,), (2,)], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in repair_summary(turns, named).collect()}
    assert got == {1: expected([(1, 0, "user", "a?")])[1], 2: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}
    assert repair_summary(turns.limit(0)).count() == 0


def test_repaired_turns(spark):
    turns = spark.createDataFrame([r for r in ROWS if r[0] == 5], "conv_id long, turn long, role string, text string")
    repaired = repair_conversations(turns, audit_conversations(turns)).collect()
    assert [tuple(r) for r in repaired] == [(5, 0, "user", "result."), (5, 1, "assistant", "no role.")]
