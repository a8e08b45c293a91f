"""Repair the structure of damaged conversations with the fewest edits.

A conversation should be an optional system turn, then user and assistant turns in
pairs. Turns may be blank, repeated or cut off, and roles may be missing or wrong. The
cheapest edits keep, rerole, delete or insert turns until the roles fit.

The roles and faults of a conversation's turns are its signature. Signatures are read
from their ends into one automaton: endings that cost the same to repair, from every
state of the grammar and with the same choice among equals, share a node. The cost of
the rest and its best edits are worked out once for each node and state, for all
conversations that a worker meets. Only a few dozen different nodes exist, so a
conversation of any length takes a table lookup and two bytes a turn.
"""

from __future__ import annotations

import hashlib
from array import array
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.sinks.storage import cut_lineage

SPACES = " \t\n\x0b\x0c\r"
ROLES = "sua"  #: initials of system, user and assistant; any other role has none
FAULTS = ("none", "truncated", "duplicate", "blank")
#: What stands in a sorted stream of a conversation: its name, the first of equal turns, any turn.
NAMED, FIRST, TURN = range(3)

DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1
#: The state of the grammar after a turn with a role: nothing yet, a system turn, an open question, a full pair.
EMPTY, SYSTEM, ASKED, ANSWERED = range(4)
AFTER = {"s": {EMPTY: SYSTEM}, "u": {EMPTY: ASKED, SYSTEM: ASKED, ANSWERED: ASKED}, "a": {ASKED: ANSWERED}}

AUDITS = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
REPAIRED = "conv_id bigint, place bigint, role string, text string"


def next_dialogue(state: int) -> tuple[str, int]:
    """The role, user or assistant, that may follow in a state, and the state after it."""
    return ("assistant", ANSWERED) if state == ASKED else ("user", ASKED)


@dataclass
class Edge:
    """One more turn in front of a node: the edits at that turn and the state after them, for each state before."""

    node: int
    extra: int
    edits: list[str]
    states: list[int]


@dataclass
class Automaton:
    """Endings of signatures. A node has, per state, the cost above its cheapest state and the order of its edits."""

    nodes: dict[tuple, int] = field(default_factory=dict)
    rows: list[tuple] = field(default_factory=list)
    edges: list[Edge] = field(default_factory=list)
    known: dict[tuple[int, int], int] = field(default_factory=dict)
    #: Edits after the last turn, per state: a question gets an answer, a system turn a pair.
    last: tuple[str, ...] = ("", "II", "I", "")

    def __post_init__(self):
        self.end = self._node([INSERT * len(edits) for edits in self.last], self.last)

    def _node(self, costs: list[int], texts) -> int:
        order = {text: rank for rank, text in enumerate(sorted(set(texts)))}
        row = (tuple(costs), tuple(order[text] for text in texts))
        if row not in self.nodes:
            self.nodes[row] = len(self.rows)
            self.rows.append(row)
        return self.nodes[row]

    def edge(self, code: int, node: int) -> int:
        """The edge for a turn (its code, see :func:`turn_code`) in front of a node."""
        if (code, node) not in self.known:
            self.known[code, node] = len(self.edges)
            self.edges.append(self._build(code, node))
        return self.known[code, node]

    def _build(self, code: int, node: int) -> Edge:
        fault, role = divmod(code, len(ROLES) + 1)
        costs, ranks = self.rows[node]
        best = []
        for start in range(4):
            options, state = [], start
            for inserted in range(3):  # more would come back to a state seen before
                ways = [("D", state, DELETE)]
                if FAULTS[fault] in ("none", "truncated"):
                    cut = TRUNCATED if FAULTS[fault] == "truncated" else 0
                    ways.append(("R", next_dialogue(state)[1], REROLE + cut))
                    if role < len(ROLES) and state in AFTER[ROLES[role]]:
                        ways.append(("K", AFTER[ROLES[role]][state], cut))
                options += [(INSERT * inserted + cost + costs[to], ("I" * inserted + edit, ranks[to]), to) for edit, to, cost in ways]
                state = next_dialogue(state)[1]
            best.append(min(options))
        least = min(cost for cost, _, _ in best)
        node = self._node([cost - least for cost, _, _ in best], [text for _, text, _ in best])
        return Edge(node, least, [text[0] for _, text, _ in best], [to for _, _, to in best])

    def repair(self, codes: bytes) -> tuple[int, str]:
        """The least cost of a signature, and the first in ASCII order of the edit strings that reach it."""
        path, node, cost = array("H"), self.end, 0
        for code in reversed(codes):
            path.append(self.edge(code, node))
            edge = self.edges[path[-1]]
            node, cost = edge.node, cost + edge.extra
        edits, state = [], EMPTY
        for k in reversed(path):
            edits.append(self.edges[k].edits[state])
            state = self.edges[k].states[state]
        return cost + self.rows[node][0][EMPTY], "".join(edits) + self.last[state]


@lru_cache(maxsize=1)
def automaton() -> Automaton:
    """One automaton a Python worker, which serves all its tasks."""
    return Automaton()


def turn_code(fault: int, role: int) -> int:
    return fault * (len(ROLES) + 1) + role


#: Two turns may stand side by side if their roles are system-user, user-assistant or assistant-user.
FITS = np.zeros((len(ROLES) + 1, len(ROLES) + 1), bool)
FITS[[0, 1, 2], [1, 2, 1]] = True


def _same(a: pa.Array) -> np.ndarray:
    """Marks entries that equal the one before; nulls are equal."""
    values, null = np.asarray(a.fill_null(0)), np.asarray(a.is_null())
    return (values[1:] == values[:-1]) & (null[1:] == null[:-1])


def _stretches(keys: pa.Array):
    """First and last index of each stretch of equal keys."""
    if len(keys):
        edges = [0, *(np.flatnonzero(~_same(keys)) + 1).tolist(), len(keys)]
        yield from zip(edges[:-1], edges[1:])


@dataclass
class _Signature:
    """What is known of a conversation so far: two bytes a turn, whatever its texts."""

    conv_id: int | None
    codes: bytearray = field(default_factory=bytearray)
    turns: int = 0
    lowest: int | None = None
    highest: int | None = None
    last: int = NAMED  # what the record before was

    def add(self, kinds: np.ndarray, codes: np.ndarray, turns: np.ndarray) -> None:
        is_turn = kinds == TURN
        first = np.concatenate([[self.last], kinds[:-1]]) == FIRST
        repeated = is_turn & ~first & (codes < turn_code(FAULTS.index("blank"), 0))
        codes = np.where(repeated, turn_code(FAULTS.index("duplicate"), 0) + codes % (len(ROLES) + 1), codes)
        self.codes += codes[is_turn].astype(np.uint8).tobytes()
        self.last = int(kinds[-1])
        if len(turns):  # in order, so a turn is new if it differs from the one before
            self.turns += int(np.count_nonzero(np.diff(turns))) + (self.highest is None or int(turns[0]) != self.highest)
            self.lowest = int(turns[0]) if self.lowest is None else self.lowest
            self.highest = int(turns[-1])

    def audit(self) -> tuple:
        codes = np.frombuffer(self.codes, np.uint8)
        fault, role = np.divmod(codes, len(ROLES) + 1)
        count = np.bincount(fault, minlength=len(FAULTS))
        gaps = 0 if self.lowest is None else self.highest - self.lowest + 1 - self.turns
        illegal = int(np.count_nonzero(~FITS[role[:-1], role[1:]]))
        cost, edits = automaton().repair(bytes(self.codes))
        return (self.conv_id, gaps, int(count[3]), int(count[2]), int(count[1]), illegal, cost, edits)


def _audit(batches):
    open_, done = None, []

    def flush(rows):
        return pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema)

    names = [column.split()[0] for column in AUDITS.split(", ")]
    schema = pa.schema([(name, pa.string() if name == "audit" else pa.int64()) for name in names])
    for batch in batches:
        keys, turns = batch.column("conv_id"), batch.column("turn")
        kinds, codes = np.asarray(batch.column("kind")), np.asarray(batch.column("code"))
        for a, b in _stretches(keys):
            key = keys[a].as_py()
            if open_ is None or open_.conv_id != key:
                if open_ is not None:
                    done.append(open_.audit())
                open_ = _Signature(key)
            open_.add(kinds[a:b], codes[a:b], np.asarray(turns.slice(a, b - a).drop_null()))
        if done:
            yield flush(done)
            done = []
    if open_ is not None:
        yield flush([open_.audit()])


def _turns(turns: DataFrame) -> DataFrame:
    """The turns with nulls as one space, and a digest that equals for equal role and text."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"))
    return rows.withColumn("digest", F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"), 256))


def _own_code(role: Column, text: Column) -> Column:
    """The code of a turn as far as it shows by itself."""
    ending = F.rtrim(text, F.lit(SPACES))
    fault = (
        F.when(ending == "", FAULTS.index("blank"))
        .when(~F.substring(ending, -1, 1).isin(".", "!", "?"), FAULTS.index("truncated"))
        .otherwise(FAULTS.index("none"))
    )
    initial = F.substring(role, 1, 1)
    known = F.coalesce(*[F.when(initial == r, F.lit(k)) for k, r in enumerate(ROLES)], F.lit(len(ROLES)))
    return fault * (len(ROLES) + 1) + known


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Find the faults of every conversation and the cheapest edits that repair its structure.

    ``turns`` has conv_id, turn, role and text; a null role or text is one space. Turns are
    read by number, nulls first, and those with one number in a fixed order. Roles count by
    their initials. Each turn has one fault at most: blank, else duplicate (role and text
    stood earlier), else truncated (its last character that is no space is not ``.!?``).

    Edits are K (keep, free), R (make it a user or assistant turn, 2), D (delete, 3; needed
    for blank and duplicate turns) and I (insert an empty one, 2); keeping a truncated text
    costs 1. Among the cheapest repairs, the first edit string in ASCII order is taken.

    Returns per conversation: conv_id, gaps (missing numbers between its lowest and highest
    turn), turns with each fault, illegal (neighbours whose roles do not fit), cost and
    audit (the edits). ``conversations`` may name more conversations by conv_id; those
    without turns get zeros and no edits. A null conv_id is a conversation of its own.

    A sorted stream of a few bytes a turn is read, so a very long conversation needs no
    more memory than its edits take. Equal turns are found by an aggregate: the first of
    them is announced in the stream by a record of its own.
    """
    rows = _turns(turns)
    copies = rows.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn"))["turn"].alias("turn"))
    none = F.lit(0)
    stream = rows.select("conv_id", "turn", "role", "digest", F.lit(TURN).alias("kind"), _own_code(F.col("role"), F.col("text")).alias("code"))
    stream = stream.unionByName(copies.select("conv_id", "turn", "role", "digest", F.lit(FIRST).alias("kind"), none.alias("code")))
    if conversations is not None:
        blank = [F.lit(None).cast(kind).alias(name) for name, kind in (("turn", "bigint"), ("role", "string"), ("digest", "string"))]
        named = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
        stream = stream.unionByName(named.select("conv_id", *blank, F.lit(NAMED).alias("kind"), none.alias("code")))
    order = ["conv_id", "turn", "role", "digest", "kind"]
    stream = stream.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "turn", "kind", "code")
    return stream.mapInArrow(_audit, AUDITS)


def _repair(batches):
    key, edits, at, state, place, ready = None, "", 0, EMPTY, 0, []

    def put(role: str, text: str) -> None:
        nonlocal place, state
        ready.append((key, place, role, text))
        place, state = place + 1, AFTER[role[:1]][state]

    def insert() -> None:
        nonlocal at
        while edits[at : at + 1] == "I":
            put(next_dialogue(state)[0], "")
            at += 1

    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.large_string())])
    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in ("conv_id", "audit", "role", "text")]
        for conv_id, audit, role, text in zip(*columns):
            if audit is not None:
                key, edits, at, state, place = conv_id, audit, 0, EMPTY, 0
            else:
                edit, at = edits[at], at + 1
                if edit == "K":
                    put(role, text)
                elif edit == "R":
                    put(next_dialogue(state)[0], text)
            insert()
        if ready:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*ready), schema)], schema=schema).cast(
                pa.schema([*list(schema)[:3], ("text", pa.string())])
            )
            ready = []


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Apply the edits that :func:`audit_conversations` found to the same turns.

    Returns the repaired turns: conv_id, place (from 0), role and text. The turns of a
    conversation stand one after the other in one partition. A conversation of which
    nothing is left has no rows.
    """
    nothing = F.lit(None).cast("string")
    rows = _turns(turns).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "digest", nothing.alias("audit"), "text")
    heads = audits.select(
        "conv_id", F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("turn"), nothing.alias("role"), nothing.alias("digest"), "audit", nothing.alias("text")
    )
    stream = rows.unionByName(heads).repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "digest")
    return stream.select("conv_id", "audit", "role", "text").mapInArrow(_repair, REPAIRED)


def _digest(batches):
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])
    digest, key, done = None, None, []
    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in ("conv_id", "place", "role", "text")]
        for conv_id, place, role, text in zip(*columns):
            if place == 0:
                if digest is not None:
                    done.append((key, digest.hexdigest()))
                digest, key = hashlib.sha256(), conv_id
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
            done = []
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.int64()), pa.array([digest.hexdigest()])], schema=schema)


def repair_summary(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The audit of every conversation with the SHA-256 of its repaired turns, as role:text joined by line feeds."""
    audits = cut_lineage(audit_conversations(turns, conversations))  # read twice
    digests = repair_conversations(turns, audits).mapInArrow(_digest, "conv_id bigint, repaired_sha256 string")
    digests = digests.withColumnRenamed("conv_id", "repaired_id")
    nothing = hashlib.sha256(b"").hexdigest()
    return audits.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left").select(
        *audits.columns, F.coalesce("repaired_sha256", F.lit(nothing)).alias("repaired_sha256")
    )
