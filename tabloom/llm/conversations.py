"""Repair the structure of conversations with the fewest and smallest edits.

A conversation should start with an optional system turn, and then user and assistant
should take turns, the assistant last. Blank and repeated turns always go. For the rest
the cheapest edits are found: keep a turn, give it another role, delete it, or insert an
empty one. Where several ways cost the same, the one whose list of edits comes first in
the alphabet is taken, so results don't depend on the order of work.

Conversations are handled many at a time, as arrays (conversation, turn, last role kept).
Costs are found from the last turn back. The edits that keep a cost lowest are arcs
between these nodes. To find the least list of edits, the nodes are ranked by the first
edit, then by the first two, four, eight and so on: each time the rank of a list of twice
the length follows from the ranks of its halves. The final ranks choose one arc at each
node, and the path along these arcs is read off with pointers that double their reach.

Texts are never gathered: a conversation is gathered as the numbers and hashes of its
turns, in proportion to the list of edits that its result row holds. The repaired text is
hashed as a sorted stream.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: States of the structure: nothing kept yet, or the last role kept by its first letter.
STATES = ["", "s", "u", "a"]
ROLES = {"s": "system", "u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED, NEVER = 2, 3, 2, 1, 2**40
#: Edits 1 to 4 in the order of their initials, and the letters for a state.
INITIALS, SMALL, CAPITAL = (np.frombuffer(letters, np.uint8) for letters in (b"-DIKR", b"-sua", b"-SUA"))


@dataclass(frozen=True)
class Structure:
    """Which role may follow which, by first letters; ``""`` is the start.

    ``final`` lists the roles that may come last. Only ``given`` roles may be inserted or assigned.
    """

    follows: tuple[tuple[str, str], ...] = (("", "su"), ("s", "u"), ("u", "a"), ("a", "u"))
    final: tuple[str, ...] = ("", "a")
    given: str = "ua"


def edit_costs(turns: np.ndarray, lengths: np.ndarray, rules: Structure) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The least cost from every node, and the arcs that reach it.

    ``turns`` has one row a conversation, filled up on the right. Nodes are numbered
    through (conversation, turn, state); the state is the last role kept. The arcs of a node are in
    columns: the edit (0: none) and the node that it leads to.
    """
    n, width = turns.shape
    role, fault = np.divmod(turns, 4)
    allowed = [(STATES.index(a), STATES.index(b)) for a, after in rules.follows for b in after]
    given = [(a, b) for a, b in allowed if STATES[b] in rules.given]
    cost = np.full((n, width + 1, 4), NEVER)
    cost[:, :, [STATES.index(state) for state in rules.final]] = 0
    node = np.arange(cost.size).reshape(cost.shape)
    edits, targets = np.zeros((*cost.shape, 7), np.uint8), np.repeat(node[..., None], 7, axis=3)
    for at in range(width, -1, -1):
        inside, steps = at < lengths, []
        if at < width:
            after, extra = cost[:, at + 1], TRUNCATED * (fault[:, at] == 3)
            solid = fault[:, at] % 3 == 0
            steps = [(a, a, 0, 1, after[:, a] + DELETE) for a in range(4)]
            steps += [(a, b, b, 3, np.where(solid & (role[:, at] == b), after[:, b] + extra, NEVER)) for a, b in allowed]
            steps += [(a, b, b, 4, np.where(solid & (role[:, at] != b), after[:, b] + extra + REROLE, NEVER)) for a, b in given]
            cost[inside, at] = NEVER
            for a, _, _, _, total in steps:
                cost[:, at, a] = np.where(inside, np.minimum(cost[:, at, a], total), cost[:, at, a])
        for a, b in given * len(STATES):  # insertions can follow each other
            cost[:, at, a] = np.minimum(cost[:, at, a], cost[:, at, b] + INSERT)
        arcs = [(a, column, edit, total, inside, node[:, min(at + 1, width), b]) for a, b, column, edit, total in steps]
        arcs += [(a, 3 + b, 2, cost[:, at, b] + INSERT, at <= lengths, node[:, at, b]) for a, b in given]
        for a, column, edit, total, where, to in arcs:
            tight = where & (total == cost[:, at, a]) & (total < NEVER)
            edits[tight, at, a, column] = edit
            targets[tight, at, a, column] = to[tight]
    return cost, edits.reshape(-1, 7), targets.reshape(-1, 7)


def least_arcs(edits: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every node the first edit and the next node of its least list of edits.

    Equal edits can lead to several nodes, but these all stand at the same turn. So the
    rank of a list of twice the length is found over the set of states that its first half can end in.
    """
    nodes = np.arange(len(edits))
    first = np.where(edits > 0, edits, 9).min(axis=1) % 9
    least = (edits == first[:, None]) & (first[:, None] > 0)
    turn = np.where(first > 0, np.where(least, targets, 0).max(axis=1), nodes) // 4
    ends = np.zeros((len(edits), 4), bool)
    for column in range(edits.shape[1]):
        ends[nodes[least[:, column]], targets[least[:, column], column] % 4] = True
    ends[nodes[first == 0], nodes[first == 0] % 4] = True
    rank = first.astype(np.int64)
    while (first[turn * 4 + ends.argmax(axis=1)] > 0).any():
        top = int(rank.max()) + 1
        at = turn[:, None] * 4 + np.arange(4)
        second = np.where(ends, rank[at], top)
        lowest = second.min(axis=1)
        best = ends & (second == lowest[:, None])
        _, rank = np.unique(rank * (top + 1) + lowest, return_inverse=True)
        turn = turn[at[nodes, best.argmax(axis=1)]]
        ends = np.any(best[:, :, None] & ends[at], axis=1)
    arc = np.where(least, rank[targets], len(rank)).argmin(axis=1)
    return first, np.where(first > 0, targets[nodes, arc], nodes)


def least_edits(turns: list[str], rules: Structure = Structure()) -> tuple[np.ndarray, list[str], list[str]]:
    """For each conversation its cost, its edits and, edit by edit, what becomes of the turn.

    The last is one letter an edit: ``D`` deleted, ``K`` kept, a small letter for its new
    role, a capital for the role of an inserted turn.
    """
    lengths = np.array([len(codes) for codes in turns], np.int64)
    cost, lists, actions = np.zeros(len(turns), np.int64), [""] * len(turns), [""] * len(turns)
    sizes = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
    for size in np.unique(sizes):  # conversations of about the same length
        alike = np.flatnonzero(sizes == size)
        for some in np.array_split(alike, -(-len(alike) * 2**int(size) // 50_000)):
            width = int(lengths[some].max())
            codes = np.frombuffer("".join(turns[i].ljust(width, "A") for i in some).encode(), np.uint8).astype(np.int64) - 65
            costs, edits, targets = edit_costs(codes.reshape(len(some), width), lengths[some], rules)
            cost[some] = costs[:, 0, 0]
            first, after = least_arcs(edits, targets)
            path, jump = np.arange(len(some))[:, None] * (width + 1) * 4, after
            while (first[path[:, -1]] > 0).any():
                path, jump = np.concatenate([path, jump[path]], axis=1), jump[jump]
            edit, state = first[path], after[path] % 4
            action = np.select([edit == 4, edit == 2], [SMALL[state], CAPITAL[state]], INITIALS[edit])
            for i, n, one, done in zip(some, (edit > 0).sum(axis=1), INITIALS[edit], action):
                lists[i], actions[i] = one[:n].tobytes().decode(), done[:n].tobytes().decode()
    return cost, lists, actions


def turn_code(role: Column, text: Column) -> Column:
    """A turn as one letter: four times its role (other, s, u, a), plus its fault (none, blank, duplicate, truncated), from A on."""
    solid = F.regexp_replace(text, "[ \\t-\\r]+$", "")
    fault = F.when(solid == "", 1).when(F.substring(solid, -1, 1).isin(".", "!", "?"), 0).otherwise(3)
    place = F.when(role == "", 0).otherwise(F.instr(F.lit("sua"), F.substring(role, 1, 1)))
    return F.char(place * 4 + fault + 65)


def repair(conversations: DataFrame, rules: Structure = Structure()) -> DataFrame:
    """One row a conversation of ``conversations`` (conv_id, turn, role, text) with its faults and repair.

    Columns: conv_id; gaps, the turn numbers missing between the least and the greatest;
    blank, duplicate and truncated, the turns whose first fault this is; illegal, the
    neighbours whose roles may not follow each other; cost; audit, the initials of the edits Delete,
    Insert, Keep and Rerole; repaired_sha256 of the repaired turns as lines ``role:text``.

    Turns count in the order of ``turn``, nulls first; turns of equal number by role and
    hash of the text. A null role or text counts as empty. Rows with a null conv_id are one conversation.
    Repeated rows are duplicates. An empty table gives an empty table. Other columns are ignored.
    """
    order = ["number", "role", "digest"]
    rows = conversations.select(
        F.col("conv_id").cast("string").alias("conv"), F.col("turn").alias("number"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    turns = (rows.select("conv", *order, turn_code(F.col("role"), F.col("text")).alias("code"))
             .groupBy("conv").agg(F.array_sort(F.collect_list(F.struct(*order, "code"))).alias("turns"))
             .withColumn("numbers", F.array_compact(F.transform("turns", lambda turn: turn["number"]))))
    gaps = F.array_max("numbers") - F.array_min("numbers") + 1 - F.size(F.array_distinct("numbers"))
    legal = {a + b for a, after in rules.follows for b in after}

    def edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turns = [mark_repeats(codes, seen) for codes, seen in zip(batch["codes"], batch["seen"])]
            cost, audit, actions = least_edits(turns, rules)
            report = []
            for gaps, codes, least in zip(batch["gaps"], turns, cost):
                numbers = [ord(code) - 65 for code in codes]
                faults, roles = Counter(n % 4 for n in numbers), [STATES[n // 4] or "-" for n in numbers]
                report.append([gaps, faults[1], faults[2], faults[3], sum(a + b not in legal for a, b in zip(roles, roles[1:])), least])
            yield pd.DataFrame({"conv": batch["conv"], "report": report, "audit": audit, "actions": actions})

    plans = (turns.select("conv", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
                          F.array_join(F.transform("turns", lambda turn: turn.code), "").alias("codes"),
                          F.transform("turns", lambda turn: F.xxhash64(turn.role, turn.digest)).alias("seen"))
             .mapInPandas(edit, "conv string, report array<long>, audit string, actions string"))
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (plans.unionByName(rows, allowMissingColumns=True)
            .repartition("conv").sortWithinPartitions("conv", F.col("actions").isNull(), *order)
            .select("conv", "report", "audit", "actions", "role", "text")
            .mapInPandas(hash_repaired, "conv string, report array<long>, audit string, repaired_sha256 string")
            .select(F.col("conv").cast(conversations.schema["conv_id"].dataType).alias("conv_id"),
                    *(F.col("report")[i].alias(name) for i, name in enumerate(names)), "audit", "repaired_sha256"))


def mark_repeats(codes: str, seen: np.ndarray) -> str:
    """Give every turn that was seen earlier the fault ``duplicate``, unless it is blank."""
    first = set(np.unique(seen, return_index=True)[1].tolist())
    if len(first) == len(codes):
        return codes
    numbers = [ord(code) - 65 for code in codes]
    return "".join(chr(65 + (n if i in first or n % 4 == 1 else n - n % 4 + 2)) for i, n in enumerate(numbers))


class RepairedText:
    """The SHA-256 of a conversation's repaired turns, which are added one by one."""

    def __init__(self, actions: str):
        self.actions, self.at, self.lines, self.hash = actions, 0, 0, hashlib.sha256()
        self.insert()

    def add(self, role: str, text: str) -> None:
        self.hash.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
        self.lines += 1

    def insert(self) -> None:
        while self.at < len(self.actions) and (role := ROLES.get(self.actions[self.at].lower())) and self.actions[self.at].isupper():
            self.add(role, "")
            self.at += 1

    def turn(self, role: str, text: str) -> None:
        action = self.actions[self.at]
        self.at += 1
        if action != "D":
            self.add(ROLES.get(action, role), text)
        self.insert()


def hash_repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Complete each conversation's plan, which comes first, with the hash of the turns that follow it."""
    columns, plan = ["conv", "report", "audit", "repaired_sha256"], None
    for batch in batches:
        done = []
        for conv, report, audit, actions, role, text in batch.itertuples(index=False, name=None):
            if actions is None:
                repaired.turn(role, text)
                continue
            if plan:
                done.append((*plan, repaired.hash.hexdigest()))
            plan, repaired = (conv, report, audit), RepairedText(actions)
        yield pd.DataFrame(done, columns=columns)
    if plan:
        yield pd.DataFrame([(*plan, repaired.hash.hexdigest())], columns=columns)
