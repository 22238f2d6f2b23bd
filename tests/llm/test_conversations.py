"""Conversation repair against a search over all edits. The turns are made up and broken on purpose."""

import hashlib
import heapq
import random

import pytest

from tabloom.llm.conversations import ROLES, Structure, least_edits, repair

LOOSE = Structure(follows=(("", "sua"), ("s", "ua"), ("u", "ua"), ("a", "ua")), final=("", "a"))
SCHEMA = "conv_id long, turn long, role string, text string, actions string, report int"


def cheapest(turns, rules):
    """(cost, edits) of the best repair of ``turns``, pairs of a role's first letter and a fault."""
    heap, done, follows = [(0, "", 0, "")], set(), dict(rules.follows)
    while heap:
        cost, edits, at, last = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in rules.final:
            return cost, edits
        for role in set(rules.given) & set(follows[last]):
            heapq.heappush(heap, (cost + 2, edits + "I", at, role))
        if at < len(turns):
            own, fault = turns[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, last))
            for role in follows[last] if fault in (0, 3) else "":
                if role == own:
                    heapq.heappush(heap, (cost + (fault == 3), edits + "K", at + 1, role))
                elif role in rules.given:
                    heapq.heappush(heap, (cost + 2 + (fault == 3), edits + "R", at + 1, role))


@pytest.mark.parametrize("rules", [Structure(), LOOSE])
def test_edits_are_cheapest_and_least(rules):
    rng = random.Random(3)
    cases = [[(rng.choice("-suuaa"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.choice([0, 1, 3, 8, 40]))] for _ in range(400)]
    codes = ["".join(chr(65 + 4 * "-sua".index(role) + fault) for role, fault in case) for case in cases]
    for case, cost, edits in zip(cases, *least_edits(codes, rules)[:2], strict=True):
        assert (cost, edits) == cheapest(case, rules)


def test_repair(spark):
    chats = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
        2: [(0, "user", "One."), (0, "user", "One."), (5, "user", " \n"), (6, "assistant", "cut off")],
        3: [(4, "assistant", "Only this.")],
        4: [(None, None, "No role."), (None, "", None)],
        None: [(0, "user", "Why?"), (1, "user", "Because.")],
        5: [(i, ROLES["ua"[i % 2]], f"Turn {i}.") for i in range(3000)],
    }
    rows = [(conv, *turn, "x", 1) for conv, turns in chats.items() for turn in turns]
    got = {row.conv_id: tuple(row)[1:] for row in repair(spark.createDataFrame(rows, SCHEMA)).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.", "user:Hi!", "assistant:Hello.")),
        2: (4, 1, 1, 1, 2, 7, "KDDK", sha("user:One.", "assistant:cut off")),
        3: (0, 0, 0, 0, 0, 2, "IK", sha("user:", "assistant:Only this.")),
        4: (0, 1, 0, 0, 1, 6, "DD", sha()),
        None: (0, 0, 0, 0, 1, 2, "KR", sha("user:Why?", "assistant:Because.")),
        5: (0, 0, 0, 0, 0, 0, "K" * 3000, sha(*(f"{role}:{text}" for _, role, text in chats[5]))),
    }
    assert repair(spark.createDataFrame([], SCHEMA)).count() == 0
