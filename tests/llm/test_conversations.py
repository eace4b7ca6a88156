"""Prefix trie and repair of conversations, against brute force.

All turns here are made up for the tests.
"""

import hashlib
import random
from collections import defaultdict
from functools import cache

import pytest
from fuelscope.llm.prefix_trie import prefix_trie
from fuelscope.llm.turn_repair import Repair, fault_of, repair_report, repaired_turns

TURNS = "conv_id long, turn long, role string, text string, key string, id string, block string"


@pytest.fixture(scope="module")
def turns_table(spark):
    """Turns with columns whose names the operators use themselves."""
    return lambda rows: spark.createDataFrame([(*r, "x", "y", "z") for r in rows], TURNS)


def made_up_turns(seed, conversations=60):
    """Conversations of 0 to 14 turns out of few texts, so that many share their beginnings."""
    draw = random.Random(seed)
    for conv_id in range(conversations):
        for turn in range(draw.choice([1, 2, 3, 6, 14])):
            yield (conv_id, turn, "user" if turn % 2 == 0 else "assistant", draw.choice(["a", "a", "bb", "é中"]))


def brute_trie(rows, ids):
    sequences = {c: [] for c in ids}
    for conv_id, _, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        sequences[conv_id].append((role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(sequences.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def subtree(node):
        leaves, saved = int(not children[node]), (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        for child in children[node]:
            below = subtree(child)
            leaves, saved = leaves + below[0], saved + below[1]
        return leaves, saved

    return {(members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), *subtree(n),
             hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members}


@pytest.mark.parametrize("block_turns", [3, 32])
def test_trie_against_brute_force(spark, turns_table, block_turns):
    rows = [*made_up_turns(1), *[(c, t, "user", "same") for c in range(100, 140) for t in range(7)],
            (200, None, None, None), (200, 0, "user", None), (201, 0, "x" * 3000, "y" * 9000)]
    ids = {r[0] for r in rows} | {300, 301}
    named = spark.createDataFrame([(i,) for i in [*ids, 300]], "conv_id long")
    found = prefix_trie(turns_table([*rows, (None, 0, "user", "no conversation")]), named, block_turns)
    assert sorted(map(str, (tuple(r)[:8] for r in found.collect()))) == sorted(map(str, brute_trie(rows, ids)))


def test_trie_of_nothing(spark, turns_table):
    assert prefix_trie(turns_table([])).collect() == []
    root = prefix_trie(turns_table([]), spark.createDataFrame([(7,), (5,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in root] == [(5, 0, None, 2, 0, 1, 0)]


def cheapest_repair(turns):
    """Least cost, then first audit in ASCII order, over all repairs; ``turns`` are (role, fault)."""
    @cache
    def best(at, state, inserted):
        found = [(0, "")] if at == len(turns) and state in ("", "a") else []

        def then(cost, letter, *after):
            rest = best(*after)
            if rest:
                found.append((cost + rest[0], letter + rest[1]))

        if inserted < 2:
            then(5, "I", at, "a" if state == "u" else "u", inserted + 1)
        if at < len(turns):
            role, fault = turns[at]
            then(2, "D", at + 1, state, 0)
            if fault not in ("blank", "duplicate"):
                more = 5 if fault else 0
                following = "a" if state == "u" else "u"
                if role[:1] == following or role[:1] == "s" and state == "":
                    then(more, "K", at + 1, role[:1], 0)
                then(more + 1, "R", at + 1, following, 0)
        return min(found, default=None)

    return best(0, "", 0)


def test_repair_against_brute_force():
    draw = random.Random(5)
    for _ in range(3000):
        turns = [(draw.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]),
                  draw.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(draw.randrange(12))]
        repair, edits = Repair(), []
        for i, (role, fault) in enumerate(turns):
            edits += repair.add(i, role, "t", fault)
        edits += repair.finish()
        assert (repair.cost, "".join(e.letter for e in edits)) == cheapest_repair(tuple(turns)), turns


def test_repair_forgets_what_is_final():
    repair = Repair()
    for i in range(20_000):
        repair.add(i, "user" if i % 3 else "assistant", "t", "blank" if i % 7 == 0 else None)
        unresolved, todo = 0, [repair.root]
        while todo:
            todo += todo.pop().after
            unresolved += 1
        assert unresolved < 60


def test_repair_report_and_turns(turns_table):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 4, "user", "Hi!"), (1, 5, "assistant", "cut o"),
            (2, None, None, None), (2, None, "user", " \n"), (3, 0, "user", "Why?"), (None, 1, "user", "Lost."),
            *[(4, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.") for t in range(12_000)]]
    found = {r.conv_id: r for r in repair_report(turns_table(rows)).collect()}
    assert tuple(found[1])[:8] == (1, 2, 0, 1, 1, 1, 6, "RRDD")
    assert found[1].repaired_sha256 == hashlib.sha256(b"user:Be kind.\nassistant:Hi!").hexdigest()
    assert tuple(found[2]) == (2, 0, 2, 0, 0, 1, 4, "DD", hashlib.sha256(b"").hexdigest())
    assert found[3].audit == "D" and found[None].audit == "D"
    assert found[4].audit == "K" * 12_000 and found[4].cost == 0
    turns = repaired_turns(turns_table(rows)).where("conv_id = 1").orderBy("position").collect()
    assert [(r.position, r.turn, r.edit, r.role) for r in turns] == [(0, 0, "R", "user"), (1, 1, "R", "assistant")]
    assert repair_report(turns_table([])).collect() == []


def test_faults():
    assert [fault_of(*x) for x in [("", False), (" \t", True), ("a.", True), ("a. \n", False), ("a,", False)]] == [
        "blank", "blank", "duplicate", None, "truncated"]
