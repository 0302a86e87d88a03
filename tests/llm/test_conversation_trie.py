"""The conversation trie against one built turn by turn. All turns are made up."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakeshore.llm.conversation_trie import conversation_trie, gather_turns

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string, owner int"


def brute_force(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations:
        path = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(path) + 1):
            members[path[:depth]].append((conv_id, len(path)))
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    sha = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted((min(convs)[0], len(node), min(members[node[:-1]])[0] if node else None, len(convs), children[node],
                   leaves[node], saved[node], sha([i for i, n in convs if n == len(node)])) for node, convs in members.items())


def made_up(seed, count):
    pick, rows = random.Random(seed), []
    for i in range(count):
        turns = [(pick.choice("ab"), pick.choice(["", "é", "long text", None])) for _ in range(pick.randrange(6))]
        turns += [("tail", str(i))] * pick.randrange(3)
        if rows and pick.random() < .3:
            turns = pick.choice(rows)[1][:pick.randrange(9)] + turns * pick.randrange(2)
        rows.append((pick.choice([-1, 1]) * (i * 40_000 + 1), turns))
    return rows


@pytest.mark.parametrize("counters", [1 << 22, 50, 1])
def test_nodes_equal_brute_force(spark, counters):
    rows = made_up(counters, 250)
    table = spark.createDataFrame([(i, turns, "x", 1) for i, turns in rows], SCHEMA)
    found = conversation_trie(table.repartition(3), counters)
    key = lambda row: tuple(str(x) for x in row)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(brute_force(rows), key=key)


def test_odd_rows(spark):
    rows = [(1, None), (2, [None]), (3, [(None, "")]), (3, [(None, "")]), (None, [("a", "b")])]
    table = spark.createDataFrame([(i, turns, "x", 1) for i, turns in rows], SCHEMA)
    found = sorted(map(tuple, conversation_trie(table).drop("ends_sha256").collect()))
    assert found == [(1, 0, None, 3, 1, 1, 0), (2, 1, 1, 2, 0, 1, 0)]
    assert conversation_trie(table.limit(0)).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "z"), (1, None, None, "first"), (1, 2, "b", "a"), (1, 2, "b", "a")]
    whole = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert [tuple(t) for t in whole.turns] == [("", "first"), ("b", "a"), ("b", "a"), ("b", "z")]
