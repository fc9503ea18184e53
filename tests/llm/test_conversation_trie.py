"""The conversation trie against brute force; all chat turns are made up for the test."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import conversation_trie

TURNS = "conv_id long, turns array<struct<role: string, text: string>>"


def brute_force(conversations):
    members, children = {}, {}
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append((conv_id, len(turns)))
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
    rows = []
    for node, found in members.items():
        ends = ",".join(str(c) for c, n in sorted(found) if n == len(node))
        parent = min(members[node[:-1]])[0] if node else None
        rows.append((min(found)[0], len(node), parent, len(found), len(children.get(node, [])), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("batch", ["10000", "7"])
def test_trie_matches_brute_force(spark, batch):
    rng = random.Random(3)
    texts = [("user", "hi"), ("user", "où?"), ("bot", "hi"), ("", ""), ("us", "erhi"), ("user", "x" * 50)]
    chats = []
    for i in range(1500):
        if i % 3 == 0:
            chats.append((i, texts[:3]))  # a third of all are equal
        elif chats and rng.random() < 0.5:
            old = rng.choice(chats)[1]
            chats.append((i, old[: rng.randint(0, len(old))] + rng.choices(texts, k=rng.randint(0, 12))))
        else:
            chats.append((i, rng.choices(texts, k=rng.randint(0, 4))))
    chats.append((9999, texts * 100))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = conversation_trie.prefix_trie(spark.createDataFrame(chats, TURNS)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((tuple(r) for r in found), key=str) == brute_force(chats)


def test_exit_node_takes_few_lookups():
    trie = conversation_trie.ZFastTrie()
    long = [b"", *(b"%d" % i for i in range(1, 1000))]
    for cut in range(1, 1000, 10):
        trie.insert([*long[:cut], b"%d other" % cut], [0] * (cut + 1))
    looked_up = []

    class Counted(dict):
        def get(self, key):
            looked_up.append(key)
            return super().get(key)

    trie.handles = Counted(trie.handles)
    assert trie.exit_node(long).keys[-1] == b"991 other" or trie.exit_node(long).depth == 990
    assert len(looked_up) <= 2 * 2 * 10


def test_gathered_turns_order_nulls_and_ties(spark):
    rows = [(1, 2, "b", "x"), (1, None, None, None), (1, 2, "a", "y"), (2, 0, "user", None)]
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in conversation_trie.gathered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert found == {1: [("", ""), ("a", "y"), ("b", "x")], 2: [("user", "")]}


def test_empty_tables_and_missing_ids(spark):
    empty = spark.createDataFrame([], TURNS)
    assert conversation_trie.prefix_trie(empty).count() == 0
    unnamed = spark.createDataFrame([(None, [("user", "hi")]), (4, [])], TURNS).withColumn("depth", F.lit("another column"))
    assert [tuple(r)[:4] for r in conversation_trie.prefix_trie(unnamed).collect()] == [(4, 0, None, 1)]
