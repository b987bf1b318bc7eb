"""The prefix trie against a plain brute-force version. The turns are made up for the test."""

import hashlib
import random

import pytest

from tessera.llm.conversations import listed_digests, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node int"


def expected_nodes(conversations):
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, convs in members.items():
        under = [other for other in members if other[: len(node)] == node]
        children = [other for other in under if len(other) == len(node) + 1]
        leaves = [other for other in under if not any(len(m) == len(other) + 1 and m[: len(other)] == other for m in members)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in under if other)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_conversations():
    rng = random.Random(5)
    conversations = {1000 + c: [(rng.choice(["user", ""]), rng.choice(["a", "bb", ""])) for _ in range(rng.randint(1, 7))] for c in range(60)}
    conversations[5] = [("user", "hello")] * 60  # far longer than the others
    conversations |= {c: conversations[5][:50] + [("user", str(c % 3))] for c in range(6, 12)}
    return conversations


@pytest.mark.parametrize("component_turns", [20, 100_000])
def test_trie_equals_brute_force(spark, component_turns):
    conversations = made_conversations()
    rows = [
        (c, None if not i else i * 2, role or None, text or None, "x", 1)
        for c, turns in conversations.items() for i, (role, text) in enumerate(turns)
    ]
    random.Random(1).shuffle(rows)
    turnless = {3: [], 2000: []}
    named = spark.createDataFrame([(c,) for c in [*turnless, 5, 5]], "conv_id long")
    trie = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), named, component_turns)
    digests = {bytes(r.node): r.sha256 for r in listed_digests(trie.ends).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    found = [
        (r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, digests.get(bytes(r.node), empty))
        for r in trie.nodes.collect()
    ]
    assert sorted(found, key=str) == expected_nodes(conversations | turnless)


def test_repeated_rows_are_turns_and_rows_without_id_are_left_out(spark):
    rows = [(1, 0, "user", "a", "x", 1)] * 2 + [(None, 0, "user", "a", "x", 1)]
    nodes = prefix_trie(spark.createDataFrame(rows, SCHEMA)).nodes
    assert sorted((r.depth, r.n_convs) for r in nodes.collect()) == [(0, 1), (1, 1), (2, 1)]


def test_no_conversations(spark):
    trie = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.count() == 0 and listed_digests(trie.ends).count() == 0
