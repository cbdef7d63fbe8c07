"""Conversation trie against plain Python; all chat turns are made up for the test."""

from collections import defaultdict
from hashlib import blake2b, sha256

import numpy as np

from tessera.llm.conversation_trie import ZFastTrie, conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, node string"


def _prefixes(sequence):
    return [blake2b(repr(sequence[:n]).encode(), digest_size=16).digest() for n in range(len(sequence) + 1)]


def test_insert_finds_the_longest_shared_beginning():
    rng = np.random.default_rng(4)
    trie, seen = ZFastTrie(), []
    for _ in range(3000):
        base = seen[rng.integers(len(seen))] if seen and rng.random() < 0.8 else []
        sequence = base[:rng.integers(len(base) + 1)] + rng.integers(0, 3, rng.integers(0, 40)).tolist()
        path = _prefixes(sequence)
        known = {p for s in seen for p in _prefixes(s)} if len(seen) < 60 else known | set(_prefixes(seen[-1]))
        assert trie.insert(path) == sum(p in known for p in path)
        seen.append(sequence)


def expected(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            members[tuple(conversations[conv_id][:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return {(ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children[node]), leaves[node],
             saved[node], sha256(",".join(str(i) for i in ids if len(conversations[i]) == len(node)).encode()).hexdigest())
            for node, ids in members.items()}


def test_nodes(spark):
    rng = np.random.default_rng(8)
    conversations = {i: [("user", f"öl {rng.integers(2)}") for _ in range(rng.integers(1, 7))] for i in range(80)}
    conversations |= {i: [("user", "same"), ("", "")] for i in range(100, 160)}
    conversations[200] = conversations[3] + [("assistant", "x" * 50000)] * 300
    conversations[201] = [("user:", "a"), ("user", ":a")]
    rows = [(i, n or None, role or None, text or None, "clash", "clash")
            for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "no conversation", None, None))
    silent = spark.createDataFrame([(3,), (300,), (None,)], "conv_id long")
    found = [tuple(r) for r in conversation_trie(spark.createDataFrame(rows, SCHEMA), silent).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(conversations | {300: []})


def test_no_turns(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
