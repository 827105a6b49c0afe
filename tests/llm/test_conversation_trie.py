"""The tree of conversation openings against one built from dictionaries."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tidemark.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, key string, depth int"


def brute_force(conversations):
    """The nodes of conversations, a mapping from ids to lists of (role, text)."""
    members = defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    rows = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        rows.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), sum(len(n) == len(node) + 1 for n in below),
                  sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in below) for n in below),
                  sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard", [1, 40, 16384])
def test_tree_of_openings(spark, monkeypatch, shard):
    # made-up chat turns, few enough to share openings; conversation 5 has copies
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard)
    rng = random.Random(1)
    turns = [("user", "one two"), ("user", "é  three\tfour "), ("assistant", ""), ("", "user"), ("us", "er one two")]
    made = {c: [rng.choice(turns) for _ in range(rng.randint(1, 5))] for c in range(60)}
    made |= {c: made[5] for c in range(60, 90)} | {90: [("user", "x")] * 300}
    rows = [(c, t if t else None, role or None, text or None, "k", 1) for c, own in made.items() for t, (role, text) in enumerate(own)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(95,), (95,), (3,), (None,)], "conv_id long")
    data = spark.createDataFrame(rows + [(None, 1, "user", "x", "k", 1)], SCHEMA)
    assert {tuple(r) for r in conversation_trie.prefix_tree(data, ids).collect()} == brute_force(made | {95: []})


def test_no_conversations(spark):
    assert conversation_trie.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
