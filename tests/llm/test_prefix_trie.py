import hashlib
import random
from collections import defaultdict

import pytest

from tickermood.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth int"


def every_node(turns):
    """The trie's nodes by grouping all beginnings of all conversations."""
    conversations, nodes, below = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, turn, role, text, _ in turns:
        if conv is not None:
            conversations[conv].append((turn is not None, turn, role or "", text or ""))
    for conv, rows in conversations.items():
        said = tuple(r[2:] for r in sorted(rows, key=lambda r: r[:2]))
        for depth in range(len(said) + 1):
            nodes[said[:depth]].append((conv, depth == len(said)))
    leaves, saved, found = {}, {}, set()
    for node in sorted(nodes, key=len, reverse=True):
        children = below[node]
        leaves[node] = sum(leaves[c] for c in children) or 1
        saved[node] = sum(saved[c] for c in children) + (len(nodes[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c, last in sorted(nodes[node]) if last)
        above = min(nodes[node[:-1]])[0] if node else None
        found.add((min(nodes[node])[0], len(node), above, len(nodes[node]), len(children), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
        if node:
            below[node[:-1]].append(node)
    return found


def made_up_turns():
    """Conversations that share openings, many copies of one, and odd rows."""
    pick = random.Random(5)
    turns = [(c, t, pick.choice(["user", None]), pick.choice(["hi", "é𝄞", "", None]), 0) for c in range(300) for t in range(pick.randrange(1, 7))]
    turns += [(c, t, "user", f"copy {t}", 0) for c in range(1000, 2200) for t in range(3)]
    return turns + [(-5, None, "user", "hi", 0), (-5, 0, "user", "then", 0), (None, 0, "user", "nobody's", 0), (7000, 0, "user", "long " * 50_000, 0)] + [
        (8000, t, "user", "deep", 0) for t in range(1500)]


@pytest.mark.parametrize("shard", [2_000, 8_000_000])
def test_every_node_is_found_once(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD", shard)
    turns = made_up_turns()
    rows = prefix_trie.trie(prefix_trie.sequences(spark.createDataFrame(turns, SCHEMA))).collect()
    assert len(rows) == len(set(map(tuple, rows)))
    assert set(map(tuple, rows)) == every_node(turns)


def test_conversation_without_turns_ends_at_the_root(spark):
    rows = prefix_trie.trie(spark.createDataFrame([(3, []), (1, [])], "conv_id long, path array<binary>")).collect()
    assert [tuple(r) for r in rows] == [(1, 0, None, 2, 0, 1, 0, hashlib.sha256(b"1,3").hexdigest())]


def test_no_conversations(spark):
    assert prefix_trie.trie(prefix_trie.sequences(spark.createDataFrame([], SCHEMA))).collect() == []
