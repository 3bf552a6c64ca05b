"""The prefix trie against a dictionary of all prefixes. The chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from millwright.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, key int"


def expected(rows):
    chats = {}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            chats.setdefault(conv, []).append((turn is not None, turn or 0, (role or "").encode(), (text or "").encode()))
    chats = {conv: tuple(turn[2:] for turn in sorted(turns)) for conv, turns in chats.items()}
    nodes = {}
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(turns[:depth], []).append(conv)
    out = []
    for prefix, members in nodes.items():
        below = [node for node in nodes if node[: len(prefix)] == prefix]
        inner = {node[:-1] for node in nodes if node}
        saved = sum((len(nodes[node]) - 1) * len(node[-1][1].split()) for node in below if node)
        ends = ",".join(map(str, sorted(conv for conv in members if chats[conv] == prefix)))
        parent = min(nodes[prefix[:-1]]) if prefix else None
        children = sum(node[:-1] == prefix for node in nodes if node)
        leaves = sum(node not in inner for node in below)
        out.append((min(members), len(prefix), parent, len(members), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def chats(seed):
    rng = random.Random(seed)
    says = ["hello there", "yes", "", None, "tell  me\nmore about it", "no"]
    rows = []
    for conv in range(150):
        for turn in range(min(rng.randint(1, 7), rng.randint(1, 7))):
            text = says[0] if turn == 0 and conv % 3 else rng.choice(says)
            rows.append((conv * 7 % 151, turn, ["user", "bot", None][turn % 2 if conv % 9 else 2], text, "d", 1))
    rows += [(500, i, "user", "again", None, None) for i in range(300)] + [(501, i, "user", "again", None, None) for i in range(299)]
    rows += [(600, None, "a", "x", "", 0), (600, 1, "a", "x", "", 0), (600, 1, "a", "y", "", 0), (600, 1, "a", "y", "", 0)]
    return rows + [rows[3], rows[3], (None, 1, "user", "lost", "", 0), (None, None, None, None, None, None)]


@pytest.mark.parametrize("block", [1, 60, trie.BLOCK_TURNS])
def test_trie_equals_all_prefixes(spark, block):
    rows = chats(block)
    found = trie.conversation_trie(trie.turn_lists(trie.numbered_turns(spark.createDataFrame(rows, SCHEMA).repartition(3))), block)
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(rows)


def test_conversations_without_turns(spark):
    turns = "conv_id long, turns array<struct<at:int,turn_key:binary,words:int>>"
    only = trie.conversation_trie(spark.createDataFrame([(4, []), (3, [])], turns)).collect()
    assert [tuple(r) for r in only] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())]
    assert trie.conversation_trie(spark.createDataFrame([], turns)).count() == 0
