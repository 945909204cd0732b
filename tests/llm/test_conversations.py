"""The conversation trie against dictionaries of all beginnings. All chat turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from scriptscope.llm import conversations
from scriptscope.llm.fast_trie import fattest

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth int, path string"


def trie_of(turns_by_id: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in sorted(turns_by_id.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
    found = set()
    for node, ids in members.items():
        ends = ",".join(str(i) for i in ids if len(turns_by_id[i]) == len(node))
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        found.add((ids[0], len(node), parent, len(ids), len(children[node]), leaves[node], saved[node], digest))
    return found


def made_up_chats(seed: int, n: int) -> dict[int, list[tuple[str, str]]]:
    r = random.Random(seed)
    chats: dict[int, list[tuple[str, str]]] = {}
    for i in range(n):
        start = chats[r.choice(list(chats))] if chats and r.random() < 0.7 else []
        new = [(r.choice(["user", "assistant", ""]), r.choice(["", "hi", "é漢", "ok then", str(i)])) for _ in range(r.randint(0, 6))]
        chats[i * 37 - 500] = start[: r.randint(0, len(start))] + new or [("user", "hi")]
    long = [("user", str(k % 7)) for k in range(300)]
    return chats | {90_001: long, 90_000: long[:200], 90_002: [*long[:250], ("", "")], 99_000: long, 95_000: long}


def test_trie_equals_all_beginnings(spark):
    chats = made_up_chats(4, 700)
    rows = [(c, k, role or None, text or None, 1, "") for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    rows.append((None, 0, "user", "a turn of no conversation", 1, ""))
    got = conversations.conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = trie_of(chats)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_many_equal_conversations_and_turnless_ones(spark, monkeypatch):
    monkeypatch.setattr(conversations, "ID_BLOCK", 7)
    chats = {i: [("user", "hi"), ("assistant", "ho")] for i in range(-50, 100)} | {200: [], 201: []}
    paths = conversations.conversation_paths(
        spark.createDataFrame([(i, None if k == 0 else k, *t, 0, "") for i, ts in chats.items() for k, t in enumerate(ts)], SCHEMA)
    )
    empty = spark.createDataFrame([(200, b""), (201, b"")], "conv_id bigint, path binary")
    got = conversations.prefix_nodes(paths.unionByName(empty)).collect()
    assert {tuple(r) for r in got} == trie_of(chats)
    assert conversations.prefix_nodes(empty.where("false")).count() == 0


def test_two_fattest_numbers():
    for low in range(40):
        for high in range(low + 1, 41):
            assert fattest(low, high) == max(range(low + 1, high + 1), key=lambda k: (k & -k, k))
