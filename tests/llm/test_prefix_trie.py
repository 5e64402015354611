"""The prefix trie against one built with Python dictionaries. All turns are made up for the test."""
from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from quarry.llm import prefix_trie as trie

TURNS = "conv_id long, turn long, role string, text string, depth string, key long"


def expected(rows):
    own = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    talks = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 9
        talks[c] = tuple(own.get(c - c % 5, [])[:h] + turns[h:])
    members = defaultdict(list)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[b] for b in below) or 1
        saved[node] = sum(saved[b] for b in below) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(",".join(str(c) for c in sorted(m) if len(talks[c]) == len(n)).encode()).hexdigest()) for n, m in members.items())


def found(spark, rows):
    turns = spark.createDataFrame(rows, TURNS)
    ids = turns.where("conv_id is not null").select("conv_id").distinct()
    return sorted(map(tuple, trie.prefix_trie(trie.with_shared_openings(turns), ids).collect()))


def made_up(conversations, seed=5):
    pick, rows = random.Random(seed), []
    for conv in range(conversations):
        for turn in range(pick.choice([1, 2, 5, 12])):
            rows.append((conv, turn, pick.choice(["user", "assistant"]), pick.choice(["hello", "hé?", ""]) if turn < 3 else pick.choice("ab"), "x", 1))
    return rows


def test_trie_equals_dictionaries(spark, monkeypatch):
    monkeypatch.setattr(trie, "PIECE_TURNS", 4)
    monkeypatch.setattr(trie, "PIECE_ID_BITS", 2)
    rows = [r for r in made_up(90) if r[0] != 40]
    rows += [(43, None, None, None, None, None), (43, None, "user", None, None, None), (None, 1, "user", "lost", "x", 1)]
    rows += [(c, t, "user", "same", "x", 1) for c in range(200, 230) for t in range(3)]
    rows += [rows[5], (7, 3, "user", "long " * 20_000, "x", 1)]
    assert found(spark, rows) == expected(rows)


@pytest.mark.parametrize("rows", [[], [(3, 1, "user", "only", "x", 1)]])
def test_empty_and_single(spark, rows):
    assert found(spark, rows) == expected(rows)
