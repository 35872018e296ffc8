"""The conversation trie against one built in plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib

import pytest

from claimwise.llm import prefix_trie, queries

SCHEMA = "conv_id long, turn long, role string, text string, x string, depth int"


def brute_trie(rows):
    own = {}
    for c, turn, role, text, *_ in rows:
        if c is not None:
            own.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends = {}, {}
    for c in sorted(own):
        h = zlib.crc32(str(c).encode()) % 6
        turns = own.get(c - int(math.fmod(c, 100)), [])[:h] + own[c][h:]
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
        ends.setdefault(tuple(turns), []).append(c)
    children, leaves, saved = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves.get(node, 0) or 1
        saved[node] = saved.get(node, 0) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        if node:
            up = node[:-1]
            children[up] = children.get(up, 0) + 1
            leaves[up] = leaves.get(up, 0) + leaves[node]
            saved[up] = saved.get(up, 0) + saved[node]
    return sorted((m[0], len(n), members[n[:-1]][0] if n else -1, len(m), children.get(n, 0), leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, ends.get(n, []))).encode()).hexdigest()) for n, m in members.items())


def found(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "conversations.parquet"))
    got = queries.conversation_prefixes(spark, str(tmp_path))
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return sorted(tuple(-1 if v is None else v for v in r) for r in got.collect())


def test_trie_matches_plain_python(spark, tmp_path):
    # Made-up turns from few texts, so that conversations share beginnings; hosts are short, long or missing.
    r = random.Random(1)
    texts, rows = ["a", "bb", "é", None, "", "long " * 3000], []
    for c in [*range(0, 230, 3), *range(100, 130), 301, 302, 303, 5004, -7, None]:
        for turn in range(r.choice([1, 2, 3, 7])):
            rows.append((c, r.choice([turn, turn, None]), r.choice(["user", "user", None]), r.choice(texts), "clash", 1))
    rows += rows[:20]
    assert found(spark, rows, tmp_path) == brute_trie(rows)


def test_equal_and_very_long_conversations_span_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PART", 8)
    monkeypatch.setattr(prefix_trie, "LIST_BITS", 3)
    # Made-up conversations: one of 120 turns, its copies up to some turn, and 300 equal ones.
    rows = [(c, t, "user", f"t{t}", None, None) for c, n in ((400, 120), (507, 60), (608, 119), (709, 120)) for t in range(n)]
    rows += [(c, t, "user", "hello", None, None) for c in range(1000, 1300) for t in range(6)]
    assert found(spark, rows, tmp_path) == brute_trie(rows)


def test_no_conversation_no_node(spark, tmp_path):
    assert found(spark, [(None, 1, "user", "lost", None, None)], tmp_path) == []


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_trie_of_given_tables(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables below TEST_DATA_DIR")
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(folder, "conversations.parquet")).select(
        "conv_id", "turn", "role", "text").collect()]
    got = queries.conversation_prefixes(spark, folder).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got) == brute_trie(rows)
