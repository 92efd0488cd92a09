"""The tree of shared beginnings equals one that is built conversation by conversation."""

from __future__ import annotations

import hashlib
import random

from warehouse_kit.llm import prefix_tree

TURNS = "conv_id long, turn long, role string, text string, path string"


def expected(conversations):
    """Nodes from each conversation's list of (role, text)."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for prefix, convs in members.items():
        below = [other for other in members if other[:len(prefix)] == prefix]
        ends = sorted(c for c in convs if len(conversations[c]) == len(prefix))
        rows.append((
            min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs),
            sum(len(other) == len(prefix) + 1 for other in below),
            sum(not any(o[:-1] == other and o for o in members) for other in below),
            sum((len(members[o]) - 1) * len(o[-1][1].split()) for o in below if o),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(rows)


def nodes(spark, conversations, **extra):
    """Rows in a random order, with an unrelated column that has the name of an internal one."""
    rows = [(c, k, role, text, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return sorted(map(tuple, prefix_tree.shared_beginnings(spark.createDataFrame(rows, TURNS), **extra).collect()))


def test_equals_a_tree_built_conversation_by_conversation(spark, request):
    # Keep many small partitions, so that beginnings span several.
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    request.addfinalizer(lambda: spark.conf.unset(merging))
    # Turns made up for the test, from few words, so that many conversations begin alike.
    pick = random.Random(7)
    say = lambda k: (("user", "assistant")[k % 2], " ".join(pick.choices(["yes", "no  no", "ü"], k=pick.randint(0, 2))))
    conversations = {c * 3: [say(k) for k in range(pick.randint(1, 6))] for c in range(150)}
    conversations |= {c: [("user", "hello there")] for c in range(1_000, 1_400)}
    assert nodes(spark, conversations) == expected(conversations)


def test_very_long_conversations(spark):
    conversations = {c: [("user", f"{k} {c if k > 300 else ''}") for k in range(300 + c)] for c in range(9)}
    got = nodes(spark, conversations)
    assert len(got) == 301 + 1 + sum(range(8)) and got == sorted(got)
    assert [row[:4] for row in got if row[1] == 300] == [(0, 300, 0, 9)]


def test_long_lists_of_ids_are_digested_in_order(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "_ID_BYTES", 50)
    conversations = {c: [("user", "a" if c % 3 else "b")] for c in range(95, 200)}
    assert nodes(spark, conversations) == expected(conversations)


def test_nulls_repeated_rows_and_conversations_without_turns(spark):
    rows = [(1, None, None, None, ""), (1, 0, "u", "a b", ""), (2, 0, "", "", ""), (2, 1, "u", "a b", ""), (2, 1, "u", "a b", ""), (None, 0, "u", "x", "")]
    ids = spark.createDataFrame([(5,), (2,), (None,), (5,)], "conv_id long")
    got = prefix_tree.shared_beginnings(spark.createDataFrame(rows, TURNS), ids).collect()
    said = [("", ""), ("u", "a b")]
    assert sorted(map(tuple, got)) == expected({1: said, 2: [*said, said[1]], 5: []})


def test_role_and_text_do_not_run_together(spark):
    assert len(nodes(spark, {1: [("ab", "c")], 2: [("a", "bc")]})) == 3


def test_no_conversations(spark):
    assert prefix_tree.shared_beginnings(spark.createDataFrame([], TURNS)).count() == 0
