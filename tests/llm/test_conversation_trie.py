"""The prefix tree of conversations against a plain dictionary of prefixes.  All turns are made up."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from chainlake.llm import conversation_trie, prefix_forest

SCHEMA = "conv_id long, turn int, role string, text string, depth int"


def expected_nodes(conversations):
    """Nodes by their prefix, from the list of turns of each conversation."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children = {}
    for prefix in members:
        if prefix:
            children.setdefault(prefix[:-1], []).append(prefix)
    leaves, saved, out = {}, {}, set()
    for prefix in sorted(members, key=len, reverse=True):
        below = children.get(prefix, [])
        leaves[prefix] = sum(leaves[c] for c in below) or 1
        words = len(prefix[-1][1].encode().split()) if prefix else 0
        saved[prefix] = sum(saved[c] for c in below) + (len(members[prefix]) - 1) * words
    for prefix, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(prefix))
        out.add((min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids), len(children.get(prefix, [])),
                 leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up_conversations(seed, count):
    """Few different turns, so that many beginnings are shared and many conversations are equal."""
    rng = random.Random(seed)
    turns = [(r, t) for r in ("user", "assistant", "") for t in ("", "one", "one two", "a b\tc", "é " * 5)]
    out = {}
    for i in range(-3, count):
        opening = turns[:2] if rng.random() < 0.4 else []
        out[i * 7] = opening + [rng.choice(turns[: rng.choice([2, 15])]) for _ in range(rng.choice([0, 1, 2, 3, 3, 9]))]
    return out


@pytest.mark.parametrize("block", [1, 2, 3, 7, 50, 1000])
def test_blocks_of_any_size_give_the_same_tree(block):
    for seed in range(15):
        conversations = made_up_conversations(seed, random.Random(seed).choice([1, 5, 60]))
        rows = sorted((b"".join(prefix_forest.symbol(*t) for t in turns), i) for i, turns in conversations.items())
        found, names, pieces, level = [], {}, {}, []

        def take(batches):
            for batch in batches:
                for row in batch.to_pylist():
                    if row["kind"] == "node":
                        found.append(row)
                    elif row["kind"] == "parent":
                        names[row["node_id"]] = row["conv_id"]
                    elif row["kind"] == "ends":
                        pieces.setdefault(row["node_id"], []).append(row["content"])
                    else:
                        nodes = np.frombuffer(row["content"], prefix_forest.NODE)
                        level.append(prefix_forest.Block(row["first"], row["last"], row["turn"], nodes))

        for at in range(0, len(rows), block):
            part = rows[at : at + block]
            take(conversation_trie._grow_batch(pa.record_batch({"path": [p for p, _ in part], "conv_id": [i for _, i in part]}), 0, at))
        while len(level) > 3:
            blocks, level = level, []
            for at in range(0, len(blocks), 3):
                grown = prefix_forest.merge_blocks(blocks[at : at + 3], False)
                take(conversation_trie._finished(grown))
                level.append(grown.rest)
        take(conversation_trie._finished(prefix_forest.merge_blocks(level, True)))
        got = {(r["conv_id"], r["depth"], r["parent_conv_id"] if r["parent_id"] is None else names[r["parent_id"]], r["n_convs"], r["n_children"],
                r["n_leaves"], r["saved_tokens"], r["ends_sha256"] or hashlib.sha256(b",".join(pieces[r["node_id"]])).hexdigest()) for r in found}
        assert len(found) == len(got) and got == expected_nodes(conversations)


def turn_rows(conversations):
    for i, turns in conversations.items():
        for n, (role, text) in enumerate(turns):
            yield i, n or None, role or None, text or None, 99


def test_tree_of_a_table(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "FAN_IN", 2)
    conversations = made_up_conversations(3, 900) | {5: [("user", "x " * 50_000)] * 3, 6: [("user", f"turn {i}") for i in range(3000)]}
    rows = [*turn_rows(conversations), (None, 1, "user", "belongs to no conversation", 1)]
    random.Random(1).shuffle(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        found = conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i,) for i in conversations], "conv_id long"))
        found = [tuple(r) for r in found.collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len(set(found)) and set(found) == expected_nodes(conversations)


def test_empty_table(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
