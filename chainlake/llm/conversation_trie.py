"""The tree of shared beginnings of all conversations, one node per distinct run of first turns.

1. Every turn becomes a 16-byte symbol, and every conversation a string of them.
2. The strings are sorted over the cluster.  Each task grows a forest from the
   prefixes that neighbours share, gives out the nodes that are finished and
   keeps those that may go on in the next block of rows.
3. The kept nodes, a few per block, are merged over up to ``FAN_IN`` partitions
   at a time until one tree is left.

A conversation repeated very often is spread over many tasks, as its copies are
sorted by ``conv_id``; only their ids come together, as strings to be hashed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.llm.prefix_forest import NODE, SPLIT_ENDS, Block, Grown, grow_sequences, merge_blocks, symbol
from chainlake.llm.workspace import Workspace

Batches = Iterator[pa.RecordBatch]
FAN_IN = 64
NO_ENDS = hashlib.sha256(b"").hexdigest()

FOREST = pa.schema([
    ("kind", pa.string()),
    # a finished node
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
    # names of the parent and of the node itself, where other blocks hold more about them
    ("parent_id", pa.binary()), ("node_id", pa.binary()),
    # a block's open nodes, or a piece of the list of members that end at a node
    ("part", pa.int32()), ("number", pa.int32()), ("first", pa.binary()), ("last", pa.binary()), ("turn", pa.int32()), ("content", pa.binary()),
])
FOREST_DDL = """kind string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,
    ends_sha256 string, parent_id binary, node_id binary, part int, number int, first binary, last binary, turn int, content binary"""
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _rows(kind: str, size: int, **columns) -> pa.RecordBatch:
    arrays = [pa.array([kind] * size, pa.string())]
    for field in list(FOREST)[1:]:
        values = columns.get(field.name)
        arrays.append(pa.nulls(size, field.type) if values is None else pa.array(values, field.type) if not isinstance(values, pa.Array) else values)
    return pa.record_batch(arrays, schema=FOREST)


def _finished(grown: Grown) -> Batches:
    """A row for each finished node and each unbranched turn above it, and the names that other rows wait for."""
    nodes = grown.nodes
    if not len(nodes):
        return
    counts = nodes["depth"] - grown.top + 1
    of = np.repeat(np.arange(len(nodes)), counts)
    begins = np.cumsum(counts) - counts
    depth = grown.top[of] + np.arange(len(of)) - begins[of]
    topmost, bottom = begins, begins + counts - 1
    node = nodes[of]
    words = grown.words[grown.paths[of] + node["depth"]] - grown.words[grown.paths[of] + np.maximum(depth - 1, 0)]
    children = np.ones(len(of), np.int64)
    children[bottom] = nodes["children"]
    parent = node["smallest"].copy()
    parent[topmost] = grown.parent
    no_parent = depth == 0
    no_parent[topmost] |= np.array([p is not None for p in grown.parent_ids])
    parent_ids, node_ids, ends = np.full(len(of), None, object), np.full(len(of), None, object), np.full(len(of), NO_ENDS, object)
    parent_ids[topmost] = grown.parent_ids
    split = nodes["ends"] == SPLIT_ENDS
    node_ids[bottom[split]] = [i for i, s in zip(grown.own_ids, split) if s]
    ends[bottom] = [None if e == SPLIT_ENDS else e.decode() or NO_ENDS for e in nodes["ends"].tolist()]
    yield _rows("node", len(of), conv_id=node["smallest"], depth=depth, parent_conv_id=pa.array(parent, pa.int64(), mask=no_parent),
                n_convs=node["members"], n_children=children, n_leaves=node["leaves"],
                saved_tokens=node["saved"] + (node["members"] - 1) * words, ends_sha256=ends, parent_id=parent_ids, node_id=node_ids)
    known = np.flatnonzero(nodes["waiting"])
    yield _rows("parent", len(known), conv_id=nodes["smallest"][known], node_id=[grown.own_ids[i] for i in known])


def _open(block: Block, part: int, number: int) -> pa.RecordBatch:
    return _rows("open", 1, part=[part], number=[number], first=[block.first], last=[block.last], turn=[block.turn], content=[block.nodes.tobytes()])


def _grow_batch(batch: pa.RecordBatch, part: int, number: int) -> Batches:
    """The forest of a block of sorted conversations; copies of one follow each other."""
    rows = zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist())
    groups = [(path, [i for _, i in copies]) for path, copies in groupby(rows, itemgetter(0))]
    lists = [",".join(map(str, ids)).encode() for _, ids in groups]
    ends = [hashlib.sha256(x).hexdigest().encode() for x in lists]
    ends[0] = ends[-1] = SPLIT_ENDS
    grown = grow_sequences([path for path, _ in groups], np.array([len(ids) for _, ids in groups]), np.array([ids[0] for _, ids in groups]), ends)
    yield from _finished(grown)
    yield _open(grown.rest, part, number)
    outer = sorted({0, len(groups) - 1})
    yield _rows("ends", len(outer), node_id=[hashlib.blake2b(groups[i][0], digest_size=16).digest() for i in outer],
                part=[part] * len(outer), number=[number] * len(outer), content=[lists[i] for i in outer])


def _grow(batches: Batches) -> Batches:
    for number, batch in enumerate(b for b in batches if b.num_rows):
        yield from _grow_batch(batch, batch["part"][0].as_py(), number)


def _merge(whole: bool) -> Callable[[tuple, pa.Table], pa.Table]:
    def run(key: tuple, table: pa.Table) -> pa.Table:
        rows = table.sort_by([("part", "ascending"), ("number", "ascending")]).to_pylist()
        grown = merge_blocks([Block(r["first"], r["last"], r["turn"], np.frombuffer(r["content"], NODE)) for r in rows], whole)
        out = list(_finished(grown))
        return pa.Table.from_batches(out if whole else [*out, _open(grown.rest, key[0].as_py(), 0)], FOREST)

    return run


def _hash_ends(batches: Batches) -> Batches:
    """One digest per node from the sorted pieces of its list, read one after the other."""
    current, digest = None, None
    for batch in batches:
        done: list[tuple[bytes, str]] = []
        for node_id, content in zip(batch["node_id"].to_pylist(), batch["content"].to_pylist()):
            if node_id != current:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = node_id, hashlib.sha256(content)
            else:
                digest.update(b"," + content)
        yield pa.record_batch([pa.array([i for i, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["node_id", "digest"])
    if current is not None:
        yield pa.record_batch([pa.array([current], pa.binary()), pa.array([digest.hexdigest()], pa.string())], ["node_id", "digest"])


def _symbols(batches: Batches) -> Batches:
    for batch in batches:
        symbols = [symbol(r.as_py(), t.as_py()) for r, t in zip(batch["role"], batch["text"])]
        yield pa.record_batch([batch["conv_id"], batch["turn"], pa.array(symbols, pa.binary())], ["conv_id", "turn", "symbol"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct run of first turns, from the textless root (depth 0) down.

    ``turns(conv_id, turn, role, text)`` are ordered by ``turn``, null first;
    equal numbers come in a fixed order.  Null roles and texts count as empty,
    and rows without a conv_id are left out.  ``conversations(conv_id)`` may name
    conversations without any turn, which belong to the root alone.  No
    conversation at all gives an empty result, and other columns are ignored.

    The members of a node are the conversations that begin with its turns.
    ``conv_id`` is the smallest of them, ``parent_conv_id`` that of the node one
    turn above.  ``n_leaves`` counts the childless nodes below it, or itself.
    ``saved_tokens`` sums over its subtree the words of each node's last turn
    that need not be stored again for its other members.  ``ends_sha256``
    digests the comma-joined ids of the members that end at the node.
    """
    spark = turns.sparkSession
    work = Workspace(spark, "prefix-trie")
    marked = turns.where("conv_id IS NOT NULL").select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").mapInArrow(
        _symbols, "conv_id long, turn long, symbol binary")
    if conversations is not None:
        marked = marked.union(conversations.where("conv_id IS NOT NULL").selectExpr("conv_id", "CAST(NULL AS LONG)", "CAST(NULL AS BINARY)"))
    listed = marked.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.expr("IF(symbol IS NULL, NULL, struct(turn, symbol))"))).alias("turns"))
    paths = work.save("paths", listed.select("conv_id", F.expr("unhex(array_join(transform(turns, t -> hex(t.symbol)), ''))").alias("path")))

    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    forest = work.save("forest", ordered.withColumn("part", F.spark_partition_id()).mapInArrow(_grow, FOREST_DDL))
    levels = [forest]
    parts = (forest.agg(F.max("part")).first()[0] or 0) + 1
    while parts:
        merged = levels[-1].where("kind = 'open'").groupBy(F.expr(f"part DIV {FAN_IN}").cast("int").alias("key")).applyInArrow(_merge(parts <= FAN_IN), FOREST_DDL)
        levels.append(work.save(f"merged-{len(levels)}", merged))
        parts = -(-parts // FAN_IN) if parts > FAN_IN else 0

    every = levels[0]
    for level in levels[1:]:
        every = every.union(level)
    pieces = forest.where("kind = 'ends'").select("node_id", "part", "number", "content")
    ends = work.save("ends", pieces.repartition("node_id").sortWithinPartitions("node_id", "part", "number").mapInArrow(
        _hash_ends, "node_id binary, digest string"))
    parents = work.save("parents", every.where("kind = 'parent'").select(F.col("node_id").alias("parent_id"), F.col("conv_id").alias("smallest")))

    nodes = every.where("kind = 'node'").select(*NODE_COLUMNS, "parent_id", "node_id")
    settled = nodes.where("parent_id IS NULL AND node_id IS NULL").select(*NODE_COLUMNS)
    waiting = nodes.where("parent_id IS NOT NULL OR node_id IS NOT NULL").join(parents, "parent_id", "left").join(ends, "node_id", "left")
    return settled.union(waiting.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "smallest")).withColumn(
        "ends_sha256", F.coalesce("ends_sha256", "digest")).select(*NODE_COLUMNS))
