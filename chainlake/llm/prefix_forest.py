"""Prefix trees of sorted sequences, grown in blocks by union-find over the lengths of shared prefixes.

A sequence is a string of fixed-size symbols, one per turn.  The sequences of a
block are sorted, so those below a node are neighbours.  Every pair of
neighbours is an edge as deep as their longest common prefix.  Taking the edges
from the deepest up, each merge of two components makes a branching node or
widens one.  Nodes that hold the first or last sequence of a block may go on in
the next block.  They are kept, with all else folded into them, and the kept
nodes of many blocks are merged in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

SYMBOL_BYTES = 16
#: Marks the members that end at a node when some may lie in other blocks.
SPLIT_ENDS = b"?"
NOBODY = np.iinfo(np.int64).max

#: A node so far: turns, members, smallest member; children, childless nodes and savings below it;
#: whether children were given out before; and the digest of the members that end here.
NODE = np.dtype([("depth", "<i8"), ("members", "<i8"), ("smallest", "<i8"), ("children", "<i8"),
                 ("leaves", "<i8"), ("saved", "<i8"), ("waiting", "?"), ("ends", "S64")])


def symbol(role: str | None, text: str | None) -> bytes:
    """A turn's 96-bit hash and its number of words; null counts as empty."""
    role_bytes, data = (role or "").encode(), (text or "").encode()
    digest = hashlib.blake2b(b"%d:%b%b" % (len(role_bytes), role_bytes, data), digest_size=SYMBOL_BYTES - 4).digest()
    return digest + len(data.split()).to_bytes(4, "big")


@dataclass
class Block:
    """The nodes of a run of sorted sequences that may go on outside it, in order, and its outer sequences.

    Nodes up to ``turn`` lie on the first sequence and later ones on the last.
    """

    first: bytes
    last: bytes
    turn: int
    nodes: np.ndarray


@dataclass
class Grown:
    """Finished nodes, each with the unbranched turns above it, and what is left open.

    ``top`` is the depth where a node's unbranched turns begin.  ``parent`` is
    the smallest member of the node above them, or -1 if that is still open and
    known only by its ``parent_id``.
    """

    nodes: np.ndarray
    top: np.ndarray
    parent: np.ndarray
    parent_ids: list[bytes | None]
    own_ids: list[bytes | None]
    paths: np.ndarray
    words: np.ndarray
    rest: Block | None


def shared_turns(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The length of the longest common prefix of each sequence and the next."""
    most = np.minimum(sizes[:-1], sizes[1:])
    pair = np.repeat(np.arange(len(most)), most)
    at = np.arange(len(pair)) - np.repeat(np.cumsum(most) - most, most)
    differ = (data[starts[:-1][pair] + at] != data[starts[1:][pair] + at]).any(axis=1)
    shared = most.copy()
    np.minimum.at(shared, pair[differ], at[differ])
    return shared


def prefix_ids(path: bytes, depths: Iterable[int]) -> dict[int, bytes]:
    """A 128-bit name for the node at each depth of a path."""
    digest, done, found = hashlib.blake2b(digest_size=16), 0, {}
    for depth in sorted(set(depths)):
        digest.update(path[done * SYMBOL_BYTES : depth * SYMBOL_BYTES])
        done, found[depth] = depth, digest.copy().digest()
    return found


def grow(paths: list[bytes], path_of: np.ndarray, nodes: np.ndarray, edges: np.ndarray, whole: bool) -> Grown:
    """Merge neighbouring nodes, given the path each lies on and the depth shared with the next.

    ``whole`` says that nothing lies outside, so that all nodes get finished, up to the root.
    """
    data = np.frombuffer(b"".join(paths), ">u4").reshape(-1, SYMBOL_BYTES // 4)
    begins = np.cumsum([0] + [len(p) // SYMBOL_BYTES for p in paths])
    words = np.concatenate(([0], np.cumsum(data[:, -1], dtype=np.int64)))

    depth, members, smallest, children, leaves, saved, waiting, ends = (nodes[c].tolist() for c in NODE.names)
    path, last = path_of.tolist(), len(nodes) - 1
    group = list(range(len(nodes)))  # union-find over positions
    low, high, peak = group[:], group[:], group[:]  # the span of a component and its topmost node
    same: dict[int, int] = {}  # nodes that turned out to be another one
    finished: list[tuple[int, int, int]] = []  # node, depth and node above it
    left, right = [], []

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    def add(depth_: int, path_: int) -> int:
        for column, value in ((depth, depth_), (members, 0), (smallest, NOBODY), (children, 0), (leaves, 0), (saved, 0),
                              (waiting, False), (ends, b""), (path, path_)):
            column.append(value)
        return len(depth) - 1

    def attach(node: int, above: int, component: int) -> None:
        if not whole and low[component] == 0:
            left.append(node)
        elif not whole and high[component] == last:
            right.append(node)
        else:
            leaves[node] = leaves[node] or 1
            at = int(begins[path[node]])
            below = saved[node] + (members[node] - 1) * int(words[at + depth[node]] - words[at + depth[above]])
            finished.append((node, depth[above], above))
            members[above] += members[node]
            smallest[above] = min(smallest[above], smallest[node])
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += below

    for edge in np.argsort(-edges, kind="stable").tolist():
        at, a, b = int(edges[edge]), find(edge), find(edge + 1)
        one, two = peak[a], peak[b]
        if depth[one] == at == depth[two]:
            node = one
            same[two] = one
            members[one] += members[two]
            smallest[one] = min(smallest[one], smallest[two])
            children[one] += children[two]
            leaves[one] += leaves[two]
            saved[one] += saved[two]
            waiting[one] |= waiting[two]
            ends[one] = ends[one] or ends[two]
        else:
            node = one if depth[one] == at else two if depth[two] == at else add(at, path[one])
            if node != one:
                attach(one, node, a)
            if node != two:
                attach(two, node, b)
        if high[a] - low[a] < high[b] - low[b]:
            a, b = b, a
        group[b] = a
        low[a], high[a], peak[a] = min(low[a], low[b]), max(high[a], high[b]), node

    top = find(0)
    node = peak[top]
    if whole:
        if depth[node]:
            root = add(0, path[node])
            attach(node, root, top)
            node = root
        leaves[node] = leaves[node] or 1
        finished.append((node, -1, node))
    kept = [] if whole else [*left, node, *reversed(right)]

    def resolved(i: int) -> int:
        while i in same:
            i = same[i]
        return i

    above = [resolved(p) for _, _, p in finished]
    open_nodes = set(kept).intersection(above)
    for i in open_nodes:
        waiting[i] = True
    wanted: dict[int, set[int]] = {}
    named = open_nodes | {i for i, _, _ in finished if waiting[i] or ends[i] == SPLIT_ENDS}
    for i in named:
        wanted.setdefault(path[i], set()).add(depth[i])
    ids = {p: prefix_ids(paths[p], depths) for p, depths in wanted.items()}
    names = {i: ids[path[i]][depth[i]] for i in named}

    columns = depth, members, smallest, children, leaves, saved, waiting, ends

    def table(chosen: list[int]) -> np.ndarray:
        out = np.empty(len(chosen), NODE)
        for name, column in zip(NODE.names, columns):
            out[name] = [column[i] for i in chosen]
        return out

    done = [i for i, _, _ in finished]
    return Grown(
        nodes=table(done), top=np.array([d + 1 for _, d, _ in finished], np.int64),
        parent=np.array([-1 if p in open_nodes else smallest[p] for p in above], np.int64),
        parent_ids=[names[p] if p in open_nodes else None for p in above], own_ids=[names.get(i) for i in done],
        paths=begins[[path[i] for i in done]] if done else np.zeros(0, np.int64), words=words,
        rest=None if whole else Block(paths[0], paths[-1], len(left), table(kept)))


def grow_sequences(paths: list[bytes], members: np.ndarray, smallest: np.ndarray, ends: list[bytes]) -> Grown:
    """The forest of distinct sorted sequences, open to both sides."""
    sizes = np.array([len(p) // SYMBOL_BYTES for p in paths], np.int64)
    nodes = np.zeros(len(paths), NODE)
    nodes["depth"], nodes["members"], nodes["smallest"], nodes["ends"] = sizes, members, smallest, ends
    data = np.frombuffer(b"".join(paths), "<u8").reshape(-1, SYMBOL_BYTES // 8)
    return grow(paths, np.arange(len(paths)), nodes, shared_turns(data, np.cumsum(sizes) - sizes, sizes), False)


def merge_blocks(blocks: list[Block], whole: bool) -> Grown:
    """The forest of neighbouring blocks, from the nodes that each left open."""
    paths = [p for b in blocks for p in (b.first, b.last)]
    path_of = np.concatenate([np.where(np.arange(len(b.nodes)) <= b.turn, 2 * i, 2 * i + 1) for i, b in enumerate(blocks)])
    nodes = np.concatenate([b.nodes for b in blocks])
    # Within a block, one of two neighbours lies above the other.
    edges = np.minimum(nodes["depth"][:-1], nodes["depth"][1:])
    sizes = np.array([len(p) // SYMBOL_BYTES for p in paths], np.int64)
    data = np.frombuffer(b"".join(paths), "<u8").reshape(-1, SYMBOL_BYTES // 8)
    borders = np.cumsum([len(b.nodes) for b in blocks])[:-1] - 1
    edges[borders] = shared_turns(data, np.cumsum(sizes) - sizes, sizes)[1::2]
    return grow(paths, path_of, nodes, edges, whole)
