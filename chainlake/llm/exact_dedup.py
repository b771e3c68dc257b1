"""Exact deduplication of texts with an extendible-hash index.

1. Each task hashes its normalised texts and groups equal ones.  Only the first
   text of a group goes on, so a text that fills a third of the table arrives
   once per task.
2. The directory of the index starts with one bucket.  While a bucket holds
   more than ``BUCKET_BYTES``, it is split by one more bit of the hash; when
   its bits are used up, the directory doubles.
3. Each bucket is a range of hashes owned by one task, which reads its texts in
   hash order, chains different texts with equal hashes and compares bytes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.llm.batches import Batches, slices
from chainlake.llm.workspace import Workspace

BUCKET_BYTES = 1 << 20
#: The directory has at most 2 ** 16 entries; beyond that, buckets grow.  Owner tasks stream them.
MAX_DEPTH = 16
KNOWN_BYTES = 32 << 20
_SPACES = (b" ", b"\t", b"\n", b"\v", b"\f", b"\r")


def normalised(text: str | None) -> bytes:
    """Every run of ASCII white space becomes one space."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return b" " if data else b""
    return b" " * (data[:1] in _SPACES) + b" ".join(words) + b" " * (data[-1:] in _SPACES)


def _entries(batches: Batches) -> Batches:
    """A row per document with the leader of its group in this task; leaders carry the text.

    Texts are compared with those remembered, up to ``KNOWN_BYTES``; others lead groups of their own.
    """
    known: dict[bytes, tuple[int, str]] = {}
    room, number = KNOWN_BYTES, TaskContext.get().partitionId() << 40
    for batch in slices(batches):
        rows = []
        for doc_id, text in zip(batch.doc_id, batch.text):
            number += 1
            data = normalised(text)
            if data in known:
                leader, digest = known[data]
                rows.append((doc_id, number, leader, digest, None, None))
                continue
            digest = hashlib.sha256(data).hexdigest()
            if len(data) + 200 <= room:
                room -= len(data) + 200
                known[data] = number, digest
            rows.append((doc_id, number, number, digest, xxhash.xxh3_64_intdigest(data) >> 1, data))
        # As objects: pandas turns integers beside a missing value into floats, which can't hold 64 bits.
        yield pd.DataFrame(rows, columns=["doc_id", "number", "leader", "text_sha256", "hash", "data"], dtype=object)


def directory(sizes: np.ndarray, bucket_bytes: int = BUCKET_BYTES) -> np.ndarray:
    """The bucket of every hash prefix, given the bytes under each of the ``2 ** depth`` prefixes."""
    most = len(sizes).bit_length() - 1
    below = np.concatenate(([0], np.cumsum(sizes)))
    entries, depths = np.zeros(1, np.int64), [0]
    starts = [0]
    bucket = 0
    while bucket < len(depths):
        width = len(sizes) >> depths[bucket]
        if depths[bucket] == most or below[starts[bucket] + width] - below[starts[bucket]] <= bucket_bytes:
            bucket += 1
            continue
        if 1 << depths[bucket] == len(entries):
            entries = np.repeat(entries, 2)
        depths[bucket] += 1
        depths.append(depths[bucket])
        starts.append(starts[bucket] + width // 2)
        scale = len(sizes) // len(entries)
        entries[starts[-1] // scale : (starts[-1] + width // 2) // scale] = len(depths) - 1
    return np.repeat(entries, len(sizes) // len(entries))


def _owners(batches: Batches) -> Batches:
    """Read leaders in hash order; equal texts get the first leader as their root."""
    current, chain = None, []
    for batch in slices(batches):
        roots = []
        for key, leader, data in zip(batch["hash"], batch.leader, batch.data):
            if key != current:
                current, chain = key, []
            root = next((r for r, known in chain if known == data), None)
            if root is None:
                root = leader
                chain.append((leader, data))
            roots.append(root)
        yield pd.DataFrame({"leader": batch.leader, "root": roots})


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are the same after every run of ASCII white space
    is replaced by one space; null counts as empty.  The row with the smallest
    doc_id stays (rows without one come last), and of exact repeats just one.
    Other columns are ignored, and an empty table gives an empty result.
    """
    spark = documents.sparkSession
    work = Workspace(spark, "exact-dedup")
    # Ids travel as text, which stays exact beside a missing one.
    entries = work.save("entries", documents.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        _entries, "doc_id string, number long, leader long, text_sha256 string, hash long, data binary",
    ).withColumn("doc_id", F.col("doc_id").cast("long")))
    leaders = entries.where("data IS NOT NULL").withColumn("prefix", F.shiftright("hash", 63 - MAX_DEPTH))
    sizes = np.zeros(1 << MAX_DEPTH, np.int64)
    for row in leaders.groupBy("prefix").agg(F.sum(F.length("data") + 50).alias("bytes")).toLocalIterator():
        sizes[row.prefix] = row.bytes
    buckets = pd.DataFrame({"prefix": np.arange(len(sizes)), "bucket": directory(sizes)})[sizes > 0]
    # One row per directory entry in use, 2 ** MAX_DEPTH at most.
    placed = leaders.join(F.broadcast(spark.createDataFrame(buckets, "prefix long, bucket long")), "prefix")
    index = placed.select("bucket", "hash", "leader", "data").repartition("bucket").sortWithinPartitions("hash", "leader")
    roots = work.save("roots", index.mapInPandas(_owners, "leader long, root long"))

    rows = entries.select("doc_id", "number", "leader", "text_sha256").join(roots, "leader")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "number")
    groups = rows.groupBy("root").agg(F.count("*").alias("group_size"), F.min(order).alias("first"))
    return rows.join(groups, "root").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("number") == F.col("first.number")).alias("kept"), "text_sha256")
