"""How text filters interact: what each removes in every order they can be applied in.

Documents are first counted by the set of filters they fail, so that the audit
works on at most ``2 ** filters`` cells per part.  A recursive query then
extends each sequence of filters by every unused one, carries the bits of those
applied, and tells for each cell whether the new filter keeps its documents,
removes them or would have if they were still there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.llm.workspace import Workspace

#: In the order of their bits: few words, repeated words, capitals, signs, repeated text.
FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
SIGNS = b"#$%&*|"
REPEATED = 16
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))

#: Every recursion level adds one filter.  The rows are the same for any data: masks times sequences.
STEPS_SQL = """
WITH RECURSIVE steps (prefix, letter, bit, applied, mask) AS (
  SELECT '', '', 0, 0, CAST(id AS INT) FROM range({masks})
  UNION ALL
  SELECT concat(s.prefix, m.letter), m.letter, m.bit, s.applied | s.bit, s.mask
  FROM steps s JOIN {moves} m ON m.applied = s.applied | s.bit
)
SELECT prefix, letter, mask,
       mask & (applied | bit) = 0 AS kept,
       mask & applied = 0 AND mask & bit <> 0 AS removed,
       mask & applied <> 0 AND mask & bit <> 0 AS redundant,
       mask = bit AS only_this
FROM steps WHERE prefix <> ''
"""


def failed_filters(data: bytes, characters: int) -> int:
    """The bits of the first four filters that a text fails, given its UTF-8 bytes and number of code points."""
    words = data.split()
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    return ((len(words) < LEAST_WORDS)
            | (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MOST_CAPITALS_PERCENT * characters) << 2
            | (len(data) != len(data.translate(None, SIGNS))) << 3)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        failed, digests = [], []
        for value in batch["text"]:
            text = value.as_py() or ""
            data = text.encode()
            failed.append(failed_filters(data, len(text)))
            digests.append(hashlib.sha256(data).digest())
        yield pa.record_batch([batch["doc_id"], batch["part"], pa.array(failed, pa.int32()), pa.array(digests, pa.binary())],
                              ["doc_id", "part", "failed", "digest"])


def count_failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, documents, good, toxic``: documents of each source by the set of filters they fail.

    ``part`` is the source, with null as the empty string.  A null text is
    empty.  Of equal texts in the whole table, all but the one with the
    smallest doc_id fail the last filter; rows without a doc_id come last, and
    of exact repeats one passes.  ``good`` and ``toxic`` count documents with
    ``quality`` or ``toxic`` 1 in any of their rows in ``labels``.
    """
    work = Workspace(documents.sparkSession, "filter-audit")
    judged = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text").mapInArrow(
        _judge, "doc_id long, part string, failed int, digest binary")
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("int(quality <=> 1)")).alias("good"), F.max(F.expr("int(toxic <=> 1)")).alias("toxic"))
    judged = work.save("judged", judged.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"]))

    # All count as repeated at first; then the first document of each text moves to the cell without that bit.
    # Minima are taken before the shuffle, so a text that fills the table arrives once per task.
    first = judged.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "part", "failed", "good", "toxic")).alias("f"))
    first = first.select("f.part", "f.failed", "f.good", "f.toxic")
    moved = first.withColumn("move", F.explode(F.expr(f"array(struct({REPEATED} AS bit, -1L AS n), struct(0 AS bit, 1L AS n))")))
    rows = judged.select("part", (F.col("failed") + REPEATED).alias("mask"), "good", "toxic", F.lit(1).cast("long").alias("n")).union(
        moved.select("part", F.col("failed") + F.col("move.bit"), "good", "toxic", "move.n"))
    return rows.groupBy("part", "mask").agg(
        F.sum("n").alias("documents"), F.sum(F.expr("n * good")).alias("good"), F.sum(F.expr("n * toxic")).alias("toxic"))


def audit_orders(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of all filters and step in it.

    ``cells(part, mask, documents, good, toxic)`` counts documents by the bits of
    the filters they fail; ``filters`` names a letter for each bit, six at most.
    ``kept`` documents are left after the step and ``removed`` ones go in it;
    ``redundant`` ones fail its filter but had gone before; ``unique_fails``
    fail no other filter.  ``good_lost`` and ``toxic_lost`` count removed ones,
    and ``shapley`` sums what the filter removes over all orders.
    """
    if not 1 <= len(filters) <= 6:
        raise ValueError("an audit takes one to six filters")
    spark = cells.sparkSession
    moves = [(applied, letter, 1 << i) for applied in range(1 << len(filters)) for i, letter in enumerate(filters) if not applied >> i & 1]
    moves = spark.createDataFrame(moves, "applied int, letter string, bit int")
    steps = Workspace(spark, "filter-orders").save("steps", spark.sql(STEPS_SQL, masks=1 << len(filters), moves=moves))

    def total(condition: str, column: str = "documents"):
        return F.sum(F.expr(f"IF({condition}, {column}, 0L)"))

    metrics = cells.join(steps, "mask").groupBy("part", "prefix", "letter").agg(
        total("kept").alias("kept"), total("removed").alias("removed"), total("redundant").alias("redundant"),
        total("only_this").alias("unique_fails"), total("removed", "good").alias("good_lost"), total("removed", "toxic").alias("toxic_lost"))
    # Each sequence begins as many orders as its unused filters have.
    shares = metrics.groupBy("part", "letter").agg(
        F.sum(F.expr(f"removed * factorial({len(filters)} - length(prefix))")).alias("shapley"))
    orders = steps.where(F.length("prefix") == len(filters)).select(F.col("prefix").alias("filter_order")).distinct()
    orders = orders.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters))))).withColumn("prefix", F.expr("left(filter_order, step)"))
    return metrics.join(shares, ["part", "letter"]).join(orders, "prefix").select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
