"""Loading corrected deliveries by fund and UTC day, touching only what really changed.

A slice is compared by a digest of its rows that doesn't depend on their order:
their number and the sums of two 64-bit hashes.  Repeats count.  NaN equals NaN
and 0 equals -0, as in Spark's own comparisons.  Rows are paired one to one
only in slices whose digests differ, by both hashes, so that no whole row is
shuffled for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.functions.timecols import utc_date
from chainlake.operators.conform import VALID_LATE_SQL, VALID_PRICING_SQL
from chainlake.plans.refresh import RollupStore, rollup_columns, rollup_of
from chainlake.plans.table import TickTable
from chainlake.schema import TABLE_COLUMNS

SLICE = ["fund", "day"]
_HALF = (1 << 32) - 1


def row_hashes() -> list[Column]:
    """Two 64-bit hashes of a whole tick; together they tell different ticks apart."""
    return [F.xxhash64(*TABLE_COLUMNS), F.xxhash64(F.lit(1), *TABLE_COLUMNS)]


def slice_digests(ticks: DataFrame) -> DataFrame:
    """``fund, day, rows, digest``; the halves of each hash are summed apart, which can't overflow below 2**31 rows."""
    halves = [half for h in row_hashes() for half in (F.shiftright(h, 32), h.bitwiseAND(F.lit(_HALF)))]
    sums = [F.sum(half).alias(f"sum{i}") for i, half in enumerate(halves)]
    found = ticks.groupBy("fund", utc_date("time").alias("day")).agg(F.count(F.lit(1)).alias("rows"), *sums)
    return found.select(*SLICE, "rows", F.struct("rows", *[f"sum{i}" for i in range(len(halves))]).alias("digest"))


def compare_slices(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per delivered slice, whether it is new, differs from the stored one or equals it, and by how many rows."""
    old = slice_digests(stored).select(*SLICE, F.col("rows").alias("stored_rows"), F.col("digest").alias("old"))
    slices = slice_digests(delivered).join(old, SLICE, "left").withColumn(
        "action", F.when(F.col("old").isNull(), "added").when(F.col("old") == F.col("digest"), "unchanged").otherwise("replaced"))
    replaced = slices.where("action = 'replaced'").select(*SLICE)
    hashed = ["fund", utc_date("time").alias("day"), *[h.alias(f"hash{i}") for i, h in enumerate(row_hashes())]]
    signed = delivered.select(*hashed, F.lit(1).alias("sign")).union(stored.select(*hashed, F.lit(-1)))
    surplus = signed.join(replaced, SLICE, "left_semi").groupBy(*SLICE, "hash0", "hash1").agg(F.sum("sign").alias("n"))
    moved = surplus.groupBy(*SLICE).agg(F.sum(F.greatest("n", F.lit(0))).alias("more"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("less"))
    zero = F.lit(0).cast("long")
    return slices.join(moved, SLICE, "left").select(
        *SLICE, "action", F.coalesce("stored_rows", zero).alias("stored_rows"), F.col("rows").alias("delivered_rows"),
        F.when(F.col("action") == "added", F.col("rows")).otherwise(F.coalesce("more", zero)).alias("added_rows"), F.coalesce("less", zero).alias("removed_rows"))


def load_changed_slices(table: TickTable, delivered: DataFrame, stores: Sequence[RollupStore], report_path: str) -> DataFrame:
    """Replace the slices of ``table`` that differ from the delivered ones, and their rows in the rollup ``stores``.

    ``delivered`` is read several times and should be a stored table.  Nothing
    is written for slices that are equal.  The comparison is kept at
    ``report_path`` and returned (see :func:`compare_slices`).
    """
    spark = table.spark
    days = [r[0] for r in delivered.select(utc_date("time")).distinct().collect()]
    stored = table.read(with_layout_columns=True).where(F.col("day").isin(days)).select(*TABLE_COLUMNS)
    report = compare_slices(stored, delivered)
    report.write.parquet(report_path)
    report = spark.read.schema(report.schema).parquet(report_path)

    changed = report.where("action <> 'unchanged'").select(*SLICE)
    changed_days = [r[0] for r in changed.select("day").distinct().collect()]
    if not changed_days:
        return report
    rows = delivered.withColumn("day", utc_date("time")).join(changed, SLICE, "left_semi").select(*TABLE_COLUMNS)
    table.load_days(rows)
    for store in stores:
        kept = store.read(changed_days).withColumn("day", utc_date(store.instant)).join(changed, SLICE, "left_anti")
        # Every changed day keeps a row at least, so no partition has to be emptied.
        store.write_days(kept.select(*rollup_columns(store.kind)).unionByName(rollup_of(store.kind, rows)), [])
    return report


#: All distinct ticks of both tables compared with those of ``pricing_ticks``, as DuckDB SQL.
RELOAD_CHANGED_SLICES_SQL = f"""
WITH s AS (SELECT *, count(*) AS stored FROM ({VALID_PRICING_SQL}) GROUP BY ALL),
d AS (SELECT *, 1 AS delivered FROM (({VALID_PRICING_SQL}) UNION ({VALID_LATE_SQL}))),
b AS (SELECT fund, CAST(time AS DATE) AS day, sum(stored)::BIGINT AS stored_rows, sum(delivered)::BIGINT AS delivered_rows,
             sum(greatest(delivered - stored, 0))::BIGINT AS added_rows, sum(greatest(stored - delivered, 0))::BIGINT AS removed_rows
      FROM (SELECT fund, time, coalesce(stored, 0) AS stored, coalesce(delivered, 0) AS delivered
            FROM s FULL JOIN d USING ({", ".join(TABLE_COLUMNS)})) GROUP BY ALL)
SELECT fund, day, CASE WHEN stored_rows = 0 THEN 'added' WHEN added_rows + removed_rows = 0 THEN 'unchanged' ELSE 'replaced' END AS action,
       stored_rows, delivered_rows, added_rows, removed_rows FROM b
"""
