"""Nearest marks in time against a plain search.  All rows are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from chainlake.operators.nearest import with_nearest

START = dt.datetime(2026, 1, 1)


def at(hours):
    return START + dt.timedelta(hours=hours)


@pytest.fixture(scope="module")
def tables():
    """One fund holds most rows; others have marks on one side only, or none."""
    rng = random.Random(4)
    marks = {(f, rng.randrange(lo, hi)) for f, lo, hi, n in (("big", 0, 900, 150), ("late", 500, 900, 5), ("early", 0, 50, 5)) for _ in range(n)}
    rows = [(i, rng.choice(["big"] * 8 + ["late", "early", "unmarked", None]), rng.choice([None] + [rng.randrange(-50, 950)] * 30)) for i in range(800)]
    return rows, marks


@pytest.mark.parametrize("width", ["1 hour", "1 day", "60 days"])
def test_nearest_marks_equal_a_plain_search(spark, tables, width):
    rows, marks = tables
    left = spark.createDataFrame([(i, f, None if t is None else at(t)) for i, f, t in rows], "id int, fund string, time timestamp")
    right = spark.createDataFrame([(at(t), f, f"{f}{t}", None) for f, t in marks] + [(None, "big", "never", None)],
                                  "time timestamp, fund string, name string, nothing int")
    expected = {}
    for i, f, t in rows:
        before = [m for g, m in marks if g == f and t is not None and m <= t]
        after = [m for g, m in marks if g == f and t is not None and m >= t]
        expected[i] = (f"{f}{max(before)}" if before else None, f"{f}{min(after)}" if after else None)
    found = with_nearest(left, right, ["fund"], width=width)
    assert found.columns == ["id", "fund", "time", "before", "after"]
    assert {r.id: (r.before and r.before.name, r.after and r.after.name) for r in found.collect()} == expected
    only = with_nearest(left, right, ["fund"], width=width, later=False)
    assert {r.id: r.before and r.before.name for r in only.collect()} == {i: b for i, (b, _) in expected.items()}


def test_a_dominant_key_is_spread_over_its_buckets(spark):
    """All rows of one fund: no task sorts more than a small part of them."""
    rows = spark.range(40_000).select(F.lit("only").alias("fund"), F.timestamp_seconds(F.col("id") * 600).alias("time"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = with_nearest(rows.withColumn("id", F.lit(1)), rows, ["fund"])
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(sizes) == 40_000 and max(sizes) < 10_000
