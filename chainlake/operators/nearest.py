"""Nearest earlier and later marks of each row in time, without sorting a whole key in one task.

Time is cut into buckets.  Marks are first reduced to the earliest and latest
of each key and bucket, before the shuffle.  These few rows are carried over
empty buckets, into those that hold rows to match.  Then every key and bucket is
a sort of its own, so a key that holds most rows is spread over its buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlake.functions.timecols import floor_to_width, interval_micros


def with_nearest(rows: DataFrame, marks: DataFrame, keys: Sequence[str], time: str = "time", width="1 day",
                 later: bool = True) -> DataFrame:
    """``rows`` with the structs ``before`` and ``after``: the latest mark at or before ``time`` and the earliest at or after it.

    ``marks`` hold ``keys`` and ``time``, one row at most per pair, and any other
    columns; a struct holds ``time`` and these, and is null where no mark lies on
    that side.  Keys match when equal and not null.  ``width`` should hold enough
    time for many marks, yet far less than the whole span.  ``later=False``
    leaves out ``after`` and the sort that it takes.
    """
    keys = list(keys)
    bucket = floor_to_width(time, interval_micros(width)).alias("_bucket")
    mark = F.struct(time, *[c for c in marks.columns if c != time and c not in keys]).alias("_mark")
    marked = marks.where(F.col(time).isNotNull()).select(*keys, bucket, F.col(time).alias("_at"), mark)
    asked = rows.select(*keys, bucket, F.col(time).alias("_at"), F.struct(*rows.columns).alias("_row"))

    ends = marked.groupBy(*keys, "_bucket").agg(F.min_by("_mark", "_at").alias("first"), F.max_by("_mark", "_at").alias("last"))
    places = ends.withColumn("wanted", F.lit(0)).unionByName(
        asked.select(*keys, "_bucket").distinct().withColumn("wanted", F.lit(1)), allowMissingColumns=True)
    places = places.groupBy(*keys, "_bucket").agg(F.max("wanted").alias("wanted"), F.max("first").alias("first"), F.max("last").alias("last"))
    forward, back = Window.partitionBy(*keys).orderBy("_bucket"), Window.partitionBy(*keys).orderBy(F.desc("_bucket"))
    others = (Window.unboundedPreceding, -1)
    carried = places.withColumn("_before", F.last("last", ignorenulls=True).over(forward.rowsBetween(*others)))
    if later:
        carried = carried.withColumn("_after", F.last("first", ignorenulls=True).over(back.rowsBetween(*others)))
    # What is carried in comes before (or after) all else in the bucket.
    carried = carried.where("wanted = 1").drop("wanted", "first", "last")

    own = marked.select(*keys, "_bucket", "_at", F.col("_mark").alias("_before"), *([F.col("_mark").alias("_after")] if later else []))
    # Buckets without a row to match only pass their ends on.
    timeline = asked.unionByName(own, allowMissingColumns=True)
    up_to_now = (Window.unboundedPreceding, Window.currentRow)
    within = Window.partitionBy(*keys, "_bucket")
    found = timeline.withColumn("_near", F.last("_before", ignorenulls=True).over(within.orderBy("_at").rangeBetween(*up_to_now)))
    if later:
        found = found.withColumn("_next", F.last("_after", ignorenulls=True).over(within.orderBy(F.desc("_at")).rangeBetween(*up_to_now)))
    matched = found.where("_row IS NOT NULL").drop("_before", "_after").join(carried, [*keys, "_bucket"], "left")
    out = matched.select("_row.*", F.coalesce("_near", "_before").alias("before"), *([F.coalesce("_next", "_after").alias("after")] if later else []))
    return out
