"""Stored summaries of each fund's volatility per day, merged to quantiles over any range of days.

A summary holds the values at ``POINTS`` evenly spaced ranks of a day, each
standing for an equal share of its rows.  Merging days adds no error: the share
of rows below any value is off by at most half a point and the accuracy of
``percentile_approx``, 0.4 % together, however many days are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.functions.timecols import DAY_MICROS, utc_date, utc_day_start
from chainlake.plans.table import prepare_writes

#: Odd, so that the one in the middle is the day's median.
POINTS = 129
ACCURACY = 10_000


def daily_summaries(ticks: DataFrame) -> DataFrame:
    """``fund, bucket, rows, points`` of the finite volatilities of each fund and UTC day."""
    finite = ticks.where(F.abs("volatility") < F.lit(float("inf")))  # NaN compares as the largest
    ranks = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    return finite.groupBy("fund", utc_day_start("time").alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.percentile_approx("volatility", ranks, ACCURACY).alias("points"))


def store_summaries(spark: SparkSession, ticks: DataFrame, path: str) -> DataFrame:
    """Write the summaries of all days in ``ticks``, a partition per day; other stored days stay."""
    prepare_writes(spark)
    daily_summaries(ticks).withColumn("day", utc_date("bucket")).hint("rebalance", "day").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    return spark.read.schema("fund string, bucket timestamp, rows long, points array<float>").parquet(path)


def trailing_quantiles(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Quantiles of volatility over each day with a summary and the ``days - 1`` calendar days before it."""
    own = summaries.select("fund", "bucket", F.get("points", F.lit(POINTS // 2)).alias("day_p50"))
    ahead = summaries.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))).withColumn(
        "bucket", F.timestamp_micros(F.unix_micros("bucket") + F.col("later").cast("long") * DAY_MICROS))
    points = ahead.join(own.select("fund", "bucket"), ["fund", "bucket"], "left_semi").select(
        "fund", "bucket", "rows", F.posexplode("points").alias("at", "value"))
    # Each point weighs as many rows as its day has; the points of a day are equally many.
    quantiles = F.percentile("value", F.array(F.lit(0.05), F.lit(0.5), F.lit(0.95)), F.col("rows")).alias("q")
    merged = points.groupBy("fund", "bucket").agg(F.sum(F.when(F.col("at") == 0, F.col("rows"))).alias("observations"), quantiles)
    return merged.join(own, ["fund", "bucket"]).select(
        "fund", "bucket", "observations", "day_p50", *[F.col("q")[i].cast("float").alias(name) for i, name in enumerate(("p05", "p50", "p95"))])
