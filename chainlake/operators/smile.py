"""Least-squares volatility smiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlake.schema import CONTRACT_COLUMNS, EXPIRY_KEY

SMILE_KEY = ["fund", "time", "expiry_date", "expiry_time", "expiry_cycle"]
LEAST_LEVELS = 4


def volatility_smile_fit(ticks: DataFrame) -> DataFrame:
    """A parabola through the volatilities of each expiry of each snapshot, over strike moneyness.

    Rows with a NaN or infinite value in either are left out.  Repeated rows of
    a contract make one point of their largest values.  A smile needs four
    different moneyness values.  ``level``, ``skew`` and ``curvature`` are its
    value, slope and quadratic term at ``center``, the mean moneyness.
    """
    finite = [F.abs(c) < F.lit(float("inf")) for c in ("strike_moneyness", "volatility")]  # NaN compares as the largest
    points = ticks.where(finite[0] & finite[1]).groupBy(*EXPIRY_KEY, *[c for c in CONTRACT_COLUMNS if c not in EXPIRY_KEY]).agg(
        F.max("strike_moneyness").cast("double").alias("x"), F.max("volatility").cast("double").alias("y"))
    # All sums run over one smile.  Both axes are centred first, which keeps them exact enough.
    smile = Window.partitionBy(*SMILE_KEY)
    z, v = F.col("z"), F.col("v")
    points = points.withColumn("center", F.avg("x").over(smile)).withColumn("mean", F.avg("y").over(smile))
    points = points.withColumn("z", F.col("x") - F.col("center")).withColumn("v", F.col("y") - F.col("mean"))
    sums = {"n": F.count("z"), "s2": F.sum(z * z), "s3": F.sum(z * z * z), "s4": F.sum(z * z * z * z), "t1": F.sum(z * v),
            "t2": F.sum(z * z * v), "levels": F.collect_set("x")}
    points = points.select("*", *[total.over(smile).alias(name) for name, total in sums.items()]).where(F.size("levels") >= LEAST_LEVELS)
    curvature = F.expr("(t2 - s3 * t1 / s2) / (s4 - s2 * s2 / n - s3 * s3 / s2)")
    fitted = points.withColumn("curvature", curvature).withColumn("skew", F.expr("(t1 - s3 * curvature) / s2")).withColumn(
        "offset", F.expr("-s2 * curvature / n"))
    miss = F.expr("v - offset - skew * z - curvature * z * z")
    return fitted.groupBy(*SMILE_KEY).agg(
        F.count(F.lit(1)).alias("points"), F.first("center").alias("center"), F.first(F.expr("mean + offset")).alias("level"),
        F.first("skew").alias("skew"), F.first("curvature").alias("curvature"), F.sqrt(F.avg(miss * miss)).alias("rmse"))
