"""One copy of the ticks that serves lookups by fund and moneyness, by fund and expiry, and by time.

Rows are ordered along a space-filling curve: each of the four columns is cut
into ranges of about equal row counts, and the bits of these range numbers are
interleaved.  So a small row group covers a small range of every column, and
Parquet's statistics let a read skip most groups whichever columns it asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.plans.table import prepare_writes, sort_columns
from chainlake.schema import TABLE_COLUMNS

BITS = 5
GROUP_ROWS = 5_000
COLUMNS = ["time", "fund", "expiry_date", "basevol_moneyness"]
#: The column that gives each bit of a position, the highest first.  Time and fund come
#: first, as every lookup names one of them.
CURVE = ["time", "fund", "fund", "time", "fund", "fund", *["time", "expiry_date", "basevol_moneyness"] * 3]
SORTED_ORDER = ["fund", "expiry_date", "-time"]
INFINITE = float("inf")


def _number(column: str) -> Column:
    """A column as a number, for quantiles; NaN and infinite values are null."""
    if column == "time":
        return F.unix_micros("time").cast("double")
    if column == "expiry_date":
        return F.unix_date("expiry_date").cast("double")
    return F.when(F.abs(column) < F.lit(INFINITE), F.col(column).cast("double"))


def along_curve(ticks: DataFrame) -> DataFrame:
    """``ticks`` with ``position``, their place on the curve."""
    ranges = 1 << BITS
    numbers = [c for c in COLUMNS if c != "fund"]
    steps = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    bounds = ticks.agg(*[F.percentile_approx(_number(c), steps, 1000).alias(c) for c in numbers]).first()
    # Funds are ranked by name, one row each; a fund with many rows leaves a gap behind it.
    rows = ticks.groupBy("fund").agg(F.count(F.lit(1)).alias("rows"))
    by_name = Window.orderBy("fund")
    earlier = F.sum("rows").over(by_name) - F.col("rows")
    ranked = rows.select("fund", F.floor(ranges * earlier / F.sum("rows").over(Window.partitionBy())).alias("fund_range"))

    def range_of(column: str) -> Column:
        if column == "fund":
            return F.col("fund_range")
        cuts = F.array(*[F.lit(float(b)) for b in bounds[column] or []]).cast("array<double>")
        number = _number(column)
        return F.when(number.isNull(), ranges - 1).otherwise(F.size(F.filter(cuts, lambda cut: cut < number))).cast("long")

    named = ticks.join(ranked, "fund").select(*ticks.columns, *[range_of(c).alias(f"range_{c}") for c in COLUMNS])
    bits = [f"shiftleft(shiftright(range_{c}, {BITS - 1 - CURVE[:i].count(c)}) & 1L, {len(CURVE) - 1 - i})" for i, c in enumerate(CURVE)]
    return named.withColumn("position", F.expr(" | ".join(bits))).select(*ticks.columns, "position")


def write_shared(ticks: DataFrame, path: str, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Write ``ticks`` along the curve in row groups of ``group_rows``; returns a reader with each row's ``block``."""
    spark = ticks.sparkSession
    prepare_writes(spark)
    order = [F.col("position"), *sort_columns(SORTED_ORDER)]
    along_curve(ticks).repartitionByRange(*order).sortWithinPartitions(*order).select(*TABLE_COLUMNS).write.option(
        "parquet.block.row.count.limit", group_rows).parquet(path)
    block = F.struct(F.col("_metadata.file_path").alias("part"), F.expr(f"_metadata.row_index DIV {group_rows}").alias("number"))
    return spark.read.schema(ticks.select(*TABLE_COLUMNS).schema).parquet(path).select(*TABLE_COLUMNS, block.alias("block"))


def in_sorted_blocks(ticks: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``ticks`` with the ``block`` each would lie in if they were sorted by fund, expiry and time instead."""
    order = sort_columns(SORTED_ORDER)
    # The identifier counts rows within a partition in its lower 33 bits.
    numbered = ticks.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id())
    block = F.struct(F.shiftright("id", 33).alias("part"), F.expr(f"(id & {(1 << 33) - 1}) DIV {group_rows}").alias("number"))
    return numbered.withColumn("block", block).drop("id")


def _reads(rows: DataFrame, lookups: DataFrame, instants: DataFrame) -> DataFrame:
    """``kind, blocks, blocks_read``: blocks that the smallest and largest values in them don't rule out, over all lookups."""
    moneyness = F.col("basevol_moneyness")
    blocks = rows.groupBy("block").agg(
        *[agg(c).alias(f"{name}_{c}") for c in ("fund", "expiry_date", "time") for name, agg in (("min", F.min), ("max", F.max))],
        F.min(moneyness).alias("min_moneyness"), F.max(moneyness).alias("max_moneyness"))
    # The ends of a block are instants of the table themselves, so their ranks tell how many lie between.
    at = blocks.join(instants.withColumnRenamed("time", "min_time").withColumnRenamed("rank", "low"), "min_time").join(
        instants.withColumnRenamed("time", "max_time").withColumnRenamed("rank", "high"), "max_time")
    by_time = at.agg(F.lit("time").alias("kind"), F.count(F.lit(1)).alias("blocks"), F.sum(F.col("high") - F.col("low") + 1).alias("blocks_read"))

    funds = lookups.select("fund", "fund_rank")
    spans = blocks.join(funds.toDF("min_fund", "low"), "min_fund").join(funds.toDF("max_fund", "high"), "max_fund")
    pairs = spans.withColumn("fund_rank", F.explode(F.sequence("low", "high"))).join(lookups, "fund_rank")
    # Parquet keeps no range for a group with a NaN.
    hit = "isnan(max_moneyness) OR (k <= max_moneyness AND k + 1 > min_moneyness)"
    found = pairs.agg(
        F.count_distinct("block").alias("blocks"),
        F.sum(F.expr(f"size(filter(levels, k -> {hit}))")).alias("moneyness"),
        F.sum(F.expr("size(filter(expiries, e -> e BETWEEN min_expiry_date AND max_expiry_date))")).alias("expiry"))
    by_fund = found.select("blocks", F.expr("stack(2, 'moneyness', moneyness, 'expiry', expiry) AS (kind, blocks_read)")).select("kind", "blocks", "blocks_read")
    return by_fund.union(by_time)


def lookup_costs(copy: DataFrame, sorted_copy: DataFrame) -> DataFrame:
    """Per kind of lookup, how many there are, the rows they find and the blocks each copy makes them read.

    A lookup asks for one fund and a whole number of moneyness, for one fund and
    expiry, or for one instant; every one that finds a row counts.  ``copy`` and
    ``sorted_copy`` hold the same ticks with the ``block`` each lies in.
    """
    level = F.when(F.abs("basevol_moneyness") < F.lit(INFINITE), F.floor(F.col("basevol_moneyness").cast("double")))
    lookups = copy.groupBy("fund").agg(
        F.collect_set(level).alias("levels"), F.collect_set("expiry_date").alias("expiries"), F.count(level).alias("with_level"), F.count(F.lit(1)).alias("rows"))
    lookups = lookups.withColumn("fund_rank", F.row_number().over(Window.orderBy("fund")))
    instants = copy.select("time").distinct().withColumn("rank", F.row_number().over(Window.orderBy("time")))
    totals = lookups.agg(F.sum(F.size("levels")).alias("a"), F.sum("with_level").alias("b"), F.sum(F.size("expiries")).alias("c"), F.sum("rows").alias("d"))
    counts = totals.crossJoin(instants.agg(F.count(F.lit(1)).alias("e"))).select(
        F.expr("stack(3, 'moneyness', a, b, 'expiry', c, d, 'time', e, d) AS (kind, lookups, matching_rows)"))
    own, other = _reads(copy, lookups, instants), _reads(sorted_copy, lookups, instants)
    return counts.join(own, "kind").join(other.select("kind", F.col("blocks_read").alias("sorted_blocks_read")), "kind").select(
        "kind", "lookups", "matching_rows", "blocks", "blocks_read", "sorted_blocks_read")
