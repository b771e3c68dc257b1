"""Mixing document sources to target weights by Pareto order sampling.

Each source gets a target number of words.  Every document of the source gets
an expected number of copies that depends on its length, scaled so that the
expected words meet the target.  The whole part of that number is taken for
certain.  For the fractional part ``p``, documents are ranked by their random
odds divided by their inclusion odds, ``(u / (1 - u)) / (p / (1 - p))``, and
taken from the smallest rank upward until the source's words are reached.

The cut in that order is found by narrowing the rank range with grouped sums,
so no source is ever sorted or gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.llm.workspace import Workspace

WORD = r"[^\x20\x09-\x0D]+"
RANK_BITS, DIGIT_BITS = 48, 12


def allocate(sizes: dict[str | None, int], weights: Sequence[float], share: float, most_copies: float) -> dict[str | None, float]:
    """Target words per source: ``share`` of all words, split by weight.

    Weights go to the sources by code point (null last) and repeat.  No target
    exceeds ``most_copies`` times its source; what is cut off is split again
    among the other sources by their weights.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, full = share * sum(sizes.values()), {}
    while True:
        open_sources = [s for s in order if s not in full]
        total = sum(weight[s] for s in open_sources)
        over = [s for s in open_sources if left * weight[s] / total > most_copies * sizes[s]]
        if not over:
            return full | {s: left * weight[s] / total for s in open_sources}
        for s in over:
            full[s] = most_copies * sizes[s]
        left = share * sum(sizes.values()) - sum(full.values())


def copy_rates(words: dict[int, int], target: float, most_copies: int) -> dict[int, float]:
    """Expected copies per length level, in proportion to the level and at most ``most_copies``.

    ``words`` holds the words of each level; the rates times the words add up to ``target``.
    """
    capped: set[int] = set()
    while True:
        base = sum(level * n for level, n in words.items() if level not in capped)
        left = target - most_copies * sum(words[level] for level in capped)
        scale = left / base if base else 0.0
        over = {level for level in words if level not in capped and scale * level > most_copies}
        if not over:
            return {level: float(most_copies) if level in capped else max(scale * level, 0.0) for level in words}
        capped |= over


def length_level(size: Column) -> Column:
    """1 for a single word and one more per doubling: longer documents are preferred slightly."""
    return F.floor(F.log2(size.cast("double"))).cast("int") + 1


def mix(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
        most_copies: int = 2, seed: int = 17) -> DataFrame:
    """``documents`` with ``size, source_size, target, copies`` added.

    ``copies`` is how often the mix takes the document (0 to ``most_copies``).
    Documents without words have size 0 and are never taken.  A null source is
    a source of its own.  Rows that repeat exactly (doc_id and text) are taken
    alike.  Input columns with the names of the added ones are replaced.  The
    same input gives the same mix in every run.

    Sources are configuration-sized: their totals are handled on the driver.
    """
    spark = documents.sparkSession
    work = Workspace(spark, "mixing")
    documents = documents.drop("size", "source_size", "target", "copies")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    chance = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = documents.select("*", size.alias("size"), chance.alias("_chance"))
    slim = work.save("sizes", keyed.select("source", "size", "_chance"))

    found = slim.groupBy("source", F.when(F.col("size") > 0, length_level(F.col("size"))).alias("level")).agg(
        F.sum("size").alias("words")).collect()
    sizes: dict[str | None, int] = {}
    levels: dict[str | None, dict[int, int]] = {}
    for row in found:
        sizes[row.source] = sizes.get(row.source, 0) + row.words
        if row.level is not None:
            levels.setdefault(row.source, {})[row.level] = row.words
    targets = allocate(sizes, weights, share, most_copies)
    rates = {s: copy_rates(levels.get(s, {}), targets[s], most_copies) for s in sizes}
    rows = [(s, level, rate) for s in rates for level, rate in rates[s].items()]
    # At most some 60 rows per source, built from values the driver already holds.
    rate_table = F.broadcast(spark.createDataFrame(rows, "_source string, _level int, _rate double"))

    def ranked(df: DataFrame) -> DataFrame:
        same = F.col("source").eqNullSafe(F.col("_source")) & (length_level(F.col("size")) == F.col("_level"))
        out = df.join(rate_table, same, "left").withColumn("_rate", F.coalesce("_rate", F.lit(0.0)))
        # Rates within rounding of a whole number of copies are that number.
        rate = F.when(F.abs(F.col("_rate") - F.round("_rate")) < 1e-9, F.round("_rate")).otherwise(F.col("_rate"))
        part = rate - F.floor(rate)
        odds = (F.col("_chance") / (1 - F.col("_chance"))) / (part / (1 - part))
        rank = F.when(part > 0, F.floor(odds / (1 + odds) * float(1 << RANK_BITS)).cast("long"))
        return out.withColumns({"_whole": F.floor(rate).cast("int"), "_rank": rank}).drop("_source", "_level", "_rate")

    cuts = _cuts(work.save("ranks", ranked(slim).select("source", "size", "_whole", "_rank")), targets)
    cut_table = F.broadcast(spark.createDataFrame(
        [(s, sizes[s], float(targets[s]), cuts[s]) for s in sizes],
        "_source string, source_size long, target double, _cut long"))
    taken = F.col("_whole") + F.coalesce((F.col("_rank") < F.col("_cut")).cast("int"), F.lit(0))
    out = ranked(keyed).join(cut_table, F.col("source").eqNullSafe(F.col("_source")), "left")
    return out.select(*documents.columns, "size", "source_size", "target", taken.alias("copies"))


def _cuts(ranks: DataFrame, targets: dict[str | None, float]) -> dict[str | None, int]:
    """Per source, the rank below which the taken words come nearest to what the whole copies leave open.

    Each pass sums the words of the source by the next digit of the rank, for
    the rows that agree with the digits found so far.
    """
    spark = ranks.sparkSession
    left = dict(targets)
    for row in ranks.groupBy("source").agg(F.sum(F.col("_whole") * F.col("size")).alias("words")).collect():
        left[row.source] -= row.words or 0
    prefix = {s: 0 for s in targets}
    last = {}
    for shift in range(RANK_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        at = F.broadcast(spark.createDataFrame(list(prefix.items()), "_source string, _prefix long"))
        rows = ranks.where("_rank IS NOT NULL").join(at, F.col("source").eqNullSafe(F.col("_source")))
        rows = rows.where(F.shiftright("_rank", shift + DIGIT_BITS) == F.col("_prefix"))
        digit = F.shiftright("_rank", shift).bitwiseAND((1 << DIGIT_BITS) - 1)
        sums: dict[str | None, dict[int, int]] = {}
        for row in rows.groupBy("source", digit.alias("digit")).agg(F.sum("size").alias("words")).collect():
            sums.setdefault(row.source, {})[row.digit] = row.words
        for s in targets:
            found = 0
            for found in sorted(sums.get(s, {})):
                last[s] = sums[s][found]
                if last[s] >= left[s] or found == max(sums[s]):
                    break
                left[s] -= last[s]
            prefix[s] = (prefix[s] << DIGIT_BITS) | found
    return {s: prefix[s] + int(last.get(s, 0) - left[s] < left[s]) for s in targets}
