"""Allow and block rules for URLs, looked up through a blocked Bloom filter.

A rule names a host and the beginning of a path.  It fits the host and all its
subdomains, and the longest fitting rule decides.  Every URL is turned into
the canonical rule addresses that could fit it.  A Bloom filter of the listed
addresses lets possible hits pass, and an exact join with the rules removes the
false ones.  Each address touches a single 64-bit block of the filter, so the
filter is a small table of blocks and a test is one lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.llm.workspace import Workspace

#: 4 Mi blocks of 8 bytes bound what is broadcast; larger lists only let more false hits pass.
MAX_BLOCKS = 1 << 22
BITS_PER_ADDRESS = 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host behind the first ``://`` with A to Z in lower case, and the path up to ``?`` or ``#``.

    Both are empty for null and where there is no ``://``.
    """
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.expr(f"substring({url}, instr({url}, '://') + 3)")).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def _block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("rule_host", "rule_path"), F.lit(blocks))


def _bits() -> Column:
    """Four bits of the address's block, from a second hash."""
    return F.expr("aggregate(sequence(0, 3), 0L, (m, i) -> m | shiftleft(1L, "
                  "cast(shiftrightunsigned(xxhash64(rule_path, rule_host, 1), 6 * i) & 63 AS int)))")


def bloom_filter(rules: DataFrame, addresses: int) -> tuple[DataFrame, int]:
    """The filter as a table ``block, filter`` of its non-empty blocks, and its number of blocks."""
    blocks = min(MAX_BLOCKS, 1 << max(addresses * BITS_PER_ADDRESS // 64, 1).bit_length())
    return rules.groupBy(_block(blocks).alias("block")).agg(F.bit_or(_bits()).alias("filter")), blocks


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` added.

    ``rules(rule_host, rule_path, verdict)`` has hosts in lower case.  Of the
    fitting rules the one with the longest address wins, then the longest host,
    then ``block``.  URLs that no rule fits, null and malformed ones included,
    have a null rule and the verdict ``otherwise``.  Repeated rows are judged
    alike.  Input columns with the names of the added ones are replaced.
    """
    work = Workspace(pages.sparkSession, "url-filter")
    host, path = host_and_path("url")
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    rules = work.save("rules", rules.select("rule_host", "rule_path", F.col("verdict").alias("rule_verdict")).distinct())
    shape = rules.agg(F.count("*"), F.collect_set(F.size(F.split("rule_host", r"\."))), F.collect_set(F.length("rule_path"))).first()
    labels, lengths = (F.array(*map(F.lit, sorted(x))) if x else F.array().cast("array<int>") for x in shape[1:])

    urls = pages.select("host", "path").where("host <> ''").distinct()
    hosts = F.array_distinct(F.transform(labels, lambda k: F.call_function("substring_index", F.col("host"), F.lit("."), -k)))
    paths = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    addresses = urls.withColumn("rule_host", F.explode(hosts)).withColumn("rule_path", F.explode(paths))
    blocks, count = bloom_filter(rules, shape[0])
    tested = addresses.withColumn("block", _block(count)).join(F.broadcast(blocks), "block")
    possible = tested.where(F.col("filter").bitwiseAND(_bits()) == _bits()).drop("block", "filter")

    address = F.concat("rule_host", "rule_path")
    strength = F.struct(F.length(address), F.length("rule_host"), F.col("rule_verdict") == "block", address.alias("rule"), "rule_verdict")
    best = possible.join(rules, ["rule_host", "rule_path"]).groupBy("host", "path").agg(F.max(strength).alias("best"))
    return pages.join(best, ["host", "path"], "left").select(
        *pages.columns, F.col("best.rule").alias("rule"), F.coalesce("best.rule_verdict", F.lit(otherwise)).alias("verdict"))
