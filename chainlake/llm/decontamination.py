"""Finding benchmark items inside documents, by SimHash fingerprints of item-sized windows.

1. Windows.  A window as long as an item is placed wherever a document shares
   a word shingle with the item, aligned on that shingle.  A window without a
   shared shingle has similarity 0, so none that matters is left out.
2. Fingerprints.  Each distinct window and each item gets a 128-bit SimHash of
   its shingles, every shingle weighted by its number of occurrences.
3. Candidates.  The fingerprint is cut into 16 blocks of 8 bits.  Two
   fingerprints within ``RADIUS`` = 31 bits have a block that differs in at
   most one bit, so joining the blocks of the windows with the blocks of the
   items and their one-bit variants finds every such pair.
4. Verification.  Candidates are compared by the exact weighted Jaccard
   similarity of their shingles: the sum of the smaller counts over the sum of
   the larger ones.

Everything is a DataFrame plan of built-in expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.llm.row_keys import row_key
from chainlake.llm.workspace import Workspace

SHINGLE_WORDS = 5
BLOCKS, BLOCK_BITS = 16, 8
RADIUS = 2 * BLOCKS - 1
#: Shingles of one block of items.  Larger benchmarks are searched in several blocks,
#: so what is broadcast stays below about 50 MB.
BLOCK_SHINGLES = 500_000


def words_of(text: str) -> Column:
    """The lower-cased runs between ASCII white space."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))


def shingles_of(words: str, width: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of ``width`` words; empty when there are fewer words."""
    run = ", ".join(f"{words}[i + {j}]" for j in range(width))
    return F.expr(f"CASE WHEN size({words}) >= {width} THEN transform(sequence(0, size({words}) - {width}), "
                  f"i -> xxhash64({run})) ELSE cast(array() AS array<bigint>) END")


def item_shingles(words: str) -> Column:
    """As :func:`shingles_of`, but a shorter sequence is one shingle as a whole."""
    short = reduce(lambda rest, width: F.when(F.size(words) == width, shingles_of(words, width)).otherwise(rest),
                   range(1, SHINGLE_WORDS), shingles_of(words))
    return short


def fingerprint(shingles: str) -> Column:
    """Two longs; bit ``b`` is set when more than half of the shingles (with repeats) have it set."""
    half = ("aggregate(sequence(0, 63), 0L, (f, b) -> f | CASE WHEN 2 * aggregate({0}, 0, (n, h) -> n + "
            "getbit({1}, b)) > size({0}) THEN shiftleft(1L, b) ELSE 0L END)")
    return F.expr(f"array({half.format(shingles, 'h')}, {half.format(shingles, 'xxhash64(h)')})")


def blocks_of(prints: str) -> Column:
    """The 16 pairs of block number and 8-bit value of a fingerprint."""
    return F.expr(f"transform(sequence(0, {BLOCKS - 1}), i -> struct(i AS block, "
                  f"cast(shiftrightunsigned({prints}[i div 8], {BLOCK_BITS} * (i % 8)) & 255 AS int) AS value))")


def weighted_similarity(a: str, b: str) -> tuple[Column, Column]:
    """Sum of the smaller and of the larger shingle counts of two shingle arrays."""
    smaller = F.expr(f"aggregate(array_intersect({a}, {b}), 0, (n, x) -> n + "
                     f"least(size(filter({a}, y -> y = x)), size(filter({b}, y -> y = x))))")
    return smaller, F.size(a) + F.size(b) - smaller


def _windows(documents: DataFrame, items: DataFrame, widths: list[int]) -> DataFrame:
    """Distinct item-sized windows ``(doc_id, row_key, start, window)`` aligned on a shared shingle."""
    places = items.select("n_words", F.posexplode("shingles").alias("offset", "shingle")).distinct()
    spread = documents.select("doc_id", row_key().alias("row_key"), words_of("text").alias("words"))
    found = []
    for width in widths:
        own = places.where(F.least("n_words", F.lit(SHINGLE_WORDS)) == width)
        exploded = spread.select("*", F.posexplode(shingles_of("words", width)).alias("at", "shingle"))
        hits = exploded.join(F.broadcast(own), "shingle")
        start = F.greatest(F.col("at") - F.col("offset"), F.lit(0))
        end = F.least(F.col("at") - F.col("offset") + F.col("n_words"), F.size("words"))
        found.append(hits.select("doc_id", "row_key", start.alias("start"),
                                 F.array_join(F.slice("words", start + 1, end - start), " ").alias("window")))
    return reduce(DataFrame.union, found).distinct()


def _similar(windows: DataFrame, items: DataFrame, percent: int) -> DataFrame:
    """``(window, item_id, similarity, n_words)`` of the distinct windows that match an item."""
    distinct = windows.select("window").distinct().withColumn("words", F.split("window", " "))
    distinct = distinct.withColumn("w_shingles", item_shingles("words")).withColumn("w_print", fingerprint("w_shingles"))
    probes = distinct.select("window", "w_shingles", "w_print", F.size("words").alias("n_words"), F.explode(blocks_of("w_print")).alias("b"))
    flips = F.expr(f"concat(array(b.value), transform(sequence(0, {BLOCK_BITS - 1}), i -> b.value ^ shiftleft(1, i)))")
    index = (items.select("item_id", "shingles", "print", F.explode(blocks_of("print")).alias("b"))
             .select("item_id", "shingles", "print", F.col("b.block").alias("block"), F.explode(flips).alias("value")))
    distance = F.expr("bit_count(w_print[0] ^ print[0]) + bit_count(w_print[1] ^ print[1])")
    near = probes.select("*", "b.block", "b.value").join(index, ["block", "value"]).where(distance <= RADIUS)
    near = near.dropDuplicates(["window", "item_id"])
    smaller, larger = weighted_similarity("w_shingles", "shingles")
    return near.where(100 * smaller >= percent * larger).select(
        "window", "item_id", (smaller / larger).alias("similarity"), "n_words")


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """Items of ``benchmark(item_id, text)`` found in ``documents(doc_id, text)``.

    One row per document and item with the best window: ``doc_id, row_key,
    item_id, similarity, start_word, n_words``.  ``row_key`` tells rows with the
    same or no doc_id apart; exact repeats of a row give one result.  Null and blank texts or items
    match nothing, empty tables give an empty result, and other columns are
    ignored.  Items of fewer than five words match as a whole sequence.
    """
    work = Workspace(documents.sparkSession, "decontamination")
    items = benchmark.select("item_id", words_of("text").alias("words")).where(F.size("words") > 0).distinct()
    items = items.select("item_id", F.size("words").alias("n_words"), item_shingles("words").alias("shingles"))
    items = work.save("items", items.withColumn("print", fingerprint("shingles")))
    total, widths = items.agg(F.sum(F.size("shingles")), F.collect_set(F.least("n_words", F.lit(SHINGLE_WORDS)))).first()
    parts = -(-(total or 1) // BLOCK_SHINGLES)
    found = []
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "shingles"), F.lit(parts)) == part) if parts > 1 else items
        windows = work.save(f"windows-{part}", _windows(documents, own, sorted(widths) or [SHINGLE_WORDS]))
        found.append(windows.join(_similar(windows, own, percent), "window"))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), "n_words")).alias("best")
    return reduce(DataFrame.union, found).groupBy("doc_id", "row_key", "item_id").agg(best).select(
        "doc_id", "row_key", "item_id", "best.similarity", (-F.col("best.before")).alias("start_word"), "best.n_words")
