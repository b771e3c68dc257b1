"""Exact similarity join of documents on their word shingles, with adaptive multi-match prefixes.

Two documents link when their shingle sets have a Jaccard similarity of at
least ``percent`` / 100.  Documents with equal sets form one class, and the
join works on classes.

Every class orders its shingles from rare to common.  Two sets that overlap in
``o`` elements share at least ``l`` elements of their first ``size - o + l``
ones, for every ``l``.  So each class picks its own ``l`` (its *matches*): a
longer prefix costs more postings, but asks for more shared shingles before two
sets are compared.  The choice minimises an estimate from the corpus-wide
shingle counts.  A pair is compared when it shares as many prefix shingles as
the smaller ``l`` of its two classes.

A shingle shared by very many classes never expands into all their pairs:

1. The first ``HEADS`` classes of a posting list are paired with the whole
   list, which covers short lists completely.  Lists begin with the classes
   that have the fewest shingles of their own: the likely originals of copies.
2. Verified links contract classes into components.
3. Long lists are completed only between different components.  Variants of one
   text share most shingles, linked or not.  So each list has a *pivot*, and the
   classes near it are compared by their differences from it, where the shared
   text cancels out.  Only classes far from the pivot are paired by the list.

Only pairs that could join two components are verified, so the components are
those of the complete link graph.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.llm.batches import Batches, slices
from chainlake.llm.components import components
from chainlake.llm.row_keys import row_key
from chainlake.llm.shingles import shingle_set
from chainlake.llm.workspace import Workspace

COUNT_BINS = 1 << 18
BITMAP_BITS = 1024
WIDE_BITS = 4096
COUNTED_TOGETHER = 4_000_000
FILTER_WORDS = 1 << 18
SIZE_MASK = (1 << 31) - 1
MAX_MATCHES = 8
HEADS = 8
VERIFY_COST = 32.0


def class_key(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of a whole shingle set."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _profile(batches: Batches) -> Batches:
    """A row per document with its class, then counts of the shingles that repeat, by hash bin.

    Shingles that stand in one class only of a task's documents are left out, so
    that they don't hide the common ones in the bins.  Half of each hash is
    enough to tell repeats for these estimates, and holds the whole bin.
    """
    counts = np.zeros(COUNT_BINS, np.int64)
    seen: set[int] = set()
    gathered = np.empty(COUNTED_TOGETHER, np.uint32)
    held = 0

    def count(found: np.ndarray) -> None:
        found.sort()  # in place and counted in blocks: copies of this array would be a task's largest ones
        before = False
        for at in range(1, len(found), COUNT_BINS):
            block = found[at : at + COUNT_BINS]
            again = block == found[at - 1 : at - 1 + len(block)]
            second = again & ~np.concatenate(([before], again[:-1]))
            before = again[-1]
            for repeated in (again, second):  # a shingle met k times counts k - 1 times and once more
                np.add.at(counts, (block[repeated] % COUNT_BINS).astype(np.int64), 1)

    for batch in slices(batches):
        keys, sizes = [], []
        for text in batch.text:
            found = shingle_set(text)
            key = class_key(found)
            keys.append(key)
            sizes.append(len(found))
            if key in seen:
                continue
            seen.add(key)
            for at in range(0, len(found), COUNTED_TOGETHER):
                part = found[at : at + COUNTED_TOGETHER]
                if held + len(part) > COUNTED_TOGETHER:
                    count(gathered[:held])
                    held = 0
                gathered[held : held + len(part)] = part.astype(np.uint32)
                held += len(part)
        yield pd.DataFrame({"doc_id": batch.doc_id, "row_key": batch.row_key, "class": keys, "n_shingles": sizes, "bin": None, "count": None})
    count(gathered[:held])
    used = np.flatnonzero(counts)
    yield pd.DataFrame({"doc_id": None, "row_key": None, "class": None, "n_shingles": None, "bin": used, "count": counts[used]})


def choose_matches(costs: np.ndarray, size: int, overlap: int) -> int:
    """The number of required matches with the least estimated cost.

    ``costs`` holds the estimated posting-list length of each shingle, in
    prefix order.  A prefix with lists of ``s`` entries in total scans ``s``
    entries and leaves at most ``s / l`` candidates with ``l`` matches.
    """
    most = min(MAX_MATCHES, overlap)
    lengths = size - overlap + np.arange(1, most + 1)
    scanned = np.cumsum(costs)[lengths - 1]
    return int(np.argmin(scanned + VERIFY_COST * scanned / np.arange(1, most + 1) + lengths)) + 1


def _prefixes(bins, percent: int) -> Callable[[Batches], Batches]:
    """Postings ``(token, class, meta)`` of each class, once per task.

    ``meta`` packs, from the highest bits down, a measure of how many shingles
    are the class's own, its size, the match count from which the token is in
    its prefix, and its match count.  Sorting by it puts the texts that others
    are copies of first.
    """

    def run(batches: Batches) -> Batches:
        counts = bins.value
        seen: set[int] = set()
        for batch in slices(batches, 250):
            out = []
            for text in batch.text:
                found = shingle_set(text)
                key = class_key(found)
                if not len(found) or key in seen:
                    continue
                seen.add(key)
                often = counts[(found % COUNT_BINS).astype(np.int64)]
                order = np.argsort(often, kind="stable")  # ties stay in hash order
                size, overlap = len(found), -(-percent * len(found) // 100)
                matches = choose_matches(often[order] + 0.01, size, overlap)
                tokens = found[order[: size - overlap + matches]].view(np.int64)
                level = np.maximum(np.arange(len(tokens)) - (size - overlap), 0) + 1
                own = min(int(4000 * np.log1p(100 * np.sum(1 / (1 + often)))), 65535)
                out.append((tokens, np.full(len(tokens), key), (own << 47) | (size << 16) | (level << 8) | matches))
            if out:
                token, keys, meta = (np.concatenate(x) for x in zip(*out))
                yield pd.DataFrame({"token": token, "class": keys, "meta": meta})

    return run


def _fits(x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
    """Whether a shared shingle counts for a pair: sizes allow a link, and both prefixes for the smaller match count hold it."""
    size_x, size_y = x >> 16 & SIZE_MASK, y >> 16 & SIZE_MASK
    need = np.minimum(x & 255, y & 255)
    return (100 * np.minimum(size_x, size_y) >= percent * np.maximum(size_x, size_y)) & (np.maximum(x >> 8 & 255, y >> 8 & 255) <= need)


def _head_pairs(percent: int) -> Callable[[Batches], Batches]:
    """Read postings sorted by token and meta; pair each entry with the first ``HEADS`` of its list.

    Entries beyond those heads are also returned as postings (``token`` is
    set), with the first class of their list.  Only the heads of the latest list are kept between batches.
    """

    def run(batches: Batches) -> Batches:
        token, key, meta = (np.empty(0, np.int64) for _ in range(3))
        last = None
        for batch in batches:
            new = [batch[c].to_numpy() for c in ("token", "class", "meta")]
            again = np.concatenate(([last == (new[0][0], new[1][0])], (new[0][1:] == new[0][:-1]) & (new[1][1:] == new[1][:-1])))
            last = (new[0][-1], new[1][-1])
            old = len(token)
            token, key, meta = (np.concatenate((a, b[~again])) for a, b in zip((token, key, meta), new))
            if len(token) == old:
                continue
            index = np.arange(len(token))
            start = np.maximum.accumulate(np.where(np.concatenate(([True], token[1:] != token[:-1])), index, 0))
            rank = index - start
            later = index[(rank > 0) & (index >= old)]
            for j in range(HEADS):
                later = later[rank[later] > j]
                head = start[later] + j
                fit = _fits(meta[head], meta[later], percent)
                if fit.any():
                    a, b = head[fit], later[fit]
                    yield pd.DataFrame({"a": np.minimum(key[a], key[b]), "b": np.maximum(key[a], key[b]),
                                        "need": np.minimum(meta[a] & 255, meta[b] & 255), "token": None, "head": None})
            rest = index[(rank >= HEADS) & (index >= old)]
            if len(rest):
                yield pd.DataFrame({"a": key[rest], "b": meta[rest], "need": None, "token": token[rest], "head": key[start[rest]]})
            tail = slice(start[-1], start[-1] + HEADS)
            token, key, meta = token[tail], key[tail], meta[tail]

    return run


def bitmap(shingles: np.ndarray, bits: int) -> np.ndarray:
    """A bit for every shingle, at its hash modulo ``bits``."""
    present = np.zeros(bits, np.uint8)
    present[(shingles % bits).astype(np.int64)] = 1
    return np.packbits(present).view(np.int64)


def _sets(wanted) -> Callable[[Batches], Batches]:
    """Shingle sets of the classes whose bit is set in ``wanted``, once per task, with two bitmaps of each."""

    def run(batches: Batches) -> Batches:
        bits = wanted.value
        seen: set[int] = set()
        for batch in slices(batches, 250):
            keys, sets, maps, wide = [], [], [], []
            for text in batch.text:
                found = shingle_set(text)
                key = class_key(found)
                at = key % (64 * FILTER_WORDS)
                if key not in seen and int(bits[at >> 6]) >> (at & 63) & 1:
                    seen.add(key)
                    keys.append(key)
                    sets.append(found.view(np.int64))
                    maps.append(bitmap(found, BITMAP_BITS))
                    wide.append(bitmap(found, WIDE_BITS))
            if keys:
                yield pd.DataFrame({"class": keys, "n": [len(x) for x in sets], "bitmap": maps, "wide": wide, "shingles": sets})

    return run


def _place(name: str) -> tuple[Column, Column]:
    """The word of a class's bit in a bitmap of ``FILTER_WORDS`` words, and a word with that bit alone."""
    at = F.pmod(name, F.lit(64 * FILTER_WORDS))
    return F.shiftright(at, 6), F.expr(f"shiftleft(1L, cast(pmod({name}, {64 * FILTER_WORDS}) & 63 AS int))")


def _marked(classes: DataFrame) -> DataFrame:
    """``(word, bits)``: a bitmap of fixed size that holds all ``classes(class)``, and a few more."""
    word, bit = _place("class")
    return classes.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))


class SimilarityJoin:
    """One run of the join over ``documents(doc_id, text)``."""

    def __init__(self, documents: DataFrame, percent: int = 80) -> None:
        self.documents = documents.select("doc_id", row_key().alias("row_key"), "text")
        self.percent = percent
        self.spark = documents.sparkSession
        self.work = Workspace(self.spark, "similarity-join")

    def save_sets(self, classes: DataFrame) -> None:
        """Write the shingle sets of ``classes(class)``, the only ones that can need comparing.

        A bitmap of fixed size picks their documents, and a few more.  Tasks that
        met the same class each write its set; :meth:`sets_of` reads one of them.
        """
        found = _marked(classes).toPandas()
        bits = np.zeros(FILTER_WORDS, np.uint64)
        bits[found.word.to_numpy(np.int64)] = found.bits.to_numpy(np.int64).view(np.uint64)
        shared = self.spark.sparkContext.broadcast(bits)
        self.sets = self.work.save("sets", self.documents.select("text").mapInPandas(
            _sets(shared), "class long, n int, bitmap array<long>, wide array<long>, shingles array<long>"))

    def sets_of(self, classes: DataFrame, *columns: str) -> DataFrame:
        """``class`` and ``columns`` of the sets of ``classes(class)``, and a few more.

        Whole sets are by far the largest rows here, so those that a join can't
        need are left out before it moves them.
        """
        word, bit = _place("class")
        held = self.sets.select("class", *columns, word.alias("word"), bit.alias("bit")).join(F.broadcast(_marked(classes)), "word")
        return held.where("bits & bit <> 0").select("class", *columns).dropDuplicates(["class"])

    def verified(self, name: str, pairs: DataFrame) -> DataFrame:
        """The pairs ``(a, b)`` whose whole shingle sets are similar enough.

        Every bit that only one bitmap has stands for a shingle that the other
        set lacks.  That bounds the overlap from above and settles most
        dissimilar pairs before whole sets are joined.
        """
        maps = self.sets.select("class", "n", "bitmap").dropDuplicates(["class"])
        both = pairs.select("a", "b").join(maps.toDF("b", "nb", "mb"), "b").join(maps.toDF("a", "na", "ma"), "a")
        lacking = "aggregate(zip_with({}, {}, (x, y) -> bit_count(x & ~y)), 0, (n, k) -> n + k)"
        most = F.expr(f"least(na - {lacking.format('ma', 'mb')}, nb - {lacking.format('mb', 'ma')})")
        possible = both.withColumn("most", most).where(f"100 * most >= {self.percent} * (na + nb - most)").select("a", "b", "na", "nb")
        possible = self.work.save(f"{name}-possible", possible)
        x, y = (self.sets_of(possible.select(F.col(c).alias("class")), "shingles").toDF(c, s)
                for c, s in (("a", "x"), ("b", "y")))
        both = possible.join(y, "b").join(x, "a").withColumn("common", F.size(F.array_intersect("x", "y")))
        linked = both.where(f"100 * common >= {self.percent} * (na + nb - common)")
        return self.work.save(f"{name}-verified", linked.select("a", "b"))

    def across(self, pairs: DataFrame, labels: DataFrame) -> DataFrame:
        """The pairs whose classes are not yet in one component."""
        found = pairs.join(labels.toDF("a", "ca"), "a", "left").join(labels.toDF("b", "cb"), "b", "left")
        return found.where("coalesce(ca, a) <> coalesce(cb, b)").drop("ca", "cb")

    def with_pivots(self, postings: DataFrame, labels: DataFrame) -> DataFrame:
        """Long posting lists with the component of each class, and the pivot of each list with its component.

        Lists that begin in one component share a pivot: the class that begins most of them.
        Lists inside one component are left out, since they can't join two.
        """
        labelled = postings.join(labels.toDF("class", "component"), "class", "left").join(labels.toDF("head", "around"), "head", "left")
        labelled = labelled.withColumns({"component": F.coalesce("component", "class"), "around": F.coalesce("around", "head")})
        varied = labelled.groupBy("token").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least <> most")
        labelled = labelled.join(varied.select("token"), "token", "left_semi")
        begun = labelled.groupBy("around", "head").count()
        pivots = begun.groupBy("around").agg(F.max(F.struct("count", "head")).getField("head").alias("pivot"))
        return self.work.save("long-lists", labelled.drop("head").join(pivots, "around"))

    def differences(self, lists: DataFrame) -> DataFrame:
        """How each class of a long list differs from the pivot.

        ``linked`` tells whether the two are similar enough.  Jaccard distance is
        a metric, so two classes that link are both ``near`` or both ``far``.
        Classes between these bounds are both.

        Every bit that only one wide bitmap has stands for a difference.  So the
        bitmaps tell most ``far`` classes, and whole sets are joined for the rest.
        """
        pairs = lists.select("pivot", "around", "class", "component").distinct()
        maps = self.sets_of(pairs.select("class").union(pairs.select("pivot")), "n", "wide")
        bounded = pairs.join(maps, "class").join(maps.toDF("pivot", "np", "w"), "pivot")
        least = "aggregate(zip_with(wide, w, (x, y) -> bit_count(x ^ y)), 0, (n, k) -> n + k)"
        bounded = self.work.save("bounded", bounded.withColumn("far", F.expr(f"3 * {least} > n + np")).drop("wide", "w"))
        rest = bounded.where("NOT far").drop("far")
        pivots = self.sets_of(rest.select(F.col("pivot").alias("class")), "shingles").toDF("pivot", "p")
        both = rest.join(self.sets_of(rest.select("class"), "shingles"), "class").join(pivots, "pivot")
        both = both.withColumn("lacking", F.concat(F.array_except("shingles", "p"), F.array_except("p", "shingles")))
        found = both.withColumn("d", F.size("lacking")).drop("shingles", "p")
        found = found.withColumn("near", F.expr("3 * d <= n + np")).withColumn("lacking", F.expr("if(near, lacking, null)"))
        found = found.select("*", F.expr(f"100 * (n + np - d) >= {self.percent} * (n + np + d)").alias("linked"),
                             F.expr(f"200 * d > {self.percent - 50} * (n + np + d)").alias("far"))
        return self.work.save("differences", found.unionByName(bounded.where("far"), allowMissingColumns=True))

    def near_pairs(self, differences: DataFrame) -> DataFrame:
        """Pairs of classes near one pivot that could link and join two components.

        Two sets differ where their differences from the pivot differ.  If both
        link with the pivot, they are in its component already.  If one does
        not, a link needs more than half of the other's difference in common,
        corrected for its size.  So they share one of its rarest elements.
        """
        scale = 100 + self.percent
        need = F.expr(f"(d * {scale} + {100 - self.percent} * (np - n)) div {2 * scale} + 1")
        near = differences.where("near").withColumn("settled", F.expr("linked OR component = around"))
        spread = near.select("pivot", "class", "component", "settled", (F.col("d") - need + 1).alias("prefix"), F.explode("lacking").alias("element"))
        often = spread.groupBy("pivot", "element").agg(F.count("*").alias("often"))
        place = F.row_number().over(Window.partitionBy("pivot", "class").orderBy("often", "element"))
        ranked = spread.join(often, ["pivot", "element"]).withColumn("early", place <= F.col("prefix")).where("often > 1")
        ranked = self.work.save("ranked", ranked.select("pivot", "element", "class", "component", "settled", "early"))
        x = ranked.where("NOT settled").select("pivot", "element", F.col("class").alias("x"), F.col("component").alias("cx"), F.col("early").alias("ex"))
        y = ranked.where("early").select("pivot", "element", F.col("class").alias("y"), F.col("component").alias("cy"), "settled")
        pairs = x.join(y, ["pivot", "element"]).where("cx <> cy AND (settled OR (ex AND x < y))")
        return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()

    def far_pairs(self, labelled: DataFrame) -> DataFrame:
        """Shared shingles of classes in different components, from long posting lists.

        The component groups of a list are paired first, so that a list inside
        one component produces nothing.
        """
        groups = labelled.select("token", "component").distinct()
        sides = (groups.withColumnRenamed("component", "ca").join(groups.withColumnRenamed("component", "cb"), "token")
                 .where("ca < cb"))
        left = labelled.select("token", F.col("component").alias("ca"), F.col("class").alias("x"), F.col("meta").alias("mx"))
        right = labelled.select("token", F.col("component").alias("cb"), F.col("class").alias("y"), F.col("meta").alias("my"))
        pairs = sides.join(left, ["token", "ca"]).join(right, ["token", "cb"])
        size_x, size_y = (F.shiftright(c, 16).bitwiseAND(SIZE_MASK) for c in ("mx", "my"))
        need = F.least(F.col("mx").bitwiseAND(255), F.col("my").bitwiseAND(255))
        level = F.greatest(F.shiftright("mx", 8).bitwiseAND(255), F.shiftright("my", 8).bitwiseAND(255))
        fits = (100 * F.least(size_x, size_y) >= self.percent * F.greatest(size_x, size_y)) & (level <= need)
        return pairs.where(fits).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), need.alias("need"))

    def run(self) -> DataFrame:
        """``doc_id, n_shingles, component_id`` for every row; see :func:`similarity_components`."""
        work, spark = self.work, self.spark
        profile = work.save("profile", self.documents.mapInPandas(
            _profile, "doc_id long, row_key long, class long, n_shingles long, bin long, count long"))
        members = profile.where("bin IS NULL").select("doc_id", "row_key", "class", "n_shingles")
        binned = profile.where("bin IS NOT NULL").groupBy("bin").agg(F.sum("count").alias("count")).toPandas()
        counts = np.zeros(COUNT_BINS, np.int64)
        counts[binned.bin.to_numpy(np.int64)] = binned["count"].to_numpy(np.int64)

        bins = spark.sparkContext.broadcast(counts)
        postings = self.documents.mapInPandas(_prefixes(bins, self.percent), "token long, class long, meta long")
        postings = postings.repartition("token").sortWithinPartitions("token", "meta", "class")
        shared = work.save("shared", postings.mapInPandas(_head_pairs(self.percent), "a long, b long, need int, token long, head long"))
        tally = [F.count("*").alias("shared"), F.max("need").alias("need")]
        pairs = work.save("pairs", shared.where("token IS NULL").groupBy("a", "b").agg(*tally))

        candidates = pairs.where("shared >= need")
        long_lists = shared.where("token IS NOT NULL").select("token", F.col("a").alias("class"), F.col("b").alias("meta"), "head")
        self.save_sets(candidates.select(F.col("a").alias("class")).union(candidates.select("b")).union(long_lists.select("class")).union(long_lists.select("head")))
        first = candidates.groupBy("b").agg(F.max_by("a", "shared").alias("a")).select("a", "b")
        links = self.verified("first", first)
        labels = components(links, work, "first")
        rest = work.save("rest", self.across(candidates.join(first, ["a", "b"], "left_anti"), labels).select("a", "b"))
        if not rest.isEmpty():
            links = links.union(self.verified("rest", rest))
            labels = components(links, work, "rest")
        if not long_lists.isEmpty():
            lists = self.with_pivots(long_lists, labels)
            differences = self.differences(lists)
            links = links.union(differences.where("linked AND component <> around").select(F.col("class").alias("a"), F.col("pivot").alias("b")))
            far = lists.join(differences.where("far").select("pivot", "class"), ["pivot", "class"], "left_semi")
            more = self.far_pairs(far).groupBy("a", "b").agg(*tally)
            known = pairs.select("a", "b", F.col("shared").alias("before"))
            more = more.join(known, ["a", "b"], "left").where(
                "shared + coalesce(before, 0) >= need AND coalesce(before, 0) < need")
            more = work.save("more", more.select("a", "b").union(self.near_pairs(differences)).distinct())
            links = links.union(self.verified("more", more))
            labels = components(links, work, "more")
            work.drop("long-lists", "bounded", "differences", "ranked")
        work.drop("shared", "pairs", "sets")

        labelled = members.join(labels.toDF("class", "component"), "class", "left")
        # Documents without words share one class but link with nothing.
        labelled = labelled.withColumn("component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "class")))
        order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
        first = labelled.where("component IS NOT NULL").groupBy("component").agg(
            F.min("doc_id").alias("smallest"), F.min(order).getField("row_key").alias("first"))
        return labelled.join(first, "component", "left").select(
            "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"), "row_key",
            (F.coalesce("first", "row_key") == F.col("row_key")).alias("is_first"))


def similarity_components(documents: DataFrame, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, row_key, is_first``.

    ``n_shingles`` is the size of the shingle set and ``component_id`` the
    smallest doc_id reachable by links.  ``is_first`` marks the row of that
    doc_id (and its exact repeats), the one to keep of each group.

    Null and blank texts have an empty set and link with nothing.  Repeated
    rows and equal texts link with each other.  A row without a doc_id takes
    part in linking; its component is the smallest doc_id it reaches, or null.
    An empty table gives an empty result, and other columns are ignored.
    """
    return SimilarityJoin(documents, percent).run()
