"""Exact Jaccard self-join of texts on their five-word shingles, by signature trees.

Texts with the same shingles form a class, and everything after that works on
classes. Similar sets share a member among the first fifth of each, in any order
that all sets use; so every class is sent to one signature tree for each of those
members. The order puts widespread shingles last: a passage that many otherwise
different texts share then joins no trees. The trees name the pairs that may be
similar; their full sets decide.

That runs twice. First each tree compares its sets with the most central of them
only, which links most copies at little cost (trees too large for one task do so in
blocks, and again in others). Then trees whose sets are all linked are left out, and in the
others only sets of different groups are compared. So a group of
n near copies costs about n comparisons, not all pairs, and no link is lost
that would join two groups.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.bounded import small_side
from tidemark.llm.components import connected_components
from tidemark.llm.signature_tree import SIMILARITY, build, entry, most_central, signature, similar_candidates
from tidemark.llm.words import distinct, mix, once_per_row, window_hashes, word_hashes
from tidemark.session import cut_lineage

SHINGLE = 5
#: Widespread shingles that are put in order of frequency; the rest are in order of hash. Any order gives the same result.
ORDERED = 100_000
#: A tree with more sets is dealt out in blocks of this size, one task for each pair of blocks.
BLOCK = 2_000
#: Different pairs that a task holds before it passes them on; many trees name the same ones.
PAIRS = 1 << 20
#: Most further rounds in which large trees compare with a central set, before all groups left are compared.
STARS = 3


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct five-word shingles of each text as sorted hashes; a shorter text is one shingle."""
    for words in word_hashes(texts, True):
        yield distinct(window_hashes(words, min(SHINGLE, max(1, len(words)))))


def set_key(members: np.ndarray) -> int | None:
    """A 64-bit name of a set; None for the empty one."""
    return int(mix(members.sum(keepdims=True) + np.uint64(len(members))).view(np.int64)[0]) if len(members) else None


def _widespread(documents: DataFrame) -> np.ndarray:
    """The most widespread shingles, the rarest of them first.

    A task reports a shingle when a batch of its texts has it at least four
    times, so anything in a fair share of the corpus is reported.
    """

    def counts(batches):
        for batch in batches:
            found = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch.column(0))])
            found.sort()
            often = distinct(found[3:][found[3:] == found[:-3]])
            n = np.searchsorted(found, often, "right") - np.searchsorted(found, often, "left")
            yield pa.RecordBatch.from_arrays([pa.array(often.view(np.int64)), pa.array(n)], ["shingle", "n"])

    rows = documents.select("text").mapInArrow(counts, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = rows.orderBy(F.desc("n"), "shingle").limit(ORDERED).collect()
    return np.array([r.shingle for r in reversed(rows)], np.int64).view(np.uint64)


def _describe(widespread: np.ndarray | None):
    """A column function: size and key of each text's set and, given ``widespread``, routing members and signature."""
    if widespread is not None:
        by_hash = np.argsort(widespread)
        known = widespread[by_hash]

    def rare_first(members: np.ndarray) -> np.ndarray:
        keep = len(members) - -(-SIMILARITY * len(members) // 100) + 1
        if not len(known):
            return members[:keep]
        at = np.minimum(np.searchsorted(known, members), len(known) - 1)
        common = known[at] == members
        rare = members[~common]
        return rare[:keep] if len(rare) >= keep else np.concatenate((rare, widespread[np.sort(by_hash[at[common]])]))[:keep]

    def describe(texts: pa.Array) -> pa.Array:
        sizes, keys, routes, bitmaps, wide = [], [], [], [], []
        for members in shingle_sets(texts):
            sizes.append(len(members))
            keys.append(set_key(members))
            if widespread is not None:
                routes.append(rare_first(members).view(np.int64) if len(members) else [])
                bitmaps.append(signature(members, 1))
                wide.append(signature(members, 4))
        columns = [pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())]
        if widespread is None:
            return pa.StructArray.from_arrays(columns, ["size", "key"])
        columns += [pa.array(routes, pa.list_(pa.int64())), pa.array(bitmaps, pa.binary()), pa.array(wide, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["size", "key", "routes", "bitmap", "wide_bitmap"])

    more = "" if widespread is None else ", routes: array<long>, bitmap: binary, wide_bitmap: binary"
    return once_per_row(describe, f"struct<size: long, key: long{more}>")


def _tree_pairs(routed: DataFrame, star: int | None = None) -> DataFrame:
    """Pairs (a, b) of keys, of different groups, that some signature tree does not rule out.

    ``routed`` has (route, sets, key, size, group, bitmap). With a number ``star``
    a tree, or each block of a large one, compares all its sets with the most central
    of them only; the number deals the sets to other blocks.
    """
    blocks = F.greatest(F.lit(1), F.ceil(F.col("sets") / BLOCK)).cast("int")
    dealt = routed.withColumn("own", F.pmod(F.xxhash64("key", F.lit(star or 0)), blocks).cast("int"))
    if star is None:
        dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    else:
        dealt = dealt.withColumn("other", F.col("own"))
    dealt = dealt.withColumn("x", F.least("own", "other")).withColumn("y", F.greatest("own", "other"))
    dealt = dealt.select("route", "x", "y", "own", "key", "size", "group", "bitmap")

    def pairs_of(tree: list, blocks: tuple[int, int]) -> Iterator[tuple[int, int]]:
        if star is not None:
            centre = most_central([e for _, e in tree])
            others = [e for _, e in tree if e.group != centre.group]
            return similar_candidates(build([centre]), build(others)) if others else iter(())
        left = [e for own, e in tree if own == blocks[0]]
        if blocks[0] == blocks[1]:
            root = build(left)
            return similar_candidates(root, root)
        right = [e for own, e in tree if own == blocks[1]]
        return similar_candidates(build(left), build(right)) if left and right else iter(())

    def search(batches):
        current, tree, held = None, [], array("q")

        def found():
            for pair in pairs_of(tree, current[1:]) if len(tree) > 1 else ():
                held.extend(pair)
                if len(held) >= 4 * PAIRS:
                    different = _different(held)
                    del held[:]
                    if len(different) > PAIRS:
                        yield _pair_batch(different)
                    else:
                        held.frombytes(different.tobytes())

        for batch in batches:
            for route, x, y, own, key, size, group, bitmap in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (route, x, y) != current:
                    yield from found()
                    current, tree = (route, x, y), []
                tree.append((own, entry(key, size, group, bitmap)))
        yield from found()
        yield _pair_batch(_different(held))

    dealt = dealt.repartition("route", "x", "y").sortWithinPartitions("route", "x", "y")
    return dealt.mapInArrow(search, "a long, b long").distinct()


def _different(pairs: array) -> np.ndarray:
    """The different pairs in a flat list of them, each with its lesser key first."""
    return np.unique(np.sort(np.array(pairs).reshape(-1, 2), axis=1), axis=0)


def _pair_batch(pairs: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["a", "b"])


def _similar(documents: DataFrame, classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar, read again from one text of each class."""
    pairs = cut_lineage(pairs)
    needed = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    needed = cut_lineage(classes.select("key", "doc_id").join(needed, "key", "left_semi"))

    def members(texts: pa.Array) -> pa.Array:
        sets = list(shingle_sets(texts))
        columns = [pa.array(map(set_key, sets), pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, ["key", "members"])

    ids = small_side(needed.select(F.col("doc_id").alias("wanted")).distinct())
    texts = documents.join(ids, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
    sets = texts.select(once_per_row(members, "struct<key: long, members: array<long>>")("text").alias("d")).select("d.*")
    sets = sets.join(needed.select("key"), "key", "left_semi").dropDuplicates(["key"])  # both joins below read this one shuffle
    both = pairs.join(sets.select(F.col("key").alias("a"), F.col("members").alias("p")), "a")
    both = both.join(sets.select(F.col("key").alias("b"), F.col("members").alias("q")), "b")
    shared = F.size(F.array_intersect("p", "q"))
    return both.where(100 * shared >= SIMILARITY * (F.size("p") + F.size("q") - shared)).select("a", "b")


def similar_text_classes(documents: DataFrame) -> DataFrame:
    """One row per distinct shingle set: key, doc_id (its least), component (least key) and component_id (least doc_id).

    ``documents`` has doc_id and text. Texts without words have no class.
    """
    documents = documents.select("doc_id", "text")
    described = documents.select("doc_id", _describe(_widespread(documents))("text").alias("d")).select("doc_id", "d.*")
    classes = described.where("key is not null").groupBy("key")
    classes = classes.agg(F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("size", "routes", "bitmap", "wide_bitmap")))
    classes = cut_lineage(classes)
    routes = classes.select("key", F.explode("routes").alias("route"))
    shared = routes.groupBy("route").agg(F.count("*").alias("sets")).where("sets > 1")
    routed = cut_lineage(routes.join(shared, "route").select("route", "sets", "key"))
    # texts that share a passage meet in a tree for each of its shingles; one tree of the same sets is enough
    trees = routed.groupBy("route").agg(F.first("sets").alias("sets"), F.bit_xor("key").alias("members"))
    trees = trees.groupBy("sets", "members").agg(F.min("route").alias("route"))
    routed = cut_lineage(routed.join(trees.select("route"), "route", "left_semi"))
    about, closer = classes.select("key", "size", "bitmap"), classes.select("key", "size", F.col("wide_bitmap").alias("bitmap"))

    links = _similar(documents, classes, _tree_pairs(routed.join(about, "key").withColumn("group", F.col("key")), star=0))
    for star in count(1):
        links = cut_lineage(links)
        groups = connected_components(links).select(F.col("node").alias("key"), F.col("component").alias("group"))
        grouped = cut_lineage(routed.where("sets > 2").join(groups, "key", "left").withColumn("group", F.coalesce("group", "key")))
        mixed = grouped.groupBy("route").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.first("sets").alias("sets")).where("low < high")
        mixed = cut_lineage(mixed.select("route", "sets"))
        rest = grouped.join(mixed.select("route"), "route", "left_semi").join(closer, "key")
        if star > STARS or mixed.where(F.col("sets") > BLOCK).isEmpty():
            break
        links = links.unionByName(_similar(documents, classes, _tree_pairs(rest, star)))
    links = links.unionByName(_similar(documents, classes, _tree_pairs(rest)))
    groups = connected_components(links).select(F.col("node").alias("key"), "component")
    named = classes.select("key", "doc_id").join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    named = cut_lineage(named)
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "component")


def similar_texts(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the least doc_id it is linked to through any chain.

    A text without words has no shingles and is linked with nothing. Rows with a
    null doc_id take part and get the component of their text, null if it has
    no other id. Repeated rows stay.
    """
    classes = similar_text_classes(documents)
    rows = documents.select("doc_id", _describe(None)("text").alias("d")).select("doc_id", F.col("d.size").alias("n_shingles"), "d.key")
    named = rows.join(classes.select("key", "component_id"), "key", "left")
    return named.select("doc_id", "n_shingles", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_of_similar(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of similar texts, all columns kept: the one with the least doc_id.

    Texts without words all stay. Of repeated rows with that doc_id one stays.
    """
    classes = similar_text_classes(documents)
    members = documents.select("doc_id", _describe(None)("text").alias("d")).select("doc_id", F.col("d.key").alias("key")).where("key is not null")
    counted = members.join(classes.select("key", "component", "component_id"), "key")
    counted = counted.groupBy("component").agg(
        F.count("*").alias("rows"),
        F.first("component_id").alias("component_id"),
        F.min(F.when(F.col("doc_id").eqNullSafe(F.col("component_id")), F.col("key"))).alias("kept_key"),
        F.sum(F.col("doc_id").eqNullSafe(F.col("component_id")).cast("int")).alias("firsts"),
    )
    grouped = counted.where("rows > 1").join(classes.select("component", F.col("key").alias("_key")), "component")
    grouped = cut_lineage(grouped.select("_key", "kept_key", F.col("component_id").alias("_first"), F.col("firsts").alias("_firsts")))
    marked = documents.select(F.struct("*").alias("row"), _describe(None)("text").alias("d"))
    marked = marked.join(small_side(grouped), F.col("d.key") == F.col("_key"), "left")
    is_first = F.col("row.doc_id").eqNullSafe(F.col("_first")) & (F.col("_key") == F.col("kept_key"))
    single = marked.where(F.col("_key").isNull() | (is_first & (F.col("_firsts") == 1))).select("row.*")
    if grouped.where("_firsts > 1").isEmpty():
        return single
    repeated = marked.where(is_first & (F.col("_firsts") > 1)).dropDuplicates(["_key"]).select("row.*")
    return single.unionByName(repeated)
