"""A Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it belongs.

The rows of each source form a tree, in the order of their ids: sixteen neighbours
at a time become the digest of their digests, until one is left. The sources' roots form
one more tree in the same way; its root stands for the dataset. A received copy of a row
is checked by folding its digest with the row's siblings up to the root.

Trees are worked on in blocks of 4,096 nodes, three levels high, so a source of any
size is spread over many tasks. On the way up every block is reduced to its top. On the way
down each block meets the nodes that stand beside it on its way to the root, and one task
reduces the block, joins both parts of the proofs and folds the received rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.numbering import numbered
from tidemark.session import cut_lineage

FANOUT = 16
BLOCK_LEVELS = 3

NODE = "tree long, size long, place long, node string"
PATH = "tree long, place long, node string, left array<string>, right array<string>, subroot string, root string"
PROOF = "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def row_digest(*columns: str | Column) -> Column:
    """Hex SHA-256 of the columns' values: each as its length in bytes, a colon and the value, or ``-`` for null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels_of_block(nodes: list[str], size: int, most: int) -> list[list[str]]:
    """The nodes of a block, then those of each level above; a tree of ``size`` nodes ends at one."""
    levels = [nodes]
    while size > 1 and len(levels) <= most:
        nodes = [digest("".join(nodes[k : k + FANOUT])) for k in range(0, len(nodes), FANOUT)]
        levels.append(nodes)
        size = -(-size // FANOUT)
    return levels


def siblings(levels: list[list[str]], k: int) -> tuple[list[str], list[str]]:
    """What stands left and right of node ``k`` of the lowest level, at each level below the top."""
    left, right = [], []
    for nodes in levels[:-1]:
        run = k - k % FANOUT
        left.append("".join(nodes[run:k]))
        right.append("".join(nodes[k + 1 : run + FANOUT]))
        k //= FANOUT
    return left, right


def _blocks(nodes: pd.DataFrame, width: int) -> Iterator[tuple[int, int, pd.DataFrame]]:
    """The blocks of a group of nodes: tree, number of the block, and its nodes in order."""
    nodes = nodes.sort_values(["tree", "place"])
    tree, block = nodes["tree"].to_numpy(), nodes["place"].to_numpy() // width
    cuts = np.flatnonzero((tree[1:] != tree[:-1]) | (block[1:] != block[:-1])) + 1
    for a, b in zip([0, *cuts], [*cuts, len(nodes)], strict=True):
        if b > a:
            yield int(tree[a]), int(block[a]), nodes.iloc[a:b]


def _dealt(rows: DataFrame, block: Column, groups: int) -> DataFrame:
    """Blocks dealt to groups that hold about one full block each, so that many small trees share one."""
    return rows.withColumn("deal", F.pmod(F.xxhash64("tree", block), F.lit(groups))).groupBy("deal")


def _tops(nodes: DataFrame, groups: int, levels: int) -> DataFrame:
    """One node for each block: the nodes of the next tier."""
    width = FANOUT**levels

    def reduce(group: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for tree, block, part in _blocks(group, width):
            size = int(part["size"].iloc[0])
            top = levels_of_block(part["node"].tolist(), size, levels)[-1][0]
            rows.append((tree, -(-size // width), block, top))
        return pd.DataFrame(rows, columns=["tree", "size", "place", "node"])

    block = F.floor(F.col("place") / width)
    return _dealt(nodes.select("tree", "size", "place", "node"), block, groups).applyInPandas(reduce, NODE)


def _tiers(nodes: DataFrame, levels: int) -> list[tuple[DataFrame, int]]:
    """``nodes`` and the tiers above, a block apart, up to one node for each tree; with each its number of groups."""
    tiers = []
    while True:
        largest, count = nodes.agg(F.max("size"), F.count("*")).first()
        tiers.append((nodes, 1 + count // FANOUT**levels))
        if (largest or 0) <= 1:
            return tiers
        nodes = cut_lineage(_tops(nodes, tiers[-1][1], levels))


def _met(nodes: DataFrame, outer: DataFrame, groups: int, levels: int):
    """Each block of ``nodes`` in one group with the path of its top node."""
    block = F.floor(F.col("place") / FANOUT**levels)
    return _dealt(nodes, block, groups).cogroup(_dealt(outer, F.col("place"), groups))


def _paths(nodes: DataFrame, outer: DataFrame, groups: int, levels: int) -> DataFrame:
    """The siblings of every node on its way to the root, from those of the tier above."""
    width = FANOUT**levels

    def extend(group: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        paths, rows = {(p.tree, p.place): p for p in above.itertuples()}, []
        for tree, block, part in _blocks(group, width):
            path = paths[tree, block]
            inner = levels_of_block(part["node"].tolist(), int(part["size"].iloc[0]), levels)
            for k, (place, node) in enumerate(zip(part["place"], part["node"], strict=True)):
                left, right = siblings(inner, k)
                rows.append((tree, place, node, left + list(path.left), right + list(path.right), path.subroot, path.root))
        return pd.DataFrame(rows, columns=["tree", "place", "node", "left", "right", "subroot", "root"])

    return _met(nodes, outer, groups, levels).applyInPandas(extend, PATH)


def _proofs(leaves: DataFrame, outer: DataFrame, groups: int, levels: int) -> DataFrame:
    """Proof and check of every leaf."""
    width = FANOUT**levels

    def finish(group: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        paths, rows = {(p.tree, p.place): p for p in above.itertuples()}, []
        for tree, block, part in _blocks(group, width):
            path = paths[tree, block]
            far_left, far_right = list(path.left), list(path.right)
            beyond = "".join(a + b for a, b in zip(far_left, far_right, strict=True))
            inner = levels_of_block(part["node"].tolist(), int(part["size"].iloc[0]), levels)
            for k, (doc_id, leaf, received) in enumerate(zip(part["doc_id"], part["node"], part["received"], strict=True)):
                left, right = siblings(inner, k)
                proof = digest("".join(a + b for a, b in zip(left, right, strict=True)) + beyond)
                folded = received
                for a, b in zip(left + far_left, right + far_right, strict=True):
                    folded = digest(a + folded + b)
                rows.append((doc_id, leaf, path.subroot, path.root, proof, folded, folded == path.root))
        return pd.DataFrame(rows, columns=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    return _met(leaves, outer, groups, levels).applyInPandas(finish, PROOF)


def manifest(leaves: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """For each row its leaf, the root of its source, the dataset's root, the digest of its proof, and the check of its copy.

    ``leaves`` has doc_id, source, leaf (the row's digest, see :func:`row_digest`) and
    received (the digest of the copy to check; null: the leaf itself). ``folded_root`` is what the copy
    leads to; ``verified`` says whether that is the root. The proof's digest is over the
    siblings from the leaf upwards, left to right.

    Null ids and the null source come first. Rows with the same id are ordered by
    their digests; equal rows are leaves of their own. Other columns are ignored, and an
    empty table gives an empty manifest. ``levels`` is the height of a block.
    """
    kind = leaves.schema["doc_id"].dataType
    leaves = cut_lineage(leaves.select("doc_id", "source", "leaf", F.coalesce("received", "leaf").alias("received")))
    leaves = numbered(leaves, ["source"], ["doc_id", "leaf", "received"]).select(
        F.col("group_no").alias("tree"), F.col("group_size").alias("size"), "place", F.col("leaf").alias("node"),
        F.col("doc_id").cast("string").alias("doc_id"), "received",
    )
    leaves = cut_lineage(leaves)
    sources = _tiers(leaves, levels)
    subroots = sources[-1][0]
    of_sources = subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(subroots.count()).alias("size"), F.col("tree").alias("place"), "node")
    dataset = _tiers(of_sources, levels)
    none = F.array().cast("array<string>")
    outer = dataset[-1][0].select("tree", "place", "node", none.alias("left"), none.alias("right"), F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"))
    for nodes, groups in reversed(dataset[:-1]):
        outer = cut_lineage(_paths(nodes, outer, groups, levels))
    outer = outer.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "node", "left", "right", F.col("node").alias("subroot"), "root")
    for nodes, groups in reversed(sources[1:-1]):
        outer = cut_lineage(_paths(nodes, outer, groups, levels))
    return _proofs(leaves, outer, sources[0][1], levels).withColumn("doc_id", F.col("doc_id").cast(kind))
