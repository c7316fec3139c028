"""The manifest against one built by hand, level by level."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tidemark.llm.manifest import manifest, row_digest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """The root, and for each node its siblings as (left, right) pairs from below."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, places):
            run = k // 16 * 16
            path.append(("".join(nodes[run:k]), "".join(nodes[k + 1 : run + 16])))
        nodes = [sha("".join(nodes[k : k + 16])) for k in range(0, len(nodes), 16)]
        places = [k // 16 for k in places]
    return nodes[0], paths


def by_hand(rows):
    """Expected manifest rows of (doc_id, source, leaf, received)."""
    def first(x):
        return (x is not None, x)

    rows = sorted(rows, key=lambda r: (first(None if r[1] is None else r[1].encode()), first(r[0]), r[2]))
    sources = [list(g) for _, g in groupby(rows, key=lambda r: r[1])]
    trees = [tree([r[2] for r in g]) for g in sources]
    root, upper = tree([t[0] for t in trees])
    for group, (subroot, paths), beyond in zip(sources, trees, upper):
        for (doc_id, _, leaf, received), path in zip(group, paths):
            folded = received or leaf
            for left, right in path + beyond:
                folded = sha(left + folded + right)
            yield doc_id, leaf, subroot, root, sha("".join(a + b for a, b in path + beyond)), folded, folded == root


SIZES = {"one": [1], "small": [2, 1, 16, 17], "tall": [700, 1, 15, 257], "many": [1] * 40 + [3] * 300}


@pytest.mark.parametrize("sizes", SIZES.values(), ids=SIZES)
@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_equals_one_built_by_hand(spark, sizes, levels):
    rows = []
    for s, n in enumerate(sizes):
        for k in range(n):
            leaf = sha(f"{s}.{k}")
            rows.append((k * 7 % n, f"é{s}" if s else None, leaf, sha("changed") if k % 5 == 4 else None))
    rows.append((None, "é1", sha("x"), None))
    rows += [(0, "é1", sha("twice"), None)] * 2
    df = spark.createDataFrame(rows, "doc_id long, source string, leaf string, received string").repartition(7)
    got = manifest(df.withColumn("tree", F.lit("clash")).withColumn("place", F.lit(None)), levels)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(by_hand(rows), key=str)


def test_empty_table_has_an_empty_manifest(spark):
    assert manifest(spark.createDataFrame([], "doc_id int, source string, leaf string, received string")).collect() == []


def test_digest_tells_null_from_text(spark):
    row = spark.sql("SELECT 12L a, CAST(NULL AS STRING) b, 'é-' c").select(row_digest("a", "b", "c")).first()
    assert row[0] == sha("2:12-3:é-")
