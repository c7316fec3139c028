"""Per-batch delta folders with commit records, merged as they grow in number.

A stream that maintains a table writes, for every micro-batch, only the last
change per key it saw in that batch (with its log position) into a new delta
folder, then a commit record naming the batches it covers. The table is the base rows with all
committed deltas folded in by position, so:

* a repeated batch commits the same delta again, and readers take one of them;
* a late batch holding older positions loses to newer ones, and delete
  markers stay in the deltas, so an old change cannot revive a deleted key;
* nothing is ever overwritten or removed, and each commit record is a new
  version of the table.

Every eighth batch is committed together with a delta that folds the last eight into one, every
sixty-fourth with one of the last sixty-four, and so on. A reader takes the widest delta
that starts where the one before ended: at most seven of each width, however many batches
there were, while each row is rewritten only once per width. Which batches are merged depends on
the batch number alone, so a repeated batch merges the same ones. Records are only listed,
never read: their names hold the batches and the delta's folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: So many deltas of one width are merged into one of the next.
MERGED = 8


def _commit(df: DataFrame, root: str, first: int, last: int) -> None:
    """Write the delta of batches ``first`` to ``last``, then its record."""
    name = f"b{first:012d}-{last:012d}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{root}/deltas/{name}")
    record = df.sparkSession.createDataFrame([(first, last)], "first_batch long, last_batch long")
    record.coalesce(1).write.mode("errorifexists").json(f"{root}/_commits/{name}")


def _batches(name: str) -> tuple[int, int]:
    first, last, _ = name[1:].split("-")
    return int(first), int(last)


def committed(spark: SparkSession, root: str, first: int = 0, last: int | None = None) -> list[str]:
    """Folders of the deltas that together hold batches ``first`` to ``last``, the widest ones, in batch order."""
    try:
        listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{root}/_commits").select("path")
    except AnalysisException:
        return []
    names = {r.path.rsplit("/", 2)[1] for r in listed.collect()}
    found, upto = [], first - 1
    for name in sorted(names, key=lambda name: (_batches(name)[0], -_batches(name)[1], name)):
        start, end = _batches(name)
        if start > upto and (last is None or end <= last):
            found.append(f"{root}/deltas/{name}")
            upto = end
    return found


def write_delta(df: DataFrame, root: str, batch_id: int, fold: Callable[[DataFrame], DataFrame]) -> None:
    """Commit one batch's delta rows, and the merged deltas that are due with this batch.

    ``fold`` reduces the rows of several deltas to those of one, with the same columns.
    """
    _commit(df, root, batch_id, batch_id)
    width = MERGED
    while (batch_id + 1) % width == 0:
        merge(df.sparkSession, root, df.schema, fold, batch_id + 1 - width, batch_id)
        width *= MERGED


def merge(spark: SparkSession, root: str, schema: T.StructType, fold: Callable[[DataFrame], DataFrame], first: int, last: int) -> None:
    """Commit one delta for batches ``first`` to ``last``, if there are several."""
    paths = committed(spark, root, first, last)
    if len(paths) > 1:
        _commit(fold(spark.read.schema(schema).parquet(*paths)).select(*schema.fieldNames()), root, first, last)


def read_deltas(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All committed delta rows (empty with ``schema`` when there are none)."""
    paths = committed(spark, root)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def compact(spark: SparkSession, root: str, schema: T.StructType, fold: Callable[[DataFrame], DataFrame]) -> int | None:
    """Fold every committed delta into one; returns the last batch covered (None when there is nothing to fold).

    The stream may keep running: deltas committed while this runs belong to
    later batches and are read after the compaction.
    """
    paths = committed(spark, root)
    if not paths:
        return None
    last = _batches(paths[-1].rsplit("/", 1)[1])[1]
    merge(spark, root, schema, fold, 0, last)
    return last


def fold_last(deltas: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """Per key, the delta row with the greatest ``last_pos``.

    A delta holds a key only once, so combining rows before the shuffle would save little, yet each
    task would have to sort all that it reads. Rows are therefore shuffled first.
    """
    agg = deltas.repartition(*keys).groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in value_cols]), "last_pos").alias("v"), F.max("last_pos").alias("last_pos")
    )
    return agg.select(*keys, "v.*", "last_pos")
