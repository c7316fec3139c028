"""Taking back a spell of faulty writes without restoring whole shards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.bounded import found_once, small_side
from tidemark.functions.logpos import IMAGE, ROW_KEY, position
from tidemark.session import cut_lineage


def faulty_writes_undo(base: DataFrame, changes: DataFrame, t1: str, t2: str) -> DataFrame:
    """What to do with each row written between T1 and T2 to have it as before.

    The spell runs from each shard's first change logged after T1 to just before its first one
    logged after T2. ``action`` is ``insert``, ``update`` or ``delete``; or ``conflict`` if the row was written again
    since, which someone has to look at. The values are those from before the spell. Rows that the spell left as they were need nothing.

    The log is reduced to the written rows first if their keys can be broadcast. Otherwise each task combines its changes
    per key and the rows not written are dropped after that, as a join by key would shuffle the whole log.
    """
    def first_after(t: str):
        return F.min(F.when(F.col("log_ts") > F.lit(t).cast("timestamp_ntz"), position()))

    spells = found_once(changes.groupBy("shard_id").agg(first_after(t1).alias("from"), first_after(t2).alias("upto")).where(F.col("from").isNotNull()))
    log = changes.join(spells, "shard_id")
    since = F.coalesce(position() >= F.col("upto"), F.lit(False))
    within = (position() >= F.col("from")) & ~since
    written = cut_lineage(log.where(within).select(*ROW_KEY).distinct())
    listed = small_side(written)
    if listed is not written:
        log, base = log.join(listed, ROW_KEY, "left_semi"), base.join(listed, ROW_KEY, "left_semi")

    state, earlier = F.struct("op", *IMAGE), F.when(position() < F.col("from"), position())
    last = log.groupBy(*ROW_KEY).agg(
        F.max_by(state, earlier).alias("earlier"), F.max_by(state, position()).alias("present"), F.bool_or(since).alias("again"),
        F.bool_or(within).alias("written"),
    ).where("written")
    first = base.select(*ROW_KEY, F.struct(F.lit("I").alias("op"), *IMAGE).alias("first"))
    rows = last.join(first, ROW_KEY, "left").withColumn("earlier", F.coalesce("earlier", "first"))
    was, there = F.coalesce(F.col("earlier.op") != "D", F.lit(False)), F.col("present.op") != "D"
    same = F.struct(*[F.col(f"earlier.{c}") for c in IMAGE]).eqNullSafe(F.struct(*[F.col(f"present.{c}") for c in IMAGE]))
    action = F.when(F.col("again"), "conflict").when(was & ~there, "insert").when(~was & there, "delete").when(was & there & ~same, "update")
    values = [F.when(was, F.col(f"earlier.{c}")).alias(c) for c in IMAGE]
    return rows.select(*ROW_KEY, action.alias("action"), *values).where(F.col("action").isNotNull())
