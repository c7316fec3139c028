"""Distributed transactions and the global commit log.

A distributed transaction has a branch on each shard it touched, all sharing
``txn_id`` within a cluster; the commit log holds one decision
(``commit``/``abort``) per transaction with its ``prepare_ts``. Transactions are
small, so grouping by ``(cluster, txn_id)`` spreads evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.bounded import found_once, small_side
from tidemark.functions.logpos import position
from tidemark.operators import changelog as cl
from tidemark.session import cut_lineage

COMMIT_COLUMNS = ["comp_node_id", "txn_id", "next_txn_cmd", "prepare_ts", "cluster"]


def _ts(t: str):
    return F.lit(t).cast("timestamp_ntz")


def commit_log_cut(commit_log: DataFrame, cut_ts: str) -> DataFrame:
    """Decisions prepared at or before the cut (inclusive), any command.

    A row with a NULL field cannot be read back and is dropped; identical rows
    appear once.
    """
    c = commit_log.where(F.col("prepare_ts") <= _ts(cut_ts))
    for col in COMMIT_COLUMNS:
        c = c.where(F.col(col).isNotNull())
    return c.select(*COMMIT_COLUMNS).distinct()


def export_lines(cut: DataFrame) -> DataFrame:
    """``node;txn;cmd;ts`` lines with their cluster; fails on a NULL field,
    since joining would otherwise shift the columns."""
    fields = [
        F.col("comp_node_id"),
        F.col("txn_id").cast("string"),
        F.col("next_txn_cmd"),
        F.date_format("prepare_ts", "yyyy-MM-dd HH:mm:ss.SSSSSS"),
    ]
    any_null = F.greatest(*[f.isNull().cast("int") for f in fields]) == 1
    checked = F.when(any_null, F.raise_error(F.lit("commit log row with a NULL field"))).otherwise(F.concat_ws(";", *fields))
    return cut.select("cluster", checked.alias("line"))


def commit_log_export(cut: DataFrame, out_dir: str) -> DataFrame:
    """Write one headerless text output per cluster and return the lines read back."""
    spark = cut.sparkSession
    export_lines(cut).write.mode("errorifexists").partitionBy("cluster").text(out_dir)
    back = spark.read.schema("value string, cluster string").text(out_dir).select("cluster", F.col("value").alias("line"))
    return back.distinct()


def committed_by(commit_log: DataFrame, cut_ts: str) -> DataFrame:
    """``(cluster, txn_id)`` of transactions the cut at T commits."""
    c = commit_log.where((F.col("next_txn_cmd") == "commit") & (F.col("prepare_ts") <= _ts(cut_ts)))
    return c.select("cluster", "txn_id").distinct()


def split_txns_at_time(changes: DataFrame, t: str) -> DataFrame:
    """Distributed transactions a plain per-shard cut at T splits."""
    d = cl.distinct_changes(changes.where(F.col("txn_id").isNotNull()))
    stops = found_once(cl.stop_points(changes, t))
    flagged = d.join(stops, "shard_id", "left").withColumn(
        "kept", F.col("stop").isNull() | (position() < F.col("stop"))
    )
    agg = flagged.groupBy("cluster", "txn_id").agg(
        F.countDistinct(F.when(F.col("kept"), F.col("shard_id"))).alias("kept_shards"),
        F.countDistinct(F.when(~F.col("kept"), F.col("shard_id"))).alias("cut_shards"),
        F.sum(F.col("kept").cast("long")).alias("kept_changes"),
        F.sum((~F.col("kept")).cast("long")).alias("cut_changes"),
    )
    return agg.where((F.col("kept_changes") > 0) & (F.col("cut_changes") > 0))


def consistent_cut_positions(changes: DataFrame, t: str) -> DataFrame:
    """The greatest per-shard prefix cut inside the cut at T that splits no
    distributed transaction.

    Each transaction's branches are reduced to one row per (transaction, shard)
    with its first and last position there. Every round pulls a shard's cut
    back to before the first change of any transaction the current cuts split,
    until no cut moves. The cut table holds one row per shard; the branch table
    is checkpointed once and joined with it each round.
    """
    d = cl.distinct_changes(changes)
    start = found_once(cl.stop_points(changes, t, name="cut"))
    branches = cut_lineage(
        d.where(F.col("txn_id").isNotNull())
        .groupBy("cluster", "txn_id", "shard_id")
        .agg(F.min(position()).alias("first"), F.max(position()).alias("last"))
    )
    shards = d.select("shard_id").distinct()
    # fresh column ids: the cut table and the branch table both descend from ``d``
    fresh = [F.col("shard_id").alias("shard_id"), F.col("cut").alias("cut")]
    cuts = small_side(cut_lineage(shards.join(start, "shard_id", "left").select(*fresh)))
    while True:  # cuts only move back, so this ends
        b = branches.join(cuts, "shard_id")
        kept_any = F.col("cut").isNull() | (F.col("first") < F.col("cut"))
        cut_any = F.col("cut").isNotNull() & (F.col("last") >= F.col("cut"))
        split = (
            b.groupBy("cluster", "txn_id")
            .agg(F.max(kept_any.cast("int")).alias("k"), F.max(cut_any.cast("int")).alias("c"))
            .where((F.col("k") == 1) & (F.col("c") == 1))
            .select("cluster", "txn_id")
        )
        pulls = (
            b.join(split, ["cluster", "txn_id"], "left_semi")
            .where(kept_any)
            .groupBy("shard_id")
            .agg(F.min("first").alias("pull"))
        )
        new_cuts = cuts.join(pulls, "shard_id", "left").select(
            "shard_id",
            F.when(F.col("pull").isNull(), F.col("cut"))
            .when(F.col("cut").isNull(), F.col("pull"))
            .otherwise(F.least("cut", "pull"))
            .alias("cut"),
        )
        new_cuts = small_side(cut_lineage(new_cuts.select(*fresh)))
        if new_cuts.join(cuts.withColumnRenamed("cut", "old"), "shard_id").where(~F.col("cut").eqNullSafe(F.col("old"))).limit(1).count() == 0:
            break
        cuts = new_cuts
    flagged = d.join(cuts, "shard_id").join(start.withColumnRenamed("cut", "start_cut"), "shard_id", "left")
    kept = F.col("cut").isNull() | (position() < F.col("cut"))
    in_start = F.col("start_cut").isNull() | (position() < F.col("start_cut"))
    out = flagged.groupBy("shard_id").agg(
        F.sum(kept.cast("long")).alias("kept_changes"),
        F.max(F.when(kept, position())).alias("last"),
        F.sum((in_start & ~kept).cast("long")).alias("dropped_changes"),
    )
    return out.select(
        "shard_id",
        "kept_changes",
        F.col("last.f").alias("last_file_idx"),
        F.col("last.p").alias("last_pos"),
        "dropped_changes",
    )


def txn_branch_audit(changes: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Per distributed transaction: its branches, time range and decision."""
    d = cl.distinct_changes(changes.where(F.col("txn_id").isNotNull()))
    tx = d.groupBy("cluster", "txn_id").agg(
        F.countDistinct("shard_id").alias("shards"),
        F.count(F.lit(1)).alias("changes"),
        F.min("log_ts").alias("first_log_ts"),
        F.max("log_ts").alias("last_log_ts"),
    )
    dec = commit_log.groupBy("cluster", "txn_id").agg(
        F.max((F.col("next_txn_cmd") == "commit").cast("int")).alias("has_commit"),
        F.max((F.col("next_txn_cmd") == "abort").cast("int")).alias("has_abort"),
        F.max("prepare_ts").alias("prepare_ts"),
    )
    j = tx.join(dec, ["cluster", "txn_id"], "left")
    decision = (
        F.when((F.col("has_commit") == 1) & (F.col("has_abort") == 1), "conflict")
        .when(F.col("has_commit") == 1, "commit")
        .when(F.col("has_abort") == 1, "abort")
    )
    return j.select("cluster", "txn_id", "shards", "changes", "first_log_ts", "last_log_ts", decision.alias("decision"), "prepare_ts")


def in_doubt_txns(changes: DataFrame, commit_log: DataFrame, t: str) -> DataFrame:
    """Distributed transactions with a branch logged by T but no decision by T."""
    tx = changes.where(F.col("txn_id").isNotNull()).groupBy("cluster", "txn_id").agg(
        F.countDistinct("shard_id").alias("shards"),
        F.min("log_ts").alias("first_log_ts"),
        F.max((F.col("log_ts") <= _ts(t)).cast("int")).alias("early"),
    )
    tx = tx.where(F.col("early") == 1)
    decided = commit_log.where(F.col("prepare_ts") <= _ts(t)).select("cluster", "txn_id").distinct()
    undecided = tx.join(decided, ["cluster", "txn_id"], "left_anti")
    later = (
        commit_log.where(F.col("prepare_ts") > _ts(t))
        .groupBy("cluster", "txn_id")
        .agg(
            F.min(
                F.struct(
                    F.col("prepare_ts"),
                    F.when(F.col("next_txn_cmd") == "abort", 0).otherwise(1).alias("rank"),
                    F.col("next_txn_cmd"),
                )
            ).alias("d")
        )
    )
    j = undecided.join(later, ["cluster", "txn_id"], "left")
    return j.select(
        "cluster", "txn_id", "shards", "first_log_ts",
        F.col("d.next_txn_cmd").alias("later_decision"), F.col("d.prepare_ts").alias("later_prepare_ts"),
    )


def commit_delay_stats(changes: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Per cluster and day, how long decisions trail their transaction's last branch."""
    last = changes.where(F.col("txn_id").isNotNull()).groupBy("cluster", "txn_id").agg(F.max("log_ts").alias("last_ts"))
    dec = (
        commit_log.where(F.col("prepare_ts").isNotNull())
        .groupBy("cluster", "txn_id")
        .agg(F.min("prepare_ts").alias("decided_ts"))
    )
    j = last.join(dec, ["cluster", "txn_id"])
    delay = F.timestamp_diff("MICROSECOND", F.col("last_ts"), F.col("decided_ts")) / F.lit(1_000_000.0)
    j = j.select("cluster", F.to_date("decided_ts").alias("day"), delay.alias("delay_s"))
    return j.groupBy("cluster", "day").agg(
        F.count(F.lit(1)).alias("txns"),
        F.avg("delay_s").alias("mean_delay_s"),
        F.max("delay_s").alias("max_delay_s"),
        F.sum((F.col("delay_s") > 60).cast("long")).alias("late_txns"),
    )
