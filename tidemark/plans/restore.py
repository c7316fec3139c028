"""Restores: planning, point-in-time, latest-snapshot and consistent restores.

A restore of a shard to time T starts from its latest data snapshot taken
strictly before T and less than a day old, then replays the shard's log from
the position recorded with the snapshot up to the stop point for T. Only the
plan (one row per shard) and small position tables are brought together with
the log; the log itself is read once and shuffled by row key for the apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.bounded import found_once, small_side
from tidemark.functions.logpos import ROW_COLUMNS
from tidemark.operators import changelog as cl
from tidemark.operators.snapshots import snapshot_asof
from tidemark.operators.transactions import committed_by
from tidemark.sources.listing import data_snapshots, log_segments
from tidemark.sources.positions import binlog_info
from tidemark.session import work_dir


def _ts(t: str):
    return F.lit(t).cast("timestamp_ntz")


def restore_plan(catalog: DataFrame, info_files: DataFrame, restore_ts: str) -> DataFrame:
    """Per shard: the snapshot, start position and segments a restore to T needs.

    Columns: shard_id, snapshot_path, snapshot_ts, age_s, status, start_file_idx,
    start_pos, last_segment, segment_count, has_gap. ``last_segment`` is the
    first segment closing after T; ``has_gap`` is true when a segment number
    between the start and it is missing from the archive.
    """
    snaps = data_snapshots(catalog)
    segs = log_segments(catalog)
    shards = snaps.select("shard_id").union(segs.select("shard_id")).distinct()
    requests = shards.select("shard_id", _ts(restore_ts).alias("restore_ts"))
    chosen = snapshot_asof(requests, snaps)
    info = binlog_info(info_files).select(
        F.col("snapshot_path").alias("i_path"), F.col("file_idx").alias("start_file_idx"), F.col("pos").alias("start_pos")
    )
    plan = chosen.join(info, chosen.snapshot_path == info.i_path, "left").drop("i_path")
    last = (
        segs.where(F.col("segment_ts") > _ts(restore_ts))
        .groupBy(F.col("shard_id").alias("l_shard"))
        .agg(F.min("segment_no").alias("last_segment"))
    )
    plan = plan.join(last, plan.shard_id == last.l_shard, "left").drop("l_shard")
    in_range = (
        plan.select("shard_id", "start_file_idx", "last_segment")
        .join(segs.select(F.col("shard_id").alias("g_shard"), "segment_no"), F.col("shard_id") == F.col("g_shard"))
        .where(F.col("segment_no").between(F.col("start_file_idx"), F.col("last_segment")))
        .groupBy(F.col("shard_id").alias("c_shard"))
        .agg(F.countDistinct("segment_no").alias("n"))
    )
    plan = plan.join(in_range, plan.shard_id == in_range.c_shard, "left")
    defined = F.col("start_file_idx").isNotNull() & F.col("last_segment").isNotNull()
    count = F.when(defined, F.coalesce(F.col("n"), F.lit(0))).cast("long")
    span = F.col("last_segment").cast("long") - F.col("start_file_idx") + 1
    return plan.select(
        "shard_id",
        "snapshot_path",
        "snapshot_ts",
        "age_s",
        "status",
        F.col("start_file_idx").cast("int").alias("start_file_idx"),
        F.col("start_pos").cast("long").alias("start_pos"),
        F.col("last_segment").cast("int").alias("last_segment"),
        count.alias("segment_count"),
        F.when(defined, count < F.greatest(span, F.lit(0))).alias("has_gap"),
    )


def snapshot_state(base: DataFrame, changes: DataFrame, starts: DataFrame) -> DataFrame:
    """Each shard's contents at its snapshot: ``base`` with the changes before the
    snapshot's recorded position ``(start_file_idx, start_pos)`` applied.

    This is what the archived data snapshot holds; shards absent from
    ``starts`` are left out.
    """
    ends = starts.select("shard_id", F.col("start_file_idx").alias("end_file_idx"), F.col("start_pos").alias("end_pos"))
    b = base.join(starts.select("shard_id"), "shard_id", "left_semi")
    return cl.apply_changes(b, cl.before_position(changes, ends))


def point_in_time_restore(base: DataFrame, changes: DataFrame, plan: DataFrame, restore_ts: str) -> DataFrame:
    """Every planned shard's tables as they stood at T.

    ``plan`` comes from :func:`restore_plan`; only shards whose status is ``ok`` with a known start position are
    restored. A snapshot holds ``base`` with the log before its recorded position applied. Replay starts there and
    stops before the shard's first change with ``log_ts > T``. Both parts of the log are applied in one
    aggregation, so it is read once to find where to stop and once to apply it.
    """
    known = (F.col("status") == "ok") & F.col("start_file_idx").isNotNull() & F.col("start_pos").isNotNull()
    ok = found_once(plan.where(known).select("shard_id", "start_file_idx", "start_pos"))
    stops = found_once(cl.stop_points(cl.from_position(changes, ok), restore_ts))
    shards = ok.select("shard_id")
    log = cl.until_time(changes.join(shards, "shard_id", "left_semi"), restore_ts, stops=stops)
    return cl.apply_changes(base.join(shards, "shard_id", "left_semi"), log)


def restore_report(plan: DataFrame, resume: DataFrame | None = None) -> DataFrame:
    """Shards a restore to T cannot do cleanly, with the reason: no snapshot,
    a stale one, no recorded start position, no segment closing after T (the
    archive may end early), a gap in the segments to replay, or -- given the
    snapshots' resume points (:func:`tidemark.operators.audit.resume_points`)
    -- a first transaction after the snapshot that is not the successor of its
    recorded GTID, meaning transactions are missing from the log."""
    if resume is not None:
        plan = plan.join(
            resume.select("snapshot_path", "applied_seq", "resume_seq"), "snapshot_path", "left"
        )
        broken = F.col("resume_seq").isNotNull() & (F.col("resume_seq") != F.col("applied_seq") + 1)
    else:
        broken = F.lit(False)
    reason = (
        F.when(F.col("status") == "none", "no snapshot before T")
        .when(F.col("status") == "stale", "snapshot older than a day")
        .when(F.col("start_file_idx").isNull() | F.col("start_pos").isNull(), "no recorded start position")
        .when(F.col("last_segment").isNull(), "no segment closes after T")
        .when(F.col("has_gap"), "missing segments in the replay range")
        .when(broken, "GTID sequence does not continue after the snapshot")
    )
    return plan.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "shard_id", "reason", "status", "snapshot_path", "age_s", "start_file_idx", "last_segment", "segment_count", "has_gap"
    )


class RestoreRefused(RuntimeError):
    """A strict restore found shards it cannot restore cleanly."""


def check_plan(plan: DataFrame, allow_partial: bool = False, resume: DataFrame | None = None) -> None:
    """Refuse a restore whose plan has problems: any shard without a fresh
    snapshot and start position, or with missing segments in its replay range,
    and -- unless ``allow_partial`` -- any shard with no segment closing after T,
    since its archive may end before T. The error names the table that lists every
    refused shard with its reason, and the first few of them."""
    report = restore_report(plan, resume)
    if allow_partial:
        report = report.where(F.col("reason") != "no segment closes after T")
    path = work_dir(plan.sparkSession, "refused_restore")
    report.write.parquet(path)
    refused = plan.sparkSession.read.schema(report.schema).parquet(path)
    if n := refused.count():
        first = "; ".join(f"shard {r.shard_id}: {r.reason}" for r in refused.orderBy("shard_id").limit(5).collect())
        raise RestoreRefused(f"{n} shards cannot be restored, all listed in {path}: {first}")


def snapshot_latest_restore(base: DataFrame, changes: DataFrame, plan: DataFrame) -> DataFrame:
    """Each shard as its latest fresh snapshot holds it, with no later log replayed."""
    ok = small_side(
        plan.where((F.col("status") == "ok") & F.col("start_file_idx").isNotNull() & F.col("start_pos").isNotNull()).select(
            "shard_id", "start_file_idx", "start_pos", "snapshot_path"
        )
    )
    rows = snapshot_state(base, changes, ok.select("shard_id", "start_file_idx", "start_pos"))
    return rows.join(ok.select("shard_id", "snapshot_path"), "shard_id").select(*ROW_COLUMNS, "snapshot_path")


def consistent_restore(base: DataFrame, changes: DataFrame, commit_log: DataFrame, restore_ts: str) -> DataFrame:
    """All shards at T with every distributed transaction wholly in or out.

    Local changes (NULL ``txn_id``) follow the per-shard stop point for T. A
    change of a distributed transaction counts, wherever it lies in the log,
    only if the commit log cut at T holds a ``commit`` for it.
    """
    committed = committed_by(commit_log, restore_ts)
    local = cl.until_time(changes.where(F.col("txn_id").isNull()), restore_ts, stops=found_once(cl.stop_points(changes, restore_ts)))
    dist = changes.where(F.col("txn_id").isNotNull()).join(committed, ["cluster", "txn_id"], "left_semi")
    return cl.apply_changes(base, local.unionByName(dist))
