"""The packaged jobs: each reads the tables under a root folder and returns a DataFrame.

Every function takes ``(spark, root)``, where ``root`` holds the tables as
``<name>.parquet`` (a file or a folder of files), plus keyword parameters with
the defaults used in operation. Jobs that write (snapshots, restores, exports,
streams) write under a fresh folder in the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.bounded import found_once, small_side
from tidemark.functions.logpos import ROW_COLUMNS, position
from tidemark.operators import (
    audit, changelog as cl, ddl, expansion, load, moves, replica, routing, snapshots, transactions as tx, undo,
)
from tidemark.plans import archived, catalog as cat_plans, cluster, cutover, restore
from tidemark.session import cut_lineage, work_dir
from tidemark.sources import listing, positions, publish, segments
from tidemark.sources.tables import read_table, stream_table
from tidemark.streaming import apply as sapply, counts as scounts, feed, progress

#: Restore time used by the restore jobs.
RESTORE_TS = "2026-03-15 14:02:38"
#: Restore time used with the archived snapshots' own rows.
ARCHIVE_RESTORE_TS = "2026-03-08 01:30:00"
#: Time of the transaction-aware restore from archived snapshots.
ARCHIVE_CONSISTENT_TS = "2026-03-08 12:23:00"
#: Cut time used by the consistent (transaction-aware) jobs.
CONSISTENT_TS = "2026-03-15 12:23:00"
#: Request times of the snapshot as-of report.
ASOF_TIMES = ("2026-03-15 14:02:38", "2026-03-16 01:59:59", "2026-03-16 02:00:00", "2026-03-20 14:00:00")
#: Snapshot time and id of the snapshot writer.
SNAPSHOT_TS = "2026-03-10 02:00:00"
SNAPSHOT_ID = "snap_20260310"
#: First and last day of the daily reports.
FIRST_DAY = "2026-03-01"
LAST_DAY = "2026-03-30"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return listing.archive_catalog(_t(spark, root, "archive_listing"))


# ---------------------------------------------------------------- archive and positions


def archive_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalog of archived snapshots, schema dumps and log segments."""
    return _catalog(spark, root)


def snapshot_asof(spark: SparkSession, root: str, times: tuple[str, ...] = ASOF_TIMES) -> DataFrame:
    """For every shard with a snapshot and each request time, the snapshot a restore would use."""
    snaps = listing.data_snapshots(_catalog(spark, root))
    requests = snaps.select("shard_id").distinct().withColumn("restore_ts", F.explode(F.array(*[F.lit(t).cast("timestamp_ntz") for t in times])))
    out = snapshots.snapshot_asof(requests, snaps)
    return out.select("shard_id", "restore_ts", "snapshot_path", "snapshot_ts", "age_s", "status")


def segment_select(spark: SparkSession, root: str, restore_ts: str = RESTORE_TS) -> DataFrame:
    """Log segments a replay to T needs, per shard."""
    segs = listing.log_segments(_catalog(spark, root))
    requests = segs.select("shard_id").distinct().withColumn("restore_ts", F.lit(restore_ts).cast("timestamp_ntz"))
    out = snapshots.segment_select(requests, segs)
    return out.select("path", "shard_id", "segment_no", "segment_ts").distinct()


def gtid_positions(spark: SparkSession, root: str) -> DataFrame:
    """GTID-set entries recorded with each snapshot."""
    return positions.gtid_positions(_t(spark, root, "position_files"))


def dump_positions(spark: SparkSession, root: str) -> DataFrame:
    """Start positions of table-move dumps."""
    return positions.dump_positions(_t(spark, root, "position_files"))


def segment_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing log segment numbers per shard."""
    return audit.segment_gap_report(_catalog(spark, root))


def snapshot_coverage(spark: SparkSession, root: str, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """Snapshots per shard and day, and seconds without a fresh snapshot."""
    return audit.snapshot_coverage(_catalog(spark, root), first_day, last_day)


def archive_usage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes archived per cluster, kind and day."""
    return listing.archive_usage_daily(_t(spark, root, "archive_listing"))


def archive_retention_plan(spark: SparkSession, root: str, now: str = "2026-03-31 00:00:00", keep_days: int = 7) -> DataFrame:
    """Archived files to keep so every restore time in the window stays possible."""
    return audit.archive_retention_plan(_catalog(spark, root), now, keep_days)


def restore_plan(spark: SparkSession, root: str, restore_ts: str = RESTORE_TS) -> DataFrame:
    """Per shard, what a restore to T needs, with freshness and gap verdicts."""
    return restore.restore_plan(_catalog(spark, root), _t(spark, root, "position_files"), restore_ts)


def _chosen_resume_points(spark: SparkSession, root: str, plan: DataFrame) -> DataFrame:
    """Resume points of the snapshots a restore plan chose."""
    chosen = small_side(plan.select(F.regexp_replace("snapshot_path", r"\.tgz$", "/xtrabackup_binlog_info").alias("path")))
    files = _t(spark, root, "position_files").join(chosen, "path", "left_semi")
    return audit.resume_points(files, _t(spark, root, "row_changes"))


def restore_report(spark: SparkSession, root: str, restore_ts: str = RESTORE_TS) -> DataFrame:
    """Shards a restore to T cannot do cleanly, and why; the chosen snapshots'
    GTID continuity is checked against the log."""
    plan = cut_lineage(restore.restore_plan(_catalog(spark, root), _t(spark, root, "position_files"), restore_ts))
    return restore.restore_report(plan, _chosen_resume_points(spark, root, plan))


def snapshot_position_check(spark: SparkSession, root: str) -> DataFrame:
    """Recorded snapshot positions checked against the log."""
    return audit.snapshot_position_check(_t(spark, root, "position_files"), _t(spark, root, "row_changes"))


def gtid_locate(spark: SparkSession, root: str) -> DataFrame:
    """Where replay resumes after each snapshot."""
    return audit.gtid_locate(_t(spark, root, "position_files"), _t(spark, root, "row_changes"))


# ---------------------------------------------------------------- change log


def changelog_scan(spark: SparkSession, root: str) -> DataFrame:
    """The whole log, each change once, numbered per shard in log order."""
    return cl.log_sequence(_t(spark, root, "row_changes"))


def changelog_compact(spark: SparkSession, root: str) -> DataFrame:
    """Each key's last change (delete markers kept) and its change count."""
    return cl.compact(_t(spark, root, "row_changes"))


def changelog_from_position(spark: SparkSession, root: str, day_token: str = "D2026#03#15") -> DataFrame:
    """The log from each shard's chosen snapshot position on."""
    starts = small_side(audit.snapshot_starts(_t(spark, root, "position_files"), day_token))
    return cl.distinct_changes(cl.from_position(_t(spark, root, "row_changes"), starts))


def changelog_until_time(spark: SparkSession, root: str, restore_ts: str = RESTORE_TS) -> DataFrame:
    """Each shard's log cut at T as a prefix of log order."""
    return cl.distinct_changes(cl.until_time(_t(spark, root, "row_changes"), restore_ts))


def changelog_table_filter(
    spark: SparkSession, root: str, specs: str = "billing.ledger.invoices_4, shop.public.orders ,billing.ledger.refunds_21"
) -> DataFrame:
    """Changes to the listed tables only."""
    return cl.distinct_changes(cl.table_filter(_t(spark, root, "row_changes"), specs))


def changelog_apply(spark: SparkSession, root: str) -> DataFrame:
    """The base snapshot with the whole log applied."""
    return cl.apply_changes(_t(spark, root, "base_rows"), _t(spark, root, "row_changes"))


def clock_step_report(spark: SparkSession, root: str) -> DataFrame:
    """Changes logged after the server clock stepped back."""
    return audit.clock_step_report(_t(spark, root, "row_changes"))


def gtid_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing GTID numbers per shard."""
    return audit.gtid_gap_report(_t(spark, root, "row_changes"))


def segment_index(spark: SparkSession, root: str) -> DataFrame:
    """Per segment: position, time and GTID ranges."""
    return audit.segment_index(_t(spark, root, "row_changes"))


def absent_key_changes(spark: SparkSession, root: str) -> DataFrame:
    """Updates and deletes of rows that do not exist at that point."""
    return audit.absent_key_changes(_t(spark, root, "base_rows"), _t(spark, root, "row_changes"))


def row_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every row with its validity interval."""
    return audit.row_version_history(_t(spark, root, "base_rows"), _t(spark, root, "row_changes"))


def net_changes_between(spark: SparkSession, root: str, t1: str = "2026-03-10 00:00:00", t2: str = "2026-03-20 00:00:00") -> DataFrame:
    """Rows that differ between the states at two times."""
    return audit.net_changes_between(_t(spark, root, "base_rows"), _t(spark, root, "row_changes"), t1, t2)


def faulty_writes_undo(spark: SparkSession, root: str, t1: str = "2026-03-15 09:00:00", t2: str = "2026-03-15 12:00:00") -> DataFrame:
    """How to bring back each row written between two times, and which rows were written again since."""
    return undo.faulty_writes_undo(_t(spark, root, "base_rows"), _t(spark, root, "row_changes"), t1, t2)


def daily_state_checksums(spark: SparkSession, root: str, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """End-of-day row counts and sums per shard and table."""
    return audit.daily_state_checksums(_t(spark, root, "base_rows"), _t(spark, root, "row_changes"), first_day, last_day)


def change_volume_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly change volume per shard, table and operation."""
    return load.change_volume_hourly(_t(spark, root, "row_changes"))


def hot_keys_topk(spark: SparkSession, root: str, k: int = load.TOP_K) -> DataFrame:
    """The most-changed rows of each table."""
    return load.hot_keys_topk(_t(spark, root, "row_changes"), k)


def approx_keys_touched(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct rows changed per shard, table and day."""
    return load.approx_keys_touched(_t(spark, root, "row_changes"))


def txn_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Transaction size quantiles per cluster and day."""
    return load.txn_size_quantiles(_t(spark, root, "row_changes"))


def expansion_plan(spark: SparkSession, root: str) -> DataFrame:
    """Tables to move to one new shard per cluster so that the change load evens out."""
    return expansion.expansion_plan(_t(spark, root, "row_changes"))


def shard_load_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily change load per shard and its hottest row's share."""
    return load.shard_load_daily(_t(spark, root, "row_changes"))


# ---------------------------------------------------------------- transactions


def commit_log_cut(spark: SparkSession, root: str, cut_ts: str = CONSISTENT_TS) -> DataFrame:
    """Commit decisions prepared by the cut time."""
    return tx.commit_log_cut(_t(spark, root, "commit_decisions"), cut_ts)


def commit_log_export(spark: SparkSession, root: str, cut_ts: str = CONSISTENT_TS) -> DataFrame:
    """The cut commit log written as text per cluster, read back."""
    cut = tx.commit_log_cut(_t(spark, root, "commit_decisions"), cut_ts)
    return tx.commit_log_export(cut, work_dir(spark, "commit_log_export"))


def split_txns_at_time(spark: SparkSession, root: str, t: str = CONSISTENT_TS) -> DataFrame:
    """Distributed transactions a plain time cut would split."""
    return tx.split_txns_at_time(_t(spark, root, "row_changes"), t)


def consistent_cut_positions(spark: SparkSession, root: str, t: str = CONSISTENT_TS) -> DataFrame:
    """The greatest transaction-consistent per-shard cut at T."""
    return tx.consistent_cut_positions(_t(spark, root, "row_changes"), t)


def txn_branch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Branches, time range and decision of each distributed transaction."""
    return tx.txn_branch_audit(_t(spark, root, "row_changes"), _t(spark, root, "commit_decisions"))


def in_doubt_txns(spark: SparkSession, root: str, t: str = CONSISTENT_TS) -> DataFrame:
    """Transactions with branches by T but no decision by T."""
    return tx.in_doubt_txns(_t(spark, root, "row_changes"), _t(spark, root, "commit_decisions"), t)


def commit_delay_stats(spark: SparkSession, root: str) -> DataFrame:
    """How long commit decisions trail their last branch, per cluster and day."""
    return tx.commit_delay_stats(_t(spark, root, "row_changes"), _t(spark, root, "commit_decisions"))


# ---------------------------------------------------------------- snapshots and restores


def _snapshot_copy(spark: SparkSession, root: str, snapshot_ts: str) -> tuple[DataFrame, DataFrame]:
    """Every shard's rows at the snapshot time, and each shard's last included change."""
    base = _t(spark, root, "base_rows")
    changes = _t(spark, root, "row_changes")
    stops = found_once(cl.stop_points(changes, snapshot_ts))
    included = cl.until_time(changes, snapshot_ts, stops=stops)
    rows = cl.apply_changes(base, included)
    last = included.groupBy("shard_id").agg(
        F.max_by(F.struct("log_file_idx", "log_pos", "gtid_uuid", "gtid_seq"), position()).alias("l")
    ).select("shard_id", "l.*")
    return rows, last


MANIFEST_COLUMNS = [
    "snapshot_id", "cluster", "shard_id", "db_name", "table_name", "snapshot_ts", "row_count", "log_file_idx", "log_pos",
    "gtid_uuid", "gtid_seq",
]


def snapshot_write(spark: SparkSession, root: str, snapshot_ts: str = SNAPSHOT_TS, snapshot_id: str = SNAPSHOT_ID, archive: str | None = None) -> DataFrame:
    """Archive every shard's tables as of the snapshot time; returns the manifest."""
    rows, last = _snapshot_copy(spark, root, snapshot_ts)
    archive = archive or work_dir(spark, "snapshots")
    return snapshots.snapshot_write(rows, last, archive, snapshot_id, snapshot_ts).select(*MANIFEST_COLUMNS)


def snapshot_restore(spark: SparkSession, root: str, snapshot_ts: str = SNAPSHOT_TS, snapshot_id: str = SNAPSHOT_ID) -> DataFrame:
    """Write the snapshot, then restore it into a target table and return the target's contents."""
    archive = work_dir(spark, "snapshots")
    snapshot_write(spark, root, snapshot_ts, snapshot_id, archive=archive)
    target = work_dir(spark, "restored")
    publish.publish(snapshots.snapshot_read(spark, archive, snapshot_id), target, note=f"restore of {snapshot_id}")
    return publish.read_current(spark, target)


def point_in_time_restore(
    spark: SparkSession, root: str, restore_ts: str = RESTORE_TS, strict: bool = False, allow_partial: bool = False
) -> DataFrame:
    """Every shard with a fresh snapshot, as it stood at T.

    The rows and a report are published as one version. The report names the shards that are left out, for a
    missing or stale snapshot, and those restored across missing log segments; with
    ``strict`` the restore is refused instead.
    """
    plan = cut_lineage(restore.restore_plan(_catalog(spark, root), _t(spark, root, "position_files"), restore_ts))
    if strict:
        restore.check_plan(plan, allow_partial, _chosen_resume_points(spark, root, plan))
    rows = restore.point_in_time_restore(_t(spark, root, "base_rows"), _t(spark, root, "row_changes"), plan, restore_ts)
    target = work_dir(spark, "point_in_time_restore")
    publish.publish_set({"rows": rows, "report": restore.restore_report(plan)}, target, note=f"restore to {restore_ts}")
    return publish.read_set_member(spark, target, "rows")


def snapshot_latest_restore(spark: SparkSession, root: str, restore_ts: str = RESTORE_TS) -> DataFrame:
    """Each shard at its latest fresh snapshot before T, published as a new version."""
    plan = small_side(cut_lineage(restore.restore_plan(_catalog(spark, root), _t(spark, root, "position_files"), restore_ts)))
    rows = restore.snapshot_latest_restore(_t(spark, root, "base_rows"), _t(spark, root, "row_changes"), plan)
    target = work_dir(spark, "snapshot_latest_restore")
    publish.publish(rows, target, partition_by=["shard_id"], note=f"latest snapshots before {restore_ts}")
    return publish.read_current(spark, target).select(*ROW_COLUMNS, "snapshot_path")


def consistent_restore(spark: SparkSession, root: str, restore_ts: str = CONSISTENT_TS) -> DataFrame:
    """All shards at T, each distributed transaction wholly in or out, published as one version."""
    rows = restore.consistent_restore(
        _t(spark, root, "base_rows"), _t(spark, root, "row_changes"), _t(spark, root, "commit_decisions"), restore_ts
    )
    target = work_dir(spark, "consistent_restore")
    publish.publish(rows, target, note=f"consistent restore to {restore_ts}")
    return publish.read_current(spark, target)


def cluster_restore(
    spark: SparkSession, root: str, source: str = "cluster_east", target: str = "cluster_east_new", shard_offset: int = 100_000,
    restore_ts: str = CONSISTENT_TS,
) -> DataFrame:
    """A whole cluster at T under a new name and new shard ids; returns the inventory of its tables and routes.

    Rows with whole transactions, routes, the map of shard ids and the inventory are
    published as one version.
    """
    def of_source(name: str) -> DataFrame:
        return _t(spark, root, name).where(F.col("cluster") == source)

    base = of_source("base_rows")
    routes = cluster.source_routes(_t(spark, root, "relations"), _t(spark, root, "compute_nodes"), source)
    shards = cut_lineage(cluster.shard_map(base, routes, shard_offset))
    rows = restore.consistent_restore(base, of_source("row_changes"), of_source("commit_decisions"), restore_ts)
    rows = cut_lineage(cluster.renamed_rows(rows, shards, target))
    routes = cluster.repointed_routes(routes, shards)
    out = work_dir(spark, "cluster_restore")
    tables = {"rows": rows, "routes": routes, "shards": shards, "inventory": cluster.inventory(rows, routes, shards)}
    publish.publish_set(tables, out, note=f"{source} at {restore_ts} as {target}")
    return publish.read_set_member(spark, out, "inventory")


def snapshot_archive_restore(spark: SparkSession, root: str, restore_ts: str = ARCHIVE_RESTORE_TS) -> DataFrame:
    """Every shard at T, from its archived snapshot and only the log after it.

    The restored rows and the plan, which names shards without a fresh archived
    snapshot, are published as one version.
    """
    rows, changes = _t(spark, root, "snapshot_rows"), _t(spark, root, "row_changes")
    snaps = cut_lineage(archived.archived_snapshots(rows, _t(spark, root, "position_files")))
    plan = cut_lineage(archived.archive_restore_plan(snaps, changes, restore_ts))
    target = work_dir(spark, "snapshot_archive_restore")
    publish.publish_set({"rows": archived.snapshot_archive_restore(rows, changes, plan, restore_ts), "plan": plan}, target)
    return publish.read_set_member(spark, target, "rows")


def consistent_archive_restore(spark: SparkSession, root: str, restore_ts: str = ARCHIVE_CONSISTENT_TS) -> DataFrame:
    """All shards at T from their archived snapshots, each distributed transaction wholly in or out.

    The restored rows and the plan, which names shards without a fresh archived
    snapshot, are published as one version.
    """
    rows, changes = _t(spark, root, "snapshot_rows"), _t(spark, root, "row_changes")
    snaps = cut_lineage(archived.archived_snapshots(rows, _t(spark, root, "position_files")))
    plan = cut_lineage(archived.archive_restore_plan(snaps, changes, restore_ts))
    restored = archived.consistent_archive_restore(rows, _t(spark, root, "base_rows"), changes, _t(spark, root, "commit_decisions"), plan, restore_ts)
    target = work_dir(spark, "consistent_archive_restore")
    publish.publish_set({"rows": restored, "plan": plan}, target)
    return publish.read_set_member(spark, target, "rows")


def segment_pruned_restore(spark: SparkSession, root: str, restore_ts: str = ARCHIVE_RESTORE_TS) -> DataFrame:
    """:func:`snapshot_archive_restore` from a stored log, of which only the folders with needed segments are opened."""
    rows, changes = _t(spark, root, "snapshot_rows"), _t(spark, root, "row_changes")
    out = work_dir(spark, "segment_pruned_restore")
    segments.store_log(changes, f"{out}/store")
    snaps = cut_lineage(archived.archived_snapshots(rows, _t(spark, root, "position_files")))
    plan = cut_lineage(archived.archive_restore_plan(snaps, changes.select("shard_id").distinct(), restore_ts))
    closing = listing.log_segments(_catalog(spark, root)).where(F.col("segment_ts") > F.lit(restore_ts).cast("timestamp_ntz"))
    last = closing.groupBy("shard_id").agg(F.min("segment_no").alias("last_segment"))
    needed = plan.where(F.col("status") == "ok").select("shard_id", F.col("start_file_idx").alias("first_segment")).join(last, "shard_id", "left")
    log = segments.stored_segments(spark, f"{out}/store", needed)
    publish.publish_set({"rows": archived.snapshot_archive_restore(rows, log, plan, restore_ts), "plan": plan}, f"{out}/restored")
    return publish.read_set_member(spark, f"{out}/restored", "rows")


def snapshot_content_audit(spark: SparkSession, root: str) -> DataFrame:
    """Archived snapshots compared with the state that replaying the log gives."""
    return archived.snapshot_content_audit(
        _t(spark, root, "snapshot_rows"), _t(spark, root, "position_files"), _t(spark, root, "base_rows"), _t(spark, root, "row_changes")
    )


def move_cutover_publish(spark: SparkSession, root: str) -> DataFrame:
    """Copies of moved tables at their write fence, for jobs all of whose tables are ready.

    Copies, repointed routes and the tables that keep a job back, with the reason,
    are published as one version.
    """
    move_log, changes = _t(spark, root, "move_job_log"), _t(spark, root, "row_changes")
    tables = cut_lineage(cutover.move_readiness(cutover.move_fences(move_log, changes), changes))
    blocked = tables.where(F.col("reason").isNotNull())
    ready = cut_lineage(tables.join(blocked.select("job_id").distinct(), "job_id", "left_anti"))
    routes = cut_lineage(cutover.repointed_routes(ready, _t(spark, root, "relations"), _t(spark, root, "compute_nodes")))
    target = work_dir(spark, "move_cutover_publish")
    copies = cutover.cutover_copies(ready, _t(spark, root, "base_rows"), changes, routes)
    publish.publish_set({"copies": copies, "routes": routes, "not_published": blocked.select("job_id", "item", "reason")}, target)
    return publish.read_set_member(spark, target, "copies")


def schema_restore(spark: SparkSession, root: str, restore_ts: str = RESTORE_TS) -> DataFrame:
    """Each cluster's definitions from its latest fresh schema dump before T.

    The definitions and the plan, which names clusters without a fresh dump, are
    published as one version.
    """
    dumps, ddl_log = _t(spark, root, "schema_dumps"), _t(spark, root, "ddl_ops")
    plan = cut_lineage(archived.schema_restore_plan(dumps, ddl_log, restore_ts))
    target = work_dir(spark, "schema_restore")
    publish.publish_set({"definitions": archived.schema_restore(dumps, ddl_log, plan, restore_ts), "plan": plan}, target)
    return publish.read_set_member(spark, target, "definitions")


# ---------------------------------------------------------------- DDL log and catalog


def _ddl(spark: SparkSession, root: str, cluster: str) -> DataFrame:
    return _t(spark, root, "ddl_ops").where(F.col("cluster") == cluster)


def ddl_log_head(spark: SparkSession, root: str) -> DataFrame:
    """Per cluster, the newest DDL entry and the next id."""
    return ddl.ddl_log_head(_t(spark, root, "ddl_ops"))


def ddl_log_merge(spark: SparkSession, root: str, source: str = "cluster_east", target: str = "cluster_east_new") -> DataFrame:
    """The old cluster's DDL log upserted into the restored cluster's, published as one version."""
    merged = ddl.ddl_log_merge(_ddl(spark, root, source), _ddl(spark, root, target), target)
    out = work_dir(spark, "ddl_log_merge")
    publish.publish(merged, out, note=f"merge {source} into {target}")
    return publish.read_current(spark, out)


def ddl_merge_preview(spark: SparkSession, root: str, source: str = "cluster_east", target: str = "cluster_east_new") -> DataFrame:
    """Which ids a merge would insert, replace or keep."""
    return ddl.ddl_merge_preview(_ddl(spark, root, source), _ddl(spark, root, target))


def ddl_remap_append(
    spark: SparkSession, root: str, cluster: str = "cluster_east_new", cluster_id: int = 3,
    shard_map: str = "1:17,2:18", when_logged: str = "2026-03-31 06:00:00",
) -> DataFrame:
    """Shard-remap entries appended to a restored cluster's DDL log."""
    log = _ddl(spark, root, cluster)
    dbs = ddl.cluster_databases(_t(spark, root, "node_databases"), _t(spark, root, "compute_nodes"), cluster_id)
    rows = ddl.ddl_remap_append(ddl.ddl_log_head(log), dbs, shard_map, when_logged)
    out = work_dir(spark, "ddl_remap_append")
    publish.publish(log.unionByName(rows), out, note="remap entries")
    return rows


def ddl_reroute_append(spark: SparkSession, root: str) -> DataFrame:
    """Routing entries for finished moves, all or nothing per move.

    The DDL log with the entries appended is published as one version together
    with the moves rejected for their cluster name or table list; returns the
    appended entries.
    """
    log = _t(spark, root, "ddl_ops")
    entries, rejected = ddl.ddl_reroute_entries(log, _t(spark, root, "move_job_log"), _t(spark, root, "compute_nodes"))
    out = work_dir(spark, "ddl_reroute_append")
    publish.publish_set({"ddl_log": log.unionByName(entries), "rejected_moves": rejected}, out, note="reroute entries")
    appended = publish.read_set_member(spark, out, "ddl_log").join(entries.select("cluster", "id"), ["cluster", "id"], "left_semi")
    return appended.select(*ddl.DDL_COLUMNS)


def compute_restore(
    spark: SparkSession, root: str, source: str = "cluster_east", target: str = "cluster_east_new", target_id: int = 3,
    shard_map: str = "1:17,2:18", when_logged: str = "2026-03-31 06:00:00",
) -> DataFrame:
    """A restored cluster's DDL log: merged history plus remap entries, published as one version."""
    final = cat_plans.compute_restore(
        _t(spark, root, "ddl_ops"), _t(spark, root, "node_databases"), _t(spark, root, "compute_nodes"),
        source, target, target_id, shard_map, when_logged,
    )
    out = work_dir(spark, "compute_restore")
    publish.publish(final, out, note=f"compute restore of {target}")
    return publish.read_current(spark, out)


def schema_snapshot(spark: SparkSession, root: str, snapshot_ts: str = "2026-03-31 03:00:00", snapshot_id: str = "schema_20260331") -> DataFrame:
    """Table definitions and DDL progress per database, archived without rows."""
    defs = cat_plans.schema_definitions(
        _t(spark, root, "relations"), _t(spark, root, "compute_nodes"), _t(spark, root, "ddl_ops"), snapshot_ts
    )
    return cat_plans.schema_snapshot(defs, work_dir(spark, "schema_snapshots"), snapshot_id)


def ddl_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """DDL volume per cluster, day and operation type."""
    return ddl.ddl_activity_daily(_t(spark, root, "ddl_ops"))


# ---------------------------------------------------------------- replicas, routing and moves


def catchup_status(spark: SparkSession, root: str) -> DataFrame:
    """Whether each catch-up channel has drained, and since when."""
    return replica.catchup_status(_t(spark, root, "replica_samples"))


def catchup_lag_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lag, drain time and stopped samples per channel."""
    return replica.catchup_lag_summary(_t(spark, root, "replica_samples"))


def replica_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Lag quantiles per target shard and day."""
    return replica.replica_lag_quantiles(_t(spark, root, "replica_samples"))


def replica_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Errors that stopped catch-up appliers."""
    return replica.replica_error_report(_t(spark, root, "replica_samples"))


def route_update(spark: SparkSession, root: str) -> DataFrame:
    """Routes with fenced moves repointed, published as one version."""
    moves_df = ddl.finished_moves(_t(spark, root, "move_job_log"), "renamed")
    routes = routing.route_update(_t(spark, root, "relations"), _t(spark, root, "compute_nodes"), moves_df)
    out = work_dir(spark, "route_update")
    publish.publish(routes, out, note="reroute")
    return publish.read_current(spark, out)


def route_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Relations routed differently on nodes of one cluster."""
    return routing.route_divergence(_t(spark, root, "relations"), _t(spark, root, "compute_nodes"))


def move_job_status(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every move job."""
    return moves.move_job_status(_t(spark, root, "move_job_log"))


def move_job_durations(spark: SparkSession, root: str) -> DataFrame:
    """Phase times of every move job."""
    return moves.move_job_durations(_t(spark, root, "move_job_log"))


def move_spec_validate(spark: SparkSession, root: str) -> DataFrame:
    """Checks of every move job's table list."""
    return moves.move_spec_validate(_t(spark, root, "move_job_log"), _t(spark, root, "relations"), _t(spark, root, "compute_nodes"))


def lock_holders(spark: SparkSession, root: str) -> DataFrame:
    """Sessions holding locks on moving tables while their rename is pending."""
    return moves.lock_holders(_t(spark, root, "mdl_locks"), _t(spark, root, "move_job_log"))


def cutover_check(spark: SparkSession, root: str) -> DataFrame:
    """Per moved table, whether the target holds everything up to the fence."""
    return moves.cutover_check(_t(spark, root, "row_changes"), _t(spark, root, "move_job_log"))


# ---------------------------------------------------------------- streams


def replica_table_stream(spark: SparkSession, root: str) -> DataFrame:
    """A standby copy kept current from the log read as a stream; returns its final state."""
    out = work_dir(spark, "replica_table_stream")
    changes = stream_table(spark, root, "row_changes", max_bytes_per_trigger=sapply.batch_bytes(spark))
    q = sapply.start_replica_table_stream(changes, f"{out}/table", f"{out}/checkpoint")
    q.awaitTermination()
    return sapply.standby_table(spark, _t(spark, root, "base_rows"), f"{out}/table")


def catchup_stream(spark: SparkSession, root: str) -> DataFrame:
    """Moved tables' copies caught up from each dump position by a stream; returns the final copies."""
    changes = _t(spark, root, "row_changes")
    specs = small_side(sapply.move_specs(moves.moved_tables(_t(spark, root, "move_job_log"), "caught_up")))
    out = work_dir(spark, "catchup_stream")
    initial = sapply.initial_copies(_t(spark, root, "base_rows"), changes, specs)
    publish.publish(initial, f"{out}/initial", note="initial copies at the dump positions")
    q = sapply.start_catchup_stream(stream_table(spark, root, "row_changes"), specs, f"{out}/deltas", f"{out}/checkpoint")
    q.awaitTermination()
    final = sapply.caught_up_tables(spark, publish.read_current(spark, f"{out}/initial"), f"{out}/deltas")
    return final.select("job_id", "shard_id", "db_name", "table_name", "row_key", "status", "amount_cents", "note")


def change_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running change counts per cluster, table and operation from the log stream."""
    out = work_dir(spark, "change_counts_stream")
    q = scounts.start_change_counts(stream_table(spark, root, "row_changes"), f"{out}/counts", f"{out}/checkpoint")
    q.awaitTermination()
    return scounts.change_counts(spark, f"{out}/counts")


def catchup_status_stream(spark: SparkSession, root: str) -> DataFrame:
    """Catch-up channel states kept current from a stream of samples."""
    out = work_dir(spark, "catchup_status_stream")
    q = scounts.start_catchup_status(stream_table(spark, root, "replica_samples"), f"{out}/status", f"{out}/checkpoint")
    q.awaitTermination()
    return scounts.catchup_status(spark, f"{out}/status")


def committed_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Committed changes delivered from the streams of changes and commit decisions; returns all that were delivered."""
    out = work_dir(spark, "committed_change_feed")
    streams = stream_table(spark, root, "row_changes"), stream_table(spark, root, "commit_decisions")
    feed.start_committed_feed(*streams, f"{out}/feed", f"{out}/checkpoint").awaitTermination()
    return feed.delivered_changes(spark, f"{out}/feed")


def binlog_archive_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Archived log files streamed into a checked, deduplicated, partitioned change table."""
    out = work_dir(spark, "binlog_archive_ingest")
    q1, q2 = scounts.start_ingest(stream_table(spark, root, "row_changes"), f"{out}/store", f"{out}/quarantine", f"{out}/checkpoint")
    q1.awaitTermination()
    q2.awaitTermination()
    return scounts.stored_changes(spark, f"{out}/store")


def move_progress_stream(spark: SparkSession, root: str) -> DataFrame:
    """How far each move's source log is unbroken since its dump, followed as a stream; returns the final state."""
    starts = progress.move_starts(_t(spark, root, "move_job_log"), _t(spark, root, "position_files"))
    out = work_dir(spark, "move_progress_stream")
    progress.start_move_progress(stream_table(spark, root, "row_changes"), starts, f"{out}/progress", f"{out}/checkpoint").awaitTermination()
    return progress.move_progress(spark, starts, f"{out}/progress")


def table_move(spark: SparkSession, root: str) -> DataFrame:
    """Every caught-up table move run through catch-up, fence check, reroute and publish; one row per job and table."""
    from tidemark.plans import moves as move_plans

    return move_plans.table_move(
        spark,
        _t(spark, root, "base_rows"),
        _t(spark, root, "row_changes"),
        stream_table(spark, root, "row_changes"),
        _t(spark, root, "move_job_log"),
        _t(spark, root, "position_files"),
        _t(spark, root, "relations"),
        _t(spark, root, "compute_nodes"),
        _t(spark, root, "mdl_locks"),
        _t(spark, root, "replica_samples"),
        work_dir(spark, "table_move"),
    )
