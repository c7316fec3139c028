"""Restores that start from what the archive holds, and checks of the archive itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.bounded import found_once, small_side
from tidemark.functions.logpos import IMAGE, ROW_COLUMNS, ROW_KEY, position
from tidemark.operators import changelog as cl
from tidemark.operators.snapshots import MAX_AGE_S, snapshot_asof
from tidemark.operators.transactions import committed_by
from tidemark.session import cut_lineage
from tidemark.sources.listing import name_time
from tidemark.sources.positions import binlog_info


def _file_time(path: Column) -> Column:
    return name_time(F.element_at(F.split(path, "/", -1), -1))


def archived_snapshots(snapshot_rows: DataFrame, position_files: DataFrame) -> DataFrame:
    """One row per archived snapshot: shard_id, path, snapshot_ts and the log position it was taken at, NULL if not recorded."""
    paths = snapshot_rows.select("shard_id", "path").distinct().withColumn("snapshot_ts", _file_time(F.col("path")))
    info = binlog_info(position_files).groupBy(F.col("snapshot_path").alias("path"))
    return paths.join(info.agg(F.min(F.struct("file_idx", "pos")).alias("start")), "path", "left")


def archive_restore_plan(snapshots: DataFrame, changes: DataFrame, restore_ts: str) -> DataFrame:
    """Per shard the archived snapshot to restore from, with status ``ok``, ``stale`` or ``none``, and its start position."""
    shards = snapshots.select("shard_id").union(changes.select("shard_id")).distinct()
    requests = shards.withColumn("restore_ts", F.lit(restore_ts).cast("timestamp_ntz"))
    chosen = snapshot_asof(requests, snapshots.where(F.col("snapshot_ts").isNotNull()))
    starts = snapshots.select(F.col("path").alias("snapshot_path"), F.col("start.file_idx").alias("start_file_idx"), F.col("start.pos").alias("start_pos"))
    return chosen.join(starts, "snapshot_path", "left")


def snapshot_archive_restore(snapshot_rows: DataFrame, changes: DataFrame, plan: DataFrame, restore_ts: str) -> DataFrame:
    """Each shard's chosen snapshot with the log from its position up to T applied.

    Only segments from the earliest start on are read. ``plan`` comes from
    :func:`archive_restore_plan`; shards without a fresh snapshot and position give no rows.
    """
    ok = plan.where((F.col("status") == "ok") & F.col("start_pos").isNotNull())
    chosen = small_side(ok.select("shard_id", "snapshot_path", "start_file_idx", "start_pos"))
    rows = snapshot_rows.join(chosen.select(F.col("snapshot_path").alias("path")), "path", "left_semi").select(*ROW_COLUMNS)
    earliest = ok.agg(F.min("start_file_idx")).first()[0]
    later = cl.from_position(changes.where(F.col("log_file_idx") >= (earliest or 0)), chosen)
    restored = cl.apply_changes(rows, cl.until_time(later, restore_ts))
    return restored.join(chosen.select("shard_id", "snapshot_path"), "shard_id").select(*ROW_COLUMNS, "snapshot_path")


def consistent_archive_restore(
    snapshot_rows: DataFrame, base: DataFrame, changes: DataFrame, commit_log: DataFrame, plan: DataFrame, restore_ts: str
) -> DataFrame:
    """Each shard's chosen snapshot brought to T so that every distributed transaction is wholly in or out.

    A snapshot is copied while transactions are under way, so it may hold branches that the commit
    log cut at T does not commit. Rows whose last change before the snapshot's position
    is such a branch are in doubt: they fall back to their last change that counts, or else to their row in ``base``.
    Only these rows need the log from before the snapshot.
    """
    ok = plan.where((F.col("status") == "ok") & F.col("start_pos").isNotNull())
    chosen = found_once(ok.select("shard_id", "snapshot_path", F.struct(F.col("start_file_idx").alias("f"), F.col("start_pos").alias("p")).alias("start")))
    stops = found_once(cl.stop_points(changes, restore_ts))
    log = changes.join(chosen.select("shard_id", "start"), "shard_id")
    local = log.where(F.col("txn_id").isNull()).join(stops, "shard_id", "left")
    local = local.withColumn("counts", F.col("stop").isNull() | (position() < F.col("stop"))).drop("stop")
    committed = committed_by(commit_log, restore_ts).withColumn("counts", F.lit(True))
    spread = log.where(F.col("txn_id").isNotNull()).join(committed, ["cluster", "txn_id"], "left")
    log = local.unionByName(spread.withColumn("counts", F.coalesce("counts", F.lit(False))))

    held = position() < F.col("start")
    doubtful = found_once(log.where(held & ~F.col("counts")).select(*ROW_KEY).distinct().withColumn("doubtful", F.lit(True)))
    log = log.join(doubtful, ROW_KEY, "left").where(~held | F.col("doubtful"))
    change, counts = F.struct("op", "cluster", *IMAGE), F.col("counts")
    last = log.groupBy(*ROW_KEY).agg(
        F.max_by(change, F.when(counts & ~held, position())).alias("later"),
        F.max_by(change, F.when(counts & held, position())).alias("earlier"),
        F.coalesce(~F.max_by(counts, F.when(held, position())), F.lit(False)).alias("undone"),
    )
    last = cut_lineage(last)
    lost = last.where(F.col("later").isNull() & F.col("undone") & F.col("earlier").isNull())
    first = base.join(lost.select(*ROW_KEY), ROW_KEY, "left_semi").select(*ROW_KEY, F.struct(F.lit("I").alias("op"), "cluster", *IMAGE).alias("first"))
    kept = snapshot_rows.join(chosen.select(F.col("snapshot_path").alias("path")), "path", "left_semi")
    kept = kept.select(*ROW_KEY, F.struct(F.lit("I").alias("op"), "cluster", *IMAGE).alias("kept"))
    rows = kept.join(last, ROW_KEY, "full").join(first, ROW_KEY, "left")
    value = F.when(F.col("later").isNotNull(), F.col("later")).when(F.col("undone"), F.coalesce("earlier", "first")).otherwise(F.col("kept"))
    return rows.withColumn("value", value).where(F.col("value.op") != "D").select(*ROW_KEY, "value.*").select(*ROW_COLUMNS)


def snapshot_content_audit(snapshot_rows: DataFrame, position_files: DataFrame, base: DataFrame, changes: DataFrame) -> DataFrame:
    """Archived rows compared with the state that the log gives at each snapshot's position, per snapshot and table.

    Each change belongs to the first snapshot taken after it. A key's last change for each snapshot is
    found in one aggregation of the log and holds for later snapshots until they have one of their own.
    """
    known = archived_snapshots(snapshot_rows, position_files).where(F.col("start.pos").isNotNull())
    known = cut_lineage(known.select("path", "shard_id", F.struct(F.col("start.file_idx").alias("f"), F.col("start.pos").alias("p")).alias("end")))
    taken = found_once(known.groupBy("shard_id").agg(F.array_sort(F.collect_list(F.struct("end", "path"))).alias("taken")))
    key = ["path", *ROW_KEY]
    image = F.struct(*IMAGE)
    log = changes.join(taken, "shard_id").withColumn("at", position())
    log = log.withColumn("first", F.size(F.filter("taken", lambda s: s["end"] <= F.col("at")))).where(F.col("first") < F.size("taken"))
    last = log.groupBy(*ROW_KEY, "first").agg(F.max_by(F.struct("op", image.alias("image")), "at").alias("last"))
    last = last.groupBy(*ROW_KEY).agg(F.collect_list(F.struct("first", "last")).alias("changes"))
    held = base.join(taken.select("shard_id"), "shard_id", "left_semi").select(*ROW_KEY, image.alias("held"))
    states = held.join(last, ROW_KEY, "full").join(taken, "shard_id")
    states = states.select(*ROW_KEY, "held", "changes", F.posexplode("taken").alias("number", "snapshot"))
    latest = F.array_max(F.filter("changes", lambda c: c["first"] <= F.col("number")))["last"]
    expected = states.select("snapshot.path", *ROW_KEY, "held", latest.alias("last"))
    expected = expected.where(F.when(F.col("last").isNull(), F.col("held").isNotNull()).otherwise(F.col("last.op") != "D"))
    expected = expected.select(*key, F.when(F.col("last").isNull(), F.col("held")).otherwise(F.col("last.image")).alias("expected"), F.lit(1).alias("e"))
    archived = snapshot_rows.join(small_side(known.select("path")), "path", "left_semi").select(*key, image.alias("archived"), F.lit(1).alias("a"))
    both = archived.join(expected, key, "full")

    def count(condition: Column) -> Column:
        return F.count_if(condition)

    has_a, has_e = F.col("a").isNotNull(), F.col("e").isNotNull()
    out = both.groupBy("path", "shard_id", "db_name", "table_name").agg(
        count(has_a).alias("archived_rows"),
        count(has_e).alias("expected_rows"),
        count(has_e & ~has_a).alias("missing"),
        count(has_a & ~has_e).alias("extra"),
        count(has_a & has_e & ~F.col("archived").eqNullSafe(F.col("expected"))).alias("differing"),
    )
    return out.withColumn("ok", F.col("missing") + F.col("extra") + F.col("differing") == 0)


def schema_restore_plan(schema_dumps: DataFrame, clusters: DataFrame, restore_ts: str) -> DataFrame:
    """Per cluster its latest schema dump before T: cluster, path, dump_ts and status ``ok``, ``stale`` or ``none``."""
    t = F.lit(restore_ts).cast("timestamp_ntz")
    dumps = schema_dumps.select("path").distinct().where(F.col("path").startswith("/backup/pgdump/"))
    dumps = dumps.select(F.split("path", "/")[3].alias("cluster"), "path", _file_time(F.col("path")).alias("dump_ts")).where(F.col("dump_ts") < t)
    best = dumps.groupBy("cluster").agg(F.max(F.struct("dump_ts", "path")).alias("b"))
    out = clusters.select("cluster").distinct().join(best, "cluster", "full").select("cluster", "b.path", "b.dump_ts")
    fresh = F.timestamp_diff("MICROSECOND", F.col("dump_ts"), t) < MAX_AGE_S * 1_000_000
    return out.withColumn("status", F.when(F.col("path").isNull(), "none").when(fresh, "ok").otherwise("stale"))


def schema_restore(schema_dumps: DataFrame, ddl_log: DataFrame, plan: DataFrame, restore_ts: str) -> DataFrame:
    """The definitions of the chosen dumps, each with the number of DDL entries to replay on its database up to T."""
    chosen = small_side(plan.where(F.col("status") == "ok").select("cluster", "path", "dump_ts"))
    found = schema_dumps.join(chosen, "path")
    heads = small_side(found.select("cluster", "db_name", "ddl_id").distinct())
    logged = ddl_log.where(F.col("when_logged") <= F.lit(restore_ts).cast("timestamp_ntz")).select("cluster", "db_name", "id")
    pending = logged.join(heads, ["cluster", "db_name"]).where(F.col("ddl_id").isNull() | (F.col("id") > F.col("ddl_id")))
    pending = pending.groupBy("cluster", "db_name", "ddl_id").agg(F.count("*").alias("pending_ddl"))
    pending = pending.select(F.col("cluster").alias("c"), F.col("db_name").alias("d"), F.col("ddl_id").alias("i"), "pending_ddl")
    same = (F.col("cluster") == F.col("c")) & F.col("db_name").eqNullSafe(F.col("d")) & F.col("ddl_id").eqNullSafe(F.col("i"))
    return found.join(pending, same, "left").select(
        "cluster", "path", "dump_ts", "db_name", "item_no", "objtype", "schema_name", "objname", "owner", "definition", "ddl_id",
        F.coalesce("pending_ddl", F.lit(0)).cast("long").alias("pending_ddl"),
    )
