"""Table moves: job status, phase times, spec checks, lock holders and cutover.

A move job copies listed tables from a source shard to a target shard: a dump,
catch-up from the dump's position, a write fence (rename), reroute, publish.
Every status update is appended to the move log as ``(job_id, seq, status)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.bounded import found_once, small_side
from tidemark.functions.logpos import POSITION, binlog_number, position
from tidemark.functions.specs import explode_specs
from tidemark.operators.snapshots import exact_seconds

STATUSES = ["not_started", "caught_up", "renamed", "rerouted"]


def move_job_status(move_log: DataFrame) -> DataFrame:
    """Current state of every job and the position its catch-up started from."""
    d = move_log.distinct()
    cur = F.struct("status", "seq", "cluster_id", "src_shard_id", "dst_shard_id", "table_list", "logged_at")
    start = F.struct("snapshot_binlog_file_idx", "snapshot_binlog_file_offset")
    has_start = F.col("snapshot_binlog_file_idx").isNotNull() & F.col("snapshot_binlog_file_offset").isNotNull()
    g = d.groupBy("job_id").agg(
        F.max_by(cur, "seq").alias("c"),
        F.max_by(F.when(has_start, start), F.when(has_start, F.col("seq"))).alias("s"),
    )
    return g.select(
        "job_id",
        F.col("c.status").alias("status"),
        F.col("c.seq").alias("last_seq"),
        F.col("c.cluster_id").alias("cluster_id"),
        F.col("c.src_shard_id").alias("src_shard_id"),
        F.col("c.dst_shard_id").alias("dst_shard_id"),
        F.col("c.table_list").alias("table_list"),
        F.col("c.logged_at").alias("updated_at"),
        F.col("s.snapshot_binlog_file_idx").alias("start_file"),
        F.col("s.snapshot_binlog_file_offset").alias("start_offset"),
    )


def move_job_durations(move_log: DataFrame) -> DataFrame:
    """Per job: when each phase was first reached and how long each took."""
    d = move_log.distinct()
    g = d.groupBy("job_id").agg(
        *[F.min(F.when(F.col("status") == s, F.col("logged_at"))).alias(s) for s in STATUSES],
        F.max_by("status", "seq").alias("final_status"),
    )
    return g.select(
        "job_id",
        F.col("not_started").alias("started_at"),
        F.col("caught_up").alias("caught_up_at"),
        F.col("renamed").alias("renamed_at"),
        F.col("rerouted").alias("rerouted_at"),
        exact_seconds(F.col("not_started"), F.col("caught_up")).alias("catchup_s"),
        exact_seconds(F.col("caught_up"), F.col("renamed")).alias("fence_s"),
        exact_seconds(F.col("renamed"), F.col("rerouted")).alias("reroute_s"),
        "final_status",
    )


def move_spec_validate(move_log: DataFrame, routes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Check each job's latest table list: format, presence on the source shard, duplicates."""
    latest = move_log.groupBy("job_id").agg(
        F.max_by(F.struct("table_list", "cluster_id", "src_shard_id"), "seq").alias("m")
    ).select("job_id", "m.*")
    items = explode_specs(latest, "table_list", ["job_id", "cluster_id", "src_shard_id"])
    parts = F.split(F.col("item"), r"\.", -1)
    valid = (F.size(parts) == 3) & (parts[0] != "") & (parts[1] != "") & (parts[2] != "")
    present = (
        routes.join(nodes.select("node_id", "db_cluster_id"), "node_id")
        .select(
            F.col("db_cluster_id").alias("cluster_id"), F.col("db").alias("spec_db"), F.col("nspname").alias("spec_schema"),
            F.col("relname").alias("spec_table"), F.col("relshardid").alias("src_shard_id"), F.lit(True).alias("present"),
        )
        .distinct()
    )
    j = items.join(present, ["cluster_id", "spec_db", "spec_schema", "spec_table", "src_shard_id"], "left")
    earlier_here = Window.partitionBy("job_id", "item").orderBy("item_no")
    by_item = items.groupBy(F.col("item").alias("named")).agg((F.min("job_id") < F.max("job_id")).alias("in_other_job"))
    j = j.withColumn("first_here", F.row_number().over(earlier_here) == 1).join(by_item, F.col("item").eqNullSafe(F.col("named")), "left")
    dup = ~F.col("first_here") | F.coalesce(F.col("in_other_job"), F.lit(False))
    on_source = F.coalesce(F.col("present"), F.lit(False))
    return j.select(
        "job_id", "item_no", "item", valid.alias("valid_format"), on_source.alias("on_source"), dup.alias("duplicate"),
        (valid & on_source & ~dup).alias("ok"),
    )


def job_phase_times(move_log: DataFrame) -> DataFrame:
    """Per job the least logged_at of caught_up, renamed and rerouted rows."""
    return move_log.groupBy("job_id").agg(
        F.min(F.when(F.col("status") == "caught_up", F.col("logged_at"))).alias("caught_up_at"),
        F.min(F.when(F.col("status") == "renamed", F.col("logged_at"))).alias("renamed_at"),
        F.min(F.when(F.col("status") == "rerouted", F.col("logged_at"))).alias("rerouted_at"),
    )


def moved_tables(move_log: DataFrame, status: str) -> DataFrame:
    """Jobs with a ``status`` row, one row per item of that row's table list
    (any format): job_id, cluster_id, src_shard_id, dst_shard_id, item_no,
    three_parts, db_name, table_name, start_file_idx and start_pos (the dump
    position, the next one to read), caught_up_at, renamed_at and rerouted_at.

    When a job has several rows with that status, the one with the greatest
    ``seq`` is used.
    """
    rows = move_log.where(F.col("status") == status)
    latest = rows.groupBy("job_id").agg(
        F.max_by(
            F.struct(
                "src_shard_id", "dst_shard_id", "table_list", "cluster_id", "snapshot_binlog_file_idx",
                "snapshot_binlog_file_offset",
            ),
            "seq",
        ).alias("m")
    )
    latest = latest.select(
        "job_id", "m.src_shard_id", "m.dst_shard_id", "m.table_list", "m.cluster_id",
        binlog_number(F.col("m.snapshot_binlog_file_idx")).alias("start_file_idx"),
        F.col("m.snapshot_binlog_file_offset").alias("start_pos"),
    ).join(job_phase_times(move_log), "job_id", "left")
    return explode_specs(
        latest, "table_list",
        ["job_id", "cluster_id", "src_shard_id", "dst_shard_id", "start_file_idx", "start_pos", "caught_up_at", "renamed_at", "rerouted_at"],
    )


def lock_holders(locks: DataFrame, move_log: DataFrame, grace_s: int = 60) -> DataFrame:
    """Granted table locks on moving tables while their rename is pending; see :func:`held_locks`."""
    return held_locks(locks, move_log, grace_s).drop("object_schema")


def held_locks(locks: DataFrame, move_log: DataFrame, grace_s: int = 60) -> DataFrame:
    """Granted table locks on moving tables while their rename is pending, with the table's database.

    The window runs from the job's first caught_up to its first renamed time, or
    ``grace_s`` seconds after caught_up when it never renamed; both ends count.
    """
    t = moved_tables(move_log, "caught_up").where("three_parts")
    t = t.select(
        "job_id", F.col("src_shard_id").alias("shard_id"), F.col("db_name").alias("object_schema"),
        F.col("table_name").alias("object_name"), F.col("caught_up_at").alias("w_start"),
        F.coalesce(F.col("renamed_at"), F.col("caught_up_at") + F.expr(f"INTERVAL {int(grace_s)} SECONDS")).alias("w_end"),
    ).distinct()
    l = locks.where((F.col("lock_status") == "GRANTED") & (F.col("object_type") == "TABLE")).distinct()
    j = l.join(small_side(t), ["shard_id", "object_schema", "object_name"], "inner").where(
        F.col("sample_ts").between(F.col("w_start"), F.col("w_end"))
    )
    return j.select(
        "job_id", "shard_id", "sample_ts", "owner_thread_id", "processlist_id", "object_schema", "object_name", "lock_type", "lock_duration",
    )


def last_positions(changes: DataFrame, jobs: DataFrame, reached: dict[str, Column]) -> DataFrame:
    """Per job, the position of its shard's last change that meets each condition in ``reached``, NULL if none does.

    ``jobs`` (job_id, shard_id, and the times that conditions compare with ``log_ts``) is small. Changes
    are reduced to the greatest number per file first: numbers are kept in a hash table, while
    positions as structs would have each task sort all of its changes.
    """
    log = changes.join(jobs.select("shard_id").distinct(), "shard_id", "left_semi")
    seconds = log.groupBy("shard_id", "log_ts", "log_file_idx").agg(F.max("log_pos").alias("log_pos"))  # all that a time can choose from
    files = seconds.join(jobs, "shard_id").groupBy("job_id", "log_file_idx").agg(
        *[F.max(F.when(met, F.col("log_pos"))).alias(name) for name, met in reached.items()]
    )
    return files.groupBy("job_id").agg(
        *[F.max(F.when(F.col(name).isNotNull(), position("log_file_idx", name))).alias(name) for name in reached]
    )


def cutover_check(changes: DataFrame, move_log: DataFrame, applied: DataFrame | None = None) -> DataFrame:
    """Per moved table: changes pending between the applied position and the
    fence, and changes after the fence up to the reroute; ready when both are zero.

    Fence and reroute are the source shard's last changes logged at or before the
    job's first renamed and rerouted times; until it is rerouted, all that follows the
    fence counts. ``applied`` (job_id, applied: a position) says how far each job's
    copy has come, NULL for not at all; without it, the last change by the first caught_up time stands in.
    """
    t = moved_tables(move_log, "renamed").where("three_parts")
    jobs = t.select("job_id", F.col("src_shard_id").alias("shard_id"), "caught_up_at", "renamed_at", "rerouted_at").distinct()
    jobs = found_once(jobs)
    times = {"applied": "caught_up_at", "fence": "renamed_at", "reroute": "rerouted_at"}
    marks = last_positions(changes, jobs, {name: F.col("log_ts") <= F.col(time) for name, time in times.items()})
    if applied is not None:
        marks = marks.drop("applied").join(applied, "job_id", "left")
    tables = t.select("job_id", F.col("src_shard_id").alias("shard_id"), "db_name", "table_name", "rerouted_at").distinct()
    tables = found_once(tables.join(marks, "job_id", "left"))
    pos = position()
    after_applied = F.col("applied").isNull() | (pos > F.col("applied"))
    past = F.col("fence").isNull() | (pos > F.col("fence"))
    concerned = F.col("rerouted_at").isNull() | F.coalesce(pos <= F.col("reroute"), F.lit(False))
    table = ["job_id", "db_name", "table_name"]
    counted = changes.join(tables, ["shard_id", "db_name", "table_name"]).select(
        *table, *POSITION, (after_applied & ~past).alias("is_pending"), (past & concerned).alias("is_past")
    )
    counted = counted.where(F.col("is_pending") | F.col("is_past")).distinct().groupBy(*table).agg(
        F.count_if("is_pending").alias("pending"), F.count_if("is_past").alias("past_fence")
    )
    g = tables.select(*table).join(counted, table, "left").select(
        *table, F.coalesce("pending", F.lit(0)).cast("long").alias("pending"), F.coalesce("past_fence", F.lit(0)).cast("long").alias("past_fence")
    )
    return g.withColumn("ready", (F.col("pending") == 0) & (F.col("past_fence") == 0))
