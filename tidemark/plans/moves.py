"""Moving tables between shards: catch up, fence, check, reroute, publish.

The move log says which tables each job moves, from which source shard to
which target, and where its dump started. The plan copies the tables at the
dump position, catches the copies up with a stream over the source log,
checks every table against the write fence, finds sessions still holding
locks on them, and reroutes every compute node. The copies and the new routes
of the jobs whose every table is ready are published together, as one
version; nothing is published for a job with a table that is not ready.

A copy is complete only up to the first gap in its source log. The stream keeps, next to
the copies, the runs of transactions that have arrived; the end of the run that continues the dump is the
applied position, so a lost log segment holds a move back whatever came after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.bounded import small_side
from tidemark.functions.logpos import binlog_number, position
from tidemark.operators import ddl, moves, replica, routing
from tidemark.session import cut_lineage
from tidemark.sources import publish
from tidemark.sources.positions import dump_positions
from tidemark.streaming import apply as sapply, progress


def job_channels(move_log: DataFrame, samples: DataFrame) -> DataFrame:
    """Each job's catch-up channel: the first channel on its target shard
    created (the unix time in ``expand_<time>``) at or after the job started."""
    starts = move_log.groupBy("job_id").agg(
        F.min("logged_at").alias("started_at"), F.max_by("dst_shard_id", "seq").alias("shard_id")
    )
    created = F.regexp_extract(F.col("channel_name"), r"^expand_([0-9]+)$", 1).try_cast("long")
    chans = samples.select("shard_id", "channel_name", F.timestamp_seconds(created).cast("timestamp_ntz").alias("created_at")).distinct()
    j = starts.join(chans, "shard_id").where(F.col("created_at") >= F.col("started_at"))
    return j.groupBy("job_id").agg(F.min(F.struct("created_at", "channel_name")).alias("c")).select(
        "job_id", F.col("c.channel_name").alias("channel_name")
    )


def table_move(
    spark: SparkSession,
    base: DataFrame,
    changes: DataFrame,
    change_stream: DataFrame,
    move_log: DataFrame,
    files: DataFrame,
    relations: DataFrame,
    nodes: DataFrame,
    locks: DataFrame,
    samples: DataFrame,
    out_root: str,
) -> DataFrame:
    """Run every caught-up move and report per job and table.

    Columns: job_id, db_name, table_name, rows_copied, dump_agrees,
    channel_drained, applied_seq and fence_seq (the last transactions applied without a gap and
    before the write fence), pending, past_fence, ready, lock_rows, routes_moved,
    published.
    """
    moved = moves.moved_tables(move_log, "caught_up")
    specs = small_side(sapply.move_specs(moved))

    dumps = dump_positions(files).select(
        "job_id", binlog_number(F.col("log_file")).alias("dump_file_idx"), F.col("log_pos").alias("dump_pos")
    )
    agree = specs.select("job_id", "start_file_idx", "start_pos").distinct().join(dumps, "job_id", "left").select(
        "job_id",
        F.coalesce(
            (F.col("dump_file_idx") == F.col("start_file_idx")) & (F.col("dump_pos") == F.col("start_pos")), F.lit(False)
        ).alias("dump_agrees"),
    )

    initial = sapply.initial_copies(base, changes, specs)
    publish.publish(initial, f"{out_root}/initial", note="copies at the dump positions")
    starts = small_side(cut_lineage(progress.move_starts(move_log, files)))

    def note_progress(batch: DataFrame, batch_id: int) -> None:
        progress.record_progress(batch, batch_id, starts, f"{out_root}/progress")

    q = sapply.start_catchup_stream(change_stream, specs, f"{out_root}/deltas", f"{out_root}/checkpoint", after_batch=note_progress)
    q.awaitTermination()
    copies = sapply.caught_up_tables(spark, publish.read_current(spark, f"{out_root}/initial"), f"{out_root}/deltas")
    copies = cut_lineage(copies)
    copied = copies.groupBy("job_id", "db_name", "table_name").agg(F.count(F.lit(1)).alias("rows_copied"))

    drained = replica.catchup_status(samples).select("shard_id", "channel_name", "caught_up")
    chan = job_channels(move_log, samples).join(drained, "channel_name", "left").select(
        "job_id", F.coalesce(F.col("caught_up"), F.lit(False)).alias("channel_drained")
    )

    reached = cut_lineage(progress.move_progress(spark, starts, f"{out_root}/progress"))
    applied = F.when(F.col("applied_pos").isNotNull(), position("applied_file_idx", "applied_pos")).alias("applied")
    cut = moves.cutover_check(changes, move_log, reached.select("job_id", applied))
    cut = cut.join(reached.select("job_id", "applied_seq", "fence_seq", "safe"), "job_id")
    cut = cut_lineage(cut.withColumn("ready", F.col("ready") & F.col("safe")).drop("safe"))
    lock_rows = (
        moves.held_locks(locks, move_log)
        .groupBy("job_id", F.col("object_schema").alias("db_name"), F.col("object_name").alias("table_name"))
        .agg(F.count(F.lit(1)).alias("lock_rows"))
    )

    tables = specs.select("job_id", "db_name", "table_name").distinct()
    report = (
        tables.join(copied, ["job_id", "db_name", "table_name"], "left")
        .join(agree, "job_id", "left")
        .join(chan, "job_id", "left")
        .join(cut, ["job_id", "db_name", "table_name"], "left")
        .join(lock_rows, ["job_id", "db_name", "table_name"], "left")
    )
    job_ready = report.groupBy("job_id").agg(F.min(F.coalesce(F.col("ready"), F.lit(False)).cast("int")).alias("all_ready"))
    ready_jobs = small_side(job_ready.where(F.col("all_ready") == 1).select("job_id"))

    fenced = ddl.finished_moves(move_log, "renamed").join(ready_jobs, "job_id", "left_semi")
    routes = cut_lineage(routing.route_update(relations, nodes, fenced))
    moved_routes = (
        routes.where("moved")
        .join(nodes.select("node_id", F.col("db_cluster_id").alias("cluster_id")), "node_id")
        .join(
            routing.table_moves(fenced).select(
                "job_id", "cluster_id", F.col("spec_db").alias("db"), F.col("spec_schema").alias("nspname"),
                F.col("spec_table").alias("relname"), "spec_db", "spec_schema", "spec_table",
            ),
            ["cluster_id", "db", "nspname", "relname"],
        )
        .select("job_id", F.concat(F.col("spec_db"), F.lit("_$$_"), F.col("spec_schema")).alias("db_name"),
                F.col("spec_table").alias("table_name"))
        .groupBy("job_id", "db_name", "table_name")
        .agg(F.count(F.lit(1)).alias("routes_moved"))
    )

    ready_copies = copies.join(ready_jobs, "job_id", "left_semi")
    publish.publish_set({"tables": ready_copies, "routes": routes}, f"{out_root}/published", note="table move cutover")

    out = report.join(moved_routes, ["job_id", "db_name", "table_name"], "left").join(
        ready_jobs.withColumn("published", F.lit(True)), "job_id", "left"
    )
    return out.select(
        "job_id", "db_name", "table_name",
        F.coalesce(F.col("rows_copied"), F.lit(0)).cast("long").alias("rows_copied"),
        "dump_agrees", F.coalesce(F.col("channel_drained"), F.lit(False)).alias("channel_drained"),
        "applied_seq", "fence_seq", "pending", "past_fence", F.coalesce(F.col("ready"), F.lit(False)).alias("ready"),
        F.coalesce(F.col("lock_rows"), F.lit(0)).cast("long").alias("lock_rows"),
        F.coalesce(F.col("routes_moved"), F.lit(0)).cast("long").alias("routes_moved"),
        F.coalesce(F.col("published"), F.lit(False)).alias("published"),
    )
