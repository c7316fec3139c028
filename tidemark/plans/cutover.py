"""The last step of table moves: publish the copies that are complete at their write fence, with the new routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.bounded import small_side
from tidemark.functions.logpos import IMAGE, position
from tidemark.operators.moves import last_positions
from tidemark.session import cut_lineage


def move_fences(move_log: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per renamed job: its shards, table list, and the log positions ``fence`` and ``reroute`` on the source shard.

    They are the last changes logged by the first ``renamed`` and ``rerouted``
    times; without the latter, ``reroute`` is the end of the log.
    """
    def first(status: str):
        return F.min(F.when(F.col("status") == status, F.col("logged_at"))).alias(status)

    about = F.min_by(F.struct("cluster_id", "src_shard_id", "dst_shard_id", "table_list"), "seq").alias("job")
    jobs = move_log.groupBy("job_id").agg(about, first("renamed"), first("rerouted")).where(F.col("renamed").isNotNull())
    jobs = cut_lineage(jobs.select("job_id", "job.*", "renamed", "rerouted"))
    shards = small_side(jobs.select("job_id", F.col("src_shard_id").alias("shard_id"), "renamed", "rerouted"))
    marks = last_positions(changes, shards, {
        "fence": F.col("log_ts") <= F.col("renamed"),
        "reroute": F.col("rerouted").isNull() | (F.col("log_ts") <= F.col("rerouted")),
    })
    return jobs.join(marks, "job_id", "left")


def move_readiness(fences: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per table of each job with the reason that keeps it from being published, NULL if there is none.

    A list item must name database, schema and table, be in no other job's list,
    and have no change between fence and reroute.
    """
    items = fences.withColumn("item", F.explode(F.array_distinct(F.split(F.coalesce("table_list", F.lit("")), ",", -1))))
    parts = F.split("item", r"\.", -1)
    valid = F.size(parts) == 3
    items = items.withColumns({
        "valid": valid,
        "db": F.when(valid, F.get(parts, 0)),
        "nspname": F.when(valid, F.get(parts, 1)),
        "table_name": F.when(valid, F.get(parts, 2)),
    }).withColumn("db_name", F.concat("db", F.lit("_$$_"), "nspname"))
    shared = items.groupBy("item").agg((F.min("job_id") < F.max("job_id")).alias("shared"))
    items = cut_lineage(items.join(shared, "item"))
    tables = small_side(items.where("valid").select("job_id", F.col("src_shard_id").alias("shard_id"), "db_name", "table_name", "fence", "reroute"))
    after = F.col("fence").isNull() | (position() > F.col("fence"))
    late = changes.join(tables, ["shard_id", "db_name", "table_name"]).where(after & (position() <= F.col("reroute")))
    late = late.select("job_id", "db_name", "table_name").distinct().withColumn("late", F.lit(True))
    reason = F.when(~F.col("valid"), "not named by database, schema and table").when(F.col("shared"), "in the list of another move")
    reason = reason.when(F.col("late"), "changed between fence and reroute")
    return items.join(late, ["job_id", "db_name", "table_name"], "left").withColumn("reason", reason)


def cutover_copies(ready: DataFrame, base: DataFrame, changes: DataFrame, routes: DataFrame) -> DataFrame:
    """The rows of every table in ``ready`` at its fence, on the target shard, with the number of repointed routes."""
    table = ["job_id", "db_name", "table_name"]
    tables = ready.select(*table, F.col("src_shard_id").alias("shard_id"), "dst_shard_id", "fence")
    tables = small_side(tables.join(routes.groupBy(*table).agg(F.count("*").alias("nodes_routed")), table, "left"))
    place = ["shard_id", "db_name", "table_name"]
    key, image = [*table, "row_key"], F.struct(*IMAGE)
    last = changes.join(tables, place).where(position() <= F.col("fence")).groupBy(*key).agg(F.max_by(F.struct("op", image.alias("image")), position()).alias("last"))
    held = base.join(tables, place).select(*key, image.alias("held"))
    rows = held.join(last, key, "full").where(F.col("last").isNull() | (F.col("last.op") != "D"))
    rows = rows.withColumn("image", F.when(F.col("last").isNull(), F.col("held")).otherwise(F.col("last.image")))
    rows = rows.join(tables.select(*table, "dst_shard_id", "nodes_routed"), table)
    return rows.select(
        "job_id", F.col("dst_shard_id").alias("shard_id"), "db_name", "table_name", "row_key", "image.*",
        F.coalesce("nodes_routed", F.lit(0)).cast("long").alias("nodes_routed"),
    )


def repointed_routes(ready: DataFrame, relations: DataFrame, compute_nodes: DataFrame) -> DataFrame:
    """The routes of active nodes that lead to a moved table's source shard, pointing to its target."""
    active = compute_nodes.where(F.col("node_state") == "active").select("node_id", F.col("db_cluster_id").alias("cluster_id"))
    tables = ready.select("job_id", "cluster_id", "db", "nspname", F.col("table_name").alias("relname"), F.col("src_shard_id").alias("relshardid"), "dst_shard_id", "db_name", "table_name")
    found = relations.join(active, "node_id").join(small_side(tables), ["cluster_id", "db", "nspname", "relname", "relshardid"])
    return found.select("job_id", "db_name", "table_name", "node_id", "db", "nspname", "relname", F.col("dst_shard_id").alias("relshardid"))
