"""The routing catalog: which shard holds each table, as every compute node sees it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.specs import explode_specs

ROUTE_COLUMNS = ["node_id", "db", "nspname", "relnamespace", "relname", "relshardid"]


def table_moves(moves: DataFrame) -> DataFrame:
    """One row per (move, table) with exactly three parts; tables named by two
    moves are dropped, so neither move repoints them."""
    items = explode_specs(moves, "table_list", ["job_id", "cluster_id", "src_shard_id", "dst_shard_id"]).where("three_parts")
    items = items.select("job_id", "cluster_id", "src_shard_id", "dst_shard_id", "spec_db", "spec_schema", "spec_table").distinct()
    claims = items.groupBy("cluster_id", "spec_db", "spec_schema", "spec_table").agg(F.countDistinct("job_id").alias("claims"))
    return items.join(claims.where(F.col("claims") == 1), ["cluster_id", "spec_db", "spec_schema", "spec_table"], "left_semi")


def route_update(routes: DataFrame, nodes: DataFrame, moves: DataFrame) -> DataFrame:
    """Every route, with moved tables repointed from source to target shard.

    A route changes only when its node is active and in the move's cluster, and
    database, schema, table and current shard all match, so a rerun is harmless.
    """
    r = routes.join(nodes.select("node_id", "db_cluster_id", "node_state"), "node_id", "left")
    tm = table_moves(moves).select(
        F.col("cluster_id").alias("m_cluster"), F.col("spec_db").alias("m_db"), F.col("spec_schema").alias("m_schema"),
        F.col("spec_table").alias("m_table"), F.col("src_shard_id").alias("m_src"), F.col("dst_shard_id").alias("m_dst"),
    )
    cond = (
        (F.col("db_cluster_id") == F.col("m_cluster"))
        & (F.col("db") == F.col("m_db"))
        & (F.col("nspname") == F.col("m_schema"))
        & (F.col("relname") == F.col("m_table"))
        & (F.col("relshardid") == F.col("m_src"))
        & (F.col("node_state") == "active")
    )
    j = r.join(tm, cond, "left")
    moved = F.col("m_dst").isNotNull()
    return j.select(
        "node_id", "db", "nspname", "relnamespace", "relname",
        F.when(moved, F.col("m_dst")).otherwise(F.col("relshardid")).cast("int").alias("relshardid"),
        moved.alias("moved"),
    )


def route_divergence(routes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Relations whose shard differs between compute nodes of one cluster."""
    r = routes.join(nodes.select("node_id", F.col("db_cluster_id").alias("cluster_id")), "node_id")
    g = r.groupBy("cluster_id", "db", "nspname", "relname").agg(
        F.array_sort(F.collect_set("relshardid")).alias("shard_ids"),
        F.max(F.col("relshardid").isNull().cast("int")).alias("nulls"),
        F.count(F.lit(1)).alias("nodes"),
        F.array_sort(F.collect_list("node_id")).alias("node_ids"),
    )
    distinct_values = F.size("shard_ids") + F.col("nulls")
    return g.where(distinct_values > 1).select(
        "cluster_id", "db", "nspname", "relname", "shard_ids", (F.col("nulls") == 1).alias("has_null"), "nodes", "node_ids"
    )
