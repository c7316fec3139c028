"""Catalog restores: the DDL log of a restored cluster and schema snapshots."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import ddl

#: Databases every compute node has and no schema snapshot keeps.
SYSTEM_DATABASES = ["postgres", "template0", "template1"]


def compute_restore(
    ddl_log: DataFrame,
    node_databases: DataFrame,
    compute_nodes: DataFrame,
    source_cluster: str,
    target_cluster: str,
    target_cluster_id: int,
    shard_map: str,
    when_logged: str,
) -> DataFrame:
    """A restored cluster's DDL log: the old cluster's whole log merged in by id,
    then one shard-remap entry per database so its nodes can replay it."""
    merged = ddl.ddl_log_merge(
        ddl_log.where(F.col("cluster") == source_cluster), ddl_log.where(F.col("cluster") == target_cluster), target_cluster
    )
    head = ddl.ddl_log_head(merged)
    dbs = ddl.cluster_databases(node_databases, compute_nodes, target_cluster_id)
    remap = ddl.ddl_remap_append(head, dbs, shard_map, when_logged)
    return merged.unionByName(remap)


def schema_definitions(relations: DataFrame, compute_nodes: DataFrame, ddl_log: DataFrame, snapshot_ts: str) -> DataFrame:
    """Per cluster and database: the sorted table definitions from the cluster's
    first active node, and the DDL progress (greatest DDL id of that database)."""
    first = compute_nodes.where(F.col("node_state") == "active").groupBy(F.col("cluster_name").alias("cluster")).agg(
        F.min("node_id").alias("node_id")
    )
    r = relations.join(first, "node_id").where(~F.col("db").isin(*SYSTEM_DATABASES))
    shard = F.coalesce(F.col("relshardid").cast("string"), F.lit("all"))
    d = F.concat(F.col("nspname"), F.lit("."), F.col("relname"), F.lit("@"), shard)
    defs = r.groupBy("cluster", "db").agg(F.array_sort(F.collect_set(d.cast("binary"))).alias("defs"))
    defs = defs.select("cluster", "db", F.transform("defs", lambda x: x.cast("string")).alias("definitions"))
    progress = ddl_log.groupBy("cluster", F.col("db_name").alias("db")).agg(F.max("id").alias("ddl_id"))
    out = defs.join(progress, ["cluster", "db"], "left")
    return out.select("cluster", "db", "definitions", "ddl_id", F.lit(snapshot_ts).cast("timestamp_ntz").alias("snapshot_ts"))


def schema_snapshot(definitions: DataFrame, root: str, snapshot_id: str) -> DataFrame:
    """Archive schema definitions (no table rows) under ``root/snapshot_id``;
    fails if that snapshot exists. Returns the archive as read back."""
    spark = definitions.sparkSession
    path = f"{root.rstrip('/')}/{snapshot_id}"
    try:
        spark.read.parquet(path)
        raise FileExistsError(f"schema snapshot {snapshot_id} already exists under {root}")
    except AnalysisException:
        pass
    definitions.write.mode("errorifexists").partitionBy("cluster").parquet(path)
    back = spark.read.schema(definitions.schema).parquet(path)
    return back.select("cluster", "db", "definitions", "ddl_id", "snapshot_ts")
