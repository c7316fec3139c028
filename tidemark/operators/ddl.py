"""The compute nodes' DDL log: head, merge, remap and reroute entries.

Each cluster has one DDL log keyed by 64-bit ``id``; ids rise with time.
Copying an old cluster's log into a restored one replaces entries by id and
marks copied rows with initiator 1024; new entries count up from the head id
plus 10.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.specs import explode_specs

DDL_COLUMNS = [
    "id", "objname", "db_name", "schema_name", "user_name", "role_name", "search_path", "optype", "objtype",
    "when_logged", "sql_src", "sql_storage_node", "target_shard_id", "initiator", "txn_id", "cluster",
]
#: Initiator written on entries copied from another cluster's log.
COPY_INITIATOR = 1024
#: Gap between the head id and the first id appended after it.
ID_STEP = 10
#: Fixed fields of a shard-remap entry.
REMAP_ENTRY = {
    "objname": "",
    "sql_storage_node": "",
    "schema_name": "postgres",
    "user_name": "postgres",
    "role_name": "none",
    "search_path": '"$user", public',
    "optype": "remap_shardid",
    "objtype": "others",
    "target_shard_id": 0,
    "initiator": 0,
}


def ddl_log_head(ddl_log: DataFrame) -> DataFrame:
    """Per cluster: the greatest id, that row's txn_id as given, and the next id."""
    agg = ddl_log.groupBy("cluster").agg(F.max_by(F.struct("id", "txn_id"), "id").alias("h"))
    return agg.select(
        "cluster",
        F.col("h.id").alias("head_id"),
        F.col("h.txn_id").alias("head_txn_id"),
        (F.col("h.id") + ID_STEP).alias("next_id"),
    )


def ddl_log_merge(source: DataFrame, target: DataFrame, target_cluster: str) -> DataFrame:
    """Upsert the whole source log into the target log by id.

    Source rows take the target's cluster name and initiator 1024; target rows
    whose id the source lacks stay unchanged. An empty source changes nothing,
    and merging twice gives the same rows.
    """
    copied = source.select(*DDL_COLUMNS).dropDuplicates(["id"]).withColumn("cluster", F.lit(target_cluster)).withColumn(
        "initiator", F.lit(COPY_INITIATOR).cast("int")
    )
    kept = target.select(*DDL_COLUMNS).dropDuplicates(["id"]).join(copied.select("id"), "id", "left_anti")
    return copied.unionByName(kept).select(*DDL_COLUMNS)


def ddl_merge_preview(source: DataFrame, target: DataFrame) -> DataFrame:
    """Per id in either log: insert, replace or keep, and whether a replaced row differs."""
    compared = [c for c in DDL_COLUMNS if c not in ("id", "cluster", "initiator")]
    s = source.select("id", F.struct(*compared).alias("s")).dropDuplicates(["id"])
    t = target.select("id", F.struct(*compared).alias("t")).dropDuplicates(["id"])
    j = s.join(t, "id", "full_outer")
    action = F.when(F.col("t").isNull(), "insert").when(F.col("s").isNull(), "keep").otherwise("replace")
    differs = F.when(action == "replace", ~F.col("s").eqNullSafe(F.col("t")))
    return j.select(
        "id", action.alias("action"), differs.alias("differs"),
        F.col("s.when_logged").alias("source_when"), F.col("t.when_logged").alias("target_when"),
    )


def ddl_remap_append(head: DataFrame, databases: DataFrame, shard_map: str, when_logged: str) -> DataFrame:
    """One ``remap_shardid`` entry per database, ids from the head id + 10 in name order.

    ``head`` has one row per cluster (cluster, head_id, head_txn_id);
    ``databases`` one row per cluster and database name (cluster, datname).
    Names are ordered by their UTF-8 bytes.
    """
    order = Window.partitionBy("cluster").orderBy(F.col("datname").cast("binary"))
    numbered = databases.select("cluster", "datname").distinct()
    numbered = numbered.withColumn("k", F.row_number().over(order) - 1)
    rows = numbered.join(head.select("cluster", "head_id", "head_txn_id"), "cluster", "inner")
    return rows.select(
        (F.col("head_id") + ID_STEP + F.col("k")).cast("long").alias("id"),
        F.lit(REMAP_ENTRY["objname"]).alias("objname"),
        F.col("datname").alias("db_name"),
        F.lit(REMAP_ENTRY["schema_name"]).alias("schema_name"),
        F.lit(REMAP_ENTRY["user_name"]).alias("user_name"),
        F.lit(REMAP_ENTRY["role_name"]).alias("role_name"),
        F.lit(REMAP_ENTRY["search_path"]).alias("search_path"),
        F.lit(REMAP_ENTRY["optype"]).alias("optype"),
        F.lit(REMAP_ENTRY["objtype"]).alias("objtype"),
        F.lit(when_logged).cast("timestamp_ntz").alias("when_logged"),
        F.lit(shard_map).alias("sql_src"),
        F.lit(REMAP_ENTRY["sql_storage_node"]).alias("sql_storage_node"),
        F.lit(REMAP_ENTRY["target_shard_id"]).cast("int").alias("target_shard_id"),
        F.lit(REMAP_ENTRY["initiator"]).cast("int").alias("initiator"),
        F.col("head_txn_id").alias("txn_id"),
        "cluster",
    )


def cluster_databases(node_databases: DataFrame, compute_nodes: DataFrame, cluster_id: int) -> DataFrame:
    """Distinct non-template database names on a cluster's compute nodes, with
    the cluster's name: (cluster, datname)."""
    nodes = compute_nodes.where(F.col("db_cluster_id") == cluster_id).select("node_id", F.col("cluster_name").alias("cluster"))
    return node_databases.where(~F.col("datistemplate")).join(nodes, "node_id").select("cluster", "datname").distinct()


def finished_moves(move_log: DataFrame, status: str) -> DataFrame:
    """Moves that reached ``status``: job_id, cluster_id, src/dst shard and
    table_list, from the job's latest row with that status."""
    rows = move_log.where(F.col("status") == status)
    agg = rows.groupBy("job_id").agg(
        F.max_by(F.struct("cluster_id", "src_shard_id", "dst_shard_id", "table_list"), "seq").alias("m")
    )
    return agg.select("job_id", "m.*")


def ddl_reroute_entries(ddl_log: DataFrame, move_log: DataFrame, compute_nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Routing entries for every rerouted move, all or nothing per move.

    Returns ``(entries, rejected)``. A move is rejected unless its cluster id
    names exactly one cluster and every item of its table list has exactly
    three dot-separated parts. Ids count up from the cluster's greatest id + 10
    across moves in job order, items in list order.
    """
    moves = finished_moves(move_log, "rerouted")
    names = compute_nodes.groupBy("db_cluster_id").agg(F.countDistinct("cluster_name").alias("n_names"), F.min("cluster_name").alias("cluster"))
    items = explode_specs(moves, "table_list", ["job_id", "cluster_id", "src_shard_id", "dst_shard_id"])
    per_move = items.groupBy("job_id").agg(F.min(F.col("three_parts").cast("int")).alias("all_three"))
    m = moves.join(names, moves.cluster_id == names.db_cluster_id, "left").join(per_move, "job_id", "left")
    good = (F.col("n_names") == 1) & (F.col("all_three") == 1)
    rejected = m.where(~F.coalesce(good, F.lit(False))).select(
        "job_id", "cluster_id",
        F.when(F.coalesce(F.col("n_names"), F.lit(0)) != 1, "cluster name").otherwise("table list").alias("reason"),
    )
    accepted = m.where(good).select("job_id", "cluster")
    head = ddl_log.groupBy("cluster").agg(F.max("id").alias("head_id"))
    it = items.join(accepted, "job_id").join(head, "cluster", "left")
    order = Window.partitionBy("cluster").orderBy("job_id", "item_no")
    it = it.withColumn("k", F.row_number().over(order) - 1)
    sql = F.format_string(
        "update pg_catalog.pg_class set relshardid=%d where relname='%s' and relshardid=%d",
        F.col("dst_shard_id"), F.col("spec_table"), F.col("src_shard_id"),
    )
    entries = it.select(
        (F.coalesce(F.col("head_id"), F.lit(0)) + ID_STEP + F.col("k")).cast("long").alias("id"),
        F.lit("").alias("objname"),
        F.col("spec_db").alias("db_name"),
        F.col("spec_schema").alias("schema_name"),
        F.lit("").alias("user_name"),
        F.lit("").alias("role_name"),
        F.lit(None).cast("string").alias("search_path"),
        F.lit("others").alias("optype"),
        F.lit("others").alias("objtype"),
        F.lit(None).cast("timestamp_ntz").alias("when_logged"),
        sql.alias("sql_src"),
        F.lit("").alias("sql_storage_node"),
        F.lit(0).cast("int").alias("target_shard_id"),
        F.lit(0).cast("int").alias("initiator"),
        F.lit(None).cast("string").alias("txn_id"),
        "cluster",
    )
    return entries, rejected


def ddl_activity_daily(ddl_log: DataFrame) -> DataFrame:
    """DDL volume per cluster, day and operation type."""
    return ddl_log.groupBy("cluster", F.to_date("when_logged").alias("day"), "optype").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("objname").alias("objects"),
        F.max(F.octet_length("sql_src")).cast("long").alias("max_sql_bytes"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
