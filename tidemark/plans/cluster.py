"""Restoring a whole cluster as a new one, with its own shard ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.bounded import found_once
from tidemark.functions.logpos import ROW_COLUMNS


def shard_map(base: DataFrame, routes: DataFrame, offset: int) -> DataFrame:
    """Each shard that holds rows or that a route leads to, with its id in the new cluster; ``holds_rows`` tells them apart."""
    shards = base.select("shard_id", F.lit(True).alias("holds_rows")).distinct()
    routed = routes.where(F.col("relshardid").isNotNull()).select(F.col("relshardid").alias("shard_id"), F.lit(False).alias("holds_rows")).distinct()
    shards = shards.unionByName(routed).groupBy("shard_id").agg(F.bool_or("holds_rows").alias("holds_rows"))
    return shards.withColumn("new_shard_id", (F.col("shard_id") + offset).cast("int"))


def source_routes(relations: DataFrame, nodes: DataFrame, cluster: str) -> DataFrame:
    """The routes as the cluster's first active compute node has them."""
    active = nodes.where((F.col("cluster_name") == cluster) & (F.col("node_state") == "active"))
    return relations.join(F.broadcast(active.agg(F.min("node_id").alias("node_id"))), "node_id", "left_semi").drop("node_id")


def renamed_rows(rows: DataFrame, shards: DataFrame, cluster: str) -> DataFrame:
    """Restored rows under the new cluster's name and shard ids."""
    shards = found_once(shards.select("shard_id", "new_shard_id"))
    rows = rows.join(shards, "shard_id").withColumns({"shard_id": F.col("new_shard_id"), "cluster": F.lit(cluster)})
    return rows.select(*ROW_COLUMNS)


def repointed_routes(routes: DataFrame, shards: DataFrame) -> DataFrame:
    """Routes leading to the new shards; those of tables spread over all shards keep their NULL."""
    new = shards.select(F.col("shard_id").alias("relshardid"), "new_shard_id")
    return routes.join(found_once(new), "relshardid", "left").withColumn("relshardid", F.col("new_shard_id")).select(*routes.columns)


def inventory(rows: DataFrame, routes: DataFrame, shards: DataFrame) -> DataFrame:
    """Per new shard and table its rows, the sum of their amounts, and whether a route leads there.

    Tables with rows and no route, or the reverse, are what a restored cluster must not have.
    """
    tables = rows.groupBy("shard_id", "db_name", "table_name").agg(F.count("*").alias("row_count"), F.sum("amount_cents").alias("amount_sum"))
    named = routes.select(F.concat("db", F.lit("_$$_"), "nspname").alias("db_name"), F.col("relname").alias("table_name"), "relshardid")
    everywhere = F.broadcast(shards.where("holds_rows").agg(F.collect_set("new_shard_id").alias("all_shards")))
    led = named.where(F.col("relshardid").isNotNull()).withColumnRenamed("relshardid", "shard_id")
    spread = named.where(F.col("relshardid").isNull()).join(everywhere).select("db_name", "table_name", F.explode("all_shards").alias("shard_id"))
    routed = led.unionByName(spread).distinct().withColumn("routed", F.lit(True))
    return tables.join(routed, ["shard_id", "db_name", "table_name"], "full").select(
        "shard_id", "db_name", "table_name", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"), "amount_sum",
        F.coalesce("routed", F.lit(False)).alias("routed"),
    )
