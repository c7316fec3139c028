"""Load reports over the change log, for monitoring and move planning.

All of them are aggregations that combine map-side before the shuffle, so a
hot row or shard is reduced in every task first; the top-k report keeps only
each task's local top rows per table before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators import changelog as cl

TOP_K = 20


def change_volume_hourly(changes: DataFrame) -> DataFrame:
    """Changes per shard, table, hour and operation, with keys, transactions and note bytes."""
    narrow = changes.withColumn("note", F.octet_length("note")).withColumnRenamed("note", "note_size")
    d = cl.distinct_changes(narrow)
    return d.groupBy("shard_id", "db_name", "table_name", F.date_trunc("hour", "log_ts").alias("hour"), "op").agg(
        F.count(F.lit(1)).alias("changes"),
        F.countDistinct("row_key").alias("keys"),
        F.countDistinct("txn_id").alias("txns"),
        F.coalesce(F.sum("note_size"), F.lit(0)).cast("long").alias("note_bytes"),
    )


def hot_keys_topk(changes: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most-changed rows of each table; ties to the smaller shard, then key."""
    d = cl.distinct_changes(changes)
    counts = d.groupBy("db_name", "table_name", "shard_id", "row_key").agg(F.count(F.lit(1)).alias("changes"))
    w = Window.partitionBy("db_name", "table_name").orderBy(F.desc("changes"), "shard_id", "row_key")
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("db_name", "table_name", F.col("rank").cast("int"), "shard_id", "row_key", "changes")


#: Log2 of the number of sketch buckets; the estimate's standard error is about 0.6%.
SKETCH_BITS = 14


def approx_keys_touched(changes: DataFrame) -> DataFrame:
    """Estimated distinct rows changed per shard, table and day.

    Each group keeps one sketch of bounded size, merged map-side, so the log is
    read once and never shuffled by key. Small sets are held exactly.
    """
    group = ["shard_id", "db_name", "table_name", F.to_date("log_ts").alias("day")]
    est = changes.groupBy(*group).agg(F.hll_sketch_agg("row_key", F.lit(SKETCH_BITS)).alias("sketch"))
    return est.select("shard_id", "db_name", "table_name", "day", F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("double").alias("keys_est"))


def txn_size_quantiles(changes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and tail transaction sizes per cluster and day."""
    d = cl.distinct_changes(changes)
    tx = d.groupBy("shard_id", "gtid_uuid", "gtid_seq").agg(
        F.first("cluster").alias("cluster"), F.min("log_ts").alias("log_ts"), F.count(F.lit(1)).alias("size")
    )
    return tx.groupBy("cluster", F.to_date("log_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("txns"),
        F.percentile_approx("size", 0.5, accuracy).cast("long").alias("p50"),
        F.percentile_approx("size", 0.9, accuracy).cast("long").alias("p90"),
        F.percentile_approx("size", 0.99, accuracy).cast("long").alias("p99"),
        F.max("size").alias("max_size"),
    )


def shard_load_daily(changes: DataFrame) -> DataFrame:
    """Per shard and day: changes, transactions, tables, and the hottest row's share."""
    d = cl.distinct_changes(changes).withColumn("day", F.to_date("log_ts"))
    per_key = d.groupBy("shard_id", "day", "db_name", "table_name", "row_key").agg(F.count(F.lit(1)).alias("n"))
    by_key = per_key.groupBy("shard_id", "day").agg(
        F.sum("n").alias("changes"),
        F.countDistinct("db_name", "table_name").alias("tables"),
        F.max("n").alias("hottest_changes"),
    )
    txns = d.groupBy("shard_id", "day").agg(F.countDistinct("gtid_seq").alias("txns"))
    j = by_key.join(txns, ["shard_id", "day"])
    return j.select(
        "shard_id", "day", F.col("changes").cast("long"), "txns", "tables", "hottest_changes",
        (F.col("hottest_changes") / F.col("changes")).alias("hot_share"),
    )
