"""Choosing, writing and reading snapshots.

The snapshot and segment catalogs hold one row per archived file. Requests may be many
too, one per shard and time, so the as-of and range joins below never pair a
request with all files of its shard.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.logpos import ROW_COLUMNS

#: Oldest usable snapshot, in seconds: a snapshot must be younger than one day.
MAX_AGE_S = 86_400


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (zone-less times)."""
    return F.timestamp_diff("SECOND", start, end)


def exact_seconds(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` with microseconds, as a double."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def snapshot_asof(requests: DataFrame, snapshots: DataFrame, max_age_s: int = MAX_AGE_S) -> DataFrame:
    """As-of join with tolerance: per request the latest snapshot strictly before it.

    ``requests``: shard_id, restore_ts (plus any columns to keep); equal ones count once.
    ``snapshots``: shard_id, snapshot_ts, path.
    Ties on time go to the greatest path. ``status`` is ``ok`` when younger than
    ``max_age_s``, ``stale`` otherwise and ``none`` when nothing precedes.

    Requests and snapshots of one shard and day are sorted together and each request takes the last snapshot
    before it; if the day has none, the latest of the days before. So the work grows with their
    sum, and no shard is one task's.
    """
    event = F.struct("snapshot_ts", F.col("path").alias("snapshot_path")).alias("event")
    s = snapshots.where(F.col("shard_id").isNotNull() & F.col("snapshot_ts").isNotNull())
    s = s.select("shard_id", F.col("snapshot_ts").alias("at"), F.lit(1).alias("kind"), event)
    r = requests.distinct().select("shard_id", F.col("restore_ts").alias("at"), F.lit(0).alias("kind"), F.struct("*").alias("request"))
    both = s.unionByName(r, allowMissingColumns=True).withColumn("day", F.col("at").cast("date"))
    in_day = Window.partitionBy("shard_id", "day").orderBy("at", "kind", "event").rowsBetween(Window.unboundedPreceding, 0)
    same_day = both.withColumn("found", F.last("event", ignorenulls=True).over(in_day)).where("kind = 0")
    days = both.groupBy("shard_id", "day").agg(F.max("event").alias("latest"))
    before = Window.partitionBy("shard_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("shard_id", "day", F.last("latest", ignorenulls=True).over(before).alias("carried"))
    best = same_day.join(days, ["shard_id", "day"], "left").select("request.*", F.coalesce("found", "carried").alias("b"))
    age = seconds_between(F.col("b.snapshot_ts"), F.col("restore_ts")).cast("long")
    return best.select(
        *requests.columns,
        F.col("b.snapshot_path").alias("snapshot_path"),
        F.col("b.snapshot_ts").alias("snapshot_ts"),
        age.alias("age_s"),
        F.when(F.col("b.snapshot_ts").isNull(), "none").when(age < max_age_s, "ok").otherwise("stale").alias("status"),
    )


def segment_select(requests: DataFrame, segments: DataFrame) -> DataFrame:
    """Range join: per request every segment stamped at or before ``restore_ts``,
    plus the first one after it by ``(segment_ts, segment_no)``.

    Segments are stamped when they close, so the one closing after T holds its
    last changes. A segment is thus needed when the one before it closed by T. Segments are kept by the
    day on which that happened, and a request meets only those of the days up to its own.
    """
    in_order = Window.partitionBy("shard_id").orderBy("segment_ts", "segment_no", "path")
    opened = F.lag("segment_ts").over(in_order)
    first = F.min("segment_ts").over(Window.partitionBy("shard_id"))
    s = segments.where(F.col("segment_ts").isNotNull()).select("shard_id", "segment_no", "segment_ts", "path", opened.alias("opened"), first.alias("first"))
    day = F.coalesce(F.date_diff("opened", "first"), F.lit(-1))  # the first segment is always needed
    firsts = s.where(F.col("opened").isNull()).select("shard_id", "first")
    s = s.select("shard_id", day.alias("day"), "opened", "segment_no", "segment_ts", "path")
    days = F.sequence(F.lit(-1), F.greatest(F.lit(-1), F.coalesce(F.date_diff("restore_ts", "first"), F.lit(-1))))
    r = requests.join(firsts, "shard_id").where(F.col("restore_ts").isNotNull()).withColumn("day", F.explode(days))
    needed = r.join(s, ["shard_id", "day"]).where(F.col("opened").isNull() | (F.col("opened") <= F.col("restore_ts")))
    return needed.select(*requests.columns, "segment_no", "segment_ts", "path")


def snapshot_write(rows: DataFrame, positions: DataFrame, root: str, snapshot_id: str, snapshot_ts: str) -> DataFrame:
    """Archive ``rows`` under ``root/snapshot_id`` partitioned by cluster and shard,
    then write and return its manifest.

    The manifest has one row per cluster, shard and table with the row count of
    the written copy, the snapshot time, each shard's last included log
    position (``positions``: shard_id, log_file_idx, log_pos, gtid_uuid,
    gtid_seq) and the rows' schema. It is written last, so a snapshot without
    a manifest is incomplete and is never chosen. Fails if the snapshot exists.
    """
    spark = rows.sparkSession
    base = f"{root.rstrip('/')}/{snapshot_id}"
    try:
        spark.read.parquet(f"{base}/_manifest")
        exists = True
    except AnalysisException:
        exists = False
    if exists:
        raise FileExistsError(f"snapshot {snapshot_id} already exists under {root}")
    by_shard = rows.select(*ROW_COLUMNS).hint("rebalance", "cluster", "shard_id")  # files follow a shard's size, not the number of tasks
    by_shard.write.mode("errorifexists").partitionBy("cluster", "shard_id").parquet(f"{base}/data")
    written = snapshot_data(spark, base)
    counts = written.groupBy("cluster", "shard_id", "db_name", "table_name").agg(F.count(F.lit(1)).alias("row_count"))
    manifest = counts.join(positions, "shard_id", "left").select(
        F.lit(snapshot_id).alias("snapshot_id"), "cluster", "shard_id", "db_name", "table_name",
        F.lit(snapshot_ts).cast("timestamp_ntz").alias("snapshot_ts"), "row_count",
        "log_file_idx", "log_pos", "gtid_uuid", "gtid_seq",
        F.lit(written.schema.json()).alias("schema_json"),
    )
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{base}/_manifest")
    return spark.read.parquet(f"{base}/_manifest")


def snapshot_data(spark, base: str) -> DataFrame:
    from tidemark.sources.tables import ROWS

    return spark.read.schema(ROWS).option("basePath", f"{base}/data").parquet(f"{base}/data").select(*ROW_COLUMNS)


def snapshot_read(spark, root: str, snapshot_id: str) -> DataFrame:
    """Read an archived snapshot's rows back with the schema stored in its manifest."""
    import json

    from pyspark.sql import types as T

    base = f"{root.rstrip('/')}/{snapshot_id}"
    head = spark.read.parquet(f"{base}/_manifest").select("schema_json").limit(1).collect()
    if not head:
        raise FileNotFoundError(f"snapshot {snapshot_id} under {root} has no manifest")
    schema = T.StructType.fromJson(json.loads(head[0].schema_json))
    return spark.read.schema(schema).option("basePath", f"{base}/data").parquet(f"{base}/data").select(*ROW_COLUMNS)
