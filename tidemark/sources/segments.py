"""The change log stored by shard and runs of segments, so that a restore opens only what it needs.

Servers write segments of any size, often small ones, so consecutive segments of a shard share a folder
until it has about ``FOLDER_CHANGES`` changes: the number of folders grows with the log's size, not with its
segments. An index table lists all segments with their folder, row counts and time ranges. A replay joins the index
with its plan, and Spark skips every folder that the result does not name before it opens a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.bounded import found_once, small_side
from tidemark.functions.logpos import CHANGE_COLUMNS
from tidemark.session import cut_lineage
from tidemark.sources.tables import CHANGES

SEGMENT = ["shard_id", "log_file_idx"]
INDEX = "shard_id int, log_file_idx int, changes bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, run string"
STORED = T.StructType([*CHANGES, T.StructField("run", T.StringType())])
#: A folder takes no further segment once it has so many changes.
FOLDER_CHANGES = 1_000_000


def store_log(changes: DataFrame, root: str, folder_changes: int = FOLDER_CHANGES) -> None:
    """Write the log under ``root``, one folder for each run of segments, then its index, which marks it complete."""
    index = changes.groupBy(*SEGMENT).agg(F.count("*").alias("changes"), F.min("log_ts").alias("first_ts"), F.max("log_ts").alias("last_ts"))
    earlier = Window.partitionBy("shard_id").orderBy("log_file_idx").rowsBetween(Window.unboundedPreceding, -1)
    run = F.floor(F.coalesce(F.sum("changes").over(earlier), F.lit(0)) / folder_changes)
    index = cut_lineage(index.withColumn("run", F.concat_ws("-", "shard_id", run)))  # one name for both, as Spark prunes by each column alone
    runs = index.groupBy("shard_id", "run").agg(F.min("log_file_idx").alias("first")).groupBy("shard_id")
    runs = small_side(runs.agg(F.array_sort(F.collect_list(F.struct("first", "run"))).alias("runs")))
    own = F.element_at(F.filter("runs", lambda r: r["first"] <= F.col("log_file_idx")), -1)["run"]
    log = changes.select(*CHANGE_COLUMNS).join(runs, "shard_id").select(*CHANGE_COLUMNS, own.alias("run"))
    log = log.hint("rebalance", "shard_id", "run")  # a large folder is shared by several tasks, small ones share one
    log.write.mode("errorifexists").partitionBy("shard_id", "run").parquet(f"{root}/log")
    index.coalesce(1).write.mode("errorifexists").parquet(f"{root}/index")


def stored_segments(spark: SparkSession, root: str, needed: DataFrame) -> DataFrame:
    """The stored changes of the needed segments; folders without any stay closed.

    ``needed`` has shard_id, first_segment and last_segment, NULL for all that follow.
    """
    needed = found_once(needed.select(F.col("shard_id").alias("of_shard"), "first_segment", "last_segment"))
    upto = F.col("last_segment").isNull() | (F.col("log_file_idx") <= F.col("last_segment"))
    wanted = (F.col("shard_id") == F.col("of_shard")) & (F.col("log_file_idx") >= F.col("first_segment")) & upto
    runs = spark.read.schema(INDEX).parquet(f"{root}/index").join(needed, wanted, "left_semi").select("shard_id", "run").distinct()
    runs = found_once(runs).where(F.col("run") > "")  # a filter here lets Spark prune folders by the join
    log = spark.read.schema(STORED).parquet(f"{root}/log").join(runs, ["shard_id", "run"], "left_semi")
    return log.join(needed, wanted, "left_semi").select(*CHANGE_COLUMNS)
