"""How far a source log has arrived without a gap, kept from the log read as a stream.

Log files arrive late and out of order, and some never do. The greatest position seen
therefore says nothing about what lies before it. A shard numbers its transactions
without holes, so each batch is reduced to the runs of consecutive numbers it holds. Runs of
all batches are merged where they touch; the run that continues a table move's
dump ends where the move's copy is complete. Repeated and late batches only add runs that
others hold already or that close a gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.bounded import small_side
from tidemark.functions.logpos import position
from tidemark.session import cut_lineage
from tidemark.streaming import deltas as dl

PLACE = T.StructType().add("f", T.IntegerType()).add("p", T.LongType())
RUNS = T.StructType().add("shard_id", T.IntegerType()).add("first_seq", T.LongType()).add("last_seq", T.LongType()).add("last_pos", PLACE)
FENCES = T.StructType().add("job_id", T.LongType()).add("fence", T.StructType().add("pos", PLACE).add("seq", T.LongType()))
#: Transaction numbers looked at together when a batch's runs are found, so that one shard's log is spread over tasks.
SPAN = 1_000_000


def move_starts(move_log: DataFrame, files: DataFrame) -> DataFrame:
    """Every job's source shard, its first renamed time, and the last transaction its dump holds, NULL if not recorded."""
    path = F.regexp_extract("path", "^/data/dumps/job_([0-9]+)/metadata$", 1)
    dumped = F.regexp_extract("text", r"(?s)^.*:1-([0-9]+)", 1)
    dumps = files.where(path != "").select(path.try_cast("long").alias("job_id"), dumped.try_cast("long").alias("dump_seq"))
    renamed = F.min(F.when(F.col("status") == "renamed", F.col("logged_at"))).alias("renamed_at")
    jobs = move_log.groupBy("job_id").agg(F.max_by("src_shard_id", "seq").alias("shard_id"), renamed)
    return jobs.join(dumps, "job_id", "left")


def transaction_runs(transactions: DataFrame) -> DataFrame:
    """Runs of consecutive ``gtid_seq`` of each shard, each with the last position of its last transaction."""
    span = F.floor(F.col("gtid_seq") / SPAN).alias("span")
    each = transactions.groupBy("shard_id", span, "gtid_seq").agg(F.max("last_pos").alias("last_pos"))
    place = F.row_number().over(Window.partitionBy("shard_id", "span").orderBy("gtid_seq"))
    runs = each.withColumn("run", F.col("gtid_seq") - place).groupBy("shard_id", "span", "run")
    return runs.agg(
        F.min("gtid_seq").alias("first_seq"), F.max("gtid_seq").alias("last_seq"), F.max_by("last_pos", "gtid_seq").alias("last_pos")
    ).select(*RUNS.fieldNames())


def merged_runs(runs: DataFrame) -> DataFrame:
    """Runs that touch or overlap as one; what is left has gaps between."""
    in_order = Window.partitionBy("shard_id").orderBy("first_seq", "last_seq")
    reached = F.max("last_seq").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = reached.isNull() | (F.col("first_seq") > reached + 1)
    runs = runs.withColumn("opens", opens.cast("long"))
    runs = runs.withColumn("run", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("shard_id", "run").agg(
        F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"), F.max_by("last_pos", F.struct("last_seq", "last_pos")).alias("last_pos")
    ).select(*RUNS.fieldNames())


def latest_fences(fences: DataFrame) -> DataFrame:
    return fences.groupBy("job_id").agg(F.max("fence").alias("fence"))


def record_progress(batch: DataFrame, batch_id: int, starts: DataFrame, root: str) -> None:
    """Commit what one batch of changes adds to the source logs of the moves in ``starts``."""
    logs = batch.join(starts.select("shard_id").distinct(), "shard_id", "left_semi")
    transactions = cut_lineage(logs.groupBy("shard_id", "gtid_seq", "log_ts").agg(F.max(position()).alias("last_pos")))
    dl.write_delta(transaction_runs(transactions), f"{root}/runs", batch_id, merged_runs)
    last = transactions.groupBy("shard_id", "log_ts").agg(F.max(F.struct(F.col("last_pos").alias("pos"), F.col("gtid_seq").alias("seq"))).alias("fence"))
    fences = last.join(starts, "shard_id").where(F.col("log_ts") <= F.col("renamed_at"))
    dl.write_delta(latest_fences(fences), f"{root}/fences", batch_id, latest_fences)


def start_move_progress(changes: DataFrame, starts: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start following the source logs of all moves in ``starts`` (see :func:`move_starts`)."""
    starts = small_side(cut_lineage(starts))
    writer = changes.writeStream.foreachBatch(lambda batch, batch_id: record_progress(batch, batch_id, starts, root))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def compact_progress(spark: SparkSession, root: str) -> None:
    """Fold the committed runs and fences, so that reads do not grow with the number of batches."""
    dl.compact(spark, f"{root}/runs", RUNS, merged_runs)
    dl.compact(spark, f"{root}/fences", FENCES, latest_fences)


def move_progress(spark: SparkSession, starts: DataFrame, root: str) -> DataFrame:
    """Per job how far its source log is unbroken since the dump, and whether that covers the write fence.

    ``applied_seq`` is the last transaction before the first gap, with the position
    of its last change, NULL if none of it arrived. ``fence_seq`` is the last one logged by the job's first renamed
    time. A job is ``safe`` when nothing up to its fence is missing, whichever tables a lost transaction touched.
    """
    runs = merged_runs(dl.read_deltas(spark, f"{root}/runs", RUNS)).withColumnRenamed("shard_id", "r_shard")
    continues = (F.col("shard_id") == F.col("r_shard")) & (F.col("first_seq") <= F.col("dump_seq") + 1) & (F.col("last_seq") >= F.col("dump_seq"))
    fences = latest_fences(dl.read_deltas(spark, f"{root}/fences", FENCES))
    jobs = starts.join(runs, continues, "left").join(fences, "job_id", "left")
    applied = F.when(F.col("dump_seq").isNotNull(), F.coalesce("last_seq", "dump_seq"))
    return jobs.select(
        "job_id", "dump_seq", applied.alias("applied_seq"), F.col("last_pos.f").alias("applied_file_idx"), F.col("last_pos.p").alias("applied_pos"),
        F.col("fence.seq").alias("fence_seq"), F.coalesce(applied >= F.col("fence.seq"), F.lit(False)).alias("safe"),
    )
