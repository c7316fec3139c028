"""Keeping table copies current from the change log read as a stream.

Both jobs read new change-log files as they arrive, reduce each micro-batch to
its last change per key, and append that as a committed delta (see
:mod:`tidemark.streaming.deltas`). The streams keep no per-key state in the
state store; the deltas are the state, and folding them by log position makes
the result independent of batch boundaries, arrival order and repeats.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.logpos import IMAGE, ROW_COLUMNS, ROW_KEY
from tidemark.operators import changelog as cl
from tidemark.streaming import deltas as dl

VALUE_COLS = ["cluster", "op", *IMAGE]

#: Most of the log that one batch gives each core. To find the last change per key, a task sorts all that it reads,
#: and rows in memory take about ten times their size in a file.
CORE_BYTES = 32 << 20


def _delta_schema(spark: SparkSession, extra_keys: list[str]):
    sample = spark.createDataFrame(
        [],
        "job_id bigint, cluster string, shard_id int, db_name string, table_name string, row_key bigint, "
        "op string, status string, amount_cents bigint, note string, "
        "last_pos struct<f:int,p:bigint>",
    )
    return sample.select(*extra_keys, *ROW_KEY, *VALUE_COLS, "last_pos").schema


def _fold_rows(deltas: DataFrame) -> DataFrame:
    return dl.fold_last(deltas, ROW_KEY, VALUE_COLS)


def _fold_copies(deltas: DataFrame) -> DataFrame:
    return dl.fold_last(deltas, ["job_id", *ROW_KEY], VALUE_COLS)


def batch_bytes(spark: SparkSession) -> int:
    """Most input of one batch of :func:`start_replica_table_stream`, so that its tasks take the same memory however long the backlog is."""
    return CORE_BYTES * spark.sparkContext.defaultParallelism


def start_replica_table_stream(changes: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start applying a stream of changes as per-batch deltas under ``out_root``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        dl.write_delta(cl.last_change(batch).select(*ROW_KEY, *VALUE_COLS, "last_pos"), out_root, batch_id, _fold_rows)

    writer = changes.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def compact_standby(spark: SparkSession, out_root: str) -> int | None:
    """Fold the standby stream's committed deltas into one per-key table."""
    return dl.compact(spark, out_root, _delta_schema(spark, []), _fold_rows)


def standby_table(spark: SparkSession, base: DataFrame, out_root: str) -> DataFrame:
    """The standby copy: ``base`` with every committed delta folded in."""
    deltas = dl.read_deltas(spark, out_root, _delta_schema(spark, []))
    return cl.apply_last(base, _fold_rows(deltas))


def move_specs(moved: DataFrame) -> DataFrame:
    """Catch-up specs from :func:`tidemark.operators.moves.moved_tables`: one
    row per job and listed table, for jobs whose every item is well formed."""
    bad = moved.where(~F.col("three_parts")).select("job_id").distinct()
    ok = moved.join(bad, "job_id", "left_anti").where(F.col("start_file_idx").isNotNull() & F.col("start_pos").isNotNull())
    return ok.select(
        "job_id", F.col("src_shard_id").alias("shard_id"), "db_name", "table_name", "start_file_idx", "start_pos"
    ).distinct()


def initial_copies(base: DataFrame, changes: DataFrame, specs: DataFrame) -> DataFrame:
    """Each job's copy of its tables at the dump position: the source shard's
    rows with the changes before ``(start_file_idx, start_pos)`` applied."""
    b = base.join(specs, ["shard_id", "db_name", "table_name"])
    c = changes.join(specs, ["shard_id", "db_name", "table_name"]).where(
        cl.position() < F.struct(F.col("start_file_idx").alias("f"), F.col("start_pos").alias("p"))
    )
    last = c.groupBy("job_id", *ROW_KEY).agg(
        F.max_by(F.struct(*[F.col(x) for x in VALUE_COLS]), cl.position()).alias("v")
    ).select("job_id", *ROW_KEY, "v.*")
    return _apply_per_job(b.select("job_id", *ROW_COLUMNS), last)


def _apply_per_job(base: DataFrame, last: DataFrame) -> DataFrame:
    keys = ["job_id", *ROW_KEY]
    b = base.dropDuplicates(keys)
    l = last.select(*keys, F.col("cluster").alias("c_cluster"), "op", *[F.col(c).alias(f"c_{c}") for c in IMAGE])
    j = b.join(l, keys, "full_outer")
    changed = F.col("op").isNotNull()
    return j.where(~changed | (F.col("op") != "D")).select(
        "job_id",
        F.when(changed, F.col("c_cluster")).otherwise(F.col("cluster")).alias("cluster"),
        *ROW_KEY,
        *[F.when(changed, F.col(f"c_{c}")).otherwise(F.col(c)).alias(c) for c in IMAGE],
    )


def start_catchup_stream(
    changes: DataFrame, specs: DataFrame, out_root: str, checkpoint: str, available_now: bool = True,
    after_batch: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start following the source log from each job's dump position.

    ``specs`` (job_id, shard_id, db_name, table_name, start_file_idx,
    start_pos) is a static table joined to every micro-batch; only the listed
    tables' changes at or after the start are kept, and each batch's last change
    per job and key is committed as a delta. ``after_batch`` is then called with the batch and its number;
    like the batch itself it may be repeated.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        c = batch.join(specs, ["shard_id", "db_name", "table_name"]).where(
            cl.position() >= F.struct(F.col("start_file_idx").alias("f"), F.col("start_pos").alias("p"))
        )
        last = c.groupBy("job_id", *ROW_KEY).agg(
            F.max_by(F.struct(*[F.col(x) for x in VALUE_COLS]), cl.position()).alias("v"),
            F.max(cl.position()).alias("last_pos"),
        ).select("job_id", *ROW_KEY, "v.*", "last_pos")
        dl.write_delta(last, out_root, batch_id, _fold_copies)
        if after_batch is not None:
            after_batch(batch, batch_id)

    writer = changes.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def compact_catchup(spark: SparkSession, out_root: str) -> int | None:
    """Fold the catch-up stream's committed deltas into one per-job, per-key table."""
    return dl.compact(spark, out_root, _delta_schema(spark, ["job_id"]), _fold_copies)


def caught_up_tables(spark: SparkSession, initial: DataFrame, out_root: str) -> DataFrame:
    """Each job's copy: its initial copy with every committed delta folded in."""
    deltas = dl.read_deltas(spark, out_root, _delta_schema(spark, ["job_id"]))
    return _apply_per_job(initial, _fold_copies(deltas))
