"""Running counts kept current from streams, and checked ingest of log files.

Deduplication across batches uses Spark's streaming ``dropDuplicates`` with no
watermark: nothing is dropped for arriving late, and the checkpointed state
store remembers every key seen, so a restart or a re-read file neither loses
nor double-counts. Aggregates run in update mode and each batch's updated
rows are committed as a delta; the current table is the latest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.logpos import CHANGE_COLUMNS, POSITION
from tidemark.functions.replica import drained
from tidemark.operators.replica import CHANNEL, SAMPLE
from tidemark.streaming import deltas as dl

COUNT_KEYS = ["cluster", "db_name", "table_name", "op"]


def _start(df: DataFrame, keys: list[str], out_root: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        dl.write_delta(batch, out_root, batch_id, lambda d: _newest(d, keys, batch.schema))

    writer = df.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def start_change_counts(changes: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start counting distinct changes per cluster, table and operation."""
    counts = changes.dropDuplicates(POSITION).groupBy(*COUNT_KEYS).agg(
        F.count(F.lit(1)).alias("changes"), F.max("log_ts").alias("last_log_ts")
    )
    return _start(counts, COUNT_KEYS, out_root, checkpoint, available_now)


def _newest(d: DataFrame, keys: list[str], schema) -> DataFrame:
    value = [c for c in schema.fieldNames() if c not in keys and c != "batch_id"]
    g = d.groupBy(*keys).agg(F.max_by(F.struct(*value, "batch_id"), "batch_id").alias("v"))
    return g.select(*keys, "v.*")


def latest_rows(spark: SparkSession, out_root: str, keys: list[str], schema) -> DataFrame:
    """The newest committed row per key (later batches replace earlier ones)."""
    return _newest(dl.read_deltas(spark, out_root, schema), keys, schema).drop("batch_id")


def compact_latest(spark: SparkSession, out_root: str, keys: list[str], schema) -> int | None:
    """Fold a counting stream's committed update rows into the newest row per key."""
    return dl.compact(spark, out_root, schema, lambda d: _newest(d, keys, schema).select(*schema.fieldNames()))


COUNTS_SCHEMA = "cluster string, db_name string, table_name string, op string, changes bigint, last_log_ts timestamp_ntz, batch_id bigint"
STATUS_SCHEMA = (
    "shard_id int, channel_name string, caught_up boolean, first_caught_up_ts timestamp_ntz, samples bigint, "
    "last_sample_ts timestamp_ntz, batch_id bigint"
)


def change_counts(spark: SparkSession, out_root: str) -> DataFrame:
    return latest_rows(spark, out_root, COUNT_KEYS, spark.createDataFrame([], COUNTS_SCHEMA).schema)


def compact_change_counts(spark: SparkSession, out_root: str) -> int | None:
    return compact_latest(spark, out_root, COUNT_KEYS, spark.createDataFrame([], COUNTS_SCHEMA).schema)


def start_catchup_status(samples: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping each channel's drained state from a stream of samples."""
    s = samples.dropDuplicates(SAMPLE).withColumn("ok", drained())
    status = s.groupBy(*CHANNEL).agg(
        F.max_by("ok", "sample_ts").alias("caught_up"),
        F.min(F.when(F.col("ok"), F.col("sample_ts"))).alias("first_caught_up_ts"),
        F.count(F.lit(1)).alias("samples"),
        F.max("sample_ts").alias("last_sample_ts"),
    )
    return _start(status, CHANNEL, out_root, checkpoint, available_now)


def catchup_status(spark: SparkSession, out_root: str) -> DataFrame:
    return latest_rows(spark, out_root, CHANNEL, spark.createDataFrame([], STATUS_SCHEMA).schema)


def compact_catchup_status(spark: SparkSession, out_root: str) -> int | None:
    return compact_latest(spark, out_root, CHANNEL, spark.createDataFrame([], STATUS_SCHEMA).schema)


#: Tasks that write one shard's changes of a day in one batch.
FILES = 4
#: Columns a stored change must have.
REQUIRED = ["cluster", "shard_id", "db_name", "table_name", "log_file_idx", "log_pos", "gtid_uuid", "gtid_seq", "log_ts", "op", "row_key"]


def invalid_reason(df: DataFrame):
    """Why a change row cannot be stored, or NULL when it is valid."""
    reason = None
    for c in REQUIRED:
        cond = F.col(c).isNull()
        reason = F.when(cond, F.lit(f"null {c}")) if reason is None else reason.when(cond, F.lit(f"null {c}"))
    reason = reason.when(~F.col("op").isin("I", "U", "D"), F.lit("bad op"))
    reason = reason.when(~F.col("db_name").contains("_$$_"), F.lit("bad db_name"))
    return reason


def start_ingest(changes: DataFrame, store: str, quarantine: str, checkpoint: str, available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Start storing valid change rows once per position, partitioned by
    cluster, shard and day, and quarantining invalid rows with a reason.

    Two queries share the source: the store's file sink is exactly-once with
    its checkpoint, and its deduplication state drops later copies of a stored
    position. A batch adds at most ``FILES`` files to each shard and day.
    """
    flagged = changes.withColumn("reason", invalid_reason(changes))
    good = (
        flagged.where(F.col("reason").isNull())
        .select(*CHANGE_COLUMNS)
        .dropDuplicates(POSITION)
        .withColumn("day", F.to_date("log_ts"))
        .repartition("cluster", "shard_id", "day", F.pmod(F.hash("log_file_idx", "log_pos"), F.lit(FILES)))
    )
    bad = flagged.where(F.col("reason").isNotNull())

    def sink(df: DataFrame, path: str, ck: str, parts: list[str]) -> StreamingQuery:
        w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", ck).outputMode("append")
        if parts:
            w = w.partitionBy(*parts)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
        return w.start()

    q1 = sink(good, store, f"{checkpoint}/store", ["cluster", "shard_id", "day"])
    q2 = sink(bad, quarantine, f"{checkpoint}/quarantine", [])
    return q1, q2


def stored_changes(spark: SparkSession, store: str) -> DataFrame:
    """The ingested change table as stored (only committed files are read)."""
    from pyspark.sql import types as T

    from tidemark.sources.tables import CHANGES

    schema = T.StructType([*CHANGES.fields, T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(store).select(*CHANGE_COLUMNS)
