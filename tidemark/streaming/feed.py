"""A feed of committed changes for systems that must never see a transaction undone.

Changes and decisions are read as one stream. What has arrived is kept in Parquet deltas (see
:mod:`tidemark.streaming.deltas`), so changes that wait for a decision take disk and not memory.
A change is delivered in the batch that completes the pair, its own or that of its commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.logpos import CHANGE_COLUMNS, POSITION
from tidemark.sources.tables import CHANGES
from tidemark.streaming import deltas as dl

FEED = T.StructType([*CHANGES, T.StructField("committed_ts", T.TimestampNTZType())])
ARRIVED = T.StructType([*FEED, T.StructField("is_commit", T.BooleanType())])
TXN = ["cluster", "txn_id"]


def _commits(arrived: DataFrame) -> DataFrame:
    return arrived.where("is_commit").select(*TXN, "committed_ts")


def _waiting(arrived: DataFrame) -> DataFrame:
    return arrived.where("NOT is_commit AND txn_id IS NOT NULL").select(*CHANGE_COLUMNS)


def _still_needed(arrived: DataFrame) -> DataFrame:
    """All commits, as changes may come late, and the changes that none of them has released."""
    waiting = _waiting(arrived).join(_commits(arrived), TXN, "left_anti").withColumn("is_commit", F.lit(False))
    return _commits(arrived).withColumn("is_commit", F.lit(True)).unionByName(waiting, allowMissingColumns=True)


def start_committed_feed(changes: DataFrame, decisions: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start delivering changes under the folder ``out``, each once.

    Local changes go out at once. A change of a distributed transaction is held back until
    the global commit log says ``commit``; whichever side comes first waits for the other, however long, so there is no
    watermark. Aborted and undecided transactions are never delivered.
    """
    once = changes.select(*CHANGE_COLUMNS).dropDuplicates(POSITION).withColumn("is_commit", F.lit(False))
    commits = decisions.where(F.col("next_txn_cmd") == "commit").select(*TXN, F.col("prepare_ts").alias("committed_ts"))
    commits = commits.dropDuplicates(TXN).withColumn("is_commit", F.lit(True))
    arrivals = once.unionByName(commits, allowMissingColumns=True).select(*ARRIVED.names)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        spark, kept = batch.sparkSession, f"{out}/arrived"
        dl.write_delta(batch, kept, batch_id, _still_needed)
        new = spark.read.schema(ARRIVED).parquet(*dl.committed(spark, kept, batch_id, batch_id))
        before = dl.committed(spark, kept, 0, batch_id - 1)
        earlier = spark.read.schema(ARRIVED).parquet(*before) if before else spark.createDataFrame([], ARRIVED)
        local = new.where("NOT is_commit AND txn_id IS NULL")
        now = _waiting(new).join(_commits(new).unionByName(_commits(earlier)), TXN)
        late = _waiting(earlier).join(_commits(new), TXN)
        feed = local.select(*FEED.names).unionByName(now).unionByName(late).select(*FEED.names)
        dl.write_delta(feed, f"{out}/delivered", batch_id, lambda rows: rows)

    writer = arrivals.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def delivered_changes(spark: SparkSession, out: str) -> DataFrame:
    """All changes delivered so far."""
    return dl.read_deltas(spark, f"{out}/delivered", FEED)
