"""Catch-up channel reports from sampled replica status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.replica import drained
from tidemark.operators.snapshots import exact_seconds

CHANNEL = ["shard_id", "channel_name"]
SAMPLE = ["channel_name", "sample_ts", "shard_id"]


def distinct_samples(samples: DataFrame) -> DataFrame:
    """Each sample once: rows equal in channel, time and shard are copies."""
    return samples.dropDuplicates(SAMPLE)


def catchup_status(samples: DataFrame) -> DataFrame:
    """Per channel: drained at its latest sample, first drained time, sample count."""
    s = distinct_samples(samples).withColumn("ok", drained())
    g = s.groupBy(*CHANNEL).agg(
        F.max_by("ok", "sample_ts").alias("caught_up"),
        F.min(F.when(F.col("ok"), F.col("sample_ts"))).alias("first_caught_up_ts"),
        F.count(F.lit(1)).alias("samples"),
        F.max("sample_ts").alias("last_sample_ts"),
    )
    return g


def catchup_lag_summary(samples: DataFrame) -> DataFrame:
    """Per channel: lag, time to drain, and samples with the applier stopped."""
    s = distinct_samples(samples).withColumn("ok", drained())
    g = s.groupBy(*CHANNEL).agg(
        F.count(F.lit(1)).alias("samples"),
        F.max("seconds_behind_master").alias("max_lag"),
        F.avg("seconds_behind_master").alias("mean_lag"),
        F.min("sample_ts").alias("first_ts"),
        F.min(F.when(F.col("ok"), F.col("sample_ts"))).alias("drained_ts"),
        F.sum(F.when(F.coalesce(F.col("slave_sql_running") == "Yes", F.lit(False)), 0).otherwise(1)).cast("long").alias("stopped_samples"),
    )
    return g.select(
        *CHANNEL, "samples", "max_lag", "mean_lag", exact_seconds(F.col("first_ts"), F.col("drained_ts")).alias("drain_s"), "stopped_samples"
    )


def replica_lag_quantiles(samples: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of lag per target shard and day.

    ``percentile_approx`` keeps a bounded summary per group and merges partial
    summaries map-side, so no group is gathered in one place.
    """
    s = distinct_samples(samples).where(F.col("seconds_behind_master").isNotNull())
    return s.groupBy("shard_id", F.to_date("sample_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx("seconds_behind_master", 0.5, accuracy).cast("long").alias("p50"),
        F.percentile_approx("seconds_behind_master", 0.95, accuracy).cast("long").alias("p95"),
        F.max("seconds_behind_master").alias("max_lag"),
    )


def replica_error_report(samples: DataFrame) -> DataFrame:
    """Errors that stopped appliers, per channel and error, first and last seen."""
    s = distinct_samples(samples).where(F.col("last_sql_errno") != 0)
    return s.groupBy(*CHANNEL, "last_sql_errno", "last_sql_error").agg(
        F.min("sample_ts").alias("first_ts"), F.max("sample_ts").alias("last_ts"), F.count(F.lit(1)).alias("samples")
    )
