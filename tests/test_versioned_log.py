"""Replays across schemas take on new columns that may be null and stop at any other change."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources import versioned_log
from tests.builders import change, changes_df, row, rows_df


def test_replay_takes_on_columns_and_stops_at_other_changes(spark, tmp_path):
    root = str(tmp_path)
    log = changes_df(spark, [change(s, f, 1, "U", s * 10 + f, amount=f) for s in (1, 2, 3) for f in range(1, 6)])
    plain, added = log.where("log_file_idx <= 2"), F.lit("new").alias("origin")
    versioned_log.store_segments(plain, root)
    versioned_log.store_segments(log.where("log_file_idx IN (3, 5)").select("*", F.when(F.col("shard_id") > 0, added).alias("origin")), root)
    versioned_log.store_segments(log.where("log_file_idx = 4 AND shard_id = 1").withColumn("amount_cents", F.col("amount_cents").cast("string")), root)
    versioned_log.store_segments(log.where("log_file_idx = 4 AND shard_id = 2").drop("note"), root)
    versioned_log.store_segments(log.where("log_file_idx = 4 AND shard_id = 3").select("*", F.lit(None).cast("string").alias("other")), root)
    rows, refused = versioned_log.replay_log(rows_df(spark, [row(1, 11), row(1, 99)]), root)
    assert {tuple(r) for r in refused.collect()} == {(1, 4, "amount_cents is string, not bigint"), (2, 4, "note is missing")}
    got = {(r.shard_id, r.row_key): (r.amount_cents, r.origin) for r in rows.collect()}
    want = {(s, s * 10 + f): (f, "new" if f in (3, 5) else None) for s in (1, 2, 3) for f in range(1, 6) if s == 3 or f < 4}
    assert got == want | {(1, 99): (0, None)}


def test_small_segments_share_files(spark, tmp_path):
    log = changes_df(spark, [change(s, f, 1, "U", f) for s in (1, 2) for f in range(50)]).coalesce(1)
    versioned_log.store_segments(log, str(tmp_path))
    assert len(list(tmp_path.glob("log/**/*.parquet"))) == 1
    assert versioned_log.replayable_log(spark, str(tmp_path))[0].count() == 100


def test_strict_new_columns_are_refused():
    known = T.StructType([T.StructField("row_key", T.LongType())])
    found = T.StructType([*known, T.StructField("x", T.StringType(), nullable=False)])
    assert versioned_log.difference(found, known) == "x is new and may not be null"
    assert versioned_log.difference(known, found) is None
