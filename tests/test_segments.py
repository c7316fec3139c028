"""A restore from the log stored by segment opens only the folders it needs."""

from __future__ import annotations

from tidemark import jobs
from tidemark.sources import segments
from tests.builders import change, changes_df
from tests.conftest import data_dir, rows_of


def test_only_needed_segments_are_opened(spark, tmp_path):
    log = [change(s, f, 10 * k, "U", k) for s in (1, 2, 3) for f in range(1, 9) for k in range(3)]
    segments.store_log(changes_df(spark, log), str(tmp_path))
    needed = spark.createDataFrame([(1, 3, 5), (2, 7, None), (4, 1, 9)], "shard_id int, first_segment int, last_segment int")
    got = segments.stored_segments(spark, str(tmp_path), needed)
    want = [c for c in log if (c[1] == 1 and 3 <= c[4] <= 5) or (c[1] == 2 and c[4] >= 7)]
    assert rows_of(got) == rows_of(changes_df(spark, want))
    assert "dynamicpruning" in got._jdf.queryExecution().toString()
    for folder in tmp_path.glob("log/shard_id=3/*/*.parquet"):
        folder.write_bytes(b"unreadable")  # made up for the test: opening any of these files would fail
    assert got.count() == len(want)


def test_small_segments_share_folders(spark, tmp_path):
    log = [change(s, f, 10 * k, "U", k) for s in (1, 2) for f in range(1, 41) for k in range(3)]
    segments.store_log(changes_df(spark, log), str(tmp_path), folder_changes=30)
    assert len(list(tmp_path.glob("log/shard_id=*/*"))) == 8
    needed = spark.createDataFrame([(1, 9, 12), (2, 40, None)], "shard_id int, first_segment int, last_segment int")
    want = [c for c in log if (c[1] == 1 and 9 <= c[4] <= 12) or (c[1] == 2 and c[4] == 40)]
    for folder in tmp_path.glob("log/shard_id=1/run=1-[23]/*.parquet"):
        folder.write_bytes(b"unreadable")  # made up for the test: opening any of these files would fail
    assert rows_of(segments.stored_segments(spark, str(tmp_path), needed)) == rows_of(changes_df(spark, want))


def test_restore_is_the_same_from_either_log(spark):
    root = str(data_dir() / "sf0.01")
    assert rows_of(jobs.segment_pruned_restore(spark, root)) == rows_of(jobs.snapshot_archive_restore(spark, root))
