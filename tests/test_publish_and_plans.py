"""Versioned publishing, snapshot archives and the shape of the physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.operators import snapshots
from tidemark.sources import publish
from tests.builders import row, rows_df
from tests.conftest import data_dir


def test_failed_publish_leaves_the_current_version(spark, tmp_path):
    root = str(tmp_path / "t")
    first = rows_df(spark, [row(1, 1), row(1, 2)])
    assert publish.publish(first, root) == 1
    broken = first.withColumn("status", F.when(F.col("row_key") == 2, F.raise_error(F.lit("write fails"))).otherwise(F.col("status")))
    with pytest.raises(Exception):
        publish.publish(broken, root)
    assert sorted(r.row_key for r in publish.read_current(spark, root).collect()) == [1, 2]
    assert publish.publish(rows_df(spark, [row(1, 3)]), root) == 2
    assert [r.row_key for r in publish.read_current(spark, root).collect()] == [3]


def test_snapshot_write_refuses_an_existing_id(spark, tmp_path):
    rows = rows_df(spark, [row(1, 1, note="tab\tand\nnewline, ünïcode")])
    positions = spark.createDataFrame([(1, 3, 40, "u", 9)], "shard_id int, log_file_idx int, log_pos bigint, gtid_uuid string, gtid_seq bigint")
    manifest = snapshots.snapshot_write(rows, positions, str(tmp_path), "s1", "2026-03-10 02:00:00").collect()
    assert [(m.row_count, m.log_file_idx, m.gtid_seq) for m in manifest] == [(1, 3, 9)]
    back = snapshots.snapshot_read(spark, str(tmp_path), "s1").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in rows.collect()]
    with pytest.raises(FileExistsError):
        snapshots.snapshot_write(rows, positions, str(tmp_path), "s1", "2026-03-10 02:00:00")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["changelog_apply", "changelog_scan", "changelog_compact", "row_version_history", "absent_key_changes",
     "clock_step_report", "hot_keys_topk", "net_changes_between", "daily_state_checksums", "gtid_locate",
     "snapshot_position_check", "change_volume_hourly", "split_txns_at_time", "ddl_remap_append", "compute_restore",
     "consistent_cut_positions", "point_in_time_restore", "approx_keys_touched", "move_spec_validate"],
)
def test_plans_have_no_python_or_cartesian_steps(spark, name):
    df = getattr(jobs, name)(spark, str(data_dir() / "sf0.001"))
    text = plan_text(df)
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"]:
        assert bad not in text, f"{name}: {bad}"


def test_top_k_is_limited_before_its_shuffle(spark):
    df = jobs.hot_keys_topk(spark, str(data_dir() / "sf0.001"))
    assert "WindowGroupLimit" in plan_text(df)
