"""Table moves: what is published, and what holds a move back."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.operators import moves
from tidemark.sources.tables import MOVE_JOB_LOG, TEXT_FILES
from tidemark.streaming import deltas, progress
from tests.builders import change, changes_df, ts
from tests.conftest import data_dir


def move_rows(job, rerouted=None):
    """A move of shop.public.orders from shard 1; times and positions are made up for the test."""
    times = [("caught_up", "2026-03-15 10:00:10"), ("renamed", "2026-03-15 10:00:20"), ("rerouted", rerouted)]
    return [
        (job, seq, 1, 1, 2, "shop.public.orders", status, "binlog.000001", 5, ts(at)) for seq, (status, at) in enumerate(times) if at
    ]


def test_writes_after_the_reroute_do_not_concern_a_move(spark):
    log = changes_df(spark, [change(1, 1, pos, "U", 1, seq=pos, log_ts=f"2026-03-15 10:00:{pos}") for pos in (10, 20, 30, 40)])
    move_log = spark.createDataFrame(move_rows(1, "2026-03-15 10:00:25") + move_rows(2, "2026-03-15 10:00:35") + move_rows(3), MOVE_JOB_LOG)
    found = {r.job_id: (r.pending, r.past_fence, r.ready) for r in moves.cutover_check(log, move_log).collect()}
    assert found == {1: (1, 0, False), 2: (1, 1, False), 3: (1, 2, False)}
    applied = spark.createDataFrame([(1, (1, 20)), (2, (1, 20)), (3, None)], "job_id long, applied struct<f:int,p:long>")
    found = {r.job_id: (r.pending, r.past_fence, r.ready) for r in moves.cutover_check(log, move_log, applied).collect()}
    assert found == {1: (0, 0, True), 2: (0, 1, False), 3: (2, 2, False)}


def test_a_gap_holds_a_move_back_until_it_closes(spark, tmp_path):
    log = [change(1, 1 + k // 4, k, "U", k, seq=k, table="stock", log_ts=f"2026-03-15 10:00:{k}") for k in range(10, 30)]
    files = spark.createDataFrame([("/data/dumps/job_1/metadata", "Log: x\nGTID:v:1-7,\nu:1-11\n")], TEXT_FILES)
    starts = progress.move_starts(spark.createDataFrame(move_rows(1), MOVE_JOB_LOG), files)
    root = str(tmp_path)

    def after(batch_id, rows):
        progress.record_progress(changes_df(spark, rows), batch_id, starts, root)
        r = progress.move_progress(spark, starts, root).first()
        return r.dump_seq, r.applied_seq, r.applied_file_idx, r.applied_pos, r.fence_seq, r.safe

    assert after(0, log[12:]) == (11, 11, None, None, None, False)  # later segments alone
    assert after(1, log[:5]) == (11, 14, 4, 14, 14, True)  # nothing yet says that the fence lies further on
    assert after(2, log[8:12]) == (11, 14, 4, 14, 20, False)
    assert after(3, log[5:9] + log[:2]) == (11, 29, 8, 29, 20, True)
    assert after(3, log[5:9] + log[:2]) == (11, 29, 8, 29, 20, True)  # a repeated batch


def test_ready_moves_are_published_with_their_routes(spark):
    root = str(data_dir() / "sf0.01")
    report = {(r.job_id, r.db_name, r.table_name): r for r in jobs.table_move(spark, root).collect()}
    counts = Counter((r.job_id, r.db_name, r.table_name) for r in jobs.catchup_stream(spark, root).collect())
    safe = {r.job_id: r.safe for r in jobs.move_progress_stream(spark, root).collect()}
    past = {(r.job_id, r.db_name, r.table_name): r.past_fence for r in jobs.cutover_check(spark, root).collect()}
    assert report
    for key, r in report.items():
        assert r.rows_copied == counts[key]
        assert r.ready == (key in past and past[key] == 0 and r.pending == 0 and safe[r.job_id])
        assert r.published == all(other.ready for k, other in report.items() if k[0] == r.job_id)
        assert bool(r.routes_moved) == r.published
    assert any(r.published for r in report.values())


def test_deltas_read_stay_few_and_repeats_change_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(deltas, "MERGED", 3)
    root, keys = str(tmp_path), ["k"]

    def fold(d):
        return deltas.fold_last(d, keys, ["v"])

    expected = {}
    for batch in [*range(26), 25, 26, 26, 27, 28]:
        rows = [(k, batch, batch if k % 5 else 100 - batch) for k in range(batch % 7, 12, 3)]
        deltas.write_delta(spark.createDataFrame(rows, "k int, v int, last_pos int").coalesce(1), root, batch, fold)
        for k, v, pos in rows:
            expected[k] = max(expected.get(k, (-1, 0)), (pos, v))
    paths = deltas.committed(spark, root)
    assert len(paths) == 3  # the first 27 batches, and one for each of the last two
    got = fold(deltas.read_deltas(spark, root, spark.createDataFrame([], "k int, v int, last_pos int").schema))
    assert {r.k: (r.last_pos, r.v) for r in got.collect()} == expected
    assert got.where(F.col("k").isNull()).count() == 0
