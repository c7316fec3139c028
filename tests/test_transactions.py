"""Distributed transactions: consistent cuts and restores, the commit log export."""

from __future__ import annotations

import random

import pytest

from tidemark.operators import transactions as tx
from tidemark.plans import restore
from tidemark.sources.tables import COMMIT_LOG
from tests.builders import change, changes_df, row, rows_df, ts


def brute_force_cut(changes, t):
    """The greatest consistent prefix cut, by pulling cuts back one transaction at a time."""
    by_shard = {}
    for c in changes:
        by_shard.setdefault(c[1], []).append(c)
    for s in by_shard:
        by_shard[s].sort(key=lambda c: (c[4], c[5]))
    cut = {}
    for s, cs in by_shard.items():
        stop = next((i for i, c in enumerate(cs) if c[9] > ts(t)), len(cs))
        cut[s] = stop
    while True:
        kept = {}
        dropped = set()
        for s, cs in by_shard.items():
            for i, c in enumerate(cs):
                if c[8] is None:
                    continue
                if i < cut[s]:
                    kept.setdefault(c[8], []).append((s, i))
                else:
                    dropped.add(c[8])
        split = [x for x in kept if x in dropped]
        if not split:
            return {s: cut[s] for s in by_shard}
        for x in split:
            for s, i in kept[x]:
                cut[s] = min(cut[s], i)


def test_consistent_cut_equals_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for shard in (1, 2, 3):
        for n in range(40):
            minute = n + rnd.randint(0, 3)
            txn = rnd.choice([None, None, rnd.randint(1, 25)])
            rows.append(change(shard, 1 + n // 15, 100 + n, "U", n, txn=txn, log_ts=f"2026-03-15 10:{minute:02d}:00"))
    t = "2026-03-15 10:25:00"
    expected = brute_force_cut(rows, t)
    got = {r.shard_id: r for r in tx.consistent_cut_positions(changes_df(spark, rows), t).collect()}
    for shard, n_kept in expected.items():
        assert got[shard].kept_changes == n_kept


def test_committed_branch_after_t_counts_and_undecided_does_not(spark):
    base = rows_df(spark, [row(1, 1), row(2, 1)])
    ch = changes_df(spark, [
        change(1, 1, 10, "U", 1, status="t5", txn=5, log_ts="2026-03-15 12:00:00"),
        change(2, 1, 10, "U", 1, status="t5", txn=5, log_ts="2026-03-15 12:30:00"),
        change(1, 1, 20, "I", 2, status="t6", txn=6, log_ts="2026-03-15 12:10:00"),
        change(2, 1, 5, "I", 3, status="local", log_ts="2026-03-15 12:20:00"),
        change(2, 1, 20, "I", 4, status="after the stop point", log_ts="2026-03-15 12:20:00"),
    ])
    log = spark.createDataFrame([
        ("1", 5, "commit", ts("2026-03-15 12:23:00"), "c1"),
        ("1", 6, "commit", ts("2026-03-15 12:40:00"), "c1"),
    ], COMMIT_LOG)
    out = {(r.shard_id, r.row_key): r.status for r in restore.consistent_restore(base, ch, log, "2026-03-15 12:23:00").collect()}
    assert out == {(1, 1): "t5", (2, 1): "t5", (2, 3): "local"}


def test_commit_export_fails_on_null_fields(spark, tmp_path):
    cut = spark.createDataFrame([(None, 5, "commit", ts("2026-03-15 12:00:00"), "c1")], COMMIT_LOG)
    with pytest.raises(Exception):
        tx.commit_log_export(cut, str(tmp_path / "out")).collect()
    ok = spark.createDataFrame([("2", 5, "commit", ts("2026-03-15 12:00:00.5"), "c1")], COMMIT_LOG)
    lines = tx.commit_log_export(ok, str(tmp_path / "ok")).collect()
    assert [(r.cluster, r.line) for r in lines] == [("c1", "2;5;commit;2026-03-15 12:00:00.500000")]


def test_consistent_cut_equals_brute_force_on_the_whole_log(spark):
    import pyarrow.parquet as pq

    from tests.conftest import data_dir

    root = data_dir() / "sf0.01"
    t = pq.read_table(root / "row_changes.parquet").to_pylist()
    seen = set()
    rows = []
    for r in t:
        k = (r["shard_id"], r["log_file_idx"], r["log_pos"])
        if k in seen:
            continue
        seen.add(k)
        rows.append((r["cluster"], r["shard_id"], None, None, r["log_file_idx"], r["log_pos"], None, None,
                     None if r["txn_id"] is None else (r["cluster"], r["txn_id"]), r["log_ts"]))
    cut = brute_force_cut(rows, "2026-03-15 12:23:00")
    got = {r.shard_id: r.kept_changes for r in tx.consistent_cut_positions(
        spark.read.parquet(str(root / "row_changes.parquet")), "2026-03-15 12:23:00").collect()}
    assert got == cut
