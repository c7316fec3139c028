"""Restores from archived snapshots taken in the middle of transactions equal a replay from the first rows."""

from __future__ import annotations

import random

from tidemark.operators import changelog as cl
from tidemark.plans import archived, restore
from tidemark.sources.tables import COMMIT_LOG, SNAPSHOT_ROWS, TEXT_FILES
from tests.builders import change, changes_df, row, rows_df, ts
from tests.conftest import rows_of

T = "2026-03-08 12:00:00"


def test_snapshot_inside_transactions_equals_replay(spark):
    rng = random.Random(8)
    rows, log, decisions, positions = [row(s, k) for s in range(1, 6) for k in range(12)], [], [], {}
    for txn in range(80):
        outcome = rng.choice(["commit", "commit", "abort", "late", None])
        if outcome:
            at = "2026-03-08 13:00:00" if outcome == "late" else "2026-03-08 11:00:00"
            decisions.append(("n", txn, "abort" if outcome == "abort" else "commit", ts(at), "c1"))
    for s in range(1, 6):
        for pos in range(150):
            txn = rng.choice([None, None, rng.randrange(80)])
            minute = 10 * 60 + pos + (30 if rng.random() < 0.05 else 0)
            when = f"2026-03-08 {minute // 60}:{minute % 60:02}:00"
            log.append(change(s, 1 + pos // 40, pos, rng.choice("IUUD"), rng.randrange(18), status=f"v{pos}", log_ts=when, txn=txn))
        positions[s] = rng.randrange(20, 110)
    changes, base = changes_df(spark, log + log[:50]), rows_df(spark, rows)
    archive, files = [], []
    for s, pos in positions.items():
        path = f"/backup/xtrabackup/c1/shard_{s}/_xtrabackup_coldfile_I1_P1_D2026#03#08_T11#50#00_"
        held = cl.apply_changes(base.where(f"shard_id = {s}"), changes.where(f"shard_id = {s} AND log_pos < {pos}"))
        archive += [(path + ".tgz", *r) for r in held.collect()]
        files.append((path + "/xtrabackup_binlog_info", f"binlog.{1 + pos // 40:06}\t{pos}\tu:1-{pos}"))
    snapshot_rows = spark.createDataFrame(archive, SNAPSHOT_ROWS)
    commit_log = spark.createDataFrame(decisions, COMMIT_LOG)
    snaps = archived.archived_snapshots(snapshot_rows, spark.createDataFrame(files, TEXT_FILES))
    plan = archived.archive_restore_plan(snaps, changes, T)
    got = archived.consistent_archive_restore(snapshot_rows, base, changes, commit_log, plan, T)
    want = restore.consistent_restore(base, changes, commit_log, T)
    assert rows_of(got) == rows_of(want)
    assert rows_of(got) != rows_of(archived.snapshot_archive_restore(snapshot_rows, changes, plan, T).drop("snapshot_path"))
