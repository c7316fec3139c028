"""Snapshot and segment choices for many requests equal a search over all pairs, ties included."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tidemark.operators import snapshots
from tests.builders import ts

START = ts("2026-01-30 00:00:00")


@pytest.fixture(scope="module")
def times():
    rng = random.Random(2)
    return rng, lambda: START + dt.timedelta(hours=rng.randrange(0, 24 * 6, 3), seconds=rng.choice([0, 0, 1]))


def test_latest_snapshots_equal_a_search(spark, times):
    rng, at = times
    snaps = [(rng.randrange(4), at(), f"p{k}") for k in range(60)]
    wanted = [(rng.randrange(6), at(), k % 3) for k in range(300)] + [(None, START, 0), (1, None, 0), (1, START, 0), (1, START, 0)]
    r = spark.createDataFrame(wanted, "shard_id int, restore_ts timestamp_ntz, kind int")
    s = spark.createDataFrame(snaps, "shard_id int, snapshot_ts timestamp_ntz, path string")
    want = set()
    for shard, t, kind in wanted:
        before = [(when, path) for own, when, path in snaps if own == shard and t is not None and when < t]
        when, path = max(before) if before else (None, None)
        age = int((t - when).total_seconds()) if before else None
        want.add((shard, t, kind, path, when, age, "none" if not before else "ok" if age < 86_400 else "stale"))
    got = [tuple(x) for x in snapshots.snapshot_asof(r, s).collect()]
    assert len(got) == len(want) and set(got) == want


def test_needed_segments_equal_a_search(spark, times):
    rng, at = times
    segments = [(k % 3, k, at(), f"p{k}") for k in range(90)]
    wanted = [(rng.randrange(5), at() + dt.timedelta(days=rng.randrange(-3, 4))) for _ in range(60)]
    got = snapshots.segment_select(
        spark.createDataFrame(wanted, "shard_id int, restore_ts timestamp_ntz"),
        spark.createDataFrame(segments, "shard_id int, segment_no int, segment_ts timestamp_ntz, path string"),
    )
    want = []
    for shard, t in wanted:
        own = sorted((when, no, path) for s, no, when, path in segments if s == shard)
        later = [x for x in own if x[0] > t]
        want += [(shard, t, no, when, path) for when, no, path in [x for x in own if x[0] <= t] + later[:1]]
    assert sorted(map(tuple, got.collect())) == sorted(want)
