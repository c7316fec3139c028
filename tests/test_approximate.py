"""Approximate reports stay within their stated error of the exact answer."""

from __future__ import annotations

import math

import duckdb

from tidemark import jobs
from tests.conftest import data_dir


def exact(sql, root):
    con = duckdb.connect()
    for t in ["row_changes", "replica_samples"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def rank_ok(values, v, q):
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_keys_estimate_within_five_percent(spark):
    root = data_dir() / "sf0.01"
    want = {tuple(r[:4]): r[4] for r in exact(
        "SELECT shard_id, db_name, table_name, log_ts::DATE, count(DISTINCT row_key) FROM row_changes GROUP BY ALL", root)}
    got = {(r.shard_id, r.db_name, r.table_name, r.day): r.keys_est for r in jobs.approx_keys_touched(spark, str(root)).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_lag_quantiles_within_rank_error(spark):
    root = data_dir() / "sf0.01"
    groups = {}
    for s, d, lag in exact(
        "SELECT shard_id, sample_ts::DATE, seconds_behind_master FROM (SELECT DISTINCT ON (channel_name, sample_ts, shard_id) * "
        "FROM replica_samples) WHERE seconds_behind_master IS NOT NULL", root):
        groups.setdefault((s, d), []).append(lag)
    out = jobs.replica_lag_quantiles(spark, str(root)).collect()
    assert {(r.shard_id, r.day) for r in out} == set(groups)
    for r in out:
        vals = sorted(groups[(r.shard_id, r.day)])
        assert r.samples == len(vals) and r.max_lag == vals[-1]
        assert rank_ok(vals, r.p50, 0.5) and rank_ok(vals, r.p95, 0.95)


def test_txn_size_quantiles_within_rank_error(spark):
    root = data_dir() / "sf0.01"
    groups = {}
    for c, d, size in exact(
        "SELECT any_value(cluster), min(log_ts)::DATE, count(*) FROM (SELECT DISTINCT ON (shard_id, log_file_idx, log_pos) * "
        "FROM row_changes) GROUP BY shard_id, gtid_uuid, gtid_seq", root):
        groups.setdefault((c, d), []).append(size)
    out = jobs.txn_size_quantiles(spark, str(root)).collect()
    assert {(r.cluster, r.day) for r in out} == set(groups)
    for r in out:
        vals = sorted(groups[(r.cluster, r.day)])
        assert r.txns == len(vals) and r.max_size == vals[-1]
        assert all(rank_ok(vals, v, q) for v, q in [(r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)])
    assert not any(math.isnan(float(r.p50)) for r in out)
