"""Shared fixtures: a local Spark session, the test-data folders and a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from tidemark.session import build_session

TABLES = [
    "row_changes", "base_rows", "archive_listing", "position_files", "commit_decisions", "ddl_ops", "compute_nodes",
    "node_databases", "relations", "move_job_log", "replica_samples", "mdl_locks", "snapshot_rows", "schema_dumps",
]
PACKAGE = Path(__file__).resolve().parent.parent / "tidemark"


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tidemark-tests-")
    s = build_session("local[4]", 4, **{"spark.checkpoint.dir": f"{work}/checkpoints"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


def oracle_rows(root: Path, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return norm(v.item())
    return v


def sort_key(row):
    return tuple((x is None, str(round(x, 3)) if isinstance(x, float) else str(x)) for x in row)


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-5)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=sort_key)


def assert_same(df, names, expected, label=""):
    assert df.columns == names, f"{label}: columns {df.columns} != {names}"
    got = rows_of(df)
    want = sorted((tuple(norm(v) for v in r) for r in expected), key=sort_key)
    if len(got) != len(want) or not all(same_value(g, w) for g, w in zip(got, want)):
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(f"{label}: {len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}")
