"""Every job with reference SQL matches it on the sf0.01 tables and on the odd tables
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from tidemark import jobs
from tests.conftest import PACKAGE, assert_same, data_dir, oracle_rows

SQL = {p.stem: p for p in sorted(PACKAGE.rglob("*.sql"))}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, name, folder):
    root = data_dir() / folder
    names, expected = oracle_rows(root, SQL[name].read_text())
    df = getattr(jobs, name)(spark, str(root))
    assert_same(df, names, expected, f"{name}@{folder}")
