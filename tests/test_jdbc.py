"""The JDBC reader's argument checks (no database is needed to test them)."""

from __future__ import annotations

import pytest

from tidemark.sources.jdbc import jdbc_scan


def test_partitioned_read_needs_bounds_and_partitions(spark):
    # the URL is made up for the test and never contacted
    with pytest.raises(ValueError):
        jdbc_scan(spark, "jdbc:mysql://meta.example:3306/meta", "ddl_ops", partition_column="id", lower_bound=0)
    with pytest.raises(ValueError):
        jdbc_scan(spark, "jdbc:mysql://meta.example:3306/meta", "ddl_ops", partition_column="id", lower_bound=0,
                  upper_bound=10, num_partitions=0)
