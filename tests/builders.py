"""Small inputs built inside tests."""

from __future__ import annotations

import datetime as dt

from tidemark.sources.tables import CHANGES, ROWS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def change(shard, idx, pos, op, key, *, table="orders", status="s", amount=1, note=None, log_ts="2026-03-15 10:00:00",
           txn=None, seq=None, cluster="c1", db="shop_$$_public", uuid="u"):
    """One change record; positions and keys are made up for the test."""
    return (cluster, shard, db, table, idx, pos, uuid, seq if seq is not None else idx * 1000 + pos, txn, ts(log_ts), op, key,
            None if op == "D" else status, None if op == "D" else amount, None if op == "D" else note)


def row(shard, key, *, table="orders", status="base", amount=0, note=None, cluster="c1", db="shop_$$_public"):
    return (cluster, shard, db, table, key, status, amount, note)


def changes_df(spark, rows):
    return spark.createDataFrame(rows, CHANGES)


def rows_df(spark, rows):
    return spark.createDataFrame(rows, ROWS)
