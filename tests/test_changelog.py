"""Change-log rules: dedupe, order, cuts, filters and apply."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tidemark.operators import audit, changelog as cl, undo
from tests.builders import change, changes_df, row, rows_df, ts
from tests.conftest import rows_of


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def state(df):
    return {(r.shard_id, r.table_name, r.row_key): (r.status, r.amount_cents, r.note) for r in df.collect()}


def test_insert_update_delete_leaves_nothing(spark):
    ch = changes_df(spark, [change(1, 1, 10, "I", 7), change(1, 1, 20, "U", 7, status="x"), change(1, 1, 30, "D", 7)])
    assert state(cl.apply_changes(rows_df(spark, []), ch)) == {}


def test_delete_then_insert_is_present_and_copies_count_once(spark):
    ch = changes_df(spark, [change(1, 1, 10, "D", 7), change(1, 1, 20, "I", 7, status="new"), change(1, 1, 20, "I", 7, status="new")])
    out = cl.apply_changes(rows_df(spark, [row(1, 7)]), ch)
    assert state(out) == {(1, "orders", 7): ("new", 1, None)}


def test_delete_of_missing_key_does_nothing_and_nulls_stay(spark):
    base = rows_df(spark, [row(1, 1, status="keep", note="n")])
    ch = changes_df(spark, [change(1, 1, 5, "D", 99), change(1, 1, 6, "U", 2, status=None, amount=None, note=None)])
    assert state(cl.apply_changes(base, ch)) == {(1, "orders", 1): ("keep", 0, "n"), (1, "orders", 2): (None, None, None)}


def test_log_order_is_numeric_across_segment_numbers(spark):
    ch = changes_df(spark, [change(1, 1000000, 4, "U", 1, status="later"), change(1, 999999, 900, "U", 1, status="earlier")])
    assert state(cl.apply_changes(rows_df(spark, []), ch)) == {(1, "orders", 1): ("later", 1, None)}
    seq = {(r.log_file_idx, r.log_seq) for r in cl.log_sequence(ch).collect()}
    assert seq == {(999999, 1), (1000000, 2)}


def test_cut_is_a_prefix_when_the_clock_steps_back(spark):
    ch = changes_df(spark, [
        change(1, 1, 10, "U", 1, log_ts="2026-03-15 10:00:00"),
        change(1, 1, 20, "U", 2, log_ts="2026-03-15 10:05:00"),
        change(1, 1, 30, "U", 3, log_ts="2026-03-15 10:01:00"),
        change(2, 1, 10, "U", 4, log_ts="2026-03-15 09:00:00"),
    ])
    kept = {(r.shard_id, r.log_pos) for r in cl.until_time(ch, "2026-03-15 10:02:00").collect()}
    assert kept == {(1, 10), (2, 10)}


def test_from_position_keeps_the_start_and_later(spark):
    ch = changes_df(spark, [change(1, 5, 10, "U", 1), change(1, 5, 20, "U", 1), change(1, 6, 1, "U", 1), change(2, 5, 30, "U", 1)])
    starts = spark.createDataFrame([(1, 5, 20)], "shard_id int, start_file_idx int, start_pos bigint")
    assert {(r.shard_id, r.log_file_idx, r.log_pos) for r in cl.from_position(ch, starts).collect()} == {(1, 5, 20), (1, 6, 1)}


def test_table_filter_matches_exactly_and_rejects_bad_specs(spark):
    ch = changes_df(spark, [change(1, 1, 1, "U", 1), change(1, 1, 2, "U", 1, db="shop_$$_archive")])
    out = cl.table_filter(ch, "shop.public.orders,shop.public.orders")
    assert [r.log_pos for r in out.collect()] == [1]
    assert cl.table_filter(ch, " shop.public.orders").count() == 0
    for bad in ["shop.orders", "shop.public.orders,", "a.b.c.d"]:
        with pytest.raises(ValueError):
            cl.table_filter(ch, bad)


def test_compact_replays_to_the_same_table(spark):
    rows = [change(1, 1, p, op, k, status=f"v{p}") for p, op, k in [(1, "I", 1), (2, "U", 1), (3, "D", 2), (4, "U", 3), (5, "D", 1)]]
    ch = changes_df(spark, rows + rows[:2])
    base = rows_df(spark, [row(1, 2), row(1, 5)])
    compacted = cl.compact(ch)
    assert {r.row_key: r.changes for r in compacted.collect()} == {1: 3, 2: 1, 3: 1}
    assert state(cl.apply_changes(base, compacted.drop("changes"))) == state(cl.apply_changes(base, ch))


def test_only_copied_changes_are_shuffled_whole(spark):
    log = [change(1, 1, p, "U", p) for p in range(9)]
    unplaced = (*log[0][:4], None, *log[0][5:])  # a position without a file, made up for the test
    rows = cl.distinct_changes(changes_df(spark, [*log, unplaced, unplaced, *log[3:7], log[3]]))
    assert rows_of(rows) == rows_of(changes_df(spark, [*log, unplaced]))
    copied = cl.distinct_changes(changes_df(spark, log)).where("row_key >= 0")
    copied.collect()
    assert "Exchange hashpartitioning" not in copied._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_undo_of_more_rows_than_can_be_broadcast_does_not_shuffle_the_log_by_key(spark):
    rows = spark.range(1, 220_001, numPartitions=4)
    log = rows.select(
        F.lit("c1").alias("cluster"), F.lit(1).alias("shard_id"), F.lit("shop").alias("db_name"), F.lit("orders").alias("table_name"),
        F.lit(1).alias("log_file_idx"), F.col("id").alias("log_pos"), F.col("id").alias("row_key"),
        F.when(F.col("id") <= 10, ts("2026-03-15 08:00:00")).otherwise(ts("2026-03-15 10:00:00")).cast("timestamp_ntz").alias("log_ts"),
        F.lit("I").alias("op"), F.lit("new").alias("status"), F.lit(1).cast("long").alias("amount_cents"), F.lit(None).cast("string").alias("note"),
    )
    base = rows_df(spark, [row(1, 5, db="shop"), row(1, 11, db="shop")])
    found = undo.faulty_writes_undo(base, log, "2026-03-15 09:00:00", "2026-03-15 12:00:00")
    assert {r.action: r["count"] for r in found.groupBy("action").count().collect()} == {"delete": 219_989, "update": 1}
    assert "LeftSemi" not in found._jdf.queryExecution().executedPlan().toString()


def test_versions_shuffle_the_log_once_and_agree_for_rows_changed_too_often_for_one_task(spark):
    log = [change(1, idx, pos, "D" if pos == 30 else "U", pos % 3, status=f"{idx}.{pos}", log_ts=f"2026-03-15 10:{idx:02d}:{pos}")
           for idx in (1, 2, 11) for pos in range(10, 40)]
    changes, base = changes_df(spark, [*log, log[4]]), rows_df(spark, [row(1, 0), row(1, 1), row(1, 9)])
    plain = audit.row_version_history(base, changes)
    rows = rows_of(plain)
    assert len(rows) == 93
    assert [(r.version, r.from_file_idx, r.from_pos, r.to_ts) for r in plain.where("row_key = 1 and version in (0, 10, 30)").orderBy("version").collect()] == [
        (0, None, None, ts("2026-03-15 10:01:10")), (10, 1, 37, ts("2026-03-15 10:02:10")), (30, 11, 37, None),
    ]
    assert rows_of(audit.row_version_history(base, changes, busy_changes=20)) == rows
    by_key = re.findall(r"Exchange hashpartitioning\(shard_id#\d+, db_name", plan_of(plain))
    assert len(by_key) == 2  # the base rows, to drop copies, and everything once


def test_net_changes_sort_only_what_is_compared(spark):
    log = [change(1, 1, 10, "U", 1, log_ts="2026-03-05 10:00:00"), change(1, 1, 20, "U", 1, status="t", log_ts="2026-03-15 10:00:00"),
           change(1, 1, 30, "D", 1, log_ts="2026-03-25 10:00:00"), change(1, 1, 40, "D", 2, log_ts="2026-03-25 10:00:00")]
    found = audit.net_changes_between(rows_df(spark, [row(1, 1), row(1, 2)]), changes_df(spark, log), "2026-03-10 00:00:00", "2026-03-20 00:00:00")
    assert [(r.row_key, r.change_kind, r.old_status, r.new_status) for r in found.collect()] == [(1, "updated", "s", "t")]
    assert not [line for line in plan_of(found).splitlines() if "partial_max_by" in line and "cluster" in line]
