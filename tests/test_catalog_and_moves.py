"""DDL log merges and appends, routing, replica status and cutover checks."""

from __future__ import annotations


from tidemark.operators import ddl, moves, replica, routing
from tidemark.plans import cutover
from tidemark.sources.tables import COMPUTE_NODES, DDL_LOG, MOVE_JOB_LOG, RELATIONS, REPLICA_SAMPLES
from tests.builders import change, changes_df, ts


def ddl_row(i, cluster, *, objname="t", sql="create table t (a int)", initiator=5, txn="7"):
    return (i, objname, "shop", "public", "u", "r", "public", "create", "table", ts("2026-03-01 00:00:00"), sql, "", 0,
            initiator, txn, cluster)


def test_ddl_merge_replaces_by_id_and_keeps_values(spark):
    quoted = 'insert into "t" values (\'a\\b\')\nnext line'
    src = spark.createDataFrame([ddl_row(1, "old"), ddl_row(2, "old", objname=None, sql=quoted), ddl_row(40000, "old")], DDL_LOG)
    tgt = spark.createDataFrame([ddl_row(2, "new", objname="x"), ddl_row(3, "new")], DDL_LOG)
    merged = {r.id: r for r in ddl.ddl_log_merge(src, tgt, "new").collect()}
    assert sorted(merged) == [1, 2, 3, 40000]
    assert merged[2].objname is None and merged[2].sql_src == quoted and merged[2].initiator == 1024 and merged[2].cluster == "new"
    assert merged[3].initiator == 5
    again = ddl.ddl_log_merge(src, ddl.ddl_log_merge(src, tgt, "new"), "new")
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merged.values())
    empty = spark.createDataFrame([], DDL_LOG)
    assert sorted(tuple(r) for r in ddl.ddl_log_merge(empty, tgt, "new").collect()) == sorted(tuple(r) for r in tgt.collect())


def test_remap_entries_count_up_from_head_in_name_order(spark):
    head = spark.createDataFrame([("new", 3, "99")], "cluster string, head_id bigint, head_txn_id string")
    dbs = spark.createDataFrame([("new", "shop"), ("new", "postgres"), ("new", "Zeta")], "cluster string, datname string")
    rows = sorted(ddl.ddl_remap_append(head, dbs, "1:17", "2026-03-31 06:00:00").collect(), key=lambda r: r.id)
    assert [(r.id, r.db_name, r.txn_id, r.optype) for r in rows] == [
        (13, "Zeta", "99", "remap_shardid"), (14, "postgres", "99", "remap_shardid"), (15, "shop", "99", "remap_shardid")]


def nodes(spark):
    return spark.createDataFrame(
        [(1, 1, "c1", "h1", 1, "active"), (2, 1, "c1", "h2", 1, "active"), (3, 1, "c1", "h3", 1, "unreachable")], COMPUTE_NODES
    )


def move_rows(spark, rows):
    full = [(j, s, 1, src, dst, tl, st, "binlog.000005", 100, ts(f"2026-03-05 10:00:{s:02d}")) for j, s, src, dst, tl, st in rows]
    return spark.createDataFrame(full, MOVE_JOB_LOG)


def test_route_update_matches_schema_shard_and_single_claims(spark):
    rel = spark.createDataFrame([
        (1, "shop", "public", 10, "orders", 1), (1, "shop", "archive", 11, "orders", 1), (1, "shop", "public", 10, "items", 3),
        (2, "shop", "public", 10, "orders", 1), (3, "shop", "public", 10, "orders", 1), (1, "shop", "public", 10, "users", 1),
    ], RELATIONS)
    mv = move_rows(spark, [
        (1, 1, 1, 2, "shop.public.orders,shop.public.items,shop.public.users", "renamed"),
        (2, 1, 1, 2, "shop.public.users", "renamed"),
    ])
    out = {(r.node_id, r.nspname, r.relname): (r.relshardid, r.moved) for r in routing.route_update(rel, nodes(spark), ddl.finished_moves(mv, "renamed")).collect()}
    assert out[(1, "public", "orders")] == (2, True) and out[(2, "public", "orders")] == (2, True)
    assert out[(3, "public", "orders")] == (1, False)
    assert out[(1, "archive", "orders")] == (1, False)
    assert out[(1, "public", "items")] == (3, False)
    assert out[(1, "public", "users")] == (1, False)


def test_drained_needs_running_yes_exactly(spark):
    state = "Slave has read all relay log; waiting for more updates"
    rows = [
        ("expand_1", 2, ts("2026-03-05 10:00:00"), "Yes", "Yes", state, 0, 0, "", "g"),
        ("expand_1", 2, ts("2026-03-05 10:00:01"), "Yes", "No", state, 0, 0, "", "g"),
        ("expand_2", 2, ts("2026-03-05 10:00:00"), "Yes", None, state, 0, 0, "", "g"),
        ("expand_3", 2, ts("2026-03-05 10:00:00"), "Yes", "Yes", state + " ", 0, 0, "", "g"),
        ("expand_3", 2, ts("2026-03-05 10:00:00"), "Yes", "Yes", state + " ", 0, 0, "", "g"),
    ]
    out = {r.channel_name: r for r in replica.catchup_status(spark.createDataFrame(rows, REPLICA_SAMPLES)).collect()}
    assert (out["expand_1"].caught_up, out["expand_1"].first_caught_up_ts) == (False, ts("2026-03-05 10:00:00"))
    assert out["expand_2"].caught_up is False and out["expand_3"].caught_up is False and out["expand_3"].samples == 1


def test_cutover_not_ready_with_a_change_past_the_fence(spark):
    mv = spark.createDataFrame([
        (1, 1, 1, 1, 2, "shop.public.orders", "not_started", None, None, ts("2026-03-15 09:00:00")),
        (1, 2, 1, 1, 2, "shop.public.orders", "caught_up", "binlog.000001", 1, ts("2026-03-15 10:00:00")),
        (1, 3, 1, 1, 2, "shop.public.orders", "renamed", "binlog.000001", 1, ts("2026-03-15 10:10:00")),
    ], MOVE_JOB_LOG)
    ch = changes_df(spark, [
        change(1, 1, 10, "U", 1, log_ts="2026-03-15 09:59:00"),
        change(1, 1, 20, "U", 1, log_ts="2026-03-15 10:05:00"),
        change(1, 1, 30, "U", 1, log_ts="2026-03-15 10:20:00"),
        change(1, 1, 30, "U", 1, log_ts="2026-03-15 10:20:00"),
        change(1, 1, 40, "U", 1, table="other", log_ts="2026-03-15 10:30:00"),
    ])
    r = moves.cutover_check(ch, mv).collect()[0]
    assert (r.pending, r.past_fence, r.ready) == (1, 1, False)
    r2 = moves.cutover_check(ch.where("log_pos < 30"), mv).collect()[0]
    assert (r2.pending, r2.past_fence, r2.ready) == (1, 0, False)


def test_spec_validate_flags_format_presence_and_duplicates(spark):
    rel = spark.createDataFrame([(1, "shop", "public", 10, "orders", 1)], RELATIONS)
    mv = move_rows(spark, [
        (1, 1, 1, 2, "shop.public.orders,shop.orders,,shop.public.orders", "not_started"),
        (2, 1, 1, 2, "shop.public.items", "not_started"),
    ])
    out = {(r.job_id, r.item_no): (r.valid_format, r.on_source, r.duplicate, r.ok) for r in moves.move_spec_validate(mv, rel, nodes(spark)).collect()}
    assert out[(1, 1)] == (True, True, False, True)
    assert out[(1, 2)] == (False, False, False, False)
    assert out[(1, 3)] == (False, False, False, False)
    assert out[(1, 4)] == (True, True, True, False)
    assert out[(2, 1)] == (True, False, False, False)


def sorted_aggregates(df):
    """Aggregates in the plan of ``df`` that sort their input by a change's time or place."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    keys = [line.split("functions=")[0] for line in plan.splitlines() if "SortAggregate" in line]
    return [k for k in keys if "log_ts" in k or "log_pos" in k]


def renamed_in_the_next_file(spark):
    """A made-up move whose fence lies in a later log file, at a lower offset than the change before it."""
    mv = spark.createDataFrame([
        (1, 1, 1, 1, 2, "shop.public.orders", "caught_up", "binlog.999999", 1, ts("2026-03-15 10:00:00")),
        (1, 2, 1, 1, 2, "shop.public.orders", "renamed", "binlog.999999", 1, ts("2026-03-15 10:10:00")),
    ], MOVE_JOB_LOG)
    places = [(999999, 900, "09:59:00"), (1000000, 20, "10:05:00"), (1000000, 20, "10:05:00"), (1000000, 30, "10:20:00")]
    return mv, changes_df(spark, [change(1, idx, pos, "U", 1, log_ts=f"2026-03-15 {at}") for idx, pos, at in places])


def test_pending_changes_are_counted_without_sorting_the_log(spark):
    mv, log = renamed_in_the_next_file(spark)
    checked = moves.cutover_check(log, mv)
    assert [(r.pending, r.past_fence) for r in checked.collect()] == [(1, 1)]
    assert not sorted_aggregates(checked)


def test_fences_are_found_without_sorting_the_log(spark):
    fences = cutover.move_fences(*renamed_in_the_next_file(spark))
    assert [(tuple(r.fence), tuple(r.reroute)) for r in fences.collect()] == [((1000000, 20), (1000000, 30))]
    assert not sorted_aggregates(fences)
