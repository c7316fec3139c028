"""Expansion plans against the rule applied literally, and the feed across batches in any order."""

from __future__ import annotations

import random

from tidemark.operators import expansion
from tidemark.sources.tables import COMMIT_LOG, stream_table
from tidemark.streaming import feed
from tests.builders import change, changes_df, ts


def by_rule(loads, tables):
    loads, new, out, left = dict(loads), 0, [], list(tables)
    while True:
        shard = max(sorted(loads), key=lambda s: loads[s])
        fit = [t for t in left if t[0] == shard and t[3] < loads[shard] - new]
        if not fit:
            return out
        move = min(fit, key=lambda t: (-t[3], t[1].encode(), t[2].encode()))
        left.remove(move)
        loads[shard] -= move[3]
        new += move[3]
        out.append((*move, loads[shard], new))


def test_moves_follow_the_rule():
    rng = random.Random(4)
    for _ in range(300):
        tables = [(rng.randrange(4), rng.choice("aéZ"), f"t{k}", rng.randrange(1, 12)) for k in range(rng.randint(1, 25))]
        loads = {s: rng.randrange(20) + sum(t[3] for t in tables if t[0] == s) for s in {t[0] for t in tables}}
        assert list(expansion.chosen_moves(loads, tables)) == by_rule(loads, tables)


def test_spread_tables_stay(spark):
    rows = [change(s, 1, 10 * k + s, "U", k, table="everywhere") for s in (1, 2) for k in range(9)]
    rows += [change(1, 2, k, "U", k, table="a") for k in range(5)] + [change(1, 3, k, "U", k, table="b") for k in range(4)]
    plan = expansion.expansion_plan(changes_df(spark, rows + rows[:7])).collect()
    assert [tuple(r) for r in plan] == [("c1", 1, 1, "shop_$$_public", "a", 5, 13, 5), ("c1", 2, 1, "shop_$$_public", "b", 4, 9, 9)]


def test_feed_waits_for_decisions_in_any_order(spark, tmp_path):
    root, out = tmp_path / "in", str(tmp_path / "out")
    log = [change(1, 1, k, "U", k, txn=None if k % 3 == 0 else k // 3) for k in range(30)]
    decisions = [("n", k, "commit" if k % 2 else "abort", ts("2026-03-01 00:00:00"), "c1") for k in range(8)]

    def deliver(changes, decided):
        for name, df in (("row_changes", changes_df(spark, changes)), ("commit_decisions", spark.createDataFrame(decided, COMMIT_LOG))):
            df.coalesce(1).write.mode("append").parquet(str(root / f"{name}.parquet"))
        streams = [stream_table(spark, str(root), name) for name in ("row_changes", "commit_decisions")]
        feed.start_committed_feed(*streams, out, str(tmp_path / "checkpoint")).awaitTermination()
        return sorted(r.log_pos for r in feed.delivered_changes(spark, out).collect())

    def expected(seen, decided):
        return sorted({c[5] for c in seen if c[8] is None or any(d[1] == c[8] and d[2] == "commit" for d in decided)})

    assert deliver(log[:12], decisions[5:]) == expected(log[:12], decisions[5:])
    assert deliver(log[8:25], decisions[:3]) == expected(log[:25], decisions[:3] + decisions[5:])
    assert deliver(log[20:] + log[:3], decisions) == expected(log, decisions)


def test_waiting_changes_are_not_held_in_memory(spark, tmp_path):
    root, out = tmp_path / "in", str(tmp_path / "out")
    decided = [("n", k, "commit", ts("2026-03-01 00:00:00"), "c1") for k in range(20)]
    for k in range(20):  # each transaction's commit comes nine batches after its change, or before it
        changes_df(spark, [change(1, 1, k, "U", k, txn=k)]).coalesce(1).write.mode("append").parquet(str(root / "row_changes.parquet"))
        spark.createDataFrame([decided[(k + 11) % 20]], COMMIT_LOG).coalesce(1).write.mode("append").parquet(str(root / "commit_decisions.parquet"))
    streams = [stream_table(spark, str(root), name, 1) for name in ("row_changes", "commit_decisions")]
    query = feed.start_committed_feed(*streams, out, str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert {s.operatorName for p in query.recentProgress for s in p.stateOperators} == {"dedupe"}
    assert sorted(r.log_pos for r in feed.delivered_changes(spark, out).collect()) == list(range(20))
