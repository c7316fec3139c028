"""Streams give the batch answer for any split of the log into files, across a
restart from the checkpoint, and when a file arrives twice or out of order."""

from __future__ import annotations


import pyarrow.parquet as pq
import pytest

from tidemark import jobs
from tidemark.operators import changelog as cl
from tidemark.operators import replica
from tidemark.sources.tables import read_table, stream_table
from tidemark.streaming import apply as sapply
from tidemark.streaming import counts as scounts
from tidemark.streaming import deltas
from tests.conftest import data_dir, rows_of


def split_table(src_root, name, dest_root, parts, order):
    """Copy one table into ``parts`` files, written in the given order, plus a
    repeat of the first part, to feed a file stream."""
    table = pq.read_table(f"{src_root}/{name}.parquet")
    n = table.num_rows
    chunks = [table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]
    folder = dest_root / f"{name}.parquet"
    folder.mkdir(parents=True)
    for k, i in enumerate(order):
        pq.write_table(chunks[i], folder / f"part-{k:03d}.parquet")
    pq.write_table(chunks[order[0]], folder / f"part-{len(order):03d}-again.parquet")
    return folder


@pytest.fixture(scope="module")
def split_root(tmp_path_factory):
    root = tmp_path_factory.mktemp("split")
    src = data_dir() / "sf0.01"
    split_table(src, "row_changes", root, 5, [3, 0, 4, 1, 2])
    split_table(src, "replica_samples", root, 3, [2, 0, 1])
    return root


def run_twice(start, first_files=2):
    """Run a stream that stops after a few files, then restart it to the end."""
    q = start(first_files)
    q.awaitTermination()
    q = start(None)
    q.awaitTermination()


def test_replica_table_stream_equals_batch_apply(spark, split_root, tmp_path):
    src = data_dir() / "sf0.01"
    out, ck = str(tmp_path / "table"), str(tmp_path / "ck")

    def start(max_files):
        return sapply.start_replica_table_stream(stream_table(spark, str(split_root), "row_changes", max_files), out, ck)

    run_twice(start)
    base = read_table(spark, str(src), "base_rows")
    got = sapply.standby_table(spark, base, out)
    want = cl.apply_changes(base, read_table(spark, str(src), "row_changes"))
    assert rows_of(got) == rows_of(want)


def test_standby_copy_works_off_a_backlog_in_batches_of_bounded_size(spark, split_root, tmp_path, monkeypatch):
    (tmp_path / "base_rows.parquet").symlink_to(data_dir() / "sf0.01" / "base_rows.parquet")
    (tmp_path / "row_changes.parquet").symlink_to(split_root / "row_changes.parquet")
    monkeypatch.setattr(jobs, "work_dir", lambda spark, job: f"{tmp_path}/{job}")
    largest = max(f.stat().st_size for f in (split_root / "row_changes.parquet").glob("*.parquet"))
    monkeypatch.setattr(sapply, "CORE_BYTES", 2 * largest // spark.sparkContext.defaultParallelism)
    got = jobs.replica_table_stream(spark, str(tmp_path))
    assert len(deltas.committed(spark, f"{tmp_path}/replica_table_stream/table")) >= 3  # six files, two or so in a batch
    src = str(data_dir() / "sf0.01")
    want = cl.apply_changes(read_table(spark, src, "base_rows"), read_table(spark, src, "row_changes"))
    assert rows_of(got) == rows_of(want)


def test_deltas_are_shuffled_before_they_are_sorted(spark, tmp_path):
    rows = "(1, 'x', struct(1, 5L)), (1, 'y', struct(1, 7L)), (2, NULL, struct(1, 6L)), (NULL, 'z', struct(1, 1L))"
    spark.sql(f"SELECT * FROM VALUES {rows} AS t(k, v, last_pos)").write.parquet(f"{tmp_path}/deltas")
    folded = deltas.fold_last(spark.read.parquet(f"{tmp_path}/deltas"), ["k"], ["v"])
    assert {(r.k, r.v) for r in folded.collect()} == {(1, "y"), (2, None), (None, "z")}
    plan = folded._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange") == 1
    assert "Sort" not in plan.split("Exchange")[1]


def test_change_counts_stream_counts_each_change_once(spark, split_root, tmp_path):
    src = data_dir() / "sf0.01"
    out, ck = str(tmp_path / "counts"), str(tmp_path / "ck")

    def start(max_files):
        return scounts.start_change_counts(stream_table(spark, str(split_root), "row_changes", max_files), out, ck)

    run_twice(start)
    scounts.compact_change_counts(spark, out)
    got = scounts.change_counts(spark, out)
    d = cl.distinct_changes(read_table(spark, str(src), "row_changes"))
    from pyspark.sql import functions as F

    want = d.groupBy("cluster", "db_name", "table_name", "op").agg(F.count(F.lit(1)).alias("changes"), F.max("log_ts").alias("last_log_ts"))
    assert rows_of(got) == rows_of(want)


def test_catchup_status_stream_equals_batch(spark, split_root, tmp_path):
    src = data_dir() / "sf0.01"
    out, ck = str(tmp_path / "status"), str(tmp_path / "ck")

    def start(max_files):
        return scounts.start_catchup_status(stream_table(spark, str(split_root), "replica_samples", max_files), out, ck)

    q = start(1)
    q.awaitTermination()
    scounts.compact_catchup_status(spark, out)
    q = start(None)
    q.awaitTermination()
    got = scounts.catchup_status(spark, out)
    want = replica.catchup_status(read_table(spark, str(src), "replica_samples"))
    assert rows_of(got) == rows_of(want)


def test_ingest_stores_each_valid_position_once(spark, split_root, tmp_path):
    src = data_dir() / "sf0.01"
    store, quarantine, ck = str(tmp_path / "store"), str(tmp_path / "q"), str(tmp_path / "ck")

    def start(max_files):
        q1, q2 = scounts.start_ingest(stream_table(spark, str(split_root), "row_changes", max_files), store, quarantine, ck)
        q2.awaitTermination()
        return q1

    run_twice(start)
    batches = 6  # at most, one for each file
    assert all(len(list(day.glob("*.parquet"))) <= batches * scounts.FILES for day in (tmp_path / "store").glob("*/*/*"))
    got = scounts.stored_changes(spark, store)
    want = cl.distinct_changes(read_table(spark, str(src), "row_changes"))
    assert rows_of(got) == rows_of(want)


def test_ingest_quarantines_invalid_rows_with_a_reason(spark, tmp_path):
    from tests.builders import change, changes_df

    good = change(1, 1, 10, "I", 1)
    # made-up bad rows for the test: an unknown operation, a database name without the schema separator, a NULL key
    bad_op = change(1, 1, 20, "X", 1)
    bad_db = change(1, 1, 30, "U", 1, db="shop")
    null_key = change(1, 1, 40, "U", None)
    src = tmp_path / "in"
    changes_df(spark, [good, bad_op, bad_db, null_key, good]).coalesce(1).write.parquet(str(src / "row_changes.parquet"))
    store, quarantine, ck = str(tmp_path / "store"), str(tmp_path / "q"), str(tmp_path / "ck")
    q1, q2 = scounts.start_ingest(stream_table(spark, str(src), "row_changes"), store, quarantine, ck)
    q1.awaitTermination()
    q2.awaitTermination()
    assert [r.log_pos for r in scounts.stored_changes(spark, store).collect()] == [10]
    reasons = {r.log_pos: r.reason for r in spark.read.parquet(quarantine).collect()}
    assert reasons == {20: "bad op", 30: "bad db_name", 40: "null row_key"}


def test_catchup_stream_restarts_to_the_batch_answer(spark, split_root, tmp_path):
    from pyspark.sql import functions as F

    from tidemark.functions.bounded import small_side
    from tidemark.operators import moves

    src = data_dir() / "sf0.01"
    changes = read_table(spark, str(src), "row_changes")
    base = read_table(spark, str(src), "base_rows")
    specs = small_side(sapply.move_specs(moves.moved_tables(read_table(spark, str(src), "move_job_log"), "caught_up")))
    initial = sapply.initial_copies(base, changes, specs)
    out, ck = str(tmp_path / "deltas"), str(tmp_path / "ck")

    def start(max_files):
        return sapply.start_catchup_stream(stream_table(spark, str(split_root), "row_changes", max_files), specs, out, ck)

    run_twice(start)
    got = sapply.caught_up_tables(spark, initial, out)
    listed = specs.select("job_id", "shard_id", "db_name", "table_name")
    b = base.join(listed, ["shard_id", "db_name", "table_name"])
    c = changes.join(listed, ["shard_id", "db_name", "table_name"])
    want_rows = []
    for job in [r.job_id for r in listed.select("job_id").distinct().collect()]:
        applied = cl.apply_changes(b.where(F.col("job_id") == job).drop("job_id"), c.where(F.col("job_id") == job).drop("job_id"))
        want_rows.extend((job, *r) for r in applied.collect())
    assert sorted(tuple(r) for r in got.collect()) == sorted(want_rows)


def test_compaction_keeps_the_answer_and_delete_markers(spark, split_root, tmp_path):
    src = data_dir() / "sf0.01"
    out, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    q = sapply.start_replica_table_stream(stream_table(spark, str(split_root), "row_changes", 2), out, ck)
    q.awaitTermination()
    assert sapply.compact_standby(spark, out) is not None
    q = sapply.start_replica_table_stream(stream_table(spark, str(split_root), "row_changes"), out, ck)
    q.awaitTermination()
    base = read_table(spark, str(src), "base_rows")
    want = cl.apply_changes(base, read_table(spark, str(src), "row_changes"))
    assert rows_of(sapply.standby_table(spark, base, out)) == rows_of(want)
    sapply.compact_standby(spark, out)
    assert rows_of(sapply.standby_table(spark, base, out)) == rows_of(want)
