"""Archive listing, snapshot choice, segment choice and position files."""

from __future__ import annotations


from tidemark.operators import snapshots
from tidemark.sources import listing, positions
from tests.builders import ts

SNAP = "/backup/xtrabackup/c1/shard_1/_xtrabackup_coldfile_I1#2#3#4_P3306_D{d}_T{t}_.tgz"


def lines(spark, items):
    return spark.createDataFrame([(x,) for x in items], "line string")


def test_catalog_keeps_bad_times_and_drops_other_lines(spark):
    ls = lines(spark, [
        "Found 3 items",
        "drwxr-xr-x   - u g 0 2026-03-01 00:00 /backup/binlog/c1/shard_1/D2026#03#01",
        "-rw-r--r--   3 u g 5 2026-03-01 00:00 " + SNAP.format(d="2026#13#01", t="02#00#00"),
        "-rw-r--r--   3 u g 5 2026-03-01 00:00 " + SNAP.format(d="2026#03#01", t="02#00#00") + "\r",
        "-rw-r--r--   3 u g 5 2026-03-01 00:00 " + SNAP.format(d="2026#03#01", t="02#00#00"),
        "-rw-r--r--   3 u g 5 2026-03-01 00:00 /backup/binlog/c1/shard_1/D2026#03#01/binlog.index",
        "-rw-r--r--   3 u g 5 2026-03-01 00:00 /backup/binlog/c1/shard_1/D2026#03#01/_binlog_I1#2#3#4_P1_binlog.1000000_D2026#03#01_T06#00#00_.lz4",
    ])
    rows = {r.path: r for r in listing.archive_catalog(ls).collect()}
    assert len(rows) == 3
    bad = rows[SNAP.format(d="2026#13#01", t="02#00#00")]
    assert bad.valid is False and bad.file_ts is None and bad.kind == "data" and bad.shard_name == "shard_1"
    log = [r for r in rows.values() if r.kind == "log"][0]
    assert log.segment_no == 1000000 and log.file_ts == ts("2026-03-01 06:00:00")


def requests(spark, times):
    return spark.createDataFrame([(1, ts(t)) for t in times], "shard_id int, restore_ts timestamp_ntz")


def test_snapshot_asof_edges(spark):
    snaps = spark.createDataFrame(
        [(1, ts("2026-01-15 02:00:00"), "a"), (1, ts("2026-01-19 02:00:00"), "b"), (1, ts("2026-01-19 02:00:00"), "c")],
        "shard_id int, snapshot_ts timestamp_ntz, path string",
    )
    times = ["2026-01-15 14:02:38", "2026-01-16 01:59:59", "2026-01-16 02:00:00", "2026-01-20 14:00:00", "2025-12-31 00:00:00"]
    out = {r.restore_ts: r for r in snapshots.snapshot_asof(requests(spark, times), snaps).collect()}
    assert (out[ts(times[0])].snapshot_path, out[ts(times[0])].status) == ("a", "ok")
    assert (out[ts(times[1])].age_s, out[ts(times[1])].status) == (86399, "ok")
    assert (out[ts(times[2])].age_s, out[ts(times[2])].status) == (86400, "stale")
    assert (out[ts(times[3])].snapshot_path, out[ts(times[3])].status) == ("c", "stale")
    assert (out[ts(times[4])].snapshot_path, out[ts(times[4])].status) == (None, "none")


def test_segment_select_adds_the_first_segment_after(spark):
    segs = spark.createDataFrame(
        [(1, n, ts(f"2026-01-01 {h}:00:00"), f"p{n}") for n, h in [(1, "06"), (2, "12"), (3, "18")]],
        "shard_id int, segment_no int, segment_ts timestamp_ntz, path string",
    )
    got = {}
    for t in ["11", "12", "19"]:
        req = requests(spark, [f"2026-01-01 {t}:00:00"])
        got[t] = sorted(r.segment_no for r in snapshots.segment_select(req, segs).collect())
    assert got == {"11": [1, 2], "12": [1, 2, 3], "19": [1, 2, 3]}


def files(spark, items):
    return spark.createDataFrame(items, "path string, text string")


def test_gtid_positions_entries(spark):
    info = "/backup/xtrabackup/c1/shard_1/snap_{}/xtrabackup_binlog_info"
    fs = files(spark, [
        (info.format(1), "binlog.000001\t4\tu:1-42\n"),
        (info.format(2), "binlog.000001\t4\tu:7"),
        (info.format(3), "binlog.000001\t4\tu:1-5:7-9\r\n"),
        (info.format(4), "binlog.000001\t4\ta:1-5,\nb:1-9\n"),
        (info.format(5), "binlog.000001\t4\t\n"),
    ])
    rows = {(r.path[-30:-23], r.entry_no): r for r in positions.gtid_positions(fs).collect()}
    by_path = {}
    for (p, n), r in rows.items():
        by_path.setdefault(r.path, []).append(r)
    got = {p.split("/")[-2]: sorted((r.entry_no, r.gtid_uuid, r.upper_seq, r.is_last, r.valid) for r in rs) for p, rs in by_path.items()}
    assert got["snap_1"] == [(1, "u", 42, True, True)]
    assert got["snap_2"] == [(1, "u", 7, True, True)]
    assert got["snap_3"] == [(1, None, None, True, False)]
    assert got["snap_4"] == [(1, "a", 5, False, True), (2, "b", 9, True, True)]
    assert got["snap_5"] == [(1, None, None, True, False)]


def test_dump_positions_first_match_wins(spark):
    text = ("SHOW MASTER STATUS:\r\n\tLog: binlog.000012\r\n\tPos: 4096\r\n\tGTID:u:1-9\r\n\r\n"
            "SHOW SLAVE STATUS:\n\tLog: binlog.000999\n\tPos: 1\n")
    fs = files(spark, [("/data/dumps/job_3/metadata", text), ("/data/dumps/job_4/metadata", "\tLog: binlog.000001\n\tPos: x\n")])
    rows = {r.job_id: r for r in positions.dump_positions(fs).collect()}
    assert (rows[3].log_file, rows[3].log_pos, rows[3].gtid) == ("binlog.000012", 4096, "u:1-9")
    assert (rows[4].log_file, rows[4].log_pos, rows[4].gtid) == ("binlog.000001", None, None)


def test_strict_restore_refuses_gaps_and_stale_snapshots(spark):
    from tidemark.plans import restore

    seg = "-rw-r--r--   3 u g 5 2026-03-01 00:00 /backup/binlog/c1/shard_{s}/D2026#03#01/_binlog_I1#2#3#4_P1_binlog.{n:06d}_D2026#03#01_T{h:02d}#00#00_.lz4"
    snap = "-rw-r--r--   3 u g 5 2026-03-01 00:00 /backup/xtrabackup/c1/shard_{s}/_xtrabackup_coldfile_I1#2#3#4_P1_D2026#03#{d}_T02#00#00_.tgz"
    items = [snap.format(s=1, d="01"), snap.format(s=2, d="01"), snap.format(s=3, d="01")]
    items += [seg.format(s=1, n=n, h=h) for n, h in [(1, 6), (2, 12), (3, 18)]]
    items += [seg.format(s=2, n=n, h=h) for n, h in [(1, 6), (3, 18)]]
    items += [seg.format(s=3, n=n, h=h) for n, h in [(1, 6)]]
    info = "/backup/xtrabackup/c1/shard_{s}/_xtrabackup_coldfile_I1#2#3#4_P1_D2026#03#01_T02#00#00_/xtrabackup_binlog_info"
    fs = files(spark, [(info.format(s=s), "binlog.000001\t4\tu:1-3\n") for s in (1, 2, 3)])
    plan = restore.restore_plan(listing.archive_catalog(lines(spark, items)), fs, "2026-03-01 13:00:00")
    reasons = {r.shard_id: r.reason for r in restore.restore_report(plan).collect()}
    assert reasons == {2: "missing segments in the replay range", 3: "no segment closes after T"}
    import pytest

    with pytest.raises(restore.RestoreRefused):
        restore.check_plan(plan)
    ok_plan = plan.where("shard_id != 2")
    restore.check_plan(ok_plan, allow_partial=True)
    stale = restore.restore_plan(listing.archive_catalog(lines(spark, items)), fs, "2026-03-02 03:00:00")
    assert {r.reason for r in restore.restore_report(stale).collect()} == {"snapshot older than a day"}


def test_restore_report_flags_a_broken_gtid_sequence(spark):
    from tidemark.plans import restore

    plan = spark.createDataFrame(
        [(1, "/s1.tgz", ts("2026-03-01 02:00:00"), 3600, "ok", 1, 4, 3, 3, False),
         (2, "/s2.tgz", ts("2026-03-01 02:00:00"), 3600, "ok", 1, 4, 3, 3, False)],
        "shard_id int, snapshot_path string, snapshot_ts timestamp_ntz, age_s bigint, status string, start_file_idx int, "
        "start_pos bigint, last_segment int, segment_count bigint, has_gap boolean",
    )
    resume = spark.createDataFrame([("/s1.tgz", 10, 11), ("/s2.tgz", 10, 13)], "snapshot_path string, applied_seq bigint, resume_seq bigint")
    rows = {r.shard_id: r.reason for r in restore.restore_report(plan, resume).collect()}
    assert rows == {2: "GTID sequence does not continue after the snapshot"}


def test_archive_usage_counts_each_file_line_once(spark):
    ls = lines(spark, [
        "Found 2 items",
        "-rw-r--r--   3 u g       100 2026-03-01 02:10 /backup/xtrabackup/c1/shard_1/a.tgz",
        "-rw-r--r--   3 u g       100 2026-03-01 02:10 /backup/xtrabackup/c1/shard_1/a.tgz",
        "-rw-r--r--   3 u g        50 2026-03-01 06:00 /backup/binlog/c1/shard_1/D2026#03#01/binlog.index\r",
        "-rw-r--r--   3 u g         7 2026-03-02 00:00 /tmp/stray.txt",
        "drwxr-xr-x   - u g         0 2026-03-01 00:00 /backup/binlog/c1/shard_1",
    ])
    out = {(r.cluster, r.kind, str(r.upload_date)): (r.files, r.bytes) for r in listing.archive_usage_daily(ls).collect()}
    assert out == {("c1", "data", "2026-03-01"): (1, 100), ("c1", "log", "2026-03-01"): (1, 50), (None, "other", "2026-03-02"): (1, 7)}
