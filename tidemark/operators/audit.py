"""Audits of the change log and the archive: gaps, clock steps, row versions,
position checks and state checksums.

Order-dependent work never runs as one window over a whole shard or over one
much changed row key: rows are ordered inside a segment ``(shard_id, log_file_idx)``, or a
bounded bucket of numbers, and the few facts that cross a boundary (a running
maximum, the last operation, a count) are carried in a small per-segment
table.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.bounded import found_once, small_side
from tidemark.functions.logpos import IMAGE, ROW_COLUMNS, ROW_KEY, position
from tidemark.operators import changelog as cl
from tidemark.operators.snapshots import MAX_AGE_S, seconds_between
from tidemark.sources.listing import data_snapshots, log_segments
from tidemark.sources.positions import binlog_info, entry_upper, entry_uuid, entry_valid

SEGMENT = ["shard_id", "log_file_idx"]
#: Width of the buckets numbers are grouped in when looking for gaps.
GAP_BUCKET = 1 << 20
#: A row changed more often than this is not left to one task.
BUSY_CHANGES = 1_000_000
#: Groups of row keys whose changes are counted together to find such rows.
KEY_GROUPS = 1 << 16
#: Stands for the segment of rows that are numbered over the whole log; below every segment number.
WHOLE_LOG = -1


def _ts(t: str) -> Column:
    return F.lit(t).cast("timestamp_ntz")


def segment_index(changes: DataFrame) -> DataFrame:
    """Per shard and segment: changes, position range, time range and GTID range."""
    d = cl.by_segment(changes)
    return d.groupBy(*SEGMENT).agg(
        F.count(F.lit(1)).alias("changes"),
        F.min("log_pos").alias("first_pos"),
        F.max("log_pos").alias("last_pos"),
        F.min("log_ts").alias("min_log_ts"),
        F.max("log_ts").alias("max_log_ts"),
        F.min("gtid_seq").alias("first_gtid_seq"),
        F.max("gtid_seq").alias("last_gtid_seq"),
        F.countDistinct("gtid_seq").alias("txns"),
    )


def number_gaps(values: DataFrame, group: list[str], col: str, bucket: int = GAP_BUCKET) -> DataFrame:
    """Maximal runs of integers missing from each group's set of ``col`` values,
    between its least and greatest value: ``gap_start``, ``gap_end``, ``missing``.

    Consecutive present values are paired inside buckets of ``bucket`` numbers;
    pairs that straddle buckets come from a small per-bucket table.
    """
    v = values.select(*group, F.col(col).alias("v")).where(F.col("v").isNotNull()).distinct()
    v = v.withColumn("b", F.floor(F.col("v") / bucket))
    inner = v.withColumn("prev", F.lag("v").over(Window.partitionBy(*group, "b").orderBy("v")))
    inner = inner.where(F.col("prev").isNotNull()).select(*group, "prev", F.col("v").alias("next"))
    edges = v.groupBy(*group, "b").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    cross = edges.withColumn("prev", F.lag("hi").over(Window.partitionBy(*group).orderBy("b")))
    cross = cross.where(F.col("prev").isNotNull()).select(*group, "prev", F.col("lo").alias("next"))
    pairs = inner.unionByName(cross).where(F.col("next") - F.col("prev") > 1)
    return pairs.select(
        *group,
        (F.col("prev") + 1).alias("gap_start"),
        (F.col("next") - 1).alias("gap_end"),
        (F.col("next") - F.col("prev") - 1).cast("long").alias("missing"),
    )


def gtid_gap_report(changes: DataFrame) -> DataFrame:
    """Runs of GTID sequence numbers missing from each shard's log, per uuid."""
    g = number_gaps(changes, ["shard_id", "gtid_uuid"], "gtid_seq")
    return g.select("shard_id", "gtid_uuid", F.col("gap_start").cast("long"), F.col("gap_end").cast("long"), "missing")


def segment_gap_report(catalog: DataFrame) -> DataFrame:
    """Runs of segment numbers missing from each shard's archive (invalid names count as missing)."""
    g = number_gaps(log_segments(catalog), ["shard_id"], "segment_no")
    return g.select("shard_id", F.col("gap_start").cast("int"), F.col("gap_end").cast("int"), "missing")


def clock_step_report(changes: DataFrame) -> DataFrame:
    """Changes logged with a time earlier than some earlier change of their shard.

    ``prior_max_ts`` is the running maximum of ``log_ts`` over earlier changes:
    inside the segment by window, across segments from a per-segment maximum.
    """
    d = cl.by_segment(changes)
    within = Window.partitionBy(*SEGMENT).orderBy("log_pos").rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("seg_prior", F.max("log_ts").over(within))
    segs = d.groupBy(*SEGMENT).agg(F.max("log_ts").alias("seg_max"))
    earlier = Window.partitionBy("shard_id").orderBy("log_file_idx").rowsBetween(Window.unboundedPreceding, -1)
    segs = segs.select(*SEGMENT, F.max("seg_max").over(earlier).alias("before_seg"))
    j = d.join(segs, SEGMENT, "left")
    prior = F.greatest(F.col("seg_prior"), F.col("before_seg"))
    j = j.select("shard_id", "log_file_idx", "log_pos", "log_ts", prior.alias("prior_max_ts"))
    j = j.where(F.col("log_ts") < F.col("prior_max_ts"))
    return j.withColumn("step_s", seconds_between(F.col("log_ts"), F.col("prior_max_ts")).cast("long"))


def absent_key_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Updates and deletes of a key that does not exist at that point of the log.

    A change's predecessor is found inside its (key, segment) group by window,
    and for a group's first change from a per-(key, segment) summary of the
    last operation. Only a key's very first change needs the base rows; the
    lookup is salted so that every other change carries its segment number as
    salt and never meets the hot key's other changes in one task.
    """
    d = cl.distinct_changes(changes)
    w = Window.partitionBy(*ROW_KEY, "log_file_idx").orderBy("log_pos")
    x = d.withColumn("prev_in_seg", F.lag("op").over(w)).withColumn("seg_rank", F.row_number().over(w))
    segs = d.groupBy(*ROW_KEY, "log_file_idx").agg(F.max_by("op", "log_pos").alias("seg_last"))
    wk = Window.partitionBy(*ROW_KEY).orderBy("log_file_idx")
    segs = segs.select(
        *ROW_KEY, "log_file_idx", F.lag("seg_last").over(wk).alias("prev_seg"), (F.row_number().over(wk) == 1).alias("key_first")
    )
    j = x.join(segs, [*ROW_KEY, "log_file_idx"]).where(F.col("op").isin("U", "D"))
    seg_first = F.col("seg_rank") == 1
    j = j.select(
        "*",
        F.when(seg_first, F.col("prev_seg")).otherwise(F.col("prev_in_seg")).alias("prev"),
        (seg_first & F.col("key_first")).alias("first_change"),
    ).withColumn("salt", F.when(F.col("first_change"), F.lit(-1)).otherwise(F.col("log_file_idx")))
    keys = base.select(*ROW_KEY).distinct().select(*ROW_KEY, F.lit(-1).alias("salt"), F.lit(True).alias("in_base"))
    r = j.join(keys, [*ROW_KEY, "salt"], "left")
    exists = F.when(F.col("first_change"), F.col("in_base").isNotNull()).otherwise(F.coalesce(F.col("prev").isin("I", "U"), F.lit(False)))
    return r.where(~exists).select("shard_id", "log_file_idx", "log_pos", "db_name", "table_name", "row_key", "op", "log_ts")


def row_version_history(base: DataFrame, changes: DataFrame, busy_changes: int = BUSY_CHANGES) -> DataFrame:
    """Every version of every row, with the interval it was current.

    A key's base row and changes are shuffled once, to one task, which numbers them in log order.
    Only keys with more than ``busy_changes`` changes are numbered inside each segment instead, and the
    changes of their earlier segments added. Such keys are looked for in groups of keys, so no count
    per key is shuffled; the others of a busy group are numbered by segment too.
    """
    group = F.pmod(F.xxhash64(*ROW_KEY), F.lit(KEY_GROUPS))
    counts = changes.groupBy(group.alias("key_group")).count()
    found = [r.key_group for r in counts.where(F.col("count") > busy_changes).collect()]
    busy = group.isin(found)
    d = cl.distinct_changes(changes).select(
        *ROW_KEY, "op", F.col("log_file_idx").alias("from_file_idx"), F.col("log_pos").alias("from_pos"), F.col("log_ts").alias("from_ts"),
        *[F.when(F.col("op") != "D", F.col(c)).alias(c) for c in IMAGE],
        F.when(busy, F.col("log_file_idx")).otherwise(WHOLE_LOG).alias("part"),
    )
    b = base.select(*ROW_KEY, *IMAGE, F.lit(WHOLE_LOG).alias("part")).dropDuplicates(ROW_KEY)
    w = Window.partitionBy(*ROW_KEY, "part").orderBy("from_file_idx", "from_pos")  # the base row has no position and comes first
    x = d.unionByName(b, allowMissingColumns=True).select(
        "*", F.count("op").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("local"), F.lead("from_ts").over(w).alias("next_ts")
    )
    if not found:
        return _versions(x.withColumn("version", F.col("local")).withColumn("to_ts", F.col("next_ts")))
    parts = d.where(busy).unionByName(b.where(busy), allowMissingColumns=True).groupBy(*ROW_KEY, "part").agg(
        F.count("op").alias("n"), F.min_by("from_ts", "from_pos").alias("first_ts")
    )
    wk = Window.partitionBy(*ROW_KEY).orderBy("part")
    parts = found_once(parts.select(
        *ROW_KEY, "part",
        F.sum("n").over(wk.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.lead("first_ts").over(wk).alias("next_part_ts"),
    ))
    x = x.join(parts, [*ROW_KEY, "part"], "left")
    return _versions(
        x.withColumn("version", F.coalesce(F.col("earlier"), F.lit(0)) + F.col("local"))
        .withColumn("to_ts", F.coalesce(F.col("next_ts"), F.col("next_part_ts")))
    )


def _versions(numbered: DataFrame) -> DataFrame:
    return numbered.select(
        *ROW_KEY, F.col("version").cast("int").alias("version"), "op", "from_file_idx", "from_pos", "from_ts", "to_ts", *IMAGE,
        F.coalesce(F.col("op") == "D", F.lit(False)).alias("is_deleted"),
    )


def net_changes_between(base: DataFrame, changes: DataFrame, t1: str, t2: str) -> DataFrame:
    """Rows that differ between the states at T1 and T2, with old and new values.

    One aggregation per key takes the last change before each time's stop point. It sorts what a
    task reads, so changes after both times, and columns that are not compared, are left out before it.
    """
    stops = found_once(
        cl.stop_points(changes, t1, "s1").join(cl.stop_points(changes, t2, "s2"), "shard_id", "full_outer")
    )
    c = changes.join(stops, "shard_id", "left").select(
        *ROW_KEY, "log_file_idx", "log_pos", "op", *IMAGE,
        (F.col("s1").isNull() | (position() < F.col("s1"))).alias("in1"),
        (F.col("s2").isNull() | (position() < F.col("s2"))).alias("in2"),
    )
    state_then = F.struct("op", *IMAGE)
    last = c.where("in1 or in2").groupBy(*ROW_KEY).agg(
        F.max_by(F.when(F.col("in1"), state_then), F.when(F.col("in1"), position())).alias("l1"),
        F.max_by(F.when(F.col("in2"), state_then), F.when(F.col("in2"), position())).alias("l2"),
    )
    b = base.select(*ROW_KEY, F.struct(*IMAGE).alias("b")).dropDuplicates(ROW_KEY)
    j = b.join(last, ROW_KEY, "full_outer")

    def state(l: str) -> Column:
        return F.when(F.col(l).isNull(), F.col("b")).when(F.col(f"{l}.op") != "D", F.struct(*[F.col(f"{l}.{c}").alias(c) for c in IMAGE]))

    j = j.select(*ROW_KEY, state("l1").alias("o"), state("l2").alias("n"))
    j = j.where(~F.col("o").eqNullSafe(F.col("n")))
    kind = F.when(F.col("o").isNull(), "inserted").when(F.col("n").isNull(), "deleted").otherwise("updated")
    return j.select(
        *ROW_KEY, kind.alias("change_kind"),
        F.col("o.status").alias("old_status"), F.col("n.status").alias("new_status"),
        F.col("o.amount_cents").alias("old_amount_cents"), F.col("n.amount_cents").alias("new_amount_cents"),
        F.col("o.note").alias("old_note"), F.col("n.note").alias("new_note"),
    )


def daily_state_checksums(base: DataFrame, changes: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Row count, amount sum and NULL-status count of every shard's tables at
    the end of each day.

    Each change gets the first day whose end-of-day cut includes it (cuts only
    grow, so it is the number of earlier day cuts at or before its position).
    Per key, the last change of each such day starts an interval during which
    the row holds that state; intervals add their row at the start day and
    remove it at the end day, and a running sum over days gives the totals. No
    state is materialised per day.
    """
    d0 = date.fromisoformat(first_day)
    n_days = (date.fromisoformat(last_day) - d0).days + 1
    ends = [f"{d0 + timedelta(days=i)} 23:59:59" for i in range(n_days)]
    # copies of a change carry equal values, so no deduplication is needed here
    dch = changes.select(*ROW_KEY, "log_file_idx", "log_pos", "log_ts", "op", "status", "amount_cents")
    # k = number of day ends strictly before the change's log_ts
    k = sum((F.col("log_ts") > _ts(e)).cast("int") for e in ends)
    first_after = dch.select("shard_id", k.alias("k"), position().alias("pos")).where(F.col("k") > 0)
    m = first_after.groupBy("shard_id", "k").agg(F.min("pos").alias("m"))
    # stop of day i = min over k > i of m[k]; collected into one array per shard
    per_shard = m.groupBy("shard_id").agg(F.collect_list(F.struct("k", "m")).alias("ms"))
    stops_arr = F.transform(
        F.sequence(F.lit(0), F.lit(n_days - 1)),
        lambda i: F.array_min(F.transform(F.filter(F.col("ms"), lambda e: e["k"] > i), lambda e: e["m"])),
    )
    # two integer columns per day cut, so the per-change test below is plain compiled comparisons
    stops = found_once(
        per_shard.select("shard_id", stops_arr.alias("stops")).select(
            "shard_id",
            *[c for i in range(n_days) for c in (F.col("stops")[i]["f"].alias(f"sf_{i}"), F.col("stops")[i]["p"].alias(f"sp_{i}"))],
        )
    )
    c = dch.join(stops, "shard_id", "left")
    f, p = F.col("log_file_idx"), F.col("log_pos")

    def at_or_before(i: int) -> Column:
        sf, sp = F.col(f"sf_{i}"), F.col(f"sp_{i}")
        return F.coalesce((sf < f) | ((sf == f) & (sp <= p)), F.lit(False))

    # changes past the last day get d = n_days and only end the interval before them
    c = c.withColumn("d", sum(at_or_before(i).cast("int") for i in range(n_days)))
    state = F.struct(F.col("op"), F.col("status"), F.col("amount_cents"))
    groups = c.groupBy(*ROW_KEY, "d").agg(F.max_by(state, position()).alias("s"))
    # base rows are the state before any change: a group at day -1
    b = base.select(*ROW_KEY, F.lit(-1).alias("d"), F.struct(F.lit("B").alias("op"), "status", "amount_cents").alias("s"))
    states = groups.unionByName(b.dropDuplicates(ROW_KEY))
    wk = Window.partitionBy(*ROW_KEY).orderBy("d")
    iv = states.select(
        *ROW_KEY, F.greatest(F.col("d"), F.lit(0)).alias("start"), F.lead("d").over(wk).alias("end"),
        F.col("s.op").alias("op"), F.col("s.status").alias("status"), F.col("s.amount_cents").alias("amount_cents"),
    )
    iv = iv.where((F.col("op") != "D") & (F.col("end").isNull() | (F.col("end") > F.col("start"))))
    vals = [F.lit(1).cast("long"), F.col("amount_cents"), F.col("amount_cents").isNotNull().cast("long"),
            F.col("status").isNull().cast("long")]
    names = ["rows", "amount", "amounts", "nulls"]
    table = ["shard_id", "db_name", "table_name"]
    marks = F.array(
        F.struct(F.col("start").alias("day"), *[v.alias(n) for v, n in zip(vals, names)]),
        F.when(F.col("end").isNotNull(), F.struct(F.col("end").alias("day"), *[(-v).alias(n) for v, n in zip(vals, names)])),
    )
    deltas = (
        iv.select(*table, F.explode(F.filter(marks, lambda m: m.isNotNull())).alias("m"))
        .groupBy(*table, F.col("m.day").alias("day"))
        .agg(*[F.sum(f"m.{n}").alias(n) for n in names])
    )
    wd = Window.partitionBy(*table).orderBy("day")
    running = deltas.select(
        *table, "day", F.coalesce(F.lead("day").over(wd), F.lit(n_days)).alias("next_day"),
        *[F.sum(n).over(wd.rowsBetween(Window.unboundedPreceding, 0)).alias(n) for n in names],
    )
    # each total holds from its day until the next day with a delta
    g = running.where(F.col("day") < n_days).withColumn("day", F.explode(F.sequence(F.col("day"), F.col("next_day") - 1)))
    g = g.where(F.col("rows") > 0)
    return g.select(
        F.date_add(F.lit(d0.isoformat()).cast("date"), F.col("day")).alias("day"),
        "shard_id", "db_name", "table_name",
        F.col("rows").cast("long").alias("row_count"),
        F.when(F.col("amounts") > 0, F.col("amount")).cast("long").alias("amount_sum"),
        F.col("nulls").cast("long").alias("null_status"),
    )


def snapshot_coverage(catalog: DataFrame, first_day: str, last_day: str, max_age_s: int = MAX_AGE_S) -> DataFrame:
    """Per shard and day: snapshots named that day, the first one, and the
    seconds of the day with no snapshot strictly before and younger than a day."""
    snaps = data_snapshots(catalog).select("shard_id", "snapshot_ts", "path").distinct()
    d0 = date.fromisoformat(first_day)
    n_days = (date.fromisoformat(last_day) - d0).days + 1
    shards = snaps.select("shard_id").distinct()
    grid = shards.withColumn("day", F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))))
    named = snaps.groupBy("shard_id", F.to_date("snapshot_ts").alias("day")).agg(
        F.countDistinct("path").alias("snapshots"), F.min("snapshot_ts").alias("first_ts")
    )
    iv = snaps.select("shard_id", F.col("snapshot_ts").alias("s"), (F.col("snapshot_ts") + F.expr(f"INTERVAL {int(max_age_s)} SECONDS")).alias("e")).distinct()
    w = Window.partitionBy("shard_id").orderBy("s", "e")
    iv = iv.withColumn("reach", F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    iv = iv.withColumn("island", F.sum(F.when(F.col("reach").isNull() | (F.col("s") > F.col("reach")), 1).otherwise(0)).over(w))
    islands = iv.groupBy("shard_id", "island").agg(F.min("s").alias("s"), F.max("e").alias("e"))
    days = islands.withColumn("day", F.explode(F.sequence(F.to_date("s"), F.to_date("e"))))
    day_start = F.col("day").cast("timestamp_ntz")
    day_end = F.date_add(F.col("day"), 1).cast("timestamp_ntz")
    lo = F.greatest(F.col("s"), day_start)
    hi = F.least(F.col("e"), day_end)
    covered = days.select("shard_id", "day", F.greatest(seconds_between(lo, hi), F.lit(0)).alias("cov"))
    covered = covered.groupBy("shard_id", "day").agg(F.sum("cov").alias("covered"))
    out = grid.join(named, ["shard_id", "day"], "left").join(covered, ["shard_id", "day"], "left")
    return out.select(
        "shard_id", "day", F.coalesce(F.col("snapshots"), F.lit(0)).cast("long").alias("snapshots"), "first_ts",
        (F.lit(86_400) - F.coalesce(F.col("covered"), F.lit(0))).cast("long").alias("uncovered_s"),
    )


def archive_retention_plan(catalog: DataFrame, now: str, keep_days: int, max_age_s: int = MAX_AGE_S) -> DataFrame:
    """Which data snapshots and log segments to keep so every restore time in
    the last ``keep_days`` stays possible."""
    horizon = _ts(now) - F.expr(f"INTERVAL {int(keep_days)} DAYS") - F.expr(f"INTERVAL {int(max_age_s)} SECONDS")
    snaps = data_snapshots(catalog).select("path", F.lit("data").alias("kind"), "shard_id", F.col("snapshot_ts").alias("file_ts"))
    segs = log_segments(catalog).select("path", F.lit("log").alias("kind"), "shard_id", F.col("segment_ts").alias("file_ts"))
    older = snaps.where(F.col("file_ts") < horizon).groupBy("shard_id").agg(F.max(F.struct("file_ts", "path")).alias("o"))
    s = snaps.join(older, "shard_id", "left").withColumn(
        "keep", (F.col("file_ts") >= horizon) | (F.col("path") == F.col("o.path"))
    )
    s = s.withColumn("keep", F.coalesce(F.col("keep"), F.lit(False)))
    earliest = s.where("keep").groupBy("shard_id").agg(F.min("file_ts").alias("from_ts"))
    g = segs.join(earliest, "shard_id", "left").withColumn("keep", F.coalesce(F.col("file_ts") >= F.col("from_ts"), F.lit(False)))
    cols = ["path", "kind", "shard_id", "file_ts", "keep"]
    return s.select(*cols).unionByName(g.select(*cols))


def shard_uuids(changes: DataFrame) -> DataFrame:
    """Each shard's current server uuid: that of its last change in log order."""
    return changes.groupBy("shard_id").agg(F.max_by("gtid_uuid", position()).alias("gtid_uuid"))


def snapshot_position_check(info_files: DataFrame, changes: DataFrame) -> DataFrame:
    """Check each snapshot's recorded position and GTID set against the log.

    The expected GTID number is the highest one logged before the recorded
    position: a per-segment maximum for whole earlier segments, plus the
    changes of the position's own segment before it.
    """
    info = binlog_info(info_files)
    last = F.element_at(F.col("entries"), -1)
    info = info.select(
        "path", "shard_id", "file_idx", "pos",
        F.when(F.size("entries") > 0, F.when(F.size(F.split(last, ":", -1)) == 2, F.substring_index(last, ":", 1))).alias("info_uuid"),
        F.when(F.size("entries") > 0, entry_upper(last)).alias("info_seq"),
    )
    req = small_side(info.select("path", "shard_id", "file_idx", "pos"))
    seg = changes.groupBy(*SEGMENT).agg(F.max("gtid_seq").alias("seg_max"))
    whole = seg.join(req, "shard_id").where(F.col("log_file_idx") < F.col("file_idx")).groupBy("path").agg(F.max("seg_max").alias("a"))
    part = (
        changes.join(req.withColumnRenamed("file_idx", "log_file_idx"), ["shard_id", "log_file_idx"])
        .where(F.col("log_pos") < F.col("pos"))
        .groupBy("path")
        .agg(F.max("gtid_seq").alias("b"))
    )
    out = info.join(whole, "path", "left").join(part, "path", "left").join(shard_uuids(changes).withColumnRenamed("gtid_uuid", "shard_uuid"), "shard_id", "left")
    expected = F.coalesce(F.greatest("a", "b"), F.lit(0)).cast("long")
    ok = F.coalesce((F.col("info_seq") == expected) & (F.col("info_uuid") == F.col("shard_uuid")), F.lit(False))
    return out.select("path", "shard_id", "file_idx", "pos", "info_uuid", "info_seq", expected.alias("expected_seq"), ok.alias("ok"))


def resume_points(info_files: DataFrame, changes: DataFrame) -> DataFrame:
    """Where replay resumes after each snapshot: the shard's first change in log
    order of its uuid with a GTID number above the snapshot's applied one.

    Columns: path, snapshot_path, shard_id, gtid_uuid, applied_seq,
    resume_file_idx, resume_pos, resume_seq. Files whose GTID set is malformed
    give no row. The first segment holding such a change is found from
    per-segment maxima; only that segment's changes are then searched.
    """
    info = binlog_info(info_files)
    all_valid = F.forall(F.col("entries"), lambda e: entry_valid(e))
    info = info.where(all_valid).join(shard_uuids(changes), "shard_id", "left")
    mine = F.filter(F.col("entries"), lambda e: entry_uuid(e) == F.col("gtid_uuid"))
    applied = F.coalesce(F.array_max(F.transform(mine, lambda e: entry_upper(e))), F.lit(0)).cast("long")
    req = found_once(info.select("path", "snapshot_path", "shard_id", "gtid_uuid", applied.alias("applied_seq")))
    seg = changes.groupBy("shard_id", "gtid_uuid", "log_file_idx").agg(F.max("gtid_seq").alias("seg_max"))
    first_seg = (
        seg.join(req, ["shard_id", "gtid_uuid"])
        .where(F.col("seg_max") > F.col("applied_seq"))
        .groupBy("path")
        .agg(F.min("log_file_idx").alias("log_file_idx"))
    )
    req2 = found_once(req.select("path", "shard_id", "gtid_uuid", "applied_seq").join(first_seg, "path"))
    hit = (
        changes.join(req2, ["shard_id", "gtid_uuid", "log_file_idx"])
        .where(F.col("gtid_seq") > F.col("applied_seq"))
        .groupBy("path")
        .agg(F.min_by(F.struct(position().alias("r"), F.col("gtid_seq")), position()).alias("h"))
    )
    out = req.join(hit, "path", "left")
    return out.select(
        "path", "snapshot_path", "shard_id", "gtid_uuid", "applied_seq",
        F.col("h.r.f").alias("resume_file_idx"), F.col("h.r.p").alias("resume_pos"), F.col("h.gtid_seq").alias("resume_seq"),
    )


def gtid_locate(info_files: DataFrame, changes: DataFrame) -> DataFrame:
    """Where replay resumes after each snapshot (see :func:`resume_points`)."""
    return resume_points(info_files, changes).select(
        "path", "shard_id", "gtid_uuid", "applied_seq", "resume_file_idx", "resume_pos"
    )


def snapshot_starts(info_files: DataFrame, day_token: str) -> DataFrame:
    """Per shard, the start position of its last snapshot named on ``day_token``
    (``D<yyyy#MM#dd>``): greatest ``T`` token, ties to the greatest path."""
    info = binlog_info(info_files)
    name = F.element_at(F.split(F.col("snapshot_path"), "/", -1), -1)
    toks = F.split(name, "_", -1)
    info = info.where(F.try_element_at(toks, F.lit(-3)) == day_token).withColumn("t", F.try_element_at(toks, F.lit(-2)))
    best = info.groupBy("shard_id").agg(F.max(F.struct("t", "path", "file_idx", "pos")).alias("b"))
    return best.select("shard_id", F.col("b.file_idx").alias("start_file_idx"), F.col("b.pos").alias("start_pos"))
