"""Operators on the change log: dedupe, order, cut, filter, apply and compact.

Rules shared by all of them:

* A change is identified by ``(shard_id, log_file_idx, log_pos)``; rows equal
  there are copies shipped twice and count once.
* Log order within a shard is ``(log_file_idx, log_pos)`` as numbers.
* A shard's *stop point* for time T is its first change in log order with
  ``log_ts > T``. A cut at T keeps the changes before it -- a prefix, not a time
  filter, since clocks can step back.
* Applying: per row key the last change in log order wins. ``I`` and ``U`` set
  the after-image exactly (NULL stays NULL); ``D`` removes the key; deleting a
  missing key does nothing.

Scale notes. The hottest row key may carry a large share of the log, so the
per-key "last change" is an aggregate (``max_by``) that combines map-side
before the shuffle, never a window over one key. Work that needs log order
inside a shard is done per segment ``(shard_id, log_file_idx)`` -- a segment
is bounded by the server's maximum log file size -- with per-segment totals
carried across segments in a small per-shard table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.bounded import BROADCAST_ROWS, found_once, small_side
from tidemark.functions.logpos import CHANGE_COLUMNS, IMAGE, POSITION, ROW_COLUMNS, ROW_KEY, position
from tidemark.functions.specs import explode_specs
from tidemark.session import cut_lineage

SEGMENT = ["shard_id", "log_file_idx"]


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Each change once: copies sharing a position collapse to one row.

    Few changes have copies, so positions are counted first and only the changes found
    more than once are shuffled whole. If those are too many to broadcast, all are.
    """
    place = F.struct(*POSITION)  # a struct also matches where a part of it is NULL
    copied = cut_lineage(changes.groupBy(*POSITION).count().where("count > 1").select(place.alias("copied")))
    listed = small_side(copied, 10 * BROADCAST_ROWS)
    if listed is copied:
        return changes.dropDuplicates(POSITION)
    once = changes.join(listed, place == F.col("copied"), "left_anti")
    return once.unionByName(changes.join(listed, place == F.col("copied"), "left_semi").dropDuplicates(POSITION))


def by_segment(changes: DataFrame) -> DataFrame:
    """Distinct changes, hash-partitioned by segment.

    Copies are collapsed first, with a map-side combine, so even a huge group
    of copies of one change is reduced in every task before its shuffle; the
    per-segment windows and totals that follow all reuse the segment
    partitioning.
    """
    return distinct_changes(changes).repartition(*SEGMENT)


def stop_points(changes: DataFrame, t: str | Column, name: str = "stop") -> DataFrame:
    """Per shard, the first position with ``log_ts > t``; shards without one are absent."""
    t = F.lit(t).cast("timestamp_ntz") if isinstance(t, str) else t
    return changes.where(F.col("log_ts") > t).groupBy("shard_id").agg(F.min(position()).alias(name))


def until_time(changes: DataFrame, t: str, stops: DataFrame | None = None) -> DataFrame:
    """Changes before each shard's stop point for ``t`` (all of them if it has none)."""
    stops = found_once(stop_points(changes, t)) if stops is None else stops
    cut = changes.join(stops, "shard_id", "left")
    return cut.where(F.col("stop").isNull() | (position() < F.col("stop"))).select(*changes.columns)


def from_position(changes: DataFrame, starts: DataFrame) -> DataFrame:
    """Changes at or after each shard's start ``(start_file_idx, start_pos)``.

    ``starts`` has one row per shard; shards without a start give no rows.
    """
    s = starts.select("shard_id", F.struct(F.col("start_file_idx").alias("f"), F.col("start_pos").alias("p")).alias("start"))
    return changes.join(s, "shard_id", "inner").where(position() >= F.col("start")).select(*changes.columns)


def before_position(changes: DataFrame, ends: DataFrame) -> DataFrame:
    """Changes strictly before each shard's end ``(end_file_idx, end_pos)``; shards without one give none."""
    e = ends.select("shard_id", F.struct(F.col("end_file_idx").alias("f"), F.col("end_pos").alias("p")).alias("end"))
    return changes.join(e, "shard_id", "inner").where(position() < F.col("end")).select(*changes.columns)


def table_filter(changes: DataFrame, specs: str) -> DataFrame:
    """Changes to the tables listed in ``specs`` (``db.schema.table``, comma-separated).

    Items are not trimmed; every item, an empty one included, must have exactly
    three dot-separated parts or ``ValueError`` is raised before any work.
    """
    items = specs.split(",")
    bad = [i for i in items if len(i.split(".")) != 3]
    if bad:
        raise ValueError(f"table specs need exactly three parts db.schema.table: {bad!r}")
    spark = changes.sparkSession
    spec_df = spark.createDataFrame([(specs,)], "table_list string")
    wanted = explode_specs(spec_df, "table_list", []).select("db_name", "table_name").distinct()
    return changes.join(F.broadcast(wanted), ["db_name", "table_name"], "left_semi").select(*changes.columns)


def log_sequence(changes: DataFrame) -> DataFrame:
    """Distinct changes numbered ``log_seq`` = 1, 2, ... per shard in log order.

    Rows are numbered inside each segment, and each segment's offset is the
    running total of the shard's earlier segments, taken from a small table of
    per-segment counts.
    """
    seg = by_segment(changes)
    local = seg.withColumn("seg_seq", F.row_number().over(Window.partitionBy(*SEGMENT).orderBy("log_pos")))
    counts = seg.groupBy(*SEGMENT).agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.select(
        *SEGMENT,
        F.coalesce(
            F.sum("n").over(Window.partitionBy("shard_id").orderBy("log_file_idx").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("offset"),
    )
    out = local.join(offsets, SEGMENT, "inner")
    return out.select(*CHANGE_COLUMNS, (F.col("offset") + F.col("seg_seq")).cast("long").alias("log_seq"))


def last_change(changes: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Per row key, its last change in log order, as columns ``cluster``, ``op``,
    the after-image, ``last_pos`` and any ``extra`` columns.

    ``max_by`` is combined map-side, so a hot key is reduced in every task before
    the shuffle. Copies of a change carry equal values, so duplicates need no
    removal here.
    """
    extra = extra or []
    value = F.struct(*[F.col(c) for c in ["cluster", "op", *IMAGE, *extra]])
    agg = changes.groupBy(*ROW_KEY).agg(F.max_by(value, position()).alias("v"), F.max(position()).alias("last_pos"))
    return agg.select(*ROW_KEY, "v.*", "last_pos")


def apply_last(base: DataFrame, last: DataFrame, added: list[str] | None = None) -> DataFrame:
    """Apply per-key last changes (from :func:`last_change`) to ``base`` rows; ``added`` columns, which ``base`` lacks, follow the others."""
    added = added or []
    image = [*IMAGE, *added]
    b = base.select(*ROW_COLUMNS).dropDuplicates(ROW_KEY).select("*", *[F.lit(None).alias(c) for c in added])
    l = last.select(*ROW_KEY, F.col("cluster").alias("c_cluster"), "op", *[F.col(c).alias(f"c_{c}") for c in image])
    j = b.join(l, ROW_KEY, "full_outer")
    changed = F.col("op").isNotNull()
    return j.where(~changed | (F.col("op") != "D")).select(
        F.when(changed, F.col("c_cluster")).otherwise(F.col("cluster")).alias("cluster"),
        *ROW_KEY,
        *[F.when(changed, F.col(f"c_{c}")).otherwise(F.col(c)).alias(c) for c in image],
    ).select(*ROW_COLUMNS, *added)


def apply_changes(base: DataFrame, changes: DataFrame, added: list[str] | None = None) -> DataFrame:
    """``base`` with ``changes`` applied in log order: one row per surviving key."""
    return apply_last(base, last_change(changes, added), added)


def compact(changes: DataFrame) -> DataFrame:
    """Per row key its last change (delete markers kept) and the number of distinct changes."""
    d = distinct_changes(changes)
    value = F.struct(*[F.col(c) for c in CHANGE_COLUMNS])
    agg = d.groupBy(*ROW_KEY).agg(F.max_by(value, position()).alias("v"), F.count(F.lit(1)).alias("changes"))
    return agg.select("v.*", "changes")
