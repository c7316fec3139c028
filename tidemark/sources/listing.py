"""The backup archive's listing, turned into a catalog.

A listing line's path is its last space-separated token once trailing white
space and carriage returns are removed. File names carry the time in their
third- and second-last ``_`` tokens, ``D<yyyy#MM#dd>`` and ``T<HH#mm#ss>``;
``#`` is reserved in datetime patterns and URIs, so the digits are taken by
regular expression and the time is built with ``try_make_timestamp_ntz``, which
gives NULL (an invalid name) for month 13 or hour 25 instead of failing.

Archive layout::

    /backup/xtrabackup/<cluster>/shard_<id>/_xtrabackup_coldfile_I…_P…_D…_T…_.tgz   data snapshot
    /backup/pgdump/<cluster>/node_<id>/_pgdump_D…_T…_.tgz                          schema dump
    /backup/binlog/<cluster>/shard_<id>/D<date>/_binlog_I…_P…_binlog.<n>_D…_T…_.lz4 closed log segment
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Archive folders and the kind of file each holds.
KIND_PREFIXES = [("/backup/xtrabackup/", "data"), ("/backup/pgdump/", "schema"), ("/backup/binlog/", "log")]


def line_path(line: Column) -> Column:
    """The last space-separated token of a listing line, without trailing white space."""
    return F.element_at(F.split(F.regexp_replace(line, r"\s+$", ""), " ", -1), -1)


def listing_paths(listing: DataFrame) -> DataFrame:
    """Distinct paths named by listing lines (``path``)."""
    return listing.select(line_path(F.col("line")).alias("path")).distinct()


def name_time(name: Column) -> Column:
    """The ``D…_T…`` time in a file name; NULL unless it is a real date and time."""
    toks = F.split(name, "_", -1)
    d = F.try_element_at(toks, F.lit(-3))
    t = F.try_element_at(toks, F.lit(-2))
    dre = r"^D([0-9]{4})#([0-9]{2})#([0-9]{2})$"
    tre = r"^T([0-9]{2})#([0-9]{2})#([0-5][0-9])$"

    def part(col: Column, rx: str, i: int) -> Column:
        return F.regexp_extract(F.coalesce(col, F.lit("")), rx, i).try_cast("int")

    return F.try_make_timestamp_ntz(
        part(d, dre, 1), part(d, dre, 2), part(d, dre, 3), part(t, tre, 1), part(t, tre, 2), part(t, tre, 3)
    )


def path_kind(path: Column) -> Column:
    expr = None
    for prefix, kind in KIND_PREFIXES:
        expr = (F.when if expr is None else expr.when)(path.startswith(prefix), F.lit(kind))
    return expr


def catalog_from_paths(paths: DataFrame) -> DataFrame:
    """Catalog rows for ``.tgz`` and ``.lz4`` paths.

    Columns: path, kind, cluster, shard_name, file_ts, segment_no, valid.
    """
    p = F.col("path")
    name = F.element_at(F.split(p, "/", -1), -1)
    parts = F.split(p, "/", -1)
    kind = path_kind(p)
    seg = F.regexp_extract(name, r"(?:^|_)binlog\.([0-9]+)(?:_|$)", 1)
    ts = name_time(name)
    return paths.where(p.endswith(".tgz") | p.endswith(".lz4")).select(
        p.alias("path"),
        kind.alias("kind"),
        F.when(kind.isNotNull(), F.try_element_at(parts, F.lit(4))).alias("cluster"),
        F.when(kind.isNotNull(), F.try_element_at(parts, F.lit(5))).alias("shard_name"),
        ts.alias("file_ts"),
        F.when(kind == "log", F.when(seg != "", seg.try_cast("int"))).alias("segment_no"),
        ts.isNotNull().alias("valid"),
    )


def archive_catalog(listing: DataFrame) -> DataFrame:
    """Raw listing lines to a catalog of snapshots, schema dumps and log segments.

    Headers, folders, ``.index`` and ``.log`` files are dropped; entries with a
    bad time stay, with ``valid = false``.
    """
    return catalog_from_paths(listing_paths(listing))


def _shard_id(shard_name: Column) -> Column:
    digits = F.regexp_extract(shard_name, r"^shard_([0-9]+)$", 1)
    return F.when(digits != "", digits.try_cast("int"))


def data_snapshots(catalog: DataFrame) -> DataFrame:
    """Valid data snapshots: cluster, shard_id, snapshot_ts, path."""
    c = catalog.where((F.col("kind") == "data") & F.col("path").endswith(".tgz") & F.col("valid"))
    c = c.select("cluster", _shard_id(F.col("shard_name")).alias("shard_id"), F.col("file_ts").alias("snapshot_ts"), "path")
    return c.where(F.col("shard_id").isNotNull())


def log_segments(catalog: DataFrame) -> DataFrame:
    """Valid closed log segments: cluster, shard_id, segment_no, segment_ts, path."""
    c = catalog.where((F.col("kind") == "log") & F.col("path").endswith(".lz4") & F.col("valid"))
    c = c.select(
        "cluster", _shard_id(F.col("shard_name")).alias("shard_id"), "segment_no", F.col("file_ts").alias("segment_ts"), "path"
    )
    return c.where(F.col("shard_id").isNotNull() & F.col("segment_no").isNotNull())


def archive_usage_daily(listing: DataFrame) -> DataFrame:
    """Files and bytes archived per cluster, kind and upload day, from ``-`` file lines."""
    files = listing.where(F.col("line").startswith("-")).distinct()
    fields = F.split(F.regexp_replace(F.col("line"), r"\s+$", ""), " +", -1)
    path = F.element_at(fields, -1)
    kind = F.coalesce(path_kind(path), F.lit("other"))
    rows = files.select(
        F.when(kind != "other", F.try_element_at(F.split(path, "/", -1), F.lit(4))).alias("cluster"),
        kind.alias("kind"),
        F.try_to_date(F.try_element_at(fields, F.lit(6)), "yyyy-MM-dd").alias("upload_date"),
        F.try_element_at(fields, F.lit(5)).try_cast("long").alias("size"),
    )
    return rows.groupBy("cluster", "kind", "upload_date").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").cast("long").alias("bytes")
    )
