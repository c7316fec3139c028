"""Log positions recorded next to snapshots and dumps.

* ``…/<snapshot name>/xtrabackup_binlog_info``: ``file<TAB>pos<TAB>gtid-set``,
  where ``pos`` is the next position to read and the set lists ``uuid:a-b`` or
  ``uuid:n`` entries separated by commas (and line breaks).
* ``/…/job_<id>/metadata``: a dump's ``Log:``, ``Pos:`` and ``GTID:`` lines.

Files are small and whole; each is parsed by built-in expressions, one row per
file, so the parsing runs in the scan's tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.logpos import binlog_number

INFO_SUFFIX = "/xtrabackup_binlog_info"


def _strip(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def gtid_entries(gtid_set: Column) -> Column:
    """Non-empty, trimmed entries of a comma-separated GTID set."""
    items = F.transform(F.split(F.coalesce(gtid_set, F.lit("")), ",", -1), lambda x: _strip(x))
    return F.filter(items, lambda x: x != "")


def entry_uuid(entry: Column) -> Column:
    """The uuid of a well-formed entry, else NULL."""
    return F.when(entry_valid(entry), F.substring_index(entry, ":", 1))


def entry_upper(entry: Column) -> Column:
    """The upper bound of ``uuid:a-b`` (b) or ``uuid:n`` (n); NULL if malformed."""
    return F.when(entry.rlike("^[^:]*:([0-9]+-)?[0-9]+$"), F.regexp_extract(entry, "[0-9]+$", 0).try_cast("long"))


def entry_valid(entry: Column) -> Column:
    return entry_upper(entry).isNotNull()


def binlog_info(files: DataFrame) -> DataFrame:
    """One row per ``xtrabackup_binlog_info`` file.

    Columns: path, snapshot_path (the ``.tgz`` it belongs to), shard_id,
    file_idx, pos, gtid_set (trimmed text after the second tab), entries.
    """
    f = files.where(F.col("path").endswith(INFO_SUFFIX))
    fields = F.split(F.col("text"), "\t", 3)
    shard = F.regexp_extract(F.col("path"), r"/shard_([0-9]+)/", 1)
    gset = _strip(F.try_element_at(fields, F.lit(3)))
    return f.select(
        "path",
        F.concat(F.regexp_replace(F.col("path"), INFO_SUFFIX + "$", ""), F.lit(".tgz")).alias("snapshot_path"),
        F.when(shard != "", shard.try_cast("int")).alias("shard_id"),
        binlog_number(F.try_element_at(fields, F.lit(1))).alias("file_idx"),
        _strip(F.try_element_at(fields, F.lit(2))).try_cast("long").alias("pos"),
        gset.alias("gtid_set"),
        gtid_entries(gset).alias("entries"),
    )


def gtid_positions(files: DataFrame) -> DataFrame:
    """One row per GTID-set entry of each snapshot's binlog_info, with its upper bound.

    Malformed entries (not exactly one colon, or a non-integer bound) have
    ``valid = false`` and NULL uuid and bound. An empty set gives one row with
    a NULL entry.
    """
    info = binlog_info(files)
    exploded = info.select("path", F.size("entries").alias("n"), F.posexplode_outer("entries").alias("pos", "entry"))
    e = F.col("entry")
    return exploded.select(
        "path",
        F.coalesce(F.col("pos") + 1, F.lit(1)).cast("int").alias("entry_no"),
        e.alias("entry"),
        entry_uuid(e).alias("gtid_uuid"),
        entry_upper(e).alias("upper_seq"),
        ((F.col("pos") + 1 == F.col("n")) | (F.col("n") == 0)).alias("is_last"),
        F.coalesce(entry_valid(e), F.lit(False)).alias("valid"),
    )


def _first_line_value(text: Column, label: str) -> Column:
    return F.regexp_extract(text, label + r"([^\r\n]*)", 1)


def dump_positions(files: DataFrame) -> DataFrame:
    """Source log file, offset and GTID set at which each dump started.

    The first ``Log: ``, ``Pos: `` and ``GTID:`` lines win; a later section that
    repeats the labels is ignored.
    """
    m = files.where(F.col("path").endswith("/metadata"))
    text = F.col("text")
    job = F.regexp_extract(F.col("path"), r"/job_([0-9]+)/", 1)
    has_log = text.contains("Log: ")
    has_gtid = text.contains("GTID:")
    return m.select(
        "path",
        F.when(job != "", job.try_cast("long")).alias("job_id"),
        F.when(has_log, _strip(_first_line_value(text, "Log: "))).alias("log_file"),
        _strip(_first_line_value(text, "Pos: ")).try_cast("long").alias("log_pos"),
        F.when(has_gtid, _strip(_first_line_value(text, "GTID:"))).alias("gtid"),
    )
