"""Log positions, row keys and cuts.

Within a shard a change's place in the log is ``(log_file_idx, log_pos)``,
compared as numbers, so segment 1000000 follows 999999. Positions compare only
within one shard; ``shard_id`` is unique across clusters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Identity of one change: copies shipped twice share it.
POSITION = ["shard_id", "log_file_idx", "log_pos"]
#: Identity of one row of one table on one shard.
ROW_KEY = ["shard_id", "db_name", "table_name", "row_key"]
#: The after-image carried by I and U changes.
IMAGE = ["status", "amount_cents", "note"]
#: Columns of a change record, in order.
CHANGE_COLUMNS = [
    "cluster", "shard_id", "db_name", "table_name", "log_file_idx", "log_pos", "gtid_uuid", "gtid_seq",
    "txn_id", "log_ts", "op", "row_key", "status", "amount_cents", "note",
]
#: Columns of a table row, in order.
ROW_COLUMNS = ["cluster", "shard_id", "db_name", "table_name", "row_key", "status", "amount_cents", "note"]


def position(file_col: str = "log_file_idx", pos_col: str = "log_pos") -> Column:
    """A change's position as an orderable struct ``(file, pos)``."""
    return F.struct(F.col(file_col).alias("f"), F.col(pos_col).alias("p"))


def before(cut: Column, file_col: str = "log_file_idx", pos_col: str = "log_pos") -> Column:
    """True for changes strictly before ``cut`` (a position struct); a NULL cut keeps all."""
    return cut.isNull() | (position(file_col, pos_col) < cut)


def at_or_after(start_file: Column, start_pos: Column) -> Column:
    """True for changes at or after the position ``(start_file, start_pos)``."""
    return position() >= F.struct(start_file.alias("f"), start_pos.alias("p"))


def binlog_number(name: Column) -> Column:
    """The number in a log file name such as ``binlog.000123``; NULL if there is none."""
    digits = F.regexp_extract(F.trim(name), r"^binlog\.([0-9]+)$", 1)
    return F.when(digits != "", digits.try_cast("int"))
