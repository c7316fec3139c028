"""Broadcasting only what has been measured.

Small lookup tables (one row per shard, per snapshot or per move) are measured
first and broadcast only when their rows and bytes are within bounds; otherwise the join
stays a shuffle join. Joining a per-shard table by shuffle would send each
whole shard to one task -- and one shard may hold a third of the log -- so a
measured broadcast is also the skew defence.

The table is not cached: caches outlive the job that made them and every later
plan is matched against them. It is computed once to be measured and once to be
broadcast, so a table that takes a scan of the log to make is first written to the
checkpoint folder (:func:`found_once`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import cut_lineage

#: Largest row count and size broadcast to every task.
BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 128 << 20


def row_bytes(schema: T.StructType):
    """About how many bytes a row takes: the length of texts, the length as JSON of nested values, 8 for others."""
    total = F.lit(8 * len(schema))
    for field in schema:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            total += F.coalesce(F.octet_length(F.col(f"`{field.name}`")), F.lit(0))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            total += F.coalesce(F.octet_length(F.to_json(F.struct(f"`{field.name}`"))), F.lit(0))
    return total


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows and about ``max_bytes`` bytes; otherwise unchanged."""
    size = df.select(row_bytes(df.schema).cast("long").alias("b")).limit(max_rows + 1).agg(F.count("*"), F.sum("b")).first()
    return F.broadcast(df) if size[0] <= max_rows and (size[1] or 0) <= max_bytes else df


def found_once(df: DataFrame) -> DataFrame:
    """:func:`small_side` of a table that is costly to find: what it reads is read once."""
    return small_side(cut_lineage(df))
