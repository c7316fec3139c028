"""A change log whose segments were written under different schemas.

Servers are upgraded while they log, so one replay may cross several schemas. Every
segment is stored in the schema it was written in, and a list of segments names it. A replay
resolves each schema once: added columns that may be null are taken on, anything else refuses the
segments that have it, and their shards stop before the first of them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.bounded import found_once
from tidemark.operators import changelog as cl
from tidemark.sources.tables import CHANGES

SEGMENT = ["shard_id", "log_file_idx"]
SEGMENTS = "shard_id int, log_file_idx int, folder string, schema_json string"


def store_segments(changes: DataFrame, root: str) -> None:
    """Add whole segments, all in the schema of ``changes``, to the log under ``root``; they count once they are listed."""
    folder = f"{root}/log/batch={uuid.uuid4().hex}"
    changes.write.mode("errorifexists").parquet(folder)  # replays read whole batches, so segments need no folders of their own
    stored = changes.sparkSession.read.schema(changes.schema).parquet(folder).select(*SEGMENT).distinct()
    listed = stored.select(*SEGMENT, F.lit(folder).alias("folder"), F.lit(changes.schema.json()).alias("schema_json"))
    listed.write.mode("append").parquet(f"{root}/segments")


def difference(found: T.StructType, known: T.StructType) -> str | None:
    """Why a segment written as ``found`` cannot be replayed where ``known`` is expected; None if it can."""
    types = {field.name: field.dataType for field in found}
    for field in known:
        if field.name in types and types[field.name] != field.dataType:
            return f"{field.name} is {types[field.name].simpleString()}, not {field.dataType.simpleString()}"
        if field.name not in types and field.name in CHANGES.names:
            return f"{field.name} is missing"
    strict = [field.name for field in found if field.name not in known.names and not field.nullable]
    return f"{strict[0]} is new and may not be null" if strict else None


def replayable_log(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The changes that can be replayed, with every added column, and the refused segments: shard_id, log_file_idx and reason.

    Of two schemas that add a column in different types, the one first in use counts.
    """
    segments = spark.read.schema(SEGMENTS).parquet(f"{root}/segments")
    schemas = segments.groupBy("schema_json").agg(F.min("log_file_idx").alias("first"), F.collect_set("folder").alias("folders"))
    known, reasons, log = T.StructType(list(CHANGES)), [], spark.createDataFrame([], CHANGES)
    for row in schemas.orderBy("first", "schema_json").collect():
        schema = T.StructType.fromJson(json.loads(row.schema_json))
        reason = difference(schema, known)
        reasons.append((row.schema_json, reason))
        if reason is None:
            known = T.StructType([*known, *(field for field in schema if field.name not in known.names)])
            part = spark.read.schema(schema).option("basePath", f"{root}/log").parquet(*sorted(row.folders))
            log = log.unionByName(part.select(*schema.names), allowMissingColumns=True)
    reasons = spark.createDataFrame(reasons, "schema_json string, reason string").where("reason IS NOT NULL")
    refused = segments.join(F.broadcast(reasons), "schema_json").select(*SEGMENT, "reason").distinct()
    ends = found_once(refused.groupBy("shard_id").agg(F.min("log_file_idx").alias("end")))
    log = log.join(ends, "shard_id", "left").where(F.col("end").isNull() | (F.col("log_file_idx") < F.col("end")))
    return log.select(*known.names), refused


def replay_log(base: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """``base`` with the log under ``root`` applied, and the refused segments.

    Added columns are NULL in rows that no change touched and where the last change's segment lacks them.
    """
    log, refused = replayable_log(base.sparkSession, root)
    return cl.apply_changes(base, log, [c for c in log.columns if c not in CHANGES.names]), refused
