"""Versioned Parquet tables: write a complete new version, then its manifest.

Plain Parquet has no multi-file commit, and a job must not overwrite its own
input. A table is a folder of version folders ``v000001-<id>``, ``v000002-<id>``,
... and a ``_manifests`` folder holding one small JSON record per finished
version. Readers follow the newest manifest only, so a version whose write
failed half-way is never referenced, and the previous contents stay readable
until the new ones are complete. One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MANIFEST = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("schema_json", T.StringType()),
        T.StructField("partition_by", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("committed_at", T.StringType()),
    ]
)


def manifests(spark: SparkSession, table_root: str) -> DataFrame:
    """All committed manifest records of a versioned table (empty if none)."""
    try:
        return spark.read.schema(MANIFEST).option("recursiveFileLookup", "true").json(f"{table_root}/_manifests")
    except AnalysisException:
        return spark.createDataFrame([], MANIFEST)


def current_manifest(spark: SparkSession, table_root: str):
    """The newest manifest record as a Row, or None."""
    rows = manifests(spark, table_root).orderBy("version", ascending=False).limit(1).collect()
    return rows[0] if rows else None


def publish(df: DataFrame, table_root: str, partition_by: list[str] | None = None, note: str = "") -> int:
    """Write ``df`` as the next version of the table at ``table_root``; return the version.

    The data folder is written in full first (failing if it already exists);
    only then is the manifest written, which makes the version visible.
    """
    spark = df.sparkSession
    head = current_manifest(spark, table_root)
    version = (head.version if head else 0) + 1
    path = f"{table_root}/v{version:06d}-{uuid.uuid4().hex}"
    if partition_by:  # files follow the size of each folder, not the number of tasks; a large folder is shared by several
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    count = spark.read.parquet(path).count()
    record = (
        version,
        path,
        count,
        df.schema.json(),
        json.dumps(partition_by or []),
        note,
        dt.datetime.now(dt.timezone.utc).isoformat(),
    )
    spark.createDataFrame([record], MANIFEST).coalesce(1).write.mode("errorifexists").json(
        f"{table_root}/_manifests/v{version:06d}"
    )
    return version


def read_current(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest published version, read with the schema stored in its manifest."""
    head = current_manifest(spark, table_root)
    if head is None:
        raise FileNotFoundError(f"no published version under {table_root}")
    schema = T.StructType.fromJson(json.loads(head.schema_json))
    reader = spark.read.schema(schema)
    if json.loads(head.partition_by):
        reader = reader.option("basePath", head.path)
    return reader.parquet(head.path).select(*schema.fieldNames())


def publish_set(tables: dict[str, DataFrame], root: str, note: str = "") -> int:
    """Publish several tables as one version: each is written in full, then a
    single manifest naming all of them makes the version visible at once."""
    if not tables:
        raise ValueError("nothing to publish")
    spark = next(iter(tables.values())).sparkSession
    head = current_manifest(spark, root)
    version = (head.version if head else 0) + 1
    paths = {}
    for name, df in tables.items():
        path = f"{root}/{name}/v{version:06d}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    record = (
        version, json.dumps(paths), None, json.dumps({n: df.schema.json() for n, df in tables.items()}), "[]", note,
        dt.datetime.now(dt.timezone.utc).isoformat(),
    )
    spark.createDataFrame([record], MANIFEST).coalesce(1).write.mode("errorifexists").json(f"{root}/_manifests/v{version:06d}")
    return version


def read_set_member(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the newest version published with :func:`publish_set`."""
    head = current_manifest(spark, root)
    if head is None:
        raise FileNotFoundError(f"no published version under {root}")
    schema = T.StructType.fromJson(json.loads(json.loads(head.schema_json)[name]))
    return spark.read.schema(schema).parquet(json.loads(head.path)[name])
