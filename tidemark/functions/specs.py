"""Table specs ``db.schema.table`` as used by move jobs and log filters.

A table of database ``db`` and schema ``schema`` is stored on a shard in the
database ``db_$$_schema``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Separator between database and schema in a shard's database name.
DB_SCHEMA_SEP = "_$$_"


def shard_db_name(db: Column, schema: Column) -> Column:
    """The shard-side database name of ``db.schema``."""
    return F.concat(db, F.lit(DB_SCHEMA_SEP), schema)


def explode_specs(df: DataFrame, list_col: str, keep: list[str]) -> DataFrame:
    """One row per item of a comma-separated spec list, untrimmed.

    Adds ``item_no`` (from 1), ``item``, ``spec_db``, ``spec_schema``,
    ``spec_table``, ``db_name`` and ``table_name`` (NULL unless the item has
    exactly three dot-separated parts) and ``three_parts``.
    """
    items = df.select(*keep, F.posexplode(F.split(F.col(list_col), ",", -1)).alias("pos", "item"))
    parts = F.split(F.col("item"), r"\.", -1)
    three = F.size(parts) == 3
    return items.select(
        *keep,
        (F.col("pos") + 1).cast("int").alias("item_no"),
        "item",
        three.alias("three_parts"),
        F.when(three, parts[0]).alias("spec_db"),
        F.when(three, parts[1]).alias("spec_schema"),
        F.when(three, parts[2]).alias("spec_table"),
    ).withColumn("db_name", shard_db_name(F.col("spec_db"), F.col("spec_schema"))).withColumn(
        "table_name", F.col("spec_table")
    )
