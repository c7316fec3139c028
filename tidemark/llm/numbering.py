"""Numbers for the rows of a distributed table, without a window over whole groups of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.bounded import small_side
from tidemark.session import cut_lineage


def numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with three new columns, all counted in the order of ``group``, then ``order``, nulls first:
    ``group_no``, the number of the row's group from 0; ``group_size``; ``place``, the row's number in its group from 0.

    Rows are sorted over all partitions, so a group of any size spans as many as it
    needs; what follows works on one row for each group and partition. Without
    ``group`` and ``order`` the rows keep their partitions and are all one group.
    """
    keys = [*group, *order]
    if keys:
        rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = cut_lineage(rows.withColumn("spot", F.monotonically_increasing_id()))
    part = F.shiftright("spot", 33)
    runs = rows.groupBy(*group, part.alias("part")).agg(F.min("spot").alias("first"), F.count("*").alias("n"))
    of_group = Window.partitionBy(*group)
    in_order = of_group.orderBy("part")
    runs = runs.withColumns({
        "before": F.sum("n").over(in_order) - F.col("n"),
        "group_size": F.sum("n").over(of_group),
        "opens": F.row_number().over(in_order) == 1,
    })
    opened = runs.groupBy("part").agg(F.count_if("opens").alias("opened"))
    opened = opened.select(F.col("part").alias("p"), (F.sum("opened").over(Window.orderBy("part")) - F.col("opened")).alias("earlier"))
    runs = runs.join(F.broadcast(opened), F.col("part") == F.col("p"))
    here = F.count_if("opens").over(Window.partitionBy("part").orderBy("first"))
    runs = runs.withColumn("group_no", F.when(F.col("opens"), F.col("earlier") + here - 1))
    runs = runs.withColumn("group_no", F.max("group_no").over(of_group))
    runs = runs.select("part", "first", "before", "group_size", "group_no", *[F.col(c).alias(f"run_{c}") for c in group])
    same = part == F.col("part")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"run_{c}"))
    place = F.col("before") + F.col("spot") - F.col("first")
    return rows.join(small_side(runs), same).select(*[c for c in rows.columns if c != "spot"], "group_no", "group_size", place.alias("place"))
