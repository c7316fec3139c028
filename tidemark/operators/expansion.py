"""Which tables to move when a cluster gets a new shard."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.logpos import POSITION

PLAN = "cluster string, step int, src_shard_id int, db_name string, table_name string, changes long, src_load long, new_load long"


def chosen_moves(loads: dict[int, int], tables: Iterable[tuple[int, str, str, int]]) -> Iterator[tuple[int, str, str, int, int, int]]:
    """Tables to move to an empty shard, one at a time from the shard with the greatest load, the heaviest that still helps.

    ``tables`` are those that can move: shard, database, table and weight. Ties go to the least
    shard and name. A shard's lead over the new one only shrinks, so a table too heavy once stays so.
    """
    loads, new, waiting = dict(loads), 0, {}
    for shard, db, table, weight in sorted(tables, key=lambda t: (-t[3], t[1].encode(), t[2].encode()), reverse=True):
        waiting.setdefault(shard, []).append((db, table, weight))
    while loads:
        shard = min(loads, key=lambda s: (-loads[s], s))
        left = waiting.get(shard, [])
        while left and left[-1][2] >= loads[shard] - new:
            left.pop()
        if not left:
            return
        db, table, weight = left.pop()
        loads[shard] -= weight
        new += weight
        yield shard, db, table, weight, loads[shard], new


def expansion_plan(changes: DataFrame) -> DataFrame:
    """The moves that even out each cluster's change load when one empty shard is added, in order.

    A table's weight is its number of distinct changes; tables spread over several shards stay. The log is
    reduced to one row for each shard and table before one task per cluster chooses.
    """
    table = ["cluster", "shard_id", "db_name", "table_name"]
    weights = changes.dropDuplicates(POSITION).groupBy(*table).agg(F.count("*").alias("weight"))

    def plan(tables: pd.DataFrame) -> pd.DataFrame:
        loads = tables.groupby("shard_id")["weight"].sum().to_dict()
        movable = tables[~tables.duplicated(["db_name", "table_name"], keep=False)]
        moves = chosen_moves(loads, movable[["shard_id", "db_name", "table_name", "weight"]].itertuples(index=False, name=None))
        rows = [(tables["cluster"].iloc[0], step, *move) for step, move in enumerate(moves, 1)]
        return pd.DataFrame(rows, columns=[c.split()[0] for c in PLAN.split(", ")])

    return weights.groupBy("cluster").applyInPandas(plan, PLAN)
