"""Replica (catch-up channel) status predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The applier's state text once it has read all of its relay log.
DRAINED_STATE = "Slave has read all relay log; waiting for more updates"


def drained(sql_running: Column | str = "slave_sql_running", state: Column | str = "slave_sql_running_state") -> Column:
    """True when the applier runs and has drained its relay log; NULL or any
    other text, lower case or a trailing space included, counts as false."""
    sql_running = F.col(sql_running) if isinstance(sql_running, str) else sql_running
    state = F.col(state) if isinstance(state, str) else state
    return F.coalesce((sql_running == "Yes") & (state == DRAINED_STATE), F.lit(False))
