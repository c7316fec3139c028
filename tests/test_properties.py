"""Properties of log replay against a small sequential model, on generated logs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators import changelog as cl
from tests.builders import change, changes_df, row, rows_df


def model(base, changes):
    """Apply changes one by one in log order, as a replica would."""
    state = {(b[1], b[4]): (b[5], b[6], b[7]) for b in base}
    for c in sorted(changes, key=lambda c: (c[1], c[4], c[5])):
        k = (c[1], c[11])
        if c[10] == "D":
            state.pop(k, None)
        else:
            state[k] = (c[12], c[13], c[14])
    return state


def spark_state(df):
    return {(r.shard_id, r.row_key): (r.status, r.amount_cents, r.note) for r in df.collect()}


logs = st.lists(
    st.tuples(st.integers(1, 2), st.integers(1, 3), st.integers(1, 40), st.sampled_from("IUD"), st.integers(1, 5),
              st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-5, 5))),
    min_size=1, max_size=25,
    unique_by=lambda t: (t[0], t[1], t[2]),
)
bases = st.lists(st.tuples(st.integers(1, 2), st.integers(1, 5)), max_size=6, unique=True)


def build(items):
    return [change(s, f, p, op, k, status=v, amount=a) for s, f, p, op, k, v, a in items]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(items=logs, base_keys=bases, split=st.integers(0, 25))
def test_replay_matches_the_model_for_any_split_and_start(spark, items, base_keys, split):
    base = [row(s, k) for s, k in base_keys]
    changes = build(items)
    want = model(base, changes)
    bdf = rows_df(spark, base)
    assert spark_state(cl.apply_changes(bdf, changes_df(spark, changes))) == want
    # replaying twice changes nothing
    assert spark_state(cl.apply_changes(bdf, changes_df(spark, changes + changes))) == want
    # replay from an intermediate snapshot equals replay from the start
    ordered = sorted(changes, key=lambda c: (c[1], c[4], c[5]))
    head, tail = ordered[:split], ordered[split:]
    snapshot = cl.apply_changes(bdf, changes_df(spark, head))
    assert spark_state(cl.apply_changes(snapshot, changes_df(spark, tail))) == want
    # applying batches' last changes in reverse arrival order gives the same table
    lasts = [cl.last_change(changes_df(spark, part)) for part in (tail, head) if part]
    if lasts:
        folded = lasts[0] if len(lasts) == 1 else lasts[0].unionByName(lasts[1])
        from pyspark.sql import functions as F

        from tidemark.functions.logpos import IMAGE, ROW_KEY

        merged = folded.groupBy(*ROW_KEY).agg(
            F.max_by(F.struct("cluster", "op", *IMAGE), "last_pos").alias("v"), F.max("last_pos").alias("last_pos")
        ).select(*ROW_KEY, "v.*", "last_pos")
        assert spark_state(cl.apply_last(bdf, merged)) == want
