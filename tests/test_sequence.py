from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from candlewick.operators.sequence import (BLOCK, CONTEXT, blocked_frames, carry_last_non_null,
                                           dense_position, join_small)

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["A", "B", None]), st.integers(0, 500),
              st.one_of(st.none(), st.floats(-5, 5, allow_nan=False))),
    min_size=1, max_size=60)


def frame(spark, rows):
    data = [(k, t, i, v) for i, (k, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, "k string, t bigint, id bigint, v double")


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, width=st.integers(1, 200))
def test_dense_position_matches_python(spark, rows, width):
    df = frame(spark, rows)
    got = {r.id: r.pos for r in dense_position(df, ["k"], ["t", "id"], F.floor(F.col("t") / width)).collect()}
    want = {}
    for key in {k for k, _, _ in rows}:
        members = sorted((t, i) for i, (k, t, _) in enumerate(rows) if k == key)
        for p, (_, i) in enumerate(members):
            want[i] = p
    assert got == want


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, block=st.integers(4, 9))
def test_blocked_windows_equal_plain_windows(spark, rows, block):
    df = dense_position(frame(spark, rows), ["k"], ["t", "id"], F.floor(F.col("t") / 50))
    plain = Window.partitionBy("k").orderBy("pos")
    want = df.select("id", F.lag("v", 3).over(plain).alias("lag3"), F.lead("v", 2).over(plain).alias("lead2"),
                     F.last("v", ignorenulls=True).over(plain.rowsBetween(Window.unboundedPreceding, 0))
                     .alias("filled"))
    framed = blocked_frames(df, "pos", block, before=3, after=2)
    carry = carry_last_non_null(df, ["k"], "pos", "v", block, 3, "_carry")
    framed = join_small(framed, carry, ["k", BLOCK])
    w = Window.partitionBy("k", BLOCK).orderBy("pos")
    got = framed.select(
        "id", CONTEXT, F.lag("v", 3).over(w).alias("lag3"), F.lead("v", 2).over(w).alias("lead2"),
        F.coalesce(F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)),
                   F.col("_carry")).alias("filled")).where(~F.col(CONTEXT)).drop(CONTEXT)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
