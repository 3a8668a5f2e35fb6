"""Property tests: the scale-out operators agree with brute force on random
inputs, ties, nulls and negative keys included."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyhouse.operators.ranking import assign_identity, count_beyond

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(-5, 5))),
                  min_size=1, max_size=40)


@SETTINGS
@given(rows=values, direction=st.sampled_from(["below", "above"]), buckets=st.integers(1, 5))
def test_count_beyond(spark, rows, direction, buckets):
    df = spark.createDataFrame(rows, "g string, v long")
    got = [(r["g"], r["v"], r["n_beyond"]) for r in count_beyond(df, "v", ["g"], direction, buckets=buckets).collect()]
    want = []
    for g, v in rows:
        if v is None:
            want.append((g, v, None))
            continue
        others = [w for h, w in rows if h == g and w is not None]
        want.append((g, v, sum(1 for w in others if (w < v if direction == "below" else w > v))))
    key = lambda t: (t[0], t[1] is None, t[1] or 0, t[2] or 0)
    assert sorted(got, key=key) == sorted(want, key=key)


@SETTINGS
@given(keys=st.lists(st.integers(-10_000, 10_000), min_size=1, max_size=60, unique=True),
       start=st.integers(-3, 3), step=st.integers(1, 4), parts=st.integers(1, 6))
def test_assign_identity(spark, keys, start, step, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
    got = {r["k"]: r["line_no"] for r in assign_identity(df, ["k"], start, step).collect()}
    assert got == {k: start + i * step for i, k in enumerate(sorted(keys))}
