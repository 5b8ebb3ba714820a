"""Random inputs against brute force: numbering, running maxima and first-per-key."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lotwise.operators import keep_first, number_rows, running_max_before

keys = st.lists(
    st.one_of(st.integers(0, 50), st.integers(10**9, 10**9 + 2_000), st.integers(-(10**12), 10**12)),
    min_size=1,
    max_size=300,
    unique=True,
)
values = st.one_of(st.none(), st.integers(-5, 5))
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(keys=keys, partitions=st.integers(1, 6), data=st.data())
def test_numbering_and_running_max(spark, keys, partitions, data):
    vals = data.draw(st.lists(values, min_size=len(keys), max_size=len(keys)))
    df = spark.createDataFrame(list(zip(keys, vals)), "pos long, v long").repartition(partitions)
    options = {"rows_per_bucket": 40, "min_rows_per_bucket": 10}
    ids = {r.pos: r.id for r in number_rows(df, "pos", **options).collect()}
    assert ids == {k: i + 1 for i, k in enumerate(sorted(keys))}
    fronts = {r.pos: r.front for r in running_max_before(df, "pos", "v", "front", **options).collect()}
    front = None
    for k, v in sorted(zip(keys, vals)):
        assert fronts[k] == front
        if v is not None and (front is None or v > front):
            front = v


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]), st.integers(0, 10_000)), min_size=1, max_size=200, unique_by=lambda t: t[1]))
def test_keep_first(spark, rows):
    df = spark.createDataFrame([(k, pos, f"p{pos}") for k, pos in rows], "k string, pos long, payload string").repartition(3)
    got = {r.k: (r.pos, r.payload) for r in keep_first(df, ["k"], "pos").collect()}
    expected = {}
    for k, pos in sorted(rows, key=lambda t: t[1]):
        expected.setdefault(k, (pos, f"p{pos}"))
    assert got == expected
