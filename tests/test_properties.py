"""Property tests: metrics equal brute force on generated tables and do not depend on partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skyforge.operators import cleaning, joins, metrics
from tests.test_metrics import brute_auc

rows_strategy = st.lists(
    st.tuples(st.one_of(st.none(), st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.75, 1.0, -2.0])),
              st.sampled_from([0.0, 1.0]), st.sampled_from([0.0, 1.0])),
    min_size=1, max_size=40)

SCHEMA = "score double, label double, prediction double"
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(rows=rows_strategy)
def test_auc_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = metrics.auc(df).collect()
    want = brute_auc([(s, lab) for s, lab, _ in rows if s is not None])
    if not got:
        assert all(s is None for s, _, _ in rows)
        return
    if want is None:
        assert got[0].auc is None
    else:
        assert abs(got[0].auc - want) < 1e-12


@SLOW
@given(rows=rows_strategy, parts=st.integers(min_value=1, max_value=9))
def test_confusion_and_accuracy_do_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA)
    moved = df.repartition(parts)
    assert sorted(map(tuple, metrics.confusion_matrix(df).collect())) == \
        sorted(map(tuple, metrics.confusion_matrix(moved).collect()))
    cells = metrics.confusion_matrix(moved).collect()
    assert sum(r.n for r in cells) == len(rows)
    assert metrics.accuracy(moved).first().n_correct == sum(1 for _, lab, p in rows if lab == p)


@SLOW
@given(values=st.lists(st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=32),
                                  st.just(-999.0)), min_size=1, max_size=30))
def test_cleaning_is_idempotent_and_exact(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, x double")
    once = cleaning.drop_sentinel(cleaning.drop_missing(df), -999)
    twice = cleaning.drop_sentinel(cleaning.drop_missing(once), -999)
    kept = sorted(r.id for r in once.collect())
    assert kept == sorted(r.id for r in twice.collect())
    assert kept == [i for i, v in enumerate(values) if v is not None and v == v and v != -999.0]


@SLOW
@given(keys=st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"])), min_size=1, max_size=60),
       right_keys=st.lists(st.sampled_from(["a", "b", "e"]), min_size=0, max_size=5, unique=True),
       share=st.sampled_from([1, 4, 20]), how=st.sampled_from(["left", "inner"]))
def test_skew_aware_join_equals_plain_join(spark, keys, right_keys, share, how):
    left = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id long, key string")
    right = spark.createDataFrame([(k, n) for n, k in enumerate(right_keys)], "rkey string, v long")
    salted = joins.skew_aware_join(left, right, "key", "rkey", how, rows_per_task=share, salt_source="id")
    plain = left.join(right, left.key == right.rkey, how)
    cols = ["id", "key", "rkey", "v"]
    assert sorted(map(tuple, salted.select(*cols).collect()), key=str) == \
        sorted(map(tuple, plain.select(*cols).collect()), key=str)
