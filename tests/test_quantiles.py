"""The two-pass exact median equals the interpolated median of all values (made-up values)."""

import random
import statistics

from hypothesis import given, settings
from hypothesis import strategies as st

from gigspark.functions.quantiles import exact_median


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.floats(0, 50, allow_nan=False), st.integers(1, 3)),
                min_size=1, max_size=30))
def test_exact_median_matches_statistics(spark, rows):
    df = spark.createDataFrame(rows, "k string, v double, w int")
    got = {r.k: r.median for r in exact_median(df, ["k"], "v", weight="w").collect()}
    for k in {r[0] for r in rows}:
        vals = [v for kk, v, w in rows if kk == k for _ in range(w)]
        assert abs(got[k] - statistics.median(vals)) < 1e-9


def test_exact_median_many_values_one_bin(spark):
    random.seed(7)
    vals = [round(random.uniform(10, 10.009), 6) for _ in range(1001)] + [3.0, 99.0]
    df = spark.createDataFrame([("z", v) for v in vals], "k string, v double")
    assert exact_median(df, ["k"], "v").collect()[0].median == statistics.median(vals)
