"""Property tests: duplicate detection and layout agreement against brute-force multisets."""

from __future__ import annotations

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripkit.operators.checks import duplicate_rows
from tripkit.plans.layouts import layout_agreement

SCHEMA = "a int, b double, c string"

values_a = st.one_of(st.none(), st.integers(min_value=-2, max_value=2))
values_b = st.one_of(st.none(), st.sampled_from([0.0, -0.0, 1.5, float("nan"), 2.25]))
values_c = st.one_of(st.none(), st.sampled_from(["", "x", "y", "N/A"]))
rows = st.lists(st.tuples(values_a, values_b, values_c), min_size=0, max_size=40)

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def canonical(row):
    """Row equality as grouping sees it: NaN equals NaN, -0.0 equals 0.0."""
    out = []
    for v in row:
        if isinstance(v, float) and math.isnan(v):
            out.append("NaN")
        elif isinstance(v, float) and v == 0.0:
            out.append(0.0)
        else:
            out.append(v)
    return tuple(out)


@SLOW
@given(rows)
def test_duplicate_rows_equal_brute_force(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    got = Counter()
    for r in duplicate_rows(df).collect():
        got[canonical(tuple(r)[:3])] = r["occurrences"]
    counts = Counter(canonical(r) for r in data)
    assert got == Counter({k: n for k, n in counts.items() if n > 1})


@SLOW
@given(rows, rows, st.booleans())
def test_layout_agreement_is_multiset_equality(spark, first, extra, same):
    second = list(reversed(first)) if same else list(first) + extra
    got = {
        r["layout"]: (r["rows"], r["matches"])
        for r in layout_agreement(
            {"external": spark.createDataFrame(first, SCHEMA), "plain": spark.createDataFrame(second, SCHEMA)}
        ).collect()
    }
    equal = Counter(canonical(r) for r in first) == Counter(canonical(r) for r in second)
    assert got == {"external": (len(first), True), "plain": (len(second), equal)}
