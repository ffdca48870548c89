"""The analytical questions against their result SQL and hand-built edge rows."""

from __future__ import annotations

import pytest
from table_rows import assert_same_rows, duck

from tripkit.plans import questions as q

CASES = [
    (q.run_short_trip_count, q.SHORT_TRIP_COUNT_SQL, False),
    (q.run_top_distance_days, q.TOP_DISTANCE_DAYS_SQL, True),
    (q.run_pickup_zone_revenue, q.PICKUP_ZONE_REVENUE_SQL, True),
    (q.run_tips_by_dropoff_zone, q.TIPS_BY_DROPOFF_ZONE_SQL, False),
    (q.run_green_year_count, q.GREEN_YEAR_COUNT_SQL, False),
]


@pytest.mark.parametrize("run,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_question_matches_sql(spark, request, folder_name, run, sql, ordered):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(run(spark, folder), duck(folder), sql, ordered=ordered)
