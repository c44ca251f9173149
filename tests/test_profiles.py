"""Tests that compare approximate data profiles with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import array

from tests.comparison import connect, to_sorted_rows
from wardflow.definitions import get_reference_sql
from wardflow.quality import jobs, profiles

EXACT_REACH_SQL = """
SELECT itemid, period, count(*), count(DISTINCT icustay_id), count(DISTINCT subject_id)
FROM (SELECT *, unnest([strftime(charttime, '%Y-%m'), 'all']) AS period FROM chartevents)
WHERE coalesce(error, 0) <> 1 AND charttime IS NOT NULL AND icustay_id IS NOT NULL
GROUP BY ALL ORDER BY ALL
"""


@pytest.fixture(params=["sample", "awkward", "empty"])
def source(request, samples):
    if request.param == "sample":
        return str(samples / "sf0.01")
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, source):
    finite_sql = (
        f"SELECT * FROM ({get_reference_sql('chart_events')}) WHERE isfinite(value)"
    )
    sql = f"SELECT itemid, list_sort(list(value)) FROM ({finite_sql}) GROUP BY itemid"
    values_by_item = dict(connect(source).sql(sql).fetchall())
    rows = to_sorted_rows(jobs.approx_item_quantiles(spark, source))
    assert [row[0] for row in rows] == sorted(values_by_item)
    for itemid, count, min_value, max_value, *quantiles in rows:
        values = values_by_item[itemid]
        tolerance = 0.001 * count + 1
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for prob, quantile in zip(profiles.QUANTILES.values(), quantiles, strict=True):
            min_rank = bisect_left(values, quantile) + 1
            max_rank = bisect_right(values, quantile)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= prob * count <= max_rank + tolerance
            )


def test_item_coverage_has_exact_row_counts_and_approx_distinct_counts(spark, source):
    exact_rows = connect(source).sql(EXACT_REACH_SQL).fetchall()
    for row, expected in zip(
        to_sorted_rows(jobs.approx_item_reach(spark, source)), exact_rows, strict=True
    ):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_item_coverage_sketch_is_within_tolerance_at_high_cardinality(spark):
    df = spark.range(600_000).selectExpr(
        "1L AS itemid",
        "0 AS error",
        "id % 300000 AS icustay_id",
        "id % 100000 AS subject_id",
        "timestamp_seconds(if(id < 300000, 0, 86400 * 31)) AS charttime",
    )
    coverage = to_sorted_rows(
        profiles.estimate_item_coverage(df).select(
            "period", array("stay_estimate", "subject_estimate")
        )
    )
    assert dict(coverage) == dict.fromkeys(
        ["1970-01", "1970-02", "all"], pytest.approx((300_000, 100_000), rel=0.03)
    )
