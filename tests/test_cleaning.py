"""Test range resolution, outlier imputation, outlier sampling and derived ranges."""

import random
from collections import Counter
from fractions import Fraction
from math import inf, nan
from statistics import mean, pstdev

import pytest

from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.deliveries import ITEMS, RANGES, at
from tests.frames import create_df
from wardflow import schemas
from wardflow.cleaning import outliers, proposals, ranges

VALUE_SCHEMA = "itemid long, value double"
READING_SCHEMA = (
    "row_id long, icustay_id long, itemid long, charttime timestamp, value double"
)


@pytest.fixture
def dictionary(spark):
    return create_df(spark, schemas.ITEMS, ITEMS), create_df(
        spark, schemas.RANGES, RANGES
    )


@pytest.fixture
def ranged_items(dictionary):
    return ranges.item_ranges(*dictionary)


def test_items_sharing_a_label_resolve_to_minimum_range(dictionary):
    def resolve_ranges(**options):
        item_ranges_df = ranges.item_ranges(*dictionary, **options)
        return item_ranges_df.filter("itemid < 6").select("itemid", "impute")

    assert_rows_equal(resolve_ranges(), [(1, 84.0), (2, 84.0), (4, 79.0), (5, 79.0)])
    assert_rows_equal(resolve_ranges(one_item_per_label=True), [(2, 84.0), (5, 79.0)])


def test_incomplete_range_never_overrides_usable_range(spark, dictionary):
    rows = [
        ("Pulse rate", 0, None, 1, 2, 3),
        ("Pulse rate", None, 5, 6, 7),
        ("Säure", 0, 1, None, 3),
    ]
    item_ranges_df = ranges.item_ranges(
        dictionary[0], create_df(spark, schemas.RANGES, rows)
    )
    assert_rows_equal(item_ranges_df.select("itemid", "impute"), [(1, 6.0), (2, 6.0)])


def test_imputes_only_outliers(spark, ranged_items):
    outlier_rows = [(1, value) for value in (17.9, 245.1, nan, inf, -inf)]
    unchanged_rows = [
        (1, 18.0),
        (1, 245.0),
        (1, None),
        (3, 9999.0),
        (3, nan),
        (404, inf),
    ]
    expected = [(1, 84.0)] * len(outlier_rows) + unchanged_rows
    imputed_df = outliers.impute_outliers(
        create_df(spark, VALUE_SCHEMA, outlier_rows + unchanged_rows), ranged_items
    )
    assert_rows_equal(imputed_df, expected)
    assert_rows_equal(outliers.impute_outliers(imputed_df, ranged_items), expected)


def test_two_tier_cleaning_clips_or_nulls_outliers(spark, ranged_items):
    cases = {
        (1, 3.9): (None, "blanked"),
        (1, 4.0): (18.0, "raised"),
        (1, 18.0): (18.0, "kept"),
        (1, 310.0): (245.0, "lowered"),
        (1, nan): (None, "blanked"),
        (1, None): (None, "missing"),
        (3, nan): (nan, "no_range"),
    }
    cleaned_df = outliers.clean_in_two_tiers(
        create_df(spark, VALUE_SCHEMA, cases), ranged_items
    )
    assert_rows_equal(cleaned_df.drop("itemid"), cases.values())


def test_audit_treats_null_as_zero_and_excludes_nan(spark):
    events_df = create_df(
        spark, VALUE_SCHEMA, [(1, 20.85), (1, 20.84), (1, None), (1, nan), (2, 99.0)]
    )
    assert_rows_equal(outliers.audit_threshold(events_df, 1, 20.85), [(1, 20.85)])
    assert_rows_equal(
        outliers.audit_threshold(events_df, 1, 0), [(1, 20.85), (1, 20.84), (1, None)]
    )


def test_sample_has_exact_sizes_and_ignores_row_order_and_duplicates(
    spark, ranged_items
):
    pulse_rows = [(row_id, 1, 1 + row_id % 2, at(0), 999.0) for row_id in range(50)]
    pressure_rows = [
        (50, 1, 4, at(0), nan),
        (51, 1, 4, at(0), None),
        (52, 1, 4, at(0), 80.0),
    ]
    rows = pulse_rows + pressure_rows

    def sample(readings, seed):
        return outliers.outlier_sample(
            create_df(spark, READING_SCHEMA, readings), ranged_items, 20, seed
        )

    sample_df = sample(rows, seed=1)
    expected = [("Pulse rate", n, 50) for n in range(1, 21)] + [
        ("Mean arterial pressure", 1, 1)
    ]
    assert_rows_equal(
        sample_df.select("variable", "sample_no", "candidate_count"), expected
    )
    assert sample_df.select("row_id").distinct().count() == 21
    assert_rows_equal(
        sample(rows[::-1] + rows[:9] * 5, seed=1), to_sorted_rows(sample_df)
    )
    assert to_sorted_rows(sample(pulse_rows, seed=2)) != to_sorted_rows(
        sample(pulse_rows, seed=1)
    )


def test_sample_is_uniformly_distributed(spark, ranged_items):
    readings_df = create_df(
        spark, READING_SCHEMA, [(row_id, 1, 1, at(0), 999.0) for row_id in range(8000)]
    )
    sampled_rows = to_sorted_rows(
        outliers.outlier_sample(readings_df, ranged_items, 2000, 0).select("row_id")
    )
    quartile_counts = Counter(row_id // 2000 for (row_id,) in sampled_rows)
    assert all(440 < quartile_counts[quartile] < 560 for quartile in range(4))


def expected_trimmed_stats(values: list[float]) -> tuple:
    remaining, iterations = values, 0
    while True:
        avg, stddev = mean(map(Fraction, remaining)), pstdev(remaining)
        inliers = [
            value
            for value in remaining
            if abs(Fraction(value) - avg) - 4 * stddev <= 1e-9
        ]
        if len(inliers) == len(remaining):
            return (
                len(values),
                len(remaining),
                iterations,
                min(remaining),
                max(remaining),
                float(avg),
            )
        remaining, iterations = inliers, iterations + 1


@pytest.mark.parametrize("cells", [4, 16_384])
def test_derived_ranges_match_iterative_sigma_clipping(spark, cells):
    rng = random.Random(1)
    values_by_item = {
        1: [rng.paretovariate(1.2) * rng.choice([1, -1]) for _ in range(400)],
        2: [0.1] * 40,
        3: [1e9 + rng.random() / 100 for _ in range(200)] + [1e9 + 1, 1e18, -1e30],
        4: [0.0] * 32 + [17.0] * 2,
        5: [float(rng.randint(60, 100)) for _ in range(200)] + [700.0, 9999.0, 0.0],
        7: [rng.gauss(70, 5) for _ in range(200)] + [1e200],
        8: [rng.gauss(70, 5) for _ in range(200)] + [1.7e308, -1.7e308],
    }
    ignored_rows = [(1, nan), (1, inf), (1, None), *[(6, 1.0)] * 29]
    events_df = create_df(
        spark,
        VALUE_SCHEMA,
        [(item, v) for item, values in values_by_item.items() for v in values]
        + ignored_rows,
    )
    expected = [
        (item, *expected_trimmed_stats(values))
        for item, values in values_by_item.items()
    ]
    assert_rows_equal(proposals.derive_ranges(events_df, cells=cells), expected)
