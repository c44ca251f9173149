"""Tests for generic operators against brute force on random rows with ties, nulls and a hot key."""

import random
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.deliveries import TICK, at
from tests.frames import create_df, physical_plan, settings
from wardflow.operators import gathering, joins, screening
from wardflow.operators.components import connected_components
from wardflow.operators.intervals import merge_intervals
from wardflow.operators.ordered import (
    BY_MAGNITUDE,
    Total,
    as_of_join,
    with_running_totals,
    with_trailing_totals,
    with_dense_rank,
)
from wardflow.operators.sizing import collect_pivot_values
from wardflow.sources.workspace import materialize

POINT_SCHEMA = "key string, position long, value long"
TIMED_POINT_SCHEMA = "key string, time timestamp, value long"


def points(seed: int, count: int = 150) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            rng.choice(["hot", "hot", "b", None]),
            rng.randint(-40, 40),
            rng.choice([None, 1, 5, -7]),
        )
        for _ in range(count)
    ]


def timed_points(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (key, at(step / 4) + rng.randint(-1, 1) * TICK, v)
        for key, step, v in points(seed)
    ]


def sum_min_max_aggregates() -> dict[str, Total]:
    value = col("value")
    return {"sum": Total.sum(value), "min": Total.min(value), "max": Total.max(value)}


def sum_min_max(values) -> tuple:
    non_null = [value for value in values if value is not None]
    return (
        (sum(non_null), min(non_null), max(non_null))
        if non_null
        else (None, None, None)
    )


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize(
    ("exclusive", "width"), [(False, 7), (True, 7), (False, BY_MAGNITUDE)]
)
def test_running_totals(spark, exclusive, width):
    rows = points(1)
    expected = [
        (
            key,
            position,
            value,
            *sum_min_max(
                v for k, p, v in rows if k == key and p + exclusive <= position
            ),
        )
        for key, position, value in rows
    ]
    df = create_df(spark, POINT_SCHEMA, rows)
    result_df = with_running_totals(
        df, ["key"], col("position"), width, sum_min_max_aggregates(), exclusive
    )
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("blocks", [1, 2, 12])
def test_trailing_totals(spark, blocks):
    rows = timed_points(2)
    lookback = timedelta(hours=3)
    expected = [
        (
            key,
            time,
            value,
            *sum_min_max(
                v for k, t, v in rows if k == key and time - lookback < t <= time
            ),
        )
        for key, time, value in rows
    ]
    df = create_df(spark, TIMED_POINT_SCHEMA, rows)
    result_df = with_trailing_totals(
        df, ["key"], "time", lookback, sum_min_max_aggregates(), lookback / blocks
    )
    assert_rows_equal(result_df, expected)


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(spark, forward):
    probes = [row[:2] for row in points(3, 60)]
    candidates = [row for row in points(4, 40) if row[2] is not None]

    def find_nearest_match(key, probe_position):
        matches = [
            (p, v)
            for k, p, v in candidates
            if k == key and (p >= probe_position if forward else p <= probe_position)
        ]
        return (min if forward else max)(matches, default=(None, None))

    probes_df = create_df(spark, "key string, position long", probes)
    candidates_df = create_df(spark, POINT_SCHEMA, candidates)
    position = col("position")
    matched_df = as_of_join(
        probes_df, candidates_df, ["key"], position, position, 5, forward
    )
    result_df = matched_df.selectExpr("key", "position", "match.at", "match.value")
    assert_rows_equal(
        result_df, [(*probe, *find_nearest_match(*probe)) for probe in probes]
    )


@pytest.mark.usefixtures("either_size")
def test_dense_rank(spark):
    rows = [(key, at(step * 5), value) for key, step, value in points(5) if key]
    expected = [
        (*row, len({t for k, t, _ in rows if k == row[0] and t <= row[1]}))
        for row in rows
    ]
    assert_rows_equal(
        with_dense_rank(
            create_df(spark, TIMED_POINT_SCHEMA, rows), ["key"], "time", "rank"
        ),
        expected,
    )


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("pause", [timedelta(0), timedelta(minutes=15)])
def test_merge_intervals(spark, pause):
    rng = random.Random(6)
    rows = [
        (k, t, t + timedelta(minutes=rng.choice([0, 5, 15])))
        for k, t, _ in timed_points(6)
    ]
    merged_by_key: dict = {}
    for key, start, end in sorted(rows, key=lambda row: row[1]):
        intervals = merged_by_key.setdefault(key, [])
        if intervals and start <= intervals[-1][1] + pause:
            intervals[-1] = (
                intervals[-1][0],
                max(intervals[-1][1], end),
                intervals[-1][2] + 1,
            )
        else:
            intervals.append((start, end, 1))
    expected = [
        (key, n, *interval)
        for key, intervals in merged_by_key.items()
        for n, interval in enumerate(intervals, 1)
    ]
    df = create_df(spark, "key string, since timestamp, until timestamp", rows)
    assert_rows_equal(merge_intervals(df, ["key"], "since", "until", pause), expected)


@pytest.mark.usefixtures("at_scale")
def test_unioned_inputs_sharing_a_shuffle_do_not_split_groups(spark):
    time_exprs = (
        "timestamp_seconds(id * 600) AS since",
        "timestamp_seconds(id * 600 + 1) AS until",
    )
    intervals_df = materialize(
        spark.range(200).selectExpr("id % 20 AS key", *time_exprs)
    )
    keys_df = materialize(spark.range(20).toDF("key"))
    merged_df = merge_intervals(
        intervals_df.join(keys_df, "key"), ["key"], "since", "until"
    )
    expected = [(key, number, 1) for key in range(20) for number in range(1, 11)]
    assert_rows_equal(merged_df.select("key", "number", "count"), expected)


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [joins.lookup_join, joins.salted_join])
def test_skew_joins_match_standard_join(spark, join, how):
    facts_df = create_df(
        spark, POINT_SCHEMA, [*points(7), ("rare", 0, 0), ("unknown", 0, 0)]
    )
    lookup_df = create_df(
        spark, "key string, n int", [("hot", 1), ("hot", 2), ("rare", 3), (None, 4)]
    )
    assert_rows_equal(
        join(facts_df, lookup_df, ["key"], how),
        to_sorted_rows(facts_df.join(lookup_df, "key", how)),
    )


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("hot_key", ["0", "NULL"])
@pytest.mark.parametrize("join", [joins.lookup_join, joins.salted_join])
def test_skew_joins_distribute_duplicate_hot_key_rows_across_partitions(
    spark, join, hot_key
):
    ids_df = spark.range(0, 60_000, numPartitions=60)
    facts_df = ids_df.selectExpr(f"if(id % 2 = 0, {hot_key}, id) AS key")
    lookup_df = spark.range(60_000).selectExpr("id AS key", "id AS found")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join(facts_df, lookup_df, ["key"], "left")
        partition_sizes = [
            size
            for _, size in to_sorted_rows(
                joined_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 60_000 / 4


def test_lookup_join_broadcasts_only_within_threshold(spark):
    facts_df = spark.range(10**5).toDF("key")
    lookup_df = spark.range(1000).toDF("key")
    for threshold, is_broadcast in (("8000", True), ("7999", False)):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            plan = physical_plan(joins.lookup_join(facts_df, lookup_df, ["key"]))
        assert ("Broadcast" in plan) == is_broadcast


def test_interval_join_skips_broadcast_when_replicated_intervals_exceed_threshold(
    spark,
):
    time_exprs = (
        "timestamp_seconds(id) AS since",
        "timestamp_seconds(id * 99999) AS until",
    )
    intervals_df = spark.range(1000).selectExpr("id AS key", *time_exprs)
    events_df = spark.range(10**4).selectExpr(
        "id AS key", "timestamp_seconds(id) AS time"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8000"}):
        joined_df = joins.interval_join(
            events_df, intervals_df, ["key"], "time", "since", "until"
        )
        assert "Broadcast" not in physical_plan(joined_df)


@pytest.mark.usefixtures("at_scale")
def test_oversized_dimension_table_is_not_broadcast(spark):
    facts_df = spark.range(100).toDF("key")
    dimension_df = spark.range(10**9).toDF("key")
    assert "Broadcast" not in physical_plan(
        joins.dimension_join(facts_df, dimension_df, ["key"])
    )


@pytest.mark.usefixtures("either_size")
def test_interval_join_handles_reversed_null_and_far_future_bounds(spark):
    rows = [(key, at(step * 24 * 10), value) for key, step, value in points(8)]
    intervals = [
        ("hot", at(0), at(240)),
        ("hot", at(-2400), datetime(9999, 12, 31)),
        ("hot", at(480), at(0)),
        ("b", at(0), None),
        (None, at(0), at(9999)),
    ]
    expected = [
        (key, time, value, start, end)
        for key, time, value in rows
        for interval_key, start, end in intervals
        if key and key == interval_key and end and start <= time <= end
    ]
    intervals_df = create_df(
        spark, "key string, since timestamp, until timestamp", intervals
    )
    events_df = create_df(spark, TIMED_POINT_SCHEMA, rows)
    assert_rows_equal(
        joins.interval_join(events_df, intervals_df, ["key"], "time", "since", "until"),
        expected,
    )


def test_connected_components_handles_long_chains_and_cycles(spark):
    nodes = random.Random(9).sample(range(400), 400)
    chain = nodes[:300]
    ring = nodes[300:350]
    star = nodes[350:]
    edges = [
        *pairwise(chain),
        *pairwise([*ring, ring[0]]),
        *((star[0], leaf) for leaf in star),
    ]
    expected = [
        (n, min(component))
        for component in (chain, ring, star)
        for n in component
        if n != min(component)
    ]
    assert_rows_equal(
        connected_components(create_df(spark, "a long, b long", edges), "a", "b"),
        expected,
    )


def test_collect_pivot_values_raises_above_limit_instead_of_truncating(spark):
    names_df = create_df(
        spark, "name string", [("b",), ("a",), (None,), ("c",), ("a",)]
    )
    assert collect_pivot_values(names_df, "name") == ["a", "b", "c"]
    conf = {"spark.sql.pivotMaxValues": "2"}
    with settings(spark, conf), pytest.raises(ValueError, match="more"):
        collect_pivot_values(names_df, "name")


@pytest.mark.parametrize("words", [1, 1000])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, words
):
    monkeypatch.setattr(screening, "_MOST_WORDS", words)
    left_rows, right_rows = points(5), points(6, 60)
    input_dfs = create_df(spark, POINT_SCHEMA, left_rows), create_df(
        spark, POINT_SCHEMA, right_rows
    )
    candidates_df, unmatched_df = screening.split_by_bloom_filter(
        *input_dfs, ["key", "position"]
    )
    assert_rows_equal(candidates_df.union(unmatched_df), left_rows)
    unmatched_keys = {row[:2] for row in to_sorted_rows(unmatched_df)}
    assert unmatched_keys and unmatched_keys.isdisjoint(row[:2] for row in right_rows)


def test_repartition_by_range_scales_partition_count_with_input_size(
    spark, monkeypatch
):
    monkeypatch.setattr(gathering, "TASK_BYTES", 800)
    for num_partitions in (
        factor * spark.sparkContext.defaultParallelism for factor in (2, 4)
    ):
        repartitioned_df = gathering.repartition_by_range(
            spark.range(100 * num_partitions), "id"
        )
        assert repartitioned_df.rdd.getNumPartitions() == num_partitions
