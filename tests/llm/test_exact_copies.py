"""Tests for exact deduplication, its Bloom filter and the salted join for skewed keys."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.frames import physical_plan, settings
from tests.llm.corpus import (
    assert_matches_reference_sql,
    documents,
    edge_case_rows,
    generate_text,
    write_corpus,
)
from wardflow.llm import jobs
from wardflow.llm.bloom import MAX_WORDS, BloomFilter
from wardflow.llm.exact_copies import copy_groups, mark_copies
from wardflow.llm.groups import salted_join
from wardflow.sources.workspace import materialize


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("filter_words", [1, MAX_WORDS])
def test_marks_edge_case_rows_regardless_of_bloom_filter_saturation(
    spark, filter_words
):
    rows = [(n, generate_text(n % 150, 8)) for n in range(200)] + edge_case_rows()
    rows += [(n, "hot") for n in range(300, 450)] + [
        (None, "hot"),
        (500, "Hot"),
        (501, "hot "),
    ]

    def build_expected_fields(doc_id, text):
        member_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in member_ids if other_id is not None), default=None
        )
        return (
            keep_id,
            len(member_ids),
            keep_id == doc_id,
            sha256((text or "").encode()).hexdigest(),
        )

    marked_df = mark_copies(documents(spark, rows), max_filter_words=filter_words)
    assert_rows_equal(
        marked_df.select(
            "doc_id", "text", "size", "keep_id", "group_size", "kept", "text_sha256"
        ),
        [(*row, "size", *build_expected_fields(*row)) for row in rows],
    )


@pytest.mark.parametrize("operator", [mark_copies, copy_groups])
def test_handles_empty_input(spark, operator):
    assert operator(documents(spark, [])).collect() == []


@pytest.mark.usefixtures("at_scale")
def test_unique_rows_are_not_shuffled(spark, samples):
    docs = jobs.read_corpus_table(spark, str(samples / "sf0.01"), "documents")
    plan = physical_plan(mark_copies(docs))
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
    passthrough_plan = plan[plan.rindex("Coalesce") :]
    assert (
        "Exchange"
        not in passthrough_plan[: passthrough_plan.index("documents.parquet")]
    )


def test_job_matches_reference_sql(spark, samples, tmp_path):
    for data_dir in (
        str(samples / "sf0.01"),
        write_corpus(tmp_path, documents=edge_case_rows()),
    ):
        assert_matches_reference_sql(
            jobs.exact_dedup(spark, data_dir), data_dir, "exact_dedup"
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BloomFilter.of_keys(spark.range(5_000), "id")
    candidates_df, absent_df = bloom.split(spark.range(50_000), "id")
    assert absent_df.agg(F.min("id")).first()[0] >= 5_000
    assert 5_000 <= candidates_df.count() == 50_000 - absent_df.count() < 5_500


@pytest.mark.usefixtures("at_scale")
def test_salted_join_distributes_skewed_key_across_partitions(spark):
    skewed_df = spark.range(40_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    groups_df = materialize(skewed_df.groupBy("key").agg(expr("count(*) AS size")))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(skewed_df, groups_df, "key", "id")
        partition_sizes = [
            size
            for _, size in to_sorted_rows(
                joined_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 40_000 / 4
