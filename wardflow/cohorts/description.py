"""Cohort summary statistics and nested per-stay records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    collect_list,
    count,
    inline,
    lit,
    median,
    sort_array,
    struct,
)

from wardflow.schemas import STAY_KEYS

DIMENSIONS = ("gender", "ethnicity", "insurance", "admission_type", "first_careunit")


def cohort_characteristics(
    cohort: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute cohort size, mean age and median length of stay, overall and by each dimension.

    The exact median is cheap at any scale because it keeps one counter per distinct hour count.
    """

    def build_group_key(dimension: str, category: Column) -> Column:
        return struct(lit(dimension).alias("dimension"), category.alias("category"))

    group_keys = [
        build_group_key(name, coalesce(name, lit("(missing)"))) for name in dimensions
    ]
    group_keys.append(build_group_key("all", lit("all")))
    stay_count = count("*")
    return (
        cohort.select(inline(array(*group_keys)), "age_adjusted", "icudur")
        .groupBy("dimension", "category")
        .agg(
            stay_count.alias("stay_count"),
            (
                stay_count / F.sum(stay_count).over(Window.partitionBy("dimension"))
            ).alias("stay_share"),
            avg("age_adjusted").alias("mean_age"),
            median("icudur").alias("median_icudur"),
        )
    )


def stay_records(
    cohort: DataFrame, codes: DataFrame, courses: DataFrame, notes: DataFrame
) -> DataFrame:
    """Build one nested record per cohort stay, with ordered codes, treatment courses and notes.

    Each array is aggregated separately to one row per stay before joining, which avoids join
    fan-out. The arrays contain only the data needed in the output record.
    """

    def collect_per_stay(df: DataFrame, name: str, *fields: str) -> DataFrame:
        entries = sort_array(collect_list(struct(*fields)))
        return df.groupBy("icustay_id").agg(entries.alias(name))

    array_dfs = {
        "icd9_codes": codes.select("icustay_id", "icd9_codes"),
        "courses": collect_per_stay(
            courses, "courses", "starttime", "treatment", "endtime"
        ),
        "notes": collect_per_stay(
            notes, "notes", "chartdate", "charttime", "category", "text"
        ),
    }
    records = cohort.select(*STAY_KEYS)
    for array_df in array_dfs.values():
        records = records.join(array_df, "icustay_id", "left")
    return records.select(
        *STAY_KEYS, *(coalesce(name, array()).alias(name) for name in array_dfs)
    )
