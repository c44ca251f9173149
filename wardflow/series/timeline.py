"""Per-subject timelines of sequentially numbered events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, row_number

from wardflow.functions.times import micros_between, period_number
from wardflow.operators.ordered import STAY_BLOCK_WIDTH
from wardflow.operators.unions import concatenate
from wardflow.preparation.stays import attach_stays
from wardflow.schemas import STAY_KEYS

# Event columns, in the sort order used to number events.
EVENT_COLUMNS = ("event_time", "kind", "name", "hadm_id", "icustay_id", "value")


def build_subject_events(
    admissions: DataFrame, stays: DataFrame, readings: DataFrame, courses: DataFrame
) -> DataFrame:
    """Union readings with the start and end events of each admission, stay and treatment course.

    Events with a null timestamp are dropped. `readings` must include the stay's `subject_id` and
    `hadm_id`.
    """

    def unpivot_intervals(
        df: DataFrame, name_column: str, **time_columns: str
    ) -> DataFrame:
        stack_args = ", ".join(
            f"'{kind}', {column}" for kind, column in time_columns.items()
        )
        keys = (key for key in STAY_KEYS if key in df.columns)
        return df.selectExpr(
            *keys,
            f"{name_column} AS name",
            f"stack(2, {stack_args}) AS (kind, event_time)",
        )

    column_mapping = {"charttime": "event_time", "source": "kind", "variable": "name"}
    stay_courses = attach_stays(courses, stays)
    events = concatenate(
        unpivot_intervals(
            admissions, "admission_type", admission="admittime", discharge="dischtime"
        ),
        unpivot_intervals(stays, "first_careunit", icu_in="intime", icu_out="outtime"),
        unpivot_intervals(
            stay_courses,
            "treatment",
            treatment_start="starttime",
            treatment_end="endtime",
        ),
        readings.withColumnsRenamed(column_mapping),
    )
    return events.filter("event_time IS NOT NULL").select("subject_id", *EVENT_COLUMNS)


def number_events(events: DataFrame) -> DataFrame:
    """Number each subject's events from 1 and add the seconds since the previous event.

    `events` should already be materialized. They are sorted within short time blocks, and the
    per-subject window processes only one count and timestamp per block. A subject with
    high-frequency monitor data is therefore spread across tasks.
    """
    with_block = events.withColumn(
        "block", period_number("event_time", STAY_BLOCK_WIDTH)
    )
    subject_window = Window.partitionBy("subject_id").orderBy("block")
    block_offsets = (
        with_block.groupBy("subject_id", "block")
        .agg(expr("count(*) AS n"), expr("max(event_time) AS last"))
        .withColumn("earlier", F.sum("n").over(subject_window) - col("n"))
        .withColumn("last", lag("last").over(subject_window))
    )
    block_window = Window.partitionBy("subject_id", "block").orderBy(*EVENT_COLUMNS)
    previous_time = coalesce(lag("event_time").over(block_window), "last")
    return with_block.join(block_offsets, ["subject_id", "block"]).select(
        "subject_id",
        (col("earlier") + row_number().over(block_window)).alias("event_no"),
        *EVENT_COLUMNS,
        (micros_between(previous_time, "event_time") / 1e6).alias("gap_seconds"),
    )
