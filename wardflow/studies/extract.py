"""Study extracts built from prepared tables, without access to raw records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, size

from wardflow import schemas
from wardflow.cleaning.outliers import impute_outliers
from wardflow.cohorts.description import stay_records
from wardflow.cohorts.selection import restrict_to_cohort
from wardflow.functions.numbers import finite_or_null
from wardflow.operators.concurrency import run_concurrently
from wardflow.operators.unions import concatenate
from wardflow.preparation.episodes import union_treatments
from wardflow.series.hourly import hourly_values
from wardflow.sources.files import Location
from wardflow.sources.outputs import OutputFolder
from wardflow.sources.tables import read_table
from wardflow.treatments.courses import treatment_courses
from wardflow.treatments.starts import hourly_starts
from wardflow.vocabulary import DRUG_LISTS, VENTILATION

Tables = dict[str, DataFrame]

_RECORD_ARRAY_COLUMNS = ("icd9_codes", "courses", "notes")

INPUT_SCHEMAS = {
    "chart_events": schemas.EVENTS,
    "lab_events": schemas.EVENTS,
    "stay_notes": schemas.STAY_NOTES,
    "diagnosis_codes": schemas.DIAGNOSIS_LISTS,
    "item_dictionary": schemas.ITEMS,
    "ventilation_episodes": schemas.VENTILATION_EPISODES,
    **{f"{drug}_episodes": schemas.DRUG_EPISODES for drug in DRUG_LISTS},
}


def read_prepared_tables(spark: SparkSession, folder: str) -> Tables:
    """Read the prepared tables for an extract, failing fast on a missing table or column."""
    if missing := [
        name
        for name in INPUT_SCHEMAS
        if not Location(spark, f"{folder}/{name}").exists()
    ]:
        raise FileNotFoundError(f"{folder} has no table {', '.join(missing)}")
    return {
        name: read_table(spark, f"{folder}/{name}", schema)
        for name, schema in INPUT_SCHEMAS.items()
    }


def write_extract(
    folder: OutputFolder,
    prepared: Tables,
    cohort: DataFrame,
    ranged_items: DataFrame,
    keep_unitless: bool,
) -> DataFrame:
    """Write the 14 outputs, then read each back and return its row count and control total."""

    def aggregate_hourly(table_name: str) -> DataFrame:
        return hourly_values(
            impute_outliers(prepared[table_name], ranged_items), keep_unitless
        )

    def write_starts(treatment: str) -> DataFrame:
        plan = partial(hourly_starts, prepared[f"{treatment}_episodes"])
        starts = folder.csv(f"{treatment}_starts", plan, schemas.HOURLY_STARTS)
        return _compute_control_totals(
            f"{treatment}_starts", starts.select("intervention_count")
        )

    cohort = folder.table("cohort", lambda: cohort)
    outputs = folder.tables(
        {
            "stay_records": partial(_build_stay_records, prepared, cohort),
            "hourly_vitals": partial(aggregate_hourly, "chart_events"),
            "hourly_labs": partial(aggregate_hourly, "lab_events"),
        }
    )
    records = outputs.pop("stay_records")
    finite_sum = finite_or_null(col("value_sum"))
    return concatenate(
        _compute_control_totals("cohort", cohort.select("icudur")),
        _compute_control_totals(
            "stay_records", records.select(sum(map(size, _RECORD_ARRAY_COLUMNS)))
        ),
        *(
            _compute_control_totals(name, df.select(finite_sum))
            for name, df in outputs.items()
        ),
        *run_concurrently(folder.spark, write_starts, [*DRUG_LISTS, VENTILATION]),
    )


def _build_stay_records(prepared: Tables, cohort: DataFrame) -> DataFrame:
    drugs = concatenate(*(prepared[f"{drug}_episodes"] for drug in DRUG_LISTS))
    episodes = union_treatments(drugs, prepared["ventilation_episodes"])
    filter_stays = partial(restrict_to_cohort, cohort=cohort, on="icustay_id")
    courses = treatment_courses(filter_stays(episodes))
    notes = filter_stays(prepared["stay_notes"])
    return stay_records(cohort, prepared["diagnosis_codes"], courses, notes)


def _compute_control_totals(output_name: str, amounts: DataFrame) -> DataFrame:
    return amounts.toDF("amount").agg(
        lit(output_name).alias("output_name"),
        expr("count(*) AS row_count"),
        expr("coalesce(double(sum(amount)), 0) AS total"),
    )
