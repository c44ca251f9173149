"""End-to-end pipelines. Rerun with the same `output` to resume an interrupted run."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardflow import schemas
from wardflow.cleaning.outliers import audit_threshold
from wardflow.cohorts.selection import STUDY_CRITERIA, Criteria
from wardflow.plans.dataset import Dataset
from wardflow.preparation.episodes import (
    filter_by_drug,
    read_drug_episodes,
    save_drug_episodes,
)
from wardflow.series.hourly import hourly_values
from wardflow.sources.outputs import OutputFolder, count_table_rows
from wardflow.sources.workspace import new_folder_path
from wardflow.treatments.starts import hourly_starts
from wardflow.vocabulary import (
    ANY_VASOPRESSOR,
    AUDIT_ITEM_ID,
    AUDIT_THRESHOLD,
    DRUG_LISTS,
)

PREPARATION_INPUTS = (
    "admissions",
    "icustays",
    "chartevents",
    "labevents",
    "noteevents",
    "diagnoses_icd",
    "drug_durations",
    "ventilation_durations",
    "d_items",
    "ccs_dx",
)

EXTRACT_INPUTS = (
    "patients",
    "admissions",
    "icustays",
    "chartevents",
    "labevents",
    "drug_durations",
    "d_items",
    "variable_ranges",
)


def prepare_stay_tables(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the sixteen prepared tables, then read them back and return their row counts."""
    dataset = Dataset(spark, source)
    dataset.raw.check(PREPARATION_INPUTS)
    folder = OutputFolder(spark, output, dataset.settings())

    # Join all drug lists to the stays in one pass, then copy each to its own table.
    staging_path = new_folder_path(spark, "drug-episodes")
    drug_readers = {
        f"{drug}_episodes": partial(read_drug_episodes, spark, staging_path, drug)
        for drug in DRUG_LISTS
    }
    if not all(map(folder.has, drug_readers)):
        save_drug_episodes(dataset.drug_episodes(), staging_path)

    stored = folder.tables(
        {
            "chart_events": dataset.chart_events,
            "lab_events": dataset.lab_events,
            "stay_notes": dataset.stay_notes,
            "diagnosis_codes": dataset.diagnosis_codes,
            "admission_summary": dataset.admission_summary,
            "item_dictionary": dataset.items,
            "ventilation_episodes": dataset.ventilation_episodes,
            **drug_readers,
        }
    )
    return count_table_rows(stored, "table_name")


def full_extract_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    criteria: Criteria = STUDY_CRITERIA,
) -> DataFrame:
    """Write the cohort, lab results, cleaned readings, their audit, hourly vitals and a CSV export.

    The other outputs are not filtered to the cohort, and lab results are not cleaned. Each output
    is read back and its row count returned.
    """
    dataset = Dataset(spark, source)
    dataset.raw.check(EXTRACT_INPUTS)
    folder = OutputFolder(spark, output, dataset.settings() | asdict(criteria))
    stored = folder.tables(
        {
            "clean_chart_events": dataset.clean_chart_events,
            "lab_events": dataset.lab_events,
            "cohort": partial(dataset.cohort, criteria),
        }
    )
    clean_events = stored["clean_chart_events"]
    stored |= folder.tables(
        {
            "hourly_vitals": partial(
                hourly_values, clean_events, dataset.options.keep_unitless
            ),
            "audit_threshold": partial(
                audit_threshold, clean_events, AUDIT_ITEM_ID, AUDIT_THRESHOLD
            ),
        }
    )
    stored["vasopressor_starts_csv"] = folder.csv(
        "vasopressor_starts_csv",
        lambda: hourly_starts(filter_by_drug(dataset.drug_episodes(), ANY_VASOPRESSOR)),
        schemas.HOURLY_STARTS,
    )
    return count_table_rows(stored, "output_name")
