"""Preparation jobs. Jobs that take an `output` write to it and return the stored table."""

from pyspark.sql import DataFrame, SparkSession

from wardflow import schemas
from wardflow.plans.dataset import Dataset
from wardflow.preparation import admissions, episodes, events
from wardflow.sources import views
from wardflow.sources.raw import RawTables
from wardflow.sources.tables import read_table, save_table
from wardflow.sources.workspace import new_folder_path

EARLIEST_DOPAMINE_EPISODES = """
SELECT * FROM dop_dur ORDER BY starttime, icustay_id, endtime, vasonum NULLS LAST LIMIT 10
"""


def chart_events(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Join valid bedside readings to their stay and convert them to metric units."""
    return save_table(Dataset(spark, source).chart_events(), output)


def lab_events(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Join positive-valued lab results to stays, convert them to metric units and deduplicate.

    The lookback window defaults to six hours.
    """
    return save_table(Dataset(spark, source).lab_events(), output)


def stay_notes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Join notes with no error flag to the stays of their admission."""
    return save_table(Dataset(spark, source).stay_notes(), output)


def diagnosis_codes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the ordered list of diagnosis codes for each stay's admission."""
    return save_table(Dataset(spark, source).diagnosis_codes(), output)


def admission_summary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute each hospital admission's date, length of stay in hours and visit number."""
    return save_table(
        admissions.admission_summary(RawTables(spark, source)["admissions"]), output
    )


def item_dictionary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the dictionary of item names, sources and units."""
    output = output or new_folder_path(spark, "items")
    save_table(RawTables(spark, source)["d_items"], output)
    return read_table(spark, output, schemas.ITEMS)


def drug_episodes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Extract infusion episodes contained in a stay and write them partitioned by drug list."""
    return episodes.save_drug_episodes(Dataset(spark, source).drug_episodes(), output)


def ventilation_episodes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Extract ventilation episodes contained in a stay."""
    return save_table(Dataset(spark, source).ventilation_episodes(), output)


def decimal_unit_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Parse non-metric readings, convert them in exact decimal arithmetic and format as strings."""
    converted = events.convert_units_exactly(RawTables(spark, source)["chartevents"])
    return converted.select("row_id", "value", "value_text", "valueuom")


def sql_over_views(
    spark: SparkSession,
    source: str,
    sql: str = EARLIEST_DOPAMINE_EPISODES,
    view: str = "dop_dur",
) -> DataFrame:
    """Run SQL on dopamine episodes exposed as `view`. The default query returns the ten earliest."""
    dopamine = episodes.filter_by_drug(
        Dataset(spark, source).drug_episodes(), "dopamine"
    ).drop("drug")
    return views.sql_over_views(spark, {view: dopamine}, sql)
