"""Jobs that audit and profile source data."""

from pyspark.sql import DataFrame, SparkSession

from wardflow import schemas
from wardflow.cleaning.readings import CHART, LAB
from wardflow.plans.dataset import Dataset
from wardflow.preparation.episodes import union_treatments
from wardflow.quality import consistency, integrity, losses, profiles
from wardflow.sources.raw import RawTables
from wardflow.sources.tables import read_table, save_table
from wardflow.sources.workspace import new_folder_path


def source_integrity_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count referential integrity violations, invalid time ranges and duplicate rows."""
    return integrity.audit_integrity(RawTables(spark, source))


def stage_counts(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile row counts through the stages from raw readings to hourly vitals."""
    dataset = Dataset(spark, source)
    return losses.stage_counts(
        dataset.raw["chartevents"], dataset.stays, dataset.clean_chart_events()
    )


def chart_rejects(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write bedside readings rejected during preparation to a quarantine table, with the reason."""
    raw = RawTables(spark, source)
    return save_table(losses.chart_rejects(raw["chartevents"], raw["icustays"]), output)


def episode_losses(spark: SparkSession, source: str) -> DataFrame:
    """Measure the episodes and treatment hours dropped by the stay containment filter."""
    raw = RawTables(spark, source)
    durations = union_treatments(raw["drug_durations"], raw["ventilation_durations"])
    return losses.episode_losses(durations, raw["icustays"])


def unit_spellings(spark: SparkSession, source: str) -> DataFrame:
    """List each item's unit spellings and their matching rule to detect missed conversions."""
    raw = RawTables(spark, source)
    return profiles.unit_spellings({CHART: raw["chartevents"], LAB: raw["labevents"]})


def approx_item_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate quantiles of each item's uncleaned values to help set valid ranges."""
    return profiles.compute_item_quantiles(Dataset(spark, source).chart_events())


def approx_item_reach(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct stay and subject counts for each item, per month and overall."""
    return profiles.estimate_item_coverage(RawTables(spark, source)["chartevents"])


def charting_delays(spark: SparkSession, source: str) -> DataFrame:
    """Measure charting latency per care unit, which indicates when an hour's data is complete."""
    raw = RawTables(spark, source)
    return profiles.charting_delays(raw["chartevents"], raw["icustays"])


def value_drift(spark: SparkSession, source: str) -> DataFrame:
    """Track monthly drift for each item with a valid range to detect device and unit changes."""
    return consistency.value_drift(Dataset(spark, source).readings())


def source_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Compare bedside and lab values of the same variable, stay and hour before pooling them."""
    return consistency.source_agreement(Dataset(spark, source).readings())


def rows_per_subject(spark: SparkSession, source: str) -> DataFrame:
    """Write the diagnosis lists, read them back as typed records and count stays per subject."""
    folder = new_folder_path(spark, "diagnosis-codes")
    save_table(Dataset(spark, source).diagnosis_codes(), folder)
    return profiles.rows_per_subject(read_table(spark, folder, schemas.DIAGNOSIS_LISTS))
