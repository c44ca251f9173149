"""Treatment episodes contained in an ICU stay."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, least, lit, when

from wardflow.operators.unions import concatenate
from wardflow.preparation.stays import attach_stays, join_contained_episodes
from wardflow.schemas import DRUG_EPISODES, STAY_KEYS, TEXT, build_schema
from wardflow.sources.tables import save_table
from wardflow.vocabulary import DRUG_LISTS, VENTILATION

_OTHER_DRUGS = "other"


def drug_episodes(drug_durations: DataFrame, stays: DataFrame) -> DataFrame:
    """Return in-stay infusion episodes for all drug lists.

    Reversed, zero-length and duplicate episodes are kept.
    """
    return join_contained_episodes(drug_durations, stays).select(*DRUG_EPISODES.names)


def ventilation_episodes(
    ventilation_durations: DataFrame, stays: DataFrame
) -> DataFrame:
    """Return in-stay ventilation episodes, including reversed, zero-length and duplicate ones."""
    contained_episodes = join_contained_episodes(ventilation_durations, stays)
    return contained_episodes.select(*STAY_KEYS, "ventnum", "starttime", "endtime")


def filter_by_drug(df: DataFrame, drug: str) -> DataFrame:
    """Filter to one of the nine drug lists. An unknown name raises instead of returning no rows."""
    return _filter_by_choice(df, "drug", drug, DRUG_LISTS)


def filter_by_treatment(df: DataFrame, treatment: str) -> DataFrame:
    """Filter to one of the ten treatments."""
    return _filter_by_choice(df, "treatment", treatment, (*DRUG_LISTS, VENTILATION))


def _filter_by_choice(
    df: DataFrame, column: str, name: str, choices: tuple[str, ...]
) -> DataFrame:
    if name not in choices:
        raise ValueError(f"unknown {column} {name!r}; choose from {', '.join(choices)}")
    return df.filter(col(column) == name)


def union_treatments(drug_df: DataFrame, ventilation_df: DataFrame) -> DataFrame:
    """Union drug and ventilation rows, with common `treatment` and `episode_no` columns."""
    drugs = drug_df.withColumnsRenamed({"drug": "treatment", "vasonum": "episode_no"})
    ventilation = ventilation_df.withColumnRenamed("ventnum", "episode_no")
    return concatenate(drugs, ventilation.withColumn("treatment", lit(VENTILATION)))


def treatment_episodes(
    durations: DataFrame, stays: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return in-stay episodes of all ten treatments, given `union_treatments` of the raw tables."""
    contained_episodes = join_contained_episodes(durations, stays)
    return contained_episodes.select(
        "treatment", *STAY_KEYS, "episode_no", "starttime", "endtime", *carry
    )


def clip_episodes_to_stays(durations: DataFrame, stays: DataFrame) -> DataFrame:
    """Clip episodes to their stay's boundaries and keep those with a positive duration.

    The result includes the stay's columns and a `goes_on` flag for episodes that end after the
    stay. End times are not clipped for open stays.
    """
    clipped_columns = {
        "goes_on": expr("coalesce(endtime > outtime, false)"),
        "starttime": greatest("starttime", "intime"),
        "endtime": least("endtime", "outtime"),
    }
    has_duration = col("starttime") < col("endtime")
    return (
        attach_stays(durations.filter(has_duration), stays)
        .withColumns(clipped_columns)
        .filter(has_duration)
    )


def save_drug_episodes(episodes: DataFrame, folder: str | None = None) -> DataFrame:
    """Write drug episodes partitioned by drug list, so each list can be read independently.

    Unknown drug names share one partition, so arbitrary text in the data never becomes a path.
    """
    drug = col("drug")
    partition_value = when(drug.isin(*DRUG_LISTS), drug).otherwise(_OTHER_DRUGS)
    stored = save_table(
        episodes.withColumn("drug_list", partition_value), folder, ["drug_list"]
    )
    return stored.drop("drug_list")


def read_drug_episodes(spark: SparkSession, folder: str, drug: str) -> DataFrame:
    """Read one drug from a table written by `save_drug_episodes`, pruning other partitions."""
    stored = spark.read.schema(build_schema(DRUG_EPISODES, drug_list=TEXT)).parquet(
        folder
    )
    return (
        filter_by_drug(stored, drug).filter(col("drug_list") == drug).drop("drug_list")
    )
