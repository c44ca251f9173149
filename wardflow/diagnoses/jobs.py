"""Jobs that analyze diagnosis codes."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.cohorts.selection import STUDY_CRITERIA, Criteria
from wardflow.diagnoses.clusters import code_clusters
from wardflow.diagnoses.frequent_sets import find_frequent_itemsets
from wardflow.diagnoses.groups import rank_diagnosis_groups
from wardflow.plans.dataset import Dataset
from wardflow.sources.raw import RawTables


def diagnosis_group_ranking(
    spark: SparkSession, source: str, criteria: Criteria = STUDY_CRITERIA
) -> DataFrame:
    """Rank the ten most common diagnosis groups among each care unit's cohort stays."""
    dataset = Dataset(spark, source).for_cohort(criteria)
    return rank_diagnosis_groups(
        dataset.stays, dataset.raw["diagnoses_icd"], dataset.raw["ccs_dx"]
    )


def frequent_diagnosis_sets(spark: SparkSession, source: str) -> DataFrame:
    """Find sets of two to four diagnoses that frequently co-occur in an admission."""
    return find_frequent_itemsets(RawTables(spark, source)["diagnoses_icd"])


def diagnosis_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster diagnosis codes into connected components of frequently co-occurring codes."""
    return code_clusters(RawTables(spark, source)["diagnoses_icd"])
