"""Hourly counts of treatment starts, computed from late-arriving episodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.incremental.live import IncrementalResult
from wardflow.incremental.table import Layout
from wardflow.preparation.episodes import treatment_episodes
from wardflow.schemas import HOURLY_STARTS, TEXT, build_schema
from wardflow.treatments.starts import hourly_starts

SCHEMA = build_schema(build_schema(treatment=TEXT), HOURLY_STARTS)


def _sum_start_counts(counts: DataFrame) -> DataFrame:
    *group_keys, count_column = SCHEMA.names
    return counts.groupBy(*group_keys).agg(F.sum(count_column).alias(count_column))


class TreatmentStarts(IncrementalResult):
    """Start counts per treatment, stay and clock hour.

    The input is the drug and ventilation streams combined with `union_treatments`.
    """

    layout = Layout(SCHEMA, "windowstart", _sum_start_counts)

    def _apply(self, batch_id: int, rows: DataFrame) -> None:
        """Count the batch's episodes by start hour and append the counts."""
        counts = hourly_starts(treatment_episodes(rows, self.data.stays), ["treatment"])
        self.table.append(batch_id, counts)
