"""Prepared readings and lab results, deduplicated across batches."""

from pyspark.sql import DataFrame

from wardflow.cleaning.outliers import impute_outliers
from wardflow.incremental.live import IncrementalResult
from wardflow.incremental.table import Layout
from wardflow.preparation.events import chart_events, lab_events
from wardflow.schemas import EVENTS, LONG, build_schema

EVENTS_WITH_ROW_ID = build_schema(build_schema(row_id=LONG), EVENTS)


class CleanChartEvents(IncrementalResult):
    """Cleaned bedside events, deduplicated by `row_id`."""

    layout = Layout(EVENTS_WITH_ROW_ID, "charttime", key=["row_id"], order="row_id")

    def _apply(self, batch_id: int, rows: DataFrame) -> None:
        """Insert the batch's readings that are not already in the table."""
        events = chart_events(rows, self.data.stays, ["row_id"])
        self.table.insert_new(
            batch_id, impute_outliers(events, self.ranged_items), origin=rows
        )


class LabEvents(IncrementalResult):
    """Distinct lab events. A result resent with a different `row_id` counts as a duplicate."""

    layout = Layout(
        EVENTS, "charttime", key=EVENTS.names, nullable=["value", "valueuom"]
    )

    def _apply(self, batch_id: int, rows: DataFrame) -> None:
        """Insert the batch's lab results that are not already in the table."""
        self.table.insert_new(
            batch_id, lab_events(rows, self.data.stays, self.data.lookback_hours)
        )
