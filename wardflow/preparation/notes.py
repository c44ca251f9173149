"""Clinical notes per stay. Note text is never truncated or modified."""

from pyspark.sql import DataFrame

from wardflow.preparation.stays import join_notes
from wardflow.schemas import STAY_KEYS


def filter_valid_notes(noteevents: DataFrame) -> DataFrame:
    """Keep notes whose error flag is null. Notes flagged either 0 or 1 are dropped."""
    return noteevents.filter("iserror IS NULL")


def stay_notes(noteevents: DataFrame, stays: DataFrame) -> DataFrame:
    """Return one row per stay and valid note from its admission charted before or during the stay."""
    return join_notes(filter_valid_notes(noteevents), stays).select(
        *STAY_KEYS, "chartdate", "charttime", "category", "description", "text"
    )
