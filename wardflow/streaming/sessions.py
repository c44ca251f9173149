"""Sessionization of bedside readings to reveal gaps in monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardflow.functions.times import HOUR, period_number
from wardflow.incremental.live import IncrementalResult
from wardflow.incremental.table import Layout
from wardflow.operators.intervals import merge_intervals
from wardflow.preparation.events import filter_valid_chart_rows
from wardflow.preparation.stays import join_within_stay
from wardflow.schemas import LONG, TIME, build_schema

STAY_KEY_SCHEMA = build_schema(icustay_id=LONG, intime=TIME)
SCHEMA = build_schema(
    STAY_KEY_SCHEMA, session_start=TIME, session_end=TIME, reading_count=LONG
)

MAX_SESSION_GAP = 4 * HOUR


def _merge_sessions(pieces: DataFrame) -> DataFrame:
    sessions = merge_intervals(
        pieces,
        STAY_KEY_SCHEMA.names,
        "session_start",
        "session_end",
        MAX_SESSION_GAP,
        "reading_count",
    )
    return sessions.drop("number").withColumnRenamed("count", "reading_count")


class ChartingSessions(IncrementalResult):
    """Per-stay sessions of readings at most `MAX_SESSION_GAP` apart, partitioned by `intime`.

    A late-arriving reading can extend an existing session or merge two sessions.
    """

    layout = Layout(SCHEMA, "intime", _merge_sessions)

    def _apply(self, batch_id: int, rows: DataFrame) -> None:
        """Update the sessions with a batch of raw readings."""
        # Readings in one time bin of width MAX_SESSION_GAP always share a session, so
        # pre-aggregate each bin to a single row.
        partial_sessions = (
            join_within_stay(filter_valid_chart_rows(rows), self.data.stays)
            .groupBy(
                *STAY_KEY_SCHEMA.names,
                period_number("charttime", MAX_SESSION_GAP).alias("block")
            )
            .agg(
                expr("min(charttime) AS session_start"),
                expr("max(charttime) AS session_end"),
                expr("count(*) AS reading_count"),
            )
        )
        self.table.append(batch_id, _merge_sessions(partial_sessions))

    def read(self) -> DataFrame:
        """Return the sessions computed so far."""
        return self.table.read().drop("intime")
