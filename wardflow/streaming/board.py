"""A live table of the latest and previous values of each bedside variable per stay."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number

from wardflow.cleaning.readings import chart_readings
from wardflow.incremental.live import IncrementalResult
from wardflow.incremental.table import Layout
from wardflow.operators.gathering import repartition_by_range
from wardflow.schemas import DOUBLE, FLAG, LONG, TEXT, TIME, build_schema

SERIES_KEY_SCHEMA = build_schema(icustay_id=LONG, intime=TIME, variable=TEXT)
SCHEMA = build_schema(
    SERIES_KEY_SCHEMA, charttime=TIME, row_id=LONG, value=DOUBLE, replaced=FLAG
)


def _get_latest_two_readings(readings: DataFrame) -> DataFrame:
    """Return the latest two readings per series, keeping the highest `row_id` per timestamp.

    Each task emits at most two rows per series.
    """
    deduplicated_df = readings.groupBy(*SERIES_KEY_SCHEMA.names, "charttime").agg(
        expr("max(row_id) AS row_id"),
        expr("max_by(value, row_id) AS value"),
        expr("max_by(replaced, row_id) AS replaced"),
    )
    recency = row_number().over(
        Window.partitionBy(*SERIES_KEY_SCHEMA.names).orderBy(desc("charttime"))
    )
    return (
        deduplicated_df.withColumn("recency", recency)
        .filter("recency <= 2")
        .drop("recency")
    )


class LatestReadings(IncrementalResult):
    """The latest two readings per stay and variable, partitioned by the stay's `intime`.

    A late-arriving reading never replaces a newer one, but can become the previous reading.
    """

    layout = Layout(SCHEMA, "intime", _get_latest_two_readings)

    def _apply(self, batch_id: int, rows: DataFrame) -> None:
        """Update the table with a batch of raw readings.

        Nearly every reading has a unique grouping key, so map-side aggregation would hold a whole
        input split in memory. The readings are first repartitioned into fixed-size ranges.
        """
        readings = chart_readings(
            rows, self.data.stays, self.ranged_items, ["intime", "row_id"]
        )
        by_range = repartition_by_range(
            readings.select(*SCHEMA.names), "icustay_id", "charttime"
        )
        self.table.append(batch_id, _get_latest_two_readings(by_range))

    def read(self) -> DataFrame:
        """Return one row per stay and variable with its latest and previous readings."""
        return (
            self.table.read()
            .groupBy("icustay_id", "variable")
            .agg(
                expr("max(charttime) AS charttime"),
                expr("max_by(value, charttime) AS value"),
                expr("max_by(replaced, charttime) AS replaced"),
                expr("if(count(*) > 1, min(charttime), NULL) AS previous_time"),
                expr(
                    "if(count(*) > 1, min_by(value, charttime), NULL) AS previous_value"
                ),
            )
        )
