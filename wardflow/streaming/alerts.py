"""Low blood pressure readings matched with the drug starts that follow them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from wardflow.cleaning.readings import chart_readings
from wardflow.functions.times import HOUR, period_number, shift
from wardflow.incremental.live import IncrementalResult
from wardflow.incremental.table import Layout
from wardflow.operators.joins import lookup_join
from wardflow.operators.unions import concatenate
from wardflow.preparation.episodes import drug_episodes
from wardflow.schemas import DOUBLE, LONG, TEXT, TIME, build_schema
from wardflow.vocabulary import ANY_VASOPRESSOR, HYPOTENSION_THRESHOLD, MEAN_PRESSURE

# A signal is either a hypotension alert (`pressure` is set) or a drug start (`drug` is set).
SIGNAL_SCHEMA = build_schema(icustay_id=LONG, time=TIME, drug=TEXT)
MATCH_SCHEMA = build_schema(icustay_id=LONG, charttime=TIME, drug=TEXT, starttime=TIME)


def _aggregate_min_pressure(rows: DataFrame) -> DataFrame:
    group_keys = [name for name in rows.columns if name != "pressure"]
    return rows.groupBy(*group_keys).agg(F.min("pressure").alias("pressure"))


class PressureBeforeDrug(IncrementalResult):
    """Joins low pressure readings to drug starts in the same stay at most `within` later.

    The input is the union (`concatenate`) of the reading and drug episode streams. All alerts and
    starts are retained, so either side can arrive arbitrarily late.
    """

    layout = Layout(
        build_schema(MATCH_SCHEMA, pressure=DOUBLE),
        "charttime",
        _aggregate_min_pressure,
    )
    signal_layout = Layout(
        build_schema(SIGNAL_SCHEMA, pressure=DOUBLE), "time", _aggregate_min_pressure
    )
    within = HOUR

    def _apply(self, batch_id: int, rows: DataFrame) -> None:
        """Append the batch's signals and join them to all stored signals that are close in time."""
        signals = self.side_table("signals", self.signal_layout)
        signals.append(batch_id, self._signals_in(rows))
        new_df = signals.written_by(batch_id)
        times = array(
            shift("time", -self.within), col("time"), shift("time", self.within)
        )
        nearby_df = signals.read_around(new_df.select(explode(times).alias("time")))
        matches = concatenate(
            self._match(new_df, nearby_df), self._match(nearby_df, new_df)
        )
        self.table.append(batch_id, _aggregate_min_pressure(matches))
        signals.compact()

    def _signals_in(self, rows: DataFrame) -> DataFrame:
        pressure_items = self.ranged_items.filter(col("label") == MEAN_PRESSURE)
        alerts = (
            chart_readings(rows.filter("drug IS NULL"), self.data.stays, pressure_items)
            .filter(col("value") < HYPOTENSION_THRESHOLD)
            .selectExpr("icustay_id", "charttime AS time", "value AS pressure")
        )
        episodes = drug_episodes(
            rows.filter(col("drug") != ANY_VASOPRESSOR), self.data.stays
        )
        starts = episodes.selectExpr("icustay_id", "starttime AS time", "drug")
        return _aggregate_min_pressure(concatenate(alerts, starts))

    def _match(self, alert_signals: DataFrame, start_signals: DataFrame) -> DataFrame:
        """Range join each start to alerts, checking only its own time bin and the previous one."""
        time_bin = period_number("time", self.within)
        alerts = alert_signals.filter("drug IS NULL").select(
            "icustay_id",
            time_bin.alias("block"),
            col("time").alias("charttime"),
            "pressure",
        )
        starts = start_signals.filter("drug IS NOT NULL").select(
            "icustay_id",
            explode(array(time_bin - 1, time_bin)).alias("block"),
            col("time").alias("starttime"),
            "drug",
        )
        in_range = col("starttime").between(
            col("charttime"), shift("charttime", self.within)
        )
        return (
            lookup_join(alerts, starts, ["icustay_id", "block"])
            .filter(in_range)
            .drop("block")
        )
