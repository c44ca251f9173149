"""Shared pipeline stages, built as query plans over one delivery of raw tables."""

from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import asdict, dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardflow import schemas
from wardflow.cleaning import outliers, ranges
from wardflow.cleaning.readings import (
    CHART,
    LAB,
    chart_reading_parts,
    variable_readings,
)
from wardflow.cohorts import selection
from wardflow.cohorts.selection import STUDY_CRITERIA, Criteria
from wardflow.operators.unions import concatenate
from wardflow.preparation import admissions, codes, episodes, events, notes
from wardflow.preparation.stays import LOOKBACK_HOURS, attach_stays
from wardflow.series import hourly, stay_hours
from wardflow.sources.raw import RawTables
from wardflow.sources.tables import read_table
from wardflow.sources.workspace import materialize
from wardflow.vocabulary import DRUG_LISTS

# Filters rows by item. Applied before any other transformation.
ItemFilter = Callable[[DataFrame], DataFrame]
Stage = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Source:
    """A source location with preparation options. Every job accepts one in place of a path.

    Attributes:
        static_table: Precomputed Parquet table of static variables used for cohort selection.
        lookback_hours: Lookback window for matching lab results to a stay. Defaults to six hours,
            or to the value a prepared folder was written with.
        one_item_per_label: Whether to clean only the highest item of each label.
        keep_unitless: Whether hourly results include readings with no unit.
    """

    location: str
    static_table: str | None = None
    lookback_hours: float | None = None
    one_item_per_label: bool = False
    keep_unitless: bool = False

    @classmethod
    def of(cls, source: "str | Source") -> "Source":
        """Wrap a path in a `Source` with default options, or return a `Source` unchanged."""
        return source if isinstance(source, cls) else cls(str(source))

    def __str__(self) -> str:
        return self.location


class Dataset:
    """Prepared and cleaned tables as DataFrames. Raw tables are loaded on demand.

    `for_cohort` and `for_variables` filter stays and items before any join, so rows that a job
    would discard are never parsed or shuffled. If `source` is the output folder of an earlier
    preparation run, its stored tables are read instead of being recomputed.
    """

    def __init__(self, spark: SparkSession, source: str | Source) -> None:
        self.raw = RawTables(spark, source)
        self.options = Source.of(source)
        self._stays: DataFrame | None = None

    def settings(self) -> dict[str, object]:
        """Return the provenance metadata that a run must record with its outputs."""
        options = asdict(self.options) | {"lookback_hours": self.lookback_hours}
        del options["location"]
        return {"source": self.raw.source, **options}

    def with_stays(self, stays: DataFrame) -> "Dataset":
        """Return a copy restricted to `stays`, whose extra columns can be selected via `carry`."""
        dataset = copy(self)
        dataset._stays = stays
        return dataset

    def for_cohort(self, criteria: Criteria = STUDY_CRITERIA) -> "Dataset":
        """Return a copy restricted to the cohort, with its static variables in `stays`.

        The cohort is materialized once here because nearly every stage joins it.
        """
        return self.with_stays(materialize(self.cohort(criteria)))

    def for_variables(self, *variables: str) -> "Dataset":
        """Return a copy with ranges, and therefore readings, restricted to `variables`."""
        dataset = copy(self)
        dataset.ranged_items = self.ranged_items.filter(col("label").isin(*variables))
        return dataset

    @property
    def stays(self) -> DataFrame:
        """The stays that records are joined to."""
        return self.raw["icustays"] if self._stays is None else self._stays

    @property
    def lookback_hours(self) -> float:
        """The lookback window, in hours, for matching lab results to a stay."""
        hours = self.options.lookback_hours
        return (
            self.raw.run.get("lookback_hours", LOOKBACK_HOURS)
            if hours is None
            else hours
        )

    def items(self) -> DataFrame:
        """Return the item dictionary."""
        return self.raw.prepared("item_dictionary") or self.raw["d_items"]

    @cached_property
    def ranged_items(self) -> DataFrame:
        """The items that have a valid range, with their bounds."""
        variable_ranges = self.raw["variable_ranges"]
        return ranges.item_ranges(
            self.items(), variable_ranges, self.options.one_item_per_label
        )

    def variables(self) -> DataFrame:
        """Return the variables measured by at least one item, with their bounds."""
        return ranges.variable_bounds(self.ranged_items)

    def admission_summary(self) -> DataFrame:
        """Return the date, length of stay and visit number of each hospital admission."""
        stored = self.raw.prepared("admission_summary")
        return stored or admissions.admission_summary(self.raw["admissions"])

    def static_variables(self) -> DataFrame:
        """Return the demographics, age, length and visit number of each stay."""
        raw = self.raw
        if self.options.static_table:
            return read_table(
                raw.spark, self.options.static_table, schemas.STATIC_VARIABLES
            )
        return selection.static_variables(
            raw["patients"], raw["admissions"], raw["icustays"]
        )

    def cohort(self, criteria: Criteria = STUDY_CRITERIA) -> DataFrame:
        """Return the static variables of the stays that meet the criteria."""
        return selection.filter_cohort(self.static_variables(), criteria)

    def chart_events(
        self, carry: Sequence[str] = (), items: ItemFilter | None = None
    ) -> DataFrame:
        """Return valid bedside readings within their stay, unit-converted but not cleaned."""
        stored = self.raw.prepared("chart_events")
        return self._events(stored, "chartevents", events.chart_events, carry, items)

    def lab_events(
        self, carry: Sequence[str] = (), items: ItemFilter | None = None
    ) -> DataFrame:
        """Return deduplicated lab results per stay, unit-converted but not cleaned."""
        hours = self.lookback_hours
        lookback_matches = hours == self.raw.run.get("lookback_hours", LOOKBACK_HOURS)
        stored = self.raw.prepared("lab_events") if lookback_matches else None
        prepare = partial(events.lab_events, lookback_hours=hours)
        return self._events(stored, "labevents", prepare, carry, items)

    def with_a_range(self, df: DataFrame) -> DataFrame:
        """Filter to the items in `ranged_items`. Usable as an `ItemFilter`."""
        return outliers.filter_items_with_ranges(df, self.ranged_items)

    def clean_chart_events(self) -> DataFrame:
        """Return `chart_events` with outliers imputed."""
        return outliers.impute_outliers(self.chart_events(), self.ranged_items)

    def hourly_vitals(self, keep_unitless: bool = False) -> DataFrame:
        """Aggregate cleaned bedside readings by stay, item, unit and clock hour."""
        keep_unitless |= self.options.keep_unitless
        if self.raw.prepared("chart_events") is not None:
            return hourly.hourly_values(self.clean_chart_events(), keep_unitless)
        readings = self.raw["chartevents"]
        return hourly.hourly_vitals(
            readings, self.stays, self.ranged_items, keep_unitless
        )

    def chart_readings(self, carry: Sequence[str] = ()) -> DataFrame:
        """Return cleaned bedside readings labelled with their variable name."""
        ranged_events = self.chart_events(carry, self.with_a_range)
        return variable_readings(ranged_events, CHART, self.ranged_items, carry)

    def per_stay(
        self, stage: Stage, carry: Sequence[str] = (), if_gathered: Stage | None = None
    ) -> DataFrame:
        """Apply `stage` to `chart_readings`. The stage must process each stay independently.

        Very large (skewed) stays are processed separately from the rest. If the join already
        partitioned the rest by stay, their aggregations and windows need no further shuffle, and
        `if_gathered`, if given, replaces `stage` with a simpler variant that assumes small stays.
        """
        if self.raw.prepared("chart_events") is not None:
            return stage(self.chart_readings(carry))
        parts = chart_reading_parts(
            self.raw["chartevents"], self.stays, self.ranged_items, carry
        )
        stages = {False: stage, True: if_gathered or stage}
        return concatenate(
            *(stages[is_partitioned](df) for is_partitioned, df in parts.items())
        )

    def lab_readings(self, carry: Sequence[str] = ()) -> DataFrame:
        """Return cleaned lab results labelled with their variable name."""
        ranged_events = self.lab_events(carry, self.with_a_range)
        return variable_readings(ranged_events, LAB, self.ranged_items, carry)

    def readings(self, carry: Sequence[str] = ()) -> DataFrame:
        """Union cleaned bedside and lab readings. `carry` lists extra stay columns to keep."""
        return concatenate(self.chart_readings(carry), self.lab_readings(carry))

    def stay_hours(self) -> DataFrame:
        """Aggregate readings by stay, variable and hour since ICU admission."""
        return stay_hours.aggregate_stay_hours(self.readings(["intime"]))

    def first_day(self) -> DataFrame:
        """Aggregate the first 24 hours of readings by stay and variable."""
        return stay_hours.first_day_summary(self.readings(["intime"]))

    def drug_episodes(self) -> DataFrame:
        """Return in-stay infusion episodes. A prepared folder covers only the nine drug lists."""
        stored = self._of_stays(self._stored_drug_episodes())
        return stored or episodes.drug_episodes(self.raw["drug_durations"], self.stays)

    def ventilation_episodes(self) -> DataFrame:
        """Return ventilation episodes contained in their stay."""
        if stored := self._of_stays(self.raw.prepared("ventilation_episodes")):
            return stored
        return episodes.ventilation_episodes(
            self.raw["ventilation_durations"], self.stays
        )

    def treatment_episodes(self, carry: Sequence[str] = ()) -> DataFrame:
        """Return the episodes of all ten treatments in one table."""
        stored = self._stored_drug_episodes(), self.raw.prepared("ventilation_episodes")
        if all(stored):
            return self._of_stays(episodes.union_treatments(*stored), carry)
        return episodes.treatment_episodes(self._durations(), self.stays, carry)

    def time_on_treatment(self) -> DataFrame:
        """Return treatment episodes, clipping rather than dropping any that cross a stay boundary."""
        return episodes.clip_episodes_to_stays(self._durations(), self.stays)

    def stay_notes(self) -> DataFrame:
        """Return each stay's notes that have no error flag."""
        stored = self._of_stays(self.raw.prepared("stay_notes"))
        return stored or notes.stay_notes(self.raw["noteevents"], self.stays)

    def diagnosis_codes(self) -> DataFrame:
        """Return the ordered diagnosis codes of each stay."""
        if stored := self._of_stays(self.raw.prepared("diagnosis_codes")):
            return stored
        return codes.diagnosis_codes(
            self.raw["diagnoses_icd"], self.stays, self.raw["ccs_dx"]
        )

    def _durations(self) -> DataFrame:
        return episodes.union_treatments(
            self.raw["drug_durations"], self.raw["ventilation_durations"]
        )

    def _stored_drug_episodes(self) -> DataFrame | None:
        drug_tables = [self.raw.prepared(f"{drug}_episodes") for drug in DRUG_LISTS]
        return concatenate(*drug_tables) if all(drug_tables) else None

    def _of_stays(
        self, stored: DataFrame | None, carry: Sequence[str] = ()
    ) -> DataFrame | None:
        """Restrict a stored table to `stays`, or return None if there is no table."""
        if stored is None or (self._stays is None and not carry):
            return stored
        return attach_stays(stored, self.stays).select(*stored.columns, *carry)

    def _events(
        self,
        stored: DataFrame | None,
        raw_name: str,
        prepare: Callable[..., DataFrame],
        carry: Sequence[str],
        items: ItemFilter | None,
    ) -> DataFrame:
        filter_items = items or (lambda df: df)
        if stored is None or any(name not in self.stays.columns for name in carry):
            return prepare(filter_items(self.raw[raw_name]), self.stays, carry=carry)
        return self._of_stays(filter_items(stored), carry)
