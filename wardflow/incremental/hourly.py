"""Incrementally update hourly vitals for late readings, revised ranges and corrected stays."""

import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, expr, lit, nanvl, when, xxhash64

from wardflow.cleaning import outliers
from wardflow.functions.times import HOUR, period_number
from wardflow.incremental.live import IncrementalResult
from wardflow.incremental.table import DeliveryId, DeliveryTable, Layout
from wardflow.operators.gathering import repartition_by_range
from wardflow.operators.screening import split_by_bloom_filter
from wardflow.operators.sizing import is_broadcastable
from wardflow.operators.unions import concatenate
from wardflow.preparation.events import (
    normalize_units,
    parse_values,
    filter_valid_chart_rows,
)
from wardflow.preparation.stays import (
    attach_stays,
    join_within_stay,
    salted_join_within_stay,
)
from wardflow.schemas import (
    DOUBLE,
    FLAG,
    HOURLY_VALUES,
    INT,
    LONG,
    TEXT,
    TIME,
    build_schema,
)
from wardflow.series.hourly import (
    HOUR_KEYS,
    HOUR_NUMBER,
    SERIES_HOUR_KEYS,
    merge_hourly_aggregates,
    aggregate_hourly,
    with_hour,
    with_mean,
)
from wardflow.sources.tables import read_table, save_table
from wardflow.sources.workspace import materialize, scratch

_RULE_COLUMNS = ("valid_low", "valid_high", "impute")
_OLD_RULE_COLUMNS = tuple(f"old_{name}" for name in _RULE_COLUMNS)
_STAY_COLUMNS = ("icustay_id", "hadm_id", "intime", "outtime")

# Readings are stored after parsing and unit conversion, but before cleaning and the stay join.
_READING_SCHEMA = build_schema(
    subject_id=LONG,
    icustay_id=LONG,
    charttime=TIME,
    itemid=LONG,
    value=DOUBLE,
    valueuom=TEXT,
    delivery=INT,
)


def _merge_hourly_sums(hours: DataFrame) -> DataFrame:
    """Merge each hour's partial aggregates, ignoring versions before its latest restatement."""
    hour_window = Window.partitionBy(*SERIES_HOUR_KEYS)
    restated_version = F.max(when(col("restates"), col("version"))).over(hour_window)
    return merge_hourly_aggregates(
        hours.withColumn("since", restated_version).filter(
            "since IS NULL OR version >= since"
        ),
        last_delivery=F.max("last_delivery"),
        version=F.max("version"),
        restates=bool_or("restates"),
    )


class HourlyVitals(IncrementalResult):
    """Hourly vitals aggregated from all delivered readings, using the current stays and ranges.

    Stays and ranges are initialized from `data` and stored with the table; only `revise_ranges`
    and `revise_stays` change them. Each delivery appends its own partial sums. Its uncleaned
    readings are also stored, so that a revision can recompute the affected hours.
    """

    layout = Layout(
        build_schema(HOURLY_VALUES, last_delivery=INT, version=INT, restates=FLAG),
        "charttime_start",
        _merge_hourly_sums,
    )

    def read(self) -> DataFrame:
        """Return the current hourly aggregates, each with its last contributing delivery."""
        return self.table.read().filter("value_count > 0").drop("version", "restates")

    def start(self) -> None:
        """Initialize the table with the stays, ranges and options of `data`, if it is new."""
        if not self.table.deliveries():
            self.table.append(
                "start",
                None,
                stays=self._keep(self.data.stays.select(*_STAY_COLUMNS)),
                ranges=self._keep(self.data.ranged_items),
                unitless="kept" if self.data.options.keep_unitless else "dropped",
            )

    def revise_ranges(self, name: str, revised_items: DataFrame) -> DataFrame:
        """Apply revised `item_ranges` and return the changed hours. Idempotent per `name`.

        `changed_count` is the number of an hour's readings that are now cleaned differently. A
        Bloom filter prunes unaffected hours before the readings are joined and aggregated.
        """
        change_id = f"ranges-{name}"
        with scratch():
            self._catch_up()
            if not self.table.has(change_id):
                rules = materialize(
                    _find_changed_rules(self._noted("ranges"), revised_items)
                )
                readings = outliers.filter_items_with_ranges(
                    self._readings.read(), rules
                )
                affected_readings = outliers.with_ranges(readings, rules).filter(
                    _is_affected_by_rule_change()
                )
                bloom_keys = ["icustay_id", "itemid", period_number("charttime", HOUR)]
                candidates, _ = split_by_bloom_filter(
                    readings, affected_readings, bloom_keys
                )
                events = join_within_stay(candidates, self._noted("stays"))
                changed_hours = materialize(
                    _find_hours_to_recompute(outliers.with_ranges(events, rules))
                )
                notes = {
                    "ranges": self._keep(revised_items),
                    "changed": self._keep(changed_hours),
                }
                self._add(change_id, changed_hours, restates=True, **notes)
        keys = ("subject_id", "icustay_id", "itemid", "valueuom", "charttime_start")
        report = self._noted("changed", change_id)
        return report.selectExpr(
            *keys, "changed_count", "old_avg", "value_avg AS new_avg"
        )

    def revise_stays(self, name: str, stays: DataFrame) -> None:
        """Upsert the given stays, leaving all others unchanged. Idempotent per `name`.

        Hourly rows for those stays may be inserted, updated or deleted. Hours strictly inside both
        the old and new bounds are not recomputed, provided the admission is unchanged.
        """
        change_id = f"stays-{name}"
        with scratch():
            self._catch_up()
            if self.table.has(change_id):
                return
            changed_stays = materialize(
                stays.select(*_STAY_COLUMNS).subtract(self._noted("stays"))
            )
            time_bounds = (
                changed_stays.agg(F.min("intime"), F.max("outtime")).toArrow().columns
            )
            in_time_range = col("charttime").between(
                *(bound[0].as_py() for bound in time_bounds)
            )
            revised_stays = materialize(
                _with_unchanged_hour_range(changed_stays, self._noted("stays"))
            )
            stored_hours = attach_stays(
                self.table.read_parts().select(*HOUR_KEYS), revised_stays
            )
            stale_hours = (
                stored_hours.filter(_is_affected_by_stay_change("charttime_start"))
                .select(*HOUR_KEYS)
                .distinct()
            )
            tombstones = stale_hours.withColumn("value_count", lit(0).cast("long"))
            readings = self._readings.read().filter(in_time_range)
            hours = concatenate(
                self._hours(
                    readings, revised_stays, _is_affected_by_stay_change("charttime")
                ),
                tombstones.repartitionByRange("charttime_start", "icustay_id"),
            )
            unchanged_stays = self._noted("stays").join(
                changed_stays, "icustay_id", "left_anti"
            )
            snapshot_path = self._keep(concatenate(unchanged_stays, changed_stays))
            self._add(
                change_id, hours, restates=True, gathered=True, stays=snapshot_path
            )

    def _apply(self, delivery_id: int, df: DataFrame) -> None:
        self._catch_up()
        unit_cols = [] if self.table.notes()["unitless"] == "kept" else ["valueuom"]
        required_cols = ["subject_id", "icustay_id", "charttime", *unit_cols]
        df = filter_valid_chart_rows(df).dropna(subset=required_cols)
        readings = normalize_units(parse_values(df)).withColumn(
            "delivery", lit(delivery_id)
        )
        self._readings.append(delivery_id, readings, newest=str(delivery_id))
        self._catch_up()
        self._readings.compact()

    def _catch_up(self) -> None:
        """Aggregate the latest stored delivery if pending, including after an interrupted run."""
        self.start()
        latest_id = self._readings.notes().get("newest")
        if latest_id is not None and not self.table.has(latest_id):
            hours = self._hours(
                self._readings.written_by(latest_id), self._noted("stays")
            )
            self._add(latest_id, hours, restates=False, gathered=True)

    def _hours(
        self, readings: DataFrame, stays: DataFrame, predicate: Column | str = "true"
    ) -> DataFrame:
        """Compute write-ready hourly sums in one shuffle, reusing the join's shuffle if any."""
        hour = period_number("charttime", HOUR)
        events = salted_join_within_stay(
            readings, stays, xxhash64("itemid", hour)
        ).filter(predicate)
        if is_broadcastable(stays):
            events = repartition_by_range(
                with_hour(events), HOUR_NUMBER, "icustay_id", "itemid"
            )
        return _aggregate_hourly_sums(
            outliers.impute_outliers(events, self._noted("ranges"))
        )

    def _add(
        self,
        change_id: DeliveryId,
        hours: DataFrame,
        restates: bool,
        gathered: bool = False,
        **notes: str,
    ) -> None:
        version_cols = {
            "version": lit(self.table.deliveries()),
            "restates": lit(restates),
        }
        self.table.append(
            change_id, hours.withColumns(version_cols), gathered=gathered, **notes
        )

    @cached_property
    def _readings(self) -> DeliveryTable:
        return self.side_table(
            "readings", Layout(_READING_SCHEMA, "charttime", divided=False)
        )

    def _keep(self, df: DataFrame) -> str:
        """Save a snapshot in the table's folder and return its relative path.

        The snapshot takes effect only once a commit records the path in its metadata.
        """
        snapshot_path = f"noted/{uuid.uuid4().hex}"
        save_table(df, f"{self.folder}/{snapshot_path}")
        return snapshot_path

    def _noted(self, key: str, as_of: DeliveryId | None = None) -> DataFrame:
        return read_table(
            self.table.spark, f"{self.folder}/{self.table.notes(as_of)[key]}"
        )


def _aggregate_hourly_sums(events: DataFrame, *extra_aggs: str) -> DataFrame:
    """Aggregate cleaned events by hour. An hour with only null or NaN values has a count of 0."""
    numeric_events = events.withColumn("value", expr("nanvl(value, NULL)"))
    base_aggs = (
        "sum(value) AS value_sum",
        "count(value) AS value_count",
        "max(delivery) FILTER (WHERE value IS NOT NULL) AS last_delivery",
    )
    return with_mean(
        aggregate_hourly(numeric_events, *map(expr, (*base_aggs, *extra_aggs)))
    )


def _with_unchanged_hour_range(
    changed_stays: DataFrame, old_stays: DataFrame
) -> DataFrame:
    """Add the exclusive bounds of each changed stay's unaffected hours, as offsets from `intime`.

    The bounds are null if the stay is new or duplicated, lacks `intime` or `outtime`, or has moved
    to another admission.
    """
    old_versions = old_stays.join(changed_stays, "icustay_id", "left_semi").withColumn(
        "old", lit(True)
    )
    is_comparable = """count(*) = 2 AND count(old) = 1 AND count(hadm_id, intime, outtime) = 2
        AND min(hadm_id) = max(hadm_id)"""
    overlaps = (
        concatenate(changed_stays, old_versions)
        .groupBy("icustay_id")
        .agg(
            expr(f"if({is_comparable}, max(intime), NULL) AS settled_after"),
            expr(f"if({is_comparable}, min(outtime), NULL) AS settled_before"),
        )
    )
    bounds = {name: _hour_of_stay(name) for name in ("settled_after", "settled_before")}
    return changed_stays.join(overlaps, "icustay_id").withColumns(bounds)


def _hour_of_stay(time_col: str) -> Column:
    return period_number(time_col, HOUR) - period_number("intime", HOUR)


def _is_affected_by_stay_change(time_col: str) -> Column:
    """Check whether a stay change can affect the hour containing `time_col`.

    Requires the bounds added by `_with_unchanged_hour_range`.
    """
    hour = _hour_of_stay(time_col)
    return ~((hour > col("settled_after")) & (hour < col("settled_before"))).eqNullSafe(
        True
    )


def _find_changed_rules(old_items: DataFrame, new_items: DataFrame) -> DataFrame:
    old_rules = old_items.select("itemid", *_RULE_COLUMNS).toDF(
        "itemid", *_OLD_RULE_COLUMNS
    )
    joined_rules = new_items.select("itemid", *_RULE_COLUMNS).join(
        old_rules, "itemid", "full"
    )
    return joined_rules.filter(array(*_RULE_COLUMNS) != array(*_OLD_RULE_COLUMNS))


def _is_affected_by_rule_change() -> Column:
    was_outlier, is_outlier = (
        outliers.is_implausible(*cols[:2]).eqNullSafe(True)
        for cols in (_OLD_RULE_COLUMNS, _RULE_COLUMNS)
    )
    return (was_outlier != is_outlier) | (is_outlier & expr("impute <> old_impute"))


def _find_hours_to_recompute(events: DataFrame) -> DataFrame:
    """Return new aggregates for hours where the old and new rules clean any event differently."""
    compared_events = events.withColumns(
        {
            "old": nanvl(outliers.cleaned_value(*_OLD_RULE_COLUMNS), lit(None)),
            "differs": _is_affected_by_rule_change(),
        }
    )
    hours = _aggregate_hourly_sums(
        compared_events.withColumn("value", outliers.cleaned_value(*_RULE_COLUMNS)),
        "count_if(differs) AS changed_count",
        "avg(old) AS old_avg",
    )
    return hours.filter("changed_count > 0")
