"""A Parquet table with exactly-once deliveries, whose write cost scales with the delivery size.

Files are immutable. A delivery writes its rows to one folder per time partition, then writes a
small commit record listing the table's folders, so a failure before the commit leaves the table
unchanged. Rows that share a key across deliveries are merged on read. Compaction persists that
merge, and rewrites each row only a logarithmic number of times.
"""

import json
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr
from pyspark.sql.types import StructType

from wardflow.functions.times import DAY, HOUR, MICROSECOND, to_micros, period_number
from wardflow.operators.gathering import repartition_by_range
from wardflow.operators.screening import split_by_bloom_filter
from wardflow.operators.unions import concatenate
from wardflow.sources.files import Location
from wardflow.sources.workspace import materialize

DEFAULT_PERIOD = 30 * DAY

# A delivery is identified by a number or a name.
DeliveryId = int | str

# Maps each time partition to its data folders, oldest first. A folder name is prefixed with its
# compaction level: the number of times its rows have been compacted.
PartitionFolders = dict[str, list[str]]


@dataclass(frozen=True)
class CommitRecord:
    """The table state after commit `number`. `wrote` names the data folder its delivery wrote."""

    period_micros: int
    number: int = 0
    delivery: str = ""
    wrote: str = ""
    periods: PartitionFolders = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Layout:
    """A table's schema, the non-null `time` column it is partitioned on, and its merge rules.

    `combine` merges rows from consecutive deliveries as if they had arrived in a single delivery.
    `key` distinguishes new rows from existing ones; only its `nullable` columns may be null, and
    those use null-safe equality. Rows that merge or share a key must have the same time. Files are
    sorted by time, or by `order`, so that lookups of existing rows can skip most of the data.

    If both `combine` and `key` are set, `combine` must be a no-op for a row with a unique key. If
    `divided` is false, rows are written to a single partition without a shuffle or a sort.
    """

    schema: StructType
    time: str
    combine: Callable[[DataFrame], DataFrame] | None = None
    key: Sequence[str] = ()
    nullable: Sequence[str] = ()
    order: str | None = None
    divided: bool = True


class DeliveryTable:
    """A table loaded incrementally from deliveries. Supports one writer at a time.

    `period` is the time span of a partition. It must be at least an hour, defaults to 30 days and
    is fixed by the first delivery.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: Layout,
        period: timedelta | None = None,
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.layout = layout
        self._known = CommitRecord(to_micros(period or DEFAULT_PERIOD))
        self.period = self._latest().period_micros * MICROSECOND
        if period not in (None, self.period):
            raise ValueError(
                f"{self.folder} was created with another period: {self.period}"
            )
        if self.period < HOUR:
            raise ValueError(f"a period of {self.period} is shorter than an hour")
        self._period_of_row = period_number(layout.time, self.period).alias("period")
        self._order = layout.order or layout.time

    def deliveries(self) -> int:
        """Return the number of committed deliveries."""
        return self._latest().number

    def has(self, delivery: DeliveryId) -> bool:
        """Return whether a delivery has been committed."""
        return self._receipt_of(delivery) is not None

    def notes(self, after: DeliveryId | None = None) -> dict[str, str]:
        """Return the accumulated commit metadata, as of now or just `after` a given delivery."""
        return (self._latest() if after is None else self._receipt_of(after)).notes

    def read(self) -> DataFrame:
        """Read a snapshot as of the latest delivery. Later deliveries do not change the result."""
        return self._combined(self._latest().periods)

    def read_parts(self) -> DataFrame:
        """Read the rows as stored, without merging across deliveries."""
        return self._scan(self._latest().periods)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the stored rows within the partitions and the sort column range of `df`."""
        return self._around(self._latest().periods, df)

    def unknown_before(
        self, delivery: DeliveryId, df: DataFrame, origin: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows of `df` whose key did not exist before a delivery, committed or not.

        Only keys are shuffled, unless the matching keys are too many to broadcast. If given,
        `origin` supplies the keys: a cheaper DataFrame with at least the same keys and times.
        """
        commit = self._receipt_of(delivery)
        version = commit.number - 1 if commit else self.deliveries()
        if not (version and (partitions := self._receipt(version).periods)):
            return df
        keys_df = df if origin is None else origin
        existing_df = self._by_key(
            self._around(partitions, keys_df), keys_df, "left_semi"
        )
        return self._by_key(
            df, materialize(existing_df.select(*self.layout.key)), "left_anti"
        )

    def written_by(self, delivery: DeliveryId) -> DataFrame:
        """Read the rows a committed delivery wrote; for `insert_new`, only the inserted rows."""
        commit = self._receipt_of(delivery)
        periods = (
            period
            for period, folders in commit.periods.items()
            if commit.wrote in folders
        )
        return self._scan({period: [commit.wrote] for period in periods})

    def append(
        self,
        delivery: DeliveryId,
        df: DataFrame | None,
        /,
        *,
        gathered: bool = False,
        **notes: str,
    ) -> None:
        """Atomically append pre-merged rows, if any, and notes. No stored row is read or rewritten.

        Set `gathered` if the rows are already shuffled. They are then written without rebalancing,
        one file per task and period. Range partitioning by time produces the fewest files.
        """
        base_commit = self._latest()
        if not self.has(delivery):
            pending_commit = (
                base_commit if df is None else self._write(base_commit, df, 0, gathered)
            )
            self._commit(
                delivery, replace(pending_commit, notes=base_commit.notes | notes)
            )

    def insert_new(
        self, delivery: DeliveryId, df: DataFrame, origin: DataFrame | None = None
    ) -> None:
        """Insert the distinct rows of `df` whose key is new; see `unknown_before` for `origin`.

        A single shuffle both deduplicates the rows and keeps the file count low.
        """
        if self.has(delivery):
            return
        if origin is None and self._latest().periods:
            df = materialize(df)
        time_column = self.layout.time
        nullable_columns = self.layout.nullable
        secondary_keys = [
            name
            for name in self.layout.key
            if name not in (time_column, *nullable_columns)
        ]
        new_df = repartition_by_range(
            self.unknown_before(delivery, df, origin), time_column, *secondary_keys
        )
        self.append(delivery, new_df.distinct(), gathered=True)

    def compact(self, fan_in: int = 8) -> None:
        """Compact each partition's newest same-level folders once there are at least `fan_in`.

        They are merged into a single folder at the next compaction level.
        """
        while candidates := _find_compaction_candidates(
            (base_commit := self._latest()).periods, fan_in
        ):
            level = min(_compaction_level(run[0]) for run in candidates.values())
            runs = {
                period: run
                for period, run in candidates.items()
                if _compaction_level(run[0]) == level
            }
            retained_folders = {
                period: base_commit.periods[period][: -len(run)]
                for period, run in runs.items()
            }
            pruned_commit = replace(
                base_commit, periods=base_commit.periods | retained_folders
            )
            pending_commit = self._write(pruned_commit, self._combined(runs), level + 1)
            self._commit(f"compaction-{base_commit.number}", pending_commit)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders, which a retention job can remove between deliveries."""
        active_paths = set(self._paths(self._latest().periods))
        data_folders = self._location("data/*").matching_names()
        all_paths = (
            self._path(folder, period)
            for folder in data_folders
            for period in self._periods_in(folder)
        )
        return sorted(set(all_paths) - active_paths)

    def _by_key(self, left_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
        keys_df = right_df.selectExpr(
            *(f"{name} AS _{name}" for name in self.layout.key)
        )
        join_condition = " AND ".join(
            (
                f"{name} <=> _{name}"
                if name in self.layout.nullable
                else f"{name} = _{name}"
            )
            for name in self.layout.key
        )
        return left_df.join(keys_df, expr(join_condition), how)

    def _around(self, partitions: PartitionFolders, df: DataFrame) -> DataFrame:
        range_aggs = (
            collect_set(self._period_of_row),
            F.min(self._order),
            F.max(self._order),
        )
        affected_periods, lower_bound, upper_bound = (
            column[0].as_py() for column in df.agg(*range_aggs).toArrow().columns
        )
        if self.layout.divided:
            pruned_df = self._combined(
                {
                    p: folders
                    for p, folders in partitions.items()
                    if int(p) in affected_periods
                }
            )
        else:
            period = period_number(self.layout.time, self.period)
            pruned_df = self._combined(partitions).filter(period.isin(affected_periods))
        return pruned_df.filter(col(self._order).between(lower_bound, upper_bound))

    def _combined(self, partitions: PartitionFolders) -> DataFrame:
        partitions_to_merge = {
            period: folders
            for period, folders in partitions.items()
            if len(folders) > 1
        }
        if not (partitions_to_merge and self.layout.combine):
            return self._scan(partitions)
        single_folder_df = self._scan(
            {
                p: folders
                for p, folders in partitions.items()
                if p not in partitions_to_merge
            }
        )
        if self.layout.key:
            base_df = self._scan(
                {period: folders[:1] for period, folders in partitions_to_merge.items()}
            )
            delta_df = self._scan(
                {period: folders[1:] for period, folders in partitions_to_merge.items()}
            )
            candidates_df, unmatched_df = split_by_bloom_filter(
                base_df, delta_df, self.layout.key
            )
            return concatenate(
                single_folder_df,
                unmatched_df,
                self.layout.combine(concatenate(candidates_df, delta_df)),
            )
        if 2 * len(partitions_to_merge) > len(partitions):
            # Avoiding a union preserves the partitioning, which saves a shuffle in a later join.
            return self.layout.combine(self._scan(partitions)).select(
                *self.layout.schema.names
            )
        return concatenate(
            single_folder_df, self.layout.combine(self._scan(partitions_to_merge))
        )

    def _write(
        self,
        base_commit: CommitRecord,
        df: DataFrame,
        level: int,
        gathered: bool = False,
    ) -> CommitRecord:
        """Write rows to a new data folder and return the pending commit record.

        Rebalancing by period keeps the file count low; Spark splits oversized partitions.
        """
        data_folder = f"{level}-{uuid.uuid4().hex}"
        if self.layout.divided:
            with_period_df = df.select(*self.layout.schema.names, self._period_of_row)
            partitioned_df = (
                with_period_df
                if gathered
                else with_period_df.hint("rebalance", "period")
            )
            sorted_df = partitioned_df.sortWithinPartitions("period", self._order)
            sorted_df.write.parquet(
                f"{self.folder}/data/{data_folder}", partitionBy="period"
            )
        else:
            df.select(*self.layout.schema.names).write.parquet(
                self._path(data_folder, "0")
            )
        updated_partitions = {
            p: [*base_commit.periods.get(p, []), data_folder]
            for p in self._periods_in(data_folder)
        }
        return replace(
            base_commit,
            wrote=data_folder,
            periods=base_commit.periods | updated_partitions,
        )

    def _commit(self, delivery: DeliveryId, pending_commit: CommitRecord) -> None:
        """Index the previous commit by its delivery id, then write the next commit record."""
        index_file = self._location(f"deliveries/{pending_commit.delivery}")
        if pending_commit.number and not index_file.exists():
            index_file.write_text(str(pending_commit.number))
        new_commit = replace(
            pending_commit, number=pending_commit.number + 1, delivery=str(delivery)
        )
        try:
            self._receipt_file(new_commit.number).write_text(
                json.dumps(asdict(new_commit))
            )
        except FileExistsError as error:
            raise RuntimeError(
                f"another writer changed {self.folder} meanwhile"
            ) from error

    def _latest(self) -> CommitRecord:
        """Find the latest commit by exponential search, without listing the directory.

        This relies on commits being numbered without gaps.
        """
        version, step = self._known.number, 1
        while step:
            if self._receipt_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._known.number:
            self._known = self._receipt(version)
        return self._known

    def _receipt_of(self, delivery: DeliveryId) -> CommitRecord | None:
        if not re.fullmatch(r"[A-Za-z0-9_-]+", str(delivery)):
            raise ValueError(
                f"the name {delivery!r} may only hold letters, digits, - and _"
            )
        if self._latest().delivery == str(delivery):
            return self._known
        index_file = self._location(f"deliveries/{delivery}")
        return (
            self._receipt(int(index_file.read_text())) if index_file.exists() else None
        )

    def _receipt(self, version: int) -> CommitRecord:
        return CommitRecord(**json.loads(self._receipt_file(version).read_text()))

    def _receipt_file(self, version: int) -> Location:
        return self._location(f"receipts/{version:010d}.json")

    def _periods_in(self, data_folder: str) -> list[str]:
        names = self._location(f"data/{data_folder}/period=*").matching_names()
        return [name.removeprefix("period=") for name in names]

    def _scan(self, partitions: PartitionFolders) -> DataFrame:
        if not partitions:
            return self.spark.range(1).to(self.layout.schema).limit(0)
        return self.spark.read.schema(self.layout.schema).parquet(
            *self._paths(partitions)
        )

    def _paths(self, partitions: PartitionFolders) -> list[str]:
        return [
            self._path(folder, period)
            for period, folders in partitions.items()
            for folder in folders
        ]

    def _path(self, data_folder: str, period: str) -> str:
        return f"{self.folder}/data/{data_folder}/period={period}"

    def _location(self, name: str) -> Location:
        return Location(self.spark, f"{self.folder}/{name}")


def _compaction_level(data_folder: str) -> int:
    return int(data_folder.partition("-")[0])


def _latest_same_level_folders(folders: list[str]) -> list[str]:
    return list(
        takewhile(
            lambda folder: _compaction_level(folder) == _compaction_level(folders[-1]),
            reversed(folders),
        )
    )


def _find_compaction_candidates(
    partitions: PartitionFolders, fan_in: int
) -> PartitionFolders:
    runs = {
        period: _latest_same_level_folders(folders)
        for period, folders in partitions.items()
    }
    return {period: run for period, run in runs.items() if len(run) >= max(fan_in, 2)}
