"""Base class for results that are updated incrementally from deliveries."""

from abc import ABC, abstractmethod
from datetime import timedelta
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame

from wardflow.incremental.table import DeliveryTable, Layout
from wardflow.plans.dataset import Dataset
from wardflow.sources.workspace import materialize, scratch


class IncrementalResult(ABC):
    """A result stored in `folder` that applies each numbered delivery of raw rows at most once.

    Stays and ranges come from `data`. `period` is passed to `DeliveryTable`.
    """

    layout: ClassVar[Layout]

    def __init__(
        self, data: Dataset, folder: str, period: timedelta | None = None
    ) -> None:
        self.data = data
        self.folder = str(folder).rstrip("/")
        self.table = DeliveryTable(data.raw.spark, self.folder, self.layout, period)

    def apply(self, delivery_id: int, df: DataFrame) -> None:
        """Apply a delivery idempotently. If a run is interrupted, retry the same delivery."""
        with scratch():
            if not self.table.has(delivery_id):
                self._apply(delivery_id, df)
            self.table.compact()

    @abstractmethod
    def _apply(self, delivery_id: int, df: DataFrame) -> None:
        """Write a delivery to any side tables first, then to the main result table."""

    def read(self) -> DataFrame:
        """Return the current result."""
        return self.table.read()

    @cached_property
    def ranged_items(self) -> DataFrame:
        """Items with their ranges, materialized once and reused across deliveries."""
        return materialize(self.data.ranged_items, lasting=True)

    def side_table(self, name: str, layout: Layout) -> DeliveryTable:
        """Return an auxiliary table for internal state that is not exposed in the result."""
        return DeliveryTable(
            self.table.spark, f"{self.folder}/{name}", layout, self.table.period
        )
