"""Maintain current readings as later entries correct or retract earlier ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from wardflow.incremental.live import IncrementalResult
from wardflow.incremental.table import Layout
from wardflow.operators.gathering import repartition_by_range
from wardflow.preparation.events import NOT_FLAGGED_AS_ERROR
from wardflow.schemas import INT, LONG, TEXT, TIME, build_schema

READING_KEY_SCHEMA = build_schema(icustay_id=LONG, itemid=LONG, charttime=TIME)
ENTRY_SCHEMA = build_schema(
    READING_KEY_SCHEMA,
    row_id=LONG,
    storetime=TIME,
    value=TEXT,
    valueuom=TEXT,
    error=INT,
)

LEDGER_LAYOUT = Layout(
    build_schema(charttime=TIME, row_id=LONG),
    "charttime",
    key=["row_id"],
    order="row_id",
    divided=False,
)


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return each reading's latest entry by `storetime` (null is oldest), then highest `row_id`."""
    latest = expr("max(struct(storetime, row_id, value, valueuom, error)) AS winner")
    aggregated = entries.groupBy(*READING_KEY_SCHEMA.names).agg(
        latest, expr("sum(entry_count) AS entry_count")
    )
    return aggregated.select(*READING_KEY_SCHEMA.names, "winner.*", "entry_count")


class CurrentReadings(IncrementalResult):
    """The latest entry for each stay, item and `charttime`, regardless of delivery order.

    A ledger of entry IDs deduplicates redelivered rows. Retracted readings are kept as tombstones
    and filtered out on read, so that a late-arriving older entry cannot restore them.
    """

    layout = Layout(
        build_schema(ENTRY_SCHEMA, entry_count=LONG),
        "charttime",
        _get_latest_entries,
        READING_KEY_SCHEMA.names,
    )

    def _apply(self, delivery_id: int, df: DataFrame) -> None:
        """Upsert a delivery's readings, including retractions."""
        entries = df.dropna(subset=READING_KEY_SCHEMA.names).select(*ENTRY_SCHEMA.names)
        ledger = self.side_table("entries", LEDGER_LAYOUT)
        new_entries = ledger.unknown_before(delivery_id, entries)
        ledger.append(delivery_id, new_entries)
        deduplicated = repartition_by_range(
            new_entries, "charttime", "icustay_id", "itemid"
        ).distinct()
        latest_entries = _get_latest_entries(
            deduplicated.withColumn("entry_count", lit(1))
        )
        self.table.append(delivery_id, latest_entries, gathered=True)
        ledger.compact()

    def read(self) -> DataFrame:
        """Return the current, non-retracted readings, each with its distinct entry count."""
        return self.table.read().filter(NOT_FLAGGED_AS_ERROR).drop("error")
