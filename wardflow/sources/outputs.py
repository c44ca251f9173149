"""Output folders that let an interrupted run resume."""

import json
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from wardflow.operators.concurrency import run_concurrently
from wardflow.operators.unions import concatenate
from wardflow.sources.delimited import read_csv, write_csv
from wardflow.sources.files import Location
from wardflow.sources.tables import read_table, save_table
from wardflow.sources.workspace import new_folder_path

Plan = Callable[[], DataFrame]

_SETTINGS_FILE = "_settings.json"


def read_run_settings(spark: SparkSession, folder: str) -> dict | None:
    """Return the settings of the run that wrote `folder`, or None if it is not a run folder."""
    settings_file = Location(spark, f"{folder}/{_SETTINGS_FILE}")
    return json.loads(settings_file.read_text()) if settings_file.exists() else None


def list_completed_outputs(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map the name of each output in `folder` to its format, "parquet" or "csv"."""

    def glob_names(pattern: str) -> Iterator[str]:
        return Location(spark, f"{folder}/{pattern}").matching_names()

    names = sorted(glob_names("[^_.]*"))
    return {
        name: "csv" if any(glob_names(f"{name}/*.csv")) else "parquet" for name in names
    }


class OutputFolder:
    """A folder of named, write-once outputs. Existing outputs are complete and are reused.

    The folder records the `settings` of its first run and rejects different ones, because
    resuming with them would mix incompatible outputs.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None, settings: Mapping
    ) -> None:
        self.spark = spark
        self.folder = str(folder or new_folder_path(spark, "run")).rstrip("/")
        saved_settings = read_run_settings(spark, self.folder)
        if saved_settings is None:
            self._location(_SETTINGS_FILE).write_text(json.dumps(settings))
        elif saved_settings != settings:
            raise ValueError(
                f"{self.folder} was begun with other settings: {saved_settings}"
            )

    def has(self, name: str) -> bool:
        """Return whether an output is complete. Raise if it exists without a `_SUCCESS` marker."""
        output = self._location(name)
        if output.exists() and not self._location(f"{name}/_SUCCESS").exists():
            raise FileExistsError(
                f"{output.path} is in the way and is not a finished output"
            )
        return output.exists()

    def table(self, name: str, plan: Plan) -> DataFrame:
        """Read a Parquet output, first computing and writing it if it is missing."""
        path = self._location(name).path
        return (
            read_table(self.spark, path) if self.has(name) else save_table(plan(), path)
        )

    def tables(self, plans: Mapping[str, Plan]) -> dict[str, DataFrame]:
        """Call `table` concurrently for several independent outputs."""
        outputs = run_concurrently(
            self.spark, lambda name: self.table(name, plans[name]), plans
        )
        return dict(zip(plans, outputs, strict=True))

    def csv(self, name: str, plan: Plan, schema: StructType) -> DataFrame:
        """Read a CSV output, first computing and writing it if it is missing."""
        path = self._location(name).path
        if not self.has(name):
            write_csv(plan(), path)
        return read_csv(self.spark, path, schema)

    def _location(self, name: str) -> Location:
        return Location(self.spark, f"{self.folder}/{name}")


def count_table_rows(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Return the name and `row_count` of each table, including empty tables."""
    counts = (
        df.agg(lit(name).alias(name_column), expr("count(*) AS row_count"))
        for name, df in tables.items()
    )
    return concatenate(*counts)
