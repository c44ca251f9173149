"""Access to the raw tables of a data delivery."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wardflow.operators.unions import concatenate
from wardflow.schemas import DRUG_DURATIONS, RAW_TABLES
from wardflow.sources.files import Location
from wardflow.sources.outputs import read_run_settings
from wardflow.sources.tables import read_table
from wardflow.vocabulary import DRUG_LISTS

CATALOG_PREFIX = "catalog:"

# Supported file extensions and their formats, in lookup order.
_FORMATS_BY_EXTENSION = {
    ".parquet": "parquet",
    "": "parquet",
    ".orc": "orc",
    ".csv": "csv",
    ".csv.gz": "csv",
    ".json": "json",
}


class RawTables:
    """Raw tables by name, each loaded and conformed to its schema on first access.

    `source` is a folder with one file or subfolder per table, named in lower or upper case, or
    "catalog:NAME" for a database in the session catalog. It can also be a run's output folder,
    which resolves to that run's raw source and exposes its outputs through `prepared`; `run`
    then holds that run's settings.
    """

    def __init__(self, spark: SparkSession, source: str) -> None:
        self.spark = spark
        self.source = str(source)
        self.run: dict = {}
        self._run_folder: str | None = None
        self._tables: dict[str, DataFrame] = {}
        if not self.source.startswith(CATALOG_PREFIX):
            self.source = Location(spark, self.source).full_path()
            if settings := read_run_settings(spark, self.source):
                self.run, self._run_folder, self.source = (
                    settings,
                    self.source,
                    settings["source"],
                )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._open(name)
        return self._tables[name]

    def check(self, names: Iterable[str]) -> None:
        """Open the named tables eagerly to fail fast on a missing table or column."""
        self._tables.update({name: self._open(name) for name in names})

    def prepared(self, name: str) -> DataFrame | None:
        """Return a table already written by the source run, or None if there is none."""
        path = f"{self._run_folder}/{name}"
        exists = self._run_folder and Location(self.spark, path).exists()
        return read_table(self.spark, path) if exists else None

    def _open(self, name: str) -> DataFrame:
        df = self._find(name, RAW_TABLES[name])
        if df is None and name == "drug_durations":
            df = self._drug_lists()
        if df is None:
            raise FileNotFoundError(f"{self.source} has no table {name}")
        return df

    def _find(self, name: str, schema: StructType) -> DataFrame | None:
        if self.source.startswith(CATALOG_PREFIX):
            qualified_name = f"{self.source.removeprefix(CATALOG_PREFIX)}.{name}"
            exists = self.spark.catalog.tableExists(qualified_name)
            return (
                read_table(self.spark, qualified_name, schema, "catalog")
                if exists
                else None
            )
        for stem in (name, name.upper()):
            for extension, file_format in _FORMATS_BY_EXTENSION.items():
                path = f"{self.source}/{stem}{extension}"
                if Location(self.spark, path).exists():
                    return read_table(self.spark, path, schema, file_format)
        return None

    def _drug_lists(self) -> DataFrame | None:
        """Union the nine per-drug tables, such as `dopamine_durations`, if all of them exist."""
        schema = StructType([field for field in DRUG_DURATIONS if field.name != "drug"])
        drug_tables = {
            drug: self._find(f"{drug}_durations", schema)
            or self._find(f"{drug}durations", schema)
            for drug in DRUG_LISTS
        }
        if any(df is None for df in drug_tables.values()):
            return None
        labeled_dfs = (
            df.withColumn("drug", lit(drug)) for drug, df in drug_tables.items()
        )
        return concatenate(*labeled_dfs).select(*DRUG_DURATIONS.names)
