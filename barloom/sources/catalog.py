"""Register tables and views under ``raw``, ``staging`` and ``marts`` in the Spark catalog."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.text import sql_string_literal
from barloom.schemas import column_names
from barloom.sources import files

_LAYER_BY_PREFIX = {"raw": "raw", "stg": "staging", "fct": "marts"}
_RECURSIVE_LOOKUP_OPTIONS = "OPTIONS (recursiveFileLookup true)"


@dataclass(frozen=True)
class Catalog:
    """A warehouse's raw, staging and marts databases, namespaced by ``prefix``."""

    spark: SparkSession
    root: str
    prefix: str = ""

    def full_name(self, model: str) -> str:
        """The name to query a model by, such as ``marts.fct_volatility``."""
        return f"{self._database(model)}.{model}"

    def table(self, model: str) -> DataFrame:
        """Read a published model by name."""
        return self.spark.table(self.full_name(model))

    def publish_table(self, model: str, path: str, schema: str) -> None:
        """Register Parquet files as an external table. Dropping it does not delete the files."""
        self._create_database(model)
        name = self.full_name(model)
        path = files.qualify_path(self.spark, path)
        if self.spark.catalog.tableExists(name):
            if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} was not published here; replacing it would delete data"
                )
            self.spark.sql(f"DROP TABLE {name}")
        # Partitions on schema columns must be registered; others are read as plain directories.
        partition_cols = ", ".join(
            files.partition_columns(self.spark, path, column_names(schema))
        )
        layout_clause = (
            f"PARTITIONED BY ({partition_cols})"
            if partition_cols
            else _RECURSIVE_LOOKUP_OPTIONS
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet {layout_clause} LOCATION {sql_string_literal(path)}"
        )
        if partition_cols:
            self.spark.catalog.recoverPartitions(name)

    def publish_view(self, model: str, query: str) -> None:
        """Create or replace a view over published tables."""
        self._create_database(model)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(model)} AS {query}")

    def _database(self, model: str) -> str:
        return self.prefix + _LAYER_BY_PREFIX[model.partition("_")[0]]

    def _create_database(self, model: str) -> None:
        database = self._database(model)
        location = sql_string_literal(f"{self.root}/catalog/{database}")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")
