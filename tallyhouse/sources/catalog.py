"""Spark catalog tables, used for staging and to expose storage layouts to downstream joins."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.types import DataType

from tallyhouse.sources.files import Location, UniqueFolder
from tallyhouse.sources.scratch import ScratchSpace


def build_table_name(prefix: str, path: str) -> str:
    """Derive a deterministic default table name from a path, so a rerun replaces the table."""
    return f"{prefix}_{hashlib.sha256(str(path).rstrip('/').encode()).hexdigest()[:12]}"


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


class CatalogTable:
    """An external Parquet table stored under ``root``, which defaults to scratch space.

    Because the table is external, dropping or recreating it does not delete any files.
    """

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.spark = spark
        self.name = name
        # The catalog would resolve a relative path against its own warehouse directory.
        self._root = Location(
            spark, root or ScratchSpace(spark).new_path("tables")
        ).absolute()

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def location(self) -> str:
        details = self._run("DESCRIBE TABLE EXTENDED IDENTIFIER(:table)").collect()
        return {row.col_name: row.data_type for row in details}["Location"]

    def drop(self) -> None:
        """Drop the table if it exists. Raise for a managed table, whose files would be deleted."""
        if not self.spark.catalog.tableExists(self.name):
            return
        if self.spark.catalog.getTable(self.name).tableType != "EXTERNAL":
            raise ValueError(f"{self.name} exists and is not an external table")
        self._run("DROP TABLE IDENTIFIER(:table)")

    def recreate(self, writer: DataFrameWriter) -> None:
        """Drop the table if it exists and recreate it from ``writer`` in a new directory."""
        self.drop()
        writer.format("parquet").option("path", self._new_folder()).saveAsTable(
            self.name
        )

    def recreate_empty(self, like: DataFrame) -> None:
        """Drop the table if it exists and recreate it empty, with the schema of ``like``."""
        self.recreate(like.limit(0).write)

    def append_by_position(self, df: DataFrame) -> None:
        """Append ``df``, matching its columns to the table's by position rather than by name."""
        df.write.insertInto(self.name)

    def append_to_columns(self, df: DataFrame, columns: Sequence[str]) -> None:
        """Insert ``df`` into ``columns`` by position, leaving the other columns null."""
        column_list = ", ".join(map(_quote_identifier, columns))
        self._run(
            f"INSERT INTO IDENTIFIER(:table) ({column_list}) SELECT * FROM {{rows}}",
            rows=df,
        )

    def add_column(self, column: str, data_type: DataType) -> None:
        """Add a column that is null on the existing rows. No file is rewritten."""
        definition = f"{_quote_identifier(column)} {data_type.simpleString()}"
        self._run(f"ALTER TABLE IDENTIFIER(:table) ADD COLUMNS ({definition})")

    def update(self, column: str, value: Column, where: Column | None = None) -> None:
        """Set a column of an unpartitioned table on all rows, or on those matching ``where``.

        Parquet files are immutable, so the data is rewritten to a new directory before the table
        location is switched to it. A failure leaves the table unchanged.
        """
        df = self.read()
        if where is not None:
            value = when(where, value).otherwise(df[column])
        new_location = self._new_folder()
        df.withColumn(column, value).to(df.schema).write.parquet(new_location)
        self._run(
            "ALTER TABLE IDENTIFIER(:table) SET LOCATION {folder}", folder=new_location
        )

    def _new_folder(self) -> str:
        return UniqueFolder(self._root, f"{self.name}-").path

    def _run(self, statement: str, **format_args: DataFrame | str) -> DataFrame:
        return self.spark.sql(statement, args={"table": self.name}, **format_args)
