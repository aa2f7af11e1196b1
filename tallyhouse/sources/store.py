"""Atomic multi-table commits, so that readers never see a job's partial output.

Spark's file writer overwrites a directory by deleting it first, and cannot update two directories
atomically. A job therefore writes to new directories and then commits a small JSON manifest, the
*release*, that lists the directories currently making up each table::

    <root>/_releases/000000002.json
    <root>/load=<id>/table=fact_vote/edition_year=2021/part-*.parquet

If a job fails, the previous release stays current. Published files are immutable. A job may delete
loads that it has itself written and superseded, but never those of an earlier run;
:meth:`Store.superseded` lists these for a retention policy.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import isin_null_safe
from tallyhouse.schemas import build_schema
from tallyhouse.sources.files import Location, UniqueFolder
from tallyhouse.sources.scratch import ScratchSpace

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
MAX_FOLDERS = 32


class NotPublished(LookupError):
    """The requested table or release does not exist in the store."""


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    ``partition_by`` names an integer column. ``stored_as`` maps column names to their physical
    names in the data files.
    """

    name: str
    schema: StructType
    partition_by: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    stored_as: Mapping[str, str] = field(default_factory=dict)

    def mark(self, label: str) -> str:
        """Return the key of a table-scoped marker, which is cleared when the table is reset."""
        return f"{self.name}: {label}"

    @property
    def file_schema(self) -> StructType:
        return build_schema(
            **{self.stored_as.get(f.name, f.name): f.dataType for f in self.schema}
        )


def get_partition_values(table: Table, df: DataFrame) -> list[int | None]:
    """Return the distinct values of the table's partition column in ``df``."""
    return [value for (value,) in df.select(table.partition_by).distinct().collect()]


def partition_in(folder: str) -> int | None:
    """Parse the partition value from a path returned by :meth:`~Release.partition_folders`."""
    value = folder.rpartition("=")[2]
    return None if value == NULL_PARTITION else int(value)


@dataclass
class Release:
    """A consistent snapshot of a store.

    ``marks`` holds metadata markers committed with the data, such as the last applied batch ID.
    They make redeliveries and job restarts idempotent.
    """

    root: Location
    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, str | int | list[str]] = field(default_factory=dict)

    def paths(self, table: Table) -> list[str]:
        """Return the paths of the table's data directories."""
        return [
            (self.root / folder).path for folder in self.folders.get(table.name, [])
        ]

    def require(self, table: Table) -> None:
        if table.name not in self.folders:
            raise NotPublished(f"{self.root.path} has no published table {table.name}")

    def read(self, table: Table) -> DataFrame:
        self.require(table)
        return self.read_folders(table, self.folders[table.name])

    def generation(self, table: Table) -> int:
        """Return the number of the release that last reset the table, or 0 if none did."""
        return self.marks.get(table.mark("started in"), 0)

    def read_partitions(self, table: Table, values: Iterable[int | None]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        selected = set(values)
        folders = self.partition_folders(table)
        return self.read_folders(
            table, (name for name in folders if partition_in(name) in selected)
        )

    def partition_folders(self, table: Table) -> list[str]:
        """List a partitioned table's directories, expanded so that each holds one partition.

        Published files are immutable, so two releases can be diffed by comparing these lists.
        """
        prefix = f"{table.partition_by}="
        partition_dirs = []
        for folder in self.folders.get(table.name, []):
            if f"/{prefix}" in folder:
                partition_dirs.append(folder)
            else:
                children = sorted((self.root / folder).children())
                partition_dirs += [
                    f"{folder}/{name}" for name in children if name.startswith(prefix)
                ]
        return partition_dirs

    def read_folders(self, table: Table, folders: Iterable[str]) -> DataFrame:
        """Read a table's rows from ``folders``, given relative to the store root."""
        reader = self.root.spark.read.format(table.format).schema(table.file_schema)
        paths = [(self.root / folder).path for folder in folders]
        if paths and table.partition_by:
            reader = reader.options(basePath=self.root.path, **table.options)
        elif paths:
            reader = reader.options(recursiveFileLookup=True, **table.options)
        return (
            reader.load(paths)
            .select(*table.file_schema.names)
            .toDF(*table.schema.names)
        )


@dataclass
class Draft(Release):
    """An uncommitted release with read-your-writes semantics.

    Different tables may be written from different threads.
    """

    written: list[UniqueFolder] = field(default_factory=list)

    def read(self, table: Table) -> DataFrame:
        """Read the table, including uncommitted changes. A table never written reads as empty."""
        return self.read_folders(table, self.folders.get(table.name, []))

    def snapshot(self) -> Release:
        """Return a snapshot of the draft that is isolated from later writes."""
        return Release(self.root, self.number, dict(self.folders), dict(self.marks))

    def clear(self, *tables: Table) -> None:
        for table in tables:
            self.folders[table.name] = []

    def restart(self, *tables: Table) -> None:
        """Reset tables: truncate them and clear their markers, so no input counts as applied."""
        self.clear(*tables)
        for table in tables:
            for key in [key for key in self.marks if key.startswith(table.mark(""))]:
                del self.marks[key]
            self.marks[table.mark("started in")] = self.number

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df``, conformed to the table schema by name, and return the written rows."""
        load_dir = self._new_load()
        output_df = df.to(table.schema).toDF(*table.file_schema.names)
        _create_writer(output_df, table).save((load_dir / f"table={table.name}").path)
        return self._adopt(table, load_dir)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the whole table. ``df`` may be derived from its current contents."""
        self.clear(table)
        return self.append(table, df)

    def replace_partitions(
        self, table: Table, values: Iterable[int | None], df: DataFrame
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving all other files untouched."""
        overwritten = set(values)
        self.folders[table.name] = [
            name
            for name in self.partition_folders(table)
            if partition_in(name) not in overwritten
        ]
        self.append(table, df)

    def take_out(self, table: Table, deleted_df: DataFrame, staying: DataFrame) -> None:
        """Keep only the ``staying`` rows, rewriting just the partitions found in ``deleted_df``."""
        if not table.partition_by:
            if not deleted_df.isEmpty():
                self.replace(table, staying)
        elif affected := get_partition_values(table, deleted_df):
            self.replace_partitions(
                table,
                affected,
                staying.filter(isin_null_safe(table.partition_by, affected)),
            )

    def append_split(
        self,
        df: DataFrame,
        condition: Column,
        valid_table: Table,
        rejected_table: Table,
    ) -> tuple[DataFrame, DataFrame]:
        """Route each row to one of two tables by ``condition``, evaluating ``df`` only once.

        ``df`` must use the physical column names. The tables must have the same format, and
        ``rejected_table`` must be partitioned like ``valid_table`` or unpartitioned. A column that
        only one table declares is null in the other's files. Returns the rows written to each.
        """
        target_name = when(condition, valid_table.name).otherwise(rejected_table.name)
        columns = {}
        for table in (valid_table, rejected_table):
            for column in table.file_schema:
                value = col(column.name).cast(column.dataType)
                is_shared = column.name in columns
                columns[column.name] = (
                    value if is_shared else when(col("table") == table.name, value)
                )
        routed_df = (
            df.withColumn("table", target_name)
            .withColumns(columns)
            .select("table", *columns)
        )
        load_dir = self._new_load()
        _create_writer(routed_df, valid_table, "table").save(load_dir.path)
        return self._adopt(valid_table, load_dir), self._adopt(rejected_table, load_dir)

    def compact(self, table: Table, most_folders: int = MAX_FOLDERS) -> None:
        """Compact recent appends once the table has more than ``most_folders`` directories.

        A directory larger than all later ones combined is skipped, so a row is rewritten only a
        logarithmic number of times however long a stream runs.
        """
        folders = self.folders.get(table.name, [])
        if len(folders) <= most_folders:
            return
        sizes = [(self.root / folder).size() for folder in folders]
        start = 0
        while start < most_folders - 1 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        recent_df = self.read_folders(table, folders[start:])
        self.folders[table.name] = folders[:start]
        self.append(
            table, recent_df.hint("rebalance", *filter(None, [table.partition_by]))
        )

    def _new_load(self) -> UniqueFolder:
        load_dir = UniqueFolder(self.root, f"load={self.number}-")
        self.written.append(load_dir)
        return load_dir

    def _adopt(self, table: Table, load_dir: UniqueFolder) -> DataFrame:
        folder = f"{load_dir.name}/table={table.name}"
        new_folders = [folder] if (self.root / folder).exists() else []
        self.folders[table.name] = self.folders.get(table.name, []) + new_folders
        return self.read_folders(table, new_folders)


def _create_writer(
    df: DataFrame, table: Table, *outer_partition_cols: str
) -> DataFrameWriter:
    partition_cols = [
        name for name in (*outer_partition_cols, table.partition_by) if name
    ]
    return (
        df.write.format(table.format)
        .options(**table.options)
        .partitionBy(*partition_cols)
    )


class Store:
    """A directory of published tables that supports one writing job at a time.

    Without a ``root``, it is created in scratch space and lasts as long as the Spark application.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Location(spark, root or ScratchSpace(spark).new_path("store"))
        self._releases = self.root / "_releases"
        self._last_seen = 0
        self._own_loads: list[UniqueFolder] = []

    def latest(self) -> Release:
        """Return the current release. Use a single release for consistent multi-table reads."""
        # A stream commits a release per batch, so list releases once, then probe for later numbers.
        number = self._last_seen
        if not number and (latest_file := self._releases.last_child("*.json")):
            number = json.loads(latest_file.read_text())["number"]
        while self._release_file(number + 1).exists():
            number += 1
        self._last_seen = number
        return self.release(number) if number else Release(self.root)

    def release(self, number: int) -> Release:
        """Load a release by number. Its tables are readable until their directories are deleted."""
        manifest_file = self._release_file(number)
        if not manifest_file.exists():
            raise NotPublished(f"{self.root.path} has no release {number}")
        return Release(self.root, **json.loads(manifest_file.read_text()))

    def read(self, table: Table) -> DataFrame:
        return self.latest().read(table)

    @contextmanager
    def draft(self) -> Iterator[Draft]:
        """Stage changes and commit them atomically if the block exits without an error."""
        base = self.latest()
        draft = Draft(self.root, base.number + 1, base.folders, base.marks)
        try:
            yield draft
        except Exception:
            for load_dir in draft.written:
                load_dir.remove()
            raise
        manifest = {
            "number": draft.number,
            "folders": draft.folders,
            "marks": draft.marks,
        }
        self._release_file(draft.number).create_text(json.dumps(manifest, indent=1))
        self._own_loads += draft.written

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, commit, and return the written rows."""
        with self.draft() as draft:
            return draft.replace(table, df)

    def drop(self, table: Table) -> None:
        """Publish a release without the table."""
        with self.draft() as draft:
            draft.folders.pop(table.name, None)

    def remove_own_superseded(self, kept_releases: int = 1) -> None:
        """Delete the loads written by this instance that no retained release references."""
        last = self.latest().number
        retained = map(self.release, range(max(last - kept_releases, 0) + 1, last + 1))
        table_folders = (
            folders for release in retained for folders in release.folders.values()
        )
        referenced = {
            folder.partition("/")[0] for folders in table_folders for folder in folders
        }
        for load_dir in self._own_loads:
            if load_dir.name not in referenced:
                load_dir.remove()
        self._own_loads = [
            load_dir for load_dir in self._own_loads if load_dir.name in referenced
        ]

    def superseded(self) -> list[str]:
        """List the load directories and subdirectories that the latest release does not reference.

        Call this only while no job is writing.
        """
        referenced = {
            folder for folders in self.latest().folders.values() for folder in folders
        }
        ancestors = {
            str(parent)
            for folder in referenced
            for parent in PurePosixPath(folder).parents
        }

        def find_unreferenced(folder: str) -> Iterator[str]:
            if folder in ancestors:
                for child in (self.root / folder).children():
                    if "=" in child:
                        yield from find_unreferenced(f"{folder}/{child}")
            elif folder not in referenced:
                yield (self.root / folder).path

        load_dirs = (name for name in self.root.children() if name.startswith("load="))
        return sorted(
            path for load_dir in load_dirs for path in find_unreferenced(load_dir)
        )

    def _release_file(self, number: int) -> Location:
        return self._releases / f"{number:09d}.json"
