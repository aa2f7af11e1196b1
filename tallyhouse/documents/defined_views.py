"""User-defined views, each specified by a guard field, a key field and value fields."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, pmod, struct, when

from tallyhouse.documents.export import open_collection
from tallyhouse.documents.fields import (
    FieldReader,
    resolve_field_type,
    get_field_reader,
)
from tallyhouse.operators.joins import union_by_name
from tallyhouse.schemas import INT, STRING, build_schema
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.store import Draft, NotPublished, Release, Store, Table

# Number of hash partitions per view, regardless of its key. Files in each are sorted by key.
KEY_BUCKETS = 16


@dataclass(frozen=True)
class View:
    """Definition of a view over a document collection.

    A document emits a row unless its ``guard`` field is missing, null, false, zero or empty.
    The row has the document's ``id``, its ``key`` field and a ``value`` struct. ``values`` lists
    the struct's fields, or maps their names to source document fields. ``types`` gives the SQL
    types of undeclared fields, which are otherwise kept as JSON text. Missing or mistyped fields
    are null, and rows with a null key are still emitted.
    """

    name: str
    guard: str
    key: str
    values: Sequence[str] | dict[str, str]
    types: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if not re.fullmatch(r"[\w-]+", self.name) or not self.values:
            raise ValueError(
                f"A view needs a plain name and a value field, unlike {self.name!r}"
            )

    @classmethod
    def of(cls, definition: View | Mapping) -> View:
        """Build a view from a parsed JSON definition, or return an existing view unchanged."""
        return definition if isinstance(definition, cls) else cls(**definition)

    @property
    def value_fields(self) -> dict[str, str]:
        return (
            self.values
            if isinstance(self.values, dict)
            else dict(zip(self.values, self.values))
        )

    @property
    def table(self) -> Table:
        def resolve_type(name: str):
            return resolve_field_type(name, self.types.get(name)) or STRING

        value_schema = build_schema(
            **{name: resolve_type(source) for name, source in self.value_fields.items()}
        )
        schema = build_schema(
            id=STRING, key=resolve_type(self.key), value=value_schema, bucket=INT
        )
        return Table(f"view_of_{self.name}", schema, partition_by="bucket")

    def emitted(self, reader: FieldReader) -> Column:
        """Return the key/value struct for a parsed document, or null if its guard is falsy."""

        def read_field(name: str) -> Column:
            return reader.value(name, self.types.get(name))

        value = struct(
            *(
                read_field(source).alias(name)
                for name, source in self.value_fields.items()
            )
        )
        row = struct(read_field(self.key).alias("key"), value.alias("value"))
        return when(reader.is_truthy(self.guard), row)


DEFAULT_VIEWS = (
    View(
        "by_mode",
        guard="vote_mode",
        key="vote_mode",
        values=("vote", "participant_name"),
    ),
    View("charged_by_day", guard="cost", key="timeSK", values=("cost",)),
    View(
        "reviewed_by_county",
        guard="reviewed",
        key="viewer_county",
        values=("vote", "cost"),
    ),
)

_DEFINITION_PREFIX = "definition of view "


def _bucket(key: Column) -> Column:
    return pmod(F.hash(key), lit(KEY_BUCKETS))


def sort_by_key(df: DataFrame) -> DataFrame:
    """Add the hash ``bucket`` column and sort each partition by bucket and key for writing."""
    return df.withColumn("bucket", _bucket(col("key"))).sortWithinPartitions(
        "bucket", "key"
    )


def write_views(draft: Draft, docs: DataFrame, views: Sequence[View]) -> None:
    """Overwrite only the given views from ``docs``, parsing the collection once for all of them."""
    if not views or len({view.name for view in views}) < len(views):
        raise ValueError("Give at least one view, and each its own name.")
    reader = get_field_reader(docs)
    view_columns = (
        view.emitted(reader).alias(f"v{index}") for index, view in enumerate(views)
    )
    emitted_df = reader.objects(docs).select(col("doc_id").alias("id"), *view_columns)
    with ScratchSpace(docs.sparkSession) as scratch:
        if len(views) > 1:
            emitted_df = scratch.keep(emitted_df, "emitted")

        def write_view(index: int, view: View) -> None:
            view_df = emitted_df.filter(isnotnull(f"v{index}")).select(
                "id", f"v{index}.*"
            )
            draft.replace(view.table, sort_by_key(view_df))
            draft.marks[_DEFINITION_PREFIX + view.name] = json.dumps(asdict(view))

        run_concurrently(
            docs.sparkSession,
            *(partial(write_view, *entry) for entry in enumerate(views)),
        )


def get_stored_views(release: Release) -> dict[str, View]:
    """Return the view definitions stored in a release, keyed by name."""
    definitions = (
        text
        for key, text in release.marks.items()
        if key.startswith(_DEFINITION_PREFIX)
    )
    return {view.name: view for view in map(View.of, map(json.loads, definitions))}


def fetch_view_rows(release: Release, name: str, key: object) -> DataFrame:
    """Return ``id``, ``key`` and ``value`` for the view rows matching ``key``, which may be None."""
    views = get_stored_views(release)
    if name not in views:
        raise NotPublished(
            f"{release.root.path} has no view {name}; it has {sorted(views)}"
        )
    table = views[name].table
    lookup_key = lit(key).cast(table.schema["key"].dataType)
    matches_key = (col("bucket") == _bucket(lookup_key)) & col("key").eqNullSafe(
        lookup_key
    )
    return release.read(table).filter(matches_key).drop("bucket")


def build_defined_views(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    views: Sequence[View | Mapping] = DEFAULT_VIEWS,
    exported: str | None = None,
) -> DataFrame:
    """Write each view, overwriting any previous version, and return their flattened union.

    If ``exported`` is set, read the collection that was exported to that directory.
    """
    views = list(map(View.of, views))
    with Store(spark, target).draft() as draft:
        write_views(draft, open_collection(spark, source_dir, exported), views)
    return union_by_name(
        draft.read(view.table).select(
            lit(view.name).alias("view_name"),
            col("id").alias("doc_id"),
            col("key").cast(STRING).alias("view_key"),
            "value.*",
        )
        for view in views
    )
