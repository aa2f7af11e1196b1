"""Erase accounts from the warehouse's star schema, quarantine table, documents and views."""

import warnings
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit

from tallyhouse.documents.changes import DOCUMENT_CHANGES
from tallyhouse.documents.defined_views import sort_by_key, get_stored_views
from tallyhouse.documents.export import (
    VOTE_DOCUMENTS,
    export_has_current_keys,
    is_export_current,
    read_documents,
    write_documents,
)
from tallyhouse.documents.views import (
    VIEW_INPUT_COLUMNS,
    YEAR_VIEW,
    read_year_view,
    write_year_view,
)
from tallyhouse.maintenance.viewer_changes import CHANGE_ORDER
from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.operators.timelines import get_latest_per_key
from tallyhouse.plans.key_maps import reserve_issued_keys
from tallyhouse.plans.rebuild import write_star
from tallyhouse.plans.star_schema import (
    DIM_VIEWER,
    FACT_VOTE,
    REJECTED_VOTES,
    VIEWER_KEY_MAP,
    IntegrityError,
    require_integrity,
    require_key_maps,
)
from tallyhouse.plans.summary import has_summary, refresh_summary
from tallyhouse.plans.warehouse import SELECTOR_MATCHES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.store import Release, Store, Table
from tallyhouse.sources.tables import Sources


def get_closed_accounts(changes: DataFrame) -> DataFrame:
    """Return each ``viewer_id`` whose latest change closed the account."""
    return (
        get_latest_per_key(changes, ["viewer_id"], CHANGE_ORDER)
        .filter("is_deleted")
        .select("viewer_id")
    )


def erase_accounts(store: Store, accounts: DataFrame) -> None:
    """Delete all warehouse rows for the distinct ``viewer_id`` values in ``accounts``.

    Votes are not revalidated, and all remaining rows keep their keys and IDs. Each table is fully
    rewritten so that no old file stays in use. Superseded files written by this ``store`` are then
    deleted. Files from earlier runs are never deleted: a warning lists them, and the erasure is
    complete only once they have been removed.
    """
    with ScratchSpace(store.spark) as scratch, store.draft() as draft:
        require_key_maps(draft)
        if VOTE_DOCUMENTS.name in draft.folders and not export_has_current_keys(draft):
            raise IntegrityError(
                "The documents bear the keys of an earlier star; export it again."
            )
        reserve_issued_keys(draft, VIEWER_KEY_MAP, "viewer_sk")

        exported_facts = draft.read(FACT_VOTE) if is_export_current(draft) else None

        def join_on_keys(table: Table, keys: DataFrame, how: str) -> DataFrame:
            # Estimate document count and skew from the fact table to avoid parsing the documents.
            profile = exported_facts if table is VOTE_DOCUMENTS else None
            return lookup(draft.read(table), keys, keys.columns, how, profile)

        def select_matching(table: Table, keys: DataFrame, column: str) -> DataFrame:
            return scratch.keep(
                join_on_keys(table, keys, "left_semi").select(column), "erased"
            )

        accounts = scratch.keep(accounts.select("viewer_id"), "accounts")
        viewer_keys = select_matching(VIEWER_KEY_MAP, accounts, "viewer_sk")
        doc_ids = select_matching(VOTE_DOCUMENTS, viewer_keys, "_id").toDF("id")
        defined_views = [view.table for view in get_stored_views(draft).values()]
        viewer_sk_tables = (
            DIM_VIEWER,
            FACT_VOTE,
            VOTE_DOCUMENTS,
            DOCUMENT_CHANGES,
            SELECTOR_MATCHES,
        )
        deletions = [
            *((table, accounts) for table in (VIEWER_KEY_MAP, REJECTED_VOTES)),
            *((table, viewer_keys) for table in viewer_sk_tables),
            *((table, doc_ids) for table in (YEAR_VIEW, *defined_views)),
        ]

        def delete_rows(table: Table, keys: DataFrame) -> None:
            if table.name in draft.folders:
                retained = join_on_keys(table, keys, "left_anti")
                draft.replace(
                    table, sort_by_key(retained) if table in defined_views else retained
                )

        run_concurrently(
            store.spark, *(partial(delete_rows, *deletion) for deletion in deletions)
        )
        require_integrity(draft, draft.read(FACT_VOTE))
        if has_summary(draft):
            refresh_summary(draft)

    store.remove_own_superseded()
    if stale_folders := store.superseded():
        warnings.warn(
            f"To finish the erasure, clear these earlier folders: {stale_folders}",
            stacklevel=2,
        )


def _read_stored_votes(release: Release) -> DataFrame:
    """Union ``edition_year`` and ``vote`` from each dataset, labelled by a ``store`` column."""
    datasets = {
        "facts": release.read(FACT_VOTE),
        "rejects": release.read(REJECTED_VOTES),
        "documents": read_documents(release, "edition_year", "vote"),
        "view": read_year_view(release).withColumnRenamed("view_key", "edition_year"),
    }
    return union_by_name(
        df.select(lit(name).alias("store"), "edition_year", "vote")
        for name, df in datasets.items()
    )


def erase_closed_accounts(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write the star schema, documents and year view, then erase the closed accounts.

    Returns the row counts before and after erasure and the sum of the remaining scores, per store
    and edition.
    """
    sources = Sources(spark, source_dir)
    store = Store(spark, target)
    with store.draft() as draft:
        write_star(draft, sources, sources.read("votes"))
        write_documents(draft)
        write_year_view(draft, read_documents(draft, "doc_id", *VIEW_INPUT_COLUMNS))
    group_cols = ["store", "edition_year"]
    counts_before = (
        _read_stored_votes(draft)
        .groupBy(*group_cols)
        .agg(count("*").alias("rows_before"))
    )
    counts_before = ScratchSpace(spark).keep(counts_before, "before")

    erase_accounts(store, get_closed_accounts(sources.read("viewer_changes")))
    return (
        union_by_name([counts_before, _read_stored_votes(store.latest())])
        .groupBy(*group_cols)
        .agg(
            F.sum("rows_before").alias("rows_before"),
            count_if(isnull("rows_before")).alias("rows_after"),
            F.sum("vote").alias("vote_sum"),
        )
    )
