"""Table-backed streaming state that minimizes the data each batch reads and rewrites."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame

from tallyhouse.operators.joins import prefilter_by_batch_keys
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.store import Draft, Release, Table, get_partition_values


def partition_by_day(df: DataFrame) -> DataFrame:
    """Rebalance by ``day`` so a partitioned write produces few files, each sorted by viewer."""
    return df.hint("rebalance", "day").sortWithinPartitions("day", "viewer_id")


def read_candidate_rows(
    release: Release, table: Table, batch_df: DataFrame
) -> DataFrame:
    """Read a superset of the stored rows that match the batch on partition and viewer."""
    return prefilter_by_batch_keys(
        release.read_partitions(table, get_partition_values(table, batch_df)),
        batch_df,
        "viewer_id",
    )


def upsert_totals(
    draft: Draft,
    table: Table,
    subtotals_df: DataFrame,
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> None:
    """Upsert subtotals into the table, merging each measure with its function in ``agg_funcs``.

    All other columns of the table form the key. For a partitioned table, only the partitions
    present in the subtotals are read and rewritten.
    """
    key_cols = [column for column in table.schema.names if column not in agg_funcs]
    measures = [
        agg_func(column).alias(column) for column, agg_func in agg_funcs.items()
    ]

    def merge_totals(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return existing_df.unionByName(updates_df).groupBy(*key_cols).agg(*measures)

    if table.partition_by is None or not draft.paths(table):
        draft.replace(table, merge_totals(draft.read(table), subtotals_df))
        return
    with ScratchSpace(draft.root.spark) as scratch:
        updates_df = scratch.keep(subtotals_df, "subtotals")
        affected_partitions = get_partition_values(table, updates_df)
        existing_df = draft.read_partitions(table, affected_partitions)
        draft.replace_partitions(
            table, affected_partitions, merge_totals(existing_df, updates_df)
        )
