"""Compute item co-occurrence totals without exploding each basket into pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_pair_totals(baskets: DataFrame, group_col: str) -> DataFrame:
    """Count co-occurrences and the first item's wins for each group and ordered pair of items.

    ``baskets`` has an integer column named by ``group_col`` and ``entries``, an array of
    ``(item, level)`` with small positive levels. Duplicate items in a basket use their highest
    level. Within a basket, the item with the higher level gets one win, and a tie gives each half a
    win. The result has ``item``, ``other``, ``together`` and ``wins``; an item paired with itself
    has its basket count and zero wins.

    Each batch is converted to a basket-item matrix, and its totals are computed by matrix
    multiplication. Each task sums its batches and emits one small table regardless of basket size.
    Suitable for up to a few thousand distinct items per group.
    """
    partial_totals = baskets.select(group_col, "entries").mapInArrow(
        _compute_partition_totals,
        f"{group_col} bigint, item int, other int, together bigint, wins double",
    )
    return partial_totals.groupBy(group_col, "item", "other").agg(
        F.sum("together").alias("together"), F.sum("wins").alias("wins")
    )


def _compute_partition_totals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals: dict[int, pa.Table] = {}
    for batch in filter(len, _compute_batch_totals(batches)):
        group = batch.column(0)[0].as_py()
        table = pa.table(batch)
        if group in totals:
            pairs = pa.concat_tables([totals[group], table]).group_by(
                table.column_names[:3]
            )
            summed = pairs.aggregate([("together", "sum"), ("wins", "sum")])
            table = summed.rename_columns(table.column_names)
        totals[group] = table
    for table in totals.values():
        yield from table.to_batches()


def _compute_batch_totals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = batch.column(0).to_numpy()
        for group in np.unique(groups):
            items, levels = _build_level_matrix(batch.column(1).filter(groups == group))
            incidence = (levels > 0).astype(np.float64)
            cooccurrences = incidence.T @ incidence
            strict_wins = np.zeros_like(cooccurrences)
            for level in range(2, int(levels.max(initial=0)) + 1):
                strict_wins += (levels == level).T.astype(np.float64) @ (
                    incidence * (levels < level)
                )
            wins = (cooccurrences + strict_wins - strict_wins.T) / 2
            np.fill_diagonal(wins, 0)
            pair_idx = np.nonzero(cooccurrences)
            yield pa.record_batch(
                [
                    np.full(len(pair_idx[0]), group),
                    items[pair_idx[0]],
                    items[pair_idx[1]],
                ]
                + [cooccurrences[pair_idx].astype(np.int64), wins[pair_idx]],
                names=[batch.schema.names[0], "item", "other", "together", "wins"],
            )


def _build_level_matrix(baskets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct items and a basket-item matrix of levels, with 0 for absent items."""
    entries = baskets.flatten()
    rows = np.repeat(np.arange(len(baskets)), baskets.value_lengths().to_numpy())
    items, columns = np.unique(entries.field("item").to_numpy(), return_inverse=True)
    levels = np.zeros((len(baskets), len(items)), dtype=np.int32)
    np.maximum.at(levels, (rows, columns), entries.field("level").to_numpy())
    return items, levels
