"""Consecutive row numbering without shuffling to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    get,
    monotonically_increasing_id,
    shiftright,
    zeroifnull,
)

from tallyhouse.functions.columns import nested_literal
from tallyhouse.sources.scratch import ScratchSpace

# Per its docs, monotonically_increasing_id() stores the partition ID above a 33-bit row counter.
COUNTER_BITS = 33


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    scratch: ScratchSpace,
    start: int = 1,
    step: int = 1,
) -> DataFrame:
    """Add a row number column counting from ``start`` in ascending ``order_by``, nulls last.

    Each task numbers one sorted range partition, offset by the row counts of the preceding
    partitions (one count per task). Spark resamples the range bounds for every action, so the
    partitions are materialized in scratch space before they are counted.
    """
    sort_cols = [col(column).asc_nulls_last() for column in order_by]
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    indexed_df = scratch.keep(
        sorted_df.withColumn(output_col, monotonically_increasing_id()), output_col
    )

    partition_id = shiftright(output_col, COUNTER_BITS).cast("int")
    is_single_partition = len(indexed_df.inputFiles()) == 1
    row_counts = (
        {}
        if is_single_partition
        else dict(indexed_df.groupBy(partition_id).count().collect())
    )
    offsets = accumulate(
        (row_counts.get(n, 0) for n in range(max(row_counts, default=0))), initial=0
    )
    local_idx = col(output_col).bitwiseAND((1 << COUNTER_BITS) - 1)
    global_idx = (
        zeroifnull(get(nested_literal(list(offsets), "array<bigint>"), partition_id))
        + local_idx
    )
    return indexed_df.withColumn(output_col, start + step * global_idx)
