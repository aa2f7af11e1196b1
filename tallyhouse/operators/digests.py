"""Distinct hash counts, used as a cheap way to prove that a key is unique."""

from collections.abc import Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tallyhouse.operators.sizing import compute_task_count

# Number of Arrow batches that a map task sorts at a time.
BATCHES_PER_RUN = 200


def count_distinct_hashes(df: DataFrame, key: Sequence[str], n_rows: int) -> int:
    """Count the distinct 64-bit hashes of ``key``, a lower bound on its cardinality.

    Hashes are shuffled as packed ranges of sorted runs, so no task builds a hash table of them and
    a repeated hash is sent only once per run. ``n_rows`` is the row count of ``df``.
    """
    n_tasks = compute_task_count(df.sparkSession, n_rows)

    def sort_and_deduplicate(values: np.ndarray) -> np.ndarray:
        ordered = np.sort(values)
        return np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])

    def partition_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        range_starts = np.arange(n_tasks, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // n_tasks
        )
        while run := [
            batch[0].to_numpy() for batch in islice(batches, BATCHES_PER_RUN)
        ]:
            hashes = sort_and_deduplicate(np.concatenate(run).view(np.uint64))
            bounds = [*np.searchsorted(hashes, range_starts), len(hashes)]
            packed = [hashes[low:high].tobytes() for low, high in pairwise(bounds)]
            yield pa.record_batch({"range": np.arange(n_tasks), "digests": packed})

    def count_distinct_in_range(group: pa.Table) -> pa.Table:
        hashes = np.frombuffer(b"".join(group["digests"].to_pylist()), np.uint64)
        return pa.table({"n": [len(sort_and_deduplicate(hashes))]})

    ranges = df.select(xxhash64(*key)).mapInArrow(
        partition_hashes, "range bigint, digests binary"
    )
    counts = (
        ranges.repartition(n_tasks, "range")
        .groupBy("range")
        .applyInArrow(count_distinct_in_range, "n bigint")
    )
    return sum(n for (n,) in counts.collect())
