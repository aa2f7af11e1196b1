"""Reduce the memory footprint of Spark's Python workers between tasks."""

from collections.abc import Callable, Iterator

import pyarrow as pa


def with_memory_release(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Wrap ``task`` so that its worker releases unused memory to the OS when it finishes.

    An executor keeps separate workers for Arrow and RDD tasks. In a job that uses both, idle
    workers would otherwise hold about as much memory as active ones.
    """

    def wrapper(*args) -> Iterator:
        yield from task(*args)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return wrapper
