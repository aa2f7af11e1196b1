"""Helpers for building column expressions."""

import json
import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    from_json,
    isnotnull,
    lit,
    transform,
    when,
)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND, returning true if there are none."""
    return reduce(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR, returning false if there are none."""
    return reduce(operator.or_, list(conditions) or [lit(False)])


def all_not_null(*columns: str) -> Column:
    """Return true where none of the columns is null."""
    return all_of(map(isnotnull, columns))


def isin_null_safe(column: str, values: Iterable[Any]) -> Column:
    """Like ``isin``, except that a ``None`` among the values matches null."""
    values = list(values)
    matches_non_null = col(column).isin(
        [value for value in values if value is not None]
    )
    return (
        matches_non_null | col(column).isNull() if None in values else matches_non_null
    )


def concat_true_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in order, or an empty string if none."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal, sent to Spark as one JSON string rather than element by element."""
    return from_json(lit(json.dumps(value)), data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it.

    Otherwise, Catalyst may inline the expression into a lambda and evaluate it for every element.
    """
    return transform(array(value), lambda x: func(x))[0]


def column_named(name: str) -> Column:
    """Reference a column by its exact name, quoting it so dots are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def get_unused_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for n in count() if (name := f"_{prefix}_{n}") not in existing_names
    )
