"""Helpers for building column expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, from_json, lit, transform, when
from pyspark.sql.types import DataType

ColumnOrName = Column | str
ColumnNames = str | Sequence[str]


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a `Column`, returning an existing `Column` unchanged."""
    return col(column) if isinstance(column, str) else column


def as_column_names(names: ColumnNames) -> list[str]:
    """Normalize a column name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def null_as_false(condition: Column) -> Column:
    """Treat a null condition as false so that it can be negated safely."""
    return condition.eqNullSafe(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def collection_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build a single literal from a list or dict; `lit` would make a JVM call for every element."""
    return from_json(lit(json.dumps(value)), data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`; inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), func)[0]


def total(column: ColumnOrName, where: Column | None = None) -> Column:
    """Sum a column, optionally filtered by `where`, returning 0 instead of null when there are no values."""
    filtered = as_column(column) if where is None else when(where, as_column(column))
    return coalesce(F.sum(filtered), lit(0))
