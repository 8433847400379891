"""Shared helpers for the series operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

TEMPORAL = (T.DateType, T.TimestampType, T.TimestampNTZType)


def time_column(df: DataFrame, time_col: str | None = None) -> str:
    """The time column: the one named, else the table's only date or timestamp column."""
    if time_col is not None:
        return time_col
    found = [f.name for f in df.schema.fields if isinstance(f.dataType, TEMPORAL)]
    if len(found) != 1:
        raise ValueError(f"name the time column: found {found or 'no'} date/time columns")
    return found[0]


def dtype_of(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def key_list(keys: "str | Iterable[str] | None") -> list[str]:
    if keys is None:
        return []
    if isinstance(keys, str):
        return [keys]
    return list(keys)


def named_columns(exprs: "Mapping[str, Column] | Sequence[Column]") -> list[Column]:
    """Aggregates given as a mapping name -> Column or as already aliased Columns."""
    if isinstance(exprs, Mapping):
        return [e.alias(name) for name, e in exprs.items()]
    return list(exprs)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)
