"""Join two series on their time columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kairos.operators._common import key_list


def join_by_time(
    left: DataFrame,
    right: DataFrame,
    left_time: str,
    right_time: str,
    keys: "str | Iterable[str] | None" = (),
    how: str = "left",
) -> DataFrame:
    """Equi-join on series keys and time, where the two time columns may differ in name and type.

    The left time column's name and type survive.  A date meets a timestamp as
    its midnight.  Unmatched right measures are NULL; duplicate right keys
    multiply rows.  Adaptive execution picks broadcast or sort-merge at run time
    from the measured sizes.
    """
    ks = key_list(keys)
    lt, rt = left.schema[left_time].dataType, right.schema[right_time].dataType
    lcol, rcol = left[left_time], right[right_time]
    if type(lt) is not type(rt):
        target = T.TimestampNTZType() if isinstance(lt, T.DateType) or isinstance(rt, T.DateType) else rt
        lcol, rcol = lcol.cast(target), rcol.cast(target)
    cond = lcol == rcol
    for k in ks:
        cond = cond & (left[k] == right[k])
    drop = set(ks) | {right_time}
    rest = [right[c] for c in right.columns if c not in drop]
    return left.join(right, cond, how).select(*[left[c] for c in left.columns], *rest)
