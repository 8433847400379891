"""Successive states of keyed records, each with the days it was valid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def state_history(versions: DataFrame, keys: Sequence[str], day_col: str, state_cols: Sequence[str]) -> DataFrame:
    """One row per state: ``keys``, ``state_cols``, valid_from and valid_to (NULL for the latest state).

    ``versions`` has at most one row per key and day.  Neighbouring versions with equal states (NULL equals NULL)
    are one state; a state that returns later is a new row.  Each key's versions are sorted by one
    task, so a key should have a bounded number of them.
    """
    in_order = Window.partitionBy(*keys).orderBy(day_col)
    state = F.struct(*state_cols)
    marked = versions.withColumn("__before", F.lag(state).over(in_order))
    starts = marked.where(F.col("__before").isNull() | ~state.eqNullSafe(F.col("__before")))
    return starts.select(
        *keys,
        *state_cols,
        F.col(day_col).alias("valid_from"),
        F.date_sub(F.lead(day_col).over(in_order), 1).alias("valid_to"),
    )
