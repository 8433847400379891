"""Keep the latest version of each keyed row, and merge new versions into a table.

Exports and extracts repeat rows and restate values later.  The current state
of a key is its row that is greatest by an ordered list of columns (for example
the extraction time, then the measures), NULL lowest.  Remaining ties between
different rows are broken by the other columns, so the choice never depends on
input order or partitioning.

Choosing the greatest row is an aggregate (``max`` of a struct), which Spark
computes partially before the shuffle: re-extracted copies collapse on the map
side and each key moves at most once per partition.  Because the choice is a
maximum it is associative, commutative and idempotent: merging extracts in any
order or split, or merging one twice, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the greatest by ``order`` (NULL lowest), ties broken by the rest."""
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields = order + rest
    best = F.max(F.struct(*[F.col(c).alias(f"f{i}") for i, c in enumerate(fields)])).alias("__best")
    agg = df.groupBy(*keys).agg(best)
    pos = {c: i for i, c in enumerate(fields)}
    return agg.select(*[F.col(c) if c in keys else F.col(f"__best.f{pos[c]}").alias(c) for c in df.columns])


def merge_latest(target: DataFrame, updates: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``target``: per key the greatest row of both wins.

    Applying the same updates again, or applying several batches in any order,
    gives the same result.
    """
    both = target.unionByName(updates.select(*target.columns))
    return latest_per_key(both, keys, order)
