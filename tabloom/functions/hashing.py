"""Seeded, partition-independent randomness.

A row's random draw is a hash of the seed and the row's id, so splits,
folds and samples are the same whatever the partitioning or the number of
executors, and can be recomputed after a lost executor.  The draw uses the
first eight hex digits of md5("seed:id") over 2**32, which DuckDB and other
engines can reproduce.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(seed: int | str, *cols: Column | str) -> Column:
    """A uniform draw in [0, 1) fixed by ``seed`` and the given key columns."""
    parts = [F.lit(str(seed))]
    for c in cols:
        parts.append(F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")))
    key = F.concat_ws(":", *parts)
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def unit_hash_sql(seed: int | str, expr: str) -> str:
    """The same draw written as DuckDB SQL over one key expression."""
    return (f"(('0x' || substr(md5('{seed}:' || CAST({expr} AS VARCHAR)), 1, 8))::UBIGINT"
            f"::DOUBLE / 4294967296.0)")
