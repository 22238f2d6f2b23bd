"""Reshaping: wide to long, pivots and contingency tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import col, quoted


def melt(df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str],
         var_name: str = "variable", value_name: str = "value", value_type: str = "double") -> DataFrame:
    """Wide to long ``(ids..., variable, value)``; null values stay as rows.

    A narrow operator (no shuffle): every input row yields one row per value
    column.  Values are cast to one type first, as ``unpivot`` requires.
    """
    cast = df.selectExpr(*[quoted(c) for c in id_cols],
                         *[f"CAST({quoted(c)} AS {value_type}) AS {quoted(c)}" for c in value_cols])
    return cast.unpivot([quoted(c) for c in id_cols], [quoted(c) for c in value_cols], var_name, value_name)


def crosstab(df: DataFrame, row: str, column: str, levels: Sequence[str] | None = None) -> DataFrame:
    """Contingency counts of ``row`` by ``column``, zero-filled.

    The pivot levels are given or discovered (one small distinct job);
    counting is a single partial-aggregated ``groupBy``.
    """
    grouped = df.groupBy(col(row))
    pivoted = grouped.pivot(column, list(levels) if levels is not None else None).count()
    value_cols = [c for c in pivoted.columns if c != row]
    return pivoted.fillna(0, subset=value_cols)


def pivot_table(df: DataFrame, index: Sequence[str], columns: Sequence[str], values: str, agg: str = "mean",
                cells: dict[str, Sequence] | None = None) -> DataFrame:
    """One row per ``index``, with ``agg`` of ``values`` for each combination of levels of ``columns``.

    ``cells`` names the new columns and gives their levels. Without it, a first job finds the combinations that
    occur and names them by their levels, joined by ``_``; these should be few. Cells without rows are null, or 0 for counts.
    """
    function = {"mean": F.avg, "sum": F.sum, "min": F.min, "max": F.max, "count": F.count, "median": F.median}[agg]
    if cells is None:
        found = df.select(*map(col, columns)).distinct().collect()
        cells = {"_".join(map(str, levels)): levels for levels in sorted(found, key=str)}

    def cell(levels: Sequence) -> F.Column:
        inside = reduce(and_, (col(c).eqNullSafe(F.lit(level)) for c, level in zip(columns, levels, strict=True)))
        return function(F.when(inside, col(values)))

    return df.groupBy(*map(col, index)).agg(*(cell(levels).alias(name) for name, levels in cells.items()))
