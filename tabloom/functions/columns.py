"""Small column-expression helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(name: str) -> Column:
    """A column by name; names may hold dots or spaces, so always quote."""
    return F.col(f"`{name}`")


def quoted(name: str) -> str:
    """A column name quoted for SQL expression text."""
    return "`" + name.replace("`", "``") + "`"


def safe_div(num: Column, den: Column) -> Column:
    """Division that gives NULL, not an error, on a zero denominator."""
    return F.try_divide(num, den)


def clip(c: Column, lo: Column | float | None, hi: Column | float | None) -> Column:
    """Bound a value to [lo, hi]; NULL stays NULL (unlike least/greatest)."""
    out = c
    if lo is not None:
        lo_c = lo if isinstance(lo, Column) else F.lit(lo)
        out = F.when(out.isNull(), None).when(out < lo_c, lo_c).otherwise(out)
    if hi is not None:
        hi_c = hi if isinstance(hi, Column) else F.lit(hi)
        out = F.when(out.isNull(), None).when(out > hi_c, hi_c).otherwise(out)
    return out


def safe_log(c: Column) -> Column:
    """Natural log; non-positive input gives NULL."""
    return F.when(c > 0, F.log(c))


def count_true(conds: list[Column]) -> Column:
    """How many of the conditions hold on a row (NULL counts as false)."""
    total = F.lit(0)
    for cond in conds:
        total = total + F.when(cond, 1).otherwise(0)
    return total.cast("int")


def sample_std_or_null(c: Column) -> Column:
    """Sample standard deviation, NULL below two values (never NaN)."""
    return F.when(F.count(c) >= 2, F.stddev_samp(c))


def shortest_text(c: Column) -> Column:
    """A value as text, doubles in their shortest round-trip form."""
    return c.cast("string")


def fit_scalars(df, *aggs) -> dict:
    """Evaluate a one-row aggregate and return it as a dict of Python values.

    Used for fitted state whose size does not grow with the data (a prior,
    totals, a column maximum); the values re-enter plans as literals.
    Aggregates may be Columns or SQL expression strings; strings are sent
    to the JVM in one call, which keeps wide fits cheap to plan.
    """
    if aggs and all(isinstance(a, str) for a in aggs):
        row = df.selectExpr(*aggs).collect()[0]
    else:
        row = df.agg(*aggs).collect()[0]
    return row.asDict()
