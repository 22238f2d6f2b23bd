"""Table sources and sinks.

Every table is one Parquet dataset under a root folder.  Readers never infer
types from data at scale: callers either accept the stored Parquet schema or
declare one, and a declared schema is checked against the files.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.functions.columns import col


class SchemaMismatch(ValueError):
    """A file does not carry the declared columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under ``root``; NaN becomes NULL."""
    df = spark.read.parquet(table_path(root, name))
    return nan_to_null(df)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Read floating NaN as missing, like the rest of the library does."""
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    if not floats:
        return df
    # SQL text goes to the JVM in one call; wide tables plan much faster this way.
    exprs = []
    for c in df.columns:
        q = "`" + c.replace("`", "``") + "`"
        exprs.append(f"nanvl({q}, CAST(NULL AS {df.schema[c].dataType.simpleString()})) AS {q}" if c in floats else q)
    return df.selectExpr(*exprs)


def read_with_schema(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema, rejecting files that differ.

    The footer schema is compared by name and type before any data is read,
    so a mistyped or missing column fails the job instead of silently
    becoming null.
    """
    found = spark.read.parquet(path).schema
    want = {f.name: f.dataType for f in schema.fields}
    have = {f.name: f.dataType for f in found.fields}
    missing = sorted(set(want) - set(have))
    wrong = sorted(n for n in want if n in have and have[n] != want[n])
    if missing or wrong:
        raise SchemaMismatch(f"{path}: missing {missing}, wrong type {wrong}")
    return spark.read.schema(schema).parquet(path)


def read_csv(spark: SparkSession, paths: str | Sequence[str], sep: str = ",",
             schema: T.StructType | None = None, partitions: int | None = None) -> DataFrame:
    """Header CSV, plain or gzip; the first path that exists wins.

    Gzip files cannot be split, so the result is repartitioned when asked.
    """
    candidates, reader = [paths] if isinstance(paths, str) else list(paths), spark.read.option("header", True).option("sep", sep)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    for chosen in candidates:
        try:
            df = nan_to_null(reader.csv(chosen))
            break
        except AnalysisException as problem:
            if problem.getCondition() != "PATH_NOT_FOUND":
                raise
    else:
        raise FileNotFoundError(f"none of {candidates} exists")
    if partitions:
        df = df.repartition(partitions)
    return df


#: What text holds in exchanged CSV files in place of a null, a backslash and line breaks.
NULL_TEXT = "\\0"
ESCAPES = {"\\": "\\e", "\n": "\\n", "\r": "\\r"}


def write_exchange_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as gzip-compressed CSV files with a header, from which :func:`read_exchange_csv` restores it exactly.

    Each row is one line. Text is quoted; in it ``\\0`` alone is a null, ``\\e`` a backslash, and ``\\n`` and
    ``\\r`` are line breaks. Empty text stays empty. Columns hold text, numbers, booleans, dates or timestamps.
    """
    def plain(name: str) -> F.Column:
        value = col(name).cast("string")
        for sign, escape in ESCAPES.items():
            value = F.replace(value, F.lit(sign), F.lit(escape))
        return F.coalesce(value, F.lit(NULL_TEXT)).alias(name)

    (df.select(*map(plain, df.columns)).write.option("header", True).option("quoteAll", True).option("escape", '"')
     .option("emptyValue", "").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("compression", "gzip").csv(path))


def read_exchange_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read what :func:`write_exchange_csv` wrote, with declared columns.

    Reading fails on a file whose header differs from the declared names, and on values that don't fit their type.
    """
    text = T.StructType([T.StructField(name, T.StringType()) for name in schema.names])
    raw = (spark.read.schema(text).option("header", True).option("enforceSchema", False).option("mode", "FAILFAST").option("escape", '"')
           .option("nullValue", NULL_TEXT).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))

    def restored(field: T.StructField) -> F.Column:
        value = col(field.name)
        for sign, escape in reversed(ESCAPES.items()):  # the backslash last
            value = F.replace(value, F.lit(escape), F.lit(sign))
        return value.cast(field.dataType).alias(field.name)

    return raw.select(*map(restored, schema.fields))


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
               mode: str = "overwrite") -> None:
    """Hand a typed table to the next job as Parquet."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def from_records(spark: SparkSession, rows: Iterable[Sequence], schema: T.StructType | str) -> DataFrame:
    """A literal table, such as an event calendar or rows to score."""
    return spark.createDataFrame(list(rows), schema)


def write_predictions(scored: DataFrame, id_col: str, pred_col: str, path: str,
                      id_name: str = "index", pred_name: str = "y") -> None:
    """Write ``(index, y)`` rows as one CSV file with a header."""
    (scored.select(F.col(id_col).alias(id_name), F.col(pred_col).alias(pred_name))
     .coalesce(1).write.mode("overwrite").option("header", True).csv(path))
