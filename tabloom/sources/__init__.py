"""Readers and writers: Parquet tables, CSV files, literal tables, prediction files."""

from tabloom.sources.tables import (
    from_records,
    load_table,
    read_csv,
    read_exchange_csv,
    read_table,
    read_with_schema,
    save_table,
    write_exchange_csv,
    write_predictions,
)

__all__ = [
    "from_records",
    "load_table",
    "read_csv",
    "read_exchange_csv",
    "read_table",
    "read_with_schema",
    "save_table",
    "write_exchange_csv",
    "write_predictions",
]
