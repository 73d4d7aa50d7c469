"""Sources and sinks: files, Parquet tables and versioned snapshots."""

from txlab.sources.files import (
    append_parquet,
    from_rows,
    read_delimited,
    read_inferred_csv,
    read_lines,
    read_parquet,
    read_positional_csv,
    read_typed_csv,
    split_fields,
    table,
    write_csv,
    write_parquet,
)
from txlab.sources.storage import fresh_dir, shared_root
from txlab.sources.versions import latest_version, read_latest, write_version

__all__ = [
    "append_parquet",
    "from_rows",
    "fresh_dir",
    "latest_version",
    "read_delimited",
    "read_inferred_csv",
    "read_latest",
    "read_lines",
    "read_parquet",
    "read_positional_csv",
    "read_typed_csv",
    "shared_root",
    "split_fields",
    "table",
    "write_csv",
    "write_parquet",
    "write_version",
]
