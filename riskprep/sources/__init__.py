"""Readers and writers: Parquet tables, headed CSV, catalog examples and
prediction sinks."""

from riskprep.sources.tables import read_table, shared_dir, new_output_dir

__all__ = ["read_table", "shared_dir", "new_output_dir"]
