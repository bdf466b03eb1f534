"""Sources and sinks: table loading, CSV, and validating ingest jobs."""

from clientele.sources.tables import load_table, read_csv, table_path, write_csv, write_table

__all__ = ["load_table", "read_csv", "table_path", "write_csv", "write_table"]
