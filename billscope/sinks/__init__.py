"""Writers: Parquet tables, staged CSV and named flat tables."""

from billscope.sinks.tables import (
    publish_tables, write_csv_table, write_named_table, write_table, work_root,
)

__all__ = ["publish_tables", "write_csv_table", "write_named_table", "write_table", "work_root"]
