"""Readers and writers: tables, text, delimited files, partitions, topics and JDBC."""

from tidepool.sources.tables import (create_table, inline_table, load_file, read_table, scan_delimited,
                                     scan_text, sql_over_view)
from tidepool.sources.sinks import (
    append_table,
    export_delimited,
    overwrite_partition,
    overwrite_table,
    publish_version,
    read_partitioned,
    replace_partitions,
)

__all__ = [
    "create_table",
    "load_file",
    "sql_over_view",
    "inline_table",
    "read_table",
    "scan_delimited",
    "scan_text",
    "append_table",
    "export_delimited",
    "overwrite_partition",
    "overwrite_table",
    "publish_version",
    "read_partitioned",
    "replace_partitions",
]
