"""Readers and writers: CSV/Parquet lake files, partitioned sets, lineage, stored tables."""

from cairn.sources.files import format_of, read_auto, read_csv, read_from_root, read_partitioned, with_lineage
from cairn.sources.tables import materialize, read_table, write_time_partitioned

__all__ = ["format_of", "read_auto", "read_csv", "read_from_root", "read_partitioned", "with_lineage",
           "materialize", "read_table", "write_time_partitioned"]
