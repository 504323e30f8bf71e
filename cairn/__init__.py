"""cairn: lake ingestion, cleaning and film/sales analytics as Spark DataFrame jobs.

Subpackages:

- ``functions``: column expressions (date reading, id-list parsing, JSON fields, text).
- ``sources``: readers and writers for CSV/Parquet lakes, lineage, stored tables.
- ``operators``: reusable DataFrame -> DataFrame operators (lookups, ranking,
  sampling, period analytics, checks, summaries, event labelling).
- ``plans``: the end-to-end jobs built from the operators (film catalogue,
  purchases, lake loads, run events).
- ``streaming``: incremental file ingestion and the streaming variants of the jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
