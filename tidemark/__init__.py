"""tidemark: keep analytical tables in sync with operational sources, on Spark.

The library reads full or incremental extracts from relational tables and from
paged, multi-tenant REST APIs, normalises the records, evolves target schemas
additively, and merges each batch idempotently into a current-state,
version-history or insert-only target.  Every step is a DataFrame
transformation planned by Catalyst; only the REST reader runs Python on
executors.
"""

from tidemark.spec import RunClock, TableSpec

__all__ = ["RunClock", "TableSpec"]
