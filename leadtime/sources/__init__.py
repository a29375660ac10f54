"""Source tables: declared schemas, readers, the source catalogue and stored tables."""

from leadtime.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from leadtime.sources.tables import load_source_catalog, read_source, read_sources

__all__ = ["SOURCE_SCHEMAS", "SOURCE_TABLES", "load_source_catalog", "read_source", "read_sources"]
