"""Sources and sinks: export tables, raw CSV, JSON snapshots, lineage, table writes."""

from emporium.sources.exports import EXPORT_TABLES, read_export, read_exports
from emporium.sources.lineage import with_lineage

__all__ = ["EXPORT_TABLES", "read_export", "read_exports", "with_lineage"]
