"""Sources and sinks: source snapshots, lake tables, log files, JDBC databases."""

from marketlake.sources.folder import SourceFolder
from marketlake.sources.lake import Lake

__all__ = ["SourceFolder", "Lake"]
