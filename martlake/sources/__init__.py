"""Sources and sinks: typed export reads, the order lake, result exports."""

from martlake.sources.exports import (SCHEMAS, MissingColumnsError, Tables, ingest_raw_exports,
                                      read_export)

__all__ = ["SCHEMAS", "MissingColumnsError", "Tables", "ingest_raw_exports", "read_export"]
