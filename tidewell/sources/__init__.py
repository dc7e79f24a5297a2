"""Table schemas, file scans and sinks."""
