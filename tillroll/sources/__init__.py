"""Sources and sinks: raw feed scans, landed CSV ingestion and published tables."""
