"""Table sources and sinks: declared-schema Parquet reads, CSV scan and sink."""
