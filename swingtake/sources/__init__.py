"""Table sources and sinks: Parquet tables, landed feed lines, exported boards."""
