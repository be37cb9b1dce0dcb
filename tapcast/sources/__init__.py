"""Data sources and sinks: files, tables, topics and the run history."""
