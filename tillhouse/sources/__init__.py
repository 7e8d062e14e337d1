"""Data sources and sinks: input tables, delivered files, databases and persisted tables."""
