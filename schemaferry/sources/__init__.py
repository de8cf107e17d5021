"""Data sources and sinks: the warehouse, list files and persisted tables."""
