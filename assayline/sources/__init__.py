"""Data sources and sinks: the archive, the landing folder and the warehouse."""
