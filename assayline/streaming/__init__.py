"""Structured Streaming jobs. Each processes the data available since its last checkpoint and then returns."""
