"""Multi-step jobs that orchestrate operators and write their output tables."""
