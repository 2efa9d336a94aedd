"""Data sources for stakes and sinks for results."""
