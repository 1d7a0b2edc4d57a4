"""Structured Streaming jobs for the arrival feed and for ridership corrections."""
