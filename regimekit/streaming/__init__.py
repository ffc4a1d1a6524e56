"""Structured Streaming jobs that keep the fill table and its analyses current."""
