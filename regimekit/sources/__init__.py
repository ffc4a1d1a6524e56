"""Readers and writers for fills, the sentiment index and the result tables."""
