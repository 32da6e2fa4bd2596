"""Snapshot history: a full snapshot of each symbol's bars per process date, stored as strings."""
