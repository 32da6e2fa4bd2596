"""Batch jobs that write tables and messages. Each job takes its output paths as arguments."""
