"""Readers and writers: stored tables, CSV files, raw export lines, JSON and snapshot sinks."""
