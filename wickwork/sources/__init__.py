"""Readers and writers for input tables, feed messages, raw CSV files and job output stores."""
