"""Structured Streaming jobs over recorded feeds. Each maintains an output table and resumes from a checkpoint."""
