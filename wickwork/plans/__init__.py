"""Batch jobs. Each reads the previous job's output and can be rerun after an interruption."""
