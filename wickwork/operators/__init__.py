"""Batch DataFrame transformations that process all series and accounts at once."""
