"""Readers of the raw exports and writers of results and fitted state."""
