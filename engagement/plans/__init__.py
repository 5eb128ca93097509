"""End-to-end jobs: each reads the exports from a folder and returns a DataFrame."""
