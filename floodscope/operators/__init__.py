"""Reusable DataFrame steps: records, detection, windows, ranking, sessions, sketches."""
