"""Data quality checks that gate publishing, and diagnostics for locating bad data."""
