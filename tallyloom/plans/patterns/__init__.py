"""Common query patterns: distinct counts, conditional shares, consecutive runs, and first occurrence across sources."""
