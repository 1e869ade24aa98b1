"""Data quality: validation suites, result history, freshness checks, profiling and typed loads."""
