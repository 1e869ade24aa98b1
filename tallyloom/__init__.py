"""Analytics models for change logs and web events, built as Spark jobs."""
