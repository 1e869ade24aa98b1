"""Training data preparation: corpus filtering, deduplication, formatting, tokenization and archiving."""
