"""Models trained on historical shop data. Models that take a cutoff never train on rows after it."""
