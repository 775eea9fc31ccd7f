"""Stream and incremental maintenance of stored tables."""
