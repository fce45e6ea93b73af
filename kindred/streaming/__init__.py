"""Tables maintained incrementally from a stream or a batch backfill."""
