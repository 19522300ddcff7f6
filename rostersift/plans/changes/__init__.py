"""Change data processing: upserts, history tracking and diffs between extracts."""
