"""Models that learn rules and predictions from the data for cases that fixed rules do not cover."""
