"""Data quality profiling of raw extracts and of the changes made by cleaning."""
