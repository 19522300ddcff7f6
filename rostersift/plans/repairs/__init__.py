"""Suggested repairs for values and records that cleaning drops or fails to correct. No table is modified."""
