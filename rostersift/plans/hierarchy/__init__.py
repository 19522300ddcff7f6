"""Reporting hierarchy analysis: chain traversal, cycle detection and subordinate rollups."""
