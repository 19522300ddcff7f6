"""Workforce statistics on the loaded employee table: headcount, pay and hiring."""
