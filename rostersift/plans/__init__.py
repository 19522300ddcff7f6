"""Employee data jobs, with one subpackage per subject area.

In each subpackage, ``queries`` runs the jobs on a dataset directory, while the other modules accept DataFrames
and tables from any source. The ``.sql`` files are independent reference implementations used by the tests.
"""
