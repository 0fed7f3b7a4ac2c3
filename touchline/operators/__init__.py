"""Reusable DataFrame operators for the jobs in `plans` and `streaming`."""
