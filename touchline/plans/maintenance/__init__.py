"""Maintenance jobs that correct existing rows, which the insert-only loads never modify."""
