"""Append-only jobs that load raw responses into the star schema."""
