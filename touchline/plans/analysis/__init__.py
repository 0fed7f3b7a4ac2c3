"""Analyses of standings, teams, scorers and matches that go beyond the dashboard pages."""
