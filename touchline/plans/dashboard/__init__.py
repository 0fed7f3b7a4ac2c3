"""Dashboard pages: standings, scorers, home and away, head-to-head, form and scoring trends.

Every page accepts a `competitions` filter, a list of codes or ids, and reads only the data for those competitions.
"""
