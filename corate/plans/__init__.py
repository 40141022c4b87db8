"""Composed jobs and reports.  Each query function takes (spark, folder)."""
