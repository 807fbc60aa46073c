"""Whole jobs and reports: each takes a Spark session and the archive folder."""
