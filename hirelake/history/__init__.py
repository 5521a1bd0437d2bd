"""Vacancy change history: the version log, daily snapshots and reposts."""
