"""Listing cards, one per vacancy observation: deduplication, dates, links and descriptions."""
