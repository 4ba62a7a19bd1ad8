"""Enrichment of the standard vehicle location columns that a realtime feed alone cannot populate."""
