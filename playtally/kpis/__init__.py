"""Enrichment of plays with song and user dimensions, and the KPIs and charts built on it."""
