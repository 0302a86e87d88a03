"""Reusable DataFrame -> DataFrame steps: hold-and-release, enrichment,
Type 2 history, slot matching, recommendations and warehouse loading."""
