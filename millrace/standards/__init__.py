"""Schemas for clinical messaging standards and the typed columns derived from them."""
