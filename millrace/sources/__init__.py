"""Batch and streaming readers for landing-zone tables, landing-zone files and connectors."""
