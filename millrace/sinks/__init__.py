"""Destination tables and their merge rules."""
