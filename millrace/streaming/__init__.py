"""Structured Streaming flows that apply each micro-batch to a store exactly once."""
