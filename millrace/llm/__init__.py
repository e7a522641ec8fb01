"""Training corpus preparation: extraction, filtering, deduplication, scanning, sharding, packing.

Nothing else in millrace depends on this package. Its README describes the operators.
"""
