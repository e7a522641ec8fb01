"""Small landing tables covering ties, nulls, duplicates, boundary values and malformed text.

All names, addresses, messages and malformed documents in this package are synthetic test data.
"""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

from tests.odd_tables import documents, hl7, typed


def build_tables() -> Iterator[tuple[str, list[dict]]]:
    """Yield each table's name and deterministically generated rows."""
    builders = [
        *typed.BUILDERS,
        documents.api_pages,
        documents.fhir_bundles,
        hl7.hl7_files,
    ]
    for builder in builders:
        yield builder.__name__, list(builder(Random(builder.__name__)))
