"""Reference implementations of the pipelines that ingest parsed feeds."""

from __future__ import annotations

from tests.models import clinical, feeds
from tests.models.values import top_row_per_key


def ingest_feeds_from_spec(folder):
    comment_history = top_row_per_key(
        feeds.comment_versions(folder), "id", "updated_at"
    )
    resources = clinical.fhir_resource_sync(folder)
    stock = feeds.odata_delta_sync(folder)
    commits = list(feeds.commit_history_load(folder))
    for destination, flow, rows, key_columns, sequence_column in [
        ("comment_history", "cdc", comment_history, ["id"], "updated_at"),
        (
            "clinical.raw.fhir_resources",
            "cdc",
            resources,
            ["resource_type", "id"],
            "last_updated",
        ),
        ("stock", "cdc_with_deletes", stock, ["account", "plant", "item_no"], None),
        ("commits", "append", commits, ["sha"], "committer_date"),
    ]:
        distinct_keys = {tuple(row[key] for key in key_columns) for row in rows}
        yield {
            "destination": destination,
            "flow": flow,
            "row_count": len(rows),
            "key_count": sum(None not in key for key in distinct_keys),
            "max_sequence": max(
                filter(None, (row.get(sequence_column) for row in rows)), default=None
            ),
        }
