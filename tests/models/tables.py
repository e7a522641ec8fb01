"""Reference implementations of typed-table jobs that are iterative or parse semi-structured data."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction

from millrace.instants import HOUR, MICROSECOND, to_micros, to_utc
from tests.helpers import landed
from tests.models import values as v


def simulate_window_reads(cursors: list, start, cap: int):
    """Yield ``(start, row_count, last_cursor, uncapped)`` for each paginated read of a window."""
    while True:
        remaining = sorted(cursor for cursor in cursors if cursor >= start)
        if len(remaining) <= cap or remaining[cap - 1] == start:
            yield start, len(remaining), remaining[-1], len(remaining) > cap
            return
        yield start, cap, remaining[cap - 1], False
        start = remaining[cap - 1]


def capped_window_drain(folder):
    readings = v.deduplicate(landed(folder, "sensor_values"), "reading_id")
    windows = v.group_by(
        readings, lambda row: (row["tag_webid"], row["received_at"].date())
    )
    for (tag, day), rows in windows.items():
        reads = simulate_window_reads(
            [row["received_at"] for row in rows], to_utc(day.isoformat()), 200
        )
        for read_no, read in enumerate(reads, 1):
            read_stats = dict(
                zip(("start_at", "row_count", "last_cursor", "uncapped"), read)
            )
            yield {"tag_webid": tag, "day": day, "read_no": read_no} | read_stats


def window_compaction(folder):
    events = (
        event for event in landed(folder, "app_events") if event["server_upload_time"]
    )
    for app, rows in v.group_by(events, lambda event: event["app"]).items():
        shifted_times = (row["server_upload_time"] - MICROSECOND for row in rows)
        hourly_counts = Counter(
            ts.replace(minute=0, second=0, microsecond=0) for ts in shifted_times
        )
        batches = [[]]
        for start in sorted(hourly_counts):
            if sum(hourly_counts[window_start] for window_start in batches[-1]) >= 200:
                batches.append([])
            batches[-1].append(start)
        for batch_no, window_starts in enumerate(batches, 1):
            yield {
                "app": app,
                "batch_no": batch_no,
                "batch_start": window_starts[0],
                "batch_end": window_starts[-1] + HOUR,
                "window_count": len(window_starts),
                "row_count": sum(hourly_counts[start] for start in window_starts),
            }


def incremental_sync_runs(folder):
    rows_by_type = v.group_by(
        landed(folder, "crm_records"), lambda row: row["object_type"]
    )
    for object_type, rows in rows_by_type.items():
        watermark, target_ids = None, set()
        for week in range(6):
            run_at, since = to_utc("2025-03-08") + timedelta(weeks=week), watermark
            batch = [
                row
                for row in rows
                if not row["archived"]
                and row["updated_at"]
                and max(row["fetched_at"], row["updated_at"]) <= run_at
                and (
                    since is None or row["updated_at"] > since - timedelta(seconds=300)
                )
            ]
            target_ids |= {row["record_id"] for row in batch}
            watermark = max(
                filter(None, [since, *(r["updated_at"] for r in batch)]), default=None
            )
            yield {
                "object_type": object_type,
                "run_at": run_at,
                "since": since,
                "rows_read": len(batch),
                "watermark": watermark,
                "target_rows": len(target_ids),
            }


def parse_cursor(raw_cursor: str) -> tuple[str, object]:
    if timestamp := v.instant(raw_cursor):
        fractional_seconds = Fraction("0" + (v.ISO_TIME.fullmatch(raw_cursor)[1] or ""))
        return "time", to_micros(timestamp) // 10**6 + fractional_seconds
    if v.PLAIN_NUMBER.fullmatch(raw_cursor):
        return "number", Fraction(raw_cursor)
    return "text", raw_cursor


def cursor_watermarks(folder):
    groups = defaultdict(list)
    for row in v.deduplicate(landed(folder, "shop_orders"), "delivery_id"):
        if row["updated_at"] is not None:
            cursor_type, value = parse_cursor(row["updated_at"])
            groups[row["shop"], cursor_type].append((value, row["updated_at"]))
    for (shop, cursor_type), cursors in groups.items():
        max_value, watermark = max(cursors)
        yield {
            "shop": shop,
            "family": cursor_type,
            "watermark": watermark,
            "rows_at_watermark": sum(value == max_value for value, _ in cursors),
            "row_count": len(cursors),
        }


def orders_past_text_cursor(folder):
    deliveries = v.deduplicate(landed(folder, "shop_orders"), "delivery_id")
    rows = [row for row in deliveries if row["updated_at"] is not None]
    synced_cursors = defaultdict(list)
    for row in rows:
        cursor_type, value = parse_cursor(row["updated_at"])
        if row["fetched_at"] <= to_utc("2025-03-16"):
            synced_cursors[row["shop"], cursor_type].append((value, row["updated_at"]))
    for row in rows:
        cursor_type, value = parse_cursor(row["updated_at"])
        max_value, watermark = max(
            synced_cursors[row["shop"], cursor_type], default=(None, None)
        )
        if watermark is None or value > max_value:
            timestamp = v.instant(row["updated_at"])
            utc_cursor = timestamp and timestamp.isoformat(
                timespec="microseconds"
            ).replace("+00:00", "Z")
            order_fields = {
                name: row[name]
                for name in ("delivery_id", "order_id", "shop", "updated_at")
            }
            yield {
                **order_fields,
                "family": cursor_type,
                "watermark": watermark,
                "cursor_in_utc": utc_cursor,
            }


def selected_columns_read(folder):
    selected_columns = (
        "object_type",
        "record_id",
        "updated_at",
        "archived",
        "properties",
    )
    distinct_rows = {}
    for row in landed(folder, "crm_records"):
        padded_row = {
            name: value if name in selected_columns else None
            for name, value in row.items()
        }
        properties = row["properties"] and sorted(row["properties"].items())
        distinct_rows[repr({**padded_row, "properties": properties})] = padded_row
    return distinct_rows.values()


def crm_typed_properties(folder):
    def parse_date(raw_value):
        parsed = v.formatted(raw_value, "%Y-%m-%d", "%m/%d/%Y", "%d-%m-%Y", "%Y/%m/%d")
        if v.instant(raw_value):
            return date.fromisoformat(raw_value[:10])
        return parsed and parsed.date()

    parsers = {
        "amount": v.money,
        "seats": lambda s: v.long(s) if "." in s else v.integer(s),
        "is_active": lambda s: s.lower() not in ("false", "f", "no", "n", "0"),
        "close_date": parse_date,
        "last_contacted": lambda s: v.instant(s)
        or v.formatted(s, "%Y-%m-%d %H:%M:%S", "%Y/%m/%d %H:%M:%S"),
    }
    for row in v.deduplicate(landed(folder, "crm_records"), "delivery_id"):
        properties = row["properties"] or {}
        raw_fields = {
            name: value
            for name, value in properties.items()
            if value and name in parsers
        }
        typed_fields = {
            name: parsers[name](value) for name, value in raw_fields.items()
        }
        yield dict.fromkeys(parsers) | typed_fields | {
            "delivery_id": row["delivery_id"],
            "is_active_or_false": bool(v.flag(raw_fields, "is_active")),
            "errors": sorted(
                name for name, value in typed_fields.items() if value is None
            ),
        }


def crm_association_links(folder):
    def rank_row(row):
        sequence = (row["archived"] and row["archived_at"]) or row["updated_at"]
        return (sequence, row["archived"], row["delivery_id"]), row

    for row in v.top_row_per_key(
        map(rank_row, landed(folder, "crm_records")), "object_type", "record_id"
    ):
        associations = (
            {} if row["archived"] else v.members(v.parse(row["associations"]))
        )
        for related_type, value in associations.items():
            items = v.get_list(value) + v.get_list(value, "results")
            for related_id in {v.text(item) or v.text(item, "id") for item in items} - {
                None,
                "",
            }:
                yield {
                    "object_type": row["object_type"],
                    "record_id": row["record_id"],
                    "related_type": related_type,
                    "related_id": related_id,
                    "junction_id": f"{row['record_id']}_{related_id}",
                }


class SchemaMismatchError(Exception):
    """Raised when a value cannot be coerced to its declared schema."""


def _coerce_to_schema(value, shape):
    if value is None:
        return None
    if isinstance(shape, list) and not isinstance(value, dict):
        return [
            _coerce_to_schema(item, shape[0])
            for item in (value if isinstance(value, list) else [value])
        ]
    if isinstance(shape, dict) and isinstance(value, dict):
        return (
            {key: _coerce_to_schema(value.get(key), shape[key]) for key in shape}
            if value
            else None
        )
    if callable(shape) and shape(value) is not None:
        return shape(value)
    raise SchemaMismatchError


def event_properties_typed(folder):
    schema = {
        "screen": v.text,
        "price": v.double,
        "quantity": v.long,
        "tags": [v.text],
        "cart": {"id": v.long, "items": [{"sku": v.text, "qty": v.long}]},
    }
    for event in v.deduplicate(landed(folder, "app_events"), "uuid"):
        properties = v.parse(event["event_properties"])
        typed_fields = dict.fromkeys(schema)
        errors = []
        if event["event_properties"] is not None and not isinstance(properties, dict):
            errors.append("event_properties")
        for key, field_schema in schema.items():
            try:
                typed_fields[key] = _coerce_to_schema(
                    v.get_path(properties, key), field_schema
                )
            except SchemaMismatchError:
                errors.append(key)
        yield {"uuid": event["uuid"], **typed_fields, "errors": sorted(errors)}


def _iter_field_paths(value, parent_path=()):
    for element in v.get_list(value):
        yield from _iter_field_paths(element, parent_path)
    for key, child in v.members(value).items():
        yield (*parent_path, key)
        yield from _iter_field_paths(child, (*parent_path, key))


def schema_drift(folder):
    known_path_pattern = (
        r"screen|price|quantity|tags|cart(\0id|\0items(\0sku|\0qty)?)?|flags(\0[^\0]*)?"
    )
    upload_times_by_path = defaultdict(list)
    for event in v.deduplicate(landed(folder, "app_events"), "uuid"):
        paths = _iter_field_paths(v.members(v.parse(event["event_properties"])))
        unknown_paths = (
            keys
            for keys in paths
            if not re.fullmatch(known_path_pattern, "\0".join(keys))
        )
        for path in set(map(".".join, unknown_paths)):
            upload_times_by_path[path].append(event["server_upload_time"])
    for path, upload_times in upload_times_by_path.items():
        yield {
            "path": path,
            "event_count": len(upload_times),
            "first_seen": min(filter(None, upload_times), default=None),
            "last_seen": max(filter(None, upload_times), default=None),
        }


def shape_diff(folder):
    json_types = {
        list: "array",
        bool: "boolean",
        v.JsonNumber: "number",
        dict: "object",
        str: "string",
    }
    types_by_field = defaultdict(lambda: (set(), set()))
    for event in landed(folder, "app_events"):
        if event["event_type"] is not None and event["server_upload_time"]:
            is_new = event["server_upload_time"] >= to_utc("2025-03-16")
            for key, value in v.members(v.parse(event["event_properties"])).items():
                if value is not None:
                    types_by_field[event["event_type"], key][is_new].add(
                        json_types[type(value)]
                    )
    for (event_type, key), (old_types, new_types) in types_by_field.items():
        if old_types != new_types:
            yield {
                "event_type": event_type,
                "field": key,
                "change": (
                    "retyped"
                    if old_types and new_types
                    else "added" if new_types else "removed"
                ),
                "old_types": sorted(old_types),
                "new_types": sorted(new_types),
            }
