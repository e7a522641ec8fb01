"""Check hand-computed results for jobs whose logic is not covered by operator tests.

All people, messages and orders are synthetic test data.
"""

from decimal import Decimal

import pytest

from tests.expected import JOBS
from tests.helpers import at, land, collect_tuples


def post(delivery_id, message_id, seconds, reply_to=None, channel="c1", **overrides):
    ids = {
        "delivery_id": delivery_id,
        "message_id": message_id,
        "reply_to_id": reply_to,
    }
    timestamps = dict.fromkeys(
        ["created_at", "last_modified_at", "fetched_at"], at(seconds)
    )
    defaults = {"team_id": "t", "channel_id": channel, "removed": False}
    return {
        **ids,
        **timestamps,
        **defaults,
        "body": {"content": f"text {delivery_id}"},
        **overrides,
    }


def member_snapshot(member_id, seconds, email):
    return {
        "member_id": member_id,
        "snapshot_at": at(seconds),
        "team_id": "t",
        "email": email,
    }


def polled_order(delivery_id, updated_at, status, **overrides):
    version = {
        "updated_at": updated_at,
        "financial_status": status,
        "fetched_at": at(delivery_id),
    }
    return {
        "delivery_id": delivery_id,
        "order_id": 1,
        "shop": "s",
        **version,
        **overrides,
    }


def sensor_reading(reading_id, seconds, value, good=None):
    return {
        "reading_id": reading_id,
        "tag_webid": "p1",
        "ts": at(seconds),
        "value": value,
        "good": good,
    }


def event(event_id, person_id, seconds, **overrides):
    ids = {"uuid": str(event_id), "app": "a", "person_id": person_id}
    return {**ids, "event_time": at(seconds), **overrides}


def page(page_id, start_seconds, elapsed_seconds, body="{}"):
    timestamps = {
        "run_started_at": at(start_seconds),
        "fetched_at": at(start_seconds + elapsed_seconds),
    }
    return {"page_id": page_id, "feed": "f", "account": "a", "body": body, **timestamps}


TABLES = {
    "api_pages": [
        page(1, 0, 10),
        page(2, 0, 40),
        page(3, 100, 20),
        page(4, 200, 90, body=""),
    ],
    "app_events": [
        *[event(1, 1, 0, revenue=2.5)] * 2,
        event(2, 1, 1800),
        event(3, 1, 3601, revenue=float("inf")),
        event(4, 2, 0, revenue=1.0),
        event(5, None, 0),
        event(6, 2, 600, platform="tv", revenue=9.0),
    ],
    "chat_channels": [
        {
            "channel_id": "c1",
            "team_id": "t",
            "team_name": "Team",
            "display_name": "General",
        }
    ],
    "chat_messages": [
        post(1, 1, 10),
        post(2, 1, 50),
        post(3, 2, 20, channel="unlisted"),
        post(4, 3, 30, reply_to=1),
        post(5, 4, 40, reply_to=1),
        post(6, 4, 40, reply_to=1, removed=True, last_modified_at=None),
        post(7, 5, 60, reply_to=99),
        post(8, 6, 70, last_modified_at=None),
    ],
    "event_frames": [
        {
            "webid": "f",
            "primary_element_webid": "e",
            "referenced_element_webids": ["e", "", "x"],
        }
    ],
    "member_snapshots": [
        *(
            member_snapshot("stays", seconds, email)
            for seconds, email in [(1, "a"), (2, "a"), (3, None)]
        ),
        *(member_snapshot("returns", seconds, "b") for seconds in (1, 3)),
        member_snapshot("leaves", 1, "c"),
    ],
    "plant_elements": [
        {"webid": "e", "kind": "element", "links": {"Self": "", "Parent": None}},
        {
            "webid": "p1",
            "kind": "point",
            "descriptor": " Flow in",
            "engineering_units": "l/s ",
        },
        {
            "webid": "p2",
            "kind": "point",
            "descriptor": "Flow out",
            "engineering_units": "l/s",
        },
        {"webid": "p3", "kind": "point", "descriptor": " "},
    ],
    "sensor_values": [
        sensor_reading(1, 0, 9.0),
        sensor_reading(2, 0, 1.0),
        sensor_reading(3, 59, 3.0),
        sensor_reading(4, 60, 5.0),
        sensor_reading(5, 120, 7.0),
        sensor_reading(6, 120, 8.0, good=False),
    ],
    "shop_orders": [
        polled_order(1, "2025-03-01T02:00:00+02:00", "open", line_items=[{"id": 1}]),
        polled_order(
            2,
            "2025-03-01T00:02:00Z",
            "paid",
            customer={"id": 5},
            line_items=[None, {"id": 2, "price": "1.005"}],
            refunds=[{"id": 7, "note": "first"}, {"note": "no id"}],
        ),
        polled_order(
            3, "2025-03-01T00:01:00Z", "open", refunds=[{"id": 7, "note": "later"}]
        ),
        polled_order(4, "junk", "void", refunds=[{"id": 8}]),
    ],
}

# Job name -> (columns to compare, expected rows).
EXPECTED = {
    "auto_lookback": ("runs_used lookback_seconds", [(2, 60.0)]),
    "chat_message_sync": (
        "message_id content",
        [(1, "text 2"), (2, "text 3"), (3, "text 4"), (4, None), (5, "text 7")],
    ),
    "element_links": ("webid rel href", [("e", "Self", "")]),
    "event_frame_elements": (
        "element_webid relationship_type",
        [("e", "primary"), ("x", "referenced")],
    ),
    "full_list_upsert": (
        "member_id last_seen_at email",
        [("leaves", at(1), "c"), ("returns", at(3), "b"), ("stays", at(3), None)],
    ),
    "members_snapshot_history": (
        "member_id valid_from valid_to",
        [
            ("leaves", at(1), at(2)),
            ("returns", at(1), at(2)),
            ("returns", at(3), None),
            ("stays", at(1), at(3)),
            ("stays", at(3), None),
        ],
    ),
    "members_snapshot_sync": ("member_id email", [("returns", "b"), ("stays", None)]),
    "messages_per_channel": (
        "place team_name channel_name message_count",
        [(1, "Team", "General", 1), (2, "Team", None, 1)],
    ),
    "order_line_items": (
        "position customer_id line_id price",
        [(1, 5, 2, Decimal("1.01"))],
    ),
    "order_refund_append": ("refund_id note", [(7, "first"), (8, None)]),
    "orders_flat_export": ("financial_status customer_id", [("paid", 5)]),
    "orders_history_stream": (
        "valid_from valid_to financial_status",
        [(at(0), at(120), "open"), (at(120), None, "paid")],
    ),
    "orders_upsert_stream": ("delivery_id updated_at line_count", [(2, at(120), 2)]),
    "point_type_catalog": (
        "point_type engineering_units count_points",
        [("Flow", "l/s", 2), ("Unknown", "", 1)],
    ),
    "recent_messages": (
        "kind place message_id",
        [("message", 1, 1), ("message", 2, 2), ("reply", 1, 5), ("reply", 2, 3)],
    ),
    "sensor_calculated_stream": (
        "minute_start point_count value",
        [(at(0), 2, 2), (at(60), 1, 5)],
    ),
    "sensor_latest_stream": ("ts value good", [(at(120), 8.0, False)]),
    "sensor_summary_event_weighted": (
        "summary_type value",
        list(
            dict(
                Average=3, Count=3, Maximum=5, Minimum=1, Range=4, StdDev=2, Total=9
            ).items()
        ),
    ),
    "session_metrics_daily": (
        "session_count user_count avg_length_seconds sessions_per_user",
        [(3, 2, 800.0, 1.5)],
    ),
    "table_row_counts": (
        "table_name row_count",
        [
            ("channels", 1),
            ("members", 2),
            ("message_replies", 2),
            ("messages", 2),
            ("teams", 1),
        ],
    ),
    "threads_with_replies": ("message_id reply_count latest_reply", [(1, 1, at(30))]),
    "traffic_report": (
        "country event_count active_users total_revenue",
        [("(not set)", 5, 2, 3.5)],
    ),
}


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("by_hand")
    for table, rows in TABLES.items():
        land(landing_dir, table, rows)
    return str(landing_dir)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, source_dir, job):
    columns, expected_rows = EXPECTED[job]
    assert (
        collect_tuples(JOBS[job](spark, source_dir), *columns.split()) == expected_rows
    )
