"""Test data for tables with typed columns. Small value pools make ties frequent."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from random import Random

from millrace.instants import to_utc
from tests.odd_tables.documents import (
    MALFORMED_BODIES,
    NUMBER_STRINGS,
    TIMESTAMP_STRINGS,
    generate_json_variants,
)

LABELS = (None, "", " ", "a", "A", "a ", "é", "😀", "\uffff")
FLAGS = (None, True, True, False)
DOUBLES = (None, 0.0, 1.0, 1.0, -2.5, 1e9, float("nan"), float("inf"))


def timestamps_around(
    *timestamps: str, seconds: Sequence[float] = (0, 1e-6, 1, 300)
) -> list[datetime]:
    """Return each timestamp shifted backward and forward by every offset in `seconds`."""
    offsets = sorted({sign * offset for offset in seconds for sign in (-1, 1)})
    return [
        to_utc(timestamp) + timedelta(seconds=offset)
        for timestamp in timestamps
        for offset in offsets
    ]


MARCH_TIMESTAMPS = timestamps_around(
    *(f"2025-03-{day:02d}" for day in (1, 2, 8, 12, 15, 16, 24, 30, 31)), "2025-04-01"
)


def draw(random: Random, num_rows: int, **pools) -> list[dict]:
    """Generate rows by sampling each column's pool. A callable is invoked with the row index."""
    return [
        {
            column: pool(index) if callable(pool) else random.choice(pool)
            for column, pool in pools.items()
        }
        for index in range(num_rows)
    ]


def shuffle_with_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    """Return the rows in random order, with 10% of them duplicated."""
    with_duplicates = rows + random.sample(rows, len(rows) // 10)
    return random.sample(with_duplicates, len(with_duplicates))


def generate_struct_arrays(random: Random, **pools) -> list:
    """Generate a pool of struct arrays, including null arrays, empty arrays and null elements."""
    elements = [None, *draw(random, 12, **pools)]
    return [None, *(random.choices(elements, k=length % 4) for length in range(12))]


def sensor_values(random: Random) -> list[dict]:
    boundary_times = timestamps_around(
        "2025-03-14", "2025-03-14T03:00", "2025-03-16", seconds=(0, 1e-6, 30, 60, 576)
    )
    sample_times = [
        to_utc("2025-03-14T01:00") + timedelta(seconds=37.5 * n) for n in range(200)
    ]
    readings = draw(
        random,
        2400,
        reading_id=lambda index: index,
        tag_webid=["p1"] * 12 + ["p2", "p2", "p3", "e1", "unlisted"],
        ts=[None, *boundary_times * 4, *sample_times],
        value=[*DOUBLES, *(random.uniform(-9, 9) for _ in range(12))],
        state_name=LABELS,
        units=LABELS,
        received_at=(
            [to_utc("2025-03-15")] * 8
            + [to_utc("2025-03-14T12:00")] * 8
            + sample_times[::8]
            + boundary_times[:2]
        ),
        **dict.fromkeys(["good", "questionable", "substituted", "annotated"], FLAGS),
    )
    common_fields = {"received_at": boundary_times[0], "value": 1.0}
    readings.append(
        {
            "reading_id": -1,
            "tag_webid": "p4",
            "ts": to_utc("2025-03-14T02:00"),
            **common_fields,
        }
    )
    readings.append({"reading_id": -2, "tag_webid": "p5", "ts": None, **common_fields})
    return shuffle_with_duplicates(random, readings)


def plant_elements(random: Random) -> list[dict]:
    parents = {
        **{"e0": None, "e1": "e0", "e2": "e1", "e3": "e0", "bare": None, "p0": None},
        **{
            "p1": "e1",
            "p2": "e1",
            "p3": "e2",
            "p4": "e3",
            "p5": "e3",
            "below_point": "p3",
        },
        **{f"chain{n}": f"chain{n - 1}" if n else "e2" for n in range(40)},
        **{"self": "self", "loop1": "loop2", "loop2": "loop1", "below_loop": "loop1"},
        **{"orphan": "gone", "below_orphan": "orphan", "blank_parent": ""},
    }
    webids = list(parents)
    return draw(
        random,
        len(webids),
        webid=lambda index: webids[index],
        parent_webid=lambda index: parents[webids[index]],
        kind=lambda index: (
            "point" if webids[index][0] == "p" or index % 7 == 6 else "element"
        ),
        name=[*LABELS, "a/b"],
        descriptor=[*LABELS, " Flow rate", "flow\trate x", "\t\nLevel\u00a0"],
        engineering_units=[*LABELS, "\tbar\n"],
        links=[None, {}, {"Self": "x", "self": "", "Frames": None}],
    )


def event_frames(random: Random) -> list[dict]:
    elements = [None, "", "e1", "e1", "e2", "e3", "gone"]
    times = [
        None,
        *timestamps_around("2025-02-14", "2025-03-14", "2025-03-16", seconds=(0, 1e-6)),
        *timestamps_around("2025-03-14T02:00", seconds=(0, 75, 1800, 3600)),
    ]
    frames = draw(
        random,
        150,
        webid=lambda index: f"f{index}",
        name=LABELS,
        template_name=LABELS,
        start_time=times,
        end_time=[None, None, *times],
        primary_element_webid=elements,
        referenced_element_webids=[
            None,
            *(random.choices(elements, k=n) for n in range(6)),
        ],
        attributes=[None, {}, {"Lot": None, "lot": "7", "": ""}],
    )
    return shuffle_with_duplicates(random, frames)


def app_events(random: Random) -> list[dict]:
    properties = {
        "screen": "home",
        "price": 9.5,
        "quantity": 2,
        "tags": ["new"],
        "cart": {"id": 7, "items": [{"sku": "a", "qty": 1}]},
        "flags": {"beta": True},
    }
    ambiguous_keys_body = '{"cart.id":1,"Screen":{"a":[[{"b":null}]]}}'
    bodies = [
        *MALFORMED_BODIES,
        ambiguous_keys_body,
        *generate_json_variants(properties),
    ]
    session_gap_times = timestamps_around(
        "2025-03-10", "2025-03-24", seconds=(0, 60, 1800, 1800.000001, 3600, 5400)
    )
    events = draw(
        random,
        2600,
        uuid=lambda index: f"{index * 7919 % 10_007:x}",
        event_type=[None, "purchase", "Purchase", *(f"view{n}" for n in range(30))],
        event_time=[
            None,
            to_utc("1969-12-31T23:59:59.5"),
            *session_gap_times,
            *MARCH_TIMESTAMPS,
        ],
        server_upload_time=[
            None,
            *MARCH_TIMESTAMPS,
            *timestamps_around("2025-03-30T22:00", "2025-03-02T01:00"),
        ],
        person_id=[None, *[7] * 60, *range(120)],
        user_id=LABELS,
        app=["shop", "shop", "Shop", ""],
        platform=[None, "web", "web", "phone", "tv", "Web"],
        country=[None, "DE", "de", "(none)", "(not set)"],
        library=["collector/2"] * 5 + [None],
        paying=FLAGS,
        revenue=DOUBLES,
        event_properties=lambda index: bodies[index % len(bodies)],
    )
    return shuffle_with_duplicates(random, events)


def shop_orders(random: Random) -> list[dict]:
    cursors = [
        None,
        *TIMESTAMP_STRINGS,
        *NUMBER_STRINGS,
        *(time.isoformat() for time in MARCH_TIMESTAMPS),
    ]
    versions = draw(
        random,
        400,
        order_id=[*[7] * 40, *range(120)],
        shop=["north", "North", "south", ""],
        updated_at=cursors,
        financial_status=[None, "paid", "paid", "paid", ""],
        fulfillment_status=[None, None, None, "sent"],
        currency=LABELS,
        total_price=[None, *["1.50"] * 40, *NUMBER_STRINGS],
        customer=[None, {}, {"id": 3, "email": "someone@mail.example"}],
        line_items=generate_struct_arrays(
            random, id=[None, 1], sku=LABELS, quantity=[None, 2], price=NUMBER_STRINGS
        ),
        refunds=generate_struct_arrays(
            random, id=[None, 1, 2], created_at=cursors, note=LABELS, restock=FLAGS
        ),
        fulfillments=generate_struct_arrays(
            random, id=[None, 1, 2], updated_at=cursors, status=LABELS
        ),
    )
    polled_versions = (
        versions
        + random.choices(versions, k=200)
        + [v | {"note": ""} for v in versions[:60]]
    )
    polls = draw(
        random,
        len(polled_versions),
        delivery_id=lambda index: index,
        fetched_at=MARCH_TIMESTAMPS[::9],
    )
    return shuffle_with_duplicates(
        random, [version | poll for version, poll in zip(polled_versions, polls)]
    )


def crm_records(random: Random) -> list[dict]:
    dates = [
        "2025-02-28",
        "02/29/2024",
        "02/29/2025",
        "31-12-2025",
        "2025/01/02",
        "2025-1-2",
    ]
    space_separated_times = [
        "2025-03-01 10:00:00",
        "2025/03/01 10:00:00",
        "2025-03/01 10:00:00",
    ]
    properties = draw(
        random,
        300,
        name=LABELS,
        stage=LABELS,
        amount=NUMBER_STRINGS,
        seats=NUMBER_STRINGS,
        is_active=[None, "", "TRUE", " y ", "No", " no", "0", "maybe"],
        close_date=[*dates, *TIMESTAMP_STRINGS],
        last_contacted=[*space_separated_times, *TIMESTAMP_STRINGS],
    )
    associations = {
        "deals": {"results": [{"id": "1"}, {"id": 1}]},
        "tickets": [2, {"id": "3"}],
    }
    times = [None, *MARCH_TIMESTAMPS, *timestamps_around("2025-03-11T08:59:59")]
    changes = draw(
        random,
        1500,
        delivery_id=lambda index: index,
        object_type=["contacts"] * 8 + ["deals", "Odd type/x"],
        record_id=[*[7] * 150, *range(400)],
        updated_at=times,
        archived=[False, False, False, True],
        archived_at=[None] * 40 + times,
        properties=[None, {}, *properties],
        associations=[*MALFORMED_BODIES, *generate_json_variants(associations)],
        fetched_at=MARCH_TIMESTAMPS,
    )
    bulk_update_keys = [("tickets", n) for n in range(201)] + [
        ("companies", n) for n in range(200)
    ]
    changes += [
        changes[0]
        | {
            "delivery_id": -index,
            "object_type": object_type,
            "record_id": key,
            "updated_at": MARCH_TIMESTAMPS[-1],
        }
        for index, (object_type, key) in enumerate(bulk_update_keys, 1)
    ]
    return shuffle_with_duplicates(random, changes)


def chat_messages(random: Random) -> list[dict]:
    messages = draw(
        random,
        900,
        delivery_id=lambda index: index,
        message_id=range(400),
        reply_to_id=[*[None] * 40, *range(30), 9999],
        team_id=["t1", "t2", "t3", "unlisted"],
        channel_id=[*["c0"] * 30, *(f"c{n}" for n in range(150))],
        created_at=[None, *MARCH_TIMESTAMPS[:4]],
        last_modified_at=[None, *MARCH_TIMESTAMPS],
        removed=[False] * 5 + [True],
        sender=[None, {}, {"id": "u1"}],
        subject=LABELS,
        body=[None, {}, {"content": ""}, {"content": "😀é" * 70}],
        fetched_at=MARCH_TIMESTAMPS,
    )
    return shuffle_with_duplicates(random, messages)


def chat_channels(random: Random) -> list[dict]:
    return draw(
        random,
        100,
        channel_id=lambda index: f"c{index}",
        team_id=["t1", "t2", "t3", "t4"],
        team_name=LABELS[:-2] * 9 + LABELS,
        display_name=LABELS,
    )


def member_snapshots(random: Random) -> list[dict]:
    snapshot_rows = []
    for snapshot_at in timestamps_around("2025-03-09T06:00", seconds=(0, 1e-6, 86_400)):
        members = draw(
            random,
            60,
            member_id=lambda index: f"m{index}",
            snapshot_at=[snapshot_at],
            team_id=["t1"] * 9 + ["T1"],
            user_id=["u"] * 9 + [None],
            display_name=[None] * 9 + [""],
            roles=[["owner", "guest"]] * 12 + [["guest", "owner"], [None], [], None],
        )
        snapshot_rows += random.sample(members, 45)
    return shuffle_with_duplicates(random, snapshot_rows)


def nation(random: Random) -> list[dict]:
    return draw(random, 4, n_nationkey=lambda index: index)


def customer(random: Random) -> list[dict]:
    return draw(
        random, 12, c_custkey=lambda index: index, c_nationkey=[None, 0, 0, 1, 2, 9]
    )


def orders(random: Random) -> list[dict]:
    dates = [None, *timestamps_around("1998-01-01", seconds=(0, 1, 3600))]
    return draw(
        random,
        40,
        o_orderkey=lambda index: index,
        o_custkey=[None, *range(14)],
        o_orderdate=dates,
    )


def lineitem(random: Random) -> list[dict]:
    pools = {
        "l_linenumber": [None, 1, 2],
        "l_partkey": [None, 5],
        "l_quantity": [None, 1.0],
    }
    return shuffle_with_duplicates(
        random, draw(random, 100, l_orderkey=range(5, 45), **pools)
    )


BUILDERS = (
    app_events,
    chat_channels,
    chat_messages,
    crm_records,
    customer,
    event_frames,
    lineitem,
    member_snapshots,
    nation,
    orders,
    plant_elements,
    sensor_values,
    shop_orders,
)
