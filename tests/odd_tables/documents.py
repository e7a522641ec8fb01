"""Test API pages and FHIR bundles, generated by mutating valid bodies one value at a time."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from datetime import timedelta
from random import Random

from millrace.instants import to_utc

TIME = "2025-03-20T10:00:00Z"
TIMESTAMP_STRINGS = (
    TIME,
    "2025-03-20T10:00:00",
    "2025-03-20T15:30:00.000+05:30",
    "2025-04-01T00:05:00.0000001Z",
    "2025-04-01T00:05:00.00000010-00:00",
    "2025-03-09T02:30:00.1234567891",
    "2025-02-30T10:00:00Z",
    "2025-03-20T24:00:00Z",
    "2025-03-20T10:00:60Z",
    "2025-03-20T10:00:00+0530",
    "2025-03-20T10:00:00ZZ",
    "2025-03-20T10:00:00Z\n",
    " 2025-03-20T10:00:00Z",
    "2025-03-20",
    "now",
)
NUMBER_STRINGS = (
    *(
        "",
        "0",
        "-0.0",
        "007",
        "7.",
        "+7",
        " 12 ",
        ".5",
        "1.005",
        "-1.005",
        "-3.7",
        "-1.55",
        "1e3",
    ),
    *(
        "9007199254740993",
        "9223372036854775808",
        "9999999999999999.995",
        "1" + "0" * 40,
    ),
    *("1,5", "1d", "0x1F", "NaN", "Infinity"),
)
# Stored as raw JSON to preserve number formats that Python's numeric types would normalize.
EDGE_CASE_VALUES = (
    *(
        "null",
        "true",
        "0",
        "-3.70",
        "1E2",
        "0.0000001",
        "12345678901234567890123",
        '""',
        '" 12 "',
    ),
    *('"2.5"', '"\\u00e9\\"\\\\ 1.50,\\n😀"', '"[x]"', '"{\\"id\\":1}"'),
    '"2025-03-21T01:00:00-08:00"',
    *("{}", "[]", '{"z":[1.50,null],"a":"é"}', '[1,"x",null,{"id":2},[]]'),
)
MALFORMED_BODIES = (
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "{}",
    "[]",
    "<html>502</html>",
    "{'a': 1}",
)


def _make_dicom_tags(**values: object) -> dict:
    return {tag[1:]: {"vr": "UN", "Value": [value]} for tag, value in values.items()}


# 424242 is a placeholder that is replaced with a generated key for each page.
VALID_BODIES = {
    "catalog_attributes": {
        "results": [
            {
                "id": "a424242",
                "lastModifiedOn": 1742802042250,
                "asset": {"id": "x", "resourceType": "Asset", "rank": 5},
                "value": "text",
            }
        ]
    },
    "commits": [
        {
            "sha": "424242",
            "commit": {
                "message": "one\n\ntwo",
                "author": {"name": "n", "email": "n@mail.example", "date": TIME},
                "committer": {"date": TIME},
            },
            "author": {"login": "n"},
        }
    ],
    "company_officers": {
        "items": [
            {
                "name": "A",
                "officer_role": "x",
                "appointed_on": "2018-06-27",
                "links": {"self": "/1"},
            },
            {"name": "B", "appointed_on": "2018-02-30", "links": {"self": "/1"}},
        ]
    },
    "dicom_instances": [
        _make_dicom_tags(
            t00080018="1.424242", t0020000e="1.2", t00080020="20250301", t00200013=1
        ),
        _make_dicom_tags(t00080018="2..424242", t0020000D="1.3"),
    ],
    "dicom_series": [
        _make_dicom_tags(
            t0020000E="1.424242", t0020000d="1.3", t00080020="2025", t00200011="4"
        )
    ],
    "dicom_studies": [
        _make_dicom_tags(
            t0020000D="424242",
            t00080020="20250301",
            t00080061="MR",
            t00100010={"Alphabetic": "", "Phonetic": "A^B"},
            t00201206=3,
        )
    ],
    "event_lines": {
        "event": "Open",
        "properties": {
            "time": 1742184642,
            "$insert_id": "424242",
            "$city": "x",
            "$City": "y",
            "$screen_width": "1920",
        },
    },
    "hr_jobs": {
        "d": {
            "results": [
                {
                    "__metadata": {"type": "Job"},
                    "userId": "e424242",
                    "startDate": "/Date(-1500)/",
                    "hireDate": "/Date(x)/",
                    "lastModifiedDateTime": "/Date(1741497984122+0530)/",
                    "fte": "0.5",
                    "mail@work": "x",
                    "managerNav": {"__deferred": {}},
                    "divisionNav": {"__metadata": {}, "name": "North"},
                }
            ]
        }
    },
    "mail_history": {
        "history": [
            {
                "id": "9",
                "messagesAdded": [{"message": {"id": "m424242", "threadId": "t"}}],
            },
            {
                "id": "10",
                "messagesDeleted": [{"message": {"id": "d424242", "threadId": "t"}}],
            },
        ]
    },
    "mail_messages": {
        "messages": [
            {
                "id": "m424242",
                "historyId": "9",
                "labelIds": ["INBOX"],
                "internalDate": "1743317792000",
            },
            {"id": "d424242", "historyId": "11", "threadId": "t", "snippet": "s"},
        ]
    },
    "odata_delta": {
        "value": [
            {
                "Plant": "A",
                "ItemNo": 424242,
                "Price": "1.005",
                "InStock": True,
                "ModifiedAt": TIME,
            },
            {"Plant": "O'N (b=2),ItemNo=1", "ItemNo": "424242", "Name": "n"},
            {
                "@removed": {},
                "@odata.id": "x/Stock(ItemNo=424242,Plant='O''N (b=2),ItemNo=1')",
            },
        ]
    },
    "sheet_grid": {
        "values": [["A b", "", "é", "_A-b_", 2025], [True, 1.5], [], [1, 2, 3, 4, 5, 6]]
    },
    "survey_details": {
        "pages": [
            {
                "id": "p",
                "questions": [
                    {
                        "id": "q",
                        "family": "single",
                        "headings": [{"heading": "Why?"}],
                        "required": {"type": "all"},
                        "answers": {"choices": [{"text": "So"}]},
                    }
                ],
            }
        ]
    },
    "survey_responses": {
        "responses": [
            {
                "responseId": "R424242",
                "finished": 1,
                "values": {
                    "_recordId": "r424242",
                    "recordedDate": TIME,
                    "progress": {"textEntry": "40"},
                    "QID1": {"choiceId": "2", "choiceText": "two"},
                    "NPSScore": 4,
                },
            }
        ]
    },
    "ticket_events": {
        "ticket_events": [
            {
                "id": 424242,
                "ticket_id": 5,
                "updated_at": TIME,
                "child_events": [
                    {"event_type": "Comment", "body": "first", "public": True},
                    {
                        "event_type": "Comment",
                        "id": -424242,
                        "created_at": TIME,
                        "updated_at": TIME,
                    },
                ],
            }
        ]
    },
    "timetrack": {
        "data": [
            {
                "userId": 3,
                "date": "2025-03-01",
                "records": [{"taskId": 4, "time": "90.9"}],
            }
        ]
    },
    "user_series": {
        "data": {
            "xValues": ["d424242", "e424242"],
            "series": [[1.9, "2", 3], [4]],
            "seriesMeta": ["a"],
        }
    },
    "video_search": {
        "pageToken": "424242",
        "items": [
            {"id": {"videoId": "v"}, "snippet": {"title": "t"}},
            {"id": {"channelId": "c"}},
        ],
    },
    "web_report": {
        "dimensionHeaders": [{"name": "country"}, {"name": "date"}],
        "metricHeaders": [
            {"name": "bounceRate", "type": "TYPE_FLOAT"},
            {"name": "sessions", "type": "TYPE_INTEGER"},
        ],
        "rows": [
            {
                "dimensionValues": [{"value": "c424242"}, {"value": "20250231"}],
                "metricValues": [{"value": "0.5"}, {"value": "90"}],
            }
        ],
    },
    "well_records": {
        "results": [
            {
                "id": "w424242",
                "kind": "x:master-data--Reservoir:1",
                "version": "3",
                "createTime": "2025-03-01T00:00:00Z",
                "modifyTime": TIME,
                "acl": {"owners": ["o"]},
                "data": {"ReservoirName": "n", "FacilityName": "f", "DepthTopMD": 1.5},
            }
        ]
    },
    "work_revisions": {
        "values": [
            {
                "id": 424242,
                "rev": 3,
                "fields": {"System.State": "New", "System": {"State": 1}},
            }
        ]
    },
}
VALID_RESOURCES = (
    {
        "resourceType": "Patient",
        "id": "r424242",
        "meta": {"lastUpdated": TIME},
        "active": True,
        "name": [{"family": "F", "given": ["G"]}],
        "address": [{"city": "C"}],
        "deceasedDateTime": TIME,
        "identifier": [{"system": "urn:example:national-number", "value": "1"}],
        "extension": [
            {
                "url": "urn:example:birth-sex",
                "valueCodeableConcept": {"coding": [{"code": "F"}]},
            },
            {"url": "urn:example:interpreter-required", "valueBoolean": False},
        ],
    },
    {
        "resourceType": "Observation",
        "id": "r424242",
        "meta": {"lastUpdated": TIME},
        "status": "final",
        "effectivePeriod": {"start": TIME},
        "valueQuantity": {"value": 1.5, "unit": "%"},
        "valueInteger": 3,
        "component": [
            {"code": {"coding": [{"code": "c"}]}, "valueQuantity": {"value": 2}}
        ],
    },
)
CSV_BODIES = (
    None,
    "",
    "\ufeffInstall ID,Event Time\r\n",
    '\ufeff"Install ID",EVENT TIME,Campaign,Event Revenue\r\n'
    'i1,2025-03-01 10:00:00,"a,""b""\r\nc",1.005\r\n\r\n'
    'i2,2025-03-01 10:00:00,back\\,null\ni3,2025-03-01 10:00:00,""\ni4,2025-02-30 10:00:00,x,1\n'
    ",2025-03-01 10:00:00,x,1\ni5,2025-03-01T10:00:00Z\ni6",
    "Event Name,event_time,install_id\n NA ,2025-03-01 10:00:00,i1,extra\n"
    '5" disk,2025-03-09 02:30:00,i7',
)

# In these feeds a page overwrites its entire resource. Use many distinct resources so that most
# pages still affect the output.
_WHOLE_RESOURCE_FEEDS = ("company_officers", "sheet_grid", "survey_details")


def generate_json_variants(valid_value: object) -> Iterator[str]:
    """Yield the value as JSON, then variants with one node omitted or replaced by an edge case."""
    yield json.dumps(valid_value)
    yield from EDGE_CASE_VALUES
    if isinstance(valid_value, dict):
        prefixes, children, brackets = (
            [f"{json.dumps(key)}:" for key in valid_value],
            valid_value.values(),
            "{}",
        )
    elif isinstance(valid_value, list):
        prefixes, children, brackets = [""] * len(valid_value), valid_value, "[]"
    else:
        return
    serialized = [
        prefix + json.dumps(child) for prefix, child in zip(prefixes, children)
    ]
    for index, (prefix, child) in enumerate(zip(prefixes, children)):
        omitted = []
        replacements = ([prefix + variant] for variant in generate_json_variants(child))
        for replacement in (omitted, *replacements):
            content = ",".join(
                serialized[:index] + replacement + serialized[index + 1 :]
            )
            yield brackets[0] + content + brackets[1]


def api_pages(random: Random) -> Iterator[dict]:
    watchlist = [f" {key} " if key % 2 else key for key in range(1, 1000) if key % 9]
    feeds = {
        feed: _generate_bodies(random, [valid_body])
        for feed, valid_body in VALID_BODIES.items()
    }
    lines = [body or "" for _, body in feeds["event_lines"]]
    feeds["event_lines"] = enumerate(
        [None, *("\r\n".join(lines[n::9]) for n in range(9))]
    )
    feeds["install_csv"] = enumerate(CSV_BODIES)
    feeds["company_watchlist"] = enumerate(
        [
            *MALFORMED_BODIES,
            json.dumps({"company_numbers": [None, "", "123456789", *watchlist]}),
        ]
    )
    pages = (
        (feed, key, body) for feed, bodies in feeds.items() for key, body in bodies
    )
    for page_id, (feed, key, body) in enumerate(pages):
        resources = {
            **dict.fromkeys(_WHOLE_RESOURCE_FEEDS, [f"{key:08d}"]),
            "dicom_series": [str(key)],
            "dicom_instances": [f"{key}/1.9", "../x", "1"],
        }
        yield {
            "page_id": page_id,
            "feed": feed,
            "account": random.choice(["a", "a", "B"]),
            "resource": random.choice(
                resources.get(feed, ["org/x/y", "org/x/y", "plain"])
            ),
            "run_started_at": to_utc(TIME)
            - timedelta(minutes=random.choice([0] * 20 + [*range(60)])),
            "fetched_at": to_utc(TIME)
            + timedelta(seconds=random.choice([-1, 0, 0.5, 9])),
            "body": body,
        }


def fhir_bundles(random: Random) -> Iterator[dict]:
    valid_bundles = [
        {"resourceType": "Bundle", "entry": [{"resource": resource}]}
        for resource in VALID_RESOURCES
    ]
    for bundle_id, (_, body) in enumerate(_generate_bodies(random, valid_bundles)):
        yield {
            "bundle_id": bundle_id,
            "resource_type": random.choice(["Patient", "Goal"]),
            "since": random.choice([None, to_utc(TIME), to_utc("2025-03-01")]),
            "fetched_at": to_utc(TIME) + timedelta(seconds=random.randrange(3)),
            "body": body,
        }


def _generate_bodies(
    random: Random, valid_bodies: Iterable[object]
) -> list[tuple[int, str | None]]:
    """Return (key, body) variants with random keys substituted in. About a third of keys repeat."""
    bodies = list(MALFORMED_BODIES)
    for valid_body in valid_bodies:
        text = json.dumps(valid_body)
        bodies += [text[:-1], text + "x", text + text, f"{text},{text}", f" {text}\t"]
        bodies += generate_json_variants(valid_body)
    keys = [random.randrange(1, 2 * len(bodies)) for _ in bodies]
    return [
        (key, body and body.replace("424242", str(key)))
        for key, body in zip(keys, bodies)
    ]
