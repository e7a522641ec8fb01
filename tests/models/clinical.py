"""Reference implementations of the jobs that process HL7 v2 files and FHIR bundles."""

from __future__ import annotations

import base64
import re
from dataclasses import dataclass
from datetime import timedelta

from tests.helpers import landed
from tests.models import values as v
from tests.models.values import get_path, get_list, text, top_row_per_key


@dataclass
class Message:
    file: dict
    number: int
    lines: list[str]

    def __post_init__(self):
        header = self.lines[0]
        self.marks = dict(
            zip("FSRET", header[3:8] if len(header) >= 8 else header[3] + "^~\\&")
        )
        self.header = ["MSH", self.marks["F"], *header.split(self.marks["F"])[1:]]
        self.id = self.get(self.header, 10)
        self.keys = {"file_name": self.file["file_name"], "message_no": self.number}

    def segments(self) -> list[list[str]]:
        split_lines = (line.split(self.marks["F"]) for line in self.lines)
        return [[name.strip().upper(), *fields] for name, *fields in split_lines]

    def cut(self, value: str | None, **positions: int) -> str | None:
        for delimiter_code, position in positions.items():
            value = get_path(
                (value or "").split(self.marks[delimiter_code]), position - 1
            )
        return value or None

    def get(
        self, segment: list[str] | None, number: int, **positions: int
    ) -> str | None:
        return self.cut(get_path(segment, number), **positions)

    def decoded(self, value: str | None) -> str | None:
        escape = re.escape(self.marks["E"])
        pattern = f"{escape}([FSRETHN]){escape}"
        return (
            re.sub(pattern, lambda match: self.marks.get(match[1], ""), value or "")
            or None
        )

    def text(
        self, segment: list[str] | None, number: int, component: int = 1
    ) -> str | None:
        return self.decoded(self.get(segment, number, R=1, S=component))

    def repeated(self, segment: list[str] | None, number: int) -> list[str]:
        return [
            repetition
            for repetition in (get_path(segment, number) or "").split(self.marks["R"])
            if repetition
        ]

    def structs(
        self, segment: list[str], number: int, **parts: dict
    ) -> list[dict] | None:
        repetitions = self.repeated(segment, number)
        parsed = [
            {
                name: self.cut(repetition, **positions)
                for name, positions in parts.items()
            }
            for repetition in repetitions
        ]
        return parsed or None


def hl7_messages(source_dir):
    for file in landed(source_dir, "hl7_files"):
        content = file["payload"] or ""
        try:
            if file["is_base64"]:
                content = base64.b64decode(content, validate=True).decode()
        except ValueError:
            continue
        line_groups = [[]]
        for line in re.split("[\r\n]", content.strip()):
            if line[:3].upper() == "MSH":
                line_groups.append([])
            if line.strip() and line[:3].upper() not in ("FHS", "BHS", "BTS", "FTS"):
                line_groups[-1].append(line)
        trimmed = [[*lines[:-1], lines[-1].rstrip()] for lines in line_groups[1:]]
        for message_no, lines in enumerate(
            (group for group in trimmed if len(group[0]) > 3), 1
        ):
            yield Message(file, message_no, lines)


def _parse_hl7_timestamp(value):
    stripped = (value or "").strip().strip("()")
    match = re.fullmatch(r"(\d{4}(?:\d\d){0,5})(?:\.\d+)?([+-]\d{4})?", stripped)
    if not match:
        return None
    padded = match[1] + "0101000000"[len(match[1]) - 4 :] + (match[2] or "+0000")
    return v.formatted(padded.replace("-0000", "+0000"), "%Y%m%d%H%M%S%z")


def _iter_segments(source_dir, name):
    for message in hl7_messages(source_dir):
        for occurrence, segment in enumerate(
            (s for s in message.segments() if s[0] == name), 1
        ):
            yield message, segment, message.keys | {
                "occurrence": occurrence,
                "message_id": message.id,
            }


def hl7_landing_ingest(source_dir):
    files = [
        file
        for file in landed(source_dir, "hl7_files")
        if file["file_name"].endswith(".hl7")
    ]
    min_create_time = min((file["create_time"] for file in files), default=None)
    for message in hl7_messages(source_dir):
        if message.file["file_name"].endswith(".hl7"):
            window_end = min_create_time - timedelta(seconds=1)
            while window_end < message.file["create_time"]:
                window_end += timedelta(days=1)
            for segment_no, (line, segment) in enumerate(
                zip(message.lines, message.segments()), 1
            ):
                yield message.keys | {
                    "segment_no": segment_no,
                    "segment_type": segment[0],
                    "message_id": message.id,
                    "raw_segment": line,
                    "window_end": window_end,
                }


def hl7_message_headers(source_dir):
    for message in hl7_messages(source_dir):
        header = message.header
        yield message.keys | {
            "message_id": message.id,
            "hl7_version": message.get(header, 12),
            "field_separator": message.get(header, 1),
            "encoding_characters": message.get(header, 2),
            "sending_application": message.text(header, 3),
            "sending_facility": message.text(header, 4),
            "message_code": message.text(header, 9),
            "trigger_event": message.text(header, 9, 2),
            "message_datetime": _parse_hl7_timestamp(message.get(header, 7)),
            "create_time": message.file["create_time"],
        }


def hl7_patient_table(source_dir):
    for message, pid, keys in _iter_segments(source_dir, "PID"):
        date_of_birth = _parse_hl7_timestamp(message.get(pid, 7))
        yield keys | {
            "patient_ids": message.structs(
                pid,
                3,
                id={"S": 1},
                assigning_authority={"S": 4, "T": 1},
                type_code={"S": 5},
            ),
            "patient_names": message.structs(
                pid,
                5,
                family_name={"S": 1},
                given_name={"S": 2},
                name_type_code={"S": 7},
            ),
            "date_of_birth": date_of_birth and date_of_birth.isoformat()[:19],
            "sex": message.text(pid, 8),
        }


def hl7_visit_table(source_dir):
    for message, visit, keys in _iter_segments(source_dir, "PV1"):
        yield keys | {
            "patient_class": message.text(visit, 2),
            "point_of_care": message.decoded(message.get(visit, 3, R=1, S=1, T=1)),
            "room": message.decoded(message.get(visit, 3, R=1, S=2, T=1)),
            "visit_number": message.text(visit, 19),
            "attending_doctors": message.structs(
                visit, 7, id={"S": 1}, family_name={"S": 2}, given_name={"S": 3}
            ),
            "admit_datetime": _parse_hl7_timestamp(message.get(visit, 44, R=1)),
            "discharge_datetime": _parse_hl7_timestamp(message.get(visit, 45, R=1)),
        }


def hl7_observation_table(source_dir):
    for message, observation, keys in _iter_segments(source_dir, "OBX"):
        yield keys | {
            "set_id": v.coalesce(v.integer(message.get(observation, 1)), 1),
            "value_type": message.get(observation, 2),
            "code": message.text(observation, 3),
            "code_text": message.text(observation, 3, 2),
            "observation_value": message.repeated(observation, 5) or None,
            "units": message.text(observation, 6),
            "result_status": message.get(observation, 11),
            "observed_at": _parse_hl7_timestamp(message.get(observation, 14)),
        }


def hl7_custom_segments(source_dir):
    for message in hl7_messages(source_dir):
        for segment_no, segment in enumerate(message.segments(), 1):
            if segment[0].startswith("Z"):
                yield message.keys | {
                    "segment_no": segment_no,
                    "segment_type": segment[0],
                    "message_id": message.id,
                    "fields": [
                        message.get(segment, position) for position in range(1, 26)
                    ],
                }


def hl7_lab_results(source_dir):
    reports = (
        m for m in hl7_messages(source_dir) if m.id and m.text(m.header, 9) == "ORU"
    )
    for transmissions in v.group_by(reports, lambda message: message.id).values():
        message = min(
            transmissions,
            key=lambda m: (m.file["create_time"], m.file["file_name"], m.number),
        )
        patient = next(
            (segment for segment in message.segments() if segment[0] == "PID"), None
        )
        identifier = get_path(message.repeated(patient, 3), 0)
        order = None
        result_no = 0
        for segment in message.segments():
            order = segment if segment[0] == "OBR" else order
            if segment[0] == "OBX":
                result_no += 1
                value = message.get(segment, 5) or ""
                is_numeric = message.get(
                    segment, 2
                ) == "NM" and v.PLAIN_NUMBER.fullmatch(value)
                yield {
                    "message_id": message.id,
                    "result_no": result_no,
                    "patient_id": message.decoded(message.cut(identifier, S=1)),
                    "order_number": message.text(order, 2),
                    "service_code": message.text(order, 4),
                    "code": message.text(segment, 3),
                    "numeric_value": float(value) if is_numeric else None,
                    "units": message.text(segment, 6),
                    "observed_at": _parse_hl7_timestamp(message.get(segment, 14))
                    or _parse_hl7_timestamp(message.get(order, 7)),
                }


def _iter_bundles(source_dir):
    for bundle in landed(source_dir, "fhir_bundles"):
        body = v.parse(bundle["body"])
        if get_path(body, "resourceType") == "Bundle":
            yield bundle, [
                get_path(entry, "resource") for entry in get_list(body, "entry")
            ]


def _iter_resource_versions(source_dir, resource_type=None):
    for bundle, resources in _iter_bundles(source_dir):
        for position, resource in enumerate(resources):
            if resource_type in (None, get_path(resource, "resourceType")):
                last_updated = v.instant(resource, "meta", "lastUpdated")
                sort_key = (
                    last_updated,
                    bundle["fetched_at"],
                    bundle["bundle_id"],
                    position,
                )
                yield bundle, resource, sort_key, {
                    "id": text(resource, "id"),
                    "last_updated": last_updated,
                }


def _first_code(concept, *path):
    return text(concept, *path, "coding", 0, "code")


def _first(resource, list_field, key, value):
    return next(
        (
            item
            for item in get_list(resource, list_field)
            if get_path(item, key) == value
        ),
        None,
    )


def fhir_resource_sync(source_dir):
    def iter_versions():
        for bundle, resource, sort_key, keys in _iter_resource_versions(source_dir):
            declared_type = text(resource, "resourceType")
            yield sort_key, keys | {
                "resource_type": v.coalesce(declared_type, bundle["resource_type"]),
                "bundle_id": bundle["bundle_id"],
                "status": text(resource, "status"),
                "raw_json": v.compact(resource),
            }

    return top_row_per_key(iter_versions(), "resource_type", "id")


def fhir_patient_sync(source_dir):
    def iter_versions():
        for _, patient, sort_key, keys in _iter_resource_versions(
            source_dir, "Patient"
        ):
            national_id = _first(
                patient, "identifier", "system", "urn:example:national-number"
            )
            birth_sex = _first(patient, "extension", "url", "urn:example:birth-sex")
            interpreter = _first(
                patient, "extension", "url", "urn:example:interpreter-required"
            )
            yield sort_key, keys | {
                "active": v.boolean(patient, "active"),
                "gender": text(patient, "gender"),
                "birth_date": text(patient, "birthDate"),
                "names": [
                    {
                        "use": text(name, "use"),
                        "family": text(name, "family"),
                        "given": v.texts(name, "given") or [],
                    }
                    for name in get_list(patient, "name")
                ],
                "city": text(patient, "address", 0, "city"),
                "deceased_at": v.instant(patient, "deceasedDateTime"),
                "national_number": text(national_id, "value"),
                "birth_sex": _first_code(birth_sex, "valueCodeableConcept"),
                "interpreter_required": v.boolean(interpreter, "valueBoolean"),
            }

    return top_row_per_key(iter_versions(), "id")


def fhir_observation_sync(source_dir):
    def iter_versions():
        for _, observation, sort_key, keys in _iter_resource_versions(
            source_dir, "Observation"
        ):
            yield sort_key, keys | {
                "status": text(observation, "status"),
                "code": _first_code(observation, "code"),
                "subject": text(observation, "subject", "reference"),
                "effective_at": v.instant(observation, "effectiveDateTime"),
                "period_start": v.instant(observation, "effectivePeriod", "start"),
                "quantity": v.double(observation, "valueQuantity", "value"),
                "unit": text(observation, "valueQuantity", "unit"),
                "value_string": text(observation, "valueString"),
                "value_boolean": v.boolean(observation, "valueBoolean"),
                "value_integer": v.long(observation, "valueInteger"),
                "value_code": _first_code(observation, "valueCodeableConcept"),
                "components": [
                    {
                        "code": _first_code(component, "code"),
                        "quantity": v.double(component, "valueQuantity", "value"),
                    }
                    for component in get_list(observation, "component")
                ],
            }

    return top_row_per_key(iter_versions(), "id")


def ignored_filter_check(source_dir):
    for bundle, resources in _iter_bundles(source_dir):
        if bundle["since"]:
            timestamps = [
                ts
                for resource in resources
                if (ts := v.instant(resource, "meta", "lastUpdated"))
            ]
            newer_count = sum(ts > bundle["since"] for ts in timestamps)
            yield {
                "bundle_id": bundle["bundle_id"],
                "resource_type": bundle["resource_type"],
                "dated_count": len(timestamps),
                "newer_count": newer_count,
                "filter_ignored": bool(timestamps) and not newer_count,
            }
