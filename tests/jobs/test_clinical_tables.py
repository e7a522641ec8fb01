"""Tests for typed HL7 and FHIR tables. All patients and messages are synthetic test data."""

import json
import os
import re
from collections import Counter

import pytest

from millrace.instants import to_utc
from millrace.jobs.fhir import fhir_all_resource_tables, fhir_patient_sync
from millrace.jobs.hl7 import hl7_all_segment_tables, hl7_folder_ingest
from millrace.operators.hl7 import explode_segments, split_messages, with_fields
from millrace.operators.screening import REJECT_REASON
from millrace.sinks.store import REJECTS_TABLE, Store
from millrace.standards import hl7
from millrace.standards.fhir import (
    BASE_R4,
    R4_ELEMENTS,
    profile_from_definitions,
    resolve_profile,
)
from millrace.standards.hl7 import (
    STANDARD_LAYOUTS,
    SegmentLayout,
    layouts_from_profile,
    parse_segment_fields,
)
from tests.helpers import at, create_df, land, records, collect_tuples, values
from tests.models import clinical


def drop_null_fields(value):
    """Recursively remove null fields from a nested value."""
    if isinstance(value, dict):
        return {
            name: drop_null_fields(item)
            for name, item in value.items()
            if item is not None
        }
    return (
        [drop_null_fields(element) for element in value]
        if isinstance(value, list)
        else value
    )


def parse_typed_segment(layout, raw_segment):
    segments_df = explode_segments(
        split_messages(create_df("text string", [(f"MSH|^~\\&\r{raw_segment}",)]))
    )
    parsed_df = with_fields(segments_df, "ZZZ").withColumn(
        "parsed", parse_segment_fields()
    )
    (row,) = records(
        parsed_df.filter("segment_no = 2").select(layout.columns("parsed"))
    )
    return row


DOCTOR = {"id": "7", "family_name": "Doe", "given_name": "Jo"}
MORNING = to_utc("2025-03-09T08:30")
# Segment type -> (field position, raw value, column name, expected value).
SEGMENT_FIELDS = {
    "EVN": (6, "202503090830", "occurred_at", MORNING),
    "PD1": (
        3,
        "Clinic^^12",
        "primary_facilities",
        [{"name": "Clinic", "id_number": "12"}],
    ),
    "PV1": (
        9,
        "7^Doe^Jo^^^^^^^^^^NPI",
        "consulting_doctors",
        [DOCTOR | {"id_type_code": "NPI"}],
    ),
    "PV2": (10, "2.5", "estimated_days_of_stay", 2.5),
    "NK1": (
        4,
        "^^Ayr^^^^^^^0042",
        "addresses",
        [{"city": "Ayr", "census_tract": "0042"}],
    ),
    "MRG": (
        1,
        "3~4^^^^MR",
        "prior_patient_ids",
        [{"id": "3"}, {"id": "4", "type_code": "MR"}],
    ),
    "AL1": (5, "rash~itch", "reactions", [{"code": "rash"}, {"code": "itch"}]),
    "IAM": (6, "A^Add", "action", {"code": "A", "text": "Add"}),
    "DG1": (3, "J45^^I10", "diagnosis", {"code": "J45", "coding_system": "I10"}),
    "PR1": (11, "7^Doe^Jo", "surgeons", [DOCTOR]),
    "ORC": (
        2,
        "9^WARD",
        "placer_order_number",
        {"entity_id": "9", "namespace_id": "WARD"},
    ),
    "OBR": (32, "7&Doe&Jo", "interpreter", {"person": DOCTOR}),
    "NTE": (3, "a\\S\\b", "comments", ["a^b"]),
    "SPM": (2, "^8", "specimen_id", {"filler": {"entity_id": "8"}}),
    "IN1": (36, "P-1", "policy_number", "P-1"),
    "GT1": (
        3,
        "Li" + "^" * 14 + "Jo",
        "guarantor_names",
        [{"family_name": "Li", "rest": ["Jo"]}],
    ),
    "FT1": (
        11,
        "9.50&EUR",
        "extended_amount",
        {"price": {"amount": "9.50", "currency": "EUR"}},
    ),
    "RXA": (6, ".5", "amount", 0.5),
    "SCH": (11, "^^30^^^^^call", "timings", [{"duration": "30", "text": "call"}]),
    "TXA": (4, "202503090930+0100", "activity_at", MORNING),
}


class TestSegmentTables:
    MESSAGE = "\r".join(
        [
            "MSH|^~\\&|LAB^1.2^ISO||||202503091200+0100||ORU^R01|m1|P|2.5",
            "PID|1||17^^^WARD&1.2&ISO^MR~~18||O\\T\\Neil^Ann||19800229",
            "OBX|0|TX|c^Note||one\\F\\two~three",
            "ZBD|4.5|x^y&z~w",
            "ZZZ|kept",
            *(
                name + "|" * position + text
                for name, (position, text, _, _) in SEGMENT_FIELDS.items()
            ),
        ]
    )

    @pytest.fixture(scope="class")
    @classmethod
    def row_of(cls, spark, tmp_path_factory):
        data_dir = tmp_path_factory.mktemp("segments")
        file_row = {
            "file_name": "a",
            "payload": cls.MESSAGE,
            "is_base64": False,
            "create_time": at(0),
        }
        land(data_dir, "hl7_files", [file_row])
        layouts = STANDARD_LAYOUTS | {
            "ZBD": SegmentLayout(2, {1: ("bed_length", hl7.NM)})
        }
        for _ in range(2):
            hl7_all_segment_tables(spark, str(data_dir), str(data_dir), layouts)
        store = Store.of_job(spark, str(data_dir), "hl7_all_segment_tables")

        def read_single_row(table):
            (row,) = records(store.read(table))
            return drop_null_fields(row)

        return read_single_row

    def test_header_preserves_raw_separators(self, row_of):
        header = row_of("msh")
        assert (header["field_separator"], header["encoding_characters"]) == (
            "|",
            "^~\\&",
        )
        assert header["message_type"] == {"code": "ORU", "trigger_event": "R01"}
        assert header["message_datetime"] == to_utc("2025-03-09T11:00")

    def test_parses_repetitions_as_arrays_and_composites_as_structs(self, row_of):
        patient = row_of("pid")
        authority = {
            "namespace_id": "WARD",
            "universal_id": "1.2",
            "universal_id_type": "ISO",
        }
        assert patient["patient_ids"] == [
            {"id": "17", "assigning_authority": authority, "type_code": "MR"},
            {"id": "18"},
        ]
        assert patient["patient_names"] == [
            {"family_name": "O&Neil", "given_name": "Ann"}
        ]
        assert (patient["born_at"], patient["message_id"]) == (
            to_utc("1980-02-29"),
            "m1",
        )

    def test_decodes_escape_sequences(self, row_of):
        result = row_of("obx")
        assert (result["set_id"], result["observation_values"]) == (
            0,
            ["one|two", "three"],
        )

    def test_supports_custom_layouts_and_preserves_undeclared_fields(self, row_of):
        bed = row_of("zbd")
        assert bed["bed_length"] == 4.5
        assert bed["field_2"] == [
            {"text": "x^y&z", "components": [["x"], ["y", "z"]]},
            {"text": "w", "components": [["w"]]},
        ]
        assert row_of("generic")["field_1"][0]["text"] == "kept"

    @pytest.mark.parametrize(
        "segment", sorted(STANDARD_LAYOUTS.keys() - {"MSH", "PID", "OBX"})
    )
    def test_remaining_segment_tables_contain_expected_values(self, row_of, segment):
        _, _, column, expected = SEGMENT_FIELDS[segment]
        row = row_of(segment.lower())
        assert (row[column], row["overflow"]) == (expected, {})

    def test_composites_preserve_all_components_and_subcomponents(self):
        types = {
            k: v
            for k, v in vars(hl7).items()
            if isinstance(v, tuple) and k[0].isupper()
        }
        layout = SegmentLayout(
            len(types), {n: (name, [types[name]]) for n, name in enumerate(types, 1)}
        )
        value = "^".join(
            "&".join(f"{component}.{sub}" for sub in range(13))
            for component in range(26)
        )
        row = parse_typed_segment(layout, "ZZZ" + f"|{value}~{value}" * len(types))
        assert row.pop("overflow") == {} and list(row) == list(types)
        assert row == drop_null_fields(row)
        find_tokens = re.compile(r"\d+\.\d+").findall
        assert all(
            find_tokens(str(repetitions)) == find_tokens(value) * 2
            for repetitions in row.values()
        )

    def test_fields_not_fully_parsed_are_stored_in_overflow(self):
        types = [hl7.ST, hl7.NM, [hl7.SI], hl7.DTM, hl7.HD, hl7.NM]
        layout = SegmentLayout(
            7, {n: (f"f{n}", data_type) for n, data_type in enumerate(types, 1)}
        )
        row = parse_typed_segment(layout, "ZZZ|a~b|<5|1~x|2025^2026|h~i|7|j~k||past")
        assert row["overflow"] == {
            1: "a~b",
            2: "<5",
            3: "1~x",
            4: "2025^2026",
            5: "h~i",
            9: "past",
        }
        assert (row["f1"], row["f3"], row["f4"]) == (
            "a",
            [1, None],
            to_utc("2025-01-01"),
        )

    def test_derives_field_names_and_types_from_message_profile(self):
        profile = """<HL7v2xConformanceProfile><SegGroup><Segment Name="ZPT">
            <Field Name="Set ID - ZPT" Max="1" Datatype="SI"/>
            <Field Name="Pet's Tag" Max="*" Datatype="CX">
                <Component Name="ID"/>
                <Component Name="Issuer">
                    <SubComponent Name="ID"/><SubComponent Name="ID"/>
                </Component>
            </Field>
            <Field Name="Born" Datatype="TS"><Component Name="Time"/></Field>
        </Segment></SegGroup></HL7v2xConformanceProfile>"""
        row = parse_typed_segment(
            layouts_from_profile(profile)["ZPT"], "ZPT|1|5^a&b~6|20200101"
        )
        assert drop_null_fields(row) == {
            "set_id_zpt": 1,
            "pets_tag": [{"id": "5", "issuer": {"id": "a", "id_2": "b"}}, {"id": "6"}],
            "born": to_utc("2020-01-01"),
            "overflow": {},
        }

    def test_table_row_counts_match_sample_segments(self, spark, sample_dir):
        names = (
            s[0]
            for message in clinical.hl7_messages(sample_dir)
            for s in message.segments()
        )
        expected = Counter(
            n.lower() if n in STANDARD_LAYOUTS else "generic" for n in names
        )
        counts_df = hl7_all_segment_tables(spark, str(sample_dir))
        assert dict(collect_tuples(counts_df, "table_name", "row_count")) == expected
        assert len(expected) == 24


def test_folder_ingest_reads_files_incrementally_by_window(spark, tmp_path):
    inbox_dir = tmp_path / "inbox"
    warehouse = str(tmp_path / "warehouse")

    def write_file(name, mtime_offset, content):
        (inbox_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (inbox_dir / name).write_bytes(content)
        os.utime(inbox_dir / name, (0, at(mtime_offset).timestamp()))

    write_file("ward/first.hl7", 1, b"MSH|^~\\&\nPID|1")
    write_file("unfinished.tmp", 2, b"MSH|^~\\&")
    write_file("binary.hl7", 3, b"MSH|\xff")
    hl7_folder_ingest(spark, str(inbox_dir), warehouse)
    write_file("later.hl7", 5 * 86_400, b"MSH|^~\\&")

    segments_df = hl7_folder_ingest(spark, str(inbox_dir), warehouse)
    assert collect_tuples(segments_df, "window_end", "segment_type") == [
        (at(86_400), "MSH"),
        (at(86_400), "PID"),
        (at(5 * 86_400), "MSH"),
    ]
    store = Store.of_job(spark, warehouse, "hl7_folder_ingest")
    assert values(store.read("segments/pid"), "raw_segment") == ["PID|1"]
    assert values(store.read(REJECTS_TABLE), REJECT_REASON) == ["no readable text"]
    assert store.progress["rejected"] == 1


REFERENCES = [{"reference": "Other/1"}]
# Resource type -> (element name, column name, value that is stored unchanged).
RESOURCE_ELEMENTS = {
    "AllergyIntolerance": ("onsetAge", "onset_age", {"value": 4.0, "unit": "a"}),
    "CarePlan": ("basedOn", "based_on", REFERENCES),
    "Condition": ("onsetString", "onset_string", "\ufdd0 in childhood"),
    "Coverage": ("class", "class", [{"type": {"text": "plan"}, "value": "B"}]),
    "Device": ("deviceName", "device_name", [{"name": "Pump", "type": "model-name"}]),
    "DiagnosticReport": (
        "presentedForm",
        "presented_form",
        [{"title": "Report", "size": 9}],
    ),
    "DocumentReference": ("context", "context", {"encounter": REFERENCES}),
    "Encounter": ("reasonReference", "reason_reference", REFERENCES),
    "Goal": (
        "target",
        "target",
        [{"detailQuantity": {"value": 70.0}, "dueDate": "2026-01"}],
    ),
    "Immunization": (
        "protocolApplied",
        "protocol_applied",
        [{"doseNumberPositiveInt": 2}],
    ),
    "MedicationRequest": (
        "dosageInstruction",
        "dosage_instruction",
        [{"site": {"text": "arm"}}],
    ),
    "Observation": (
        "valueQuantity",
        "value_quantity",
        {"value": 5.0, "comparator": "<"},
    ),
    "Patient": ("address", "address", [{"line": ["1 Main St"], "state": "VT"}]),
    "Procedure": ("performedRange", "performed_range", {"low": {"value": 1.0}}),
}


class TestResourceTables:
    def land_bundle(self, source_dir, *resources):
        defaults = {"id": "1", "meta": {"lastUpdated": "2025-03-01T00:00:00Z"}}
        entries = [{"resource": defaults | resource} for resource in resources]
        body = json.dumps({"resourceType": "Bundle", "entry": entries})
        land(
            source_dir,
            "fhir_bundles",
            [{"bundle_id": 1, "fetched_at": at(0), "body": body}],
        )

    def test_parses_typed_elements_and_routes_unknown_types_to_other(
        self, spark, tmp_path
    ):
        observation = {
            "resourceType": "Observation",
            "code": {
                "coding": [{"code": "8867-4", "version": "2"}],
                "text": {"no": "text"},
            },
            "effectivePeriod": {"start": "2025-03-09T02:30:00", "end": "2025-04"},
            "issued": "2025-03-09T02:30:00-03:30",
            "valueQuantity": {"value": "61.5"},
            "subject": "no reference",
        }
        self.land_bundle(tmp_path, observation, {"resourceType": "Basic"})
        fhir_all_resource_tables(spark, str(tmp_path), str(tmp_path))
        store = Store.of_job(spark, str(tmp_path), "fhir_all_resource_tables")

        columns = [
            "code",
            "effective_period",
            "issued",
            "value_quantity",
            "subject",
            "component",
        ]
        assert drop_null_fields(records(store.read("Observation").select(columns))) == [
            {
                "code": {
                    "coding": [{"code": "8867-4", "version": "2"}],
                    "text": '{"no":"text"}',
                },
                "effective_period": {
                    "start": to_utc("2025-03-09T02:30"),
                    "end": to_utc("2025-04-01"),
                },
                "issued": to_utc("2025-03-09T06:00"),
                "value_quantity": {"value": 61.5},
                "component": [],
            }
        ]
        assert values(store.read("Other"), "resource_type") == ["Basic"]
        assert {"national_number", "birth_date"} < set(store.read("Patient").columns)

    def test_adds_profile_specific_columns(self, spark, tmp_path):
        national_id = {"system": "https://fhir.nhs.uk/Id/nhs-number", "value": "0"}
        identifiers = [{"value": "local"}, national_id]
        self.land_bundle(
            tmp_path, {"resourceType": "Patient", "identifier": identifiers}
        )
        patients_df = fhir_patient_sync(spark, str(tmp_path), profile="uk_core")
        assert collect_tuples(patients_df, "national_number", "ethnic_category") == [
            ("0", None)
        ]

    def test_unknown_profile_falls_back_to_base_r4(self, caplog):
        assert resolve_profile("elsewhere") is BASE_R4
        assert "no FHIR profile 'elsewhere'" in caplog.text

    def test_all_tables_preserve_mapped_and_unmapped_elements(self, spark, tmp_path):
        assert RESOURCE_ELEMENTS.keys() == R4_ELEMENTS.keys()
        resources = [
            {"resourceType": table, element: value, "unheardOf": {"a": [1]}}
            for table, (element, _, value) in RESOURCE_ELEMENTS.items()
        ]
        self.land_bundle(tmp_path, *resources)
        fhir_all_resource_tables(spark, str(tmp_path), str(tmp_path))
        store = Store.of_job(spark, str(tmp_path), "fhir_all_resource_tables")
        for table, (_, column, value) in RESOURCE_ELEMENTS.items():
            (row,) = drop_null_fields(
                records(store.read(table).select(column, "other_elements"))
            )
            assert (row[column], row["other_elements"]["unheardOf"]) == (
                value,
                '{"a":[1]}',
            )

    def test_derives_element_types_from_structure_definitions(self, spark, tmp_path):
        element_specs = [
            ("status", "1", "code"),
            ("version", "*", "BackboneElement"),
            ("version.value", "1", "string"),
            ("version.since[x]", "1", "dateTime", "Age"),
        ]
        elements = [
            {
                "path": f"Device.{path}",
                "max": max_cardinality,
                "type": [{"code": code} for code in codes],
            }
            for path, max_cardinality, *codes in element_specs
        ]
        profile = profile_from_definitions(
            [{"type": "Device", "snapshot": {"element": elements}}]
        )
        versions = [
            {"value": "2", "sinceDateTime": "2025-03-09"},
            {"sinceAge": {"value": 3}},
        ]
        self.land_bundle(tmp_path, {"resourceType": "Device", "version": versions})
        fhir_all_resource_tables(spark, str(tmp_path), str(tmp_path), profile)
        devices_df = Store.of_job(
            spark, str(tmp_path), "fhir_all_resource_tables"
        ).read("Device")
        versions[0]["sinceDateTime"] = to_utc("2025-03-09")
        assert drop_null_fields(values(devices_df, "version")) == [versions]

    def test_table_row_counts_match_current_sample_resources(self, spark, sample_dir):
        resource_types = (
            row["resource_type"] for row in clinical.fhir_resource_sync(sample_dir)
        )
        expected = Counter(
            name if name in R4_ELEMENTS else "Other" for name in resource_types
        )
        counts_df = fhir_all_resource_tables(spark, str(sample_dir))
        assert dict(collect_tuples(counts_df, "table_name", "row_count")) == {
            "Other": 0,
            **expected,
        }
        assert len(expected) == 14
