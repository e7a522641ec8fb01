"""Typed, lossless table schemas for HL7 v2 segments.

A layout defines field names and their HL7 data types. A composite type maps to a struct of its
components, with a ``rest`` member for components added in later versions of the standard. Each
unnamed field becomes a ``field_<n>`` column with the generic HL7 value schema: an array of
repetitions, each with its ``text`` and its ``components`` split into subcomponents. Escape
sequences are decoded throughout.

The last column, ``overflow``, maps field position to raw text for any field that its column cannot
fully represent: fields beyond the layout, unexpected repetitions, and invalid numbers or
timestamps.

The built-in layouts name the commonly used fields. :func:`layouts_from_profile` derives names and
types for all fields from the message profile of a site or of a version of the standard.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from xml.etree import ElementTree

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions import hl7
from millrace.functions.scalars import plain_number, whole_number
from millrace.functions.text import non_empty
from millrace.functions.times import hl7_timestamp
from millrace.functions.values import struct_of

# A data type is a primitive or a tuple of components, wrapped in a list if the field repeats.
DataType = str | tuple | list

ST, NM, SI, DTM = "ST", "NM", "SI", "DTM"
_PRIMITIVE_PARSERS = {
    ST: non_empty,
    NM: plain_number,
    SI: whole_number,
    DTM: hl7_timestamp,
}
_PRIMITIVE_BY_DATATYPE = {"NM": NM, "SI": SI, "DT": DTM, "DTM": DTM, "TS": DTM}

# Components of the HL7 v2.5 composite types, in order. Nested composites are (name, type) pairs.
HD = ("namespace_id", "universal_id", "universal_id_type")
EI = ("entity_id", *HD)
CWE = (
    "code",
    "text",
    "coding_system",
    "alternate_code",
    "alternate_text",
    "alternate_coding_system",
    "coding_system_version",
    "alternate_coding_system_version",
    "original_text",
)
MO = ("amount", "currency")
_NAME = ("family_name", "given_name", "middle_name", "suffix", "prefix", "degree")

AUI = ("number", "date", "source")
CNN = ("id", *_NAME, "source_table", *HD)
CP = (
    ("price", MO),
    "price_type",
    "from_value",
    "to_value",
    ("range_units", CWE),
    "range_type",
)
CQ = ("quantity", ("units", CWE))
CX = (
    "id",
    "check_digit",
    "check_digit_scheme",
    ("assigning_authority", HD),
    "type_code",
    ("assigning_facility", HD),
    "effective_date",
    "expiration_date",
    "assigning_jurisdiction",
    "assigning_agency",
)
DLD = (("location", CWE), "effective_date")
DLN = ("number", ("issuer", CWE), "expiration_date")
EIP = (("placer", EI), ("filler", EI))
FC = (("financial_class", CWE), "effective_date")
JCC = (("code", CWE), ("job_class", CWE), "description")
MOC = (("amount", MO), ("charge", CWE))
MSG = ("code", "trigger_event", "structure")
NDL = (
    ("person", CNN),
    "start",
    "end",
    "point_of_care",
    "room",
    "bed",
    ("facility", HD),
    "status",
    "location_type",
    "building",
    "floor",
)
OG = ("original_sub_id", "group", "sequence", "identifier")
PL = (
    ("point_of_care", HD),
    ("room", HD),
    ("bed", HD),
    ("facility", HD),
    "status",
    "type",
    ("building", HD),
    ("floor", HD),
    "description",
    ("location_id", EI),
    ("assigning_authority", HD),
)
PRL = (("observation", CWE), "sub_id", "value_descriptor")
PT = ("id", "mode")
SPS = (
    ("source", CWE),
    ("additives", CWE),
    "collection_method",
    ("body_site", CWE),
    ("site_modifier", CWE),
    ("collection_method_modifier", CWE),
    ("role", CWE),
)
TQ = (
    "quantity",
    "interval",
    "duration",
    "start",
    "end",
    "priority",
    "condition",
    "text",
    "conjunction",
    "order_sequencing",
    "occurrence_duration",
    "total_occurrences",
)
VID = ("id", "internationalization_code", "international_version")
XAD = (
    "street",
    "other_designation",
    "city",
    "state",
    "postal_code",
    "country",
    "type",
    "other_area",
    "county",
    "census_tract",
    "representation_code",
    "validity_range",
    "effective_date",
    "expiration_date",
)
XCN = (
    "id",
    *_NAME,
    "source_table",
    ("assigning_authority", HD),
    "name_type_code",
    "check_digit",
    "check_digit_scheme",
    "id_type_code",
    ("assigning_facility", HD),
    "representation_code",
    "name_context",
    "validity_range",
    "assembly_order",
    "effective_date",
    "expiration_date",
    "professional_suffix",
    "assigning_jurisdiction",
    "assigning_agency",
)
XON = (
    "name",
    "name_type_code",
    "id_number",
    "check_digit",
    "check_digit_scheme",
    ("assigning_authority", HD),
    "id_type_code",
    ("assigning_facility", HD),
    "name_representation",
    "id",
)
XPN = (
    *_NAME,
    "name_type_code",
    "representation_code",
    "name_context",
    "validity_range",
    "assembly_order",
    "effective_date",
    "expiration_date",
    "professional_suffix",
)
XTN = (
    "number",
    "use_code",
    "equipment_type",
    "email",
    "country_code",
    "area_code",
    "local_number",
    "extension",
    "any_text",
    "extension_prefix",
    "speed_dial_code",
    "unformatted_number",
)


@dataclass(frozen=True)
class SegmentLayout:
    """A segment's field count and a mapping from field position to ``(name, type)``."""

    field_count: int
    named: Mapping[int, tuple[str, DataType]] = field(default_factory=dict)

    def columns(self, parsed_col: str) -> list[Column]:
        """Return the segment's typed columns, followed by ``overflow``.

        The input must have a ``fields`` column and the output of :func:`parse_segment_fields` in
        the column named by ``parsed_col``.
        """
        typed_cols = [
            self._column(f"get({parsed_col}, {n})", n)
            for n in range(1, self.field_count + 1)
        ]
        return [*typed_cols, self._overflow(parsed_col).alias("overflow")]

    def _column(self, repetitions_sql: str, position: int) -> Column:
        if position not in self.named:
            return F.expr(f"{repetitions_sql} AS field_{position}")
        name, declared_type = self.named[position]
        is_repeating = isinstance(declared_type, list)
        data_type = declared_type[0] if is_repeating else declared_type
        if data_type in _PRIMITIVE_PARSERS:
            # A timestamp may be followed by a precision or range end, so read the first component.
            value_sql = "r.text" if data_type == ST else "r.components[0][0]"
            parser = _PRIMITIVE_PARSERS[data_type]
            texts = F.expr(f"transform({repetitions_sql}, r -> {value_sql})")
            return (
                F.transform(texts, parser) if is_repeating else parser(F.get(texts, 0))
            ).alias(name)
        # Use a SQL string so that wide layouts need one JVM call per field instead of hundreds.
        structs_sql = f"transform({repetitions_sql}, r -> {_build_composite_sql(data_type, 'r.components')})"
        return F.expr(
            f"{structs_sql if is_repeating else f'get({structs_sql}, 0)'} AS `{name}`"
        )

    def _overflow(self, parsed_col: str) -> Column:
        field_types = {
            position: data_type for position, (_, data_type) in self.named.items()
        }

        def build_overflow_entry(repetitions: Column, position: Column) -> Column:
            non_repeating = [
                n
                for n, data_type in field_types.items()
                if not isinstance(data_type, list)
            ]
            is_overflow = position > self.field_count
            is_overflow |= position.isin(non_repeating) & (F.size(repetitions) > 1)
            for primitive in (NM, SI, DTM):
                if positions := [
                    n
                    for n, data_type in field_types.items()
                    if data_type in (primitive, [primitive])
                ]:
                    parsed_values = F.transform(
                        repetitions["text"], _PRIMITIVE_PARSERS[primitive]
                    )
                    is_overflow |= position.isin(positions) & F.exists(
                        parsed_values, F.isnull
                    )
            raw_entry = F.struct(position, F.get("fields", position))
            return F.when(repetitions.isNotNull() & is_overflow, raw_entry)

        return F.map_from_entries(
            F.array_compact(F.transform(parsed_col, build_overflow_entry))
        )


def layouts_from_profile(profile_xml: str) -> dict[str, SegmentLayout]:
    """Build a layout for each segment in a message profile (HL7's XML conformance format).

    The name and type of each ``Field`` come from its ``Name``, ``Datatype`` and ``Max`` attributes
    and its ``Component`` elements. If a segment is listed more than once, its first layout is used.
    """

    def iter_named_children(
        parent: ElementTree.Element, tag: str
    ) -> Iterator[tuple[str, ElementTree.Element]]:
        used_names = {"rest", "overflow"}
        for position, child in enumerate(parent.findall(tag), 1):
            label = child.get("Name", tag).lower().replace("'", "")
            name = "_".join(re.findall(r"[a-z0-9]+", label))
            yield f"{name}_{position}" if name in used_names else name, child
            used_names.add(name)

    def parse_components(parent: ElementTree.Element, tag: str = "Component") -> tuple:
        parts = (
            (name, parse_components(child, "SubComponent"))
            for name, child in iter_named_children(parent, tag)
        )
        return tuple(
            (name, subcomponents) if subcomponents else name
            for name, subcomponents in parts
        )

    layouts: dict[str, SegmentLayout] = {}
    for segment in ElementTree.fromstring(profile_xml).iter("Segment"):
        fields = {}
        for position, (name, element) in enumerate(
            iter_named_children(segment, "Field"), 1
        ):
            data_type = (
                _PRIMITIVE_BY_DATATYPE.get(element.get("Datatype"))
                or parse_components(element)
                or ST
            )
            is_repeating = element.get("Max", "1") not in ("0", "1")
            fields[position] = name, [data_type] if is_repeating else data_type
        layouts.setdefault(segment.get("Name"), SegmentLayout(len(fields), fields))
    return layouts


def parse_segment_fields() -> Column:
    """Split a segment's ``fields`` down to subcomponents and decode escape sequences."""

    def parse_subcomponents(component: Column) -> Column:
        subcomponents = hl7.split_at(non_empty(component), "subcomponent")
        return F.transform(
            subcomponents, lambda subcomponent: hl7.unescape(subcomponent)
        )

    def parse_repetition(text: Column) -> Column:
        components = F.transform(hl7.split_at(text, "component"), parse_subcomponents)
        return struct_of(text=hl7.unescape(text), components=components)

    def parse_field(value: Column, position: Column) -> Column:
        raw_field = F.array(struct_of(text=value, components=F.array(F.array(value))))
        is_separator_field = (position <= 2) & (F.col("segment_type") == "MSH")
        return F.when(is_separator_field, raw_field).when(
            value != "", hl7.parse_repetitions(value, parse_repetition)
        )

    return F.transform("fields", parse_field)


def _build_composite_sql(components: tuple, parts: str, nested: bool = False) -> str:
    """Build the ``named_struct`` SQL expression for a composite type.

    ``parts`` is a SQL expression for an array of subcomponent arrays or, if ``nested``, an array
    of subcomponents.
    """

    def build_text_sql(part_sql: str) -> str:
        joined_sql = f"array_join({part_sql}, separators.subcomponent)"
        return f"if({part_sql} = '', NULL, {part_sql})" if nested else joined_sql

    struct_fields = []
    for index, component in enumerate(components):
        part_sql = f"get({parts}, {index})"
        if isinstance(component, str):
            struct_fields.append(f"'{component}', {build_text_sql(part_sql)}")
        else:
            nested_sql = _build_composite_sql(component[1], part_sql, nested=True)
            struct_fields.append(
                f"'{component[0]}', if({part_sql} IS NULL, NULL, {nested_sql})"
            )
    rest_sql = f"transform(slice({parts}, {len(components) + 1}, size({parts})), p -> {build_text_sql('p')})"
    struct_fields.append(
        f"'rest', if(size({parts}) > {len(components)}, {rest_sql}, NULL)"
    )
    return f"named_struct({', '.join(struct_fields)})"


# The 23 standard segments, with their HL7 v2.9 field counts and commonly used fields.
STANDARD_LAYOUTS = {
    "MSH": SegmentLayout(
        28,
        {
            1: ("field_separator", ST),
            2: ("encoding_characters", ST),
            3: ("sending_application", HD),
            4: ("sending_facility", HD),
            5: ("receiving_application", HD),
            6: ("receiving_facility", HD),
            7: ("message_datetime", DTM),
            8: ("security", ST),
            9: ("message_type", MSG),
            10: ("message_control_id", ST),
            11: ("processing", PT),
            12: ("version", VID),
            18: ("character_sets", [ST]),
            21: ("message_profiles", [EI]),
        },
    ),
    "EVN": SegmentLayout(
        7,
        {
            1: ("event_type_code", ST),
            2: ("recorded_at", DTM),
            4: ("event_reason", CWE),
            5: ("operators", [XCN]),
            6: ("occurred_at", DTM),
        },
    ),
    "PID": SegmentLayout(
        40,
        {
            1: ("set_id", SI),
            2: ("external_id", CX),
            3: ("patient_ids", [CX]),
            4: ("alternate_ids", [CX]),
            5: ("patient_names", [XPN]),
            6: ("mothers_maiden_names", [XPN]),
            7: ("born_at", DTM),
            8: ("sex", CWE),
            9: ("aliases", [XPN]),
            10: ("races", [CWE]),
            11: ("addresses", [XAD]),
            13: ("home_phones", [XTN]),
            14: ("business_phones", [XTN]),
            15: ("primary_language", CWE),
            16: ("marital_status", CWE),
            17: ("religion", CWE),
            18: ("account_number", CX),
            19: ("social_security_number", ST),
            20: ("driving_licence", DLN),
            22: ("ethnic_groups", [CWE]),
            29: ("died_at", DTM),
            30: ("death_indicator", ST),
        },
    ),
    "PD1": SegmentLayout(
        23,
        {
            2: ("living_arrangement", CWE),
            3: ("primary_facilities", [XON]),
            4: ("primary_care_providers", [XCN]),
        },
    ),
    "PV1": SegmentLayout(
        54,
        {
            1: ("set_id", SI),
            2: ("patient_class", CWE),
            3: ("assigned_location", PL),
            4: ("admission_type", CWE),
            6: ("prior_location", PL),
            7: ("attending_doctors", [XCN]),
            8: ("referring_doctors", [XCN]),
            9: ("consulting_doctors", [XCN]),
            10: ("hospital_service", CWE),
            14: ("admit_source", CWE),
            17: ("admitting_doctors", [XCN]),
            18: ("patient_type", CWE),
            19: ("visit_number", CX),
            20: ("financial_classes", [FC]),
            36: ("discharge_disposition", CWE),
            37: ("discharged_to", DLD),
            44: ("admitted_at", DTM),
            45: ("discharged_at", DTM),
        },
    ),
    "PV2": SegmentLayout(
        50,
        {
            3: ("admit_reason", CWE),
            8: ("expected_admit_at", DTM),
            9: ("expected_discharge_at", DTM),
            10: ("estimated_days_of_stay", NM),
        },
    ),
    "NK1": SegmentLayout(
        41,
        {
            1: ("set_id", SI),
            2: ("names", [XPN]),
            3: ("relationship", CWE),
            4: ("addresses", [XAD]),
            5: ("phones", [XTN]),
            11: ("job", JCC),
        },
    ),
    "MRG": SegmentLayout(
        7,
        {
            1: ("prior_patient_ids", [CX]),
            3: ("prior_account_number", CX),
            5: ("prior_visit_number", CX),
            7: ("prior_patient_names", [XPN]),
        },
    ),
    "AL1": SegmentLayout(
        6,
        {
            1: ("set_id", SI),
            2: ("allergen_type", CWE),
            3: ("allergen", CWE),
            4: ("severity", CWE),
            5: ("reactions", [CWE]),
            6: ("identified_at", DTM),
        },
    ),
    "IAM": SegmentLayout(
        30,
        {
            1: ("set_id", SI),
            2: ("allergen_type", CWE),
            3: ("allergen", CWE),
            4: ("severity", CWE),
            5: ("reactions", [CWE]),
            6: ("action", CWE),
            11: ("onset_at", DTM),
        },
    ),
    "DG1": SegmentLayout(
        26,
        {
            1: ("set_id", SI),
            3: ("diagnosis", CWE),
            5: ("diagnosed_at", DTM),
            6: ("diagnosis_type", CWE),
            15: ("priority", NM),
            16: ("diagnosing_clinicians", [XCN]),
        },
    ),
    "PR1": SegmentLayout(
        25,
        {
            1: ("set_id", SI),
            3: ("procedure", CWE),
            5: ("performed_at", DTM),
            7: ("minutes", NM),
            11: ("surgeons", [XCN]),
        },
    ),
    "ORC": SegmentLayout(
        38,
        {
            1: ("order_control", ST),
            2: ("placer_order_number", EI),
            3: ("filler_order_number", EI),
            4: ("placer_group_number", EI),
            5: ("order_status", ST),
            9: ("transaction_at", DTM),
            10: ("entered_by", [XCN]),
            12: ("ordering_providers", [XCN]),
            21: ("ordering_facilities", [XON]),
        },
    ),
    "OBR": SegmentLayout(
        55,
        {
            1: ("set_id", SI),
            2: ("placer_order_number", EI),
            3: ("filler_order_number", EI),
            4: ("service", CWE),
            7: ("observed_at", DTM),
            8: ("observation_ended_at", DTM),
            9: ("collection_volume", CQ),
            15: ("specimen_source", SPS),
            16: ("ordering_providers", [XCN]),
            22: ("reported_at", DTM),
            23: ("charge", MOC),
            24: ("diagnostic_section", ST),
            25: ("result_status", ST),
            26: ("parent_result", PRL),
            28: ("result_copies_to", [XCN]),
            31: ("reasons_for_study", [CWE]),
            32: ("interpreter", NDL),
        },
    ),
    "OBX": SegmentLayout(
        33,
        {
            1: ("set_id", SI),
            2: ("value_type", ST),
            3: ("observation", CWE),
            4: ("sub_id", OG),
            5: ("observation_values", [ST]),
            6: ("units", CWE),
            7: ("normal_range", ST),
            8: ("interpretations", [CWE]),
            11: ("result_status", ST),
            14: ("observed_at", DTM),
            15: ("producer", CWE),
            16: ("observers", [XCN]),
            17: ("methods", [CWE]),
            18: ("equipment", [EI]),
            19: ("analysed_at", DTM),
        },
    ),
    "NTE": SegmentLayout(
        9,
        {
            1: ("set_id", SI),
            2: ("source", ST),
            3: ("comments", [ST]),
            4: ("comment_type", CWE),
        },
    ),
    "SPM": SegmentLayout(
        35,
        {
            1: ("set_id", SI),
            2: ("specimen_id", EIP),
            4: ("specimen_type", CWE),
            8: ("source_site", CWE),
            17: ("collected_at", DTM),
            18: ("received_at", DTM),
        },
    ),
    "IN1": SegmentLayout(
        55,
        {
            1: ("set_id", SI),
            2: ("health_plan", CWE),
            3: ("insurer_ids", [CX]),
            4: ("insurer_names", [XON]),
            8: ("group_number", ST),
            12: ("plan_starts_at", DTM),
            13: ("plan_ends_at", DTM),
            14: ("authorization", AUI),
            16: ("insured_names", [XPN]),
            36: ("policy_number", ST),
        },
    ),
    "GT1": SegmentLayout(
        57,
        {
            1: ("set_id", SI),
            2: ("guarantor_ids", [CX]),
            3: ("guarantor_names", [XPN]),
            5: ("addresses", [XAD]),
            11: ("relationship", CWE),
        },
    ),
    "FT1": SegmentLayout(
        56,
        {
            1: ("set_id", SI),
            2: ("transaction_id", ST),
            4: ("transaction_at", DTM),
            6: ("transaction_type", CWE),
            7: ("transaction_code", CWE),
            10: ("quantity", NM),
            11: ("extended_amount", CP),
            12: ("unit_amount", CP),
        },
    ),
    "RXA": SegmentLayout(
        29,
        {
            1: ("give_counter", NM),
            2: ("administration_counter", NM),
            3: ("started_at", DTM),
            4: ("ended_at", DTM),
            5: ("substance", CWE),
            6: ("amount", NM),
            7: ("units", CWE),
            15: ("lot_numbers", [ST]),
            20: ("completion_status", ST),
        },
    ),
    "SCH": SegmentLayout(
        28,
        {
            1: ("placer_appointment_id", EI),
            2: ("filler_appointment_id", EI),
            7: ("appointment_reason", CWE),
            8: ("appointment_type", CWE),
            9: ("duration", NM),
            10: ("duration_units", CWE),
            11: ("timings", [TQ]),
            25: ("filler_status", CWE),
        },
    ),
    "TXA": SegmentLayout(
        28,
        {
            1: ("set_id", SI),
            2: ("document_type", CWE),
            3: ("content_presentation", ST),
            4: ("activity_at", DTM),
            9: ("originators", [XCN]),
            12: ("document_number", EI),
            17: ("completion_status", ST),
        },
    ),
}

# Fallback for site-specific segments, which have no declared layout.
GENERIC_LAYOUT = SegmentLayout(25)
