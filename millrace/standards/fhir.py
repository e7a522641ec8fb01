"""Typed columns for FHIR R4 resources, resolved through profile inheritance."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.documents import Json
from millrace.functions.text import snake_case_name
from millrace.functions.values import null_to_empty_array, struct_of

logger = logging.getLogger(__name__)

Columns = dict[str, Column]


def _array_type(element_type: str) -> str:
    return f"array<{element_type}>"


def _struct_type(**members: str) -> str:
    return (
        "struct<"
        + ", ".join(f"`{name}`: {spark_type}" for name, spark_type in members.items())
        + ">"
    )


# Spark equivalents of FHIR data types. Dates stay strings because they may be partial (YYYY-MM or YYYY).
TEXT = "string"
TIME = "timestamp"
FLAG = "boolean"
COUNT = "bigint"
NUMBER = "double"
CODING = _struct_type(
    system=TEXT, version=TEXT, code=TEXT, display=TEXT, userSelected=FLAG
)
CODEABLE_CONCEPT = _struct_type(coding=_array_type(CODING), text=TEXT)
PERIOD = _struct_type(start=TIME, end=TIME)
IDENTIFIER = _struct_type(
    use=TEXT,
    type=CODEABLE_CONCEPT,
    system=TEXT,
    value=TEXT,
    period=PERIOD,
    assigner=_struct_type(reference=TEXT, display=TEXT),
)
REFERENCE = _struct_type(
    reference=TEXT,
    type=TEXT,
    identifier=_struct_type(system=TEXT, value=TEXT),
    display=TEXT,
)
QUANTITY = _struct_type(
    value=NUMBER, comparator=TEXT, unit=TEXT, system=TEXT, code=TEXT
)
RANGE = _struct_type(low=QUANTITY, high=QUANTITY)
RATIO = _struct_type(numerator=QUANTITY, denominator=QUANTITY)
HUMAN_NAME = _struct_type(
    use=TEXT,
    text=TEXT,
    family=TEXT,
    given=_array_type(TEXT),
    prefix=_array_type(TEXT),
    suffix=_array_type(TEXT),
    period=PERIOD,
)
CONTACT_POINT = _struct_type(
    system=TEXT, value=TEXT, use=TEXT, rank=COUNT, period=PERIOD
)
ADDRESS = _struct_type(
    use=TEXT,
    type=TEXT,
    text=TEXT,
    line=_array_type(TEXT),
    city=TEXT,
    district=TEXT,
    state=TEXT,
    postalCode=TEXT,
    country=TEXT,
    period=PERIOD,
)
ANNOTATION = _struct_type(
    authorReference=REFERENCE, authorString=TEXT, time=TIME, text=TEXT
)
ATTACHMENT = _struct_type(
    contentType=TEXT,
    language=TEXT,
    data=TEXT,
    url=TEXT,
    size=COUNT,
    hash=TEXT,
    title=TEXT,
    creation=TIME,
)
# Keyed by FHIR type name. Unlisted types fall back to strings, with complex types stored as JSON.
_DATA_TYPES = {
    "boolean": FLAG,
    "decimal": NUMBER,
    **dict.fromkeys(["dateTime", "instant"], TIME),
    **dict.fromkeys(["integer", "positiveInt", "unsignedInt"], COUNT),
    **dict.fromkeys(["Age", "Count", "Distance", "Duration", "Quantity"], QUANTITY),
    "Address": ADDRESS,
    "Annotation": ANNOTATION,
    "Attachment": ATTACHMENT,
    "CodeableConcept": CODEABLE_CONCEPT,
    "Coding": CODING,
    "ContactPoint": CONTACT_POINT,
    "HumanName": HUMAN_NAME,
    "Identifier": IDENTIFIER,
    "Period": PERIOD,
    "Range": RANGE,
    "Ratio": RATIO,
    "Reference": REFERENCE,
}


def _expand_choice_element(name: str, *type_codes: str) -> dict[str, str]:
    """Expand the choice element ``name[x]`` into one element per type, e.g. ``valueQuantity``."""
    return {
        name + code[0].upper() + code[1:]: _DATA_TYPES.get(code, TEXT)
        for code in type_codes
    }


DOSAGE = _struct_type(
    sequence=COUNT,
    text=TEXT,
    patientInstruction=TEXT,
    timing=_struct_type(
        repeat=_struct_type(frequency=COUNT, period=NUMBER, periodUnit=TEXT),
        code=CODEABLE_CONCEPT,
    ),
    **_expand_choice_element("asNeeded", "boolean", "CodeableConcept"),
    site=CODEABLE_CONCEPT,
    route=CODEABLE_CONCEPT,
    method=CODEABLE_CONCEPT,
    doseAndRate=_array_type(
        _struct_type(
            **_expand_choice_element("dose", "Range", "Quantity"),
            **_expand_choice_element("rate", "Ratio", "Quantity"),
        )
    ),
)
_ONSET_TYPES = ("dateTime", "Age", "Period", "Range", "string")
_REASON_ELEMENTS = {
    "reasonCode": _array_type(CODEABLE_CONCEPT),
    "reasonReference": _array_type(REFERENCE),
}
_OBSERVATION_VALUE_ELEMENTS = {
    **_expand_choice_element(
        "value", "Quantity", "CodeableConcept", "string", "boolean", "integer", "Range"
    ),
    **_expand_choice_element(
        "value", "Ratio", "SampledData", "time", "dateTime", "Period"
    ),
    "dataAbsentReason": CODEABLE_CONCEPT,
}
# Elements that have columns in every resource table.
_COMMON_ELEMENTS = ("resourceType", "id", "status", "extension")

# Commonly used elements of each resource type. The rest are stored in ``other_elements``.
R4_ELEMENTS = {
    "AllergyIntolerance": {
        "clinicalStatus": CODEABLE_CONCEPT,
        "verificationStatus": CODEABLE_CONCEPT,
        "type": TEXT,
        "category": _array_type(TEXT),
        "criticality": TEXT,
        "code": CODEABLE_CONCEPT,
        "patient": REFERENCE,
        **_expand_choice_element("onset", *_ONSET_TYPES),
        "recordedDate": TIME,
        "reaction": _array_type(
            _struct_type(
                substance=CODEABLE_CONCEPT,
                manifestation=_array_type(CODEABLE_CONCEPT),
                severity=TEXT,
            )
        ),
        "encounter": REFERENCE,
        "recorder": REFERENCE,
        "asserter": REFERENCE,
        "lastOccurrence": TIME,
        "note": _array_type(ANNOTATION),
    },
    "CarePlan": {
        "basedOn": _array_type(REFERENCE),
        "intent": TEXT,
        "category": _array_type(CODEABLE_CONCEPT),
        "title": TEXT,
        "subject": REFERENCE,
        "period": PERIOD,
        "addresses": _array_type(REFERENCE),
        "goal": _array_type(REFERENCE),
        "activity": _array_type(
            _struct_type(
                reference=REFERENCE,
                detail=_struct_type(code=CODEABLE_CONCEPT, status=TEXT),
            )
        ),
        "description": TEXT,
        "encounter": REFERENCE,
        "created": TIME,
        "author": REFERENCE,
    },
    "Condition": {
        "clinicalStatus": CODEABLE_CONCEPT,
        "verificationStatus": CODEABLE_CONCEPT,
        "category": _array_type(CODEABLE_CONCEPT),
        "severity": CODEABLE_CONCEPT,
        "code": CODEABLE_CONCEPT,
        "subject": REFERENCE,
        "encounter": REFERENCE,
        **_expand_choice_element("onset", *_ONSET_TYPES),
        **_expand_choice_element("abatement", *_ONSET_TYPES),
        "recordedDate": TIME,
        "note": _array_type(ANNOTATION),
        "bodySite": _array_type(CODEABLE_CONCEPT),
        "recorder": REFERENCE,
        "asserter": REFERENCE,
    },
    "Coverage": {
        "type": CODEABLE_CONCEPT,
        "subscriber": REFERENCE,
        "subscriberId": TEXT,
        "beneficiary": REFERENCE,
        "relationship": CODEABLE_CONCEPT,
        "period": PERIOD,
        "payor": _array_type(REFERENCE),
        "class": _array_type(
            _struct_type(type=CODEABLE_CONCEPT, value=TEXT, name=TEXT)
        ),
        "policyHolder": REFERENCE,
        "order": COUNT,
        "network": TEXT,
    },
    "Device": {
        "manufacturer": TEXT,
        "manufactureDate": TIME,
        "expirationDate": TIME,
        "lotNumber": TEXT,
        "serialNumber": TEXT,
        "deviceName": _array_type(_struct_type(name=TEXT, type=TEXT)),
        "type": CODEABLE_CONCEPT,
        "patient": REFERENCE,
        "modelNumber": TEXT,
        "udiCarrier": _array_type(_struct_type(deviceIdentifier=TEXT, carrierHRF=TEXT)),
        "owner": REFERENCE,
    },
    "DiagnosticReport": {
        "basedOn": _array_type(REFERENCE),
        "category": _array_type(CODEABLE_CONCEPT),
        "code": CODEABLE_CONCEPT,
        "subject": REFERENCE,
        "encounter": REFERENCE,
        **_expand_choice_element("effective", "dateTime", "Period"),
        "issued": TIME,
        "performer": _array_type(REFERENCE),
        "result": _array_type(REFERENCE),
        "conclusion": TEXT,
        "specimen": _array_type(REFERENCE),
        "conclusionCode": _array_type(CODEABLE_CONCEPT),
        "presentedForm": _array_type(ATTACHMENT),
    },
    "DocumentReference": {
        "docStatus": TEXT,
        "type": CODEABLE_CONCEPT,
        "category": _array_type(CODEABLE_CONCEPT),
        "subject": REFERENCE,
        "date": TIME,
        "author": _array_type(REFERENCE),
        "description": TEXT,
        "content": _array_type(
            _struct_type(
                attachment=_struct_type(contentType=TEXT, url=TEXT, title=TEXT)
            )
        ),
        "custodian": REFERENCE,
        "context": _struct_type(encounter=_array_type(REFERENCE), period=PERIOD),
    },
    "Encounter": {
        "basedOn": _array_type(REFERENCE),
        "class": CODING,
        "type": _array_type(CODEABLE_CONCEPT),
        "serviceType": CODEABLE_CONCEPT,
        "subject": REFERENCE,
        "participant": _array_type(
            _struct_type(
                type=_array_type(CODEABLE_CONCEPT), period=PERIOD, individual=REFERENCE
            )
        ),
        "period": PERIOD,
        **_REASON_ELEMENTS,
        "diagnosis": _array_type(
            _struct_type(condition=REFERENCE, use=CODEABLE_CONCEPT, rank=COUNT)
        ),
        "hospitalization": _struct_type(
            admitSource=CODEABLE_CONCEPT, dischargeDisposition=CODEABLE_CONCEPT
        ),
        "location": _array_type(
            _struct_type(location=REFERENCE, status=TEXT, period=PERIOD)
        ),
        "serviceProvider": REFERENCE,
        "priority": CODEABLE_CONCEPT,
        "partOf": REFERENCE,
    },
    "Goal": {
        "lifecycleStatus": TEXT,
        "achievementStatus": CODEABLE_CONCEPT,
        "priority": CODEABLE_CONCEPT,
        "description": CODEABLE_CONCEPT,
        "subject": REFERENCE,
        **_expand_choice_element("start", "date", "CodeableConcept"),
        "target": _array_type(
            _struct_type(
                measure=CODEABLE_CONCEPT, detailQuantity=QUANTITY, dueDate=TEXT
            )
        ),
        "category": _array_type(CODEABLE_CONCEPT),
        "statusDate": TEXT,
        "addresses": _array_type(REFERENCE),
    },
    "Immunization": {
        "vaccineCode": CODEABLE_CONCEPT,
        "patient": REFERENCE,
        "encounter": REFERENCE,
        **_expand_choice_element("occurrence", "dateTime", "string"),
        "primarySource": FLAG,
        "lotNumber": TEXT,
        "site": CODEABLE_CONCEPT,
        "route": CODEABLE_CONCEPT,
        "doseQuantity": QUANTITY,
        "performer": _array_type(
            _struct_type(function=CODEABLE_CONCEPT, actor=REFERENCE)
        ),
        "statusReason": CODEABLE_CONCEPT,
        "recorded": TIME,
        "manufacturer": REFERENCE,
        "expirationDate": TEXT,
        **_REASON_ELEMENTS,
        "protocolApplied": _array_type(
            _struct_type(
                series=TEXT,
                targetDisease=_array_type(CODEABLE_CONCEPT),
                **_expand_choice_element("doseNumber", "positiveInt", "string"),
                **_expand_choice_element("seriesDoses", "positiveInt", "string"),
            )
        ),
    },
    "MedicationRequest": {
        "basedOn": _array_type(REFERENCE),
        "intent": TEXT,
        **_expand_choice_element("medication", "CodeableConcept", "Reference"),
        "subject": REFERENCE,
        "encounter": REFERENCE,
        "authoredOn": TIME,
        "requester": REFERENCE,
        **_REASON_ELEMENTS,
        "dosageInstruction": _array_type(DOSAGE),
        "dispenseRequest": _struct_type(
            validityPeriod=PERIOD,
            numberOfRepeatsAllowed=COUNT,
            quantity=QUANTITY,
            expectedSupplyDuration=QUANTITY,
        ),
        "substitution": _struct_type(
            **_expand_choice_element("allowed", "boolean", "CodeableConcept"),
            reason=CODEABLE_CONCEPT,
        ),
        "category": _array_type(CODEABLE_CONCEPT),
        "priority": TEXT,
        "note": _array_type(ANNOTATION),
    },
    "Observation": {
        "basedOn": _array_type(REFERENCE),
        "category": _array_type(CODEABLE_CONCEPT),
        "code": CODEABLE_CONCEPT,
        "subject": REFERENCE,
        "encounter": REFERENCE,
        **_expand_choice_element("effective", "dateTime", "Period"),
        "issued": TIME,
        "performer": _array_type(REFERENCE),
        **_OBSERVATION_VALUE_ELEMENTS,
        "interpretation": _array_type(CODEABLE_CONCEPT),
        "referenceRange": _array_type(
            _struct_type(low=QUANTITY, high=QUANTITY, text=TEXT)
        ),
        "component": _array_type(
            _struct_type(code=CODEABLE_CONCEPT, **_OBSERVATION_VALUE_ELEMENTS)
        ),
        "bodySite": CODEABLE_CONCEPT,
        "method": CODEABLE_CONCEPT,
        "specimen": REFERENCE,
        "device": REFERENCE,
        "hasMember": _array_type(REFERENCE),
        "derivedFrom": _array_type(REFERENCE),
        "note": _array_type(ANNOTATION),
    },
    "Patient": {
        "active": FLAG,
        "name": _array_type(HUMAN_NAME),
        "telecom": _array_type(CONTACT_POINT),
        "gender": TEXT,
        "birthDate": TEXT,
        **_expand_choice_element("deceased", "boolean", "dateTime"),
        "address": _array_type(ADDRESS),
        "maritalStatus": CODEABLE_CONCEPT,
        **_expand_choice_element("multipleBirth", "boolean", "integer"),
        "generalPractitioner": _array_type(REFERENCE),
        "managingOrganization": REFERENCE,
        "communication": _array_type(
            _struct_type(language=CODEABLE_CONCEPT, preferred=FLAG)
        ),
        "link": _array_type(_struct_type(other=REFERENCE, type=TEXT)),
    },
    "Procedure": {
        "basedOn": _array_type(REFERENCE),
        "category": CODEABLE_CONCEPT,
        "code": CODEABLE_CONCEPT,
        "subject": REFERENCE,
        "encounter": REFERENCE,
        **_expand_choice_element("performed", *_ONSET_TYPES),
        "performer": _array_type(
            _struct_type(function=CODEABLE_CONCEPT, actor=REFERENCE)
        ),
        **_REASON_ELEMENTS,
        "bodySite": _array_type(CODEABLE_CONCEPT),
        "outcome": CODEABLE_CONCEPT,
        "location": REFERENCE,
        "complication": _array_type(CODEABLE_CONCEPT),
        "note": _array_type(ANNOTATION),
    },
}


@dataclass(frozen=True)
class Profile:
    """Column builders by resource type. Extends ``base`` and falls back to it for other types."""

    resources: Mapping[str, Callable[[Json], Columns]]
    base: Profile | None = None

    def own_columns(self, resource_type: str, resource: Json) -> Columns:
        return (
            self.resources[resource_type](resource)
            if resource_type in self.resources
            else {}
        )

    def columns(self, resource_type: str, resource: Json) -> Columns:
        inherited = self.base.columns(resource_type, resource) if self.base else {}
        return {**inherited, **self.own_columns(resource_type, resource)}


def first_code(concept: Json) -> Column:
    """Return the code of a CodeableConcept's first coding."""
    return concept["coding"][0]["code"].text()


def identifier(resource: Json, system: str) -> Column:
    """Return the value of the resource's first identifier with the given ``system``."""
    return resource["identifier"].first_with("system", system)["value"].text()


def extension(element: Json, url: str) -> Json:
    """Return the element's first extension with the given ``url``."""
    return element["extension"].first_with("url", url)


def profile_from_definitions(definitions: Iterable[Mapping]) -> Profile:
    """Build a profile that types every element from resource StructureDefinitions.

    ``definitions`` are the JSON resources published by the FHIR standard or an implementation
    guide, and must include snapshots.
    """

    def resolve_field_types(
        element_definitions: Sequence[Mapping], path: str
    ) -> dict[str, str]:
        field_types = {}
        for element in element_definitions:
            parent_path, _, name = element["path"].rpartition(".")
            if (
                parent_path != path
                or element.get("max") == "0"
                or ":" in element.get("id", "")
            ):
                continue
            type_codes = [
                type_ref["code"]
                for type_ref in element.get("type", [{"code": "string"}])
            ]
            if name.endswith("[x]"):
                field_types |= _expand_choice_element(
                    name.removesuffix("[x]"), *type_codes
                )
            else:
                nested_types = resolve_field_types(element_definitions, element["path"])
                spark_type = (
                    _struct_type(**nested_types)
                    if nested_types
                    else _DATA_TYPES.get(type_codes[0], TEXT)
                )
                is_repeated = element.get("base", element).get("max", "1") != "1"
                field_types[name] = (
                    _array_type(spark_type) if is_repeated else spark_type
                )
        return field_types

    def make_column_builder(definition: Mapping) -> Callable[[Json], Columns]:
        elements = resolve_field_types(
            definition["snapshot"]["element"], definition["type"]
        )
        resource_elements = {
            name: spark_type
            for name, spark_type in elements.items()
            if name not in _COMMON_ELEMENTS
        }
        return partial(_build_r4_columns, resource_elements)

    return Profile(
        {
            definition["type"]: make_column_builder(definition)
            for definition in definitions
        },
        BASE_R4,
    )


def _build_r4_columns(elements: Mapping[str, str], resource: Json) -> Columns:
    """Build a snake_case column per element, and an ``other_elements`` map of the rest as JSON."""
    field_types = {"language": TEXT, "identifier": _array_type(IDENTIFIER), **elements}
    typed_columns = {
        snake_case_name(name): _typed(resource[name], spark_type)
        for name, spark_type in field_types.items()
    }
    other_elements = F.map_filter(
        resource.members(), lambda name, _: ~name.isin(*field_types, *_COMMON_ELEMENTS)
    )
    return {
        **typed_columns,
        "other_elements": F.transform_values(other_elements, lambda _, v: F.to_json(v)),
    }


def _typed(element: Json, spark_type: str) -> Column:
    """Cast an element to ``spark_type``, treating a missing array as empty.

    Incompatible values become null, but any JSON value can be cast to a string.
    """
    if TIME in spark_type:
        # Parse as UTC: a cast would use the session time zone for dates and naive timestamps.
        serialized = F.to_json(struct_of(value=element.variant()))
        value = F.from_json(serialized, f"value {spark_type}", {"timeZone": "UTC"})[
            "value"
        ]
    else:
        value = element.cast(spark_type)
    return null_to_empty_array(value) if spark_type.startswith("array") else value


def _get_extension_code(element: Json, url: str) -> Column:
    return first_code(extension(element, url)["valueCodeableConcept"])


def _build_example_patient_columns(patient: Json) -> Columns:
    interpreter_extension = extension(patient, "urn:example:interpreter-required")
    return {
        "national_number": identifier(patient, "urn:example:national-number"),
        "birth_sex": _get_extension_code(patient, "urn:example:birth-sex"),
        "interpreter_required": interpreter_extension["valueBoolean"].boolean(),
    }


def _build_uk_core_patient_columns(patient: Json) -> Columns:
    # The identifier system and extension URLs come from the published UK Core Patient profile.
    url_prefix = "https://fhir.hl7.org.uk/StructureDefinition/Extension-UKCore-"
    interpreter_url = (
        "http://hl7.org/fhir/StructureDefinition/patient-interpreterRequired"
    )
    death_notification = extension(patient, f"{url_prefix}DeathNotificationStatus")
    return {
        "national_number": identifier(patient, "https://fhir.nhs.uk/Id/nhs-number"),
        "birth_sex": _get_extension_code(patient, f"{url_prefix}BirthSex"),
        "interpreter_required": extension(patient, interpreter_url)[
            "valueBoolean"
        ].boolean(),
        "ethnic_category": _get_extension_code(patient, f"{url_prefix}EthnicCategory"),
        "residential_status": _get_extension_code(
            patient, f"{url_prefix}ResidentialStatus"
        ),
        "death_notification_status": _get_extension_code(
            death_notification, "deathNotificationStatus"
        ),
    }


BASE_R4 = Profile(
    {
        name: partial(_build_r4_columns, elements)
        for name, elements in R4_ELEMENTS.items()
    }
)
PROFILES = {
    "base_r4": BASE_R4,
    "uk_core": Profile({"Patient": _build_uk_core_patient_columns}, BASE_R4),
    "example_region": Profile({"Patient": _build_example_patient_columns}, BASE_R4),
}


def resolve_profile(profile: Profile | str) -> Profile:
    """Resolve a profile instance or name. Unknown names fall back to ``BASE_R4`` with a warning."""
    if isinstance(profile, Profile):
        return profile
    if profile not in PROFILES:
        logger.warning(
            "no FHIR profile %r among %s; using the base", profile, sorted(PROFILES)
        )
    return PROFILES.get(profile, BASE_R4)
