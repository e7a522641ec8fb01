"""Jobs that load FHIR R4 search bundles into tables of the latest version of each resource."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.documents import Json, read_document
from millrace.functions.values import null_to_empty_array, struct_of
from millrace.operators.quality import flag_ignored_filter
from millrace.operators.reports import describe_tables
from millrace.operators.screening import RAW_TEXT
from millrace.plans.loads import load_incremental, load_records
from millrace.sinks.rules import Upsert
from millrace.sinks.store import Store, Transaction
from millrace.sources.pages import explode_records, project_records
from millrace.sources.tables import read_table
from millrace.standards.fhir import R4_ELEMENTS, Profile, first_code, resolve_profile
from millrace.workspace import materialize, spread

BUNDLE_ARRIVAL_ORDER = ("fetched_at", "bundle_id")
ARRIVAL_ORDER = (*BUNDLE_ARRIVAL_ORDER, "position")
OTHER_RESOURCE_TYPE = "Other"

_VERSION_ORDER = ("last_updated", *ARRIVAL_ORDER)
_ALL_RESOURCES_UPSERT = Upsert(["resource_type", "id"], _VERSION_ORDER)


def parse_bundle_resources(resource_type: str | None = None) -> Column:
    """Parse resources from ``body``, optionally filtering by type; return null for a non-Bundle."""

    def matches_type(resource: Column) -> Column:
        if resource_type is None:
            return Json(resource).is_object()
        return Json(resource)["resourceType"].cast("string") == resource_type

    def extract_resources(bundle: Json) -> Column:
        entries = bundle["entry"].cast("array<struct<resource: variant>>")
        is_bundle = bundle["resourceType"].cast("string") == "Bundle"
        return F.when(
            is_bundle, F.filter(null_to_empty_array(entries["resource"]), matches_type)
        )

    return read_document(F.col("body"), extract_resources)


def extract_resource_versions(
    bundles: DataFrame, columns: Mapping[str, Column], resource_type: str | None = None
) -> DataFrame:
    """Extract each resource's ``id``, ``last_updated``, ``columns``, extensions and raw JSON."""
    resource = Json("record")
    projection = {
        "id": resource["id"].text(),
        "last_updated": resource["meta"]["lastUpdated"].timestamp(),
        **columns,
        "extension": resource["extension"].json(),
        "raw_json": resource.json(),
    }
    records = explode_records(
        bundles, parse_bundle_resources(resource_type), "body is no Bundle"
    )
    return project_records(
        records, projection, ["id", "last_updated"], keep=ARRIVAL_ORDER
    )


def any_resources(bundles: DataFrame) -> DataFrame:
    """Extract resource versions of all types, with the target table name in a ``table`` column."""
    resource = Json("record")
    columns = {
        "resource_type": F.coalesce(resource["resourceType"].text(), "resource_type"),
        "status": resource["status"].text(),
    }
    resource_type = F.col("resource_type")
    table = F.when(resource_type.isin(*R4_ELEMENTS), resource_type).otherwise(
        OTHER_RESOURCE_TYPE
    )
    return extract_resource_versions(bundles, columns).withColumn("table", table)


def fhir_resource_sync(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert the latest version of each resource as JSON into the ``resources/<type>`` tables."""
    store = Store.of_job(spark, warehouse, "fhir_resource_sync")
    return load_records(
        store,
        read_table(spark, source_dir, "fhir_bundles"),
        lambda bundles: any_resources(spread(bundles)),
        "resources",
        _ALL_RESOURCES_UPSERT,
        split_by="table",
        arrival=BUNDLE_ARRIVAL_ORDER,
    ).select("resource_type", "id", "last_updated", "bundle_id", "status", "raw_json")


def fhir_all_resource_tables(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    profile: Profile | str = "example_region",
) -> DataFrame:
    """Upsert into one typed table per resource type and return a summary of each table.

    Columns come from the profile, falling back to its base profile. Types not defined by any
    profile go to the ``Other`` table, which has only the columns common to all resources.
    """
    store = Store.of_job(spark, warehouse, "fhir_all_resource_tables")
    resolved_profile = resolve_profile(profile)
    tables = [*R4_ELEMENTS, OTHER_RESOURCE_TYPE]

    def write_batch(bundles: DataFrame, transaction: Transaction) -> None:
        partitioned_df = materialize(any_resources(spread(bundles)), split_by="table")
        valid_df = transaction.set_aside(partitioned_df, [*ARRIVAL_ORDER, RAW_TEXT])
        for table in tables:
            typed_df = (
                valid_df.filter(F.col("table") == table)
                .withColumn("resource", F.parse_json("raw_json"))
                .withColumns(resolved_profile.columns(table, Json("resource")))
            )
            transaction.merge(
                table, typed_df.drop("table", "resource"), _ALL_RESOURCES_UPSERT
            )

    load_incremental(
        store,
        read_table(spark, source_dir, "fhir_bundles"),
        write_batch,
        BUNDLE_ARRIVAL_ORDER,
    )
    return describe_tables({table: store.read(table) for table in tables})


def fhir_patient_sync(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    profile: Profile | str = "example_region",
) -> DataFrame:
    """Upsert the latest patient records, with a regional profile's identifier and extensions."""

    def parse_human_name(name: Json) -> Column:
        given = null_to_empty_array(name["given"].each(Json.text))
        return struct_of(
            use=name["use"].text(), family=name["family"].text(), given=given
        )

    patient = Json("record")
    columns = {
        "active": patient["active"].boolean(),
        "gender": patient["gender"].text(),
        "birth_date": patient["birthDate"].text(),
        "names": null_to_empty_array(patient["name"].each(parse_human_name)),
        "city": patient["address"][0]["city"].text(),
        "deceased_at": patient["deceasedDateTime"].timestamp(),
        **resolve_profile(profile).own_columns("Patient", patient),
    }
    store = Store.of_job(spark, warehouse, "fhir_patient_sync")
    return _sync_resource_type(source_dir, store, "Patient", columns)


def fhir_observation_sync(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert the latest observations, with their components and one column per value type."""

    def parse_component(component: Json) -> Column:
        quantity = component["valueQuantity"]["value"].double()
        return struct_of(code=first_code(component["code"]), quantity=quantity)

    observation = Json("record")
    columns = {
        "status": observation["status"].text(),
        "code": first_code(observation["code"]),
        "subject": observation["subject"]["reference"].text(),
        "effective_at": observation["effectiveDateTime"].timestamp(),
        "period_start": observation["effectivePeriod"]["start"].timestamp(),
        "quantity": observation["valueQuantity"]["value"].double(),
        "unit": observation["valueQuantity"]["unit"].text(),
        "value_string": observation["valueString"].text(),
        "value_boolean": observation["valueBoolean"].boolean(),
        "value_integer": observation["valueInteger"].long(),
        "value_code": first_code(observation["valueCodeableConcept"]),
        "components": null_to_empty_array(
            observation["component"].each(parse_component)
        ),
    }
    store = Store.of_job(spark, warehouse, "fhir_observation_sync")
    return _sync_resource_type(source_dir, store, "Observation", columns)


def ignored_filter_check(
    spark: SparkSession, source_dir: str, strict: bool = False
) -> DataFrame:
    """Flag bundles that contain only resources older than the request's ``since`` filter."""
    bundles = (
        spread(read_table(spark, source_dir, "fhir_bundles"))
        .filter(F.isnotnull("since"))
        .withColumn(
            "resources", F.explode(F.array_compact(F.array(parse_bundle_resources())))
        )
    )
    timestamps = F.transform(
        "resources", lambda x: Json(x)["meta"]["lastUpdated"].timestamp()
    )
    return flag_ignored_filter(bundles, timestamps, "since", strict).select(
        "bundle_id", "resource_type", "dated_count", "newer_count", "filter_ignored"
    )


def _sync_resource_type(
    source_dir: str, store: Store, resource_type: str, columns: Mapping[str, Column]
) -> DataFrame:
    return load_records(
        store,
        read_table(store.spark, source_dir, "fhir_bundles"),
        lambda bundles: extract_resource_versions(
            spread(bundles), columns, resource_type
        ),
        resource_type,
        Upsert(["id"], _VERSION_ORDER),
        arrival=BUNDLE_ARRIVAL_ORDER,
    ).select("id", "last_updated", *columns)
