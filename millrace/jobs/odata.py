"""OData services: delta feeds, V2 entity pages, and contained collections."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.documents import Json
from millrace.functions.odata import (
    ANNOTATION_PATTERN,
    CONTROL_FIELD_PREFIX,
    entity_fields,
    entity_json,
    extract_key_from_url,
)
from millrace.functions.scalars import whole_number
from millrace.functions.times import instant, slash_date
from millrace.instants import Instant
from millrace.operators import incremental
from millrace.operators.changes import DELETED
from millrace.operators.coercion import coerce_json
from millrace.operators.relations import PathLevel, join_ancestors
from millrace.operators.screening import RAW_TEXT, REJECT_REASON, fail_where
from millrace.operators.shaping import rename_to_snake_case
from millrace.plans.loads import load_records
from millrace.sinks.rules import Upsert
from millrace.sinks.store import Store
from millrace.sources.declared_types import TypeDeclaration, build_declared_schema
from millrace.sources.pages import (
    RECORD_ARRIVAL_COLUMNS,
    UNREADABLE_REASON,
    read_feed,
    project_records,
    unwrap_records,
)
from millrace.sources.tables import read_table

STOCK_KEYS = ("account", "plant", "item_no")
STOCK_TYPES = {
    "Plant": {"type": "Edm.String", "required": True},
    "ItemNo": {"type": "Edm.Int64", "required": True},
    "Name": "Edm.String",
    "Price": {"type": "Edm.Decimal", "precision": 18, "scale": 2},
    "InStock": "Edm.Boolean",
    "ModifiedAt": "Edm.DateTimeOffset",
}

# (Primary key, foreign key to the parent) per collection. Each is contained in the previous one.
COLLECTIONS = {
    "nation": (["n_nationkey"], []),
    "customer": (["c_custkey"], ["c_nationkey"]),
    "orders": (["o_orderkey"], ["o_custkey"]),
    "lineitem": ([], ["l_orderkey"]),
}


def odata_delta_sync(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Apply a delta feed of upserts and tombstones to the stock table in arrival order.

    A change with an incomplete key is quarantined, or in strict mode fails the run before commit.
    """
    store = Store.of_job(spark, warehouse, "odata_delta_sync")
    upsert_rule = Upsert(STOCK_KEYS, RECORD_ARRIVAL_COLUMNS)
    pages = read_feed(spark, source_dir, "odata_delta")
    stock = load_records(
        store,
        pages,
        lambda new_pages: parse_stock_changes(new_pages, strict),
        "stock",
        upsert_rule,
    )
    return stock.drop(*RECORD_ARRIVAL_COLUMNS)


def parse_stock_changes(pages: DataFrame, strict: bool = False) -> DataFrame:
    """Parse stock changes. Tombstones (``@removed``) take any missing keys from ``@odata.id``."""
    change = Json("record")
    is_delete = change["@removed"].exists()

    def extract_tombstone_key(key: str) -> Column:
        return F.when(
            is_delete, extract_key_from_url(change["@odata.id"].cast("string"), key)
        )

    columns = {
        "plant": F.coalesce(change["Plant"].text(), extract_tombstone_key("Plant")),
        "item_no": F.coalesce(
            change["ItemNo"].integer(), whole_number(extract_tombstone_key("ItemNo"))
        ),
        "name": change["Name"].text(),
        "price": change["Price"].decimal(),
        "in_stock": change["InStock"].boolean(),
        "modified_at": change["ModifiedAt"].timestamp(),
        DELETED: is_delete,
    }
    records = unwrap_records(pages, "value")
    changes = project_records(
        records,
        columns,
        ["plant", "item_no"],
        keep=[*RECORD_ARRIVAL_COLUMNS, "account"],
    )
    if not strict:
        return changes
    message = F.format_string("a change on page %d has %s", "page_id", REJECT_REASON)
    return fail_where(changes, F.col(REJECT_REASON) != UNREADABLE_REASON, message)


def odata_entity_load(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    feed: str = "odata_delta",
    declared_types: Mapping[str, TypeDeclaration] = STOCK_TYPES,
) -> DataFrame:
    """Append the entities of any entity set, deriving the schema solely from service metadata."""
    store = Store.of_job(spark, warehouse, "odata_entity_load")
    schema = build_declared_schema(declared_types)
    pages = read_feed(spark, source_dir, feed)
    entities = load_records(
        store, pages, lambda new_pages: parse_typed_entities(new_pages, schema), feed
    )
    return entities.drop("fetched_at")


def parse_typed_entities(pages: DataFrame, schema: StructType) -> DataFrame:
    """Parse entities into typed snake_case columns, dropping tombstones and annotations.

    ``undeclared`` lists properties missing from the schema; ``errors`` lists those that violate it.
    """
    entity = Json("record")
    undeclared = F.array_except(
        F.map_keys(entity_fields(entity, ANNOTATION_PATTERN)), F.lit(schema.names)
    )
    extra_columns = [
        *RECORD_ARRIVAL_COLUMNS,
        "account",
        REJECT_REASON,
        RAW_TEXT,
        F.sort_array(undeclared).alias("undeclared"),
    ]
    entities = unwrap_records(pages, "value").filter(~entity["@removed"].exists())
    return rename_to_snake_case(coerce_json(entities, schema, "record", extra_columns))


def hr_job_sync(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert the latest version of each employee's job records, without OData control fields."""
    store = Store.of_job(spark, warehouse, "hr_job_sync")
    upsert_rule = Upsert(
        ["user_id", "start_date"], ["last_modified", *RECORD_ARRIVAL_COLUMNS]
    )
    pages = read_feed(spark, source_dir, "hr_jobs")
    return load_records(store, pages, job_records, "jobs", upsert_rule).drop(
        *RECORD_ARRIVAL_COLUMNS, "entity_json"
    )


def job_records(pages: DataFrame) -> DataFrame:
    """Parse job records, with ``/Date(ms)/`` as ISO strings and entity JSON minus control fields."""
    job = Json("record")
    columns = {
        "user_id": job["userId"].text(),
        "start_date": slash_date(job["startDate"].text()),
        "last_modified": slash_date(job["lastModifiedDateTime"].text()),
        "hire_date": slash_date(job["hireDate"].text()),
        "job_title": job["jobTitle"].text(),
        "fte": job["fte"].double(),
        "division": job["divisionNav"]["name"].text(),
        "field_names": F.sort_array(
            F.map_keys(entity_fields(job, CONTROL_FIELD_PREFIX))
        ),
        "entity_json": entity_json(job, CONTROL_FIELD_PREFIX),
    }
    required_columns = ["user_id", "start_date", "last_modified"]
    return project_records(
        unwrap_records(pages, "d", "results"), columns, required_columns
    )


def odata_contained_path(
    spark: SparkSession,
    source_dir: str,
    path: str = "nation__customer__orders__lineitem",
    select: Collection[str] | None = ("l_linenumber", "l_partkey", "l_quantity"),
    exclude: Collection[str] = (),
) -> DataFrame:
    """Return the leaf rows of a containment path, with the key of every ancestor.

    ``select`` lists the leaf columns to return; ``None`` returns all of them.
    """
    levels = [
        PathLevel(name, read_table(spark, source_dir, name), *COLLECTIONS[name])
        for name in path.split("__")
    ]
    leaves = join_ancestors(levels, exclude)
    leaf_columns = levels[-1].rows.columns
    return leaves.select(
        *(name for name in leaves.columns if name not in leaf_columns),
        *(select or leaf_columns),
    )


def slice_by_ancestor(
    spark: SparkSession,
    source_dir: str,
    watermark: Instant = "1998-01-01T00:00:00Z",
    lookback_seconds: float = 3600,
) -> DataFrame:
    """Read line items incrementally by their order's date, since they have no cursor column."""
    orders = read_table(spark, source_dir, "orders").withColumnRenamed(
        "o_orderkey", "l_orderkey"
    )
    line_items = read_table(spark, source_dir, "lineitem")
    batch = incremental.slice_by_ancestor(
        orders,
        line_items.select("l_orderkey", "l_linenumber", "l_partkey"),
        keys=["l_orderkey"],
        cursor="o_orderdate",
        since=watermark,
        lookback=timedelta(seconds=lookback_seconds),
    )
    return batch.leaves.withColumn("next_watermark", instant(batch.next_watermark))
