"""Master data registers: subsurface records, a data catalog, and company officers."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.documents import Json
from millrace.functions.text import non_empty
from millrace.functions.times import epoch_millis, iso_timestamp
from millrace.functions.values import alias_columns, columns_by_kind
from millrace.operators.changes import earliest_per_key
from millrace.operators.relations import (
    EmptyWatchlistError,
    normalize_watchlist_key,
    watchlist,
)
from millrace.operators.screening import filter_valid_rows
from millrace.operators.shaping import add_ingestion_metadata
from millrace.plans.loads import load_records
from millrace.sinks.rules import Upsert
from millrace.sinks.store import Store
from millrace.sources.pages import (
    RECORD_ARRIVAL_COLUMNS,
    PAGE_ARRIVAL_COLUMNS,
    latest_readable_pages,
    read_feed,
    parse_readable_pages,
    project_records,
    unwrap_records,
)

logger = logging.getLogger(__name__)

REGISTER_URL = "https://register.example"
COMPANY_NUMBER_DIGITS = 8


def well_record_sync(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert the latest version of each subsurface record into the ``records/<entity>`` tables."""
    store = Store.of_job(spark, warehouse, "well_record_sync")
    upsert_rule = Upsert(["id"], ["modify_time", *RECORD_ARRIVAL_COLUMNS])
    pages = read_feed(spark, source_dir, "well_records")
    return load_records(
        store, pages, well_records, "records", upsert_rule, split_by="entity"
    ).select(
        "id",
        "entity",
        "version",
        "modify_time",
        "owners",
        "name",
        "top_depth",
        "data_json",
    )


def well_records(pages: DataFrame) -> DataFrame:
    """Parse the common envelope fields and entity-specific columns of each subsurface record."""
    record = Json("record")
    data = record["data"]
    sample = data["SampleAcquisition"]["SampleAcquisitionDetail"]
    columns_by_entity = {
        "Wellbore": {
            "name": data["FacilityName"].text(),
            "well_id": data["WellID"].text(),
        },
        "Reservoir": {
            "name": data["ReservoirName"].text(),
            "top_depth": data["DepthTopMD"].double(),
            "base_depth": data["DepthBaseMD"].double(),
        },
        "Sample": {
            "top_depth": sample["TopDepth"].double(),
            "base_depth": sample["BaseDepth"].double(),
            "wellbore_id": sample["WellboreID"].text(),
        },
    }
    kind = record["kind"].text()
    entity = F.coalesce(
        *(
            F.when(kind.contains(f"master-data--{name}"), name)
            for name in columns_by_entity
        )
    )
    modified = F.coalesce(
        non_empty(record["modifyTime"].rendered()), record["createTime"].text()
    )
    columns = {
        "id": record["id"].text(),
        "kind": kind,
        "version": record["version"].long(),
        "modify_time": iso_timestamp(F.col("modified")),
        "owners": record["acl"]["owners"].each(Json.text),
        **columns_by_kind(F.col("entity"), columns_by_entity),
        "data_json": F.coalesce(data.json(), F.lit("{}")),
    }
    records = unwrap_records(pages, "results").withColumns(
        {"entity": entity, "modified": modified}
    )
    return project_records(
        records,
        columns,
        ["id", "modify_time"],
        keep=[*RECORD_ARRIVAL_COLUMNS, "entity"],
    )


def catalog_attribute_sync(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert the latest version of each catalog attribute, storing all values as strings."""
    store = Store.of_job(spark, warehouse, "catalog_attribute_sync")
    upsert_rule = Upsert(["id"], ["last_modified", *RECORD_ARRIVAL_COLUMNS])
    pages = read_feed(spark, source_dir, "catalog_attributes")
    return load_records(
        store, pages, catalog_attributes, "attributes", upsert_rule
    ).drop(*RECORD_ARRIVAL_COLUMNS)


def catalog_attributes(pages: DataFrame) -> DataFrame:
    """Parse catalog attributes, keeping only the declared fields of the asset reference."""
    attribute = Json("record")
    columns = {
        "id": attribute["id"].text(),
        "last_modified": epoch_millis(attribute["lastModifiedOn"].integer()),
        "asset": attribute["asset"].texts(
            id="id", name="name", resource_type="resourceType"
        ),
        "value_text": attribute["value"].rendered(),
    }
    return project_records(
        unwrap_records(pages, "results"), columns, ["id", "last_modified"]
    )


def company_officer_snapshot(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    register_url: str = REGISTER_URL,
    strict: bool = False,
) -> DataFrame:
    """Overwrite ``officers`` with the officers of all companies on a manually entered watchlist.

    An empty watchlist leaves the table unchanged and logs an error, or raises in strict mode.
    """
    store = Store.of_job(spark, warehouse, "company_officer_snapshot")
    entries = unwrap_records(
        read_feed(spark, source_dir, "company_watchlist"), "company_numbers"
    )
    company_numbers = entries.select(Json("record").text().alias("resource"))
    pages = read_feed(spark, source_dir, "company_officers")
    try:
        watched_companies = watchlist(
            company_numbers, "resource", COMPANY_NUMBER_DIGITS
        )
    except EmptyWatchlistError:
        if strict:
            raise
        logger.error(
            "the company watchlist is empty; the stored officers are left as they are"
        )
        if "officers" not in store.tables:
            return company_officers(pages.limit(0), register_url)
    else:
        officers = company_officers(
            pages.join(watched_companies, "resource", "left_semi"), register_url
        )
        with store.transaction() as transaction:
            transaction.replace(
                "officers", add_ingestion_metadata(officers, "company_officer_snapshot")
            )
    return store.read("officers").drop("_ingested_at", "_ingested_by")


def company_officers(pages: DataFrame, register_url: str) -> DataFrame:
    """Parse each company's latest officer list, keying officers without a self link by position."""
    return _parse_officers(latest_readable_pages(pages, "items"), register_url)


def register_entries(pages: DataFrame) -> DataFrame:
    """Union parseable officer lists and watchlist rows, with the company number as ``resource``."""
    is_officer_list = F.col("feed") == "company_officers"
    common_columns = ["feed", "resource", *PAGE_ARRIVAL_COLUMNS]
    company_number = normalize_watchlist_key(
        Json("record").text(), COMPANY_NUMBER_DIGITS
    )
    watched_companies = filter_valid_rows(
        unwrap_records(pages.filter(~is_officer_list), "company_numbers")
    )
    watched_companies = (
        watched_companies.withColumn("resource", company_number)
        .select(common_columns)
        .dropna(subset="resource")
    )
    officer_lists = parse_readable_pages(pages.filter(is_officer_list), "items").select(
        *common_columns, "document"
    )
    return officer_lists.unionByName(watched_companies, allowMissingColumns=True)


def watched_officers(entries: DataFrame) -> DataFrame:
    """Return the officers of watchlisted companies from the latest :func:`register_entries`."""
    is_officer_list = F.col("feed") == "company_officers"
    officer_lists = entries.filter(is_officer_list).join(
        entries.filter(~is_officer_list), "resource", "left_semi"
    )
    return _parse_officers(officer_lists, REGISTER_URL)


def _parse_officers(officer_lists: DataFrame, register_url: str) -> DataFrame:
    officer = Json("record")
    records = officer_lists.select(
        F.col("resource").alias("company_number"),
        F.posexplode(Json("document")["items"].elements()).alias("position", "record"),
    )
    list_url = F.format_string(
        "%s/company/%s/officers", F.lit(register_url), "company_number"
    )
    self_url = non_empty(officer["links"]["self"].text())
    columns: dict[str, Column] = {
        "source_record_url": F.coalesce(
            self_url, F.concat_ws("#", list_url, "position")
        ),
        "source_api_url": list_url,
        "name": officer["name"].text(),
        "officer_role": officer["officer_role"].text(),
        "appointed_on": officer["appointed_on"].date(),
    }
    officers = records.select("company_number", "position", *alias_columns(columns))
    keys = ["company_number", "source_record_url"]
    return earliest_per_key(officers, keys, ["position"]).drop("position")
