"""Schemas and a reader for the raw tables landed by extractors.

Each table is stored at ``<source_dir>/<name>.parquet``, either as a single file or as a directory
that receives new files over time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.session import allow_duplicate_json_keys

SCHEMAS = {
    "api_pages": """
        page_id bigint, feed string, account string, resource string, run_started_at timestamp,
        fetched_at timestamp, body string""",
    "app_events": """
        uuid string, event_type string, event_time timestamp, server_upload_time timestamp,
        person_id bigint, user_id string, app string, platform string, country string, dma string,
        library string, paying boolean, revenue double, event_properties string""",
    "chat_channels": """
        channel_id string, team_id string, team_name string, display_name string,
        membership_type string, is_archived boolean, created_at timestamp""",
    "chat_messages": """
        delivery_id bigint, message_id bigint, reply_to_id bigint, team_id string,
        channel_id string, created_at timestamp, last_modified_at timestamp, removed boolean,
        sender struct<id: string, display_name: string>, subject string,
        body struct<content_type: string, content: string>, importance string,
        fetched_at timestamp""",
    "crm_records": """
        delivery_id bigint, object_type string, record_id bigint, created_at timestamp,
        updated_at timestamp, archived boolean, archived_at timestamp,
        properties map<string, string>, associations string, fetched_at timestamp""",
    "customer": """
        c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string""",
    "event_frames": """
        webid string, name string, template_name string, start_time timestamp, end_time timestamp,
        primary_element_webid string, referenced_element_webids array<string>,
        attributes map<string, string>""",
    "fhir_bundles": """
        bundle_id bigint, resource_type string, since timestamp, fetched_at timestamp,
        body string""",
    "hl7_files": """
        file_name string, payload string, is_base64 boolean, create_time timestamp,
        send_time timestamp""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string,
        l_linestatus string, l_shipdate timestamp""",
    "member_snapshots": """
        member_id string, snapshot_at timestamp, team_id string, user_id string,
        display_name string, email string, roles array<string>""",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp, o_orderpriority string""",
    "plant_elements": """
        webid string, parent_webid string, kind string, name string, template_name string,
        descriptor string, engineering_units string, category_names array<string>,
        links map<string, string>""",
    "sensor_values": """
        reading_id bigint, tag_webid string, ts timestamp, value double, state_name string,
        good boolean, questionable boolean, substituted boolean, annotated boolean, units string,
        received_at timestamp""",
    "shop_orders": """
        delivery_id bigint, order_id bigint, shop string, created_at string, updated_at string,
        financial_status string, fulfillment_status string, currency string, total_price string,
        note string,
        customer struct<id: bigint, email: string, first_name: string, last_name: string>,
        line_items array<struct<id: bigint, sku: string, quantity: bigint, price: string>>,
        refunds array<struct<id: bigint, created_at: string, note: string, restock: boolean>>,
        fulfillments
            array<struct<id: bigint, updated_at: string, status: string, tracking_number: string>>,
        fetched_at timestamp""",
}

# Tables that jobs parse in full. Excludes api_pages, where a job parses one feed of unknown size.
DOCUMENT_TABLES = ("fhir_bundles", "hl7_files")


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir}/{table}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a landed table with its declared schema, to avoid opening files for schema inference."""
    allow_duplicate_json_keys(spark)
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(source_dir, table))
