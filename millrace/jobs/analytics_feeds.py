"""Ingest analytics exports and reports: JSON Lines, CSV, header/value rows and matrices."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.documents import Json, parse_document
from millrace.functions.scalars import to_decimal, to_double, whole_number
from millrace.functions.text import strip
from millrace.functions.times import (
    dashed_date,
    from_epoch_seconds,
    parse_space_separated_timestamp,
)
from millrace.functions.values import struct_of
from millrace.operators.screening import REJECT_REASON, reject_where
from millrace.plans.loads import load_records
from millrace.sinks.rules import Upsert
from millrace.sinks.store import Store
from millrace.sources.files import parse_csv_reports
from millrace.sources.pages import (
    RECORD_ARRIVAL_COLUMNS,
    explode_nested,
    explode_records,
    read_feed,
    project_records,
)

STANDARD_PROPERTIES = (
    "time",
    "distinct_id",
    "$browser",
    "$os",
    "$city",
    "$screen_width",
)
INSTALL_LABELS = ("event_name", "media_source", "campaign", "country_code")

# Map output columns to the report's dimension and metric names. Metrics also specify a data type.
WEB_DIMENSIONS = {"report_date": "date", "country": "country"}
WEB_METRICS = {
    "sessions": ("sessions", "bigint"),
    "bounce_rate": ("bounceRate", "double"),
    "total_revenue": ("totalRevenue", "double"),
}
_DATE_DIMENSIONS = ("date", "firstSessionDate")

CHART_POINT_UPSERT = Upsert(
    ["chart", "day", "segment"], [*RECORD_ARRIVAL_COLUMNS, "day_no"]
)


def event_lines_sync(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert JSON Lines events by insert ID. A malformed line does not invalidate its page."""
    store = Store.of_job(spark, warehouse, "event_lines_sync")
    upsert_rule = Upsert(["insert_id"], ["event_time", *RECORD_ARRIVAL_COLUMNS])
    pages = read_feed(spark, source_dir, "event_lines")
    return load_records(store, pages, exported_events, "events", upsert_rule).drop(
        *RECORD_ARRIVAL_COLUMNS
    )


def exported_events(pages: DataFrame) -> DataFrame:
    """Parse events into standard property columns and a ``custom_properties`` map for the rest."""
    lines = explode_records(pages, F.split("body", "\n")).withColumnRenamed(
        "record", "line"
    )
    parsed = lines.filter(
        F.isnotnull(REJECT_REASON) | (strip(F.col("line")) != "")
    ).withColumn("record", parse_document(F.col("line")))
    event = Json("record")
    properties = event["properties"]
    custom_properties = F.map_filter(
        properties.members(), lambda key, _: ~key.isin(*STANDARD_PROPERTIES)
    )
    columns = {
        "insert_id": properties["$insert_id"].text(),
        "event": event["event"].text(),
        "event_time": from_epoch_seconds(properties["time"].decimal(18, 6)),
        "distinct_id": properties["distinct_id"].text(),
        "browser": properties["$browser"].text(),
        "os": properties["$os"].text(),
        "city": properties["$city"].text(),
        "screen_width": properties["$screen_width"].long(),
        "custom_properties": F.transform_values(
            custom_properties, lambda _, value: Json(value).rendered()
        ),
    }
    events = reject_where(parsed, ~event.is_object(), "line is no JSON object")
    return project_records(
        events, columns, ["insert_id", "event_time"], raw=F.col("line")
    )


def install_report_sync(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert overlapping CSV attribution reports by install ID and event time. Headers may vary."""
    store = Store.of_job(spark, warehouse, "install_report_sync")
    upsert_rule = Upsert(["install_id", "event_time"], RECORD_ARRIVAL_COLUMNS)
    pages = read_feed(spark, source_dir, "install_csv")
    return load_records(store, pages, reported_installs, "installs", upsert_rule).drop(
        *RECORD_ARRIVAL_COLUMNS
    )


def reported_installs(pages: DataFrame) -> DataFrame:
    """Parse CSV install reports, matching columns by header name. Missing columns are null."""
    headers = ["install_id", "event_time", "event_revenue", *INSTALL_LABELS]
    records = parse_csv_reports(pages, headers)
    cells = F.col("cells")
    columns = {
        "install_id": cells["install_id"],
        "event_time": parse_space_separated_timestamp(cells["event_time"]),
        "app_id": F.col("resource"),
        **{name: cells[name] for name in INSTALL_LABELS},
        "event_revenue": to_decimal(cells["event_revenue"]),
    }
    return project_records(
        records, columns, ["install_id", "event_time"], raw=F.col("record")
    )


def web_report_sync(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    dimensions: Mapping[str, str] = WEB_DIMENSIONS,
    metrics: Mapping[str, tuple[str, str]] = WEB_METRICS,
) -> DataFrame:
    """Upsert typed web analytics report rows. A restated day overwrites its earlier metrics."""
    store = Store.of_job(spark, warehouse, "web_report_sync")
    upsert_rule = Upsert(["property_id", *dimensions], RECORD_ARRIVAL_COLUMNS)
    return load_records(
        store,
        read_feed(spark, source_dir, "web_report"),
        lambda pages: report_rows(pages, dimensions, metrics),
        "report",
        upsert_rule,
    ).drop(*RECORD_ARRIVAL_COLUMNS)


def report_rows(
    pages: DataFrame,
    dimensions: Mapping[str, str] = WEB_DIMENSIONS,
    metrics: Mapping[str, tuple[str, str]] = WEB_METRICS,
) -> DataFrame:
    """Parse report rows, matching values to their page's headers by position."""
    report, row = Json("document"), Json("record")
    headers = struct_of(
        **{
            key: _header(report["dimensionHeaders"], name)
            for key, name in dimensions.items()
        },
        **{
            key: _header(report["metricHeaders"], name)
            for key, (name, _) in metrics.items()
        },
    )
    parsed = pages.withColumn("document", parse_document(F.col("body")))
    rows = explode_records(
        parsed.withColumn("headers", headers), report["rows"].elements()
    )

    def get_value(array_field: str, column: str) -> Column:
        position = F.col("headers")[column]["position"]
        return Json(F.get(row[array_field].elements(), position))["value"].text()

    columns = {"property_id": F.col("resource")}
    for column, name in dimensions.items():
        raw_value = get_value("dimensionValues", column)
        columns[column] = (
            dashed_date(raw_value) if name in _DATE_DIMENSIONS else raw_value
        )
    for column, (_, data_type) in metrics.items():
        raw_value = F.col("texts")[column]
        is_integer = F.col("headers")[column]["type"] == "TYPE_INTEGER"
        columns[column] = F.when(
            is_integer, whole_number(raw_value).try_cast(data_type)
        ).otherwise(to_double(raw_value).try_cast(data_type))
    raw_metrics = struct_of(
        **{column: get_value("metricValues", column) for column in metrics}
    )
    return project_records(
        rows.withColumn("texts", raw_metrics), columns, list(dimensions)
    )


def dashboard_series_sync(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Unpivot dashboard matrices and upsert the latest row per chart, day and segment."""
    store = Store.of_job(spark, warehouse, "dashboard_series_sync")
    pages = read_feed(spark, source_dir, "user_series")
    points = load_records(store, pages, series_points, "series", CHART_POINT_UPSERT)
    return points.drop(*CHART_POINT_UPSERT.order)


def series_points(pages: DataFrame) -> DataFrame:
    """Explode series, mapping ``series[i][j]`` to day ``xValues[j]``, segment ``seriesMeta[i]``."""
    data = Json("document")["data"]
    axes = {
        "days": data["xValues"].each(Json.text),
        "labels": data["seriesMeta"].each(
            lambda label: F.when(label.is_text(), label.text())
        ),
    }
    parsed = pages.withColumn("document", parse_document(F.col("body"))).withColumns(
        axes
    )
    series = explode_records(
        parsed, F.when(F.isnotnull("days"), data["series"].elements())
    )
    daily_points = F.transform(
        Json("record").elements(),
        lambda count, index: struct_of(
            day=F.get("days", index), user_count=Json(count).integer()
        ),
    )
    valid_points = F.filter(daily_points, lambda point: point["day"].isNotNull())
    points = explode_nested(series, valid_points, "day_no", "point")
    columns = {
        "chart": F.col("resource"),
        "day": F.col("point.day"),
        "segment": F.coalesce(F.get("labels", F.col("position")), F.lit("Totals")),
        "user_count": F.col("point.user_count"),
    }
    return project_records(points, columns, keep=[*RECORD_ARRIVAL_COLUMNS, "day_no"])


def _header(headers: Json, name: str) -> Column:
    """Return the last header matching ``name``, with its position and declared type."""
    indexed_headers = F.transform(
        headers.cast("array<struct<name: string, type: string>>"),
        lambda header, position: header.withField("position", position),
    )
    return F.try_element_at(
        F.filter(indexed_headers, lambda header: header["name"] == name), F.lit(-1)
    )
