"""Medical imaging: studies, series and instances from DICOM JSON search pages."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dicom import first_value, person_name, storage_path, tag_values
from millrace.functions.documents import Json
from millrace.functions.text import split_once
from millrace.functions.values import non_empty_list
from millrace.operators.partitioning import assign_weighted_bins
from millrace.operators.relations import fetch_by_ids
from millrace.operators.screening import RAW_TEXT, filter_valid_rows
from millrace.plans.loads import Parser, load_incremental, load_records
from millrace.sinks.rules import Upsert
from millrace.sinks.store import Store, Transaction
from millrace.sources.pages import (
    RECORD_ARRIVAL_COLUMNS,
    read_feed,
    project_records,
    unwrap_records,
)
from millrace.workspace import materialize

# DICOM tags of the attributes extracted as columns.
TAGS = {
    "sop_class_uid": "00080016",
    "sop_instance_uid": "00080018",
    "study_date": "00080020",
    "series_date": "00080021",
    "content_date": "00080023",
    "study_time": "00080030",
    "content_time": "00080033",
    "accession_number": "00080050",
    "modality": "00080060",
    "modalities": "00080061",
    "study_description": "00081030",
    "series_description": "0008103E",
    "patient_name": "00100010",
    "patient_id": "00100020",
    "body_part_examined": "00180015",
    "study_instance_uid": "0020000D",
    "series_instance_uid": "0020000E",
    "series_number": "00200011",
    "instance_number": "00200013",
    "series_count": "00201206",
    "instance_count": "00201208",
}
STUDY = "study_instance_uid"
SERIES = "series_instance_uid"
INSTANCE = "sop_instance_uid"
ENTRY_UPSERT = Upsert(["entry"], ["recency"])


def dicom_study_sync(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert imaging studies into the ``studies`` table."""
    store = Store.of_job(spark, warehouse, "dicom_study_sync")
    pages = read_feed(spark, source_dir, "dicom_studies")
    return load_records(
        store, pages, studies, "studies", _build_upsert_rule(STUDY)
    ).drop(*RECORD_ARRIVAL_COLUMNS, "account")


def studies(pages: DataFrame) -> DataFrame:
    """Parse study attributes from the pages, rejecting studies without a UID."""
    modalities = tag_values(Json("record"), TAGS["modalities"]).each(Json.text)
    columns = {
        **_read_attributes(
            Json.text,
            STUDY,
            "study_date",
            "study_time",
            "accession_number",
            "patient_id",
        ),
        **_read_attributes(person_name, "patient_name"),
        **_read_attributes(Json.text, "study_description"),
        "modalities": non_empty_list(modalities),
        **_read_attributes(Json.integer, "series_count", "instance_count"),
    }
    return _typed(pages, columns, STUDY)


def dicom_series_sync(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert imaging series, filling a missing study UID or date from the requested study."""
    return SERIES_LEVEL.sync(
        Store.of_job(spark, warehouse, "dicom_series_sync"), source_dir
    )


def dicom_instance_sync(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert image instances with all their tags; only path-safe UIDs get a storage path."""
    instances = INSTANCE_LEVEL.sync(
        Store.of_job(spark, warehouse, "dicom_instance_sync"), source_dir
    )
    return instances.drop("content_date", "content_time", "tags_json")


def weighted_study_bins(
    spark: SparkSession, source_dir: str, bins: int = 8
) -> DataFrame:
    """Assign studies to bins for parallel processing, balanced by series count."""
    weight = F.greatest(_get_attribute("series_count").integer(), F.lit(1))
    records = unwrap_records(read_feed(spark, source_dir, "dicom_studies"))
    by_study = records.groupBy(_get_attribute(STUDY).text().alias(STUDY))
    weights = materialize(
        by_study.agg(F.max(weight).alias("weight")).filter(F.isnotnull(STUDY))
    )
    return assign_weighted_bins(weights, [STUDY], "weight", bins)


def _get_attribute(name: str) -> Json:
    return first_value(Json("record"), TAGS[name])


def _read_attributes(
    converter: Callable[[Json], Column], *names: str
) -> dict[str, Column]:
    return {name: converter(_get_attribute(name)) for name in names}


def _typed(
    pages: DataFrame, columns: Mapping[str, Column], uid_column: str
) -> DataFrame:
    return project_records(
        unwrap_records(pages),
        columns,
        [uid_column],
        keep=[*RECORD_ARRIVAL_COLUMNS, "account"],
    )


def _build_upsert_rule(uid_column: str) -> Upsert:
    return Upsert([uid_column], ["study_date", *RECORD_ARRIVAL_COLUMNS])


def _parse_series(pages: DataFrame) -> DataFrame:
    columns = {
        **_read_attributes(Json.text, SERIES),
        STUDY: F.coalesce(_get_attribute(STUDY).text(), "resource"),
        **_read_attributes(Json.text, "study_date"),
        **_read_attributes(Json.integer, "series_number"),
        **_read_attributes(
            Json.text,
            "series_description",
            "modality",
            "body_part_examined",
            "series_date",
        ),
        "asked_study": F.col("resource"),
    }
    return _typed(pages, columns, SERIES)


def _parse_instances(pages: DataFrame) -> DataFrame:
    requested_uids = dict(zip([STUDY, SERIES], split_once(F.col("resource"), "/")))
    columns = {
        **_read_attributes(Json.text, INSTANCE),
        **{
            uid: F.coalesce(_get_attribute(uid).text(), requested_uids[uid])
            for uid in (SERIES, STUDY)
        },
        **_read_attributes(Json.text, "sop_class_uid"),
        **_read_attributes(Json.integer, "instance_number"),
        **_read_attributes(Json.text, "study_date", "content_date", "content_time"),
        "tags_json": Json("record").json(),
        "asked_study": requested_uids[STUDY],
    }
    file_path = storage_path(F.col(STUDY), F.col(SERIES), F.col(INSTANCE))
    return _typed(pages, columns, INSTANCE).withColumn("file_path", file_path)


@dataclass(frozen=True)
class ChildLevel:
    """A DICOM level below the study, where undated rows inherit the requested study's date.

    A study may arrive after its children, and its date determines which version of a child is the
    latest. Candidate versions are therefore stored with the study dates in the ``entries`` table.
    """

    name: str
    uid: str
    parse: Parser

    @property
    def feeds(self) -> tuple[str, str]:
        return "dicom_studies", f"dicom_{self.name}"

    def entries(self, pages: DataFrame) -> DataFrame:
        """Parse the pages into child records and study date rows, which have a null child UID."""
        study_pages, child_pages = (
            pages.filter(F.col("feed") == feed) for feed in self.feeds
        )
        valid_studies = filter_valid_rows(
            _typed(study_pages, _read_attributes(Json.text, STUDY, "study_date"), STUDY)
        )
        study_dates = valid_studies.withColumnRenamed(STUDY, "asked_study")
        entry_key = F.struct(
            self.uid, "asked_study", F.isnull("study_date").alias("is_undated")
        )
        rows = self.parse(child_pages).unionByName(
            study_dates, allowMissingColumns=True
        )
        return rows.withColumns(
            {
                "entry": entry_key,
                "recency": F.struct("study_date", *RECORD_ARRIVAL_COLUMNS),
            }
        )

    def current(self, entries: DataFrame) -> DataFrame:
        """Return the latest version of each child record."""
        children = self._dated(entries, self._dates(entries), "left")
        return (
            _build_upsert_rule(self.uid)
            .combine(children)
            .drop(*RECORD_ARRIVAL_COLUMNS, "account")
        )

    def sync(self, store: Store, source_dir: str) -> DataFrame:
        """Merge new pages and update the stored children of studies whose date advanced.

        A study's date never decreases, so rows with the updated date take precedence in the merge.
        """

        def write_batch(new_pages: DataFrame, transaction: Transaction) -> None:
            new_entries = transaction.set_aside(
                transaction.cached(self.entries(new_pages)),
                [*RECORD_ARRIVAL_COLUMNS, RAW_TEXT],
            )
            new_dates = materialize(self._dates(new_entries))
            changes = self._dated(new_entries, new_dates, "left")
            if (stored_entries := store.read_if_present("entries")) is not None:
                stored_dates = materialize(
                    self._dates(
                        fetch_by_ids(stored_entries, new_entries.select("asked_study"))
                    )
                )
                changed_dates = materialize(new_dates.subtract(stored_dates))
                changes = changes.union(self._dated(new_entries, stored_dates, "inner"))
                changes = changes.union(
                    self._dated(
                        stored_entries.select(new_entries.columns),
                        changed_dates,
                        "inner",
                    )
                )
            is_needed_for_backfill = F.isnull(self.uid) | F.isnull("study_date")
            transaction.merge(
                "entries", new_entries.filter(is_needed_for_backfill), ENTRY_UPSERT
            )
            transaction.merge(self.name, changes, _build_upsert_rule(self.uid))

        load_incremental(
            store, read_feed(store.spark, source_dir, *self.feeds), write_batch
        )
        return store.read(self.name).drop(*RECORD_ARRIVAL_COLUMNS, "account")

    def _dates(self, entries: DataFrame) -> DataFrame:
        by_study = entries.filter(F.isnull(self.uid)).groupBy("asked_study")
        return by_study.agg(F.max("study_date").alias("inherited"))

    def _dated(self, entries: DataFrame, study_dates: DataFrame, how: str) -> DataFrame:
        children = entries.filter(F.isnotnull(self.uid)).join(
            study_dates, "asked_study", how
        )
        dated_children = children.withColumn(
            "study_date", F.coalesce("study_date", "inherited")
        )
        return dated_children.drop("entry", "asked_study", "inherited", "recency")


SERIES_LEVEL = ChildLevel("series", SERIES, _parse_series)
INSTANCE_LEVEL = ChildLevel("instances", INSTANCE, _parse_instances)
