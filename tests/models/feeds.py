"""Reference implementations of the jobs that read API pages."""

from __future__ import annotations

import csv
import io
import re
from collections import Counter

from tests.helpers import landed
from tests.models import values as v
from tests.models.values import get_path, get_list, text, top_row_per_key


def _load_pages(folder, feed):
    pages = [page for page in landed(folder, "api_pages") if page["feed"] == feed]
    return sorted(pages, key=lambda page: (page["fetched_at"], page["page_id"]))


def _load_valid_pages(folder, feed, *path):
    parsed = [(page, v.parse(page["body"])) for page in _load_pages(folder, feed)]
    return [
        (page, body) for page, body in parsed if isinstance(get_path(body, *path), list)
    ]


def _records(folder, feed, *path):
    for page, body in _load_valid_pages(folder, feed, *path):
        for position, record in enumerate(get_path(body, *path)):
            yield page, (page["fetched_at"], page["page_id"], position), record


def _get_latest_bodies(folder, feed, *path):
    return {
        page["resource"]: body for page, body in _load_valid_pages(folder, feed, *path)
    }


def catalog_attribute_sync(folder):
    def iter_versions():
        for _, arrival, record in _records(folder, "catalog_attributes", "results"):
            asset = v.members(record, "asset")
            asset_fields = {"id": "id", "name": "name", "resource_type": "resourceType"}
            modified_at = v.from_epoch(
                milliseconds=v.integer(get_path(record, "lastModifiedOn"))
            )
            yield (modified_at, *arrival), {
                "id": text(record, "id"),
                "last_modified": modified_at,
                "asset": (
                    {name: text(asset, key) for name, key in asset_fields.items()}
                    if asset
                    else None
                ),
                "value_text": v.rendered(get_path(record, "value")),
            }

    return top_row_per_key(iter_versions(), "id")


def commit_history_load(folder):
    for page, arrival, record in _records(folder, "commits"):
        owner, separator, name = page["resource"].partition("/")
        yield {
            "page_id": page["page_id"],
            "position": arrival[2],
            "sha": text(record, "sha"),
            "repository_owner": owner,
            "repository_name": name if separator else None,
            "message": text(record, "commit", "message"),
            "author_name": text(record, "commit", "author", "name"),
            "author_email": text(record, "commit", "author", "email"),
            "author_date": v.instant(record, "commit", "author", "date"),
            "committer_date": v.instant(record, "commit", "committer", "date"),
            "author_login": text(record, "author", "login"),
        }


def company_officer_snapshot(folder):
    entries = _records(folder, "company_watchlist", "company_numbers")
    raw_numbers = {(text(entry) or "").strip() for _, _, entry in entries} - {""}
    watchlist = {
        number.zfill(8) if number.isdigit() else number for number in raw_numbers
    }
    for number, body in _get_latest_bodies(folder, "company_officers", "items").items():
        api_url = f"https://register.example/company/{number}/officers"
        seen_urls = set()
        for position, officer in enumerate(
            body["items"] if number in watchlist else []
        ):
            record_url = text(officer, "links", "self") or f"{api_url}#{position}"
            if record_url not in seen_urls:
                seen_urls.add(record_url)
                yield {
                    "company_number": number,
                    "source_record_url": record_url,
                    "source_api_url": api_url,
                    "name": text(officer, "name"),
                    "officer_role": text(officer, "officer_role"),
                    "appointed_on": v.day(officer, "appointed_on"),
                }


def dashboard_series_sync(folder):
    counts = {}
    for page, body in _load_valid_pages(folder, "user_series", "data", "series"):
        for series_index, series in enumerate(body["data"]["series"]):
            label = get_path(body, "data", "seriesMeta", series_index)
            segment = label if isinstance(label, str) else "Totals"
            for day, count in zip(get_list(body, "data", "xValues"), get_list(series)):
                counts[page["resource"], text(day), segment] = v.integer(count)
    for (chart, day, segment), count in counts.items():
        if day is not None:
            yield {"chart": chart, "day": day, "segment": segment, "user_count": count}


def _get_tag_value(dataset, tag):
    return get_path(
        get_path(dataset, tag) or get_path(dataset, tag.lower()), "Value", 0
    )


def _rank_by_study_date(row, arrival):
    return (row["study_date"] is not None, row["study_date"] or "", *arrival), row


def _get_study_dates(folder):
    return {
        row["study_instance_uid"]: row["study_date"] for row in dicom_study_sync(folder)
    }


def dicom_study_sync(folder):
    def iter_versions():
        for _, arrival, study in _records(folder, "dicom_studies"):
            name = _get_tag_value(study, "00100010")
            name_groups = [
                text(name, group) or None
                for group in ("Alphabetic", "Ideographic", "Phonetic")
            ]
            row = {
                "study_instance_uid": text(_get_tag_value(study, "0020000D")),
                "study_date": text(_get_tag_value(study, "00080020")),
                "study_time": text(_get_tag_value(study, "00080030")),
                "accession_number": text(_get_tag_value(study, "00080050")),
                "patient_id": text(_get_tag_value(study, "00100020")),
                "patient_name": v.coalesce(*name_groups, text(name)),
                "study_description": text(_get_tag_value(study, "00081030")),
                "modalities": v.texts(study, "00080061", "Value") or None,
                "series_count": v.integer(_get_tag_value(study, "00201206")),
                "instance_count": v.integer(_get_tag_value(study, "00201208")),
            }
            yield _rank_by_study_date(row, arrival)

    return top_row_per_key(iter_versions(), "study_instance_uid")


def dicom_series_sync(folder):
    def iter_versions():
        study_dates = _get_study_dates(folder)
        for page, arrival, series in _records(folder, "dicom_series"):
            study_uid = page["resource"]
            row = {
                "series_instance_uid": text(_get_tag_value(series, "0020000E")),
                "study_instance_uid": v.coalesce(
                    text(_get_tag_value(series, "0020000D")), study_uid
                ),
                "study_date": v.coalesce(
                    text(_get_tag_value(series, "00080020")), study_dates.get(study_uid)
                ),
                "series_number": v.integer(_get_tag_value(series, "00200011")),
                "series_description": text(_get_tag_value(series, "0008103E")),
                "modality": text(_get_tag_value(series, "00080060")),
                "body_part_examined": text(_get_tag_value(series, "00180015")),
                "series_date": text(_get_tag_value(series, "00080021")),
            }
            yield _rank_by_study_date(row, arrival)

    return top_row_per_key(iter_versions(), "series_instance_uid")


def dicom_instance_sync(folder):
    def iter_versions():
        study_dates = _get_study_dates(folder)
        for page, arrival, instance in _records(folder, "dicom_instances"):
            study_uid, series_uid = [*page["resource"].split("/", 1), None][:2]
            uids = {
                "study_instance_uid": v.coalesce(
                    text(_get_tag_value(instance, "0020000D")), study_uid
                ),
                "series_instance_uid": v.coalesce(
                    text(_get_tag_value(instance, "0020000E")), series_uid
                ),
                "sop_instance_uid": text(_get_tag_value(instance, "00080018")),
            }
            is_path_safe = all(
                u and not u.strip("0123456789.") and ".." not in u
                for u in uids.values()
            )
            row = uids | {
                "sop_class_uid": text(_get_tag_value(instance, "00080016")),
                "instance_number": v.integer(_get_tag_value(instance, "00200013")),
                "study_date": v.coalesce(
                    text(_get_tag_value(instance, "00080020")),
                    study_dates.get(study_uid),
                ),
                "file_path": "/".join(uids.values()) + ".dcm" if is_path_safe else None,
            }
            yield _rank_by_study_date(row, arrival)

    return top_row_per_key(iter_versions(), "sop_instance_uid")


def study_weights(folder) -> dict[str, int]:
    weights = {}
    for _, _, study in _records(folder, "dicom_studies"):
        if (uid := text(_get_tag_value(study, "0020000D"))) is not None:
            weights[uid] = max(
                weights.get(uid, 1), v.integer(_get_tag_value(study, "00201206")) or 1
            )
    return weights


def event_lines_sync(folder):
    def iter_versions():
        for arrival, page in enumerate(_load_pages(folder, "event_lines")):
            for line_no, event in enumerate(
                map(v.parse, (page["body"] or "").split("\n"))
            ):
                properties = dict(v.members(event, "properties"))
                event_time = v.from_epoch(
                    seconds=v.double(properties.pop("time", None))
                )
                yield (event_time, arrival, line_no), {
                    "insert_id": text(properties, "$insert_id"),
                    "event": text(event, "event"),
                    "event_time": event_time,
                    "distinct_id": text(properties.pop("distinct_id", None)),
                    "browser": text(properties.pop("$browser", None)),
                    "os": text(properties.pop("$os", None)),
                    "city": text(properties.pop("$city", None)),
                    "screen_width": v.long(properties.pop("$screen_width", None)),
                    "custom_properties": {
                        key: v.rendered(value) for key, value in properties.items()
                    },
                }

    return top_row_per_key(iter_versions(), "insert_id")


def hr_job_sync(folder):
    def normalize_odata_date(record, key):
        raw_value = text(record, key)
        match = re.fullmatch(r"/Date\((-?\d+)([+-]\d{4})?\)/", raw_value or "")
        timestamp = match and v.from_epoch(seconds=int(match[1]) // 1000)
        return timestamp.isoformat().replace("+00:00", "Z") if timestamp else raw_value

    def iter_versions():
        for _, arrival, job in _records(folder, "hr_jobs", "d", "results"):
            fields = v.members(job)
            yield (normalize_odata_date(job, "lastModifiedDateTime"), *arrival), {
                "user_id": text(job, "userId"),
                "start_date": normalize_odata_date(job, "startDate"),
                "last_modified": normalize_odata_date(job, "lastModifiedDateTime"),
                "hire_date": normalize_odata_date(job, "hireDate"),
                "job_title": text(job, "jobTitle"),
                "fte": v.double(job, "fte"),
                "division": text(job, "divisionNav", "name"),
                "field_names": [
                    key
                    for key in sorted(fields)
                    if not key.startswith("__")
                    and "__deferred" not in v.members(fields, key)
                ],
            }

    return top_row_per_key(iter_versions(), "user_id", "start_date")


def install_report_sync(folder):
    def iter_versions():
        for arrival, page in enumerate(_load_pages(folder, "install_csv")):
            body = io.StringIO((page["body"] or "").removeprefix("\ufeff"), newline="")
            header, *rows = [row for row in csv.reader(body) if row] or [[]]
            column_names = [name.lower().replace(" ", "_") for name in header]
            for position, row in enumerate(rows):
                cells = {name: cell or None for name, cell in zip(column_names, row)}
                string_columns = (
                    "install_id",
                    "event_name",
                    "media_source",
                    "campaign",
                    "country_code",
                )
                yield (arrival, position), {
                    **{name: cells.get(name) for name in string_columns},
                    "event_time": v.formatted(
                        cells.get("event_time"), "%Y-%m-%d %H:%M:%S"
                    ),
                    "app_id": page["resource"],
                    "event_revenue": v.money(cells, "event_revenue"),
                }

    return top_row_per_key(iter_versions(), "install_id", "event_time")


def mailbox_history_sync(folder):
    def build_row(page, message, history_id, is_deleted):
        details = {} if is_deleted else message
        return {
            "mailbox": page["resource"],
            "message_id": text(message, "id"),
            "deleted": is_deleted,
            "history_id": history_id,
            "thread_id": text(message, "threadId"),
            "label_ids": v.texts(details, "labelIds"),
            "snippet": text(details, "snippet"),
            "internal_date": v.from_epoch(milliseconds=v.long(details, "internalDate")),
        }

    def iter_changes():
        added_keys = set()
        for page, arrival, entry in _records(folder, "mail_history", "history"):
            for item in get_list(entry, "messagesAdded"):
                added_keys.add((page["resource"], text(item, "message", "id")))
            for item in get_list(entry, "messagesDeleted"):
                history_id = v.long(entry, "id")
                rank = (True, history_id is not None, -(history_id or 0), *arrival)
                yield rank, build_row(page, get_path(item, "message"), history_id, True)
        for page, arrival, message in _records(folder, "mail_messages", "messages"):
            if (page["resource"], text(message, "id")) in added_keys:
                history_id = v.long(message, "historyId")
                rank = (False, history_id is not None, history_id or 0, *arrival)
                yield rank, build_row(page, message, history_id, False)

    return top_row_per_key(iter_changes(), "mailbox", "message_id")


def odata_delta_sync(folder):
    plant_pattern = r"Plant='(?P<plant>(?:[^']|'')*)'"
    item_pattern = r"ItemNo=(?P<item>-?\d+)"
    id_patterns = [
        rf"Stock\({plant_pattern},{item_pattern}\)$",
        rf"Stock\({item_pattern},{plant_pattern}\)$",
    ]

    def iter_changes():
        for page, arrival, change in _records(folder, "odata_delta", "value"):
            is_removed = "@removed" in v.members(change)
            keys = {}
            for pattern in id_patterns if is_removed else []:
                if match := re.search(pattern, text(change, "@odata.id") or ""):
                    keys = {
                        "plant": match["plant"].replace("''", "'"),
                        "item": int(match["item"]),
                    }
            yield arrival, {
                "account": page["account"],
                "plant": v.coalesce(text(change, "Plant"), keys.get("plant")),
                "item_no": v.coalesce(
                    v.integer(get_path(change, "ItemNo")), keys.get("item")
                ),
                "name": text(change, "Name"),
                "price": v.money(change, "Price"),
                "in_stock": v.boolean(change, "InStock"),
                "modified_at": v.instant(change, "ModifiedAt"),
                "removed": is_removed,
            }

    return [
        r
        for r in top_row_per_key(iter_changes(), "account", "plant", "item_no")
        if not r.pop("removed")
    ]


def odata_entity_load(folder):
    for page, arrival, entity in _records(folder, "odata_delta", "value"):
        raw_fields = v.members(entity)
        if "@removed" in raw_fields:
            continue
        in_stock = text(entity, "InStock")
        modified_at = get_path(entity, "ModifiedAt")
        epoch_seconds = (
            v.double(modified_at) if isinstance(modified_at, v.JsonNumber) else None
        )
        typed_fields = {
            "Plant": text(entity, "Plant"),
            "ItemNo": v.long(entity, "ItemNo"),
            "Name": text(entity, "Name"),
            "Price": v.money(entity, "Price"),
            "InStock": (
                None
                if in_stock is None
                else in_stock.lower() not in ("", *v.FALSE_STRINGS)
            ),
            "ModifiedAt": v.instant(modified_at) or v.from_epoch(seconds=epoch_seconds),
        }
        expected_keys = {
            "Plant",
            "ItemNo",
            *(key for key in typed_fields if raw_fields.get(key) is not None),
        }
        errors = sorted(key for key in expected_keys if typed_fields[key] is None)
        undeclared = sorted(
            key for key in raw_fields if key not in typed_fields and "@" not in key
        )
        yield {
            "page_id": page["page_id"],
            "position": arrival[2],
            "account": page["account"],
            **{_to_snake_case(key): value for key, value in typed_fields.items()},
            "undeclared": undeclared if isinstance(entity, dict) else None,
            "errors": errors if isinstance(entity, dict) else ["record"],
        }


def sheet_values_snapshot(folder):
    def format_cell(cell):
        return str(cell) if isinstance(cell, bool) else text(cell) or ""

    for sheet_id, body in _get_latest_bodies(folder, "sheet_grid", "values").items():
        column_positions = {
            "_".join(re.findall("[A-Za-z0-9]+", format_cell(header)))
            or f"_col{position}": position
            for position, header in enumerate(get_list(body, "values", 0))
        }
        for index, row in enumerate(body["values"][1:], 2):
            for name, position in column_positions.items():
                value = format_cell(get_path(row, position))
                yield {
                    "sheet_id": sheet_id,
                    "row_index": index,
                    "column_name": name,
                    "value": value,
                }


def _get_response_field(response, key):
    nested_value = get_path(response, "values", key)
    fallback = (
        get_path(nested_value, "textEntry")
        if isinstance(nested_value, dict)
        else nested_value
    )
    return v.coalesce(get_path(response, key), fallback)


def _get_response_id(response):
    return v.coalesce(
        text(_get_response_field(response, "responseId")),
        text(_get_response_field(response, "_recordId")),
    )


def _to_snake_case(key):
    chars = []
    for prev_char, char, next_char in zip(" " + key, key, key[1:] + " "):
        starts_word = (
            prev_char.islower()
            or prev_char.isdigit()
            or (chars and next_char.islower())
        )
        chars.append("_" + char if char.isupper() and starts_word else char)
    return "".join(chars).lower()


def survey_response_load(folder):
    metadata_keys = ("responseId", "recordedDate", "progress", "finished", "_recordId")
    for page, arrival, response in _records(folder, "survey_responses", "responses"):
        answers = [
            {
                "question": _to_snake_case(key),
                "choice_id": text(value, "choiceId"),
                "choice_text": text(value, "choiceText"),
                "text_entry": v.coalesce(text(value, "textEntry"), text(value)),
            }
            for key, value in v.members(response, "values").items()
            if key not in metadata_keys
        ]
        yield {
            "page_id": page["page_id"],
            "position": arrival[2],
            "survey_id": page["resource"],
            "response_id": _get_response_id(response),
            "recorded_date": v.instant(_get_response_field(response, "recordedDate")),
            "progress": v.long(_get_response_field(response, "progress")),
            "finished": v.parse_boolean_or_digit(
                _get_response_field(response, "finished")
            ),
            "answers": sorted(answers, key=lambda answer: answer["question"]) or None,
        }


def survey_answer_rollups(folder):
    responses = _records(folder, "survey_responses", "responses")
    latest_responses = {
        (page["resource"], _get_response_id(record)): record
        for page, _, record in responses
    }
    choice_counts = Counter(
        (survey_id, question_id, text(value, "choiceId"))
        for (survey_id, response_id), response in latest_responses.items()
        for question_id, value in v.members(response, "values").items()
        if response_id is not None and text(value, "choiceId") is not None
    )
    question_totals = Counter(choice_key[:2] for choice_key in choice_counts.elements())
    for choice_key, count in choice_counts.items():
        keys = dict(zip(("survey_id", "question_id", "choice_id"), choice_key))
        yield keys | {
            "answer_count": count,
            "percentage": 100 * count / question_totals[choice_key[:2]],
        }


def survey_question_snapshot(folder):
    for survey_id, body in _get_latest_bodies(
        folder, "survey_details", "pages"
    ).items():
        for page_no, page in enumerate(body["pages"]):
            for question_no, question in enumerate(get_list(page, "questions")):
                required = v.members(question, "required")
                choices = get_path(question, "answers", "choices")
                labels = [text(choice, "text") for choice in get_list(choices)]
                yield {
                    "survey_id": survey_id,
                    "page_no": page_no,
                    "question_no": question_no,
                    "survey_page_id": text(page, "id"),
                    "question_id": text(question, "id"),
                    "family": text(question, "family"),
                    "heading": text(question, "headings", 0, "heading"),
                    "required": {"type": text(required, "type")} if required else None,
                    "choices": labels if isinstance(choices, list) else None,
                }


def comment_versions(folder):
    for _, arrival, event in _records(folder, "ticket_events", "ticket_events"):
        for position, child in enumerate(get_list(event, "child_events")):
            if get_path(child, "event_type") == "Comment":
                comment = event | child
                yield (v.instant(comment, "updated_at"), *arrival, position), {
                    "id": v.long(comment, "id"),
                    "ticket_id": v.long(comment, "ticket_id"),
                    "created_at": v.instant(comment, "created_at"),
                    "updated_at": v.instant(comment, "updated_at"),
                    "body": text(child, "body"),
                    "is_public": v.boolean(child, "public"),
                }


def ticket_comment_sync(folder):
    return top_row_per_key(comment_versions(folder), "id")


def timesheet_load(folder):
    for page, arrival, entry in _records(folder, "timetrack", "data"):
        for record_no, record in enumerate(get_list(entry, "records")):
            yield {
                "page_id": page["page_id"],
                "entry_no": arrival[2],
                "record_no": record_no,
                "user_id": v.long(entry, "userId"),
                "work_date": v.day(entry, "date"),
                "task_id": v.long(record, "taskId"),
                "minutes": v.long(record, "time"),
            }


def video_search_snapshot(folder):
    pages_by_query = v.group_by(
        _load_valid_pages(folder, "video_search", "items"), lambda p: p[0]["resource"]
    )
    for query, pages in pages_by_query.items():
        latest_run_at, items_by_token = (
            max(page["run_started_at"] for page, _ in pages),
            {},
        )
        for page, body in pages:
            if page["run_started_at"] == latest_run_at:
                items_by_token.setdefault(text(body, "pageToken"), body["items"])
        for index, item in enumerate(
            item for items in items_by_token.values() for item in items
        ):
            yield {
                "search_query": query,
                "result_index": index,
                "video_id": text(item, "id", "videoId"),
                "channel_id": text(item, "id", "channelId"),
                "title": text(item, "snippet", "title"),
                "published_at": text(item, "snippet", "publishedAt"),
            }


def web_report_sync(folder):
    def iter_versions():
        for arrival, (page, body) in enumerate(
            _load_valid_pages(folder, "web_report", "rows")
        ):
            for position, row in enumerate(body["rows"]):
                fields = {}
                for kind in ("dimension", "metric"):
                    for column_index, header in enumerate(
                        get_list(body, f"{kind}Headers")
                    ):
                        value = text(row, f"{kind}Values", column_index, "value")
                        is_integer = get_path(header, "type") == "TYPE_INTEGER"
                        is_invalid = is_integer and v.integer(value) is None
                        fields[kind, text(header, "name")] = (
                            None if is_invalid else value
                        )
                report_date = fields.get(("dimension", "date"))
                if report_date and len(report_date) == 8 and report_date.isdigit():
                    report_date = (
                        f"{report_date[:4]}-{report_date[4:6]}-{report_date[6:]}"
                    )
                yield (arrival, position), {
                    "property_id": page["resource"],
                    "report_date": report_date,
                    "country": fields.get(("dimension", "country")),
                    "sessions": v.long(fields.get(("metric", "sessions"))),
                    "bounce_rate": v.double(fields.get(("metric", "bounceRate"))),
                    "total_revenue": v.double(fields.get(("metric", "totalRevenue"))),
                }

    return top_row_per_key(iter_versions(), "property_id", "report_date", "country")


def well_record_sync(folder):
    def iter_versions():
        for _, arrival, record in _records(folder, "well_records", "results"):
            kind, data = text(record, "kind") or "", v.coalesce(
                get_path(record, "data"), {}
            )
            matching_types = [
                k
                for k in ("Wellbore", "Reservoir", "Sample")
                if f"master-data--{k}" in kind
            ]
            entity_type = get_path(matching_types, 0)
            names = {
                "Wellbore": text(data, "FacilityName"),
                "Reservoir": text(data, "ReservoirName"),
            }
            sample = get_path(data, "SampleAcquisition", "SampleAcquisitionDetail")
            depths = {
                "Reservoir": v.double(data, "DepthTopMD"),
                "Sample": v.double(sample, "TopDepth"),
            }
            has_modify_time = get_path(record, "modifyTime") not in (None, "")
            modified_at = v.instant(
                record, "modifyTime" if has_modify_time else "createTime"
            )
            yield (modified_at, *arrival), {
                "id": text(record, "id"),
                "entity": entity_type,
                "version": v.long(record, "version"),
                "modify_time": modified_at,
                "owners": v.texts(record, "acl", "owners"),
                "name": names.get(entity_type),
                "top_depth": depths.get(entity_type),
                "data_json": v.compact(data),
            }

    return top_row_per_key(iter_versions(), "id")


def work_item_revision_load(folder):
    for page, arrival, revision in _records(folder, "work_revisions", "values"):
        item_id = v.long(revision, "id")
        rev = v.long(revision, "rev")
        fields = get_path(revision, "fields")
        board_url = f"https://work.example/{page['account']}/{page['resource']}"
        yield {
            "page_id": page["page_id"],
            "position": arrival[2],
            "organization": page["account"],
            "board": page["resource"],
            "work_item_id": item_id,
            "rev": rev,
            "revised_date": text(fields, "System.RevisedDate"),
            "state": text(fields, "System.State"),
            "url": (
                None
                if None in (item_id, rev)
                else f"{board_url}/workItems/{item_id}/revisions/{rev}"
            ),
            "fields_json": None if fields is None else v.compact(fields),
        }
