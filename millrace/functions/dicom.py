"""Extract attributes from a DICOM JSON dataset: ``{"0020000D": {"vr": "UI", "Value": [...]}}``."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.documents import Json
from millrace.functions.text import non_empty

# Person name component groups, in order of preference.
_NAME_GROUPS = ("Alphabetic", "Ideographic", "Phonetic")


def tag_values(dataset: Json, tag: str) -> Json:
    """Return a tag's value array, falling back to the lowercase hex tag that some servers emit."""
    if tag.isdigit():
        return dataset[tag]["Value"]
    return dataset[tag.upper()]["Value"].overriding(dataset[tag.lower()]["Value"])


def first_value(dataset: Json, tag: str) -> Json:
    return tag_values(dataset, tag)[0]


def person_name(value: Json) -> Column:
    """Return a name's first non-empty component group, or the value itself for a plain string."""
    return F.coalesce(
        *(non_empty(value[group].text()) for group in _NAME_GROUPS), value.text()
    )


def is_safe_uid(uid: Column) -> Column:
    """Check if a UID is safe to use in a path: only digits and dots, and no ``..``."""
    return uid.rlike(r"^[0-9.]+\z") & ~uid.contains("..")


def storage_path(*uids: Column) -> Column:
    """Build the path ``study/series/instance.dcm``, or return null if any UID is unsafe."""
    all_safe = reduce(and_, map(is_safe_uid, uids))
    return F.when(all_safe, F.concat(F.concat_ws("/", *uids), F.lit(".dcm")))
