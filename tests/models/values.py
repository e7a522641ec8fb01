"""Pure-Python helpers for parsing and casting values in the reference implementations."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from millrace.instants import EPOCH, to_utc

ISO_TIME = re.compile(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?")
FALSE_STRINGS = ("false", "f", "no", "n", "0")
PLAIN_NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)")


class JsonNumber:
    """A JSON number that preserves its original text representation."""

    def __init__(self, raw_value: str):
        self.spelling = raw_value


def parse(document: str | None):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(
            document,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return None


def compact(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{compact(k)}:{compact(value[k])}" for k in sorted(value))
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        value.spelling
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def get_path(value, *path):
    for segment in path:
        if isinstance(segment, int):
            value = (
                value[segment]
                if isinstance(value, list) and segment < len(value)
                else None
            )
        else:
            value = value.get(segment) if isinstance(value, dict) else None
    return value


def get_list(value, *path) -> list:
    node = get_path(value, *path)
    return node if isinstance(node, list) else []


def members(value, *path) -> dict:
    node = get_path(value, *path)
    return node if isinstance(node, dict) else {}


def text(value, *path) -> str | None:
    node = get_path(value, *path)
    if node is None or isinstance(node, (list, dict)):
        return None
    return node if isinstance(node, str) else compact(node)


def texts(value, *path) -> list | None:
    node = get_path(value, *path)
    return [text(element) for element in node] if isinstance(node, list) else None


def rendered(value) -> str | None:
    return compact(value) if isinstance(value, (list, dict)) else text(value)


def number(value, *path) -> Decimal | None:
    raw_value = (text(value, *path) or "").strip()
    match = re.fullmatch(PLAIN_NUMBER.pattern + r"([eE][+-]?\d{1,4})?", raw_value)
    return Decimal(raw_value) if match else None


def get_decimal(value, *path) -> Decimal | None:
    parsed = number(value, *path)
    return None if parsed is None or parsed.adjusted() >= 38 else parsed


def long(value, *path) -> int | None:
    parsed = number(value, *path)
    return int(parsed) if parsed is not None and -(2**63) - 1 < parsed < 2**63 else None


def integer(value) -> int | None:
    is_non_integer_string = isinstance(value, str) and not re.fullmatch(
        r"\s*[+-]?\d+\s*", value
    )
    return None if is_non_integer_string else long(value)


def double(value, *path) -> float | None:
    parsed = number(value, *path)
    return (
        None if parsed is None or abs(float(parsed)) == float("inf") else float(parsed)
    )


def money(value, *path) -> Decimal | None:
    amount = get_decimal(value, *path)
    if amount is None or amount.copy_abs() >= Decimal("9999999999999999.995"):
        return None
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)


def flag(value, *path) -> bool | None:
    normalized = (text(value, *path) or "").strip().lower()
    if normalized in ("true", "t", "yes", "y", "1"):
        return True
    return False if normalized in FALSE_STRINGS else None


def boolean(value, *path) -> bool | None:
    return {"true": True, "false": False}.get(text(value, *path))


def parse_boolean_or_digit(value) -> bool | None:
    return {"1": True, "0": False}.get(text(value), boolean(value))


def instant(value, *path) -> datetime | None:
    raw_value = text(value, *path) or ""
    try:
        return to_utc(raw_value) if ISO_TIME.fullmatch(raw_value) else None
    except ValueError:
        return None


def formatted(raw_value: str | None, *formats: str) -> datetime | None:
    for fmt in formats:
        try:
            parsed = datetime.strptime(raw_value or "", fmt)
        except ValueError:
            continue
        if parsed.strftime(fmt) == raw_value:
            return to_utc(parsed)
    return None


def day(value, *path) -> date | None:
    parsed = formatted(text(value, *path), "%Y-%m-%d")
    return parsed and parsed.date()


def from_epoch(**elapsed) -> datetime | None:
    try:
        return EPOCH + timedelta(**elapsed)
    except (TypeError, OverflowError):
        return None


def coalesce(*values):
    return next((value for value in values if value is not None), None)


def group_by(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def top_row_per_key(
    ranked_rows: Iterable[tuple[tuple, dict]], *keys: str
) -> list[dict]:
    """Return the highest-ranked row per key from ``(rank, row)`` pairs.

    Pairs with a null in any key column or rank component are skipped.
    """
    valid_pairs = [
        pair
        for pair in ranked_rows
        if None not in (*pair[0], *(pair[1][key] for key in keys))
    ]
    groups = group_by(valid_pairs, lambda pair: tuple(pair[1][key] for key in keys))
    return [max(group, key=lambda pair: pair[0])[1] for group in groups.values()]


def deduplicate(rows: Iterable[dict], key: str) -> list[dict]:
    return list({row[key]: row for row in rows}.values())
