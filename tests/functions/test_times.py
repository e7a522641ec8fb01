from datetime import date, timedelta

import pytest

from millrace.functions import times
from millrace.instants import HOUR, resolve_time, to_utc
from tests.helpers import assert_maps, evaluate


def test_iso_timestamp_truncates_to_microseconds_and_defaults_to_utc():
    cases = {
        "2025-03-09T02:30:00": to_utc("2025-03-09T02:30:00"),
        "2025-03-09T08:00:00+05:30": to_utc("2025-03-09T02:30:00"),
        "2025-03-09T02:30:00.9999999Z": to_utc("2025-03-09T02:30:00.999999"),
    }
    assert_maps(times.iso_timestamp, cases)


def test_iso_timestamp_returns_null_for_non_iso_or_invalid_input():
    non_iso = [
        "2025-03-09",
        "2025-03-09 02:30:00",
        "2025-03-09T02:30:00Z\n",
        "2025-3-9T2:30:00",
    ]
    invalid = ["2025-02-29T00:00:00Z", "2025-03-09T24:00:00Z", "", None]
    assert_maps(times.iso_timestamp, dict.fromkeys(non_iso + invalid))


def test_canonical_time_strings_sort_chronologically():
    chronological = [
        "1969-12-31T23:59:59.5",
        "2025-03-09T07:00:00+05:30",
        "2025-03-09T02:30:00.25Z",
    ]
    assert evaluate(times.canonical_time, [*chronological, "soon"]) == [
        "1969-12-31T23:59:59.500000Z",
        "2025-03-09T01:30:00.000000Z",
        "2025-03-09T02:30:00.250000Z",
        None,
    ]


def test_any_date_parses_source_date_formats():
    valid = [
        "2025-04-03",
        "2025/04/03",
        "04/03/2025",
        "03-04-2025",
        "2025-04-03T23:00:00-08:00",
    ]
    invalid = ["02/30/2025", "2025-04/03", "3 April", None]
    assert_maps(
        times.any_date, dict.fromkeys(valid, date(2025, 4, 3)) | dict.fromkeys(invalid)
    )


def test_dashed_date_formats_eight_digits_without_validating_date():
    assert_maps(
        times.dashed_date,
        {"20251341": "2025-13-41", "(other)": "(other)", "202": "202"},
    )


def test_slash_date_floors_to_seconds_and_ignores_offset():
    cases = {
        "/Date(86400999)/": "1970-01-02T00:00:00Z",
        "/Date(0+0530)/": "1970-01-01T00:00:00Z",
        "/Date(-1)/": "1969-12-31T23:59:59Z",
        "/Date(999999999999999999)/": "/Date(999999999999999999)/",
        "tomorrow": "tomorrow",
        None: None,
    }
    assert_maps(times.slash_date, cases)


def test_epoch_millis_accepts_zero_and_returns_null_on_overflow():
    assert_maps(
        times.epoch_millis, {0: to_utc("1970-01-01"), 2**62: None, None: None}, "bigint"
    )


def test_hl7_timestamp_parses_variable_precision():
    cases = {
        "2025": to_utc("2025-01-01"),
        "(202503)": to_utc("2025-03-01"),
        "2025030902": to_utc("2025-03-09T02:00"),
        "20250309023059.9876-0330": to_utc("2025-03-09T06:00:59"),
        "20250230": None,
        "20250": None,
        "": None,
    }
    assert_maps(times.hl7_timestamp, cases)


def test_pre_epoch_timestamps_floor_to_period_start():
    pre_epoch = to_utc("1969-12-31T23:59:59.999999")
    floored = evaluate(
        lambda ts: times.floor_timestamp(ts, HOUR), [pre_epoch], "timestamp"
    )
    assert floored == [to_utc("1969-12-31T23:00")]
    assert_maps(times.utc_day, {pre_epoch: date(1969, 12, 31)}, "timestamp")


def test_subtract_duration_uses_elapsed_time_across_dst_transition():
    cases = {to_utc("2025-03-09T12:00"): to_utc("2025-03-08T12:00")}
    assert_maps(
        lambda ts: times.subtract_duration(ts, timedelta(days=1)), cases, "timestamp"
    )


@pytest.mark.parametrize(
    ("expression", "resolved"),
    [
        ("*", "2025-03-16T00:00"),
        ("*-90m", "2025-03-15T22:30"),
        (" *-3h ", "2025-03-15T21:00"),
        ("*-16d", "2025-02-28T00:00"),
        ("2025-01-01T01:00:00+01:00", "2025-01-01T00:00"),
        ("*-2w", "2025-03-16T00:00"),
        ("*-99999999999d", "2025-03-16T00:00"),
        (None, "2025-03-16T00:00"),
    ],
)
def test_resolves_relative_time_expressions(expression, resolved):
    assert resolve_time(expression, "2025-03-16T00:00:00Z") == to_utc(resolved)
