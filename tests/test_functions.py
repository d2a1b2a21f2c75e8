"""Tests for column expressions, checked against Python standard library equivalents if any."""

import math
import unicodedata
from datetime import datetime, timedelta, timezone
from random import Random
from zoneinfo import ZoneInfo

import pytest

from playmart.functions import epoch, geo, text, values
from playmart.schemas import LONG, STRING, schema_of
from tests.support import NEW_YEAR_MS, make_df

UNIX_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def evaluate(spark, data_type: str, inputs, *expressions) -> dict:
    """Map each input value of column `x` to its result (a tuple for multiple expressions)."""
    df = make_df(spark, [(x,) for x in inputs], f"x {data_type}").select(
        "x", *expressions
    )
    return {row[0]: row[1] if len(row) == 2 else row[1:] for row in df.collect()}


def test_calendar_parts_match_utc_datetime(spark):
    rng = Random(0)
    boundaries = [
        day * epoch.DAY_MS + delta
        for day in (0, 18_628, 18_631)
        for delta in (-1, 0, 1)
    ]
    timestamps = boundaries + [rng.randrange(-(10**12), 10**13) for _ in range(500)]
    parts = [
        *epoch.calendar_parts("x").values(),
        epoch.week_start("x"),
        epoch.month_text("x"),
    ]
    for ms, actual in evaluate(spark, "long", timestamps, *parts).items():
        dt = UNIX_EPOCH + timedelta(milliseconds=ms)
        assert actual == (
            f"{dt:%Y-%m-%d %H:%M:%S}",
            dt.hour,
            dt.day,
            dt.isocalendar().week,
            dt.month,
            dt.year,
            dt.isoweekday() % 7 + 1,
            dt.date() - timedelta(days=dt.weekday()),
            f"{dt:%Y-%m}",
        )


def test_out_of_range_timestamps_return_null(spark):
    timestamps = [None, 2**63 - 1, -(2**63)]
    actual = evaluate(
        spark, "long", timestamps, epoch.utc_year("x"), epoch.event_time("x")
    )
    assert set(actual.values()) == {(None, None)}


def test_floor_div_is_exact_for_large_and_negative_numbers(spark):
    numbers = [-(2**63), -8, -7, -1, 0, 6, 7, 2**63 - 1]
    assert evaluate(spark, "long", numbers, epoch.floor_div("x", 7)) == {
        n: n // 7 for n in numbers
    }


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kathmandu"])
def test_to_local_ms_matches_timezone_offset_over_full_year(spark, zone):
    timestamps = range(NEW_YEAR_MS, NEW_YEAR_MS + 365 * epoch.DAY_MS, epoch.HOUR_MS)
    for ms, local_ms in evaluate(
        spark, "long", timestamps, epoch.to_local_ms("x", zone)
    ).items():
        offset = (
            (UNIX_EPOCH + timedelta(milliseconds=ms))
            .astimezone(ZoneInfo(zone))
            .utcoffset()
        )
        assert timedelta(milliseconds=local_ms - ms) == offset


def test_client_platform(spark):
    expected = {
        '"A/1 (Desk; 2)"': "Desk",
        "A/1 ( Phone\nX ) (Other)": "Phone\nX",
        "é) ; (a(b) c": "a(b",
        "A/1 (; x) (y)": "unknown",
        "A/1 (never closed": "unknown",
        "plain; text)": "unknown",
        "": "unknown",
        None: "unknown",
    }
    assert evaluate(spark, "string", expected, text.client_platform("x")) == expected


def test_normalizes_case_whitespace_and_unicode_but_preserves_accents(spark):
    decomposed = unicodedata.normalize("NFD", "Café Å 한")
    expected = {" Bo \t\r\n LI ": "bo li", decomposed: "café å 한", "": "", None: None}
    normalized = text.normalize_case_and_whitespace(text.normalize_unicode("x"))
    assert evaluate(spark, "string", expected, normalized) == expected


def test_is_blank(spark):
    expected = {"": True, " \t\r": True, "{}": False, " {": False, "x": False}
    assert evaluate(spark, "string", expected, text.is_blank("x")) == expected


def test_glob_wildcard_matches_within_one_path_segment(spark):
    expected = {
        "a/b.json": True,
        "a/b/c.json": False,
        "a/b.json.tmp": False,
        "a/bxjson": False,
    }
    assert (
        evaluate(spark, "string", expected, text.matches_glob("x", "a/*.json"))
        == expected
    )


def test_content_key_distinguishes_nulls_empty_strings_and_column_positions(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        (None, None),
        ('a","y":"', None),
    ]
    keys_df = make_df(spark, rows, "x string, y string").select(
        values.content_key("x", "y")
    )
    assert len(set(keys_df.collect())) == len(rows)


def test_great_circle_distance_across_antimeridian_and_pole(spark):
    pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (89.5, 0.0, 89.5, 180.0),
        (10.0, 5.0, 11.0, 5.0),
    ]
    points_df = make_df(spark, pairs, "a double, b double, c double, d double")
    metres_per_degree = math.radians(geo.EARTH_RADIUS_M)
    for (metres,) in points_df.select(geo.great_circle_metres(*"abcd")).collect():
        assert metres == pytest.approx(metres_per_degree)
