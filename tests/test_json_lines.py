"""Tests for reading edge-case JSON lines and file names. All input lines are synthetic."""

import csv

import pytest
from playmart.plans import all_fields
from tests.awkward import write_delivery
from tests.support import to_multiset, make_df

MALFORMED_LINES = [
    '{"userId":"a","page":"NextSong"},"ts":5',
    '{"userId":"b"},"_closed":true} junk',
    '{"userId":"c"},{}]} junk',
    '{"userId":"d"}],"more":[{}',
    '{"userId":"e"},',
    '{"ts":tru,"userId":"f"}',
]
# Maps each JSON line to its expected `userId` string.
VALID_LINES = {
    '{"userId":1.50}': "1.50",
    '{"userId" : 1e3}': "1e3",
    '{"userId":12345678901234567890.5}': "12345678901234567890.5",
    '{"userId":-0,"x":{"userId":7.0}}': "-0",
    '{"userId":1e999}': "1e999",
    '{"userId":"2.5","x":{"userId":3.5}}': "2.5",
    '{"userId":"l","x":{"a":1,"a":2},"y":1,"z":"1","big":99999999999999999999}': "l",
}


@pytest.fixture(scope="module")
def rare_dir(tmp_path_factory):
    paths = ["log-data/a.json", "log-data/_b.json", "log-data/.c.json"]
    log_lines = [
        (paths[n % 3], n, line)
        for n, line in enumerate([*MALFORMED_LINES, *VALID_LINES], 1)
    ]
    catalog_lines = [
        ("song-data/A/_B/C/_d", n, line.replace("userId", "title"))
        for _, n, line in log_lines
    ]
    tables = {"log_lines": log_lines, "catalog_lines": catalog_lines}
    return write_delivery(tmp_path_factory.mktemp("rare"), tables)


def test_full_export_deduplicates_by_content_and_preserves_undeclared_fields(
    spark, tmp_path
):
    lines = [
        '{"page":"NextSong","status":200,"n":1,"o":{"a":[1],"b":2,"c":null}}',
        '{"o": {"b": 2, "a": [1.0]}, "n": 1.0, "status": 200, "page": "NextSong"}',
        '{"page":"NextSong","status":200,"n":1,"o":{"a":[1],"b":2},"Page":""}',
        '{"page":"NextSong","status":"ok"}',
        '{"page":"Home","never.played":true}',
        '{"page":"NextSong","cut":',
    ]
    source_df = make_df(spark, [(line,) for line in lines], "line string")
    export = all_fields.export_plays(source_df, str(tmp_path / "plays"))
    assert to_multiset(export.profile()) == to_multiset(
        [
            ("Page", False, 3, 1, 1),
            ("n", False, 3, 2, 1),
            ("never.played", False, 3, 0, 0),
            ("o", False, 3, 2, 1),
            ("page", True, 3, 3, 1),
            ("status", True, 3, 3, 2),
        ]
    )
    (csv_path,) = tmp_path.glob("plays/*.csv")
    rows = {
        (row["status"], row["o"])
        for row in csv.DictReader(csv_path.read_text().splitlines())
    }
    assert rows == {("200", '{"a":[1],"b":2}'), ("ok", "")}
