"""Generate a small edge-case delivery with frequent ties, nulls, duplicates and boundary values.

All names, people and texts are synthetic test data, and the malformed lines are
intentional.
"""

import json
import math
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from playmart import events
from playmart.functions.epoch import DAY_MS, HOUR_MS, MINUTE_MS
from tests.support import NEW_YEAR_MS, TABLE_SCHEMAS, make_event, song, to_arrow

NAMES = ["Ann", "ANN ", "Zoé", "Zoë", "Bo  Li", "bo\tli", "Cy", "Di", "Ａ", "🎵", " "]
TITLES = [
    "Alpha",
    "alpha",
    "Alps",
    'Say "hi", \\ twice',
    "Two\nlines",
    "Café 🎵",
    "a",
    "",
    " x ",
]
DURATIONS = [200.5, 201.5, 199.5, 203.0, 90.0, 0.0, math.nan, math.inf]
COORDINATES = [
    (10.0, 179.9),
    (10.0, -179.9),
    (10.1, 180.0),
    (89.9, 0.0),
    (89.9, 170.0),
    (90.0, -45.0),
    (0.0, 0.0),
    (0.0, 0.4496),
    (0.0, -0.4497),
    (91.0, 0.0),
    (math.nan, 1.0),
    (None, 5.0),
]
USERS = ["7", "7", "7", "007", "8", "9", "10", " ", "Ａ", "🎵", ""]
PAGES = [events.PLAY] * 14 + [
    events.LIKE,
    events.DISLIKE,
    events.UPGRADE,
    events.CONFIRM_UPGRADE,
    events.CONFIRM_DOWNGRADE,
    "Home",
    "nextsong",
    "NextSong ",
]
USER_AGENTS = [
    '"A/1 (Desk; 2)"',
    "A/1 ( Phone )",
    "A/1 (; x) (y)",
    "A/1 (open",
    "plain",
    "",
]
# Covers the end of DST in New York, two month boundaries, a week boundary and the Unix epoch.
BASE_TIMESTAMPS = [1_604_210_400_000] + [
    NEW_YEAR_MS + d * DAY_MS for d in (-31, -7, -1, 0, 0, 0, 1, 3, 28)
]
EARLY_TIMESTAMPS = [0, 1_609_459_200, -1_500, -DAY_MS]
# Gaps just below, at and just above every threshold used by a query.
BOUNDARY_GAPS_MS = [
    threshold + offset
    for threshold in (0, 30_000, 10 * MINUTE_MS, 30 * MINUTE_MS, HOUR_MS, 6 * HOUR_MS)
    for offset in (-1, 0, 0, 1)
]
EDGE_CASE_LINES = [
    "",
    " \t",
    "{}",
    "null",
    "17",
    "transfer stopped",
    '{"ts": 5, "page": "Next',
    '[{"ts": 5}, {"ts": 6}]',
    '{"ts": 5} and more',
    '{"ts": 5}{"ts": 6}',
    "{'ts': 5}",
    '{"userId": "a", "page": "NextSong"}, "ts": 5',
    '{"ts": 5}], "more": [{"ts": 6}',
    '{"ts":\r5, "year":\r5}\r',
    ' {"ts": "soon", "year": "long ago", "page": "NextSong", "title": "kept"} ',
    '{"ts": 1.5, "year": 99999999999999999999, "length": 7, "duration": 7}',
    '{"userId": 7, "song_id": true, "status": [1], "num_songs": {"n": 1}}',
    '{"TS": 1, "Title": 2.5, "extra": {}, "list": [], "never": null, "a.b": false}',
    '{"song": "\\u00e9\\n\\"", "title": "\\ud83c\\udfb5", "Title": 3}',
]


def tables(seed: int, num_events: int = 1_500) -> dict[str, list]:
    """Generate rows for all six tables, keyed by table name."""
    rng = Random(seed)
    catalog = _generate_songs(rng, 90)
    catalog_delta = _generate_songs(rng, 25)
    log = _generate_events(rng, num_events, catalog + catalog_delta)
    # Simultaneous plays of one song listed under two titles must produce a single fact row.
    catalog += [song(song_id="S-twice", title=title) for title in ("One", "Other")]
    log += [make_event(song=title) for title in ("One", "Other")]
    close_event = make_event(page=events.CLOSE_ACCOUNT, userId="007")
    return {
        "song_catalog": catalog,
        "catalog_delta": catalog_delta + [song(song_id="S-new")] + catalog[:10],
        "activity_log": log + [close_event, close_event | {"userId": ""}],
        "activity_delta": _generate_events(rng, 200, catalog)
        + [make_event(userId="new")]
        + log[:30],
        "catalog_lines": _generate_archive_lines(
            rng,
            catalog,
            ["song-data/A/B/C/1.json", "song-data/A/B/D/no ending"],
            ["song-data/A/B/2.json", "song-data/A/B/C/D/3.json", "backup/A/B/C/4.json"],
        ),
        "log_lines": _generate_archive_lines(
            rng,
            log[:400],
            [
                "log-data/2021-01-01-a.json",
                "log-data/2021-02-30-b.json",
                "log-data/c 100%.json",
            ],
            [
                "log-data/try=1/2021-01-02.json",
                "log-data/d.json.tmp",
                "log-data/e.json/f.json",
            ],
        ),
    }


def write_delivery(folder: Path, rows_by_table: dict[str, list]) -> str:
    """Write a delivery folder of Parquet files; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow(rows_by_table.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def _generate_songs(rng: Random, count: int) -> list[dict]:
    def generate_song() -> dict:
        artist_index = rng.randrange(24)
        latitude, longitude = rng.choice(COORDINATES)
        return song(
            artist_id=f"A{artist_index}" if artist_index else "",
            artist_name=(
                NAMES[artist_index % len(NAMES)] if rng.random() < 0.95 else "Cy"
            ),
            artist_location=rng.choice(["Oslo", "oslo", "Lima", ""]),
            artist_latitude=latitude,
            artist_longitude=longitude,
            song_id=rng.choice(["", *(f"S{n}" for n in range(50))]),
            title=rng.choice(TITLES),
            duration=rng.choice(DURATIONS),
            year=rng.choice([0, 0, -1, 1999, 2000, 2009]),
        )

    return _inject_nulls_and_duplicates(rng, [generate_song() for _ in range(count)])


def _generate_events(rng: Random, count: int, catalog: list[dict]) -> list[dict]:
    def generate_event() -> dict:
        track = rng.choice(catalog[: rng.choice([5, 30, len(catalog)])])
        title, length = track["title"], track["duration"]
        if title is not None and rng.random() < 0.15:
            title = rng.choice([title.upper(), title[1:], f"x{title}y", f"{title}xyz"])
        if length is not None and rng.random() < 0.1:
            length += rng.choice([0.5, -2.0, 2.0, 2.001, -300.0])
        base_ts = rng.choice(BASE_TIMESTAMPS)
        ts = base_ts + rng.choice([-1, 1]) * rng.choice(BOUNDARY_GAPS_MS)
        return make_event(
            artist=track["artist_name"] if rng.random() < 0.95 else "Nobody",
            song=title,
            length=length,
            ts=ts if rng.random() < 0.98 else rng.choice(EARLY_TIMESTAMPS),
            userId=rng.choice(USERS),
            sessionId=BASE_TIMESTAMPS.index(base_ts) * 2 + rng.randrange(2),
            itemInSession=rng.randrange(-1, 12) * rng.choice([1, 1, 1, 3_000]),
            page=rng.choice(PAGES),
            level=rng.choice(
                [events.FREE, events.FREE, events.PAID, events.PAID, "Paid"]
            ),
            gender=rng.choice("FM"),
            lastName=rng.choice(["Example", "Sample"]),
            location=rng.choice(["A, X", "B, X", "B, X", "C, X", "C, X", "C, X", ""]),
            status=rng.choice([200, 399, 400]),
            userAgent=rng.choice(USER_AGENTS),
        )

    rows = _inject_nulls_and_duplicates(rng, [generate_event() for _ in range(count)])
    return rows + [retry | {"itemInSession": 99} for retry in rows[:20]]


def _inject_nulls_and_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Randomly set values to null across all columns and duplicate some rows."""
    rows = [
        {k: v if rng.random() > 0.03 else None for k, v in row.items()} for row in rows
    ]
    return rows + rng.choices(rows, k=len(rows) // 10)


def _generate_archive_lines(
    rng: Random, records: list[dict], valid_paths: list[str], ignored_paths: list[str]
) -> list:
    def to_json(record: dict) -> str:
        finite_fields = {
            k: v
            for k, v in record.items()
            if not isinstance(v, float) or math.isfinite(v)
        }
        return json.dumps(finite_fields, ensure_ascii=rng.random() < 0.5)

    entries = [
        (rng.choice(valid_paths * 3 + ignored_paths), to_json(record))
        for record in records
    ]
    entries += [
        (path, line)
        for path in (valid_paths[0], valid_paths[1], ignored_paths[0])
        for line in EDGE_CASE_LINES
    ]
    return [
        (path, line_number, line)
        for line_number, (path, line) in enumerate(entries, start=1)
    ]
