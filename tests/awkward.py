"""Small edge-case tables for tests. All data, including the malformed text, is synthetic."""

import json
import random
from datetime import date, datetime, timedelta

WALK_IN_ID = 999


def day(iso_date: str | None) -> date | None:
    """Parse an ISO date string, returning ``None`` for null or empty input."""
    return date.fromisoformat(iso_date) if iso_date else None


def make_visit_rows(*visits: tuple) -> list[tuple]:
    """Build visit log rows from ``(donor ID, ISO date)`` or ``(donor ID, ISO date, birth year)`` tuples."""
    return [
        (donor_id, day(iso_date), *(birth_year or [1990]))
        for donor_id, iso_date, *birth_year in visits
    ]


def make_daily_rows(*rows: tuple) -> list[tuple]:
    """Build daily table rows from ``(ISO date, location, amount)`` tuples."""
    return [(day(iso_date), location, amount) for iso_date, location, amount in rows]


def make_delivery(
    feed_id: int,
    sha: str,
    timestamp: str | None,
    *files: tuple[str | None, str | None] | None,
) -> tuple:
    """Build a delivery manifest row listing the given ``(filename, raw_url)`` entries."""
    file_entries = [
        file and {"filename": file[0], "raw_url": file[1]} for file in files
    ]
    return (
        sha,
        feed_id,
        {"author": {"date": timestamp}, "message": "note"},
        file_entries,
    )


def make_poll_response(sha: object, timestamp: object, *extra_entries: object) -> str:
    """Build a JSON poll response with the given delivery as its first entry."""
    return json.dumps(
        [{"sha": sha, "commit": {"author": {"date": timestamp}}}, *extra_entries]
    )


def _make_random_visits(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    dates = [
        day("2016-12-31") + timedelta(days=rng.randrange(2950)) for _ in range(150)
    ]
    dates = [None, *[candidate for candidate in dates if candidate.year != 2021]]
    donor_ids = [None, *range(100, 160), *[WALK_IN_ID] * 30]
    birth_years = [None, 0, 1900, 1925, 1968, 1969, 1990, 1999, 2006, 2007, 2030]
    return [
        (rng.choice(donor_ids), rng.choice(dates), rng.choice(birth_years))
        for _ in range(700)
    ]


_EDGE_CASE_VISITS = make_visit_rows(
    (None, "2014-06-01"),
    (None, "2026-03-01"),
    (None, None, None),
    (1, None),
    (2, "2025-01-26"),
    (3, "2024-01-27"),
    (4, "2024-01-28"),
    (5, "2017-03-01"),
    (5, "2018-03-01"),
    (5, "2019-02-28"),
    (6, "2017-05-01"),
    (6, "2019-05-01"),
    (6, "2022-05-02"),
    (6, "2022-05-02"),
    (7, "2022-12-31", None),
    (7, "2023-01-01", None),
    (7, "2023-01-01", 1980),
    (7, "2023-01-01", 1970),
    (7, None, 1970),
    (7, None, None),
    (8, "2020-02-29", 1677),
    (8, "2020-02-29", 1678),
    (8, "2020-03-01", 2262),
    (8, "2020-03-01", 2263),
    (-9, "2023-07-01", 1924),
    (-9, "2023-07-02", 1923),
    (2**63 - 1, "2019-01-01", -5),
    *[(10, "2024-02-02")] * 6,
    *[(WALK_IN_ID, "2023-03-03")] * 40,
)

_LOCATION_NAMES = [
    "North",
    "north",
    "North ",
    "Zürich",
    "Zu\u0308rich",
    'The "Cape", Outer',
    "～",
    "\U0001f600",
    "",
    None,
]
_RAW_TOTALS = [
    "3",
    "12.0",
    "7.5",
    "+3",
    "4e0",
    " 2 ",
    "-4",
    "5.",
    ".5",
    "1E-1",
    "",
    " ",
    "n/a",
    "NaN",
    "Infinity",
]
_EXTRA_RAW_TOTALS = [
    "<5",
    "1,204",
    "1e999",
    "3\n",
    "\t3",
    "0x1F",
    "3d",
    "3f",
    "1_000",
    "٣",
    None,
]


def _make_random_daily_rows(
    seed: int, locations: list[str | None], amounts: list
) -> list[tuple]:
    rng = random.Random(seed)
    year_boundary_dates = [
        date(year, 1, 1) + timedelta(days=offset)
        for year in (2019, 2020, 2025)
        for offset in range(-8, 8)
    ]
    dates = [
        None,
        day("2023-02-28"),
        day("2024-02-29"),
        day("2025-12-31"),
        *year_boundary_dates,
    ]
    return [
        (rng.choice(dates), rng.choice(locations), rng.choice(amounts))
        for _ in range(900)
    ]


_COUNTS = [None, -3, 0, 0, 8, 9, 10, 11, 12, 13, 2500]
_TIED_LOCATION_ROWS = make_daily_rows(
    ("2022-01-01", "～!", 0),
    ("2022-01-01", "\U0001f600!", 0),
    ("2022-01-02", "Mute", None),
)

_DONATIONS = "donations_state.csv"
_NEWDONORS = "newdonors_state.csv"
_DOWNLOAD_BODIES = {
    f"a/{_DONATIONS}": "date,state,daily\n2025-01-20,ALL,5\n2025-01-20,North,5\n2024-12-31,ALL,9\n2025-01-19,Gone,0",
    f"b/{_DONATIONS}": (
        '\ufeff\r\n"daily",extra,state,"date"\r\n\r\n6,"x,""y""",ALL,2025-01-20\r\n"5",,North,"2025-01-20"\r\n'
        ',,ALL,2025-01-21\r\n-2,,"The ""Cape"", Outer",2025-01-21\r\n-2,,"The ""Cape"", Outer",2025-01-21\r\n'
        '1,,,2025-01-21\r\n1,,"",2025-01-21\r\n1,,ALL ,2025-01-23\r\n1,ALL,2025-01-24\r\n1,,ALL,2025-01-24,\r\n'
        "1,,ALL,2025-02-30\r\n1,,ALL,2025-1-25\r\n1,,ALL, 2025-01-25\r\n1,,ALL,\r\n1,,ALL,0000-01-01\r\n"
        "1.0,,ALL,2025-01-26\r\n+1,,ALL,2025-01-26\r\n 1,,ALL,2025-01-26\r\n1234567890,,ALL,2025-01-26\r\n"
        "-,,ALL,2025-01-26\r\n007,,Old,1500-02-28\r\n \r\n,,,\r\n"
    ),
    f"c/{_DONATIONS}": "date,state,daily\n2025-01-26,ALL,4\n2025-01-26,ALL,4\n2024-05-01,East,7\n2024-05-01,ALL,7\n",
    f"d/{_DONATIONS}": "date,region,daily\n2025-01-26,ALL,4\n",
    f"e/{_DONATIONS}": None,
    f"f/{_DONATIONS}": "date,state,daily\n",
    f"g/{_DONATIONS}?token=1": "date,state,daily\n2025-01-01,ALL,1\n",
    f"a/{_NEWDONORS}": (
        'state,date,total\nALL,2024-12-30, 7.5 \nALL,2024-12-31,"1,204"\nALL,2025-01-01,1e999\nÅ,2025-01-01,'
    ),
    "a/donations_facility.csv": 'date,hospital,daily\n2025-01-01,"'
    + 'Long ""name"", ' * 3000
    + '",3\n',
    "a/newdonors_facility.csv": "date,hospital,total, total\n2025-01-01,Central,4e0,1\n",
    "a/codes.v2.csv": '"a,b", c,,"d""e"\n1\n\n1\n',
    "a/empty.csv": "\ufeff\n\r\n",
}
_INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-02-30T10:00:00Z",
    "2025-01-27T24:00:00Z",
    "2025-01-27T10:00:60Z",
    "2025-01-27 10:00:00",
    "2025-01-27T10:00:00+05:00",
    "2025-01-27T10:00:00Z\n",
    "2025-1-27T10:00:00Z",
]
_TODAY = "2025-01-27T00:00:00Z"
_YESTERDAY = "2025-01-26T23:59:59Z"
_EDGE_CASE_FILE_ENTRIES = [
    None,
    (None, f"a/{_DONATIONS}"),
    ("lost.csv", None),
    ("failed.csv", f"failed/{_DONATIONS}"),
    ("unknown.csv", "nowhere#x/y?z"),
    ("notes.CSV", "a/empty.csv"),
    (".csv", "a/empty.csv"),
    ("codes.v2.csv", "a/codes.v2.csv"),
    (f"archive/{_DONATIONS}", f"a/{_DONATIONS}"),
    *[
        (name, "https://files.example.invalid/")
        for name in (".settings", "..a.b", "a.", "...", "d.d/file", "d/", "")
    ],
]
_DELIVERIES = [
    make_delivery(1, "a", "2025-01-20T08:00:00Z", (_DONATIONS, f"a/{_DONATIONS}")),
    make_delivery(
        1,
        "b",
        "2025-01-20T08:00:00Z",
        (_DONATIONS, f"b/{_DONATIONS}"),
        (_DONATIONS, f"a/{_DONATIONS}"),
    ),
    make_delivery(1, "c", "2025-01-21T08:00:00Z", (_DONATIONS, f"failed/{_DONATIONS}")),
    make_delivery(1, "d", "2025-01-22T08:00:00Z", (_DONATIONS, f"e/{_DONATIONS}")),
    *[
        make_delivery(
            1,
            "0",
            _TODAY,
            (_DONATIONS, f"c/{_DONATIONS}"),
            (_NEWDONORS, f"a/{_NEWDONORS}"),
            *_EDGE_CASE_FILE_ENTRIES,
        )
    ]
    * 3,
    make_delivery(2, "a", _YESTERDAY, (_DONATIONS, f"b/{_DONATIONS}")),
    make_delivery(2, "b", _TODAY, (_DONATIONS, f"b/{_DONATIONS}")),
    make_delivery(3, "a", _YESTERDAY, (_DONATIONS, f"d/{_DONATIONS}")),
    make_delivery(4, "a", _TODAY),
    (*make_delivery(5, "a", _TODAY)[:3], None),
    make_delivery(6, "a", _TODAY, (_DONATIONS, f"failed/{_DONATIONS}")),
    make_delivery(7, "a", _TODAY, (_DONATIONS, f"e/{_DONATIONS}")),
    *[
        make_delivery(8, f"bad{i}", timestamp, (_DONATIONS, f"a/{_DONATIONS}"))
        for i, timestamp in enumerate(_INVALID_TIMESTAMPS)
    ],
    ("x", 8, None, None),
    ("y", 8, {"author": None, "message": None}, []),
]

_VALID_RESPONSE = make_poll_response("a", _TODAY)
_RESPONSES = [
    *[
        make_poll_response(sha, timestamp)
        for sha in ("a", "b", "0", "")
        for timestamp in (_TODAY, _YESTERDAY)
    ]
    * 4,
    *[
        make_poll_response("b", timestamp)
        for timestamp in [*_INVALID_TIMESTAMPS, 5, {}]
    ],
    *[make_poll_response(sha, _TODAY) for sha in (None, 0, True, ["a"], {"a": 1})],
    make_poll_response("b", _TODAY, 5, "text", None, [1], {"sha": "a"}),
    *[
        _VALID_RESPONSE + suffix
        for suffix in (" \n", " x", "]", ",[]", ",[]]", _VALID_RESPONSE)
    ],
    *[_VALID_RESPONSE[:-1] + suffix for suffix in ("", ",]", ",NaN]", ",{]")],
    *[
        None,
        "",
        "[]",
        "[null]",
        "null",
        "<html>Bad gateway</html>",
        '[{"commit": 5, "sha": "b"}]',
        "[{}]",
    ],
    *[
        _VALID_RESPONSE[1:-1],
        f"[{_VALID_RESPONSE}]",
        _VALID_RESPONSE.replace('"', "'"),
        json.dumps([_VALID_RESPONSE[1:-1]]),
    ],
]


def _make_random_polls() -> list[tuple]:
    rng = random.Random(5)
    responses = _RESPONSES * 4
    responses_with_ids = zip(
        rng.sample(range(10_000), len(responses)), responses, strict=True
    )
    timestamps = [
        datetime(2025, 1, 26, 20, 0, 0, 250) + timedelta(hours=hour)
        for hour in range(30)
    ]
    return [
        (poll_id, rng.choice([1, 1, 2, 8]), rng.choice(timestamps), body)
        for poll_id, body in responses_with_ids
    ]


TABLES = {
    "visits": [*_make_random_visits(1), *_EDGE_CASE_VISITS],
    "visits_earlier": [
        *_make_random_visits(1)[:500],
        *_make_random_visits(2)[:60],
        *_EDGE_CASE_VISITS[5:-20],
    ],
    "donations_state": [
        *_make_random_daily_rows(
            1, [*_LOCATION_NAMES, "ALL", "ALL", "ALL ", "all"], _COUNTS
        ),
        *_TIED_LOCATION_ROWS,
    ],
    "newdonors_state": _make_random_daily_rows(
        2,
        [*_LOCATION_NAMES[2:], "Only here", *["ALL"] * 6],
        _RAW_TOTALS + _EXTRA_RAW_TOTALS,
    ),
    "donations_facility": [
        *_make_random_daily_rows(3, _LOCATION_NAMES, _COUNTS),
        *_TIED_LOCATION_ROWS,
    ],
    "newdonors_facility": _make_random_daily_rows(
        4, _LOCATION_NAMES[1:], _RAW_TOTALS + _EXTRA_RAW_TOTALS
    ),
    "deliveries": _DELIVERIES,
    "downloads": [
        *[(url, 200, body) for url, body in _DOWNLOAD_BODIES.items()],
        (f"failed/{_DONATIONS}", 404, "Not found\n!"),
    ],
    "polls": [
        *_make_random_polls(),
        (-1, 3, datetime(2025, 1, 27), make_poll_response("a", _YESTERDAY)),
    ],
    "processed_deliveries": [
        (2, " b\t\r\n"),
        (2, "b"),
        (1, "a"),
        (1, None),
        (1, ""),
        (4, "A"),
        (6, "a\x0b"),
        (9, "0"),
    ],
}
