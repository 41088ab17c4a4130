"""A synthetic edge-case dataset, including deliberately corrupted values.

Low cardinality makes ties and duplicates common. The data is skewed: one station and one ride id
each appear in a third of all rows. Timestamps include midnights and a daylight saving time gap,
and coordinates lie at a pole and on both sides of the antimeridian.
"""

import random
from datetime import datetime, timedelta

from tests.builders import DEFAULT_MODIFIED_AT, make_trip

_DAYS = [
    "2024-06-30",
    "2024-07-01",
    "2024-07-31",
    "2024-08-01",
    "2024-11-03",
    "2025-03-09",
]
_DURATIONS_SECONDS = [
    -5,
    0,
    59.999,
    60,
    60.4,
    60.5,
    900,
    900,
    1800,
    2700.25,
    7200,
    86400,
    86400.001,
]
_STATION_NAMES = [
    "hub",
    " Hub",
    "NA",
    "null",
    " ",
    "",
    None,
    "Café",
    "Cafe\u0301",
    'a,"b"\n\\c',
]
_STATION_NAMES += ["\uff5e", "\U0001f6b2", "x" * 3000, "7"]
_STATION_IDS = [
    "007",
    "7",
    "512.0",
    "Hub",
    "",
    None,
    None,
    None,
    None,
    None,
    None,
    None,
]
_RIDER_TYPES = [
    "member",
    "member",
    "casual",
    "MEMBER",
    "Casual",
    " member",
    "mémber",
    "",
    None,
]
_LOCATIONS = [
    (46.4, -33.7),
    (46.4, -33.7),
    (12.0, 179.999),
    (12.0, -179.999),
    (89.998, 40.0),
]
_EDGE_CASE_COORDINATES = ["0", "0.0", "464.1", "", None, " 46.401 ", "+46.4", "46."]
_MALFORMED_TIMESTAMPS = [
    "unknown",
    "2024-02-30 10:00:00",
    "2024-07-01 25:00:00",
    "2024",
    "45474",
    " ",
]
_MALFORMED_COORDINATES = ["n/a", "46,41", "33.7 W", "NaN", "inf", "41.9d", " "]


def tables(malformed: bool) -> dict[str, list[dict]]:
    rng = random.Random(7)
    raw_rows = [
        {
            **row,
            "source_month": rng.choice(
                ["202407", "202408", "202411", "202503", "a/b", ""]
            ),
        }
        for row in _generate_rows(rng, 900, malformed)
    ]
    unchanged_rows = [row for row in raw_rows if row["source_month"] == "202408"][:60]
    reload_batches = [
        ("202408", unchanged_rows + unchanged_rows[:5] + _generate_rows(rng, 30)),
        ("202413", _generate_rows(rng, 5)),
        ("202408", _generate_rows(rng, 80, malformed=True)),
        ("202407", []),
        ("202408", unchanged_rows[:20] + _generate_rows(rng, 20)),
        ("202509", [*_generate_rows(rng, 20), make_trip(seconds=5, start_lat="n/a")]),
        ("202411", [*_generate_rows(rng, 20), make_trip(end_lng="n/a")]),
        ("202503", [make_trip(started_at="unknown", ended_at=None)]),
    ]
    return {
        "trips_raw": raw_rows,
        "month_runs": [
            {"run_id": 3 * index, "source_month": month, "full_refresh": index == 4}
            for index, (month, _) in reversed(list(enumerate(reload_batches)))
        ],
        "trip_reloads": [
            {**row, "run_id": 3 * index}
            for index, (_, rows) in enumerate(
                [*reload_batches, ("unlisted", _generate_rows(rng, 5))]
            )
            for row in rows
        ],
        "trip_archives": [
            {"file_name": name, "modified_at": DEFAULT_MODIFIED_AT, "file_bytes": b""}
            for name in [
                "202411-a.zip",
                "202412-.zip",
                "202501-a.zip.part",
                "202502-\n.zip",
            ]
        ],
        "backfill_requests": [
            {"request_id": index, "start_month": start_month, "end_month": end_month}
            for index, (start_month, end_month) in enumerate(
                [
                    ("202411", "202412"),
                    ("202410", "202503"),
                    ("202412", "202411"),
                    ("202411\n", "202412"),
                    ("202400", "202412"),
                    ("000011", "000102"),
                    ("\uff12\uff10\uff12\uff1411", ""),
                ]
            )
        ],
    }


def _generate_rows(
    rng: random.Random, count: int, malformed: bool = False
) -> list[dict]:
    rows = [_generate_row(rng) for _ in range(count)]
    for row in rng.sample(rows, count // 10):
        row[rng.choice(["started_at", "ended_at"])] = rng.choice(["", None])
    if malformed:
        for row in rng.sample(rows, count // 10):
            row[rng.choice(["started_at", "ended_at"])] = rng.choice(
                _MALFORMED_TIMESTAMPS
            )
        for row in rng.sample(rows, count // 10):
            row[rng.choice(["start_lat", "end_lng"])] = rng.choice(
                _MALFORMED_COORDINATES
            )
    return rows + rng.sample(rows, count // 10)


def _generate_row(rng: random.Random) -> dict:
    minutes = rng.choice([0, 150, 1425, 15 * rng.randrange(96), 15 * rng.randrange(96)])
    start = datetime.fromisoformat(rng.choice(_DAYS)) + timedelta(minutes=minutes)
    start += timedelta(microseconds=rng.choice([0, 0, 0, 1]))
    row = make_trip(
        str(start),
        rng.choice(_DURATIONS_SECONDS),
        ride_id=rng.choice(["hot", "hot", "", None, *[f"r{rng.randrange(300)}"] * 2]),
        rideable_type=rng.choice(["classic_bike", "Classic_Bike", "", None]),
        member_casual=rng.choice(_RIDER_TYPES),
    )
    for side in ("start", "end"):
        name = rng.choice(
            ["Hub", rng.choice(_STATION_NAMES), rng.choice(_STATION_NAMES)]
        )
        lat, lng = (
            _LOCATIONS[len(name) % len(_LOCATIONS)] if name else rng.choice(_LOCATIONS)
        )
        row[f"{side}_station_name"] = name
        row[f"{side}_station_id"] = _STATION_IDS[
            (len(name or "") + rng.randrange(2)) % len(_STATION_IDS)
        ]
        row[f"{side}_lat"] = f"{lat + rng.uniform(-0.006, 0.002):.5f}"
        row[f"{side}_lng"] = f"{lng + rng.uniform(-0.001, 0.001):.5f}"
        if rng.random() < 0.1:
            row[f"{side}_lat"] = rng.choice(_EDGE_CASE_COORDINATES)
    if rng.random() < 0.05:
        row["started_at"] = f"  {row['started_at']} "
    return row
