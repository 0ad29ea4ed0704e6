"""A small snapshot of edge-case rows. All data, including the malformed text, is synthetic."""

import random
from datetime import datetime, timedelta
from itertools import product

from airledger.schemas import FEED_MEASURES
from tests.building import ago, city, line, reading, make_response

REGISTRY = [
    city(
        "alba",
        name='Alba, "Old"',
        lat=30.0,
        lon=31.0,
        population=4_000_000,
        aqi_grid="pair",
    ),
    city(
        "brin",
        name=" Brin ",
        governorate="South",
        lat=30.05,
        lon=31.0,
        population=1_000_000,
        aqi_grid="pair",
    ),
    city(
        "cora",
        name=None,
        governorate=None,
        lat=30.0,
        lon=31.0,
        population=None,
        aqi_grid="",
    ),
    city("dune", name="", lat=30.14, lon=31.0, population=-5),
    city("east", name="Twin", lat=10.0, lon=179.97),
    city("west", name="Twin", lat=10.0, lon=-179.97, aqi_grid="east"),
    city("pole", name="Ωμέγα\nline", lat=89.99, lon=0.0),
    city("polf", name="𝔘pper", lat=89.99, lon=180.0),
    city("lost", name="￦", lat=float("nan"), lon=31.0),
    city("wild", lat=95.0, lon=31.0),
    city("mirror", lat=30.3, lon=31.2),
    city("blank"),
    city("void"),
    city("soon"),
    city("mute"),
]

EDITS = [
    (1, ago(5), "upsert", *city("ghost", population=2_000_000)),
    (3, ago(4), "upsert", *city("alba", name=None)),
    (2, ago(4), "remove", *city("alba")),
    (4, ago(3), "remove", *city("brin")),
    (5, ago(9), "upsert", *city("brin")),
    (6, ago(1), "Remove", *city("cora")),
    (7, ago(1), "remove", *city("nobody")),
]

RULES = [
    (1, "low", "pm2_5", "outside", 0.0, None, True, "error", None),
    (2, "low", "pm10", "outside", float("nan"), 30.0, False, "warn", ""),
    (3, "upside down", "ozone", "outside", 30.0, 10.0, True, "warn", "x"),
    (4, "holes", "temperature_c", "missing", None, None, True, "warn", "x"),
    (5, "feed name", "temperature_2m", "missing", None, None, True, "warn", "x"),
    (6, "nothing", None, None, None, None, False, "error", "x"),
]


def readings() -> list[tuple]:
    rng = random.Random(7)

    def generate_measure() -> float | None:
        invalid_values = [None, float("nan"), float("inf"), -999.0, 2500.0]
        return (
            rng.choice(invalid_values)
            if rng.random() < 0.06
            else rng.randrange(100, 450) / 10
        )

    # Two time ranges: one spans Cairo's DST transition, the other the run's as-of time.
    timestamps = [
        datetime(2025, 10, 29, 12) + timedelta(hours=h) for h in range(60)
    ] + [ago(h) for h in range(-5, 60)]
    rows = []
    for city_id in [entry[0] for entry in REGISTRY[:10]] + ["ghost", "ALBA ", None]:
        for observed_at in timestamps:
            if rng.random() < 0.03:
                observed_at += timedelta(minutes=30, microseconds=rng.choice([0, 1]))
            for _ in range(rng.choice([0, 1, 1, 1, 2, 2, 3, 3, 3, 3])):
                ingested_at = (
                    None
                    if rng.random() < 0.05
                    else observed_at
                    + timedelta(hours=rng.choice([-7.5, -1, 0, 6, 6, 80]))
                )
                measures = {name: generate_measure() for name in FEED_MEASURES}
                measures["us_aqi"] = rng.choice([None, 50, 99.5, 140, 140.5])
                if rng.random() < 0.03:
                    measures["us_aqi"] = 301.0
                if city_id == "dune" and observed_at.day == 30:
                    measures["pm2_5"] = 20.0
                rows += [
                    reading(city_id, observed_at, ingested_at, **measures)
                ] * rng.choice([1, 1, 2])
    rows += [
        ("mirror", *row[1:]) for row in rows if row[0] == "alba" and row[1] > ago(40)
    ]
    rows += [reading("blank", datetime(2025, 10, 1, h)) for h in (1, 2)] + [
        reading("void", datetime(2025, 10, 1, 2))
    ]
    return rows + [
        reading("soon", ago(-30), pm2_5=1.0),
        reading("alba", None),
        reading(None, None, None),
    ]


def lines() -> list[tuple]:
    valid_lines = [
        line(city_id, f"2025-11-0{day}T0{hour}:00", pm2_5=day + hour + len(city_id))
        for city_id, day, hour in product(("alba", "ghost"), (2, 9), range(3))
    ]
    edge_case_lines = [
        "",
        "  ",
        "\t",
        "[]",
        "null",
        '{"city_id":"alba","observed_at":"2025-11',
        valid_lines[0] + valid_lines[1],
        line(None, "2025-11-02T01:00"),
        line(
            "",
            "2025-11-02 01:00:30+02:00",
            None,
            pm2_5=" 1e1 ",
            pm10="1.5d",
            ozone=[1],
            extra={"a": 1},
        ),
        line("alba", "2025-02-30T01:00"),
        line("alba", "2025-11-02T24:00"),
        line("alba", "2025-11-02T01:00", "yesterday"),
        line(
            "alba",
            "2025-11-02T01:00:00Z",
            "2025-11-10T12:30",
            pm2_5=None,
            us_aqi="NaN",
            temperature_2m=True,
        ),
    ]
    lines_by_file = {
        "2025-11-02.jsonl": edge_case_lines,
        "2025-11-02.jsonl.gz": valid_lines,
        "2025-11-03.jsonl": valid_lines[:2],
        "2025-11-09.jsonl": valid_lines[3:],
        "2025-11-31.jsonl": valid_lines[:1],
        "_by hand [1] 100%+.jsonl": valid_lines[:1] + edge_case_lines[3:5],
        "2025-11-03.jsonl.gz.tmp": [line("brin", "2025-11-03T00:00")],
    }
    rows = [
        (file_name, text)
        for file_name, texts in lines_by_file.items()
        for text in texts
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def responses() -> list[tuple]:
    times = [
        "2025-11-10T00:00",
        "2025-11-10T01:00",
        None,
        5,
        "2025-11-10T00:00",
        "soon",
    ]
    return [
        make_response(1, "alba", "air", "<html>Bad gateway</html>"),
        make_response(
            2,
            "alba",
            "air",
            {
                "time": times,
                "pm2_5": [1, "2.5", 3, 4, 5, 6, 7],
                "pm10": [9],
                "ozone": 3,
            },
        ),
        make_response(
            2,
            "alba",
            "air",
            {
                "time": times,
                "pm2_5": [1, "2.5", 3, 4, 5, 6, 7],
                "pm10": [9],
                "ozone": 3,
            },
        ),
        make_response(3, "alba", "air", {"time": ["2025-11-09T00:00"], "pm2_5": [99]}),
        make_response(
            4,
            "alba",
            "weather",
            {"time": times[1::-1], "temperature_2m": [20, "n/a"], "pm2_5": [8, 8]},
        ),
        make_response(
            5, "brin", "air", {"time": ["2025-11-02T01:00"], "pm2_5": [4]}, past_days=30
        ),
        make_response(6, "brin", "weather", "{}", past_days=30),
        make_response(7, "cora", "air", {"time": times}),
        make_response(8, "cora", "Weather", "{}"),
        make_response(9, "dune", "air", "[]"),
        make_response(10, "dune", "weather", None),
    ]


def tables() -> dict[str, list[tuple]]:
    return {
        "raw_readings": readings(),
        "log_lines": lines(),
        "feed_payloads": responses(),
        "city_registry": REGISTRY,
        "registry_edits": EDITS,
        "check_rules": RULES,
    }
