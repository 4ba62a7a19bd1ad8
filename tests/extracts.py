"""Builders for synthetic test extracts, including an empty extract and one sampled from edge-case values.

Sampling from low-cardinality value sets produces frequent ties, duplicates and nulls, and puts many values exactly
on the jobs' thresholds. All names and addresses are fictional.
"""

import base64
import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from timepoint.functions.clock import midnight_epoch
from timepoint.schemas import FEED_TYPES, TABLE_COLUMNS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
}

NOON_EPOCH = midnight_epoch(dt.date(2026, 3, 10)) + 12 * 3600
NAN, INFINITY = float("nan"), float("inf")
URLS = [
    "https://a.example/rt",
    "https://b.example/?>>>~" + "x" * 80,
    " https://ö.example/ ",
]
FEED_KEYS = [
    *(base64.urlsafe_b64encode(url.encode()).decode().rstrip("=") for url in URLS),
    "00123",
    "a=b/c d",
]
AGENCIES = ["north", "North", "süd", "a/b"]
SYSTEMS = [None, "", "default", "bus", "rail/1"]
DAYS = [dt.date(2026, 3, day) for day in (5, 7, 8, 10, 12)]
TRIPS = ["t1", "T1", "t2", "t3", ""]
ROUTES = ["1", "10", "Ｒ", "😀"]
STOPS = ["s1", "s10", "S2", "s3", "é", "s>4"]
STOP_SEQUENCES = [0, 1, 2, 3, 10]
START_DATES = [
    "20260307",
    "20260308",
    "20260308",
    "2026-03-08",
    "20260230",
    "20260308\n",
]
TIMES = [
    "6:59:59",
    "07:00:00",
    "7:00:00",
    "07:05:00",
    "07:10:00",
    "08:00:00",
    "25:10:00",
    "7:5:00",
    "07:61:00",
    None,
]
VALID_COORDINATES = [
    (40.0, -75.0),
    (40.0, -75.0),
    (-0.0004, 0.0004),
    (-16.8, 179.9995),
    (-16.8, -179.9999),
    (89.9995, 10.0),
]
INVALID_COORDINATES = [
    (0.0, 0.0),
    (None, 5.0),
    (NAN, 5.0),
    (5.0, NAN),
    (90.5, 0.0),
    (90.0, 180.0),
    (1.0, -INFINITY),
]


def write_extract(folder: Path, **tables: list[dict]) -> str:
    """Write each table to Parquet. Omitted tables are written empty, and missing columns are null."""
    for name, columns in TABLE_COLUMNS.items():
        schema = pa.schema(
            [(column, ARROW_TYPES[dtype]) for column, dtype in columns.items()]
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def march_date(day: int) -> dt.date:
    return dt.date(2026, 3, day)


def make_feed_row(day: int = 10, feed: str = "feed", **fields: object) -> dict:
    """Build a row for any feed table, with the given day of March 2026 as its partition date."""
    return {"date": march_date(day), "base64url": feed, **fields}


def entry(entry_no: int, **fields: object) -> dict:
    """Build an inventory entry for the default feed of `make_feed_row`."""
    feed_fields = {
        "url": "https://town.example/rt",
        "base64url": "feed",
        "feed_type": "vehicle_positions",
    }
    coverage = {
        "date_min": march_date(9),
        "date_max": march_date(11),
        "total_bytes": 3000,
    }
    return {
        "entry_no": entry_no,
        "agency_id": "town",
        "agency_name": "Town",
        **feed_fields,
        **coverage,
        **fields,
    }


class EdgeCaseTables:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def write(self, folder: Path) -> str:
        return write_extract(
            folder,
            vehicle_positions=self.with_repeats(
                [self.position() for _ in range(4000)] + self.frozen_positions()
            ),
            trip_updates=self.with_repeats([self.trip_update() for _ in range(3000)]),
            service_alerts=self.with_repeats([self.alert() for _ in range(400)]),
            feed_inventory=[
                self.entry(entry_no) for entry_no in self.random.sample(range(100), 24)
            ],
            feed_requests=[self.request(request_id) for request_id in range(200)],
            local_files=self.local_files(),
            agency_zones=[
                {"agency_id": "north", "agency_timezone": "Australia/Lord_Howe"},
                {"agency_id": "North", "agency_timezone": "Mars/Olympus"},
                {"agency_id": "a/b", "agency_timezone": "America/Los_Angeles"},
            ],
            stops=self.with_repeats(self.stops()),
            scheduled_trips=self.with_repeats(self.scheduled_trips()),
            stop_times=self.with_repeats(self.stop_times()),
        )

    def one(self, values, null: float = 0.08):
        return None if self.random.random() < null else self.random.choice(values)

    def some(self, values) -> list:
        return [value for value in values if self.random.random() < 0.8]

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.random.choices(rows, k=len(rows) // 20)
        self.random.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def epoch(self) -> int | None:
        """Sample a timestamp within a second of a whole minute, near UTC midnight or the DST transition."""
        base_epoch = midnight_epoch(dt.date(2026, 3, 8)) + 3600 * self.random.choice(
            [0, 0, 0, 1, 6, 7, 96]
        )
        timestamp = (
            base_epoch
            + 60 * self.random.randint(-20, 20)
            + self.random.choice([0, 0, 0, 1])
        )
        return self.one([timestamp] * 20 + [0, -30], null=0.04)

    def place(self) -> tuple:
        if self.random.random() < 0.1:
            return self.random.choice(INVALID_COORDINATES)
        return tuple(
            value + 0.00021 * self.random.randint(-3, 2)
            for value in self.random.choice(VALID_COORDINATES)
        )

    def snapshot(self) -> dict:
        return {
            "date": self.random.choice(DAYS),
            "base64url": self.random.choice(
                [*FEED_KEYS, FEED_KEYS[0], FEED_KEYS[0], "unlisted"]
            ),
            "feed_url": self.one(URLS),
            "feed_timestamp": self.epoch(),
            "entity_id": self.one(["e1", "E1", "", "  ", "\t"]),
        }

    def trip(self) -> dict:
        return {
            **self.snapshot(),
            "trip_id": self.one([*TRIPS, "extra"]),
            "route_id": self.one(ROUTES),
            "direction_id": self.one([0, 1]),
            "start_date": self.one(START_DATES),
            "schedule_relationship": self.one([0] * 20 + [1, 3]),
            "vehicle_id": self.one(["v1", "V1", "v1 ", ""]),
            "vehicle_label": self.one(["車両"]),
        }

    def position(self) -> dict:
        return {
            **self.trip(),
            **dict(zip(["latitude", "longitude"], self.place())),
            "bearing": self.one([0.0, 360.0, 360.5, -1.0, NAN]),
            "odometer": self.one([0.0, -1.0, INFINITY, NAN]),
            "speed": self.one(
                [0.0] * 80 + [6.0, 6.5, 12.0, 60.0, 60.5, -1.0] * 15 + [NAN]
            ),
            "current_stop_sequence": self.one(STOP_SEQUENCES),
            "stop_id": self.one(STOPS),
            "current_status": self.one([1, 1, 1, 1, 0, 2, 3, -1]),
            "timestamp": self.epoch(),
            "occupancy_percentage": self.one([-1, 0, 89, 90, 140]),
        }

    def frozen_positions(self) -> list[dict]:
        start = midnight_epoch(dt.date(2026, 3, 8)) - 450
        fetch_times = [start + 150 * step for step in range(12)] + [
            start + 9000 * step for step in range(1, 40)
        ]
        vehicle = {"base64url": FEED_KEYS[0], "vehicle_id": "stuck"}
        return [
            {
                **self.position(),
                **vehicle,
                "feed_timestamp": fetch_time,
                "timestamp": self.random.choice([5] * 5 + [6]),
            }
            for fetch_time in fetch_times
        ]

    def trip_update(self) -> dict:
        delays = [-1801, -1800, -61, -60, 0, 300, 301, 1800, 86400]
        return {
            **self.trip(),
            "trip_timestamp": self.epoch(),
            "trip_delay": self.one(delays),
            "stop_sequence": self.one(STOP_SEQUENCES),
            "stop_id": self.one(STOPS),
            "arrival_delay": self.one(delays, null=0.3),
            "arrival_time": self.epoch(),
            "departure_delay": self.one(delays, null=0.3),
            "departure_time": self.epoch(),
            "stop_schedule_relationship": self.one([0, 0, 1, 2]),
        }

    def alert(self) -> dict:
        content = {
            "header_text": self.one(["", "Ｚ", "😀", 'a "b"\n<i>'], null=0.3),
            "description_text": self.one(["long " * 4000], null=0.9),
            "cause": self.one([1, 3, 12]),
            "active_period_start": self.epoch(),
            "active_period_end": self.epoch(),
        }
        return {
            **self.snapshot(),
            **(content if self.random.random() < 0.5 else {}),
            "route_id": self.one(ROUTES, null=0.4),
            "trip_route_id": self.one(ROUTES, null=0.4),
        }

    def entry(self, entry_no: int) -> dict:
        return {
            "entry_no": entry_no,
            "url": self.random.choice(URLS),
            "base64url": self.random.choice([*FEED_KEYS, "absent"]),
            "agency_id": self.random.choice(AGENCIES),
            "agency_name": f'Agency "{entry_no}"',
            "system_id": self.random.choice(SYSTEMS),
            "system_name": self.one(["", f"System {entry_no}"], null=0.3),
            "feed_type": self.random.choice([*FEED_TYPES, *FEED_TYPES, "fares"]),
            "date_min": self.random.choice(DAYS[:3]),
            "date_max": self.random.choice(DAYS),
            "total_records": self.one([0, 500]),
            "total_bytes": self.random.choice(
                [-7, 0, 999, 1250, 1350, 999_999, 10**6, 10**13]
            ),
        }

    def request(self, request_id: int) -> dict:
        suffixes = ["", "", "/", "/default", "/bus", "/rail/1", "/rail"]
        selectors = [
            agency + suffix
            for agency in [*AGENCIES, "", " north"]
            for suffix in suffixes
        ]
        return {
            "request_id": request_id,
            "selector": self.one(selectors, null=0.4),
            "feed_type": self.one([*FEED_TYPES, "TRIP_UPDATES"]),
            "feed_url": self.one(URLS, null=0.5),
            "feed_base64": self.one([*FEED_KEYS, "../..", "", "k" * 400], null=0.5),
            "start_date": self.one(DAYS, null=0.2),
            "end_date": self.one(DAYS, null=0.2),
        }

    def local_files(self) -> list[dict]:
        filenames = ["", "data.parquet", "DATA.PARQUET", "data.parquet.tmp"]
        return [
            {
                "file_path": f"{feed_type}/date={day}/base64url={key}/{self.random.choice(filenames)}"
            }
            for feed_type in FEED_TYPES
            for day in DAYS
            for key in FEED_KEYS
        ]

    def stops(self) -> list[dict]:
        coords = [self.place() for _ in range(10)]
        return [
            {
                "agency_id": agency,
                "stop_id": stop,
                **dict(zip(["stop_lat", "stop_lon"], self.random.choice(coords))),
            }
            for agency in AGENCIES
            for stop in self.some(STOPS)
        ]

    def scheduled_trips(self) -> list[dict]:
        return [
            {
                "agency_id": agency,
                "trip_id": trip,
                "service_date": day,
                "route_id": self.random.choice(ROUTES[:2]),
                "direction_id": self.one([0], null=0.3),
                "block_id": self.one(["b1", "b2"]),
            }
            for agency in [*AGENCIES, "untimed"]
            for trip in TRIPS
            for day in self.some(DAYS)
        ]

    def stop_times(self) -> list[dict]:
        stops_by_trip = {
            **dict.fromkeys(TRIPS, STOPS),
            "ferry": ["pier", "isle"],
            "lone": ["lone"],
        }
        return [
            {
                "agency_id": agency,
                "trip_id": trip,
                "stop_sequence": sequence,
                "stop_id": self.random.choice(stops),
                "arrival_time": self.random.choice(TIMES[1:]),
                "departure_time": self.random.choice(TIMES[:5] * 3 + TIMES),
            }
            for agency in AGENCIES
            for trip, stops in stops_by_trip.items()
            for sequence in self.some(STOP_SEQUENCES)
        ]
