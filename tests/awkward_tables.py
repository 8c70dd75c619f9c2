"""Small landing tables dominated by edge cases: nulls, ties, boundary values and malformed JSON.

All data is synthetic, including the deliberately corrupted payloads.
"""

import json
from pathlib import Path
from random import Random

from skytally.sources import landed
from tests.builders import (
    DAY,
    as_record,
    as_state,
    timestamp_at,
    make_delivery,
    write_landing_file,
    make_poll,
    make_report,
)

ADDRESSES = ["000001"] * 4 + [
    "a00001",
    "A00001",
    "a00002",
    "a00003",
    "b00004",
    "",
    None,
]
COUNTRIES = [
    "X",
    "X",
    "x",
    "X ",
    " X",
    "",
    'Isle, "The"',
    "霧嶺国",
    "\U0001f6eb",
    "Ａ",
    None,
]
POSITIONS = [
    *[
        (10.0, 50.0),
        (10.05, 50.02),
        (10.3, 50.0),
        (10.0, 35.0),
        (10.0, 34.75),
        (-70.0, 12.0),
    ],
    *[(120.0, -10.0), (120.0, -10.25), (180.0, 0.0), (-180.0, 0.01), (179.98, -0.01)],
    *[
        (-179.97, 0.0),
        (0.0, 90.0),
        (100.0, 89.97),
        (-80.0, 89.98),
        (33.0, -90.0),
        (-0.0, 0.0),
    ],
    *[(180.25, 0.0), (0.0, -90.25), (None, 50.0), (None, None)],
]
REPORT_GAPS = [0, 0, 0, 0.000001, 1, 15, 15, 15.000001, 40, 600, 601, 1800, 1800.000001]
LAGS = [-30, 0, 5, 5, 5.25, 600, 600.000001, 2 * DAY]
FIELD_VALUES = {
    "callsign": ["TST100", "TST100", "tst100", "ZZ9", "", None],
    "baro_altitude": [
        -20.0,
        0.0,
        2999.0,
        3000.0,
        4500.0,
        9000.0,
        9299.0,
        9300.0,
        12000.0,
        None,
    ],
    "on_ground": [False] * 6 + [True, True, None],
    "velocity": [
        -1.0,
        -0.0,
        0.0,
        49.75,
        50.0,
        155.0,
        200.0,
        349.75,
        350.0,
        900.0,
        None,
    ],
    "vertical_rate": [-10.0, 0.0, 0.0, 0.25, 60.0, None],
    "squawk": ["7700", "7700", "7600", "7500", "0421", "", None],
    "ingestion_source": ["batch", "streaming", "streaming", "Batch"],
}
EDGE_CASE_VALUES = [
    *[
        ("velocity", "n/a"),
        ("baro_altitude", "NaN"),
        ("on_ground", "maybe"),
        ("latitude", [1]),
    ],
    *[("time_position", "pending"), ("longitude", "Infinity"), ("true_track", True)],
    *[
        ("vertical_rate", ""),
        ("geo_altitude", "12f"),
        ("last_contact", 1e30),
        ("icao24", None),
    ],
    *[
        ("origin_country", None),
        ("ingestion_source", None),
        ("ingestion_timestamp", "unset"),
    ],
    *[
        ("velocity", "12.5"),
        ("time_position", "1704067200"),
        ("last_contact", 1704067201.0),
    ],
    *[("baro_altitude", 900), ("on_ground", "true"), ("category", {"class": [3]})],
    *[("callsign", "\t TST 7  "), ("ingestion_timestamp", "2024-01-01T05:30:00+05:30")],
]
JSON_CORRUPTIONS = [
    lambda text: text[: len(text) // 2],
    lambda text: text[:-1],
    lambda text: text + " trailing",
    lambda text: text + text,
    lambda text: f"{text},{text}",
    lambda text: f"[{text}]",
    lambda text: text.replace('"', "'"),
    lambda text: text.replace(", ", " ", 3),
    *[
        lambda _, literal=literal: literal
        for literal in ("", "null", "7", "{}", "<html>down</html>")
    ],
]


def generate_edge_case_reports(rng: Random, count: int) -> list[dict]:
    reports, time = [], DAY - 4000.0
    for _ in range(count):
        time += rng.choice(REPORT_GAPS) if rng.random() < 0.4 else 0
        longitude, latitude = rng.choice(POSITIONS)
        row = make_report(
            None if rng.random() < 0.05 else time,
            stamp=time + rng.choice(LAGS),
            icao24=rng.choice(ADDRESSES),
            origin_country=rng.choice(COUNTRIES),
            longitude=longitude,
            latitude=latitude,
            **{name: rng.choice(choices) for name, choices in FIELD_VALUES.items()},
        )
        reports += [row] * rng.choice([1, 1, 1, 1, 2, 3])
    return reports


class _DocumentGenerator:
    """Generate JSON documents from a common pool of reports so that the tables share keys."""

    def __init__(self, rng: Random, reports: list[dict]):
        self.random = rng
        self.named = [
            row for row in reports if None not in (row["icao24"], row["origin_country"])
        ]

    def record(self) -> dict:
        fields = as_record(self.random.choice(self.named))
        if self.random.random() < 0.2:
            fields.update([self.random.choice(EDGE_CASE_VALUES)])
        if self.random.random() < 0.05:
            del fields[self.random.choice(list(fields))]
        return fields

    def records(self) -> list[dict]:
        return [self.record() for _ in range(self.random.choice([0, 1, 1, 2, 5]))]

    def text(self, document: dict | list) -> str:
        text = json.dumps(
            document, indent=self.random.choice([None, None, 1]), ensure_ascii=False
        )
        return (
            self.random.choice(JSON_CORRUPTIONS)(text)
            if self.random.random() < 0.2
            else text
        )

    def body(self) -> str:
        lengths = [0, 16] + [17] * 10 + [18]
        states = [
            [*as_state(record), 3][: self.random.choice(lengths)]
            for record in self.records()
        ]
        states = self.random.choice([states] * 8 + [[None, *states], None])
        return self.text(
            {"time": self.random.choice([1704067200, None]), "states": states}
        )

    def payload(self, envelope_fraction: float) -> str | None:
        if self.random.random() < 0.02:
            return None
        if self.random.random() > envelope_fraction:
            return self.text(self.record())
        flights = self.random.choice([self.records()] * 9 + [None])
        count_metadata = {
            "flight_count": self.random.choice(
                [len(flights or [])] * 5 + [2, 1.5, "many"]
            )
        }
        metadata = self.random.choice([count_metadata] * 6 + [None, "none"])
        return self.text({"metadata": metadata, "flights": flights})


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write each table as a directory of three files, with deliveries ordered by receipt time."""
    rng = Random(seed)
    reports = generate_edge_case_reports(rng, 1500)
    generator = _DocumentGenerator(rng, reports[-400:])
    polls = [
        make_poll(
            poll_id,
            run_id=poll_id % 2,
            poll_mode=rng.choice(["batch", "streaming", "replay"]),
            fetched_at=timestamp_at(poll_id // 3 * 1500.5),
            http_status=None if 40 < poll_id < 66 else rng.choice([200] * 9 + [503]),
            body=None if poll_id % 37 == 0 else generator.body(),
        )
        for poll_id in range(300)
    ]

    def generate_deliveries(envelope_fraction: float) -> list[dict]:
        return [
            make_delivery(
                delivery_id,
                generator.payload(envelope_fraction),
                message_id=rng.randrange(200),
                received_at=timestamp_at(delivery_id // 4 * 30),
                attributes=rng.choice(
                    [None, *({"flight_count": n} for n in ("1", "2", "?"))]
                ),
            )
            for delivery_id in range(400)
        ]

    contents = [generator.record()] + [generator.records() for _ in range(150)]
    archive_files = [
        {
            "object_path": f"{n}.json",
            "written_at": timestamp_at(n),
            "content": generator.text(content),
        }
        for n, content in enumerate(contents)
    ]
    activity_log = [
        {
            "execution_timestamp": timestamp_at(rng.randrange(3 * DAY)),
            "pipeline": rng.choice(["batch_ingestion", "stream_subscriber", "other"]),
            "record_count": rng.choice([None, 0, 3, 40]),
            "status": rng.choice(["SUCCESS", "WARNING", "FAILED", "FAILED", "success"]),
            "error_message": rng.choice(
                [None, "", "Timeout", 'line one\n"two"', "timeout"]
            ),
        }
        for _ in range(120)
    ]
    tables = {
        landed.FLIGHTS_RAW: rng.sample(reports[:-200], len(reports) - 200),
        landed.API_SNAPSHOTS: polls,
        landed.ENVELOPE_MESSAGES: generate_deliveries(0.9),
        landed.FLAT_MESSAGES: generate_deliveries(0.1),
        landed.ARCHIVE_FILES: archive_files,
        landed.ACTIVITY_LOG: activity_log,
    }
    for table, rows in tables.items():
        rows_per_file = len(rows) // 3 + 1
        for start in range(0, len(rows), rows_per_file):
            write_landing_file(
                Path(table.path_in(str(output_dir))),
                rows[start : start + rows_per_file],
                table.schema,
            )
