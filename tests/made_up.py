"""Synthetic test data, much of it deliberately malformed."""

import json
import math
import random
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wellwarden import schemas
from wellwarden.session import create_local_df

SCHEMAS = {
    "telemetry_readings": schemas.FILE_FEED,
    "telemetry_messages": schemas.MESSAGES,
    "work_orders": schemas.WORK_ORDERS,
    "failure_events": schemas.FAILURES,
    "work_order_changes": schemas.ORDER_CHANGES,
    "failure_changes": schemas.FAILURE_CHANGES,
    "kpi_archive": schemas.KPI_EXPORT,
    "kpi_requests": schemas.KPI_REQUESTS,
    "quality_rules": schemas.QUALITY_RULES,
}

# Schemas of the parsed inputs to the analyses.
READINGS_SCHEMA = schemas.SILVER[:7]
FAILURES_SCHEMA = "asset_id string, failure_ts timestamp"
ORDERS_SCHEMA = (
    "work_order_id string, asset_id string, start_ts timestamp, end_ts timestamp, issue_code string,"
    " downtime_minutes double"
)

INVALID_TIMESTAMPS = [
    None,
    "",
    "pending",
    "2025-03-31",
    "2025-03-31T10:00",
    "2025-3-31T10:00:00",
    "2025-02-30T10:00:00Z",
    "2025-13-01T10:00:00Z",
    "2025-03-31T24:00:00Z",
    "2025-03-31T10:00:60Z",
    "2025-03-31t10:00:00z",
    "2025-03-31T10:00:00.Z",
    "2025-03-31T10:00:00.1234567Z",
    "2025-03-31T10:00:00+0100",
    "2025-03-31T10:00:00 UTC",
    " 2025-03-31T10:00:00Z",
    "2025-03-31T10:00:00Z\n",
    "0000-01-01T00:00:00Z",
    "٢٠٢٥-03-31T10:00:00Z",
]

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
_ASSETS = ["HOT"] * 6 + [
    "PMP-1",
    "PMP-1",
    "pmp-1",
    " PMP-1",
    'it\'s "x"',
    "",
    None,
    "￮",
    "😀",
]
_DAYS = [
    datetime(2025, 3, 30),
    datetime(2025, 3, 31),
    datetime(2025, 4, 1),
    datetime(2025, 4, 9),
]
_DAYS += [datetime(2025, 4, day) for day in (10, 16, 20, 21, 22)]
_BOUNDARY_TIMESTAMPS = [
    datetime(2024, 4, 28),
    datetime(2025, 4, 28),
    datetime(2025, 4, 29),
    datetime(1970, 1, 1),
]
_ONE_MICROSECOND = timedelta(microseconds=1)
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"{",
    b"{}",
    b"[]",
    b"null",
    b"17",
    b"\xff\xfe",
    b'{"asset_id": "\xff"}',
]
_MALFORMED_PAYLOADS += [
    b'{"asset_id": "HOT"} x',
    b'[{"asset_id": "HOT"}]',
    b"{'asset_id': 'HOT'}",
    b'{"asset_id": "HO',
]


def at(text: str) -> datetime:
    """Parse a day and optional time, such as ``"21 06:30"``, as a UTC timestamp in April 2025."""
    return datetime.fromisoformat(f"2025-04-{text}").replace(tzinfo=UTC)


def table(
    spark: SparkSession, schema: StructType | str, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows, filling missing trailing columns with nulls."""
    return create_local_df(
        spark, rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def message(
    seq: int,
    received_at: datetime,
    asset: str,
    event_time: datetime | None = None,
    **fields: object,
) -> tuple:
    """Build a telemetry message row. The event time defaults to the arrival time."""
    reading = {
        "asset_id": asset,
        "event_ts": (event_time or received_at).isoformat(),
        **fields,
    }
    return seq, received_at, json.dumps(reading).encode()


class Stopped(Exception):
    """Raised to simulate the application being killed."""


def inject_crash_once(
    monkeypatch: pytest.MonkeyPatch,
    target: object,
    name: str,
    when: Callable[..., bool] = lambda *_: True,
) -> None:
    """Patch a function to raise ``Stopped`` instead of running on the first call that satisfies ``when``."""
    original = getattr(target, name)

    def wrapper(*args: object, **kwargs: object) -> object:
        if when(*args):
            monkeypatch.setattr(target, name, original)
            raise Stopped
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)


def write_dataset(output_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write each table to Parquet and return the dataset directory. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate all nine tables on a coarse time grid, so timestamps often tie or fall on rule boundaries."""
    rng = _RandomDataGenerator(seed)
    readings = [rng.reading(rng.time_text(rng.instant())) for _ in range(1500)]
    for step in range(400):
        base_reading = rng.reading(
            (datetime(2025, 3, 31, 12) + step * timedelta(minutes=4)).isoformat()
        )
        vibration = (
            40.0
            if step % 97 == 96
            else 2.5 if 100 < step < 160 else rng.randint(200, 300) / 100
        )
        readings.append(
            [
                "HOT",
                base_reading[1],
                60.0 + step // 9,
                vibration,
                *base_reading[4:6],
                "RUNNING",
                "C",
                "kPa",
            ]
        )
    line_numbers = rng.sample(range(-50, 10 * len(readings)), len(readings))

    orders = [rng.order(index) for index in range(250)]
    failures = [rng.failure(rng.instant()) for _ in range(200)]
    outage_times = [
        day + timedelta(hours=hours) for day in _DAYS[:5] for hours in (0, 7)
    ]
    for outage_ts in outage_times:
        for _ in range(8):
            failure_ts = (
                outage_ts
                + timedelta(seconds=rng.randint(-4, 4))
                + rng.choice([0, 0, 1]) * _ONE_MICROSECOND
            )
            failures.append(
                [f"GRID-{rng.randint(1, 25)}", rng.time_text(failure_ts), "GRID"]
            )
    archive = [rng.kpi_row() for _ in range(300)]
    return {
        "telemetry_readings": [
            [line_no, *row] for line_no, row in zip(line_numbers, readings)
        ],
        "telemetry_messages": rng.messages(900),
        "work_orders": orders + orders[:20],
        "failure_events": failures + failures[:20] + [[None, None, None]],
        "kpi_archive": archive + archive[:30] + [archive[0]] * 100,
        "kpi_requests": [rng.request(request_id) for request_id in range(120)],
        "quality_rules": [rng.rule(rule_id) for rule_id in range(60)],
        "work_order_changes": rng.journal(orders),
        "failure_changes": rng.journal(failures),
    }


class _RandomDataGenerator(random.Random):
    def instant(self) -> datetime:
        aligned_ts = self.choice(_DAYS) + self.randrange(48) * timedelta(minutes=30)
        return (
            self.choice(_BOUNDARY_TIMESTAMPS) if self.random() < 0.02 else aligned_ts
        ) + self.choice([0, 0, 0, 0, 1, -1]) * _ONE_MICROSECOND

    def time_text(self, ts: datetime) -> str | None:
        if self.random() < 0.05:
            return self.choice(INVALID_TIMESTAMPS)
        tz = timezone(timedelta(minutes=self.choice([0, 330, -360])))
        local_ts = ts.replace(tzinfo=UTC).astimezone(tz)
        return self.choice(
            [
                ts.isoformat(),
                ts.isoformat(" "),
                f"{ts.isoformat()}Z",
                local_ts.isoformat(),
            ]
        )

    def measure(self, low: int, high: int) -> float | None:
        return (
            self.choice([None, math.nan, 0.0, -2.5])
            if self.random() < 0.2
            else self.randint(8 * low, 8 * high) / 8
        )

    def reading(self, event_ts: str | None) -> list:
        sensor_values = [
            self.measure(40, 90),
            self.measure(3, 6),
            self.measure(500, 900),
            self.measure(10, 140),
        ]
        status = self.choice(
            ["RUNNING"] * 6 + ["DOWN"] * 4 + ["down", "DOWN ", "", None]
        )
        temperature_unit = self.choice(
            ["C"] * 6 + [" c ", "F", "f", "K", "", "C\n", None]
        )
        pressure_unit = self.choice(
            ["kPa"] * 6 + ["KPA ", "psi", "Bar", "KPa", "", None]
        )
        return [
            self.choice(_ASSETS),
            event_ts,
            *sensor_values,
            status,
            temperature_unit,
            pressure_unit,
        ]

    def messages(self, count: int) -> list:
        arrival_times = sorted(
            datetime(2025, 4, 20) + self.randrange(144) * timedelta(minutes=30)
            for _ in range(count)
        )
        rows = [
            [7 * seq - 20, ts.replace(tzinfo=UTC), self.payload(ts)]
            for seq, ts in enumerate(arrival_times)
        ]
        return self.sample(rows, count)

    def payload(self, received_at: datetime) -> bytes | None:
        if self.random() < 0.06:
            return self.choice(_MALFORMED_PAYLOADS)
        lag = timedelta(
            hours=self.choice([0, 0, 0, 0.5, 1, 1, -1, -1, 3, 11 * 24, -24, 365 * 24])
        )
        event_ts = self.time_text(
            received_at - lag + self.choice([0, 0, 0, 0, 1, -1]) * _ONE_MICROSECOND
        )
        fields = dict(zip(schemas.TELEMETRY.names, self.reading(event_ts)))
        if self.random() < 0.3:
            name = self.choice([*schemas.SENSORS, "Status", "diag", 'odd "name"', ""])
            fields[name] = self.choice(
                [
                    "7.5",
                    "NaN",
                    "{}",
                    "true",
                    "}\\",
                    True,
                    [1],
                    {"asset_id": "inner"},
                    7,
                    None,
                ]
            )
        if self.random() < 0.05:
            fields[self.choice(["asset_id", "status"])] = self.choice([17, True, [1]])
        sampled_fields = self.sample(
            list(fields.items()), len(fields) - (self.random() < 0.1)
        )
        return json.dumps(
            dict(sampled_fields), ensure_ascii=self.random() < 0.5
        ).encode() + self.choice([b"", b"", b" \n"])

    def order(self, order_number: int) -> list:
        start = self.instant()
        minutes = self.choice([0, -30, 30, 30, 60, 60, 90, 120, 1500])
        return [
            self.choice([f"JOB-{order_number}"] * 6 + ["JOB-0", "", None]),
            self.choice(_ASSETS + ["UNHEARD"]),
            self.time_text(start),
            self.time_text(start + timedelta(minutes=minutes)),
            self.choice(
                ["RESEAL"] * 4
                + ["INSPECTION"] * 3
                + [" reseal ", 'see "log",\r\nline\\2 点検', "", None]
            ),
            self.choice(
                [float(minutes)] * 5 + [minutes + 1.0, minutes + 1.25, math.nan, None]
            ),
        ]

    def failure(self, failure_ts: datetime) -> list:
        failure_type = self.choice(
            ["BEARING", "BEARING", "SEAL", "seal", ' "x"\n\\ é', "", None]
        )
        return [
            self.choice(_ASSETS + ["UNHEARD"]),
            self.time_text(failure_ts),
            failure_type,
        ]

    def journal(self, records: list) -> list:
        changes = []
        for seq in self.sample(range(-50, 2000), 500):
            key = self.choice([0, self.randrange(80), self.randrange(80)])
            recorded_at = (
                self.choice([*_DAYS, datetime(2025, 4, 17)])
                + self.choice([0, 0, 1, -1]) * _ONE_MICROSECOND
            )
            is_deleted = self.choice([False, False, False, None, True])
            changes.append(
                [
                    seq,
                    recorded_at.replace(tzinfo=UTC),
                    key,
                    is_deleted,
                    *self.choice(records[key::80]),
                ]
            )
        return changes

    def day(self) -> date:
        return self.choice(
            [date(2024, 12, 28), date(2025, 1, 29), date(2025, 4, 17)]
        ) + timedelta(self.randrange(6))

    def kpi_row(self) -> list:
        edge_cases = [
            None,
            "",
            "n/a",
            "NaN",
            "1,204.5",
            "1.5e1",
            " 2.75 ",
            "-2.5",
            "+.5",
            "7.",
            "1e999",
            "0x10",
            "1d",
            "90",
        ]
        kpi_values = [
            (
                self.choice(edge_cases)
                if self.random() < 0.3
                else str(self.randint(160, 208) / 2)
            )
            for _ in range(8)
        ]
        day = self.choice(
            [str(self.day())] * 12
            + [f" {self.day()} ", "2025-02-30", "2025-1-5", "subtotal", None]
        )
        return [
            self.choice(_ASSETS + [f"SEP-{index}" for index in range(10)]),
            day,
            *kpi_values,
        ]

    def request(self, request_id: int) -> list:
        limit = self.choice([None, None, 1, 3, 30, 5000, 5001, 0, -1])
        date_bounds = [self.choice([None, self.day()]) for _ in range(2)]
        return [
            request_id,
            limit,
            self.choice(_ASSETS + [None, None, "UNHEARD"]),
            *date_bounds,
        ]

    def rule(self, rule_id: int) -> list:
        suite = self.choice(["silver"] * 5 + ["gold"] * 5 + ["Gold", None])
        valid_columns = (
            [*schemas.SILVER.names, "event_ts_epoch"]
            if suite == "silver"
            else schemas.GOLD.names
        )
        rule_type = self.choice(
            [
                "not_null",
                "not_null",
                "between",
                "between",
                "between",
                "unique",
                "increasing",
                None,
            ]
        )
        columns = self.choice(
            [[self.choice(valid_columns)]] * 8
            + [valid_columns[:2], valid_columns[:1] * 2, ["ASSET_ID"], [None], [], None]
        )
        return [
            rule_id,
            suite,
            rule_type,
            columns,
            self.choice([None, 0.0, 85.0, math.nan]),
            self.choice([None, 100.0]),
        ]
