"""Small synthetic datasets covering each query's boundary conditions, with hand-computed expected results."""

import math
from datetime import date, datetime, timedelta
from itertools import product

from tests.made_up import at, message

# Maps each query name to its input tables and expected rows.
CASES: dict[str, tuple[dict[str, list], list[tuple]]] = {}

_TABLES = {
    "readings": "telemetry_readings",
    "messages": "telemetry_messages",
    "orders": "work_orders",
    "failures": "failure_events",
    "archive": "kpi_archive",
    "order_changes": "work_order_changes",
    "failure_changes": "failure_changes",
}
_SEQUENCED_TABLES = {"readings", "order_changes", "failure_changes"}


def case(query: str, *, gives: list[tuple], **inputs: list) -> None:
    def build_rows(name: str) -> list:
        return (
            [(seq, *row) for seq, row in enumerate(inputs[name], 1)]
            if name in _SEQUENCED_TABLES
            else inputs[name]
        )

    CASES[query] = {_TABLES[name]: build_rows(name) for name in inputs}, gives


def day(day_of_month: int) -> date:
    return date(2025, 4, day_of_month)


def format_timestamp(time: str | datetime | None) -> str | None:
    """Format a datetime, or a shorthand accepted by ``at``, as ISO 8601. Other strings are returned unchanged."""
    try:
        return (time if isinstance(time, datetime) else at(time)).isoformat()
    except ValueError:
        return time


def reading(
    asset, time, status="RUNNING", heat=None, vibration=None, pressure=None, rate=None
):
    return asset, format_timestamp(time), heat, vibration, pressure, rate, status


def order(asset, start, end=None, minutes=None, code=None, name="J"):
    return name, asset, format_timestamp(start), format_timestamp(end), code, minutes


def failure(asset, time, failure_type=None):
    return asset, format_timestamp(time), failure_type


def kpis(asset, day_of_month, availability=None, loss=None):
    return asset, str(day(day_of_month)), None, None, None, availability, loss


def change(recorded_at, key, record, deleted=None):
    return at(recorded_at), key, deleted, *record


case(
    "maintenance_outages",
    orders=[
        order("P", "21 08:00", "21 10:00", 100.0),
        order("P", "21 08:30", "21 09:00", name=None),
        order("P", "21 10:00", "21 11:00", 60.0),
        order("P", "21 11:00:00.000001", "21 12:00:00.000001"),
        *(order("Q", "21 08:00", end, 5.0) for end in ("21 08:00", "21 07:00", None)),
        order(None, "21 08:00", "21 09:00"),
    ],
    gives=[
        ("P", at("21 08:00"), at("21 11:00"), 180.0, 3, 160.0),
        ("P", at("21 11:00:00.000001"), at("21 12:00:00.000001"), 60.0, 1, 0.0),
    ],
)
case(
    "calendar_day_downtime",
    orders=[order("P", "20 18:00", "22", 1.0), *[order("P", "20", "20 06:00")] * 2],
    gives=[("P", day(20), 720.0, 2, 50.0), ("P", day(21), 1440.0, 1, 0.0)],
)
case(
    "concurrent_repairs",
    orders=[
        order("P", "20 12:00", "22 06:00"),
        order("Q", "20 06:00", "20 12:00"),
        order("R", "22 03:00", "22 09:00"),
    ],
    gives=[
        (day(20), 1, at("20 06:00"), 0.75),
        (day(21), 1, at("21"), 1.0),
        (day(22), 2, at("22 03:00"), 0.5),
    ],
)
case(
    "loss_per_outage",
    orders=[order(asset, "21 12:00", "21 12:30") for asset in "PQR"],
    readings=[
        reading("P", "20 12:00", rate=40.0),
        reading("P", "21 10:00", "DOWN", rate=5.0),
        reading("P", "21 11:00", rate=-1.0),
        reading("P", "21 12:00", rate=99.0),
        reading("Q", "20 11:59:59.999999", rate=40.0),
        reading("R", "21 11:00", rate=0.0),
    ],
    gives=[
        ("P", at("21 12:00"), 30.0, at("20 12:00"), 40.0, 20.0),
        ("Q", at("21 12:00"), 30.0, None, None, None),
        ("R", at("21 12:00"), 30.0, at("21 11:00"), 0.0, 0.0),
    ],
)
case(
    "loss_by_failure_type",
    orders=[order("P", "21 12:00", "21 13:00"), order("Q", "21 12:00", "21 12:30")],
    readings=[reading("P", "21 11:00", rate=40.0)],
    failures=[
        failure("P", "20 12:00", "SEAL"),
        failure("P", "20 12:00", "GRID"),
        failure("Q", "20 11:59:59", "SEAL"),
    ],
    gives=[(True, "GRID", 1, 1, 60.0, 40.0), (False, None, 1, 0, 30.0, 0.0)],
)
case(
    "repair_effect",
    orders=[order("P", "21 12:00", "21 13:00")],
    readings=[
        *(
            reading("P", time, vibration=100.0)
            for time in ("20 11:59:59", "21 12:00", "22 13:00")
        ),
        *(reading("P", time, vibration=5.0) for time in ("21 11:00", "21 13:00")),
        reading("P", "20 12:00", vibration=3.0),
        reading("P", "21 14:00", "DOWN", vibration=100.0),
    ],
    gives=[("P", at("21 12:00"), at("21 13:00"), 4.0, 5.0, 25.0)],
)
case(
    "down_episodes",
    readings=[
        *(reading("P", time, "DOWN") for time in ("21 01:00", "23", "24")),
        reading("P", "21 02:00", "running"),
        reading("P", "21 03:00", None),
        reading("P", "23 00:30"),
    ],
    gives=[
        ("P", at("21 01:00"), at("23"), 2, at("23 00:30"), 2850.0),
        ("P", at("24"), at("24"), 1, None, None),
    ],
)
case(
    "downtime_reconciliation",
    orders=[
        *[order("P", "20 23:00", "21 02:00")] * 2,
        order("P", "21 02:00"),
        order("p", "20", "22"),
    ],
    readings=[
        *(reading("P", time, "DOWN") for time in ("20 23:00", "21 02:00")),
        *(reading("P", time) for time in ("21 01:00", "21 03:00")),
        reading("P", "21 04:00", "IDLE"),
    ],
    gives=[("P", day(20), 1, 0, 0, 0), ("P", day(21), 0, 1, 1, 1)],
)
case(
    "work_order_audit",
    readings=[reading("P", "soon")],
    orders=[
        order("P", "21 08:00", "21 09:00", 61.0, name="A"),
        order("P", "21 08:00", "21 09:00", 61.25, name="B"),
        *[order("P", "21 09:00", "21 08:00", -60.0, name="C")] * 2,
        order("p", None, "soon", name=None),
    ],
    gives=[
        ("B", "P", at("21 08:00"), at("21 09:00"), None, 61.25, "mismatch"),
        *[
            (
                "C",
                "P",
                at("21 09:00"),
                at("21 08:00"),
                None,
                -60.0,
                "repeated_id,reversed,bad_minutes",
            )
        ]
        * 2,
        (
            None,
            "p",
            None,
            None,
            None,
            None,
            "no_id,unknown_asset,no_start,no_end,bad_minutes",
        ),
    ],
)
case(
    "unreported_downtime",
    readings=[reading("P", "20 23:59:59"), reading("Q", "soon")],
    orders=[
        order("P", "20", minutes=5.0),
        order("P", "21", minutes=30.0),
        order("P", "21", minutes=15.0, name=None),
    ],
    failures=[failure("Q", "21")] * 2,
    gives=[("P", day(21), 45.0, 1, 0, True), ("Q", day(21), 0.0, 0, 2, False)],
)
case(
    "loss_by_issue_code",
    readings=[reading("P", "21", rate=60.0), reading("Q", "21")],
    orders=[
        *(order("P", start, minutes=90.0, code="A") for start in ("21", "22")),
        order("Q", "21", minutes=30.0, code="A"),
        order("P", "21", minutes=-30.0),
    ],
    gives=[("A", 2, 2, 120.0, 90.0, 1.5), (None, 1, 1, -30.0, -30.0, -0.5)],
)
case(
    "repeat_repairs",
    orders=[
        *(order("P", start, code="A") for start in ("01", "01", "08", "15 00:00:01")),
        order("Q", "02", code="A"),
        order("P", "02", code="a"),
    ],
    gives=[("A", 4, 1, 0.25, 168.0), ("a", 1, 0, 0.0, None)],
)
case(
    "mttr_confidence",
    orders=[
        order("P", None, minutes=minutes, code=code)
        for minutes in [0.0] + [30.0] * 4
        for code in "AAB"
    ],
    gives=[("A", 8, 30.0, 30.0, 30.0)],
)
case(
    "asset_loss_pareto",
    archive=[
        kpis("B", 1, "90", "30"),
        kpis("A", 1, "80", "10"),
        kpis("A", 1, None, "20.004"),
        kpis(None, 1, None, "30"),
        kpis("C", 1, None, "n/a"),
        kpis("D", 1, None, "10"),
    ],
    gives=[
        (1, "A", 30.0, 80.0, 0.3),
        (2, "B", 30.0, 90.0, 0.6),
        (3, None, 30.0, None, 0.9),
        (4, "D", 10.0, None, 1.0),
        (5, "C", 0.0, None, 1.0),
    ],
)
_EXPECTED_MONTHLY_KPIS = {
    date(2025, 3, 1): (1, 0.0, 0.0, 0, 0, 100.0, 0.0, 0.0),
    date(2025, 4, 1): (1, 720.0, 720.0, 1, 2, 50.0, 720.0, 360.0),
}
case(
    "monthly_kpi_rollup",
    readings=[
        reading("P", "2025-04-01T01:00:00+02:00", rate=60.0),
        reading("P", "01", rate=60.0),
    ],
    orders=[order("P", "01", minutes=720.0)],
    failures=[failure("P", "01")] * 2,
    gives=[
        *(
            ("asset_month", "P", month, *metrics)
            for month, metrics in _EXPECTED_MONTHLY_KPIS.items()
        ),
        *(
            ("month", None, month, *metrics)
            for month, metrics in _EXPECTED_MONTHLY_KPIS.items()
        ),
        ("asset", "P", None, 2, 720.0, 720.0, 1, 2, 75.0, 720.0, 1080.0),
        ("fleet", None, None, 2, 720.0, 720.0, 1, 2, 75.0, 720.0, 1080.0),
    ],
)
case(
    "rolling_kpis",
    readings=[reading("P", time, rate=60.0) for time in ("01", "07", "08")],
    orders=[order("P", "01", minutes=720.0)],
    failures=[failure("P", "07")],
    gives=[
        ("P", day(1), 1, 720.0, 720.0, 50.0, 720.0, 0.0),
        ("P", day(7), 2, 720.0, 720.0, 75.0, 720.0, 2160.0),
        ("P", day(8), 2, 0.0, 0.0, 100.0, 0.0, 2880.0),
    ],
)
case(
    "weekly_worst_assets",
    archive=[
        *(kpis(asset, 13, loss="1") for asset in "ABCDEFGHIJK"),
        kpis("K", 14),
        kpis("Z", 20),
        kpis("K", 28),
    ],
    gives=[
        *(
            (day(7), rank, asset, 1.0, None)
            for rank, asset in enumerate("ABCDEFGHIJ", 1)
        ),
        (day(14), 1, "K", 0.0, 11),
        (day(14), 2, "Z", 0.0, None),
        (day(28), 1, "K", 0.0, None),
    ],
)
case(
    "availability_breach_streaks",
    archive=[
        kpis("P", *row)
        for row in [
            (1, "89.99"),
            (2, "95"),
            (2, "10"),
            (3, "90"),
            (4, "50"),
            (5,),
            (6, "50"),
        ]
    ],
    gives=[
        ("P", day(1), day(2), 2, 10.0),
        ("P", day(4), day(4), 1, 50.0),
        ("P", day(6), day(6), 1, 50.0),
    ],
)
case(
    "failure_intervals",
    failures=[
        *(
            failure("P", f"21 {time}")
            for time in ("00:00", "00:10", "00:30", "01:30", "03:00")
        ),
        failure("P", "2025-04-21 02:00:00+02:00", "SEAL"),
        failure("Q", "21"),
    ],
    gives=[
        ("P", 5, at("21"), at("21 03:00"), 45.0, 40.0, 90.0),
        ("Q", 1, at("21"), at("21"), None, None, None),
    ],
)
case(
    "failure_bursts",
    failures=[
        failure("P", f"21 {time}")
        for time in ("00:00", "00:10", "00:20", "00:30:01", "00:31", "00:31")
    ],
    gives=[("P", at("21"), at("21 00:20"), 3, 20.0)],
)
case(
    "failure_survival_curve",
    failures=[
        *(failure("P", time) for time in ("27 20:00", "27 21:00", "28")),
        *(failure("Q", time) for time in ("27 21:00", "27 23:00:01")),
    ],
    gives=[(1, 4, 1, 1, 0.75), (3, 2, 1, 1, 0.375)],
)
# With equal numbers of 1-hour and 4-hour failure intervals, the shape parameter is z / ln(2), where z * tanh(z) = 1.
_WEIBULL_SHAPE = 1.1996786402577 / math.log(2)
_WEIBULL_SCALE = ((1 + 4**_WEIBULL_SHAPE) / 2) ** (1 / _WEIBULL_SHAPE)
case(
    "weibull_failure_fit",
    failures=[failure("P", f"21 {hour:02}:00") for hour in (0, 1, 2, 3, 7, 11, 15, 15)],
    gives=[
        (
            "P",
            6,
            _WEIBULL_SHAPE,
            _WEIBULL_SCALE,
            _WEIBULL_SCALE * math.log(10 / 9) ** (1 / _WEIBULL_SHAPE),
        )
    ],
)
case(
    "failure_repair_response",
    failures=[failure(asset, "20 12:00") for asset in "PQR"],
    orders=[
        order("P", "21 12:00", "21 12:30", name=None),
        *(order("P", "21 12:00", end) for end in (None, "21 13:00", "21 14:00")),
        order("Q", "20 12:00", "20 11:00"),
        *(order("R", start) for start in ("20 11:59:59", "21 12:00:01")),
    ],
    gives=[
        ("P", at("20 12:00"), "J", at("21 12:00"), 1440.0, 1500.0),
        ("Q", at("20 12:00"), "J", at("20 12:00"), 0.0, None),
        ("R", at("20 12:00"), None, None, None, None),
    ],
)
case(
    "pre_failure_conditions",
    failures=[failure(asset, "21 12:00") for asset in "PQ"],
    readings=[
        reading("P", "20 12:00", "RUNNING", 60.0, 2.0, 900.0, 10.0),
        reading("P", "21 11:00", "RUNNING", None, 4.0, 800.0, 30.0),
        reading("P", "21 10:00", "DOWN", 1.0, 9.0, 1.0, 1.0),
        *(
            reading("P", time, "RUNNING", 1.0, 9.0, 1.0, 1.0)
            for time in ("20 11:59:59", "21 12:00")
        ),
    ],
    gives=[
        ("P", at("21 12:00"), 2, 60.0, 4.0, 800.0, 20.0, at("21 11:00")),
        ("Q", at("21 12:00"), 0, *[None] * 5),
    ],
)
_RATES = {"20 22:00": 10.0, "21 01:00": -5.0, "21 02:00": 0.0, "21 18:00": 30.0}
_VIBRATION_SERIES = {
    "far": [1.0, 3.0] * 15 + [7.0],
    "not quite": [1.0, 3.0] * 15 + [6.0],
    "flat": [2.0] * 30 + [99.0],
    "too new": [1.0, 3.0] * 14 + [1.0, 99.0],
}
_VIBRATION_READINGS = [
    reading(asset, f"21 00:{minute:02}", vibration=value)
    for asset, values in _VIBRATION_SERIES.items()
    for minute, value in enumerate(values)
]
# Repeat the eight low/high combinations four times, so the sensors are uncorrelated and each has variance 32/31.
_SENSOR_COMBINATIONS = list(product((69.0, 71.0), (2.0, 4.0), (899.0, 901.0))) * 4
case(
    "multivariate_anomaly_score",
    readings=[
        *(
            reading("P", at("01") - timedelta(hours=lag), "RUNNING", *values)
            for lag, values in enumerate(_SENSOR_COMBINATIONS, 1)
        ),
        *(reading(asset, "01", "RUNNING", 74.0, 3.0, 900.0) for asset in "PQ"),
        reading("P", "02", "RUNNING", 74.0, 3.0, 901.0),
    ],
    gives=[
        ("P", at("01"), 15.5, False),
        ("P", at("02"), 17 * 31 / 32, True),
        ("Q", at("01"), None, None),
    ],
)
case(
    "duplicate_reading_keys",
    readings=[
        reading("P", "21", heat=math.nan),
        reading("P", "2025-04-21 02:00:00+02:00"),
        reading(None, "soon", heat=0.0),
        reading(None, None),
        reading("p", "21"),
    ],
    gives=[("P", at("21"), 2, 1, 1, 2), (None, None, 2, 2, 3, 4)],
)
case(
    "cleaning_audit",
    readings=[
        reading("P", "21", pressure=-1.0),
        reading("P", "21", heat=5.0),
        reading("P", "soon", heat=1.0, pressure=0.0),
        reading("P", None, pressure=-1.0),
        reading(None, "21", heat=math.nan),
    ],
    gives=[("P", 4, 2, 2, 2, 1, 1, 1), (None, 1, 0, 1, 0, 1, 0, 0)],
)
case(
    "reconcile_feeds",
    readings=[
        reading("P", "21", None),
        reading("P", "21 01:00", None, 1.0),
        reading("P", "21 02:00"),
    ],
    messages=[
        message(seq, at(time), "P", temperature_c=0)
        for seq, time in enumerate(["21", "21 01:00", "22"])
    ],
    gives=[(day(21), 1, 0, 1, 1), (day(22), 0, 1, 0, 0)],
)
case(
    "payload_field_census",
    messages=[
        (1, at("21"), b'{"status": 1, "status": "x", "diag": {"inner": 1}}'),
        (2, at("22"), b'{"status": "7", "Status": NaN}'),
        (3, at("23"), b'{"status": null} x'),
    ],
    gives=[
        ("status", "string", 2, at("21"), at("22"), True),
        ("diag", "object", 1, at("21"), at("21"), False),
        ("Status", "number", 1, at("22"), at("22"), False),
    ],
)
_A_YEAR_AGO = at("28") - timedelta(days=365)
case(
    "build_asset_register",
    readings=[
        reading(" p\N{EM DASH}1", "27"),
        reading("é", "26 23:59:59"),
        reading("R", _A_YEAR_AGO),
    ],
    messages=[
        message(1, at("21"), "S"),
        message(2, at("28 00:00:01"), "U"),
        message(3, at("21"), " "),
    ],
    orders=[order("P-1", "01"), order("r", "20 23:59:59")],
    failures=[failure("U", "28")] * 2,
    gives=[
        ("P-1", 2, at("01"), at("27"), at("27"), "reporting"),
        ("é", 1, *[at("26 23:59:59")] * 3, "silent"),
        ("S", 1, *[at("21")] * 3, "silent"),
        ("R", 2, _A_YEAR_AGO, at("20 23:59:59"), _A_YEAR_AGO, "retired"),
        ("U", 1, at("28"), at("28"), None, "unmonitored"),
    ],
)
_CHANGE_LOG_TABLES = {
    "readings": [reading(asset, "16", rate=60.0) for asset in "PQ"],
    "order_changes": [
        change("17", 1, order("Q", "16", minutes=360.0)),
        change("15", 1, order("P", "16", minutes=720.0)),
        change("18", 1, order("Q", "16", minutes=5.0)),
        change("18", 1, order("Q", "16", minutes=360.0)),
        change("19", 2, order("unheard", "16", minutes=1.0)),
    ],
    "failure_changes": [
        *(change("16 23:59:59", key, failure("P", "16")) for key in (1, 2)),
        change("20", 1, failure("P", "16"), deleted=True),
    ],
}
case(
    "revise_gold_downtime",
    **_CHANGE_LOG_TABLES,
    gives=[
        ("P", day(16), 1440.0, 0.0, 0.0, 100.0, 0.0, 0, 1, 1, 720.0, 1, 2),
        ("Q", day(16), 0.0, 360.0, 360.0, 75.0, 360.0, 1, 0, 1, 0.0, 0, 0),
    ],
)
case(
    "gold_restatement_history",
    **_CHANGE_LOG_TABLES,
    gives=[
        ("P", day(16), day(16), day(17), 720.0, 1, 2, 50.0, 720.0),
        ("P", day(16), day(17), day(20), 0.0, 0, 2, 100.0, 0.0),
        ("P", day(16), day(20), None, 0.0, 0, 1, 100.0, 0.0),
        ("Q", day(16), day(16), day(17), 0.0, 0, 0, 100.0, 0.0),
        ("Q", day(16), day(17), None, 360.0, 1, 0, 75.0, 360.0),
    ],
)
case(
    "stream_work_order_history",
    order_changes=[
        change("01", 1, order("P", "01", code="")),
        change("02", 1, order("P", "2025-04-01 02:00:00+02:00", minutes=math.nan)),
        change("04", 1, order("P", "01")),
        change("05", 1, order("P", "01"), deleted=True),
        change("06", 1, order("P", "01")),
        change("06", 2, order("Q", "01")),
        change("06", 2, order("Q", "01"), deleted=True),
        change("03", 1, order("late", "01")),
    ],
    gives=[
        (1, at(start), end and at(end), "J", asset, at("01"), None, None, None)
        for start, end, asset in [
            ("01", "03", "P"),
            ("03", "04", "late"),
            ("04", "05", "P"),
            ("06", None, "P"),
        ]
    ],
)
