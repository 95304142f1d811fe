"""Explicit schemas for all inputs and stored layers. Readers never use schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
LONG = LongType()
TIMESTAMP = TimestampType()
DATE = DateType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
INTEGER = IntegerType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


READING_KEY = ["asset_id", "event_ts"]
SENSORS = ["temperature_c", "vibration_mm_s", "pressure_kpa", "production_rate_bbl_hr"]
CONDITION_SENSORS = SENSORS[:3]
READING_LABELS = ["status", "unit_temperature", "unit_pressure"]
READING_VALUES = SENSORS + READING_LABELS

RUNNING = "RUNNING"
DOWN = "DOWN"

KPI_KEY = ["asset_id", "event_date"]
KPI_MEASURES = [
    "mtbf_minutes",
    "mttr_minutes",
    "downtime_minutes",
    "availability_pct",
    "production_loss_bbl",
]
KPI_COUNTS = ["repair_count", "failure_count", "total_events"]

_READING_VALUES = dict.fromkeys(SENSORS, DOUBLE) | dict.fromkeys(READING_LABELS, STRING)

TELEMETRY = build_schema(asset_id=STRING, event_ts=STRING, **_READING_VALUES)
FILE_FEED = build_schema(build_schema(line_no=LONG), TELEMETRY)
MESSAGES = build_schema(message_seq=LONG, broker_ts=TIMESTAMP, payload=BINARY)
BRONZE = build_schema(build_schema(message_seq=LONG, broker_ts=TIMESTAMP), TELEMETRY)
STORED_BRONZE = build_schema(BRONZE, topic_partition=INTEGER)
SILVER = build_schema(asset_id=STRING, event_ts=TIMESTAMP, **_READING_VALUES)
GOLD = build_schema(
    asset_id=STRING,
    event_date=DATE,
    **dict.fromkeys(KPI_MEASURES, DOUBLE),
    **dict.fromkeys(KPI_COUNTS, LONG)
)

WORK_ORDERS = build_schema(
    work_order_id=STRING,
    asset_id=STRING,
    start_ts=STRING,
    end_ts=STRING,
    issue_code=STRING,
    downtime_minutes=DOUBLE,
)
FAILURES = build_schema(asset_id=STRING, failure_ts=STRING, failure_type=STRING)
ORDER_CHANGES = build_schema(
    build_schema(
        change_seq=LONG, recorded_ts=TIMESTAMP, order_key=LONG, deleted=BOOLEAN
    ),
    WORK_ORDERS,
)
FAILURE_CHANGES = build_schema(
    build_schema(
        change_seq=LONG, recorded_ts=TIMESTAMP, failure_key=LONG, deleted=BOOLEAN
    ),
    FAILURES,
)
KPI_EXPORT = build_schema(**dict.fromkeys(GOLD.names, STRING))
KPI_REQUESTS = build_schema(
    request_id=LONG, row_limit=INTEGER, asset_id=STRING, start_date=DATE, end_date=DATE
)
QUALITY_RULES = build_schema(
    rule_id=LONG,
    suite_name=STRING,
    rule_type=STRING,
    column_names=ArrayType(STRING),
    min_value=DOUBLE,
    max_value=DOUBLE,
)
