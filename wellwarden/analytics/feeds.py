"""Audits of the two telemetry feeds: duplicates, cleaning metrics, reconciliation and schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    from_json,
    is_valid_utf8,
    isnotnull,
    isnull,
    left,
    lit,
    map_keys,
    min_by,
    posexplode,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    when,
)

from wellwarden import schemas
from wellwarden.functions.columns import pushdown_barrier
from wellwarden.functions.numbers import or_zero
from wellwarden.operators import cleaning, messages

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+")'

# Match a JSON member with a simple string or numeric value and replace the value with "0" or 0. \G anchors each match
# to the end of the previous one, so no match starts inside a string and text after the first mismatch is unchanged.
_MEMBER_NAME = r'[{,] ?"[^"\\]*+": ?'
_SIMPLE_VALUE_PATTERN = r'(?:(")[\w :.+-]*+"|-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?=[,}]))'
_SIMPLE_MEMBER_PATTERN = (
    rf"\G((?:{_MEMBER_NAME}null){{0,8}}+{_MEMBER_NAME}){_SIMPLE_VALUE_PATTERN}"
)
_MEMBER_REPLACEMENT = r"$1$2\0$2"


def _parse_readings(raw_df: DataFrame) -> DataFrame:
    return cleaning.null_nan_sensors(cleaning.parse_timestamps(raw_df, "event_ts"))


def find_duplicate_keys(raw_df: DataFrame) -> DataFrame:
    """Return reading keys that occur more than once. ``versions`` is 1 when the duplicates are identical."""
    version_counts = (
        _parse_readings(raw_df)
        .groupBy(*schemas.SILVER.names)
        .agg(
            count("*").alias("copies"),
            F.min("line_no").alias("first"),
            F.max("line_no").alias("last"),
        )
    )
    key_counts = version_counts.groupBy(*schemas.READING_KEY).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        F.min("first").alias("first_line_no"),
        F.max("last").alias("last_line_no"),
    )
    return key_counts.filter(col("copies") > 1)


def cleaning_audit(raw_df: DataFrame) -> DataFrame:
    """Count the raw readings per asset that cleaning drops, modifies and passes on to gold."""
    key_stats = (
        _parse_readings(raw_df)
        .groupBy(*schemas.READING_KEY)
        .agg(
            count("*").alias("copies"),
            min_by(isnull("temperature_c"), "line_no").alias("filled"),
            min_by(col("pressure_kpa") < 0, "line_no").alias("nulled"),
        )
    )
    return key_stats.groupBy("asset_id").agg(
        F.sum("copies").alias("raw_rows"),
        or_zero(F.sum(when(isnull("event_ts"), col("copies")))).alias("bad_time_rows"),
        count("*").alias("silver_rows"),
        (F.sum("copies") - count("*")).alias("dropped_rows"),
        count_if("filled").alias("filled_temperatures"),
        count_if("nulled").alias("nulled_pressures"),
        count_if(isnotnull("asset_id") & isnotnull("event_ts")).alias("gold_readings"),
    )


def reconcile(file_silver: DataFrame, topic_silver: DataFrame) -> DataFrame:
    """Count the readings per day that appear in only one feed, match in both, or differ between them."""

    def pack_values(silver_df: DataFrame, struct_name: str) -> DataFrame:
        return cleaning.drop_null_keys(silver_df).select(
            *schemas.READING_KEY, struct(*schemas.READING_VALUES).alias(struct_name)
        )

    joined_df = pack_values(file_silver, "file").join(
        pack_values(topic_silver, "topic"), ["event_ts", "asset_id"], "full"
    )
    file_values = col("file")
    topic_values = col("topic")
    return (
        cleaning.with_event_date(joined_df)
        .groupBy("event_date")
        .agg(
            count_if(topic_values.isNull()).alias("file_only"),
            count_if(file_values.isNull()).alias("topic_only"),
            count_if(file_values == topic_values).alias("both_equal"),
            count_if(file_values != topic_values).alias("both_different"),
        )
    )


def profile_payload_fields(topic_df: DataFrame) -> DataFrame:
    """Return the message count and first and last seen times for each top-level JSON field and type.

    Most messages differ only in their values, so simple values are masked and messages are grouped by the resulting
    layout. Each distinct layout is then parsed only once.
    """
    payload_text = col("payload").cast("string")
    layout_counts = (
        topic_df.filter(is_valid_utf8(payload_text))
        .withColumn(
            "layout",
            pushdown_barrier(
                regexp_replace(
                    payload_text, _SIMPLE_MEMBER_PATTERN, _MEMBER_REPLACEMENT
                )
            ),
        )
        .groupBy("layout")
        .agg(
            count("*").alias("messages"),
            F.min("broker_ts").alias("first"),
            F.max("broker_ts").alias("last"),
        )
    )
    return (
        _explode_json_fields(layout_counts, col("layout"))
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .withColumn("in_schema", col("field_name").isin(schemas.TELEMETRY.names))
    )


def _explode_json_fields(df: DataFrame, json_text: Column) -> DataFrame:
    """Explode each JSON object into one row per ``field_name``, with the ``json_type`` of its last value.

    Parsing as a map of strings makes the string "1" and the number 1 indistinguishable. Every string is therefore
    prefixed with ``s`` before parsing, so a value's type can be inferred from its first character.
    """
    prefixed_fields = from_json(
        regexp_replace(json_text, _JSON_STRING, '"s$1'),
        "map<string, string>",
        messages.STRICT_JSON,
    )
    field_names = map_keys("members")
    field_name = col("name")
    is_last_occurrence = array_position(reverse(field_names), field_name) == size(
        field_names
    ) - col("index")
    first_char = left("value", lit(1))
    json_type = (
        when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return (
        df.withColumn("members", pushdown_barrier(prefixed_fields))
        .filter(messages.is_single_json_object(json_text, isnotnull("members")))
        .select("*", posexplode("members").alias("index", "name", "value"))
        .filter(is_last_occurrence)
        .withColumns({"field_name": substr(field_name, lit(2)), "json_type": json_type})
    )
