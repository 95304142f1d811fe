"""Data quality queries: individual checks, declarative rules, the quality gate and gated publishing."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from wellwarden import schemas
from wellwarden.functions import times
from wellwarden.functions.numbers import or_zero
from wellwarden.operators import cleaning, quality
from wellwarden.plans import publishing
from wellwarden.queries import layers_sql
from wellwarden.queries.inputs import NOW, Inputs
from wellwarden.queries.layers_sql import (
    PARSED_FEED_SQL,
    PLAUSIBLE_SQL,
    SILVER_SQL,
    STORED_KPIS_SQL,
    nan_to_null_sql,
)
from wellwarden.queries.staging import StagingLake
from wellwarden.session import create_local_df
from wellwarden.sources import layers, suites
from wellwarden.sources.serving import ServingTable
from wellwarden.sources.sizing import create_small_task_session

# Violation predicate for each rule. ``copy`` is the row number within a key; ``copies`` is the row count for that key.
_VIOLATION_SQL = {
    "silver_asset": "asset_id IS NULL",
    "silver_time": f"event_ts IS NULL OR NOT {PLAUSIBLE_SQL}",
    "silver_duplicates": "copy > 1",
    "expect_silver_asset": "asset_id IS NULL",
    "expect_silver_epoch": "NOT "
    + PLAUSIBLE_SQL.replace("event_ts", "date_trunc('second', event_ts)"),
    "expect_silver_unique": "copies > 1",
    "gold_asset": "asset_id IS NULL",
    "gold_availability": "availability_pct IS NULL OR availability_pct NOT BETWEEN 0 AND 100",
    "gold_duplicates": "copy > 1",
    "expect_gold_asset": "asset_id IS NULL",
    "expect_gold_availability": "availability_pct NOT BETWEEN 0 AND 100",
    "expect_gold_unique": "copies > 1",
}
_SILVER_CHECKS = ["silver_asset", "silver_time", "silver_duplicates"]
_SILVER_EXPECTATIONS = [
    "expect_silver_asset",
    "expect_silver_epoch",
    "expect_silver_unique",
]
_GOLD_CHECKS = ["gold_asset", "gold_availability"]
_GOLD_EXPECTATIONS = ["expect_gold_asset", "expect_gold_availability"]


def _report_sql(table: str, *rules: str) -> str:
    key_cols = "asset_id, event_ts" if "silver" in rules[0] else "asset_id, event_date"
    count_queries = [
        f"SELECT '{rule}', count(*), count(*) FILTER ({_VIOLATION_SQL[rule]}) FROM t"
        for rule in rules
    ]
    return f"""
        WITH t AS MATERIALIZED (
            SELECT *, row_number() OVER same AS copy, count(*) OVER same AS copies FROM ({table})
            WINDOW same AS (PARTITION BY {key_cols}))
        SELECT *, violations = 0 AS passed FROM ({" UNION ALL ".join(count_queries)}) counts(rule, checked_rows, violations)"""


def _gate_sql(silver: str) -> str:
    return f"""
        FROM ({_report_sql(silver, *_SILVER_CHECKS, *_SILVER_EXPECTATIONS)})
        UNION ALL FROM ({_report_sql(layers_sql.gold_sql(silver), *_GOLD_CHECKS, *_GOLD_EXPECTATIONS)})"""


def _inputs_with_small_splits(
    spark: SparkSession, data_dir: str, table: str = "telemetry_readings"
) -> Inputs:
    return Inputs(
        create_small_task_session(spark, Inputs(spark, data_dir).path(table)), data_dir
    )


def _check_feed(spark: SparkSession, data_dir: str, rule: quality.Rule) -> DataFrame:
    raw_readings = _inputs_with_small_splits(spark, data_dir).raw_readings()
    return quality.evaluate(cleaning.parse_timestamps(raw_readings, "event_ts"), [rule])


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count file feed rows with a null asset ID."""
    return quality.evaluate(
        Inputs(spark, data_dir).raw_readings(),
        [quality.not_null("silver_asset", "asset_id")],
    )


CHECK_NOT_NULL_SQL = _report_sql(PARSED_FEED_SQL, "silver_asset")


def check_event_time_range(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Count file feed rows with a missing, unparseable or out-of-range timestamp."""
    rule = quality.between(
        "silver_time", col("event_ts"), *times.valid_timestamp_range(now), required=True
    )
    return _check_feed(spark, data_dir, rule)


CHECK_EVENT_TIME_RANGE_SQL = _report_sql(PARSED_FEED_SQL, "silver_time")


def check_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate file feed rows by asset and timestamp, excluding the first occurrence of each key."""
    return _check_feed(
        spark, data_dir, quality.no_duplicates("silver_duplicates", schemas.READING_KEY)
    )


CHECK_DUPLICATE_ROWS_SQL = _report_sql(PARSED_FEED_SQL, "silver_duplicates")


def expect_compound_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count file feed rows with a non-unique (asset, timestamp) key, including the first occurrence."""
    return _check_feed(
        spark, data_dir, quality.unique("expect_silver_unique", schemas.READING_KEY)
    )


EXPECT_COMPOUND_UNIQUE_SQL = _report_sql(PARSED_FEED_SQL, "expect_silver_unique")


def expect_epoch_between(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Count file feed rows whose timestamp parses but is out of range when truncated to whole seconds."""
    rule = quality.epoch_between(
        "expect_silver_epoch", "event_ts", *times.valid_timestamp_range(now)
    )
    return _check_feed(spark, data_dir, rule)


EXPECT_EPOCH_BETWEEN_SQL = _report_sql(PARSED_FEED_SQL, "expect_silver_epoch")


def check_availability_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored KPI rows whose availability is null or outside [0, 100]."""
    rule = quality.between(
        "gold_availability", col("availability_pct"), 0, 100, required=True
    )
    return quality.evaluate(Inputs(spark, data_dir).stored_kpis(), [rule])


CHECK_AVAILABILITY_RANGE_SQL = _report_sql(STORED_KPIS_SQL, "gold_availability")


def expect_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored KPI rows whose availability is outside [0, 100], ignoring nulls."""
    rule = quality.between("expect_gold_availability", col("availability_pct"), 0, 100)
    return quality.evaluate(Inputs(spark, data_dir).stored_kpis(), [rule])


EXPECT_BETWEEN_SQL = _report_sql(STORED_KPIS_SQL, "expect_gold_availability")


def validate_silver(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Check the file feed's silver layer for null asset IDs, invalid timestamps and duplicates."""
    return quality.evaluate(
        _inputs_with_small_splits(spark, data_dir).silver(), quality.silver_checks(now)
    )


VALIDATE_SILVER_SQL = _report_sql(SILVER_SQL, *_SILVER_CHECKS)


def validate_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the file feed's gold layer for null asset IDs and invalid availability."""
    return quality.evaluate(Inputs(spark, data_dir).gold(), quality.gold_checks())


VALIDATE_GOLD_SQL = _report_sql(layers_sql.GOLD_SQL, *_GOLD_CHECKS)


def run_expectation_suite(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Run the built-in silver expectations on the cleaned file feed and the gold expectations on the stored KPIs."""
    inputs = _inputs_with_small_splits(spark, data_dir)
    silver_report = quality.evaluate(inputs.silver(), quality.silver_expectations(now))
    return silver_report.unionByName(
        quality.evaluate(inputs.stored_kpis(), quality.gold_expectations())
    )


RUN_EXPECTATION_SUITE_SQL = f"""
    SELECT * FROM ({_report_sql(SILVER_SQL, *_SILVER_EXPECTATIONS)})
    UNION ALL FROM ({_report_sql(STORED_KPIS_SQL, *_GOLD_EXPECTATIONS)})"""


def validate_stored_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check externally produced KPIs for null asset IDs, invalid availability and duplicate (asset, date) keys."""
    kpis = _inputs_with_small_splits(spark, data_dir, "kpi_archive").stored_kpis()
    return quality.evaluate(kpis, quality.stored_kpi_rules())


VALIDATE_STORED_KPIS_SQL = _report_sql(
    STORED_KPIS_SQL,
    *_GOLD_CHECKS,
    "expect_gold_availability",
    "gold_duplicates",
    "expect_gold_unique",
)


def run_declared_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each rule in the dataset's rule table against silver or the stored KPIs."""
    inputs = _inputs_with_small_splits(spark, data_dir)
    return quality.run_declared_rules(
        inputs.quality_rules(), quality.suites(inputs.silver(), inputs.stored_kpis())
    )


_SUITE_COLUMNS = {
    "silver": [*schemas.SILVER.names, "event_ts_epoch"],
    "gold": schemas.GOLD.names,
}
_NUMERIC_COLUMNS = (
    *schemas.SENSORS,
    "event_ts_epoch",
    *schemas.KPI_MEASURES,
    *schemas.KPI_COUNTS,
)


def _cells_sql(suite: str, table: str) -> str:
    cell_structs = ", ".join(
        f"{{name: '{name}', text: {name}::VARCHAR, number: {name if name in _NUMERIC_COLUMNS else 'NULL'}::DOUBLE}}"
        for name in _SUITE_COLUMNS[suite]
    )
    return f"""
        SELECT '{suite}' AS suite_name, row_number() OVER () AS row_id, unnest([{cell_structs}], recursive := true)
        FROM ({table})"""


RUN_DECLARED_RULES_SQL = f"""
    WITH cells AS (
        {_cells_sql("silver", f"SELECT *, floor(epoch(event_ts)) AS event_ts_epoch FROM ({SILVER_SQL})")}
        UNION ALL {_cells_sql("gold", STORED_KPIS_SQL)}),
    valid AS (
        FROM quality_rules
        WHERE len(column_names) > 0 AND list_count(column_names) = len(column_names)
          AND list_has_all(CASE suite_name WHEN 'silver' THEN {_SUITE_COLUMNS["silver"]}
                                           WHEN 'gold' THEN {_SUITE_COLUMNS["gold"]} END, column_names)
          AND (rule_type = 'unique' OR len(column_names) = 1 AND (
               rule_type = 'not_null' OR rule_type = 'between' AND column_names[1] IN {_NUMERIC_COLUMNS}))),
    checked AS (
        SELECT rule_id, rule_type, row_id, list(text ORDER BY name) AS combination, bool_or(text IS NULL) AS missing,
               bool_or(number < {nan_to_null_sql("min_value")} OR number > {nan_to_null_sql("max_value")}) AS outside
        FROM valid JOIN cells USING (suite_name) WHERE list_contains(column_names, name) GROUP BY ALL),
    counted AS (
        SELECT rule_id, count(*) FILTER (
            CASE rule_type WHEN 'not_null' THEN missing WHEN 'between' THEN outside ELSE copies > 1 END) AS violations
        FROM (SELECT *, count(*) OVER (PARTITION BY rule_id, combination) AS copies FROM checked) GROUP BY rule_id)
    SELECT rule_id,
           CASE WHEN violations IS NULL THEN 'error' WHEN violations = 0 THEN 'pass' ELSE 'fail' END AS verdict,
           violations
    FROM quality_rules
    LEFT JOIN (SELECT rule_id, coalesce(violations, 0) AS violations FROM valid LEFT JOIN counted USING (rule_id))
        USING (rule_id)"""


def run_suite_files(
    spark: SparkSession, data_dir: str, *, suite_files: str | None = None
) -> DataFrame:
    """Run YAML expectation suites (the standard ones by default) on silver from both feeds and on the stored KPIs."""
    lake = StagingLake(spark, data_dir)
    loaded_suites = suites.read_suites(
        spark, suite_files or suites.write_standard_suites(spark, f"{lake.root}/suites")
    )
    lake.prepare(lake.store_silver, lake.store_topic_silver)
    silver = layers.read_silver(
        create_small_task_session(spark, lake.silver), lake.silver
    )
    return quality.run_suites(
        loaded_suites, quality.suites(silver, lake.data.stored_kpis())
    )


def _expectations_sql(suite: str, table: str, *expectations: tuple[str, str]) -> str:
    result_structs = ", ".join(
        f"{{position: {position}, expectation_type: 'expect_{expectation_type}', checked_rows: count(*),"
        f" violations: count(*) FILTER ({violation_predicate})}}"
        for position, (expectation_type, violation_predicate) in enumerate(
            expectations, 1
        )
    )
    return f"SELECT '{suite}' AS suite_name, unnest([{result_structs}], recursive := true) FROM ({table})"


_SILVER_ENTRIES_SQL = _expectations_sql(
    "silver_expectations",
    f"SELECT *, count(*) OVER (PARTITION BY asset_id, event_ts) AS copies FROM ({layers_sql.STACKED_SILVER_SQL})",
    ("column_values_to_not_be_null", "asset_id IS NULL"),
    ("compound_columns_to_be_unique", "copies > 1"),
    (
        "column_values_to_be_between",
        "event_ts < '2024-01-01' OR event_ts >= '2031-01-01 00:00:01'",
    ),
)
_GOLD_ENTRIES_SQL = _expectations_sql(
    "gold_expectations",
    STORED_KPIS_SQL,
    ("column_values_to_not_be_null", "asset_id IS NULL"),
    ("column_values_to_be_between", "availability_pct NOT BETWEEN 0 AND 100"),
)
RUN_SUITE_FILES_SQL = f"""
    SELECT *, CASE violations WHEN 0 THEN 'pass' ELSE 'fail' END AS verdict
    FROM ({_SILVER_ENTRIES_SQL} UNION ALL {_GOLD_ENTRIES_SQL})"""


def quality_gate(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Run all ten quality rules on the stored silver data from both feeds and the gold table built from it."""
    lake = StagingLake(spark, data_dir)
    lake.prepare(lake.store_silver, lake.store_topic_silver)
    lake.store_gold()
    rule_results = publishing.run_gate(spark, lake.silver, lake.gold, now)
    return create_local_df(spark, rule_results, quality.REPORT).drop("checked_rows")


QUALITY_GATE_SQL = (
    f"SELECT rule, violations, passed FROM ({_gate_sql(layers_sql.STACKED_SILVER_SQL)})"
)


def _deploy(
    lake: StagingLake, now: datetime, quarantine: str | None = None
) -> tuple[ServingTable, publishing.DeploymentResult]:
    table = lake.serving_table()
    lake.prepare(
        lake.export_feed,
        lake.export_orders,
        lake.export_failures,
        lambda: table.replace(lake.data.stored_kpis()),
    )
    deployment = publishing.Deployment(
        lake.feed, lake.orders, lake.failures, lake.silver, lake.gold, quarantine
    )
    return table, publishing.publish(deployment, table, now)


def publish_if_valid(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Deploy to a serving table seeded with the KPI archive and return the publish status and table metrics."""
    table, result = _deploy(StagingLake(spark, data_dir), now)
    return table.read().agg(
        lit(result.published).alias("published"),
        lit(",".join(result.failed_rules)).alias("failed_rules"),
        lit(result.silver_rows).cast("long").alias("silver_rows"),
        lit(result.gold_rows).cast("long").alias("gold_rows"),
        count("*").alias("serving_rows"),
        or_zero(F.sum("production_loss_bbl")).alias("serving_loss_bbl"),
    )


PUBLISH_IF_VALID_SQL = f"""
    WITH report AS MATERIALIZED ({_gate_sql(SILVER_SQL)}),
    served AS (
        FROM ({layers_sql.GOLD_SQL}) WHERE (SELECT bool_and(passed) FROM report)
        UNION ALL FROM ({STORED_KPIS_SQL}) WHERE NOT (SELECT bool_and(passed) FROM report))
    SELECT bool_and(passed) AS published,
           coalesce(string_agg(rule, ',' ORDER BY rule) FILTER (NOT passed), '') AS failed_rules,
           max(checked_rows) FILTER (rule = 'silver_asset') AS silver_rows,
           max(checked_rows) FILTER (rule = 'gold_asset') AS gold_rows,
           (SELECT count(*) FROM served) AS serving_rows,
           (SELECT coalesce(sum(production_loss_bbl), 0) FROM served) AS serving_loss_bbl
    FROM report"""


def publish_after_quarantine(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Quarantine readings that would fail the quality gate, then deploy and return the serving table."""
    lake = StagingLake(spark, data_dir)
    table, _ = _deploy(lake, now, quarantine=lake.output)
    return table.read()


PUBLISH_AFTER_QUARANTINE_SQL = layers_sql.gold_sql(
    f"FROM ({SILVER_SQL}) WHERE {PLAUSIBLE_SQL}"
)
