"""Data quality rules evaluated as aggregates. A table's rules share one scan, plus one per additional key set."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.types import NumericType, StructType

from wellwarden import schemas
from wellwarden.functions import times
from wellwarden.functions.numbers import or_zero, nan_to_null
from wellwarden.operators.cleaning import READING_ORDER
from wellwarden.session import create_local_df, with_settings
from wellwarden.sources.scratch import scratch_folder

REPORT = schemas.build_schema(
    rule=schemas.STRING,
    checked_rows=schemas.LONG,
    violations=schemas.LONG,
    passed=schemas.BOOLEAN,
)

_ENTRIES = schemas.build_schema(
    suite_name=schemas.STRING,
    position=schemas.INTEGER,
    expectation_type=schemas.STRING,
    sound=schemas.BOOLEAN,
)

# Each rule adds columns to the query plan, so larger rule sets are evaluated in batches of this size.
RULES_AT_ONCE = 250

# Use sort-based aggregation when the input is already sorted by key. Otherwise the sorting task would hold two more
# copies of every key, in the hash tables of the partial and final aggregations.
_COUNT_IN_ORDER = {"spark.sql.execution.replaceHashWithSortAgg": "true"}

# Maps the expectation types supported in suite files to declared rule types.
EXPECTATION_TYPES = {
    "expect_column_values_to_not_be_null": "not_null",
    "expect_compound_columns_to_be_unique": "unique",
    "expect_column_values_to_be_between": "between",
}


@dataclass(frozen=True)
class RowRule:
    """A row-level rule. Every row for which ``broken`` is true is a violation."""

    name: str
    broken: Column


@dataclass(frozen=True)
class KeyRule:
    """A uniqueness rule. ``spare_first`` exempts the first row of each duplicate key. Nulls compare as equal."""

    name: str
    columns: frozenset[str]
    spare_first: bool


Rule = RowRule | KeyRule


@dataclass(frozen=True)
class Suite:
    """An expectation suite's name and its raw, unvalidated entries."""

    name: str
    entries: Sequence[object]


def not_null(name: str, value: Column | str) -> Rule:
    """Build a rule that requires a non-null value. Empty strings pass."""
    return RowRule(name, isnull(value))


def between(
    name: str,
    value: Column,
    low: object = None,
    high: object = None,
    required: bool = False,
) -> Rule:
    """Build a range rule with optional, inclusive bounds. Nulls are ignored unless ``required`` is set."""
    is_violation = value.isNull() if required else lit(False)
    if low is not None:
        is_violation |= value < low
    if high is not None:
        is_violation |= value > high
    return RowRule(name, is_violation)


def epoch_between(
    name: str, time_col: str, earliest: datetime, latest: datetime
) -> Rule:
    """Build a timestamp range rule with the value and bounds floored to epoch seconds. Nulls are ignored."""
    return between(
        name,
        unix_seconds(time_col),
        math.floor(earliest.timestamp()),
        math.floor(latest.timestamp()),
    )


def no_duplicates(name: str, columns: Sequence[str]) -> Rule:
    """Build a uniqueness rule that exempts the first row of each key: three copies are two violations."""
    return KeyRule(name, frozenset(columns), spare_first=True)


def unique(name: str, columns: Sequence[str]) -> Rule:
    """Build a uniqueness rule that counts every row with a duplicate key: three copies are three violations."""
    return KeyRule(name, frozenset(columns), spare_first=False)


def evaluate(table: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one ``REPORT`` row per rule. All rules run even if some fail, and an empty table passes.

    The report uses its own session. A union or join keeps that session's settings if the report is the left side.
    """
    rules_by_key: dict[frozenset[str], list[Rule]] = defaultdict(list)
    first_key = next(
        (rule.columns for rule in rules if isinstance(rule, KeyRule)), frozenset()
    )
    for rule in rules:
        rules_by_key[rule.columns if isinstance(rule, KeyRule) else first_key].append(
            rule
        )
    reports = [
        _evaluate_in_one_scan(table, _in_sort_order(key), group)
        for key, group in rules_by_key.items()
    ]
    report = (
        reduce(DataFrame.unionByName, reports)
        if reports
        else create_local_df(table.sparkSession, [], REPORT)
    )
    return with_settings(report, _COUNT_IN_ORDER)


def _in_sort_order(key: frozenset[str]) -> list[str]:
    return [name for name in READING_ORDER if name in key] + sorted(
        key.difference(READING_ORDER)
    )


def _evaluate_in_one_scan(
    table: DataFrame, key: list[str], rules: list[Rule]
) -> DataFrame:
    row_count = col("_copies")
    per_key_aggs = [count("*").alias("_copies")]
    rule_results = []
    for index, rule in enumerate(rules):
        if isinstance(rule, RowRule):
            per_key_aggs.append(count_if(rule.broken).alias(f"_broken_{index}"))
            violations = col(f"_broken_{index}")
        else:
            violations = when(row_count > 1, row_count - int(rule.spare_first))
        rule_results.append(
            struct(
                lit(rule.name).alias("rule"),
                or_zero(F.sum(violations)).alias("violations"),
            )
        )
    return (
        table.groupBy(*key)
        .agg(*per_key_aggs)
        .agg(
            or_zero(F.sum(row_count)).alias("checked_rows"),
            array(*rule_results).alias("verdicts"),
        )
        .select("checked_rows", inline("verdicts"))
        .select(
            "rule",
            "checked_rows",
            "violations",
            (col("violations") == 0).alias("passed"),
        )
    )


def silver_checks(now: datetime) -> list[Rule]:
    """Return the silver checks: every reading has an asset ID, a timestamp in the valid range and a unique key."""
    return [
        not_null("silver_asset", "asset_id"),
        between(
            "silver_time",
            col("event_ts"),
            *times.valid_timestamp_range(now),
            required=True,
        ),
        no_duplicates("silver_duplicates", schemas.READING_KEY),
    ]


def silver_expectations(now: datetime) -> list[Rule]:
    """Return the silver checks as expectations, which use whole seconds, ignore null times and flag all duplicates."""
    return [
        not_null("expect_silver_asset", "asset_id"),
        epoch_between(
            "expect_silver_epoch", "event_ts", *times.valid_timestamp_range(now)
        ),
        unique("expect_silver_unique", schemas.READING_KEY),
    ]


def gold_checks() -> list[Rule]:
    """Return the gold checks: every KPI row has an asset ID and an availability between 0 and 100."""
    return [
        not_null("gold_asset", "asset_id"),
        between(
            "gold_availability", nan_to_null("availability_pct"), 0, 100, required=True
        ),
    ]


def gold_expectations() -> list[Rule]:
    """Return the gold checks as expectations, which ignore a null availability."""
    return [not_null("expect_gold_asset", "asset_id"), _expect_availability()]


def _expect_availability() -> Rule:
    return between("expect_gold_availability", nan_to_null("availability_pct"), 0, 100)


def stored_kpi_rules() -> list[Rule]:
    """Return the rules for an external KPI table, which unlike gold may contain duplicate asset-days."""
    return [
        *gold_checks(),
        _expect_availability(),
        no_duplicates("gold_duplicates", schemas.KPI_KEY),
        unique("expect_gold_unique", schemas.KPI_KEY),
    ]


def gate_report(silver: DataFrame, gold: DataFrame, now: datetime) -> DataFrame:
    """Evaluate the ten quality gate rules that determine whether gold can be published."""
    silver_report = evaluate(silver, silver_checks(now) + silver_expectations(now))
    return silver_report.unionByName(
        evaluate(gold, gold_checks() + gold_expectations())
    )


def suites(silver: DataFrame, gold: DataFrame) -> dict[str, DataFrame]:
    """Return the tables that declared rules can target. Bounds are numeric, so silver gets ``event_ts_epoch``."""
    return {
        "silver": silver.withColumn("event_ts_epoch", unix_seconds("event_ts")),
        "gold": gold,
    }


def run_declared_rules(
    rules_df: DataFrame, tables: Mapping[str, DataFrame], at_once: int = RULES_AT_ONCE
) -> DataFrame:
    """Evaluate ``QUALITY_RULES`` rows in batches, each against its suite's table.

    The verdict is pass, fail, or error for a rule that cannot be evaluated.
    """
    spark = rules_df.sparkSession
    scratch_path = scratch_folder(spark)
    for batch in batched(rules_df.toLocalIterator(), at_once):
        reports = []
        for suite, table in tables.items():
            suite_rows = (row for row in batch if row.suite_name == suite)
            rules = (
                _declared_rule(
                    table.schema,
                    row.rule_id,
                    row.rule_type,
                    row.column_names,
                    row.min_value,
                    row.max_value,
                )
                for row in suite_rows
            )
            reports.append(
                evaluate(table, [rule for rule in rules if rule is not None])
            )
        reduce(DataFrame.unionByName, reports).write.mode("append").parquet(
            scratch_path
        )
    results = (
        spark.read.schema(REPORT)
        .parquet(scratch_path)
        .withColumn("rule_id", col("rule").cast("long"))
    )
    verdict = _check_status(isnotnull("passed"))
    return rules_df.join(results, "rule_id", "left").select(
        "rule_id", verdict, "violations"
    )


def run_suites(
    expectation_suites: Sequence[Suite], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return a verdict for each suite entry, by 1-based ``position``. A suite's name prefix selects its table.

    An entry that is invalid or targets an unknown table gets the verdict error and does not affect the others.
    """
    spark = next(iter(tables.values())).sparkSession
    entries = []
    reports = [create_local_df(spark, [], REPORT)]
    for suite in expectation_suites:
        table, rules = tables.get(suite.name.partition("_")[0]), []
        for position, entry in enumerate(suite.entries, 1):
            name = f"{position} {suite.name}"
            rule = (
                None if table is None else _expectation_rule(table.schema, name, entry)
            )
            kind = entry.get("type") if isinstance(entry, Mapping) else None
            entries.append(
                (
                    suite.name,
                    position,
                    None if kind is None else str(kind),
                    rule is not None,
                )
            )
            rules.append(rule or RowRule(name, lit(False)))
        if table is not None:
            reports += [
                evaluate(table, batch) for batch in batched(rules, RULES_AT_ONCE)
            ]

    entries_df = create_local_df(spark, entries, _ENTRIES).withColumn(
        "rule", concat_ws(" ", "position", "suite_name")
    )
    violations = when(col("sound"), col("violations")).alias("violations")
    results = with_settings(entries_df, _COUNT_IN_ORDER).join(
        reduce(DataFrame.unionByName, reports), "rule", "left"
    )
    return results.select(
        *_ENTRIES.names[:3], "checked_rows", violations, _check_status(col("sound"))
    )


def _check_status(was_evaluated: Column) -> Column:
    return (
        when(~was_evaluated, "error")
        .when(col("passed"), "pass")
        .otherwise("fail")
        .alias("verdict")
    )


def _expectation_rule(schema: StructType, name: str, entry: object) -> Rule | None:
    """Parse a suite entry into a rule, or None if invalid. Unknown or mistyped arguments are rejected, not ignored."""
    match entry:
        case {"type": str(kind), "kwargs": {"column": column, **bounds}}:
            columns = [column]
        case {"type": str(kind), "kwargs": {"column_list": list(columns), **bounds}}:
            pass
        case _:
            return None
    low = bounds.pop("min_value", None)
    high = bounds.pop("max_value", None)
    if bounds or any(
        type(bound) not in (int, float, type(None)) for bound in (low, high)
    ):
        return None
    return _declared_rule(schema, name, EXPECTATION_TYPES.get(kind), columns, low, high)


def _declared_rule(
    schema: StructType,
    name: object,
    kind: str | None,
    columns: list | None,
    low: float | None,
    high: float | None,
) -> Rule | None:
    if not columns or not all(column in schema.names for column in columns):
        return None
    if kind == "unique":
        return unique(str(name), columns)
    if len(columns) > 1:
        return None

    column_type = schema[columns[0]].dataType
    value = (
        nan_to_null(columns[0]) if column_type == schemas.DOUBLE else col(columns[0])
    )
    if kind == "not_null":
        return not_null(str(name), value)
    if kind == "between" and isinstance(column_type, NumericType):
        return between(str(name), value, _parse_bound(low), _parse_bound(high))
    return None


def _parse_bound(bound: float | None) -> float | None:
    return None if bound is None or math.isnan(bound) else float(bound)
