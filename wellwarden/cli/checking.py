"""Commands that evaluate data quality rules. Each check returns True if all rules passed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wellwarden import schemas
from wellwarden.cli.options import show
from wellwarden.operators import quality
from wellwarden.plans import publishing
from wellwarden.session import create_local_df
from wellwarden.sources import layers
from wellwarden.sources.dataset import read_table
from wellwarden.sources.scratch import materialize
from wellwarden.sources.sizing import create_small_task_session
from wellwarden.sources.suites import read_suites, write_standard_suites


def check(
    spark: SparkSession, silver: str, gold: str, now: datetime | None = None
) -> bool:
    """Run the quality gate on the stored silver and gold tables."""
    results = publishing.run_gate(spark, silver, gold, now or datetime.now(UTC))
    show(create_local_df(spark, results, quality.REPORT))
    return not publishing.failed_rules(results)


def check_kpis(spark: SparkSession, kpis: str) -> bool:
    """Validate an externally produced KPI table before it is served."""
    kpis_df = layers.read_kpis(create_small_task_session(spark, kpis), kpis)
    results = quality.evaluate(kpis_df, quality.stored_kpi_rules()).collect()
    show(create_local_df(spark, results, quality.REPORT))
    return not publishing.failed_rules(results)


def check_rules(spark: SparkSession, rules: str, silver: str, kpis: str) -> bool:
    """Evaluate declared rules on silver and stored KPIs. A rule that cannot be evaluated counts as failed."""
    rules_df = read_table(spark, rules, schemas.QUALITY_RULES)
    return _all_checks_pass(
        quality.run_declared_rules(rules_df, _read_suite_tables(spark, silver, kpis)),
        "rule_id",
    )


def check_suites(spark: SparkSession, suites: str, silver: str, kpis: str) -> bool:
    """Evaluate YAML suites on silver and stored KPIs. An entry that cannot be evaluated counts as failed."""
    report_df = quality.run_suites(
        read_suites(spark, suites), _read_suite_tables(spark, silver, kpis)
    )
    return _all_checks_pass(materialize(report_df), "suite_name", "position")


def write_suites(spark: SparkSession, output: str) -> None:
    """Write the standard YAML suites to a directory for editing."""
    print(write_standard_suites(spark, output))


def _read_suite_tables(
    spark: SparkSession, silver: str, kpis: str
) -> dict[str, DataFrame]:
    session = create_small_task_session(spark, silver)
    return quality.suites(
        layers.read_silver(session, silver), layers.read_kpis(session, kpis)
    )


def _all_checks_pass(report_df: DataFrame, *sort_cols: str) -> bool:
    passed = col("verdict") == "pass"
    show(report_df.orderBy(passed, *sort_cols))
    return report_df.filter(~passed).isEmpty()


COMMANDS = [check, check_kpis, check_rules, check_suites, write_suites]
