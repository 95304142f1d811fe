"""Pipeline from raw inputs to the serving table. Only data that passes the quality gate is published."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    rtrim,
    struct,
    when,
)

from wellwarden.functions import times
from wellwarden.operators import paging, quality, reports, responses
from wellwarden.plans import gold, silver
from wellwarden.sources import layers, serving, storage
from wellwarden.sources.scratch import materialize
from wellwarden.sources.serving import ServingTable
from wellwarden.sources.sizing import create_small_task_session

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Deployment:
    """Input and output paths. If ``quarantine`` is set, readings that would fail the quality gate are routed there."""

    feed: str
    orders: str
    failures: str
    silver: str
    gold: str
    quarantine: str | None = None


@dataclass(frozen=True)
class DeploymentResult:
    """Result of a deployment: any failed quality rules and the row counts of the tables it wrote."""

    failed_rules: list[str]
    silver_rows: int
    gold_rows: int

    @property
    def published(self) -> bool:
        """Whether gold was published to the serving table."""
        return not self.failed_rules


def run_gate(
    spark: SparkSession, silver_path: str, gold_path: str, now: datetime
) -> list[Row]:
    """Validate the silver and gold tables, log each failed rule, and return the results of all ten rules."""
    session = create_small_task_session(spark, silver_path)
    report = quality.gate_report(
        layers.read_silver(session, silver_path),
        layers.gold(session, gold_path).read(),
        now,
    )
    rule_results = report.collect()
    for result in rule_results:
        if not result.passed:
            log.error(
                "rule %s fails on %d of %d rows",
                result.rule,
                result.violations,
                result.checked_rows,
            )
    return rule_results


def failed_rules(rule_results: list[Row]) -> list[str]:
    """Return the names of the failed rules in ascending order."""
    return sorted(result.rule for result in rule_results if not result.passed)


def load_serving_table(kpi_path: str, table: ServingTable) -> int:
    """Overwrite the serving table with stored KPIs, type-cast but not validated, and return the new row count."""
    table.replace(layers.read_kpis(table.spark, kpi_path))
    row_count = table.read().count()
    log.info("loaded %d rows into %s", row_count, table.name)
    return row_count


def publish(
    deployment: Deployment, table: ServingTable, now: datetime
) -> DeploymentResult:
    """Build silver and gold, validate the written tables, and publish gold if every rule passes.

    Otherwise the serving table is unchanged. Each step overwrites its entire output, so an interrupted run
    can safely be restarted.
    """
    spark = table.spark
    storage.require_disjoint_paths(
        spark,
        deployment.feed,
        deployment.silver,
        deployment.gold,
        deployment.quarantine,
    )
    readings = silver.read_cleaned_feed(spark, deployment.feed)
    if deployment.quarantine:
        readings = quarantine_invalid_readings(readings, deployment.quarantine, now)
    silver.store_silver(readings, deployment.silver)
    gold.build_gold(
        spark,
        deployment.silver,
        deployment.orders,
        deployment.failures,
        deployment.gold,
    )
    rule_results = run_gate(spark, deployment.silver, deployment.gold, now)
    row_counts = {result.rule: result.checked_rows for result in rule_results}
    outcome = DeploymentResult(
        failed_rules(rule_results), row_counts["silver_asset"], row_counts["gold_asset"]
    )
    if outcome.published:
        load_serving_table(deployment.gold, table)
    return outcome


def quarantine_invalid_readings(
    readings: DataFrame, quarantine_path: str, now: datetime
) -> DataFrame:
    """Quarantine readings that would fail the quality gate, with a ``reason`` column, and return the valid ones."""
    reason = (
        when(isnull("asset_id"), "no_asset")
        .when(isnull("event_ts"), "bad_time")
        .when(
            ~col("event_ts").between(*times.valid_timestamp_range(now)), "out_of_range"
        )
    )
    storage.require_safe_to_overwrite(readings.sparkSession, quarantine_path)
    classified = materialize(readings.withColumn("reason", reason))
    classified.filter(isnotnull("reason")).write.mode("overwrite").parquet(
        quarantine_path
    )
    return classified.filter(isnull("reason")).drop("reason")


def process_request_log(
    requests: DataFrame, kpis: DataFrame, rejected_path: str
) -> DataFrame:
    """Return the page for each valid request. Write rejected requests to a new directory and log their count."""
    rejected = paging.rejected_requests(requests)
    rejected.write.parquet(rejected_path)
    if count := rejected.count():
        log.warning(
            "rejected %d requests whose limit is out of range; see %s",
            count,
            rejected_path,
        )
    return paging.paginate_requests(requests, kpis)


def export_responses(requests: DataFrame, kpis: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with JSON Lines responses, one per page and one for the summary, and read them back.

    Each line identifies its request and nests the response document in the ``body`` field.
    """
    spark = requests.sparkSession
    documents = responses.kpi_responses(requests, kpis)
    envelope = responses.as_json(
        struct(*(name for name in documents.columns if name != "body"))
    )
    line = concat(rtrim(envelope, lit("}")), lit(',"body":'), "body", lit("}"))
    documents.select(line).write.mode("overwrite").text(
        storage.require_safe_to_overwrite(spark, path)
    )
    return spark.read.schema(responses.RESPONSES_SCHEMA).json(path, mode="FAILFAST")


def fetch_dashboard(
    table: ServingTable, gold_path: str
) -> tuple[str | None, DataFrame]:
    """Read the first available source, if any: the latest ``serving`` page, then all of gold as the ``fallback``."""
    return serving.read_first_available(
        table.spark,
        {
            "serving": lambda: reports.dashboard_page(table.read()),
            "fallback": lambda: layers.read_kpis(table.spark, gold_path),
        },
    )
