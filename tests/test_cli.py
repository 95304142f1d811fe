"""End-to-end CLI tests, from synthetic raw files to query results."""

import json
import shlex
import uuid

import pytest

from tests.comparison import assert_rows_equal
from tests.made_up import at, table
from wellwarden import cli, schemas
from wellwarden.plans.silver import store_streamed_silver
from wellwarden.sources import layers

FEED = [
    {
        "asset_id": "P",
        "event_ts": "2031-05-01T06:00:00Z",
        "production_rate_bbl_hr": 90,
        "status": "RUNNING",
    },
    {
        "asset_id": "P",
        "event_ts": "2031-05-01T06:00:00Z",
        "production_rate_bbl_hr": 5,
        "status": "DOWN",
    },
    {
        "asset_id": "P",
        "event_ts": "2031-05-01T09:00:00Z",
        "production_rate_bbl_hr": 0,
        "status": "DOWN",
    },
    {
        "asset_id": "Q",
        "event_ts": "2031-05-02T06:00:00Z",
        "production_rate_bbl_hr": 40,
        "status": "RUNNING",
    },
]
RAW_ARGS = "--orders {lake}/orders.csv --failures {lake}/failures"
LAYER_ARGS = "--silver {lake}/silver --gold {lake}/gold"
SERVING_ARGS = "--table {table} --table-path {lake}/served"


@pytest.fixture
def run(spark, tmp_path, capsys, monkeypatch):
    """Provide a runner that executes a command on a lake of raw files, checks its exit code and returns stdout."""
    (tmp_path / "feed.jsonl").write_text("\n".join(map(json.dumps, FEED)))
    (tmp_path / "orders.csv").write_text(
        ",".join(schemas.WORK_ORDERS.names) + "\nJ1,P,2031-05-01 08:00:00,,RESEAL,90"
    )
    (tmp_path / "failures").mkdir()
    (tmp_path / "failures" / "log.json").write_text(
        '[{"asset_id": "P", "failure_ts": "2031-05-01T07:45:00Z"}]'
    )
    monkeypatch.delenv(cli.options.JDBC_URL_ENV_VAR, raising=False)
    placeholders = {"lake": tmp_path, "table": f"kpis_{uuid.uuid4().hex}"}

    def run_command(line, *extra_args, status=0):
        assert (
            cli.main(
                [arg.format(**placeholders) for arg in shlex.split(line)]
                + list(extra_args)
            )
            == status
        )
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_daily_pipeline_end_to_end(run):
    run("build-silver --feed {lake}/feed.jsonl --silver {lake}/silver")
    run(f"build-gold {RAW_ARGS} {LAYER_ARGS} --sample {{lake}}/sample")
    assert "false" not in run(f"check {LAYER_ARGS} --now 2031-05-02")
    assert "|silver_time|3|1|false|" in run(
        f"check {LAYER_ARGS} --now 2031-05-01", status=cli.EXIT_RULES_FAILED
    )
    run("check-kpis --kpis {lake}/gold")
    assert "source:fallback" in run(f"dashboard {SERVING_ARGS} --gold {{lake}}/gold")

    run(f"load --kpis {{lake}}/gold {SERVING_ARGS}")
    assert "|1|P|2031-05-01|1350.0|90.0|90.0|93.75|67.5|1|1|2|" in run(
        f"page {SERVING_ARGS} --asset P --end 2031-05-01"
    )
    assert "|67.5|96.88|90.0|" in run(f"summary {SERVING_ARGS}")
    assert "|1|P|67.5|93.75|" in run(f"top-loss {SERVING_ARGS}")

    page = json.loads(run(f"page {SERVING_ARGS} --output-format json"))
    assert (page["count"], [item["event_date"] for item in page["items"]]) == (
        2,
        ["2031-05-02", "2031-05-01"],
    )
    assert json.loads(
        run(f"page {SERVING_ARGS} --asset unheard --output-format json")
    ) == {"count": 0, "items": []}
    assert (
        json.loads(run(f"summary {SERVING_ARGS} --output-format json"))[
            "total_production_loss_bbl"
        ]
        == 67.5
    )
    assert run(f"top-loss {SERVING_ARGS} --limit 1 --output-format csv").splitlines()[
        1:
    ] == ['1,"P",67.5,93.75']


def test_editing_suite_file_changes_validation_result(run, tmp_path):
    run("build-silver --feed {lake}/feed.jsonl --silver {lake}/silver")
    run(f"build-gold {RAW_ARGS} {LAYER_ARGS}")
    check_command = "check-suites --suites {lake}/suites/*.yml --silver {lake}/silver --kpis {lake}/gold"
    run(check_command, status=cli.EXIT_BAD_INPUT)
    run("write-suites --output {lake}/suites")
    assert "|3|expect_column_values_to_be_between|3|3|fail|" in run(
        check_command, status=cli.EXIT_RULES_FAILED
    )
    suite_path = tmp_path / "suites" / "silver.yml"
    suite_path.write_text(suite_path.read_text().replace("1924992000", "2000000000"))
    run(check_command)


def test_publish_fails_until_invalid_rows_are_quarantined(run):
    publish_command = f"publish --feed {{lake}}/feed.jsonl {RAW_ARGS} {LAYER_ARGS} {SERVING_ARGS} --now 2031-05-01"
    run(publish_command, status=cli.EXIT_RULES_FAILED)
    run(f"summary {SERVING_ARGS}", status=cli.EXIT_BAD_INPUT)
    run(publish_command + " --quarantine {lake}/quarantine")
    assert "|67.5|93.75|90.0|" in run(f"summary {SERVING_ARGS}")


def test_backfill_streaming_and_refresh_produce_same_gold(spark, run, tmp_path):
    def read_gold(folder):
        return (
            layers.gold(spark, str(tmp_path / folder))
            .read()
            .select("asset_id", "production_loss_bbl")
        )

    stream_args = "--inbox {lake}/inbox --checkpoints {lake}/checkpoints"
    run("encode --feed {lake}/feed.jsonl --inbox {lake}/inbox")
    run(
        f"stream-ingest {stream_args} --bronze {{lake}}/bronze --silver {{lake}}/silver"
    )
    run(f"backfill-gold {RAW_ARGS} {LAYER_ARGS} --start 2031-05-01 --end 2031-05-02")
    run(f"stream-kpis {stream_args} {RAW_ARGS} --output {{lake}}/live")
    run(
        f"refresh-gold --bronze {{lake}}/bronze {RAW_ARGS} --silver {{lake}}/merged --gold {{lake}}/refreshed"
    )
    for folder in ("gold", "live", "refreshed"):
        assert_rows_equal(read_gold(folder), [("P", 67.5), ("Q", 0.0)])


def test_check_rules_fails_when_rule_cannot_be_evaluated(spark, run, tmp_path):
    store_streamed_silver(
        table(spark, schemas.SILVER, [("P", at("21"))]), str(tmp_path / "silver")
    )
    layers.gold(spark, str(tmp_path / "gold")).replace(table(spark, schemas.GOLD, []))
    check_command = (
        "check-rules --rules {lake}/rules --silver {lake}/silver --kpis {lake}/gold"
    )
    for rule_id, (column, status) in enumerate(
        [("asset_id", 0), ("misspelt", cli.EXIT_RULES_FAILED)]
    ):
        rule = table(
            spark, schemas.QUALITY_RULES, [(rule_id, "silver", "not_null", [column])]
        )
        rule.write.mode("append").parquet(str(tmp_path / "rules"))
        run(check_command, status=status)


def test_named_queries_run_on_landed_files_with_date_parameters(run):
    run(f"land --data {{lake}}/data --feed {{lake}}/feed.jsonl {RAW_ARGS}")
    query_command = "query --data {lake}/data --name"
    assert "|1|P|67.5|93.75|" in run(f"{query_command} top_loss_assets")
    assert "|P|" not in run(f"{query_command} down_episodes")
    assert (
        run(
            f"{query_command} down_episodes --parameters", '{"now": "2031-05-02"}'
        ).count("|P|")
        == 1
    )

    run(f"{query_command} stored_gold --output {{lake}}/kpis")
    run("land --data {lake}/data --kpis {lake}/kpis")
    assert "|1|Q|2031-05-02|" in run(
        f"{query_command} kpi_page --parameters", '{"start": "2031-05-02", "end": null}'
    )


@pytest.mark.parametrize(
    "line",
    [
        "build-silver --feed {lake}/nowhere --silver {lake}/silver",
        f"build-gold {RAW_ARGS} {LAYER_ARGS}",
        f"check {LAYER_ARGS}",
        f"load --kpis {{lake}}/nowhere {SERVING_ARGS}",
        "summary --table kpis;",
        "stream-ingest --checkpoints {lake}/checkpoints --bronze {lake}/bronze",
        "query --name unheard_of --data {lake}",
        "query --name kpi_summary --data {lake}",
        """query --name kpi_page --data {lake} --parameters '{{"offset": 5}}'""",
    ],
)
def test_invalid_input_returns_bad_input_exit_code(run, line):
    run(line, status=cli.EXIT_BAD_INPUT)


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_queries_are_listed_with_their_parameters(run):
    assert "quality_gate(now=2025-04-28" in run("list-queries")
