"""Tests that invalid configuration is rejected before any data is read, and that the CLI forwards valid options."""

import pytest
from tests.compare import written
from tests.tables import delivery, make_key_rows, append_tables, make_rule_rows
from waybill import cli
from waybill.catalog import JOBS
from waybill.errors import ConfigError
from waybill.operators.replay import ReplayPlan

MAIN_ROUTE = {"name": "route", "targets": [{"sink": "main"}]}


@pytest.mark.parametrize(
    ("job", "rules"),
    [
        ("subject_routed_tables", [("table_route", ">", {"table": "../events"})]),
        (
            "subject_routed_tables",
            [("table_route", ">", {"table": "events", "strategy": "message_id"})],
        ),
        (
            "subject_routed_tables",
            [("table_route", ">", {"table": "orders", "strategy": "payload_field"})],
        ),
        ("fanout_delivery", [("route", ">", MAIN_ROUTE), ("route", "a", MAIN_ROUTE)]),
        (
            "fanout_delivery",
            [("route", ">", MAIN_ROUTE | {"targets": [{"sink": "a/b"}]})],
        ),
        (
            "fanout_delivery",
            [
                (
                    "route",
                    ">",
                    MAIN_ROUTE | {"targets": [{"sink": "main", "required": False}]},
                )
            ],
        ),
        (
            "fanout_delivery",
            [("route", ">", MAIN_ROUTE | {"labels_all": ["a"], "labels_none": ["a"]})],
        ),
    ],
)
def test_invalid_rules_fail_fast(spark, tmp_path, job, rules):
    source = append_tables(
        tmp_path / "in", subject_rules=make_rule_rows(*rules), key_ring=make_key_rows()
    )
    with pytest.raises(ConfigError):
        JOBS[job](spark, source, tmp_path / "out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("lookups", "limit"),
    [
        ({"payload_json": "a"}, 1),
        ({"subject": " "}, 1),
        ({"subject": "a\nb"}, 1),
        ({"subject": "a" * 513}, 1),
        ({"subject": "a"}, 0),
        ({"subject": "a"}, 1001),
    ],
)
def test_rejects_invalid_lookups(spark, sample_dir, lookups, limit):
    with pytest.raises(ConfigError):
        JOBS["lineage_lookup"](spark, sample_dir, lookups, limit)


@pytest.mark.parametrize(
    "changes",
    [
        {"patterns": ["a.>.b"]},
        {"start_sequence": None},
        {"start_time": "2026-03-02T00:00:00Z"},
        {"end_sequence": None},
        {"end_sequence": 1},
        {"end_time": "2026-03-02T00:00:00"},
        {"end_time": "soon"},
    ],
)
def test_rejects_invalid_replay_plans(changes):
    with pytest.raises(ConfigError):
        ReplayPlan(
            **{"patterns": [">"], "start_sequence": 1, "end_sequence": 9} | changes
        )


def test_cli_lists_and_describes_jobs(capsys):
    cli.main(["list"])
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(JOBS)
    cli.main(["describe", "fixed_size_rebatch"])
    assert "size = 64" in capsys.readouterr().out


def test_cli_runs_job_with_options(spark, tmp_path):
    source = append_tables(tmp_path / "in", deliveries=[delivery(1)])
    result_path = str(tmp_path / "result")
    cli.main(
        [
            "run",
            "retry_backoff_schedule",
            source,
            "--set",
            'policy={"base_seconds": 3}',
            "--result",
            result_path,
        ]
    )
    assert spark.read.parquet(result_path).first().fixed_seconds == 3.0


@pytest.mark.parametrize(
    "option", ["colour=red", 'policy={"colour": 1}', 'policy={"base_seconds": 0}']
)
def test_cli_rejects_invalid_options(option):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["run", "retry_backoff_schedule", "nowhere", "--set", option])
