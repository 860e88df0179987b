"""Tests for the CLI and settings overrides."""

import json
from dataclasses import replace

import pytest

from shiftguard import cli
from shiftguard.settings import DEFAULTS, AlertThresholds


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_command_applies_settings_and_writes_result(tiny_tables, tmp_path, output):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(json.dumps({"threshold": {"grid": [0.3]}}))
    options = [
        "--tables",
        tiny_tables,
        "--output",
        output.path,
        "--settings",
        str(settings_path),
    ]
    assert cli.main(["threshold_selection", *options]) == 0
    assert {row.threshold for row in (output / "result").read_table().collect()} == {
        0.3
    }


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (["threshold_selection", "--fold", "test"], "must not be chosen"),
        (
            ["dataset_build_splits", "--strategy", "by_name", "--seed", "1"],
            "Unknown split strategy",
        ),
        (
            ["monitoring_scenario_sweep", "--scenarios", "none", "flood"],
            "Unknown scenarios",
        ),
        (["request_scoring", "--model", "/no/such/model"], "No saved model"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    tiny_tables, capsys, command, message
):
    assert cli.main([*command, "--tables", tiny_tables]) == 1
    assert message in capsys.readouterr().err


def test_help_lists_every_query():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_entry_points())


def test_overrides_merge_with_defaults_and_are_validated():
    settings = DEFAULTS.overridden(
        {"alerts": {"feature_limits": {"psi": {"warning": 0.2}}}}
    )
    assert settings.alerts.feature_limits == {
        **DEFAULTS.alerts.feature_limits,
        "psi": AlertThresholds(0.2, 0.25),
    }
    assert (
        settings.fingerprint()
        != DEFAULTS.fingerprint()
        == DEFAULTS.overridden({}).fingerprint()
    )
    with pytest.raises(ValueError, match="settings.alerts.min_batch"):
        DEFAULTS.overridden({"alerts": {"min_batch": 10}})
