"""Tests for the CLI commands, from archive ingestion to model retraining."""

import pytest
from wristflow import cli
from wristflow.settings import Settings


@pytest.fixture
def rows_in(spark, tmp_path):
    return lambda folder: spark.read.parquet(str(tmp_path / folder)).count()


def test_settings_use_defaults_and_environment_overrides():
    defaults = Settings.from_environment({"DB_NAME": ""})
    assert (defaults.database, defaults.table) == ("watchdata", "activitydata")
    custom = Settings.from_environment(
        {"BUCKET": "s3a://watches/", "PROCESSED_PATH": "/clean"}
    )
    assert (custom.staging, custom.processed) == (
        "s3a://watches/data/staging",
        "/clean",
    )


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"wristflow {command}" in capsys.readouterr().out
