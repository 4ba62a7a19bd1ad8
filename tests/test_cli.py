"""Tests for the command-line interface."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.extracts import entry
from timepoint.cli import main


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Provide a CLI runner that uses the test Spark session and returns the exit code and combined stdout/stderr."""
    monkeypatch.setattr("timepoint.cli.open_session", lambda: spark)

    def run_command(*args: object) -> tuple[int, str]:
        exit_code = main([str(arg) for arg in args])
        return exit_code, "".join(capsys.readouterr())

    return run_command


def test_queries_command_lists_descriptions(run):
    assert "Each position feed by day." in run("queries")[1]
