"""Tests for running and restarting the nightly CSV refresh, and for reading its output tables."""

import json
from dataclasses import replace

import pytest

from tallyhouse.cli import main
from tallyhouse.operators.scores import with_bands
from tallyhouse.plans import tables
from tallyhouse.settings import DEFAULTS, ModelSettings
from tallyhouse.sources.warehouse import Warehouse

SETTINGS = replace(
    DEFAULTS,
    queue_size=20,
    model=ModelSettings(trees=2, depth=2, min_leaf_rows=2, folds=2, shuffles=1),
)
FACT_STAGES = ["arrival", "landing", "cleaning", "fact"]


def run_command(warehouse: Warehouse, *args: str) -> int:
    return main(["--warehouse", warehouse.root, "--name", warehouse.name, *args])


def test_cli_reports_failed_stage_and_missing_table(warehouse, tmp_path, caplog):
    cutoff_args = ["--serving-cut", "2026-08-31", "--training-cut", "2026-08-01"]
    assert (
        run_command(warehouse, "refresh", str(tmp_path / "nothing"), *cutoff_args) == 1
    )
    assert "stopped at stage 'arrival'" in caplog.text
    assert (
        run_command(warehouse, "report", "kpis") == 2
        and "has not been stored" in caplog.text
    )
