"""End-to-end tests for the CLI commands."""

import json
import re
import shutil
from pathlib import Path

import pytest

from quayside.catalogue import reports
from quayside.cli import main
from quayside.plans.order_drops import FirstSubmissionTable
from quayside.sources.order_files import HEADER_NAMES
from tests.support import write_csv_exports
from tests.worked_example import EXAMPLE_TABLES


@pytest.fixture
def command(spark, capsys):
    def run(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


def test_list_shows_every_report_with_description(command):
    lines = [line.split(maxsplit=1) for line in command("list").splitlines()]
    assert [name for name, description in lines if description.endswith(".")] == list(
        reports()
    )


def test_current_returns_export_path_after_import_and_refresh(command, tmp_path):
    data_dir = write_csv_exports(tmp_path / "data", EXAMPLE_TABLES)
    output_dir = tmp_path / "output"
    record = {"Supplier_ID": "HOME", "Composite_Risk_Score": 1.0, "RAG_Status": "Green"}
    run = {
        "snapshot_tag": "2026-06",
        "recorded_at": "2026-06-01T06:00:00",
        "scorecard": [record],
    }
    (tmp_path / "old.json").write_text(json.dumps([run]))
    (tmp_path / "settings.json").write_text(json.dumps({"risk": {"yellow_from": 1}}))

    stdout = command(
        "import-history", tmp_path / "old.json", output_dir, "--single-file"
    )
    assert "Imported 1 records" in stdout
    stdout = command(
        "refresh",
        data_dir,
        output_dir,
        "--tag",
        "2026-07",
        "--settings",
        tmp_path / "settings.json",
    )
    assert "2026-07; the history now holds 2" in stdout and "Green -> Yellow" in stdout
    (export_dir,) = (output_dir / "dashboard_export").glob("v*")
    assert (
        command("current", output_dir / "dashboard_export")
        .strip()
        .endswith(str(export_dir))
    )


def test_load_and_query(command, tmp_path):
    data_dir = write_csv_exports(tmp_path / "data", EXAMPLE_TABLES)
    assert "clean_purchase_orders" in command("load", data_dir, tmp_path)
    assert "|N/A|" in command(
        "sql", tmp_path, "SELECT min(USMCA_Qualifying) AS q FROM suppliers"
    )


def test_reports_can_be_queried_and_published_after_load(command, spark, tmp_path):
    output_dir = tmp_path / "output"
    command("load", write_csv_exports(tmp_path / "data", EXAMPLE_TABLES), output_dir)
    query = "SELECT max(composite_risk_score) FROM supplier_scorecard"
    assert "61.3" in command("sql", output_dir, query, "--view", "supplier_scorecard")
    paths = command(
        "publish", output_dir, "kpi_on_time", "scorecard_with_total"
    ).split()
    assert [spark.read.csv(path, header=True).count() for path in paths] == [3, 5]


def test_sensitivity_report_accepts_custom_profile(command, example_dir):
    profiles_option = (
        'profiles={"default": {"red_from": 70}, "lenient": {"yellow_from": 25}}'
    )
    stdout = command(
        "report",
        "scorecard_weight_sensitivity",
        example_dir,
        "--option",
        profiles_option,
    )
    assert "lenient" in stdout


def test_stream_and_merge_drop_commands(command, spark, example_dir, tmp_path):
    inbox = tmp_path / "inbox" / "purchase_orders"
    inbox.mkdir(parents=True)
    shutil.copy(f"{example_dir}/purchase_orders.parquet", inbox)
    stream_dir = tmp_path / "live"
    assert "61.3" in command(
        "stream", "scorecard", inbox.parent, stream_dir, "--tables", example_dir
    )
    command("merge-drop", inbox, tmp_path / "orders", 1)
    assert FirstSubmissionTable(spark, str(tmp_path / "orders")).read().count() == 7


def test_ingest_quarantines_malformed_lines(command, tmp_path):
    # The last line is deliberately truncated.
    lines = [",".join(HEADER_NAMES), *[",".join("7" * len(HEADER_NAMES))] * 2, "7,7"]
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "site.csv").write_text("\n".join(lines))
    stdout = command("ingest", tmp_path / "files", tmp_path / "out")
    assert "Loaded 2 lines" in stdout and "|malformed|1|" in stdout.replace(" ", "")
