"""Tests for scorecard history diffs, JSON imports and backfills."""

import json

import pytest
from quayside.history import changes, json_import
from quayside.history.queries import history_diffs, scorecard_backfill
from tests.support import tuples, utc

RUN_METADATA = {
    "run_no": 3,
    "snapshot_tag": "2026-03",
    "recorded_at": "2026-03-01T06:00:00.000007Z",
}


def test_history_diffs_are_unchanged_above_inline_run_limit(
    spark, awkward_dir, monkeypatch
):
    inline_diffs = tuples(history_diffs(spark, awkward_dir))
    monkeypatch.setattr(changes, "MAX_INLINE_RUNS", 2)
    assert inline_diffs and tuples(history_diffs(spark, awkward_dir)) == inline_diffs


def test_single_file_history_numbers_runs_by_position(spark, tmp_path):
    def build_run(tag, *scores):
        records = [
            {"Supplier_ID": "S1", "Composite_Risk_Score": score, "Region": "x"}
            for score in scores
        ]
        return {
            "snapshot_tag": tag,
            "recorded_at": "2026-07-01T08:30:00.250000",
            "scorecard": records,
        }

    source_path = tmp_path / "history.json"
    source_path.write_text(
        json.dumps([build_run("z", 1.5, 2.5), build_run("a", 3.5)], indent=2)
    )
    flattened_df = json_import.flatten(
        json_import.read_json_array_history(spark, str(source_path))
    )
    actual = tuples(
        flattened_df, "run_no", "snapshot_tag", "composite_risk_score", "superseded"
    )
    assert actual == [(1, "z", 2.5, 1), (2, "a", 3.5, 0)]


def test_missing_json_history_returns_empty_dataframe(spark, tmp_path):
    assert json_import.read_json_history(spark, str(tmp_path / "absent")).isEmpty()


def test_backfill_overwrites_only_requested_period(
    spark, tmp_path, example_dir, empty_dir
):
    output_dir = str(tmp_path)
    full_backfill = tuples(
        scorecard_backfill(spark, example_dir, output_dir, "2024-12", "2025-03")
    )
    assert len(full_backfill) == 16
    remaining_rows = tuples(
        scorecard_backfill(spark, empty_dir, output_dir, "2025-02", "2025-02")
    )
    assert remaining_rows == [row for row in full_backfill if row[0] != "2025-02"]
    assert (
        tuples(scorecard_backfill(spark, example_dir, output_dir, "2025-02", "2025-02"))
        == full_backfill
    )
