"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from loadbay.cli import main
from loadbay.jobs import JOBS
from loadbay.plans.loads.lines import line_version_table
from tests.support import assert_job_result, assert_rows, make_df, write_tables


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_help_shows_description_and_defaults(capsys):
    with pytest.raises(SystemExit):
        main(["merge_order_changes", "--help"])
    help_text = capsys.readouterr().out
    assert (
        "Merge the change log" in help_text
        and "default: 2024-03-01 2024-05-01" in help_text
    )


def test_output_persists_after_scratch_cleanup(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    main(["payment_schema_drift", awkward_dir, "--output-dir", output_dir], spark)
    assert_job_result(
        JOBS["payment_schema_drift"], awkward_dir, spark.read.parquet(output_dir)
    )


def test_options_are_parsed_using_type_annotations(spark, awkward_dir, tmp_path):
    options = [
        "--target-dir",
        str(tmp_path),
        "--run-dates",
        "2024-04-01",
        "None",
        "--show",
        "0",
    ]
    main(["incremental_load_lines", awkward_dir, *options], spark)
    runs = line_version_table(spark, str(tmp_path)).read().select("run_no").distinct()
    assert_rows(runs, [(1,), (2,)])


def test_stream_processes_files_in_input_dir(spark, tmp_path, capsys):
    input_dir = tmp_path / "inbox"
    write_tables(input_dir / "event_feed", event_feed=[(1, None, datetime(2024, 1, 1))])
    main(["follow", "landed_events", str(input_dir), str(tmp_path / "target")], spark)
    assert "bad_clock" in capsys.readouterr().out


def test_fail_if_exits_when_rows_match_condition(spark, awkward_dir):
    command = ["duplicate_payloads", awkward_dir, "--fail-if"]
    main([*command, "copies < 2"], spark)
    with pytest.raises(SystemExit, match="rows have copies > 2"):
        main([*command, "copies > 2"], spark)


def test_schema_mismatch_exits_with_error_message(spark, tmp_path):
    make_df(spark, "o_orderkey string", [("1",)]).write.parquet(
        str(tmp_path / "orders.parquet")
    )
    with pytest.raises(
        SystemExit, match="largest_orders: .*o_orderkey should be bigint"
    ):
        main(["largest_orders", str(tmp_path)], spark)


def test_missing_table_and_invalid_date_are_reported(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="does not exist: .*orders.parquet"):
        main(["largest_orders", str(tmp_path)], spark)
    with pytest.raises(SystemExit):
        main(["merge_order_changes", str(tmp_path), "--cuts", "2024-13-01"], spark)
    assert "'2024-13-01' is no valid date" in capsys.readouterr().err
