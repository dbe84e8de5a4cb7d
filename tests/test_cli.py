"""End-to-end CLI tests against a small warehouse."""

from __future__ import annotations

import re
from datetime import date

import pytest

from batchstar.cli import main
from batchstar.plans.exports import SHARED_TREATMENTS
from batchstar.reports.dashboard import TOP_HOSPITALS
from batchstar.sources.folder import read_table
from batchstar.streaming.totals import WEEKLY_ADMISSIONS
from tests.support import collect_rows


def test_ingestion_reporting_and_rollback_end_to_end(
    spark, tmp_path, capsys, monkeypatch
):
    root = str(tmp_path / "tables")
    feed = str(tmp_path / "feed-{date}")

    def run_cli(*arguments):
        main(["--warehouse", root, "--prefix", "cli_", *map(str, arguments)])
        return capsys.readouterr().out

    def sum_column(table, column):
        return sum(
            value for (value,) in collect_rows(read_table(spark, root, table), column)
        )

    for batch_date, record_count in (("2025-01-10", 30), ("2025-01-11", 50)):
        run_cli(
            "generate",
            feed.format(date=batch_date),
            "--date",
            "2025-01-10",
            "--records",
            record_count,
        )
    run_cli("setup")
    assert "facts: 30 rows" in run_cli("run", "2025-01-10", "--feed", feed)
    assert run_cli("bronze", "2025-01-11", "--feed", feed) == "bronze: 50 rows\n"
    assert run_cli("silver", "2025-01-11") == "silver: 50 rows\n"
    assert run_cli("quarantine", "2025-01-11") == "quarantine: 0 rows\n"
    assert "patient_versions: 20 rows" in run_cli("gold", "2025-01-11")
    with pytest.raises(SystemExit, match="newer than 2025-01-10"):
        run_cli("gold", "2025-01-10")

    alert_pattern = r"Rows: 50, Total Cost: \d+\.00, Avg Stay: \d+\.\d\d\n"
    assert re.fullmatch(alert_pattern, run_cli("alert", "2025-01-11"))
    assert "Central Hospital" in run_cli("query", "kpi_top_hospitals")
    run_cli("dashboard")
    run_cli("dashboard", "--date", "2025-01-10")
    assert sum_column(TOP_HOSPITALS, "patients") == 30
    run_cli("stream", "admissions", root)
    assert sum_column(WEEKLY_ADMISSIONS, "admissions") == 50
    run_cli("export-star", tmp_path / "share")

    run_cli("rollback", "2025-01-11")
    assert run_cli("alert", "2025-01-11") == ""
    assert "patient_versions: 30 rows\nmisbound_facts: 0 rows" in run_cli("repair")
    run_cli("export-star", tmp_path / "share")
    assert read_table(spark, str(tmp_path / "share"), SHARED_TREATMENTS).count() == 30
    run_cli("query", "current_patients", "--output", tmp_path / "roster")
    assert spark.read.parquet(str(tmp_path / "roster")).count() == 30

    today = date.today()
    assert run_cli("alert") == ""
    assert run_cli("check").startswith(
        f"There is no summary for {today}.\nbatch_date: 2025-01-11"
    )
    run_cli(
        "run",
        today,
        "--feed",
        feed.format(date="2025-01-10"),
        "--gate",
        "--date-format",
        "detect",
    )
    assert run_cli("alert").startswith("Rows: 30,")
    assert run_cli("merge-patients") == "retired_ids: 0 rows\n"
    assert run_cli("merge-members") == "removed_members: 0 rows\n"
    monkeypatch.setenv("RELEASE_SECRET", "made up for the test")
    assert "released: 30 rows" in run_cli(
        "release", tmp_path / "share", "--min-patients", 1
    )
    assert "patient_raw: 20 rows" in run_cli("purge")


@pytest.mark.parametrize(
    "arguments", [[], ["silver", "10/01/2025"], ["query", "no_such_query"]]
)
def test_invalid_arguments_print_usage(arguments, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert "usage: batchstar" in capsys.readouterr().err
