"""Tests for the CLI, run in-process against the shared test SparkSession."""

import json
from dataclasses import asdict
from datetime import date, datetime
from pathlib import Path

import pytest

from stakefile.cli import main
from stakefile.conventions import LEGACY
from stakefile.loads.cashier import BalanceSnapshot
from stakefile.streaming.balances import AccountBalances
from tests.support.tables import (
    read_files_under,
    read_rows,
    write_rows,
    write_tables,
    get_modification_times,
)

RUN_TIME_ARGS = ["--run-time", "2024-01-16T02:00:00"]

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def places(sample_root, root):
    return ["--input", str(sample_root / "sf0.001"), "--output", root, *RUN_TIME_ARGS]


@pytest.mark.parametrize(
    "wrong",
    [
        ["--day", "2024-02-30"],
        ["--day", "2024-01-16"],
        ["--first-day", "2024-01-10", "--last-day", "2024-01-09"],
        ["--reports", "lottery"],
        ["--currency", "shillings"],
        ["--max-file-bytes", "0"],
        ["--run-time", "2024-01-16T02:00:00+03:00"],
    ],
)
def test_rejects_invalid_arguments_before_writing_output(places, root, wrong):
    with pytest.raises(SystemExit) as exc_info:
        main(["file", *places, *wrong])
    assert exc_info.value.code == 2 and not Path(root).exists()


def test_file_deliver_and_archive_end_to_end(places, root, tmp_path):
    profile_args = [
        "--operator",
        "A&B",
        "--brand",
        "Other",
        "--currency",
        "KES",
        "--country",
        "KE",
    ]
    deliver_args = [
        "deliver",
        "--root",
        root,
        "--drop-folder",
        f"{tmp_path}/drop",
        *RUN_TIME_ARGS,
    ]
    assert main(deliver_args) == 1
    assert main(["file", *places, *profile_args]) == 0
    xml = b"".join(
        read_files_under(f"{root}/Reports", "*_20240115.xml").values()
    ).decode()
    assert xml.count('operatorId="A&amp;B"') == 4 and 'countryCode="KE"' in xml
    assert "UGX" not in xml and "Example" not in xml

    assert main(deliver_args) == 0
    assert len(read_files_under(tmp_path / "drop")) == 4
    assert (
        main(
            [
                "archive",
                "--root",
                root,
                "--output",
                f"{tmp_path}/report_archive.parquet",
            ]
        )
        == 0
    )
    archived_rows = read_rows(tmp_path, "report_archive")
    archived_files = {
        row["path"].removeprefix("Reports/"): row["content"] for row in archived_rows
    }
    assert archived_files == read_files_under(f"{root}/Reports")


def test_conventions_file_applies_to_filing_and_delivery(places, root, tmp_path):
    config_path = tmp_path / "conventions.json"
    config_path.write_text(json.dumps(asdict(LEGACY)))
    conventions_args = ["--conventions", str(config_path)]
    assert (
        main(["file", *places, "--reports", "onlineCasinoGames", *conventions_args])
        == 0
    )
    ((path, xml),) = read_files_under(f"{root}/Reports", "*.xml").items()
    assert (
        path.startswith("Online_Casino_Games/")
        and b"operatiorId=" in xml
        and b'"KES"' in xml
    )

    deliver_args = [
        "deliver",
        "--root",
        root,
        "--drop-folder",
        f"{tmp_path}/drop",
        *RUN_TIME_ARGS,
    ]
    assert (
        main(deliver_args) == 1
        and main([*deliver_args, *conventions_args, "--connections", "1"]) == 0
    )

    config_path.write_text('{"colours": {}}')
    with pytest.raises(SystemExit):
        main(["file", *places, *conventions_args])


def test_failed_report_fails_run_without_blocking_other_reports(places, root):
    report_args = ["--reports", "onlineCasinoGames", "playerActivity"]
    assert main(["file", *places, *report_args, "--max-file-bytes", "600"]) == 1
    assert [path.name for path in Path(root, "Reports").iterdir()] == [
        "onlineCasinoGames"
    ]


def test_rerunning_completed_backfill_is_a_noop(places, root):
    date_range_args = ["--first-day", "2024-01-10", "--last-day", "2024-01-12"]
    backfill_args = [
        "backfill",
        *places,
        *date_range_args,
        "--reports",
        "onlineFixedOddsBetting",
    ]
    assert main(backfill_args) == 0
    mtimes_before = get_modification_times(root)
    assert main(backfill_args) == 0
    assert (
        get_modification_times(root) == mtimes_before
        and len(read_files_under(f"{root}/Reports", "*.zip")) == 3
    )


def test_update_and_stream_commands_process_only_new_rows(spark, tmp_path, root):
    rows = [
        (date(2024, 1, day), 1, "card", 10, None, datetime(2024, 1, day))
        for day in (1, 2)
    ]
    input_args = ["--input", write_tables(tmp_path / "data", cashier=rows[:1])]
    update_args = ["update", "balances", *input_args, "--output", f"{root}/table"]
    stream_args = [
        "stream",
        "account-balances",
        *input_args,
        "--output",
        f"{root}/stream",
    ]
    assert main(update_args) == main(stream_args) == 0

    write_tables(tmp_path / "data", cashier=rows)
    write_rows(f"{root}/stream/inbox/cashier/next/rows.parquet", "cashier", rows[1:])
    assert main(update_args) == main(stream_args) == 0
    assert (
        BalanceSnapshot(spark, f"{root}/table").table.read().first().balance_amt == 20
    )
    assert AccountBalances(spark, f"{root}/stream").result().first().balance_amt == 20


def test_query_and_sql_commands(odd_dir, tmp_path, capsys):
    output_args = ["--output", f"{tmp_path}/serials.parquet"]
    query_args = ["query", "next_report_serials", "--input", odd_dir, *output_args]
    with pytest.raises(SystemExit):
        main([*query_args, "--set", "colour", "red"])
    assert main([*query_args, "--set", "days", "2025-03-01..2025-03-07"]) == 0
    assert len(read_rows(tmp_path, "serials")) == 14
    sql = "SELECT max(summary_date) FROM cashier WHERE summary_date < :day"
    assert main(["sql", sql, "--set", "day", "2024-01-16", "--input", odd_dir]) == 0
    assert "2024-01-15" in capsys.readouterr().out
