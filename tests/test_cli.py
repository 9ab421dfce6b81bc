"""Tests for the command-line interface."""

import pytest

from outfall.cli import main
from outfall.sources.stored import read_stored_table


def test_passes_options_to_job_and_writes_output(spark, awkward, tmp_path, capsys):
    main(
        [
            "sewer_accounts",
            "--input",
            str(awkward),
            "--output",
            str(tmp_path),
            "--cycles",
            "5",
            "7",
        ]
    )
    output_df = read_stored_table(spark, f"{tmp_path}/sewer_accounts")
    assert {row.billing_cycle for row in output_df.collect()} == {5, 7}
    assert "service_address" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("job", "options", "message"),
    [
        (
            "sewer_only_report",
            ["--run-date", "13/01/2024"],
            "'13/01/2024' is not a real date",
        ),
        (
            "meter_history_archive",
            ["--months", "2024-07", "July"],
            "'July' is not written as yyyy-MM",
        ),
        (
            "read_gaps",
            ["--input", "nowhere"],
            "there is no table at nowhere/meter_reads.parquet",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    awkward, capsys, job, options, message
):
    with pytest.raises(SystemExit, match="2"):
        main([job, "--input", str(awkward), *options])
    assert message in capsys.readouterr().err


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert "stream_meter_spells" in capsys.readouterr().out


def test_accepts_rule_overrides_and_catalog_table_names(spark, awkward, tmp_path):
    tables = ("accounts", "service_rates", "lots")
    for table in tables:
        spark.read.parquet(f"{awkward}/{table}.parquet").createOrReplaceTempView(
            f"my_{table}"
        )
    table_mappings = [f"{table}=my_{table}" for table in tables]
    main(
        [
            "sewer_accounts",
            "--table",
            *table_mappings,
            "--output",
            str(tmp_path),
            "--rules",
            '{"sewer_prefixes": ["SW"]}',
        ]
    )
    assert {
        row.service_code
        for row in spark.read.parquet(f"{tmp_path}/sewer_accounts").collect()
    } == {"SW1"}
