"""Tests for the command-line interface."""

import pytest

from tallygraph import cli
from tests.support import assert_same_rows, write_input_tables, read_report_lines


def test_writes_report_from_text_input(spark, tmp_path, capsys):
    (tmp_path / "orders.csv").write_text("7,1,2.50\n7,1,1\n")
    table_args = ["--table", "purchase_lines", f"{tmp_path}/orders.csv"]
    cli.main(
        [
            "spend_per_customer",
            *table_args,
            "--output",
            f"{tmp_path}/out",
            "--strict",
            "--show",
            "5",
        ]
    )
    assert read_report_lines(tmp_path / "out") == ["Customer: 007,\tAmount: 3.50"]
    assert "3.50" in capsys.readouterr().out


def test_passes_options_to_job_and_writes_result(spark, tmp_path):
    inputs = write_input_tables(
        tmp_path, ratings=[(1, 1, 5.0, None), (1, 2, 4.0, None)]
    )
    options = ["--score-pcts", "50", "--strengths", "0", "1"]
    cli.main(
        [
            "similarity_threshold_sweep",
            "--input",
            inputs,
            "--output",
            f"{tmp_path}/out",
            *options,
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/table"), [(50, 0, 1, 2), (50, 1, 0, 0)]
    )


def test_missing_input_error_names_the_table(spark, tmp_path):
    with pytest.raises(ValueError, match="reads ratings"):
        cli.main(
            [
                "ratings_per_item",
                "--table",
                "edges",
                "edges.parquet",
                "--output",
                str(tmp_path),
            ]
        )


@pytest.mark.parametrize("name", cli.JOBS)
def test_every_job_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([name, "--help"])
    assert exc_info.value.code == 0 and "--output" in capsys.readouterr().out
