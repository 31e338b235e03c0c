"""Test the command-line interface."""

from datetime import date

import pytest

from stayline import cli
from stayline.sql_text import load_sql
from tests.support import assert_same_rows, run_duckdb_sql


def test_help_lists_every_command_with_description():
    help_text = " ".join(cli.build_parser().format_help().split())
    assert all(name in help_text for name in cli.COMMANDS)
    assert "payment_summary Number and amount of payments per status." in help_text


def test_options_match_command_parameters():
    parse = cli.build_parser().parse_args
    options = parse(
        ["intake_load_run", "--data-dir", "in", "--as-of", "2024-02-29", "--strict"]
    )
    assert (options.as_of, options.strict, options.output_dir) == (
        date(2024, 2, 29),
        True,
        None,
    )
    assert parse(["usage_sample", "--data-dir", "in", "--share", "0.5"]).share == 0.5
    assert parse(["customer_ltv", "--data-dir", "in"]).as_of == date.today()
    with pytest.raises(SystemExit):
        parse(["customer_ltv"])


def test_result_is_printed_or_saved(spark, awkward, tmp_path, capsys):
    command = ["payment_summary", "--data-dir", awkward]
    cli.main(command)
    assert "|Refunded" in capsys.readouterr().out
    cli.main([*command, "--save", f"{tmp_path}/result"])
    saved_df = spark.read.parquet(f"{tmp_path}/result")
    assert_same_rows(saved_df, run_duckdb_sql(load_sql("payment_summary"), awkward))


@pytest.mark.usefixtures("spark")
def test_sql_command_prints_all_rows(awkward, awkward_rows, capsys):
    cli.main(
        ["sql", "--data-dir", awkward, "--query", "SELECT payment_id FROM payments"]
    )
    header, *ids = capsys.readouterr().out.split()
    assert header == "payment_id"
    assert sorted(map(int, ids)) == sorted(
        row["payment_id"] for row in awkward_rows["payments"]
    )


@pytest.mark.usefixtures("spark")
def test_missing_table_exits_with_one_line_error(tmp_path):
    with pytest.raises(
        SystemExit, match=r"^stayline payment_summary: .*payments\.parquet.*$"
    ):
        cli.main(["payment_summary", "--data-dir", str(tmp_path)])
