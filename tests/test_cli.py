import csv
from datetime import date

import pytest

from ordermill import cli
from tests.shop import customer, add_sequence_numbers, order, rate


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_refresh_report_and_query_end_to_end(shop, target, tmp_path, capsys):
    shop.add(
        raw_customers=add_sequence_numbers("row_seq", [customer(1), customer(2)]),
        raw_orders=[order(1, 10.0, "EUR", customer_id=2), order(2, 5.0)],
        exchange_rates=[rate("EUR", 1.5)],
    )
    with pytest.raises(SystemExit):
        cli.main(["etl_full_refresh", shop.source, "--target", target])
    assert (
        cli.main(
            [
                "etl_full_refresh",
                shop.source,
                "--target",
                target,
                "--fallback",
                str(tmp_path / "csv"),
            ]
        )
        == 0
    )
    assert (
        cli.main(
            [
                "clv_report",
                target,
                "--output",
                str(tmp_path / "report"),
                "--format",
                "csv",
            ]
        )
        == 0
    )
    files = sorted((tmp_path / "report").glob("*.csv"))
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert [(row["customer_id"], row["lifetime_value_usd"]) for row in rows] == [
        ("2", "15.0"),
        ("1", "5.0"),
    ]

    capsys.readouterr()
    assert cli.main(["sql", target, "SELECT sum(usd_amount) FROM fct_orders"]) == 0
    assert "20.0" in capsys.readouterr().out


def test_missing_source_prints_one_line_error(tmp_path, capsys):
    assert cli.main(["dq_bad_phones", str(tmp_path)]) == 1
    assert (
        capsys.readouterr().err
        == f"ordermill: Source table raw_customers not found in {tmp_path}\n"
    )


def test_invalid_options_and_sql_print_one_line_errors(shop, capsys):
    assert cli.main(["backfill_order_months", shop.source, "--months", "May"]) == 1
    assert cli.main(["sql", shop.source, "SELECT nothing FROM raw_orders"]) == 1
    month_error, column_error = (
        line
        for line in capsys.readouterr().err.splitlines()
        if line.startswith("ordermill:")
    )
    assert "yyyy-MM" in month_error
    assert "`nothing`" in column_error


def test_options_are_parsed_as_job_parameter_types():
    parse = cli.build_parser().parse_args
    assert parse(["rfm_scores", "in", "--as-of", "2024-05-31"]).as_of == date(
        2024, 5, 31
    )
    assert parse(
        ["approx_clv_percentiles", "in", "--percentiles", "5", "95"]
    ).percentiles == [5, 95]
    assert (
        parse(["deduplicate_customers", "in", "--no-undated-wins"]).undated_wins
        is False
    )
    assert (
        parse(["stream_clean_orders", "in", "--files-per-batch", "3"]).files_per_batch
        == 3
    )


def test_every_command_has_help(capsys):
    parser = cli.build_parser()
    for command in cli.COMMANDS:
        with pytest.raises(SystemExit):
            parser.parse_args([command, "--help"])
        assert command in capsys.readouterr().out
    assert "clv_report" in parser.format_help()
