"""Test the command-line interface."""

import json

import pytest

from tallystar import cli
from tests.builders import feed_entry, line, write_table


def test_job_prints_published_paths(spark, folder_of, target, capsys):
    cli.main(
        [
            "export-dashboard",
            folder_of(fact_sales=[line("2025-01-05", 10)]),
            target,
            "2025",
        ]
    )
    [output_path] = json.loads(capsys.readouterr().out)["tables"]["channels"]
    assert spark.read.json(output_path).first().asDict() == {
        "label": "Online",
        "list_position": 1,
        "revenue": 10,
    }


def test_query_command_prints_or_writes_results(spark, folder_of, target, capsys):
    source = folder_of(fact_sales=[line("2025-01-05", 10)])
    cli.main(["query", "monthly_kpis", source])
    assert "2025-01" in capsys.readouterr().out
    cli.main(["query", "monthly_kpis", source, "--output", target, "--format", "csv"])
    assert spark.read.csv(target, header=True).first().net_revenue == "10.00"


def test_sql_command_runs_ad_hoc_query_on_star_schema(spark, folder_of, capsys):
    statement = "SELECT month_name, sum(net_revenue) FROM fact_sales JOIN dim_date USING (date_key) GROUP BY 1"
    cli.main(["sql", folder_of(fact_sales=[line("2025-01-05", 10)]), statement])
    assert "January" in capsys.readouterr().out


def test_streaming_job_processes_all_input_files(spark, tmp_path, target, capsys):
    for i in (1, 2):
        write_table(
            tmp_path / "inbox" / f"{i}.parquet",
            "sales_feed",
            [feed_entry(i, "2026-01-01", 1, None)],
        )
    cli.main(
        [
            "monitor-deliveries",
            str(tmp_path / "inbox"),
            target,
            "--files-per-batch",
            "1",
        ]
    )
    assert json.loads(capsys.readouterr().out)["release"] == 2


def test_parser_converts_arguments_to_job_parameter_types():
    args = cli.build_parser().parse_args(
        ["report-page", "in", "2025", "--channels", "Online", "Mail Order"]
    )
    assert (args.year, args.regions, args.channels) == (
        2025,
        None,
        ["Online", "Mail Order"],
    )
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["query", "no_such_query", "in"])
