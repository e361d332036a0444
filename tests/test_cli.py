"""End-to-end CLI tests, from synthetic CSV files to published tables, stores and reports."""

from pathlib import Path

import pytest

from airledger import cli
from airledger.columns import RECORD_COLUMNS, REQUIRED_COLUMNS
from tests.tables import csv_text, make_flight, write_feed


@pytest.fixture(scope="module")
def feed_options(tmp_path_factory):
    files = {
        "a.csv": csv_text(
            [make_flight(), make_flight(fl_num=2, arr_delay="NA")], RECORD_COLUMNS
        ),
        "later/b.csv": csv_text(
            [make_flight(dep_delay=40), make_flight(fl_date="2024-02-01")],
            RECORD_COLUMNS[::-1],
        ),
        "later/c.csv": csv_text([make_flight()], REQUIRED_COLUMNS[:-1]),
    }
    feed = write_feed(tmp_path_factory.mktemp("feed"), files)
    lookups = {
        "origin": feed.origin_lookup,
        "dest": feed.dest_lookup,
        "carrier": feed.carrier_lookup,
    }
    return [
        f"--raw={feed.folder}",
        *(f"--{kind}-lookup={path}" for kind, path in lookups.items()),
    ]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory, feed_options):
    option = f"--tables={tmp_path_factory.mktemp('landed')}"
    cli.main(["land", *feed_options, option])
    return option


@pytest.fixture
def result_of(spark, tmp_path):
    def run_command(*arguments):
        cli.main([*arguments, f"--out={tmp_path / 'out'}"])
        return spark.read.parquet(str(tmp_path / "out"))

    return run_command


@pytest.mark.parametrize("command", ["refresh", "ingest", "watch", "merge"])
def test_published_tables_can_be_read_from_a_new_catalog(
    tmp_path, database, feed_options, tables, result_of, command
):
    options_by_command = {
        "refresh": feed_options,
        "ingest": [*feed_options, f"--store={tmp_path / 'store'}"],
        "watch": [*feed_options, f"--job={tmp_path / 'job'}"],
        "merge": [tables, f"--store={tmp_path / 'totals'}"],
    }
    gold_options = [f"--gold={tmp_path / 'gold'}"]
    cli.main(
        [
            command,
            *options_by_command[command],
            *gold_options,
            f"--database={database}",
            "--on-time-minutes=45",
        ]
    )
    query = f"SELECT total_flights, on_time_dep_pct FROM new_{database}.airline WHERE month = 1"
    assert result_of(
        "sql", query, *gold_options, f"--database=new_{database}"
    ).collect() == [(4, 100)]


def test_dashboard(tmp_path, database, feed_options):
    gold_options = [f"--gold={tmp_path / 'gold'}", f"--database={database}"]
    cli.main(["refresh", *feed_options, *gold_options])
    cli.main(["dashboard", *gold_options, f"--store={tmp_path / 'extracts'}"])
    assert len(list(tmp_path.glob("extracts/extract=*"))) == 6


def test_check_files(feed_options, result_of):
    statuses = {
        Path(row.source_file).name: row.status
        for row in result_of("check-files", feed_options[0]).collect()
    }
    assert statuses == {"a.csv": "ok", "b.csv": "ok", "c.csv": "missing_columns"}


@pytest.mark.parametrize(
    ("arguments", "rows"),
    [
        (["backfill", "--store={}"], 2),
        (["backfill", "--store={}", "--months", "2024-02", "2024-03"], 1),
        (["upsert", "--store={}"], 3),
        (["quarantine", "--store={}"], 1),
        (["stream", "named-flights", "--job={}"], 5),
        (["query", "repeated_flights"], 1),
    ],
)
def test_commands_on_landed_tables(tmp_path, tables, result_of, arguments, rows):
    assert (
        result_of(
            *(arg.format(tmp_path / "store") for arg in arguments), tables
        ).count()
        == rows
    )


def test_trial_run_registers_tables_in_separate_database(spark, tables, result_of):
    assert result_of("query", "catalog_sql_carrier_years", tables).first().flights == 5
    assert spark.table(f"{cli.TRIAL_DATABASE}.airline").count() == 2


def test_trained_model_scores_flights(tmp_path, tables, result_of):
    arguments = ["on-time", tables, f"--store={tmp_path / 'model'}"]
    cli.main(["train", *arguments])
    assert (
        result_of("score", *arguments)
        .filter("on_time_chance BETWEEN 0.5 AND 0.9")
        .count()
        == 5
    )


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["check-files", f"--raw={tmp_path / 'absent'}"])
    assert "no input at" in capsys.readouterr().err
