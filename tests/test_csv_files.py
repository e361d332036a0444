"""Tests for reading CSV files with mixed schemas. The malformed files are synthetic."""

import gzip
import random
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import regexp_extract

from airledger.columns import REQUIRED_COLUMNS
from airledger.operators.file_lines import (
    parse_flight_records,
    split_and_rebalance_files,
)
from airledger.quality.files import validate_files
from airledger.sources.csv_files import (
    list_delivered_files,
    read_file_lines,
    read_lookup,
    read_mixed_flights,
    read_uniform_flights,
)
from airledger.sources.listing import InputError
from airledger.sources.tables import read_table
from airledger.statements import load_statement
from tests.compare import assert_same_rows, run_sql
from tests.tables import csv_text, make_flight, write_file


@pytest.mark.parametrize(
    "whole_file_bytes", [0, 2000, 10**9], ids=["all large", "some large", "all small"]
)
@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_whole_file_and_split_reads_match_reference_sql(
    spark, tmp_path, request, tables, whole_file_bytes
):
    data_dir = request.getfixturevalue(tables)
    for file in pq.read_table(f"{data_dir}/flight_files.parquet").to_pylist():
        write_file(
            tmp_path / ("a b/" * (file["file_id"] % 3)) / f"{file['file_id']}.csv",
            file["csv_text"],
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    file_id = regexp_extract("source_file", r"/(\d+)\.csv$", 1).cast("bigint")
    files = list_delivered_files(session, str(tmp_path))
    lines_df = read_file_lines(session, files, whole_file_bytes).withColumn(
        "file_id", file_id
    )
    assert_same_rows(
        parse_flight_records(lines_df, ["file_id"]),
        run_sql(load_statement("sources/file_records"), data_dir),
    )
    assert_same_rows(
        validate_files(lines_df, "file_id"),
        run_sql(load_statement("quality/validate_flight_files"), data_dir),
    )


def test_whole_file_and_split_reads_match_with_malformed_quoting(spark, tmp_path):
    rng = random.Random(5)
    for index in range(12):
        text = "".join(
            rng.choices(
                ["a", ",", '"', '"x\ny"', "\n", "\r\n"],
                [9, 6, index % 3, 1, 4, 1],
                k=150,
            )
        )
        write_file(tmp_path / f"{index}.csv", f"FL_DATE,DEST\n{text}")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "70")
    files = list_delivered_files(session, str(tmp_path))
    assert_same_rows(
        *(
            parse_flight_records(
                read_file_lines(session, files, limit), ["source_file"]
            )
            for limit in (0, 10**9)
        )
    )


def test_header_detection_does_not_sort_large_plain_file(spark, tmp_path, capsys):
    def print_plan(df):
        df.explain()
        return df

    write_file(
        tmp_path / "a.csv",
        "\r\n" + csv_text([make_flight(), make_flight(dest='B,"B"')]),
    )
    lines_df = read_file_lines(
        spark, list_delivered_files(spark, str(tmp_path)), 0, print_plan
    )
    assert "Sort" not in capsys.readouterr().out.rpartition("Exchange")[2]
    assert sorted(row.dest for row in parse_flight_records(lines_df, []).collect()) == [
        'B,"B"',
        "BBB",
    ]


def test_unbalanced_quotes_do_not_drop_records(spark, tmp_path):
    write_file(
        tmp_path / "a.csv",
        csv_text([])
        + '2024-01-01,5" nail\n2024-01-02,C1\n2024-01-03,"open\n2024-01-04,"\n',
    )
    assert [
        row.fl_date[-1] for row in read_mixed_flights(spark, str(tmp_path)).collect()
    ] == list("1234")


def test_reads_hidden_csv_files_and_skips_marker_files(spark, tmp_path):
    text = csv_text([make_flight()])
    data_files = ["a.csv", "_late/b.csv", ".old/c.csv", "x [1]/_d 5%.csv", "x/.e.CSV"]
    for name in [
        *data_files,
        "_SUCCESS",
        ".z.csv.crc",
        "_temporary/0/f.csv",
        ".git/config",
    ]:
        write_file(tmp_path / name, text)
    (tmp_path / "_g.csv.gz").write_bytes(gzip.compress(text.encode()))
    source_files = [
        unquote(row.source_file)
        for row in read_mixed_flights(spark, str(tmp_path))
        .filter("dest = 'BBB'")
        .collect()
    ]
    assert sorted(source_files) == sorted(
        f"file:{tmp_path}/{name}" for name in [*data_files, "_g.csv.gz"]
    )
    with pytest.raises(InputError, match="_g.csv.gz cannot be read"):
        read_uniform_flights(spark, str(tmp_path))


def test_rebalancing_lines_of_large_files_preserves_records(spark, awkward_dir):
    lines_df = split_and_rebalance_files(
        read_table(spark, awkward_dir, "flight_files"), ["file_id"], "csv_text", 2000
    )
    assert_same_rows(
        parse_flight_records(lines_df, ["file_id"]),
        run_sql(load_statement("sources/file_records"), awkward_dir),
    )


@pytest.mark.parametrize("read", [read_uniform_flights, read_mixed_flights])
def test_values_round_trip_unchanged(spark, tmp_path, read):
    rows = [
        make_flight(
            op_carrier="07",
            origin=" A ",
            dest='B,"B"\\',
            dep_delay=None,
            fl_date="#1",
            note="x,\ny",
        )
    ]
    text = csv_text(rows, (*REQUIRED_COLUMNS[:3], "note", *REQUIRED_COLUMNS[3:]))
    write_file(tmp_path / "x" / "y" / "plain.csv", text)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(text.encode()))
    actual = read(spark, str(tmp_path)).collect()
    assert [row[1:] for row in actual] == [
        tuple(rows[0][name] for name in REQUIRED_COLUMNS)
    ] * 2
    assert {row.source_file.rpartition("/")[2] for row in actual} == {
        "plain.csv",
        "packed.csv.gz",
    }


def test_required_columns_may_be_split_across_files(spark, tmp_path):
    write_file(tmp_path / "a.csv", csv_text([make_flight()], REQUIRED_COLUMNS[:7]))
    write_file(tmp_path / "b.csv", csv_text([], REQUIRED_COLUMNS[7:]))
    row = read_mixed_flights(spark, str(tmp_path)).first()
    assert (row.origin, row.air_time) == ("AAA", None)


def test_read_lookup_preserves_codes_and_names(spark, tmp_path):
    text = '\N{BYTE ORDER MARK}CODE,Hub,Airline Name\r\n07,x,"Seven, ""Far"" Air"\r\n B1,y,""\r\n,z,"Two\r\nLines"\r\n'
    lookup_df = read_lookup(
        spark, write_file(tmp_path / "air lines .csv", text), "Airline Name"
    )
    assert lookup_df.collect() == [
        ("07", 'Seven, "Far" Air'),
        (" B1", None),
        (None, "Two\nLines"),
    ]
