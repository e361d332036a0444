"""Fuzz tests comparing the text parsers with Python's standard library on thousands of edge-case strings."""

import csv
import random
import re
from datetime import datetime

import pyarrow as pa
import pytest

from airledger.columns import REQUIRED_COLUMNS
from airledger.functions.parsing import iso_date, number
from airledger.sources.csv_files import read_mixed_flights, read_uniform_flights
from tests.compare import assert_same_rows
from tests.tables import csv_text, write_file


def generate_random_texts(alphabet, count, seed=0):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(7))) or None for _ in range(count)
    ]


def parse_texts(spark, parser, texts):
    df = spark.createDataFrame(
        pa.table({"text": sorted(set(filter(None, texts)))})
    ).repartition(2)
    return {
        text: value
        for text, value in df.select("text", parser("text")).collect()
        if value is not None
    }


def test_number_parses_only_decimal_strings(spark):
    texts = [*generate_random_texts("0019..+-eE dfx,", 30_000), "0x1p3", "\t15", "15\t"]
    decimal_re = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *")
    assert parse_texts(spark, number, texts) == {
        text: float(text) for text in texts if text and decimal_re.fullmatch(text)
    }


def test_iso_date_parses_only_valid_iso_strings(spark):
    texts = [
        valid_text[:position] + char + valid_text[position + 1 :]
        for valid_text in ("2024-02-29", "2023-10-31 23:59:59", " 2023-10-31T10:00:00 ")
        for position in range(len(valid_text) + 1)
        for char in ("", *"01369 -+:.TZx")
    ]
    expected = {}
    for text in texts:
        if re.fullmatch(r" *\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)? *", text):
            try:
                expected[text] = datetime.fromisoformat(text.strip()).date()
            except ValueError:
                continue
    assert parse_texts(spark, iso_date, texts) == expected


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@pytest.mark.parametrize("read", [read_uniform_flights, read_mixed_flights])
def test_random_fields_round_trip_through_csv(spark, tmp_path, read, quoting):
    table = pa.table(
        {
            name: generate_random_texts('"",, \\a\'é#\t\n', 2000, name)
            for name in REQUIRED_COLUMNS
        }
    )
    write_file(tmp_path / "a.csv", csv_text(table.to_pylist(), quoting=quoting))
    assert_same_rows(read(spark, str(tmp_path)).drop("source_file"), table)
