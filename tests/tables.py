"""Builders for small test tables. All flights, codes and malformed values are synthetic."""

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from airledger.columns import MEASURE_COLUMNS, RECORD_COLUMNS, REQUIRED_COLUMNS
from airledger.operators.cleaning import cast_and_flag_flights
from airledger.sources.csv_files import RawFeed
from airledger.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_flight(**overrides) -> dict:
    """Build a raw flight record from default values and the given overrides."""
    defaults = (
        "2024-01-05",
        "C1",
        "1",
        "AAA",
        "BBB",
        "0",
        "0",
        "10",
        "5",
        "100",
        "0",
        "5",
        "0",
        "5",
    )
    row = {
        "file_id": 1,
        "landed_at": at("2024-01-06"),
        **dict(zip(RECORD_COLUMNS, defaults)),
        **overrides,
    }
    return {
        name: str(value) if name in RECORD_COLUMNS and value is not None else value
        for name, value in row.items()
    }


def leg(
    leg_id: int,
    route: str,
    dep_minute: int,
    arr_minute: int,
    day: str = "2024-01-05",
    **overrides,
) -> dict:
    """Build an on-time leg from ``route[0]`` to ``route[1]``, with times in minutes after midnight."""
    schedule = {
        "sched_dep": at(day) + timedelta(minutes=dep_minute),
        "sched_arr": at(day) + timedelta(minutes=arr_minute),
    }
    identifiers = {
        "leg_id": leg_id,
        "aircraft_id": 1,
        "op_carrier": "C1",
        "fl_num": "1",
        "origin": route[0],
        "dest": route[1],
    }
    measures = {"dep_delay": 0, "arr_delay": 0, "taxi_out": 10, "taxi_in": 5}
    return {
        **identifiers,
        "flight_date": at(day).date(),
        **schedule,
        **measures,
        **overrides,
    }


def make_notice(
    event_id: int,
    event_time: str,
    object_key: str = "raw/a/x.csv",
    file_id: int | None = 1,
) -> dict:
    row = (event_id, at(event_time), "put", object_key, 10, file_id)
    return dict(
        zip(
            (
                "event_id",
                "event_time",
                "event_name",
                "object_key",
                "object_size",
                "file_id",
            ),
            row,
        )
    )


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        rows,
        pa.schema([(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]),
    )


def raw_flights(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table("flights", rows))


def typed_flights(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return cast_and_flag_flights(raw_flights(spark, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table in ``SCHEMAS`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def csv_text(rows: list[dict], header=REQUIRED_COLUMNS, **dialect) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n", **dialect})
    writer.writerow(name.upper() for name in header)
    writer.writerows([row.get(name) for name in header] for row in rows)
    return buffer.getvalue()


def write_file(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def write_feed(folder: Path, files: dict[str, str], **feed_options) -> RawFeed:
    """Write a raw feed from a mapping of paths to file contents, plus lookup files for AAA, BBB and C1."""
    (folder / "raw").mkdir(parents=True)
    for name, text in files.items():
        write_file(folder / "raw" / name, text)
    airports = 'Code,Airport Name\nAAA,"Alpha Field, North"\nBBB,"Beta ""Old"" Field"\n'
    return RawFeed(
        str(folder / "raw"),
        write_file(folder / "code lists" / "from airports.csv", airports),
        write_file(folder / "code lists" / "to airports.csv", airports),
        write_file(
            folder / "code lists" / "air lines.csv",
            "Code,Airline Name\nC1,Carrier One\n",
        ),
        **feed_options,
    )


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write low-cardinality tables with frequent ties, boundary values, duplicates and nulls."""
    rng = random.Random(seed)
    flights = _generate_edge_case_flights(rng)
    airports = [
        {"code": code, "airport_name": name}
        for code, name in [
            ("AAA", 'Alpha, "North"'),
            ("AAA", "Alpha"),
            ("BBB", " Beta "),
            ("BBB", " Beta "),
            ("CCC", ""),
            ("ddd", "Delta"),
            ("DDD ", "Delta\\"),
            ("ÉEE", "Écho\nField"),
            ("ZZZ", "Unused"),
            (None, "None"),
            ("", "Empty"),
        ]
    ]
    carriers = [
        ("07", "Seven"),
        ("C1", "One"),
        ("C1", "Uno"),
        ("C2", None),
        (None, "None"),
    ]
    return write_tables(
        folder,
        flights=flights,
        flight_files=_generate_edge_case_files(flights),
        upload_events=_generate_edge_case_notices(rng, flights),
        flight_legs=_generate_edge_case_legs(rng),
        origin_airports=airports,
        dest_airports=airports[1:],
        carriers=[{"code": code, "airline_name": name} for code, name in carriers],
    )


def _generate_edge_case_flights(rng: random.Random) -> list[dict]:
    def maybe_replace(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.1 else default

    def sample_measure(*values):
        value = rng.choice(values)
        format_variants = (f" {value} ", f"{value:+.2f}", f"{value:e}")
        return maybe_replace(
            value, None, "", " ", "NA", "12,5", "7 min", "--", "-0", *format_variants
        )

    def sample_airport():
        return maybe_replace(
            rng.choice(["AAA", "AAA", "AAA", "BBB", "CCC", "DDD", "ÉEE"]),
            None,
            "",
            "aaa",
            "BBB ",
            'F,"F',
        )

    rows = []
    for _ in range(2500):
        day = rng.choice(
            [
                date(2023, 1, 20),
                date(2023, 12, 20),
                date(2024, 6, 20),
                date(2024, 9, 20),
            ]
        )
        day += timedelta(rng.randrange(24))
        landed_at = at(f"{day}") + timedelta(
            maybe_replace(rng.choice([0, 1, 5]), -1, 30, 31, 200), rng.choice([0, -1])
        )
        date_variants = (
            f"{day} 23:59:59",
            f"{day}T00:00:00",
            f" {day} ",
            f"{day} 24:30:00",
            f"{day} noon",
            "1/5/2023",
        )
        rows.append(
            make_flight(
                file_id=landed_at.toordinal(),
                landed_at=landed_at,
                fl_date=maybe_replace(
                    day,
                    *date_variants,
                    "2023-02-30",
                    "1969-12-31",
                    "2099-12-31",
                    "",
                    None,
                ),
                op_carrier=maybe_replace(
                    rng.choice(["07", "C1", "C2"]), None, "", "c1", "7"
                ),
                fl_num=maybe_replace(rng.randrange(2), None, ""),
                origin=sample_airport(),
                dest=sample_airport(),
                dep_delay=sample_measure(-5, 0, 15, 15.5, 16, maybe_replace(60, 900)),
                arr_delay=sample_measure(-20, 0, 5, 15, 15.5, 180),
                taxi_out=sample_measure(-1, 0, 10, 25, 25.5),
                taxi_in=sample_measure(5, 5, 8),
                air_time=sample_measure(
                    89.5, 90, 100, 100, maybe_replace(100, 0, -1, 130, 131, 180, 1540)
                ),
                o_prcp=sample_measure(0, 0, 2.5, 2.75),
                o_wspd=sample_measure(5, 20, 39.5, 40),
                d_prcp=maybe_replace(0.1, None, "T"),
                d_wspd=sample_measure(0, 19.5, 45),
            )
        )
    null_measures = dict.fromkeys(MEASURE_COLUMNS)
    rows += [
        make_flight(origin="GGG", dest="HHH", **null_measures),
        make_flight(origin="HHH", dest="GGG"),
        make_flight(origin="HHH", dest="III", op_carrier="C9", air_time=0),
        make_flight(
            origin="HHH", dest="III", op_carrier="C9", air_time=0, fl_date="2024-02-01"
        ),
        *[
            make_flight(origin=origin, dest=dest)
            for origin, dest in (("AAA", "JJJ"), ("BBB", "JJJ"))
        ]
        * 5,
        *(
            row | {"file_id": row["file_id"] + 10**10}
            for row in rows
            if row["file_id"] % 20 == 0
        ),
    ]
    # Skew the data: a third of all rows are duplicates of one record.
    rows += [make_flight(file_id=2, arr_delay=40)] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_edge_case_files(flights: list[dict]) -> list[dict]:
    long_remark_rows = [
        row | {"remarks": 'gate "B", bags\\cargo, 270°' * 200, "row_no": 2023}
        for row in flights[:20]
    ]
    multiline_fields = {
        "remarks": 'one,\n\n"two"\r\n' * 300,
        "remarks 2": "\n",
        "dest": "B\nB",
    }
    multiline_rows = [
        row | multiline_fields if index % 3 else row
        for index, row in enumerate(flights[:9])
    ]
    base_csv = csv_text(flights[:50])
    header = base_csv.partition("\n")[0]
    file_contents = [
        base_csv,
        "",
        "\n\r\n",
        header,
        "\N{BYTE ORDER MARK}"
        + csv_text(flights[50:80], REQUIRED_COLUMNS[::-1], lineterminator="\r\n"),
        "\N{BYTE ORDER MARK}\n\n"
        + csv_text(flights[80:99], quoting=csv.QUOTE_ALL).rstrip(),
        csv_text(long_remark_rows, ("row_no", "remarks", "", *RECORD_COLUMNS)).lower(),
        csv_text(flights[100:120], REQUIRED_COLUMNS[:6]),
        f'{base_csv}\n{header}\n2024-01-01,C1\n \n{"1," * 20}\n,,,\n{header}\r\n',
        "just some words\nand more\n",
        *[
            csv_text(
                multiline_rows,
                ("remarks", *REQUIRED_COLUMNS, "remarks 2"),
                lineterminator="\r\n",
            )
        ]
        * 2,
    ]
    paths = "raw/_x.csv", "raw/a b/x.csv", "raw/.a b/_c/x.csv"
    landing_times = [
        at(day)
        for day in ("2024-06-30 23:59:59", "2024-07-01", "2024-12-01", "2025-01-01")
    ]
    return [
        {
            "file_id": index,
            "file_path": paths[index % 3],
            "landed_at": landing_times[index % 4],
            "csv_text": text,
        }
        for index, text in enumerate(file_contents)
    ]


def _generate_edge_case_legs(rng: random.Random) -> list[dict]:
    """Generate three busy days of legs in 15-minute slots across a year boundary, plus an often-delayed daily flight."""
    rows = []
    for index in range(500):
        dep_minute = 15 * rng.randrange(110)
        day = rng.choice(["2023-12-30", "2023-12-31", "2024-01-01"])
        row = leg(
            index,
            "".join(rng.choices("AAAABBCDEFGa", k=2)),
            dep_minute,
            dep_minute + 15 * rng.randrange(9),
            day,
        )
        row |= {
            column: rng.choice([-15, 0, 0, 15, 16, 45, 1500])
            for column in ("dep_delay", "arr_delay", "taxi_out")
        }
        row["aircraft_id"] = rng.randrange(6)
        if rng.random() < 0.3:
            column = rng.choice(list(row)[1:])
            row[column] = (
                rng.choice(["", None]) if isinstance(row[column], str) else None
            )
        rows.append(row)
    for index in range(400):
        day = f"{date(2023, 8, 1) + timedelta(rng.randrange(540))}"
        rows.append(
            leg(500 + index, "XY", 600, 660, day, arr_delay=rng.choice([30, 31, None]))
        )
    return rows + [row | {"leg_id": -1 - row["leg_id"]} for row in rows[::20]]


def _generate_edge_case_notices(rng: random.Random, flights: list[dict]) -> list[dict]:
    quarter_hour = timedelta(minutes=15)
    epsilon = timedelta(microseconds=1)
    offsets = [
        timedelta(0),
        quarter_hour,
        -quarter_hour,
        quarter_hour + epsilon,
        -quarter_hour - epsilon,
        2 * quarter_hour,
    ]
    object_keys = [
        "raw/x.csv",
        "raw/a b/x.csv",
        "raw/a b/y.csv",
        "raw/a b/",
        "raw/x.CSV",
        "other/raw/x.csv",
    ]
    rows = [
        make_notice(
            event_id,
            (row["landed_at"] + rng.choice(offsets)).isoformat(),
            rng.choice(object_keys),
            file_id,
        )
        for event_id, row in enumerate(flights[:500])
        for file_id in [rng.choice([row["file_id"]] * 8 + [None, 3, 99])]
    ]
    return rows + rows[:40]
