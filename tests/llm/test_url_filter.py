"""Tests for point-in-time URL filtering against blocklists and allowlists."""

import random
from datetime import datetime, timedelta

import pytest

from airledger.llm.url_filter import flag_blocked_captures, build_validity_intervals
from tests.llm.corpus import carries_clashing_columns, add_conflicting_columns


def day(offset):
    return None if offset is None else datetime(2024, 1, 1) + timedelta(days=offset)


def make_filter_entries(spark, rows):
    dated_rows = [(*row[:3], day(row[3])) for row in rows]
    return spark.createDataFrame(
        dated_rows,
        "list_name STRING, pattern STRING, action STRING, dated_at TIMESTAMP",
    )


def run_url_filter(spark, captures, entries, **options):
    rows = [
        (index, url, day(fetch_day)) for index, (url, fetch_day) in enumerate(captures)
    ]
    captures_df = add_conflicting_columns(
        spark.createDataFrame(rows, "n INT, url STRING, fetched_at TIMESTAMP")
    )
    return (
        flag_blocked_captures(
            captures_df, make_filter_entries(spark, entries), **options
        )
        .orderBy("n")
        .collect()
    )


def test_builds_validity_intervals_from_entries(spark):
    rows = [
        ("block", 0),
        ("block", 0),
        ("remove", 5),
        ("allow", 100),
        ("remove", 100),
        ("BLOCK", 400),
        ("?", 7),
        ("block", None),
    ]
    intervals = build_validity_intervals(
        make_filter_entries(spark, [("spam", "A.example.", *row) for row in rows])
    )
    assert [tuple(row)[1:] for row in intervals.orderBy("valid_from").collect()] == [
        ("a.example", "block", day(0), day(5)),
        ("a.example", "allow", day(100), day(400)),
        ("a.example", "block", day(400), None),
    ]


def test_handles_interval_boundaries_url_variants_and_nulls(spark):
    entries = [
        ("spam", "bad.example", "block", 10),
        ("spam", "bad.example", "remove", 50),
        (None, "bad.example/ok", "allow", 20),
    ]
    cases = [
        ("http://bad.example/", 9, False),
        ("http://bad.example/", 10, True),
        ("http://bad.example/", 10, True),
        ("http://bad.example/", 50, False),
        (" HTTPS://me@WWW.Bad.Example.:8080?x#y", 30, True),
        ("bad.example/ok/page", 19, True),
        ("bad.example//ok/page", 20, False),
        ("http://bad.example/okay", 30, True),
        ("http://notbad.example/bad.example", 30, False),
        ("http://bad.example@good.example/", 30, False),
        ("http://" + "a." * 5000 + "bad.example" + "/b" * 5000, 30, True),
        ("http://bad.example/", None, False),
        (None, 30, False),
        ("", 30, False),
    ]
    result = run_url_filter(
        spark,
        [case[:2] for case in cases],
        [*entries, ("spam", None, "block", 0), ("spam", "", "block", 0)],
    )
    assert [row.blocked for row in result] == [case[2] for case in cases]
    assert all(carries_clashing_columns(row, "pattern") for row in result)


@pytest.mark.parametrize("slice_days", [1, 30])
def test_filter_matches_reference_implementation(spark, slice_days):
    rng = random.Random(slice_days)
    actions = ["remove", "allow", "block"]
    patterns = ["example", "a.example", "a.example/x", "a.example/x/y", "b.a.example"]
    entries = [
        (
            rng.choice("PQ"),
            rng.choice(patterns),
            rng.choice(actions),
            rng.randrange(200),
        )
        for _ in range(60)
    ]
    captures = [
        (rng.choice(patterns) + "/z", rng.randrange(-20, 400)) for _ in range(400)
    ]

    def replay_entries(url, fetch_day):
        sorted_entries = sorted(
            entries, key=lambda entry: (entry[3], actions.index(entry[2]))
        )
        state = {
            (name, pattern): action
            for name, pattern, action, valid_from in sorted_entries
            if valid_from <= fetch_day
        }
        matching_keys = [
            key
            for key, action in state.items()
            if action != "remove" and f".{key[1]}/" in f".{url}"
        ]
        return max(
            (
                (patterns.index(key[1]), state[key] == "block", *key)
                for key in matching_keys
            ),
            default=(0, False, None, None),
        )[1:]

    result = run_url_filter(spark, captures, entries, slice_days=slice_days)
    assert [(row.blocked, row.list_name, row.pattern) for row in result] == [
        replay_entries(*capture) for capture in captures
    ]


def test_empty_tables(spark):
    assert run_url_filter(spark, [], [("spam", "a.example", "block", 0)]) == []
    assert [row.blocked for row in run_url_filter(spark, [("a.example", 1)], [])] == [
        False
    ]
