"""Tests for listing the files in a large feed."""

from urllib.parse import unquote

from py4j.java_gateway import JavaMember

from airledger.sources.csv_files import list_delivered_files
from tests.tables import write_file


def test_listing_avoids_jvm_calls_per_file_or_directory(spark, tmp_path, monkeypatch):
    paths = [
        tmp_path / f"_day [{number % 250}] 5%" / f"é {number}.csv"
        for number in range(1000)
    ]
    for number, path in enumerate(paths):
        write_file(path, "\n" * number)
    jvm_calls, original_call = [], JavaMember.__call__

    def record_call(member, *args):
        jvm_calls.append(member.name)
        return original_call(member, *args)

    monkeypatch.setattr(JavaMember, "__call__", record_call)
    actual = [
        (unquote(uri), size, mtime_ms)
        for uri, size, mtime_ms in list_delivered_files(spark, str(tmp_path))
    ]
    expected = [
        (f"file:{path}", path.stat().st_size, path.stat().st_mtime_ns // 10**6)
        for path in paths
    ]
    assert sorted(actual) == sorted(expected)
    assert len(jvm_calls) < 250
