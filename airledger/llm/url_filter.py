"""Point-in-time filtering of captures against blocklists and allowlists, as of each page's fetch time.

Domain ownership changes, so the current list would misclassify old captures. Lists are stored as dated entries:

- ``pattern``: a domain (including its subdomains), optionally followed by a path (including its subpaths);
- ``action``: ``block``, ``allow`` or ``remove``, effective until the pattern's next entry on the same list;
- ``list_name`` and ``dated_at``.

Time is bucketed into slices, which are part of the window partition keys and join keys. This avoids sorting a
skewed pattern in a single task, and joins each capture only to the few intervals in its own slice.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_prepend,
    array_remove,
    coalesce,
    col,
    element_at,
    explode,
    flatten,
    floor,
    inline,
    lead,
    least,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    unix_seconds,
)

from airledger.llm.frames import attach, let, stored
from airledger.operators.joins import join_groups

SLICE_DAYS = 30
_ENTRY_KEYS = ["list_name", "pattern"]


def build_validity_intervals(
    entries: DataFrame, slice_days: int = SLICE_DAYS
) -> DataFrame:
    """Convert dated list entries to validity intervals.

    Returns ``list_name``, ``pattern``, ``action``, ``valid_from`` and ``valid_to`` (exclusive, null if still valid).
    Entries without a pattern, a date or a known action are dropped, as are duplicates. For entries with the same
    timestamp, ``block`` takes precedence over ``allow``, and ``allow`` over ``remove``.
    """
    actions = array(lit("remove"), lit("allow"), lit("block"))
    parsed = entries.select(
        "list_name",
        _with_url_parts(col("pattern"), _build_pattern).alias("pattern"),
        col("dated_at").cast("timestamp").alias("valid_from"),
        array_position(actions, lower("action")).cast("int").alias("strength"),
    )
    valid = parsed.filter("pattern != '' AND valid_from IS NOT NULL AND strength > 0")
    events = valid.groupBy(*_ENTRY_KEYS, "valid_from").agg(
        element_at(actions, F.max("strength")).alias("action")
    )
    events = stored(events.withColumn("slice", _slice(col("valid_from"), slice_days)))

    starts = events.groupBy(*_ENTRY_KEYS, "slice").agg(
        F.min("valid_from").alias("opening")
    )
    next_starts = starts.withColumn(
        "opening",
        lead("opening").over(Window.partitionBy(_ENTRY_KEYS).orderBy("slice")),
    )
    next_ts = lead("valid_from").over(
        Window.partitionBy(*_ENTRY_KEYS, "slice").orderBy("valid_from")
    )
    intervals = join_groups(events, next_starts, [*_ENTRY_KEYS, "slice"]).withColumn(
        "valid_to", coalesce(next_ts, "opening")
    )
    return intervals.filter("action != 'remove'").select(
        *_ENTRY_KEYS, "action", "valid_from", "valid_to"
    )


def flag_blocked_captures(
    captures: DataFrame, entries: DataFrame, slice_days: int = SLICE_DAYS
) -> DataFrame:
    """Append a ``blocked`` flag and the best matching list entry to each capture (``url``, ``fetched_at``).

    Adds ``list_name``, ``pattern`` and ``valid_from`` of the most specific entry valid at fetch time: the one with
    the most host labels, then the most path segments. Ties go to ``block``, then to the last list by name. Unmatched
    captures, including those missing a URL or timestamp, are not blocked. Duplicate captures get the same result.
    """
    intervals = stored(build_validity_intervals(entries, slice_days))
    last_change = F.max(_slice(coalesce("valid_to", "valid_from"), slice_days))
    patterns = stored(intervals.groupBy("pattern").agg(last_change.alias("last_slice")))
    # A pattern does not change after its last slice, so later slices are clamped to it.
    slices = sequence(
        _slice(col("valid_from"), slice_days),
        least(_slice(col("valid_to"), slice_days), "last_slice"),
    )
    sliced_intervals = stored(
        join_groups(intervals, patterns, ["pattern"])
        .withColumn("slice", explode(slices))
        .drop("last_slice")
    )

    # Cap lookups at the maximum pattern depth, so long URLs don't generate extra join keys.
    depth = _with_url_parts(
        col("pattern"), lambda labels, folders: array(size(labels), size(folders))
    )
    max_labels, max_folders = (
        max_depth or 0
        for max_depth in patterns.agg(F.max(depth[0]), F.max(depth[1])).first()
    )

    def build_lookup_keys(labels: Column, folders: Column) -> Column:
        last_labels = F.filter(labels, lambda _, i: i >= size(labels) - max_labels)
        return _matching_patterns(last_labels, F.slice(folders, 1, max_folders))

    fetched_at = col("fetched_at").cast("timestamp")
    probes = captures.filter(fetched_at.isNotNull()).select(
        "url", "fetched_at", inline(_with_url_parts(col("url"), build_lookup_keys))
    )
    probes = join_groups(probes, patterns, ["pattern"]).withColumn(
        "slice", least(_slice(fetched_at, slice_days), "last_slice")
    )
    is_valid = (col("valid_from") <= fetched_at) & (
        col("valid_to").isNull() | (fetched_at < col("valid_to"))
    )
    matches = join_groups(probes, sliced_intervals, ["pattern", "slice"]).filter(
        is_valid
    )
    best_match = F.max(
        struct(
            "depth",
            (col("action") == "block").alias("blocked"),
            *_ENTRY_KEYS,
            "valid_from",
        )
    )
    results = (
        matches.groupBy("url", "fetched_at")
        .agg(best_match.alias("entry"))
        .select("url", "fetched_at", "entry.*")
    )
    flagged = attach(captures, results.drop("depth"), ["url", "fetched_at"])
    return flagged.withColumn("blocked", coalesce("blocked", lit(False)))


def _slice(timestamp: Column, days: int) -> Column:
    return floor(unix_seconds(timestamp) / (86_400 * days))


def _with_url_parts(url: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func`` to a URL's host labels and path segments.

    The host is lowercased. The scheme, credentials, port, query, fragment and empty parts are ignored.
    """
    url_regex = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/\\?#]*@)?(\[[^\]]*\]|[^/\\?#:]*)[^/\\?#]*([^?#]*)"
    host, path = (regexp_extract(trim(url), url_regex, group) for group in (1, 2))
    labels = array_remove(split(lower(host), r"\."), "")
    folders = array_remove(split(path, r"[/\\]"), "")
    return let(
        labels,
        lambda host_labels: let(
            folders, lambda path_segments: func(host_labels, path_segments)
        ),
    )


def _build_pattern(labels: Column, folders: Column) -> Column:
    return array_join(array_prepend(folders, array_join(labels, ".")), "/")


def _matching_patterns(labels: Column, folders: Column) -> Column:
    """Return every ``pattern`` that would match a URL, with its ``depth``."""

    def build_domain_patterns(_: Column, offset: Column) -> Column:
        def build_entry(path_depth: Column) -> Column:
            pattern = _build_pattern(
                F.slice(labels, offset + 1, size(labels)),
                F.slice(folders, 1, path_depth),
            )
            return struct(
                pattern.alias("pattern"),
                array(size(labels) - offset, path_depth).alias("depth"),
            )

        return transform(sequence(lit(0), size(folders)), build_entry)

    return flatten(transform(labels, build_domain_patterns))
