"""Parsers for raw string columns. Unparseable values become null instead of failing the job.

Each function takes the name of a string column. They run on every field of every flight, so they
guard Spark's casts with length and character checks, which are much cheaper than regexes. Keep them
short: the JVM does not JIT-compile generated methods larger than 8000 bytes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, trim, try_to_date

_DECIMAL_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_DATE_LENGTH = len("yyyy-MM-dd")
_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def empty_as_null(name: str) -> Column:
    """Convert empty strings to null, since CSV does not distinguish the two."""
    return expr(f"nullif(`{name}`, '')")


def number(name: str) -> Column:
    """Parse a decimal string as a double, allowing a sign, fraction, exponent and surrounding spaces.

    A plain cast would also accept ``7d``, ``0x1p3`` or ``NaN``, corrupting the mean of a whole group.
    A value that ends in a digit and is either short or has no leading sign or zero cannot be any of
    these, so it skips the regex.
    """
    fast_path_sql = f"`{name}` >= if(octet_length(`{name}`) < 5, '+', '1') AND {_ends_in_digit(f'`{name}`')}"
    return expr(
        f"CASE WHEN {fast_path_sql} OR `{name}` RLIKE r'{_DECIMAL_PATTERN}' THEN try_cast(`{name}` AS DOUBLE) END"
    )


def iso_date(name: str) -> Column:
    """Parse a date from ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm:ss``."""
    date_sql = f"try_cast(`{name}` AS DATE)"
    timestamp_date_sql = f"CAST(try_cast(`{name}` AS TIMESTAMP_NTZ) AS DATE)"
    return expr(_case_by_length_sql(name, date_sql, timestamp_date_sql))


def parse_iso_timestamp(name: str) -> Column:
    """Parse the formats accepted by ``iso_date`` as a UTC timestamp, regardless of the session time zone."""
    suffix_sql = _case_by_length_sql(name, "' 00:00:00Z'", "'Z'")
    return expr(f"try_cast(trim(`{name}`) || {suffix_sql} AS TIMESTAMP)")


def date_range_prefilter(
    name: str, since: str | None = None, before: str | None = None
) -> Column:
    """Build a string predicate that can be pushed down to the scan and matches every ISO date in the range.

    The bounds are ISO dates or their prefixes. Left-padded dates sort before all digits and always pass.
    """
    text, in_range = col(name), lit(True)
    if since:
        in_range &= text >= since
    if before:
        in_range &= text < before
    return in_range | (text < "1")


def normalize_to_iso_date(name: str, pattern: str) -> Column:
    """Reformat values matching the datetime ``pattern`` as ISO dates, leaving other values unchanged."""
    return coalesce(try_to_date(trim(name), pattern).cast("string"), name)


def _case_by_length_sql(name: str, date_sql: str, timestamp_sql: str) -> str:
    return f"""CASE
        WHEN NOT {_ends_in_digit(f"rtrim(`{name}`)")} THEN NULL
        WHEN octet_length(trim(`{name}`)) = {_DATE_LENGTH} THEN {date_sql}
        WHEN octet_length(trim(`{name}`)) = {_TIMESTAMP_LENGTH} THEN {timestamp_sql}
    END"""


def _ends_in_digit(sql_expr: str) -> str:
    return f"contains(binary('0123456789'), substring(binary({sql_expr}), -1))"
