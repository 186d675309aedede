"""Reusable DuckDB SQL fragments for the reference SQL that states what jobs return.

The reference SQL reads the same tables, registered as views under their names, and
spells out each job's result independently of the Spark code paths.  The grammar is
the same text pattern in both engines; whitespace is an explicit class because the
engines' shorthand classes differ.
"""

from __future__ import annotations

from floodscope.functions.access_log import COMBINED_SUFFIX_PATTERN, LINE_PATTERN
from floodscope.functions.times import LOG_TIME_PATTERN

# Hex tokens of one UTF-8 byte sequence each: a valid sequence, else the longest
# prefix of a valid sequence (replaced by one U+FFFD), else a single byte.
_VALID_UTF8_HEX = (
    "[0-7][0-9A-F]"
    "|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]"
    "|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]"
    "|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
)
_PREFIX_UTF8_HEX = (
    "E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]"
    "|F0[9AB][0-9A-F](?:[89AB][0-9A-F])?"
    "|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?"
    "|F48[0-9A-F](?:[89AB][0-9A-F])?"
)
_TOKEN_HEX = f"({_VALID_UTF8_HEX}|{_PREFIX_UTF8_HEX}|[0-9A-F][0-9A-F])"


def utf8_sql(expr: str) -> str:
    """DuckDB expression decoding a BLOB as UTF-8 with U+FFFD replacement."""
    return (
        f"CASE WHEN {expr} IS NULL THEN NULL "
        f"WHEN try(decode({expr})) IS NOT NULL THEN decode({expr}) "
        f"ELSE decode(unhex(array_to_string(list_transform("
        f"list_filter(string_split(regexp_replace(hex({expr}), '{_TOKEN_HEX}', '\\1,', 'g'), ','), lambda t: t <> ''), "
        f"lambda t: CASE WHEN regexp_full_match(t, '{_VALID_UTF8_HEX}') THEN t ELSE 'EFBFBD' END), ''))) END"
    )


LINE_RE = LINE_PATTERN
SUFFIX_RE = COMBINED_SUFFIX_PATTERN
TIME_RE = LOG_TIME_PATTERN


def field_sql(line: str, group: int) -> str:
    return f"regexp_extract({line}, '{LINE_RE}', {group})"


def valid_sql(line: str) -> str:
    digits = field_sql(line, 9)
    return f"(coalesce({digits} <> '' AND TRY_CAST({digits} AS BIGINT) IS NOT NULL, false))"


def reason_sql(line: str) -> str:
    digits = field_sql(line, 9)
    return (f"CASE WHEN {line} IS NULL THEN 'null_line' WHEN {digits} = '' THEN 'no_match' "
            f"WHEN TRY_CAST({digits} AS BIGINT) IS NULL THEN 'size_overflow' END")


def family_sql(topic: str, family: str = "web") -> str:
    return f"regexp_full_match({topic}, '{family}-[0-9]*')"


def floor_ts_sql(ts: str, seconds: int) -> str:
    return f"make_timestamptz(CAST(floor(epoch_us({ts}) / {seconds * 1_000_000}) AS BIGINT) * {seconds * 1_000_000})"


def day_sql(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


def log_time_sql(time_text: str) -> str:
    """Logged time to a UTC instant; null unless it is a real date and time."""
    return (f"CASE WHEN regexp_matches({time_text}, '{TIME_RE}') "
            f"THEN try_strptime({time_text}, '%d/%b/%Y:%H:%M:%S %z') END")


# Distinct records: stored rows sharing (topic, partition, offset) are identical.
RECORDS = 'SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType FROM topic_messages'


def parsed_records_sql(where: str = "true") -> str:
    """Distinct valid records with their decoded line and typed fields."""
    line = "line"
    return f"""
SELECT topic, "partition", "offset", "timestamp", line,
       {field_sql(line, 1)} AS ip, {field_sql(line, 2)} AS identd, {field_sql(line, 3)} AS auth_user,
       {field_sql(line, 4)} AS time_text, {field_sql(line, 5)} AS method, {field_sql(line, 6)} AS endpoint,
       {field_sql(line, 7)} AS protocol, CAST({field_sql(line, 8)} AS INTEGER) AS status,
       CAST({field_sql(line, 9)} AS BIGINT) AS content_size
FROM (SELECT topic, "partition", "offset", "timestamp", {utf8_sql('value')} AS line
      FROM ({RECORDS}) WHERE {where})
WHERE {valid_sql(line)}"""
