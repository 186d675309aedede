"""The Common Log Format grammar as Spark column expressions.

A line is accepted when, from its first character, it reads

    ip identd auth_user [time_text] "method endpoint protocol" status content_size

with single spaces.  The six text fields are runs of non-whitespace, time_text is
word characters, ':' and '/', one whitespace character, a sign and four digits, status
is exactly three digits and content_size one or more digits that fit a signed 64-bit
integer.  Anything after the size digits is ignored, so Combined Log Format lines parse
too.  Whitespace is spelled out as a class so that the JVM and other engines agree on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace of the grammar: space, tab, LF, VT, FF and CR.
WS = r"[ \t\n\x0B\f\r]"
NON_WS = r"[^ \t\n\x0B\f\r]"

# The access-line grammar; groups 1-9 are ip, identd, auth_user, time_text, method,
# endpoint, protocol, status and content_size.
LINE_PATTERN = (
    rf"^({NON_WS}+) ({NON_WS}+) ({NON_WS}+) "
    rf"\[([A-Za-z0-9_:/]+{WS}[+\-][0-9]{{4}})\] "
    rf"\"({NON_WS}+) ({NON_WS}+) ({NON_WS}+)\" "
    r"([0-9]{3}) ([0-9]+)"
)

FIELDS = ("ip", "identd", "auth_user", "time_text", "method", "endpoint", "protocol",
          "status", "content_size")

# Rest of a Combined Log Format line after the size digits: a space, two double-quoted
# strings without '"' inside separated by one space, then optional whitespace only.
COMBINED_SUFFIX_PATTERN = r"^ \"([^\"]*)\" \"([^\"]*)\"[ \t\n\x0B\f\r]*$"

# Rejection reasons, most specific first.
NULL_LINE = "null_line"
SIZE_OVERFLOW = "size_overflow"
NO_MATCH = "no_match"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def field(line: Column | str, name: str) -> Column:
    """The raw text of one grammar field ('' when the line does not match)."""
    return F.regexp_extract(_c(line), LINE_PATTERN, FIELDS.index(name) + 1)


def size_digits(line: Column | str) -> Column:
    return field(line, "content_size")


def matches(line: Column | str) -> Column:
    """True when the grammar matches, whatever the size's magnitude (null for null)."""
    return size_digits(line) != F.lit("")


def is_valid(line: Column | str) -> Column:
    """True for accepted lines; false for null, non-matching and overflowing lines."""
    digits = size_digits(line)
    return F.coalesce((digits != F.lit("")) & digits.try_cast("bigint").isNotNull(),
                      F.lit(False))


def reject_reason(line: Column | str) -> Column:
    """'null_line', 'size_overflow' or 'no_match' for rejected lines, null for accepted."""
    c = _c(line)
    digits = size_digits(c)
    return (F.when(c.isNull(), F.lit(NULL_LINE))
            .when(digits == F.lit(""), F.lit(NO_MATCH))
            .when(digits.try_cast("bigint").isNull(), F.lit(SIZE_OVERFLOW)))


def status(line: Column | str) -> Column:
    return field(line, "status").try_cast("int")


def content_size(line: Column | str) -> Column:
    return size_digits(line).try_cast("bigint")


def typed_field(line: Column | str, name: str) -> Column:
    """One typed access-record column, named ``name``."""
    if name == "status":
        return status(line).alias(name)
    if name == "content_size":
        return content_size(line).alias(name)
    return field(line, name).alias(name)


def typed_fields(line: Column | str, names: tuple[str, ...] = FIELDS) -> list[Column]:
    """Typed access-record columns in grammar order.

    Only columns a query keeps are evaluated: Catalyst prunes the others.
    """
    return [typed_field(line, n) for n in FIELDS if n in names]


def split_fields(line: Column | str) -> Column:
    """The raw texts of all nine fields of a valid line, as an array from one match.

    No field holds two whitespace characters in a row, so two line feeds separate them.
    """
    apart = "\n\n"
    listed = apart.join(f"${n}" for n in range(1, len(FIELDS) + 1))
    return F.split(F.regexp_replace(_c(line), LINE_PATTERN + r"[\s\S]*$", listed), apart)


def typed_parts(parts: Column | str, names: tuple[str, ...] = FIELDS) -> list[Column]:
    """Like ``typed_fields``, from the array that ``split_fields`` gives."""
    types = {"status": "int", "content_size": "bigint"}
    return [F.get(_c(parts), F.lit(k)).cast(types.get(n, "string")).alias(n) for k, n in enumerate(FIELDS) if n in names]


def endpoint_path(endpoint: Column | str) -> Column:
    """The endpoint up to, not including, the first '?', as written."""
    return F.substring_index(_c(endpoint), "?", 1)


def rest_after_size(line: Column | str) -> Column:
    """The text of the line after the size digits."""
    c = _c(line)
    matched = F.regexp_extract(c, LINE_PATTERN, 0)
    return F.substring(c, F.length(matched) + 1, 2147483647)


def referrer_and_agent(line: Column | str) -> tuple[Column, Column]:
    """Referrer and user agent of a Combined Log Format line, else nulls."""
    rest = rest_after_size(line)
    ok = rest.rlike(COMBINED_SUFFIX_PATTERN)
    referrer = F.when(ok, F.regexp_extract(rest, COMBINED_SUFFIX_PATTERN, 1))
    agent = F.when(ok, F.regexp_extract(rest, COMBINED_SUFFIX_PATTERN, 2))
    return referrer, agent


def format_line(ip, identd, auth_user, time_text, method, endpoint, protocol, status_,
                size) -> Column:
    """Render the nine fields as a Common Log Format line; null if any field is null."""
    parts = [_c(x) for x in (ip, identd, auth_user, time_text, method, endpoint, protocol)]
    s = _c(status_).cast("string")
    z = _c(size).cast("string")
    # concat (unlike format_string) yields null when any input is null.
    return F.concat(parts[0], F.lit(" "), parts[1], F.lit(" "), parts[2], F.lit(" ["),
                    parts[3], F.lit("] \""), parts[4], F.lit(" "), parts[5], F.lit(" "),
                    parts[6], F.lit("\" "), s, F.lit(" "), z)
