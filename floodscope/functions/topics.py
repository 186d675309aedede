"""Topic families, directory routing and readable-file rules."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def family_pattern(family: str) -> str:
    """Regex for a topic family: the literal name, a hyphen and zero or more digits."""
    return f"^{re.escape(family)}-[0-9]*$"


def in_family(topic: Column | str, family: str) -> Column:
    """True when the topic belongs to the family, compared case-sensitively.

    Written as a prefix test plus a digits-only test, without a regex, so that the
    prefix reaches the Parquet scan as a ``StringStartsWith`` filter.
    """
    t = _c(topic)
    prefix = f"{family}-"
    rest = F.substring(t, len(prefix) + 1, 2147483647)
    return t.startswith(prefix) & (F.translate(rest, "0123456789", "") == F.lit(""))


def topic_of_path(path: Column | str) -> Column:
    """The immediate parent directory of a path: its second-to-last '/' piece.

    A path ending in '/' or with fewer than two pieces gets null.
    """
    p = _c(path)
    parts = F.split(p, "/")
    return F.when((F.size(parts) >= 2) & ~p.endswith("/"), F.element_at(parts, -2))


def file_name(path: Column | str) -> Column:
    return F.element_at(F.split(_c(path), "/"), -1)


def is_readable(path: Column | str) -> Column:
    """False for hidden ('.'), underscore ('_') and in-copy ('._COPYING_') files."""
    name = file_name(path)
    return ~(name.startswith(".") | name.startswith("_") | name.endswith("._COPYING_"))
