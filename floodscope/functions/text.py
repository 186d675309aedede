"""Text decoding of message bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8(col: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD.

    Null stays null and empty bytes give ''.  Runs in the JVM, so it stays inside
    whole-stage code generation.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))
