"""Text helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else; null stays null.

    Text of one byte per character takes the fast built-in ``lower``, which equals the
    letter-by-letter mapping there.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)) \
        .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))
