"""IP addresses as numbers and bit texts, so that an address range is a plain prefix."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A dotted quad of 1-3 digit decimal numbers, each captured.
IPV4_PATTERN = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"
# An address, or a range of addresses: the address and its prefix length.
RANGE_PATTERN = r"^([0-9A-Fa-f.:]+)(/([0-9]{1,3}))?\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ipv4_number(text: Column | str) -> Column:
    """A dotted-quad address as a number (leading zeros allowed); null for any other text."""
    parts = [F.regexp_extract(_c(text), IPV4_PATTERN, i).try_cast("bigint") for i in range(1, 5)]
    # Comparing first also yields null when the text is no dotted quad.
    return F.when(F.greatest(*parts) <= 255, reduce(lambda number, part: number * 256 + part, parts))


def ipv4_text(number: Column | str) -> Column:
    n = _c(number)
    return F.concat_ws(".", *[F.shiftright(n, shift).bitwiseAND(255).cast("string") for shift in (24, 16, 8, 0)])


def _groups(side: Column) -> Column:
    return F.when(side != "", F.split(side, ":")).otherwise(F.array().cast("array<string>"))


def _group_bits(groups: Column) -> Column:
    return F.array_join(F.transform(groups, lambda g: F.lpad(F.conv(g, 16, 2), 16, "0")), "")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once a row, however often ``use`` repeats it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def ipv6_bits(text: Column | str) -> Column:
    """The 128 bits of an IPv6 address in any spelling; null for any other text."""
    t = _c(text)
    # The last 32 bits may be written as a dotted quad.
    tail = F.substring_index(t, ":", -1)
    t = bound(ipv4_number(tail), lambda low: F.when(low.isNull(), t).otherwise(F.concat(
        F.left(t, F.length(t) - F.length(tail)), F.hex(F.shiftright(low, 16)), F.lit(":"), F.hex(low.bitwiseAND(65535)))))

    def bits(sides: Column) -> Column:
        head, rest = _groups(F.get(sides, F.lit(0))), _groups(F.get(sides, F.lit(1)))
        given = F.size(head) + F.size(rest)
        whole = (F.size(sides) == 1) & (given == 8) | (F.size(sides) == 2) & (given <= 7)
        readable = F.forall(F.concat(head, rest), lambda g: g.rlike(r"^[0-9A-Fa-f]{1,4}\z"))
        return F.when(whole & readable, F.concat(_group_bits(head), F.repeat(F.lit("0"), 16 * (8 - given)), _group_bits(rest)))

    return bound(F.split(t, "::"), bits)


def address_bits(text: Column | str) -> Column:
    """The address as a text of 32 (IPv4) or 128 (IPv6) bits; null if it is neither."""
    return F.coalesce(F.lpad(F.bin(ipv4_number(text)), 32, "0"), ipv6_bits(text))


def range_bits(cidr: Column | str) -> tuple[Column, Column]:
    """Bits of a range's address, and its prefix length (all bits for a bare address).

    Both are null or out of step (a length beyond the address) if the text is no range.
    """
    c = _c(cidr)
    bits = address_bits(F.regexp_extract(c, RANGE_PATTERN, 1))
    length = F.when(F.regexp_extract(c, RANGE_PATTERN, 2) == "", F.length(bits)) \
        .otherwise(F.regexp_extract(c, RANGE_PATTERN, 3).try_cast("int"))
    return bits, length
